"""Ratios of counts, using exact arithmetic to avoid floating-point errors."""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Round a ratio half up to two decimal places (29/200 is 0.15); null if ``denominator`` is 0."""
    return f"(((200 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)) / 100D)"


def fraction_digits(numerator: str, denominator: str) -> tuple[str, str]:
    """Return decimal places 1-18 and 19-36 of a fraction between 0 and 1 as two integer sort keys.

    Distinct fractions of counts below 10^18 always differ within 36 decimal places, whereas doubles may tie.
    """
    scale = "1000000000000000000BD"
    scaled = f"CAST({numerator} AS DECIMAL(18, 0)) * {scale}"
    return (
        f"({scaled} div {denominator})",
        f"(CAST({scaled} % {denominator} AS DECIMAL(18, 0)) * {scale} div {denominator})",
    )
