"""Date and time arithmetic on the shop's timestamps, which have no time zone or daylight saving time (DST).

Epoch seconds (the ``moment`` column) are whole seconds since 1970 in shop time. ``timestampdiff``, ``date_trunc`` and
``date_format`` are deliberately avoided: they convert through the session time zone and shift times in its DST gap.
"""

from datetime import date

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def day_start_seconds(day: date) -> int:
    """Return the start of ``day`` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS BIGINT)"


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp with second precision to epoch seconds."""
    return seconds_between(_EPOCH, timestamp)


def ceil_to_epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to epoch seconds, rounding fractional seconds up."""
    return f"CAST(ceil(CAST({timestamp} - {_EPOCH} AS DECIMAL(20, 6))) AS BIGINT)"


def epoch_to_timestamp(epoch_seconds: str) -> str:
    """Convert epoch seconds to a timestamp."""
    return f"({_EPOCH} + CAST({epoch_seconds} AS INTERVAL SECOND))"


def epoch_to_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a date."""
    return f"date_from_unix_date(CAST(floor(({epoch_seconds}) / {DAY}) AS INT))"


def floor_to(epoch_seconds: str, interval_seconds: int) -> str:
    """Round epoch seconds down to a multiple of ``interval_seconds``, such as a minute or an hour."""
    return f"({epoch_seconds} - pmod({epoch_seconds}, {interval_seconds}))"


def week_start(day: str) -> str:
    """Truncate a date to the first day of its week."""
    return f"trunc({day}, 'week')"
