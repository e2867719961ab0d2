"""Session duration and depth buckets used in reports."""

from __future__ import annotations

from typing import NamedTuple


class Bucket(NamedTuple):
    """An inclusive range of ``measure`` from ``low`` to ``high``, with no upper bound if ``high`` is ``None``."""

    measure: str
    label: str
    low: int
    high: int | None = None

    @property
    def name(self) -> str:
        return f"{self.measure}_{self.label}"

    @property
    def test(self) -> str:
        if self.high is None:
            return f"{self.measure} >= {self.low}"
        return f"{self.measure} BETWEEN {self.low} AND {self.high}"


# Report labels and their bounds: seconds for visit_length, rows for step_length. Zero seconds matches no bucket.
BUCKETS = (
    Bucket("visit_length", "1s_3s", 1, 3),
    Bucket("visit_length", "4s_6s", 4, 6),
    Bucket("visit_length", "7s_9s", 7, 9),
    Bucket("visit_length", "10s_30s", 10, 30),
    Bucket("visit_length", "30s_60s", 31, 60),
    Bucket("visit_length", "1m_3m", 61, 180),
    Bucket("visit_length", "3m_10m", 181, 600),
    Bucket("visit_length", "10m_30m", 601, 1800),
    Bucket("visit_length", "30m", 1801),
    Bucket("step_length", "1_3", 1, 3),
    Bucket("step_length", "4_6", 4, 6),
    Bucket("step_length", "7_9", 7, 9),
    Bucket("step_length", "10_30", 10, 30),
    Bucket("step_length", "30_60", 31, 60),
    Bucket("step_length", "60", 61),
)
