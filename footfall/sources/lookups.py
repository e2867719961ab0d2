"""Write-once lookup tables whose read cost scales with the number of keys requested rather than with table size.

Rows are hash-partitioned by key into buckets (the ``slot`` column), and a lookup reads only the buckets of its keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from footfall.functions.columns import is_in
from footfall.sources.folders import Folder
from footfall.sources.tables import create_table, read_or_empty

ROWS_PER_SLOT = 100_000
# Caps a table's partition count, and thus the bucket ids that a lookup collects. Larger tables get larger buckets.
_MAX_BUCKETS = 1 << 14
_LAYOUT = "layout.json"


class LookupTable:
    """A hash-partitioned table stored in a directory by ``write``."""

    def __init__(self, folder: Folder):
        layout = json.loads(folder.read_text(_LAYOUT))
        self._folder = folder
        self._columns = layout["columns"]
        self.slots = layout["slots"]

    @staticmethod
    def write(rows: DataFrame, key: Sequence[str], folder: Folder) -> None:
        """Write ``rows`` to a new directory, hash-partitioned by ``key``.

        Expects few rows per key. The input is counted before it is written, so it should already be materialized.
        """
        # With power-of-two bucket counts, a key's bucket in one table determines its bucket in every smaller table.
        num_buckets = min(
            1 << (rows.count() // ROWS_PER_SLOT).bit_length(), _MAX_BUCKETS
        )
        bucketed_df = rows.selectExpr("*", f"{_bucket_expr(key, num_buckets)} AS slot")
        create_table(
            bucketed_df.repartition("slot") if num_buckets > 1 else bucketed_df,
            folder / "rows",
            "slot",
        )
        folder.create_file(
            _LAYOUT, json.dumps({"columns": dict(rows.dtypes), "slots": num_buckets})
        )

    def in_slots(self, slots: Iterable[int]) -> DataFrame:
        """Return the rows in the given buckets. Bucket ids from a larger table are mapped onto this table's buckets."""
        return self._rows.filter(
            is_in("slot", sorted({bucket % self.slots for bucket in slots}))
        ).drop("slot")

    @cached_property
    def _rows(self) -> DataFrame:
        return read_or_empty(self._folder / "rows", {**self._columns, "slot": "bigint"})


def look_up(tables: Sequence[LookupTable], keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` from tables with the same schema.

    ``keys`` holds the tables' key columns and should be cheap to evaluate, since it may be read twice.
    """
    num_buckets, buckets = max(table.slots for table in tables), [0]
    if num_buckets > 1:
        buckets = [
            bucket
            for (bucket,) in keys.selectExpr(_bucket_expr(keys.columns, num_buckets))
            .distinct()
            .collect()
        ]
    candidates = reduce(DataFrame.union, (table.in_slots(buckets) for table in tables))
    return candidates.join(keys, keys.columns, "left_semi")


def _bucket_expr(key: Sequence[str], slots: int) -> str:
    return f"pmod(xxhash64({', '.join(key)}), {slots})"
