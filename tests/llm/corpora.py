"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark import TaskContext
from pyspark.sql import functions as F

from footfall.sources.tables import literal_table

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "id",
    "row",
    "variant",
    "salt",
    "vector",
    "shard",
    "seed",
    "content",
    "lines",
    "given",
    "dotted.name",
)


def table(spark, schema, rows):
    """Create a DataFrame from tuples, adding ``CLASHING_COLUMNS`` to expose column name collisions."""
    frame = literal_table(spark, schema, [dict(zip(schema, row)) for row in rows])
    return frame.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples or a dict of texts keyed by id."""
    return table(
        spark,
        {"doc_id": "bigint", "text": "string"},
        rows.items() if isinstance(rows, dict) else rows,
    )


def collect_and_check_passthrough(frame):
    """Collect a DataFrame's rows and assert that ``CLASHING_COLUMNS`` passed through unchanged."""
    rows = frame.collect()
    assert all(row[name] == "extra" for row in rows for name in CLASHING_COLUMNS)
    return rows


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"edit{rng.randrange(10**6)}"
    return edited_words


def inject_task_failures(frame):
    """Return the same rows, but fail each task at the end of its first attempt to simulate executor loss."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, for the test")

    return frame.mapInArrow(fail_once, frame.schema)
