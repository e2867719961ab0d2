"""Helpers for validating embedding vectors and processing them with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import top_rows

_BATCH_ROWS = 1024
_IS_VALID_VECTOR = """
    forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)"""


def deduplicate_vectors_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per non-null ``id``, preferring a valid ``vector`` and breaking ties by the smallest row hash.

    Vectors that are empty, all zeros, or have a null or non-finite component are set to null.
    """
    cleaned = df.filter("id IS NOT NULL").withColumn(
        "vector", F.expr(f"if({_IS_VALID_VECTOR}, vector, NULL)")
    )
    order_by = ["vector IS NULL", f"xxhash64({', '.join(df.columns)})"]
    return top_rows(cleaned, ["id"], order_by, 1, "turn").drop("turn")


def seeded_sample(df: DataFrame, row_count: int, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` of ``row_count`` rows by a seeded hash of ``id``. Only about twice as many are sorted."""
    sample_key = F.xxhash64(F.lit(seed), "id")
    return (
        df.filter(F.pmod(sample_key, F.lit(max(row_count, 1))) < 2 * limit)
        .orderBy(sample_key, "id")
        .limit(limit)
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to ``_BATCH_ROWS`` rows, since short vectors expand to much larger hash codes."""
    return (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )


def iter_groups(
    table: pa.Table | pa.RecordBatch, *columns: str
) -> Iterator[tuple[list[int], pa.Table | pa.RecordBatch]]:
    """Group by the given integer columns and yield each group's key and rows."""
    keys = np.column_stack([table[name].to_numpy() for name in columns])
    for key in np.unique(keys, axis=0):
        yield key.tolist(), table.filter((keys == key).all(axis=1))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    flat = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).flatten()
    return flat.to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow for very large or small components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row. The result is finite even if the squared norm would overflow."""
    return np.nan_to_num((matrix * normalise_rows(matrix)).sum(axis=1))


def orthonormalise(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal columns (or orthonormal rows, for a wide matrix)."""
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
