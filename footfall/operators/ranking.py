"""Distributed ranking that avoids shuffling a whole group or table into a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns, over, sort_columns
from footfall.operators.joins import lookup_join, get_shuffle_partitions
from footfall.sources.staging import checkpoint

# monotonically_increasing_id() uses this many low bits for the row index in a partition and the rest for its id.
_ROW_BITS = 33
_FAN_IN = 256


def top_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark's window group limit prunes each input partition to its top rows before the shuffle, so group size does not
    matter. It only applies to limits up to a threshold. Above that, the same pruning is done explicitly, in enough
    rounds that no task merges more than a few hundred partial results.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = df.selectExpr("*", "spark_partition_id() AS part")
        for _ in range(
            max(math.ceil(math.log(get_shuffle_partitions(df), _FAN_IN)), 1)
        ):
            partial_top_n = _top_n_by_row_number(
                df, [*by, "part"], order_by, limit, rank_col
            ).drop(rank_col)
            df = partial_top_n.withColumn("part", F.expr(f"part div {_FAN_IN}"))
        df = df.drop("part")
    return _top_n_by_row_number(df, by, order_by, limit, rank_col)


def _top_n_by_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    return df.selectExpr(
        "*", f"row_number() {over(by, order_by)} AS {rank_col}"
    ).filter(f"{rank_col} <= {limit}")


def rank_all(
    df: DataFrame, order_by: Sequence[str], rank_col: str, rank_type: str = "INT"
) -> DataFrame:
    """Assign global row numbers from 1 by ``order_by``, using a distributed sort and per-partition offsets."""
    sorted_df = df.orderBy(*sort_columns(order_by))
    indexed_df = checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _row_id")
    )
    partition_expr = f"CAST(shiftright(_row_id, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(
        indexed_df.selectExpr(f"{partition_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    rank_expr = f"array({', '.join(map(str, offsets))})[{partition_expr}] + (_row_id & {2**_ROW_BITS - 1}) + 1"
    return indexed_df.selectExpr(
        *df.columns, f"CAST({rank_expr} AS {rank_type}) AS {rank_col}"
    )


def rank_in_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Assign row numbers from 1 within each group by ``order_by``. Large groups are sorted across multiple tasks."""
    ranked = rank_all(df, [*by, *order_by], "overall", "BIGINT")
    group_starts = ranked.groupBy(*by).agg(*named_columns(group_start="min(overall)"))
    joined = lookup_join(ranked, group_starts, by, spread="overall")
    return joined.selectExpr(
        *df.columns, f"CAST(overall - group_start + 1 AS INT) AS {rank_col}"
    )
