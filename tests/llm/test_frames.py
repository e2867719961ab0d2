"""Test the DataFrame utilities that limit batch size and partition skew."""

import pyarrow as pa
from pyspark.sql import functions as F

from footfall.llm.frames import prepare_workers, with_group_totals
from tests.comparing import largest_share, rows_of


def test_workers_receive_long_texts_in_small_batches(spark):
    def count_rows_per_batch(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    @F.arrow_udf("long")
    def batch_rows(batch: pa.Array) -> pa.Array:
        return pa.repeat(len(batch), len(batch))

    session = spark.newSession()
    prepare_workers(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    for sizes_df in (
        texts_df.mapInArrow(count_rows_per_batch, "rows long"),
        texts_df.select(batch_rows("text")),
    ):
        assert max(rows_of(sizes_df)) < (40,)


def test_group_totals_handle_hot_key_without_partition_skew(
    spark, without_broadcast, settings
):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    totals_df = with_group_totals(skewed_df, ["key"], "id", size=("count(*)", "sum"))
    assert rows_of(totals_df, "id", "size") == [
        (row_id, 1 if row_id % 2 else 4500) for row_id in range(9000)
    ]
    assert largest_share(totals_df) < 1 / 5
