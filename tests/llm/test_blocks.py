"""Test corpus lookups with far more partitions than entries per block."""

from collections import Counter

import numpy as np
import pyarrow as pa

from footfall.llm import blocks
from footfall.llm.blocks import CombinerResult, CorpusLookup
from footfall.llm.frames import prepare_workers
from tests.comparing import rows_of

BLOCKS, NAMES, PARTITIONS = 60, 30_000, 400
SHARED_ENTRY_SCHEMA = pa.schema({"block": pa.int64(), "entry": pa.int64()})


def check_message_routing(spark, monkeypatch, get_block_keys):
    """Assert that lookups find the keys shared between blocks, and return the direct and relayed messages."""

    def build_entries(block):
        hashes = np.sort(get_block_keys(block["block"])).astype(np.uint64) * np.uint64(
            2**64 // NAMES
        )
        return hashes, {"name": hashes}

    def flag_duplicates(partition):
        _, inverse, counts = np.unique(
            partition["name"], return_inverse=True, return_counts=True
        )
        return counts[inverse] > 1

    def combine_duplicates(entries, runs):
        return CombinerResult(
            {"name": entries["name"][runs.firsts]},
            settled=runs.by_position(runs.sizes > 1),
        )

    def build_result(block, indices):
        return pa.table(
            [np.full(len(indices), block["block"]), indices], schema=SHARED_ENTRY_SCHEMA
        )

    def record_messages(lookup, messages_df):
        messages_by_route.append(rows_of(messages_df, "partition", "size"))
        return original_answered(lookup, messages_df)

    original_answered = CorpusLookup._answered
    messages_by_route = []
    monkeypatch.setattr(CorpusLookup, "_answered", record_messages)
    keys_by_block = [
        build_entries({"block": block})[0].tolist() for block in range(BLOCKS)
    ]
    counts = Counter(key for keys in keys_by_block for key in keys)
    expected = [
        (block, i)
        for block, keys in enumerate(keys_by_block)
        for i, key in enumerate(keys)
        if counts[key] > 1
    ]

    prepare_workers(spark)
    lookup = CorpusLookup(
        {"name": "<u8"}, build_entries, flag_duplicates, combine_duplicates
    )
    for direct_partitions in (PARTITIONS, PARTITIONS - 1):
        monkeypatch.setattr(blocks, "DIRECT_PARTITIONS", direct_partitions)
        assert (
            rows_of(
                lookup.ask(
                    spark.range(BLOCKS).toDF("block"),
                    PARTITIONS,
                    build_result,
                    SHARED_ENTRY_SCHEMA,
                )
            )
            == expected
        )
    return messages_by_route


def test_relays_return_same_results_with_fewer_messages(spark, monkeypatch):
    def sample_keys(block):
        return np.random.default_rng(block).choice(NAMES, 200, replace=False)

    direct, relayed = check_message_routing(spark, monkeypatch, sample_keys)
    assert len(relayed) < len(direct) / 5


def test_hot_key_is_sent_to_its_partition_once_per_relay(spark, monkeypatch):
    messages_by_route = check_message_routing(
        spark, monkeypatch, lambda block: [0, 100 + 400 * block]
    )
    assert [
        sum(size for partition, size in messages if partition == 0)
        for messages in messages_by_route
    ] == [BLOCKS, 3]
