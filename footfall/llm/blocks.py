"""Blocks of tokenised text and corpus-wide lookups of their n-grams.

Shuffling one row per n-gram would move many times the size of the corpus. Instead, each block deduplicates its n-grams,
sends each hash partition its entries as one packed request row (a *parcel*), and receives a boolean result per entry.
A partition therefore sees an n-gram only once per block, however frequent it is.

The partition count grows with the corpus while the block size is fixed, so at a few terabytes a request would hold a
single entry. Well before that point, requests are routed through *relays*: intermediate combiners that each collect one
hash range from many blocks, deduplicate it and forward it as a block would. Each stage then has a fan-out of only the
square root of the partition count, and an n-gram present in every block reaches its partition only once per relay.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from footfall.operators.joins import get_shuffle_partitions

TOKEN_COLUMNS = {"vocabulary": pa.binary(), "codes": pa.binary()}
# Up to this many partitions, a request's payload outweighs its metadata even without relays.
DIRECT_PARTITIONS = 16_384

Block = Mapping[str, Any]
Entries = Mapping[str, np.ndarray]

_REPLY_COLUMNS = "block long, first long, answers binary"


@dataclass(frozen=True)
class Tokens:
    """A dictionary-encoded sequence of words."""

    vocabulary: list[bytes]
    codes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Split texts on ASCII whitespace and return the concatenated tokens and each text's word count."""
        pieces = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.greater(pc.binary_length(pieces.values), 0)
        words = (
            pieces.values.filter(is_nonempty)
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        word_offsets = np.concatenate(
            [[0], np.cumsum(is_nonempty.to_numpy(zero_copy_only=False))]
        )
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(vocabulary, words.indices.to_numpy()), np.diff(
            word_offsets[pieces.offsets.to_numpy()]
        )

    @classmethod
    def of(cls, block: Block) -> Tokens:
        byte_planes = np.frombuffer(
            zstandard.decompress(block["codes"]), np.uint8
        ).reshape(4, -1)
        return cls(
            zstandard.decompress(block["vocabulary"]).split(b" "),
            byte_planes.T.copy().view("<i4").ravel(),
        )

    def columns(self) -> dict[str, bytes]:
        """Serialise to ``TOKEN_COLUMNS``. Codes are split into byte planes so that their high bytes compress well."""
        byte_planes = self.codes.astype("<i4").view(np.uint8).reshape(-1, 4).T
        return {
            "vocabulary": zstandard.compress(b" ".join(self.vocabulary), 1),
            "codes": zstandard.compress(byte_planes.tobytes(), 1),
        }

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the 64-bit hash of each word in the sequence."""
        vocabulary_hashes = map(xxh3_64_intdigest, self.vocabulary, repeat(seed))
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]

    def take(self, positions: np.ndarray) -> Tokens:
        codes = self.codes[positions]
        used = np.bincount(codes, minlength=len(self.vocabulary)) > 0
        return Tokens(
            [self.vocabulary[code] for code in np.flatnonzero(used).tolist()],
            (np.cumsum(used) - 1)[codes],
        )


class HashRuns(NamedTuple):
    """Runs of equal hashes: the sort ``order`` of the positions, and the runs' offsets (``heads``) and ``sizes``."""

    order: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashRuns:
        """Group equal hashes into runs, sorted by hash and then by position.

        The position replaces the lowest bits of the sort key, which is several times faster than ``argsort``.
        Hashes that differ only in those bits may interleave and be split into several runs each.
        """
        low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
        order = (
            np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64))
            & low_bits
        ).view(np.int64)
        run_starts = np.flatnonzero(changes(hashes[order]))
        return cls(order, run_starts, np.diff(run_starts, append=len(hashes)))

    @property
    def firsts(self) -> np.ndarray:
        """The earliest position of each run."""
        return self.order[self.heads]

    def by_position(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per run into one value per original position."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = np.repeat(values, self.sizes)
        return expanded


class CombinerResult(NamedTuple):
    """The combined ``entries`` a relay forwards, and a ``settled`` mask of input entries already known to match."""

    entries: Entries
    settled: np.ndarray | bool = False


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def build_blocks(
    rows: DataFrame,
    block_bytes: int,
    build: Callable[[pa.Table], list[Block]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``build`` to chunks of about ``block_bytes`` of ``text`` and add a ``block`` id. Texts are never split.

    The result must be materialised before use so that block ids stay stable across task retries.
    """

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk, bytes_left = [], block_bytes
        for batch in batches:
            while len(batch):
                end_offsets = np.cumsum(
                    pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
                )
                stop = min(
                    int(np.searchsorted(end_offsets, bytes_left)) + 1, len(batch)
                )
                chunk = [*chunk, batch[:stop]]
                batch = batch[stop:]
                bytes_left = bytes_left - end_offsets[stop - 1]
                if bytes_left <= 0:
                    yield chunk
                    chunk, bytes_left = [], block_bytes
        if chunk:
            yield chunk

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.RecordBatch.from_pylist(
                build(pa.Table.from_batches(chunk)), schema
            )

    return rows.mapInArrow(iter_blocks, from_arrow_schema(schema)).withColumn(
        "block", F.monotonically_increasing_id()
    )


@dataclass(frozen=True)
class CorpusLookup:
    """A distributed lookup of each block's n-grams against the whole corpus.

    ``entries`` returns a block's sorted n-gram hashes, which determine their partitions, and one array for each of the
    ``fields``. ``answer`` receives one partition's entries from all blocks and returns a boolean per entry.

    Within a partition, the ``name`` field identifies an n-gram. ``combine`` receives a relay's entries and their runs,
    one per n-gram and sorted by the fields, and reduces each run to one entry. If that matches, the whole run matches.
    """

    fields: Mapping[str, str]
    entries: Callable[[Block], tuple[np.ndarray, Entries]]
    answer: Callable[[Entries], np.ndarray]
    combine: Callable[[Entries, HashRuns], CombinerResult]

    def ask(
        self,
        blocks: DataFrame,
        num_partitions: int,
        build_result: Callable[[Block, np.ndarray], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Run the lookup and apply ``build_result`` to each materialised block and its matched entry indices."""

        def process_replies(block: pa.Table, replies: pa.Table) -> pa.Table:
            return build_result(block.to_pylist()[0], _get_matched_indices(replies))

        if num_partitions <= DIRECT_PARTITIONS:
            replies = self._answered(self._sent(blocks, num_partitions))
        else:
            replies = self._relayed(blocks, num_partitions)
        cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
        return cogrouped.applyInArrow(process_replies, from_arrow_schema(schema))

    def _sent(self, blocks: DataFrame, num_partitions: int) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_pylist():
                    hashes, entries = self.entries(block)
                    yield self._parcels(
                        block["block"],
                        {**entries, "route": hashes >> np.uint64(32)},
                        num_partitions,
                    )

        return blocks.mapInArrow(build_requests, self._parcel_columns)

    def _answered(self, requests: DataFrame) -> DataFrame:
        def evaluate_partition(partition_requests: pa.Table) -> pa.Table:
            return _build_replies(
                partition_requests, self.answer(self._contents(partition_requests))
            )

        return requests.groupBy("partition").applyInArrow(
            evaluate_partition, _REPLY_COLUMNS
        )

    def _relayed(self, blocks: DataFrame, num_partitions: int) -> DataFrame:
        """Compute the same replies as the direct lookup using a two-stage shuffle.

        Each relay serves as many blocks as there are hash ranges, so its input is about the size of one block.
        """
        num_ranges = math.isqrt(num_partitions - 1) + 1
        routed = replace(self, fields={**self.fields, "route": "<u4"})
        num_relays = max(math.ceil(blocks.count() / num_ranges), 1)
        relay_id = F.expr(
            f"partition * {num_relays} + pmod(xxhash64(block), {num_relays})"
        )
        requests_by_relay = (
            routed._sent(blocks, num_ranges)
            .withColumn("relay", relay_id)
            .groupBy("relay")
        )

        # Sort requests by block so that the forward and reply passes agree, regardless of shuffle order.
        def unpack_and_group(requests: pa.Table) -> tuple[Entries, HashRuns]:
            entries = routed._contents(requests.sort_by("block"))
            order = np.lexsort(
                [
                    entries[name]
                    for name in reversed(dict.fromkeys(["route", "name", *self.fields]))
                ]
            )
            run_starts = np.flatnonzero(
                changes(entries["route"][order], entries["name"][order])
            )
            return entries, HashRuns(
                order, run_starts, np.diff(run_starts, append=len(order))
            )

        def combine_requests(requests: pa.Table) -> pa.Table:
            entries, runs = unpack_and_group(requests)
            combined = {
                **self.combine(entries, runs).entries,
                "route": entries["route"][runs.firsts],
            }
            return pa.Table.from_batches(
                [self._parcels(requests["relay"][0].as_py(), combined, num_partitions)]
            )

        def fan_out_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
            entries, runs = unpack_and_group(requests)
            is_match = np.zeros(len(runs.heads), bool)
            is_match[_get_matched_indices(replies)] = True
            return _build_replies(
                requests.sort_by("block"),
                runs.by_position(is_match) | self.combine(entries, runs).settled,
            )

        replies = self._answered(
            requests_by_relay.applyInArrow(combine_requests, self._parcel_columns)
        )
        return requests_by_relay.cogroup(replies.groupBy("block")).applyInArrow(
            fan_out_replies, _REPLY_COLUMNS
        )

    @property
    def _parcel_columns(self) -> str:
        return ", ".join(
            [
                "partition long, block long, first long, size long",
                *map("{} binary".format, self.fields),
            ]
        )

    def _parcels(
        self, sender_id: int, entries: Entries, num_partitions: int
    ) -> pa.RecordBatch:
        """Pack entries into one request per partition. They must be sorted by ``route``, the hash's upper 32 bits."""
        partition = (
            entries["route"].astype(np.uint64) * np.uint64(num_partitions)
            >> np.uint64(32)
        ).view(np.int64)
        starts = np.flatnonzero(changes(partition))
        sizes = np.diff(starts, append=len(partition))
        metadata = {
            "partition": partition[starts],
            "block": np.full(len(starts), sender_id),
            "first": starts,
            "size": sizes,
        }
        payload = {
            name: _pack_arrays(entries[name].astype(dtype), sizes)
            for name, dtype in self.fields.items()
        }
        return pa.record_batch(metadata | payload)

    def _contents(self, requests: pa.Table) -> Entries:
        return {
            name: _unpack_arrays(requests[name], dtype)
            for name, dtype in self.fields.items()
        }


def hash_partitions(blocks: DataFrame, entries: int, partition_entries: int) -> int:
    """Return a partition count giving at most about ``partition_entries`` entries each, and a few per task."""
    return max(
        math.ceil(entries / partition_entries), 3 * get_shuffle_partitions(blocks)
    )


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def _build_replies(requests: pa.Table, is_match: np.ndarray) -> pa.Table:
    """Pack match flags into one reply per request, keyed by sender. Requests with no matches get no reply."""
    sizes = requests["size"].to_numpy()
    replies = requests.select(["block", "first"]).append_column(
        "answers", _pack_arrays(is_match, sizes)
    )
    return replies.filter(np.logical_or.reduceat(is_match, np.cumsum(sizes) - sizes))


def _get_matched_indices(replies: pa.Table) -> np.ndarray:
    """Return the indices of a sender's matched entries."""
    indices = expand_ranges(
        replies["first"].to_numpy(), pc.binary_length(replies["answers"]).to_numpy()
    )
    return indices[_unpack_arrays(replies["answers"], "?")]


def _pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialise consecutive array slices of the given ``sizes`` as byte strings."""
    offsets = (np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())],
    )


def _unpack_arrays(strings: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(strings.to_numpy()), kind)
