"""Byte-level BPE in linear time, by backtracking from the longest matches of an Aho-Corasick automaton.

Merging by rank produces the only tokenisation of a piece of text in which every adjacent pair of tokens is
*compatible*: encoding the pair in isolation gives the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). No merges therefore need to run over the text. Bytes are stored as Latin-1 because the automaton
requires strings.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import islice, pairwise
from pathlib import Path
from sys import intern

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.frames import (
    carrying,
    prepare_workers,
    restore_columns,
    text_or_empty,
)
from footfall.llm.splitting import SPLIT_PATTERN, split_texts
from footfall.llm.words import iter_batch_slices

_MAX_FILE_BYTES = 64 << 20
_CACHE_MAX_ENTRIES = 340_000
_CACHE_RESULT_BYTES = 64
_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one base64 token and its rank per line) and its pre-tokenisation regex."""

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file. Its contents are broadcast, so executors do not need access to the file."""
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        return cls(Path(path).read_bytes(), pattern)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a ``decoded`` column with the ids decoded to bytes.

    Each row is encoded in full and independently, with no shuffle, so duplicate rows and null ids have no effect.
    Null or empty text produces no tokens, and special tokens are encoded as ordinary text. Other columns pass through
    unless their names collide with an output column. Empty input gives empty output.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> Iterator[list[pa.Array]]:
        for batch_slice in iter_batch_slices(texts):
            ids = codec.encode(texts[batch_slice])
            yield [ids, codec.decode(ids)] if round_trip else [ids]

    output_ddl = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return _apply_codec(
        docs, vocabulary, text_or_empty(F.col(text_column)), encode_batch, output_ddl
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, null if the array is null or has a null or unknown id."""

    def decode_batch(codec: Codec, ids: pa.Array) -> Iterator[list[pa.Array]]:
        return (
            [codec.decode(ids.slice(i, _DECODE_BATCH_ROWS))]
            for i in range(0, len(ids), _DECODE_BATCH_ROWS)
        )

    return _apply_codec(
        df, vocabulary, F.col(ids_column), decode_batch, "decoded binary"
    )


def _apply_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    column: Column,
    convert: Callable,
    output_ddl: str,
) -> DataFrame:
    """Apply ``convert`` to each Arrow batch of ``column`` and append the output columns, which it yields in chunks."""
    prepare_workers(df.sparkSession)
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    packed = carrying(df, given=column)
    output_schema = StructType.fromDDL(output_ddl)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(broadcast_vocabulary.value)
        for batch in batches:
            offset = 0
            for columns in convert(codec, batch["given"]):
                yield pa.record_batch(
                    [batch["row"].slice(offset, len(columns[0])), *columns],
                    ["row", *output_schema.names],
                )
                offset += len(columns[0])

    converted = packed.mapInArrow(
        convert_batches, StructType([packed.schema["row"], *output_schema])
    )
    return restore_columns(
        converted, **{name: F.col(name) for name in output_schema.names}
    )


@lru_cache(maxsize=1)
def _codec(vocabulary: Vocabulary) -> Codec:
    """Return the worker process's cached codec, so that its automaton and caches are reused across tasks."""
    return Codec(vocabulary)


class _BoundedCache(dict):
    """A memoisation cache that evicts its newer half when full, since frequent keys tend to appear early."""

    def __init__(
        self,
        compute: Callable,
        is_small: Callable[[object], bool] = lambda result: True,
    ):
        super().__init__()
        self._compute, self._is_small = compute, is_small

    def __missing__(self, key):
        result = self._compute(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            oldest_entries = dict(islice(self.items(), _CACHE_MAX_ENTRIES // 2))
            self.clear()
            self.update(oldest_entries)
        if self._is_small(result):
            self[key] = result
        return result


class Codec:
    """Encodes and decodes Arrow columns with one vocabulary. A token's id is its rank."""

    def __init__(self, vocabulary: Vocabulary):
        entries = filter(None, map(bytes.split, vocabulary.rank_lines.splitlines()))
        self._ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self._tokens: list[str | None] = [None] * (max(self._ranks.values()) + 1)
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._tokens[rank] = token
            self._automaton.add_word(token, (rank, len(token)))
        self._automaton.make_automaton()
        self._bytes = pa.array(
            [token and token.encode("latin-1") for token in self._tokens], pa.binary()
        )
        self._pattern = regex.compile(vocabulary.pattern)
        self._pieces = _BoundedCache(
            self._encode_piece, lambda ids: len(ids) <= _CACHE_RESULT_BYTES
        )
        self._history = cache(self._merge_history)
        self._compatible = _BoundedCache(self._stay_apart)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed = [
            b"".join(map(self._pieces.__getitem__, pieces))
            for pieces in split_texts(texts, self._pattern)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            (np.cumsum([0, *map(len, packed)]) // ids.itemsize).astype(np.int32), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self._bytes)))
        offsets = np.concatenate(
            [[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        ).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets,
            self._bytes.take(pc.if_else(in_range, flat, None)),
            mask=ids.is_null(),
        )
        return pc.binary_join(tokens, pa.scalar(b""))

    def _encode_piece(self, text: str) -> bytes:
        """Encode a piece by taking the longest token compatible with the previous one, backtracking if there is none.

        Only one compatible path leads to any position, so a failed match is never retried.
        """
        piece = text.encode().decode("latin-1")
        if piece in self._ranks:
            return array("i", [self._ranks[piece]]).tobytes()
        candidates = [[] for _ in piece]
        for match_end, match in self._automaton.iter(piece):
            candidates[match_end + 1 - match[1]].append(match)
        ids = array("i")
        pos = 0
        end = len(piece)
        compatible = self._compatible
        while pos < end:
            if not candidates[pos]:
                pos -= len(self._tokens[ids.pop()])
                continue
            token_id, length = candidates[pos].pop()
            if compatible[ids[-1] << 32 | token_id] if pos else self._history(token_id):
                ids.append(token_id)
                pos += length
        return ids.tobytes()

    def _merge_history(self, token_id: int) -> tuple[tuple[float, str, str], ...]:
        """Return the merge steps that build a token, each as (next merge rank, first part, last part).

        The result is empty if the token is unreachable by merging.
        """
        parts, history = list(self._tokens[token_id]), []
        while True:
            merges = (
                (self._ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            rank, pos = min(merges, default=(math.inf, 0))
            history.append((rank, intern(parts[0]), intern(parts[-1])))
            if rank == math.inf:
                return tuple(history) if len(parts) == 1 else ()
            parts[pos : pos + 2] = [self._tokens[rank]]

    def _stay_apart(self, packed_pair: int) -> bool:
        """Return whether two tokens, packed as 32-bit ids, are compatible: no merge crosses their boundary."""
        left_history, right_history = map(self._history, divmod(packed_pair, 1 << 32))
        i = j = 0
        while right_history:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            # Ties in rank are broken in favour of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                break
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
        return False
