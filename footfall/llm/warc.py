"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder containing ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each record ID to
its bundle, frame and offset within that frame. Tasks access bundles directly, so the folder must be on a file system
supported by pyarrow. Bundles are written to a staging directory, and only those from task attempts that Spark accepted
are committed to ``bundles``, so readers never see duplicates from other attempts. The index is written last.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.frames import (
    prepare_workers,
    text_or_empty,
    with_group_totals,
    workspace,
)
from footfall.llm.seekable import SeekableReader, SeekableWriter
from footfall.llm.words import iter_batch_slices
from footfall.operators.joins import get_shuffle_partitions
from footfall.sources.folders import Folder, ManagedFolder
from footfall.sources.staging import Materializer
from footfall.sources.tables import create_table

_INDEX = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORDS = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INDEX_BATCH_ROWS = 10_000


def write_archive(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 256 << 20,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder and return the archive index.

    Payloads are UTF-8 encoded, and those of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ID becomes a response record, and the rest become revisit records that reference it and store no payload. Records
    are timestamped with ``captured_at``, which defaults to the current time.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Rows with a null ID are always responses. Record IDs are derived from the page ID and payload, so
    duplicate rows produce duplicate records. Oversized pages are never split; the frame grows to fit. Other columns
    are ignored, and empty input produces an archive with no bundles.
    """
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists already")
    payload = text_or_empty(F.col(html_column)).cast("binary")
    rows = pages.select(
        F.col(id_column).cast("long"), F.col(url_column).cast("string"), payload
    )
    rows = rows.toDF("id", "url", "payload").withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    staging = ManagedFolder(folder, "_drafts")
    write_partition = partial(
        _write_bundles,
        uri=staging.uri(),
        date=date,
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
        level=level,
    )
    prepare_workers(pages.sparkSession)
    with workspace(pages.sparkSession) as materialize:
        revisits = _find_revisits(
            rows.where(F.length("payload") >= min_revisit_bytes), materialize
        )
        records = rows.join(revisits, ["id", "content"], "left")
        index = materialize(
            records.mapInArrow(write_partition, from_arrow_schema(_INDEX))
        )
        bundles = (
            index.select("bundle").distinct().repartition(get_shuffle_partitions(index))
        )
        bundles.mapInArrow(
            partial(_move_bundles, source=staging.uri(), target=folder.uri()),
            bundles.schema,
        ).count()
        staging.remove()
        return create_table(index, folder / "index")


def read_index(folder: Folder) -> DataFrame:
    """Read the archive index: ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset`` within the frame."""
    return folder.spark.read.schema(from_arrow_schema(_INDEX)).parquet(
        (folder / "index").path
    )


def read_archive(folder: Folder, where: Column | None = None) -> DataFrame:
    """Read archive records, optionally filtered by a predicate on the index. Frames with no matches are skipped.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest``
    (base32 SHA-1) and, for revisits, the original page and record IDs in ``refers_to`` and ``refers_to_record``.
    Revisits report the size and digest of the full payload but have a null ``payload``. A digest mismatch raises an
    error.
    """
    prepare_workers(folder.spark)
    index = read_index(folder) if where is None else read_index(folder).where(where)
    # Index rows are small but trigger large reads, so set the partition count explicitly rather than by data size.
    partitioned = index.repartition(get_shuffle_partitions(index), "bundle", "frame")
    frames = partitioned.groupBy("bundle", "frame").agg(
        F.sort_array(F.collect_list("offset")).alias("offsets")
    )
    read_partition = partial(_read_frames, uri=folder.uri())
    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS)
    )


def _find_revisits(rows: DataFrame, keep: Materializer) -> DataFrame:
    """Map duplicate pages to the smallest ID with the same content (``original``), without shuffling payloads."""
    digests = keep(rows.where("id IS NOT NULL").select("id", "content"))
    grouped = with_group_totals(digests, ["content"], "id", original=("min(id)", "min"))
    return keep(grouped.where("original < id").distinct())


def _resolve_bundle_dir(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(f"{uri}/bundles".replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_bundle_dir(uri)
    pages = (
        page
        for batch in batches
        for chunk in iter_batch_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for first_page in pages:
        fs.create_dir(path)
        name, entries = f"{uuid.uuid4().hex}.warc.zst", []
        with fs.open_output_stream(f"{path}/{name}", compression=None) as file:
            writer = SeekableWriter(file, frame_bytes, level)
            for page in chain([first_page], pages):
                entry = (
                    _record_id(page["id"], page["content"]),
                    page["id"],
                    name,
                    *writer.add(_serialize_record(page, date)),
                )
                entries.append(dict(zip(_INDEX.names, entry)))
                if file.tell() >= bundle_bytes:
                    break
                if len(entries) == _INDEX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX)
                    entries = []
            writer.finish()
        yield pa.RecordBatch.from_pylist(entries, _INDEX)


def _move_bundles(
    batches: Iterable[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Move the listed bundles from ``source`` to ``target``, skipping any moved by an earlier task attempt."""
    (fs, source_dir), (_, target_dir) = _resolve_bundle_dir(
        source
    ), _resolve_bundle_dir(target)
    for batch in batches:
        fs.create_dir(target_dir)
        for name in batch["bundle"].to_pylist():
            if fs.get_file_info(f"{target_dir}/{name}").type == FileType.NotFound:
                fs.move(f"{source_dir}/{name}", f"{target_dir}/{name}")
        yield batch


def _read_frames(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_bundle_dir(uri)
    requested_frames = (frame for batch in batches for frame in zip(*batch.columns))
    for bundle, frames in groupby(requested_frames, itemgetter(0)):
        with fs.open_input_file(f"{path}/{bundle.as_py()}") as file:
            reader = SeekableReader(file)
            for _, frame_index, offsets in frames:
                frame = reader.frame(frame_index.as_py())
                yield pa.RecordBatch.from_pylist(
                    [_parse_record(frame, offset) for offset in offsets.as_py()],
                    _RECORDS,
                )


def _record_id(page_id: int | None, content: bytes) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{content.hex()}").urn


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_record_id(page['id'], page['content'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            f"<{_record_id(page['original'], page['content'])}>" if is_revisit else None
        ),
        "Page-ID": page["id"],
        "Refers-To-Page-ID": page["original"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(frame: bytes, offset: int) -> dict:
    fields, block_start = _parse_header(frame, offset, "WARC/1.1")
    http_fields, payload_start = _parse_header(frame, block_start, "HTTP/1.1 200 OK")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    payload = (
        None
        if is_revisit
        else frame[payload_start : block_start + int(fields["Content-Length"])]
    )
    if not is_revisit and _payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "refers_to_record": (
            fields["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        "payload_bytes": (
            int(http_fields["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": payload,
    }


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(
    frame: bytes, start: int, expected: str
) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields and the offset of the body."""
    end = frame.index(_BLANK_LINE, start)
    first_line, *lines = frame[start:end].decode().split("\r\n")
    if first_line != expected:
        raise ValueError(f"Expected {expected!r} at offset {start} of a frame")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)
