"""Tests for reading and writing WARC bundles. All pages and URLs are synthetic."""

import base64
import hashlib
import random
import re
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.sql import functions as F

from footfall.llm import queries, warc
from footfall.llm.warc import read_archive, write_archive
from footfall.sources.shop import table_path
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpora import table, inject_task_failures

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
# A payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "é🎁\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    (
        page_id,
        f"https://example.com/{page_id}",
        f"<p>{page_id if page_id % 3 else 'copy'}</p>" * 40,
    )
    for page_id in range(300)
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def decompress_bundles(bundle_paths):
    compressed = b"".join(path.read_bytes() for path in bundle_paths)
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )


def test_round_trip_query_returns_metadata_for_every_page(spark, corpus):
    pages = rows_of(
        queries.read_corpus_table(spark, corpus, "pages"), "page_id", "html"
    )
    expected = [
        (page_id, len(html.encode()), digest(html), "response", None)
        for page_id, html in pages
    ]
    assert rows_of(queries.warc_round_trip(spark, corpus)) == expected


def test_round_trip_query_handles_many_duplicate_pages(
    spark, folder, without_broadcast
):
    rng = random.Random(1)
    bodies = [
        None,
        "",
        " ",
        WARC_LIKE_PAYLOAD,
        *[f"<p>{i}</p>" for i in range(150)],
        *["<p>common</p>"] * 80,
    ]
    pages = {
        page_id: rng.choice(bodies) for page_id in rng.sample(range(-500, 500), 400)
    }
    pages_df = table(
        spark, PAGE_SCHEMA, [(page_id, "u", html) for page_id, html in pages.items()]
    )
    pages_df.write.parquet(table_path(folder.path, "pages"))
    assert rows_of(queries.warc_round_trip(spark, folder.path)) == sorted(
        (page_id, len((pages[page_id] or "").encode()), digest(pages[page_id]), *record)
        for page_id, record in brute_force.classify_revisits(pages).items()
    )


def test_edge_case_pages_round_trip_and_revisits_refer_to_lowest_id(spark, folder):
    large_html = "x" * 5_000_000
    folder = folder / "a name with 100% odd signs?"
    pages = [
        (None, "u", WARC_LIKE_PAYLOAD),
        (5, None, WARC_LIKE_PAYLOAD),
        (-1, "a b\r\né", WARC_LIKE_PAYLOAD),
    ]
    pages += [(2, "u", None), (3, "u", ""), (4, "u", large_html)]
    write_archive(table(spark, PAGE_SCHEMA, pages + pages[1:2]), folder)
    records_df = read_archive(folder)
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert rows_of(records_df, *columns) == [
        (
            None,
            "u",
            "response",
            None,
            41,
            digest(WARC_LIKE_PAYLOAD),
            WARC_LIKE_PAYLOAD.encode(),
        ),
        (
            -1,
            "a%20b%0D%0A%C3%A9",
            "response",
            None,
            41,
            digest(WARC_LIKE_PAYLOAD),
            WARC_LIKE_PAYLOAD.encode(),
        ),
        (2, "u", "response", None, 0, digest(""), b""),
        (3, "u", "revisit", 2, 0, digest(""), None),
        (
            4,
            "u",
            "response",
            None,
            len(large_html),
            digest(large_html),
            large_html.encode(),
        ),
        *[(5, "about:blank", "revisit", -1, 41, digest(WARC_LIKE_PAYLOAD), None)] * 2,
    ]
    record_ids = dict(rows_of(records_df, "page_id", "record_id"))
    assert all(
        record_ids[page_id] == record_id
        for page_id, record_id in rows_of(records_df, "refers_to", "refers_to_record")
        if record_id
    )
    with pytest.raises(FileExistsError):
        write_archive(table(spark, PAGE_SCHEMA, pages), folder)


def test_bundles_are_standard_zstd_and_record_lookup_reads_one_frame(
    spark, folder, without_broadcast
):
    warc_date = datetime(2024, 3, 10, 12, tzinfo=timezone.utc)
    index_df = write_archive(
        table(spark, PAGE_SCHEMA, PAGES),
        folder,
        warc_date,
        frame_bytes=4000,
        bundle_bytes=3000,
    )
    bundle_paths = list(Path(folder.path).glob("bundles/*.warc.zst"))
    decompressed = decompress_bundles(bundle_paths)
    offset = record_count = 0
    while offset < len(decompressed):
        header = re.compile(
            rb"WARC/1\.1\r\n(?:.+\r\n)*?Content-Length: (\d+)\r\n\r\n"
        ).match(decompressed, offset)
        offset = header.end() + int(header[1]) + 4
        record_count = record_count + 1
        assert (
            b"WARC-Date: 2024-03-10T12:00:00Z" in header[0]
            and decompressed[offset - 4 : offset] == b"\r\n\r\n"
        )
    assert record_count == len(PAGES) and len(bundle_paths) > 3

    target = index_df.filter("frame > 0 AND page_id % 3 > 0").first()
    for path in bundle_paths:
        # Deliberately corrupt the first frame of every bundle.
        path.write_bytes(bytes(50) + path.read_bytes()[50:])
    (record,) = read_archive(folder, F.col("record_id") == target.record_id).collect()
    assert record.payload == PAGES[target.page_id][2].encode()
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(folder).collect()


def test_task_retries_are_idempotent_and_small_payloads_skip_deduplication(
    spark, folder
):
    write_archive(
        inject_task_failures(table(spark, PAGE_SCHEMA, PAGES).select(*PAGE_SCHEMA)),
        folder,
        min_revisit_bytes=441,
    )
    assert rows_of(read_archive(folder), "page_id", "url", "string(payload)") == PAGES


def test_bundles_from_failed_task_attempts_are_not_committed(
    spark, folder, monkeypatch
):
    write_bundles = warc._write_bundles

    def fail_after_write(batches, **kwargs):
        yield from write_bundles(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    monkeypatch.setattr(warc, "_write_bundles", fail_after_write)
    write_archive(table(spark, PAGE_SCHEMA, PAGES), folder)
    assert decompress_bundles(Path(folder.path).rglob("*.warc.zst")).count(
        b"WARC/1.1\r\n"
    ) == len(PAGES)


def test_empty_input_produces_empty_archive(spark, folder):
    assert (
        write_archive(table(spark, PAGE_SCHEMA, []), folder).count()
        == read_archive(folder).count()
        == 0
    )
