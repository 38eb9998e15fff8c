"""Test WARC round trips and reads across arbitrary split boundaries. The pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow.parquet as pq
import pytest

from nestlake import llm
from nestlake.llm.warc import read_warc, write_warc
from nestlake.llm.warc_records import (
    CorruptArchiveError,
    compress_record,
    iter_records_in_range,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, table
from tests.support.compare import assert_rows

PAGE_COLUMNS = "page_id bigint, url string, html string"


def read_record_blocks(archive: bytes, split_size: int) -> list[bytes]:
    size = len(archive)
    ranges = (
        (start, min(start + split_size, size)) for start in range(0, size, split_size)
    )
    return [
        record.block
        for bounds in ranges
        for record in iter_records_in_range(io.BytesIO(archive), size, *bounds)
    ]


def reference_records(pages) -> list[tuple]:
    records = []
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                pid
                for pid, body in pages
                if pid is not None and (body or "") == (html or "")
            ),
            default=0,
        )
        type_and_ref = (
            ("revisit", original_id)
            if page_id is not None and page_id > original_id
            else ("response", None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records


@pytest.mark.parametrize("split", [1, 2, 3, 50, 1000, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(split):
    nested = compress_record({"WARC-Type": "resource"}, b"inner") * 3
    blocks = [
        b"first",
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        nested,
        b"\r\n\r\nWARC/1.1\r\n",
        nested,
    ]
    # Level 0 stores the blocks uncompressed, so the file contains many false-positive record boundaries.
    archive = b"".join(
        compress_record({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert read_record_blocks(archive, split) == blocks


def test_reads_record_with_nested_archive_across_splits():
    rng = random.Random(8)
    nested = b"".join(compress_record({}, rng.randbytes(900)) for _ in range(300))
    blocks = [b"before", nested, b"after"]
    assert (
        read_record_blocks(
            b"".join(compress_record({}, block, level=0) for block in blocks), 40_000
        )
        == blocks
    )


@pytest.mark.parametrize("split", [7, 64, 10**6])
def test_raises_on_corrupt_archive(split):
    # The archives are corrupted on purpose.
    archive = b"".join(
        compress_record({}, generate_prose(seed, 9).encode()) for seed in range(9)
    )
    for corrupt_archive in (
        archive[:-5],
        archive[:400] + archive[401:],
        b"junk" + archive,
    ):
        with pytest.raises(CorruptArchiveError):
            read_record_blocks(corrupt_archive, split)


def test_payloads_and_revisits_round_trip_with_small_files_and_splits(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000),
        *(generate_prose(seed % 20) for seed in range(60)),
        "one",
        "one",
    ]
    pages_df = table(
        spark,
        [(n, f"http://a.example/{n} é\r\nX: y", html) for n, html in enumerate(htmls)],
        PAGE_COLUMNS,
    )
    n_files = write_warc(
        pages_df, str(tmp_path), min_revisit_bytes=4, bytes_per_file=9000
    )
    assert n_files == len(list(tmp_path.iterdir())) > 3
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.iterdir()
    )

    records = read_warc(spark, str(tmp_path), bytes_per_split=2500).collect()
    by_id = {record.headers["warc-record-id"]: record for record in records}
    assert len(records) == len(by_id) == len(htmls)
    assert (
        sum(
            record.headers["warc-type"] == "revisit" and not record.payload
            for record in records
        )
        == 40
    )
    for record in records:
        page_id = int(record.headers["page-id"])
        assert (
            by_id.get(record.headers.get("warc-refers-to"), record).payload
            == (htmls[page_id] or "").encode()
        )
        assert (
            record.headers["warc-target-uri"]
            == f"http://a.example/{page_id}%20é%0D%0AX:%20y"
        )


@pytest.mark.parametrize(
    "pages",
    [
        [],
        [
            (5, None),
            (2, ""),
            (9, "x"),
            (9, "x"),
            (4, "x"),
            (4, "x"),
            (None, "x"),
            (9, "y"),
            (None, "z"),
        ],
    ],
)
def test_handles_nulls_duplicates_and_empty_table(spark, tmp_path, pages):
    rows = [(page_id, None, html) for page_id, html in pages]
    table(spark, rows, PAGE_COLUMNS).write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows(llm.archived_pages(spark, str(tmp_path)), reference_records(pages))


def test_sample_pages_match_reference(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pydict()
    assert_rows(
        llm.archived_pages(spark, sample_dir),
        reference_records(list(zip(pages["page_id"], pages["html"]))),
    )
