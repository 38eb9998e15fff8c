"""Write web pages to compressed WARC archives and read archives in byte-range splits."""

import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nestlake.llm.corpus import text_or_empty
from nestlake.llm.warc_records import (
    WarcRecord,
    compress_record,
    compute_payload_digest,
    iter_records_in_range,
    parse_message,
)
from nestlake.llm.workers import ensure_empty_folder, open_file, open_atomic_output
from nestlake.operators.joins import salted_join
from nestlake.operators.partitioning import task_count
from nestlake.sources.landing import list_files
from nestlake.storage import Location
from nestlake.workspace import stage

BYTES_PER_FILE = 1 << 30
BYTES_PER_SPLIT = 32 << 20

_BYTES_PER_BATCH = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    bytes_per_file: int = BYTES_PER_FILE,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to the empty ``folder`` and return the file count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    a response record, and the rest are revisit records with no payload that reference it in ``Refers-To-Page-Id``.

    Null html becomes an empty payload, payloads are never truncated, and a null url becomes ``about:blank``.
    Pages with a null id and duplicates of a response row are also written as responses; duplicate rows share
    a record id. Other columns are ignored, and empty input produces no files.
    """
    folder_uri = ensure_empty_folder(pages_df.sparkSession, folder).uri
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_gzip_member(page.as_py(), warc_date)
            for batch in batches
            for page in batch.to_struct_array()
        )
        for file_index, first_member in enumerate(members):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:05d}.warc.gz"
            )
            with open_atomic_output(folder_uri, file_name) as file:
                for member in itertools.chain([first_member], members):
                    file.write(member)
                    if file.tell() >= bytes_per_file:
                        break
            yield pa.record_batch({"file": [file_name]})

    payload = text_or_empty("html").cast("binary")
    payloads_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    records_df = payloads_df.join(
        _find_revisits(payloads_df, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    return records_df.drop("digest").mapInArrow(write_partition, "file string").count()


def read_warc(
    spark: SparkSession, folder: str, bytes_per_split: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under ``folder`` in parallel, without requiring an index.

    Returns ``file_path``, ``offset``, the WARC ``headers`` and ``http_headers`` keyed by lowercase name,
    the raw ``payload``, and ``payload_digest``. The digest is computed from the payload or, for a revisit,
    taken from its header. For non-HTTP records, the payload is the entire block. A folder with no
    records returns no rows. A corrupt file fails the job to prevent silent data loss.
    """
    folder_uri = Location(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            path = split["file_path"]
            file_size = split["size_bytes"]
            start = split["start"]
            with io.BufferedReader(open_file(folder_uri, path), 1 << 20) as file:
                yield from _iter_record_batches(
                    path,
                    iter_records_in_range(
                        file, file_size, start, min(start + bytes_per_split, file_size)
                    ),
                )

    files_df = list_files(spark, folder).where(
        F.col("file_path").endswith(".warc.gz") & (F.col("size_bytes") > 0)
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(bytes_per_split))
    )
    splits_df = files_df.select("file_path", "size_bytes", split_starts.alias("start"))
    repartitioned_df = splits_df.repartition(task_count(spark), "file_path", "start")
    return repartitioned_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``. Shuffles digests, not payloads, and salts skewed keys."""
    eligible_df = payloads_df.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests_df = stage(eligible_df.drop("payload"))
    originals_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates_df = salted_join(
        digests_df, stage(originals_df.where("n > 1")), ["digest"], counted_in="n"
    )
    return stage(
        duplicates_df.where("page_id > original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )


def _build_gzip_member(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = compute_payload_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page["page_id"],
    }
    if not original:
        return compress_record(headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Target-URI": _escape_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-Id": original["page_id"],
    }
    return compress_record(
        headers | revisit_headers, _HTTP_HEADER_TEMPLATE % len(payload)
    )


def _escape_target_uri(page: dict) -> str:
    """Percent-encode whitespace and control characters in the URL so that it cannot terminate its header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _make_record_id(page: dict, digest: str) -> str:
    """Derive a deterministic id from the page, so revisits can reference their response and retries are idempotent."""
    name = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _iter_record_batches(
    file_path: str, records: Iterable[WarcRecord]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for offset, end, headers, block in records:
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = parse_message(block) if is_http else ({}, block)
        digest = (
            headers.get("warc-payload-digest")
            if headers.get("warc-type") == "revisit"
            else compute_payload_digest(payload)
        )
        rows.append(
            dict(
                zip(
                    _RECORD_SCHEMA.names,
                    (file_path, offset, headers, http_headers, payload, digest),
                )
            )
        )
        buffered_bytes += end - offset + len(block)
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
