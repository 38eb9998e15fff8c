"""Read and write a corpus as binary token id files with Elias-Fano encoded document boundaries.

Each file starts with the concatenated token ids of its documents, stored as 2-byte little-endian integers
(4-byte for a large vocabulary), so a trainer can memory-map it from offset 0. The boundaries, the ascending
doc ids and a footer follow. A ``manifest`` table in the same folder lists the files and is written last.
"""

import itertools
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm.corpus import text_or_empty
from nestlake.llm.elias_fano import EliasFanoReader, encode_ascending
from nestlake.llm.encoding import ID_TYPE, broadcast_encoder
from nestlake.llm.offsets import with_cumulative_offset
from nestlake.llm.workers import (
    iter_bounded_slices,
    ensure_empty_folder,
    open_file,
    open_atomic_output,
)
from nestlake.operators.partitioning import task_count
from nestlake.storage import Location
from nestlake.workspace import stage

TOKENS_PER_FILE = 1 << 28

# Cap the documents per file because the writer buffers a file's boundaries in memory.
_DOCS_PER_FILE = 1 << 20
_TOKENS_PER_READ = 1 << 22

# Footer fields: byte sizes of the token id, boundary and doc id sections; bytes per token id; magic bytes.
_FOOTER_FORMAT = "<QIIB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"EFTOKEN1"
_FILE_STATS_SCHEMA = "file string, task int, n_docs bigint, n_tokens bigint"


class _EncodedBatch(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to the empty ``folder`` in ascending ``doc_id`` order.

    Each task streams a range of doc ids to its own files, rolling over after reaching ``tokens_per_file``.

    A null or empty text produces only ``end_id``, and a document is never split across files. Null ids
    sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns
    are ignored, and empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    folder_uri = ensure_empty_folder(spark, folder).uri
    shared_encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        partition_id = TaskContext.get().partitionId()
        bytes_per_id = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
        encoded_batches = (
            _EncodedBatch(batch["doc_id"][row_slice], token_ids, lengths)
            for batch in batches
            for row_slice, token_ids, lengths in encoder.encode(batch["text"], end_id)
        )
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = f"tokens-{partition_id:06d}-{file_index:05d}.bin"
            with open_atomic_output(folder_uri, file_name) as file:
                n_docs, n_tokens = _write_token_file(
                    file,
                    itertools.chain([first_batch], encoded_batches),
                    bytes_per_id,
                    tokens_per_file,
                )
            file_stats = {
                "file": [file_name],
                "task": pa.array([partition_id], pa.int32()),
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
            yield pa.record_batch(file_stats)

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    sort_keys = "doc_id", F.xxhash64("text")
    file_stats_df = stage(
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    )
    manifest_df = with_cumulative_offset(
        file_stats_df,
        "first_token",
        F.col("n_tokens"),
        F.lit(0),
        F.col("task"),
        ["file"],
    )
    manifest_df.drop("task").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids`` for each document."""
    folder_uri = Location(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(folder_uri, entry["file"]) as file:
                yield from TokenFile(file).batches(entry["first_token"])

    manifest_df = spark.read.parquet(f"{folder}/manifest").repartitionByRange(
        task_count(spark), "file"
    )
    return manifest_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file. Only the encoded boundaries and doc ids are held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, footer_offset).rjust(_FOOTER_BYTES)
        token_ids_size, bounds_size, doc_ids_size, bytes_per_id, magic = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        if (
            magic != _MAGIC
            or token_ids_size + bounds_size + doc_ids_size != footer_offset
        ):
            raise ValueError("not a complete token file")
        self._id_type = np.dtype(f"<u{bytes_per_id}")
        self._bounds = EliasFanoReader(file.read_at(bounds_size, token_ids_size))
        self._doc_ids = EliasFanoReader(
            file.read_at(doc_ids_size, token_ids_size + bounds_size)
        )

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position ``index`` in the file."""
        return self._ids(*self._bounds.values(index, index + 2))

    def batches(self, first_token: int) -> Iterator[pa.RecordBatch]:
        bounds = self._bounds.values(0, len(self) + 1)
        non_null_doc_ids = pa.array(self._doc_ids.values(0, len(self._doc_ids)))
        doc_ids = pa.concat_arrays(
            [pa.nulls(len(self) - len(non_null_doc_ids), pa.int64()), non_null_doc_ids]
        )
        for row_slice in iter_bounded_slices(np.diff(bounds), _TOKENS_PER_READ):
            batch_bounds = bounds[row_slice.start : row_slice.stop + 1]
            offsets = ((batch_bounds - batch_bounds[0]) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(self._ids(batch_bounds[0], batch_bounds[-1])),
            ]
            token_ids = pa.Array.from_buffers(
                pa.binary(), len(batch_bounds) - 1, buffers
            )
            columns = [
                doc_ids[row_slice],
                first_token + batch_bounds[:-1],
                np.diff(batch_bounds),
                token_ids,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    def _ids(self, start: int, stop: int) -> np.ndarray:
        bytes_per_id = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * bytes_per_id, start * bytes_per_id),
            self._id_type,
        ).astype(ID_TYPE)


def _write_token_file(
    file: pa.NativeFile,
    batches: Iterator[_EncodedBatch],
    bytes_per_id: int,
    tokens_per_file: int,
) -> tuple[int, int]:
    """Write ``batches`` until the file is full, append its index, and return the document and token counts."""
    doc_ids = []
    bounds = [np.zeros(1, np.int64)]
    n_docs = 0
    n_tokens = 0
    for batch in batches:
        file.write(batch.ids.astype(f"<u{bytes_per_id}").tobytes())
        doc_ids.append(batch.doc_ids.drop_null().to_numpy().copy())
        bounds.append(n_tokens + np.cumsum(batch.lengths))
        n_docs = n_docs + len(batch.lengths)
        n_tokens = n_tokens + len(batch.ids)
        if n_tokens >= tokens_per_file or n_docs >= _DOCS_PER_FILE:
            break
    encoded_bounds, encoded_doc_ids = (
        encode_ascending(np.concatenate(arrays)) for arrays in (bounds, doc_ids)
    )
    footer = struct.pack(
        _FOOTER_FORMAT,
        n_tokens * bytes_per_id,
        len(encoded_bounds),
        len(encoded_doc_ids),
        bytes_per_id,
        _MAGIC,
    )
    file.write(encoded_bounds + encoded_doc_ids + footer)
    return n_docs, n_tokens
