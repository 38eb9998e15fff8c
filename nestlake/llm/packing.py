"""Bin-pack tokenized documents into training sequences, splitting only documents that exceed the sequence length."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.llm.bin_plan import BinGroup, plan_bins
from nestlake.llm.corpus import text_or_empty
from nestlake.llm.encoding import ID_TYPE, broadcast_encoder
from nestlake.llm.expressions import nested_literal, create_literal_table
from nestlake.llm.offsets import with_cumulative_offset
from nestlake.operators.partitioning import task_count
from nestlake.workspace import stage

DEFAULT_SEQUENCE_LENGTH = 2048

_PARTS_PER_TASK = 16
_RANK_RANGE_SCHEMA = "length: bigint, first_rank: bigint, end_rank: bigint, first_bin: bigint, copies: bigint, base: bigint"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    Only a document's last piece may be shorter than ``capacity``. Null or empty text produces one piece
    containing only the end id. Null document ids and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, lengths in encoder.get().encode(batch["text"], end_id):
                yield _build_piece_batch(batch["doc_id"][rows], ids, lengths, capacity)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and contiguous.

    The whole corpus is treated as one bin-packing problem. Only the length histogram (at most ``capacity``
    rows) is collected to the driver, and the size of the broadcast plan depends only on the capacity. Each
    piece's position is derived from its rank among pieces of the same length.

    Pieces of equal length are ranked by a hash of ``doc_id`` and ``piece``, and each duplicate gets its own
    position. Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. Empty
    input returns no rows. A null or out-of-range ``length`` raises ``ValueError``.
    """
    spark = pieces.sparkSession
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length")
    rows = stage(
        pieces.drop("sequence_id", "offset").select(
            length, "doc_id", "piece", F.struct("*").alias("row")
        )
    )
    histogram = dict(rows.groupBy("length").count().collect())
    rank_ranges = create_literal_table(
        spark, _iter_rank_ranges(plan_bins(histogram, capacity)), _RANK_RANGE_SCHEMA
    )
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"),
        _salt_count_for_length(histogram, task_count(spark)),
    )
    ranked = with_cumulative_offset(
        rows, "rank", F.lit(1), F.col("length"), salt, ["doc_id", "piece"]
    )
    assigned = ranked.join(F.broadcast(rank_ranges), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_bin + (rank - first_rank) DIV copies AS sequence_id",
        "base + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * capacity, capacity
    )
    byte_offsets = (np.append(0, np.cumsum(piece_lengths)) * ID_TYPE.itemsize).astype(
        np.int32
    )
    packed_ids = pa.Array.from_buffers(
        pa.binary(),
        len(piece_lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        piece_lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def _salt_count_for_length(histogram: Mapping[int, int], n_tasks: int) -> Column:
    """Return the number of salt buckets used to rank pieces of each row's length.

    The total number of buckets is at most one per distinct length plus a constant number per task.
    """
    total_pieces = sum(histogram.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    salt_counts = [1] * (max(histogram, default=0) + 1)
    for length, count in histogram.items():
        fraction = max(count / total_pieces, length * count / total_tokens)
        salt_counts[length] = math.ceil(fraction * _PARTS_PER_TASK * n_tasks)
    return F.get(nested_literal(salt_counts, "array<int>"), F.col("length").cast("int"))


def _iter_rank_ranges(plan: Sequence[BinGroup]) -> Iterator[dict[str, int]]:
    """Yield the rank range for each length in each bin group, with ``copies`` pieces per bin from offset ``base``."""
    next_rank, first_bin = Counter(), 0
    for n_bins, contents in plan:
        base = 0
        for length, copies in contents:
            first_rank = next_rank[length]
            end_rank = next_rank[length] + n_bins * copies
            yield dict(
                length=length,
                first_rank=first_rank,
                end_rank=end_rank,
                first_bin=first_bin,
                copies=copies,
                base=base,
            )
            next_rank[length] = end_rank
            base += copies * length
        first_bin += n_bins
