"""Exact token counts from a tokenizer compiled into finite-state transducers, without materializing token ids."""

import itertools
import pickle
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nestlake.llm.corpus import text_or_empty
from nestlake.llm.token_counter import TokenCounter, require_byte_level_bpe
from nestlake.llm.workers import WorkerSingleton, iter_bounded_slices
from nestlake.operators.partitioning import task_count
from nestlake.workspace import stage

CHUNK_SIZE = 1 << 16

_BYTES_PER_STEP = 2 << 20

# Each row holds either the token count of a short text or one chunk of a long text, identified by ``text_no``.
_PARTIAL_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_tokens": pa.int64(),
        "text_no": pa.int64(),
        "chunk_no": pa.int32(),
        "chunk": pa.binary(),
    }
)


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    limit: int = 1024,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row.

    Counts match the ``tokenizers`` library for a byte-level BPE tokenizer with no special tokens added.
    A special token that appears in a text counts as 1. Other tokenizer types raise ``ValueError``.

    Texts of up to ``chunk_size`` bytes are counted without a shuffle. Longer texts are split into chunks,
    possibly mid-word, and distributed across tasks. Each chunk is converted to a state map, which gives
    the exit state and emitted token count for every possible entry state. A prefix scan then composes
    the state maps of each text.

    A null text is treated as empty and has 0 tokens. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    require_byte_level_bpe(tokenizer_json)
    counter = WorkerSingleton(docs_df.sparkSession, TokenCounter, tokenizer_json)

    def count_or_split_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_numbers = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            is_long = pc.greater(batch["n_bytes"], chunk_size)
            short_texts = batch.filter(pc.invert(is_long))
            for row_slice in iter_bounded_slices(
                short_texts["n_bytes"].to_numpy() + 1, _BYTES_PER_STEP
            ):
                yield _parts(
                    short_texts[row_slice],
                    n_tokens=counter.get().count(
                        short_texts["text"][row_slice].to_pylist()
                    ),
                )
            for row_index in np.flatnonzero(is_long):
                chunks = counter.get().cut(batch["text"][row_index].as_py(), chunk_size)
                doc_metadata = batch.drop_columns(["text"]).take(
                    [row_index] * len(chunks)
                )
                text_no = [next(text_numbers)] * len(chunks)
                yield _parts(
                    doc_metadata,
                    text_no=text_no,
                    chunk_no=range(len(chunks)),
                    chunk=chunks,
                )

    @F.arrow_udf("binary")
    def compute_state_map(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [pickle.dumps(counter.get().state_map(chunk.as_py())) for chunk in chunks],
            pa.binary(),
        )

    @F.arrow_udf("bigint")
    def compute_total_tokens(maps_per_text: pa.Array) -> pa.Array:
        running_counts = (
            counter.get().running_counts(map(pickle.loads, maps.as_py()))
            for maps in maps_per_text
        )
        return pa.array([counts[-1] for counts in running_counts], pa.int64())

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    partials_df = stage(
        texts_df.mapInArrow(
            count_or_split_texts, from_arrow_schema(_PARTIAL_COUNT_SCHEMA)
        )
    )
    chunks_df = partials_df.dropna(subset="chunk_no").repartition(
        task_count(docs_df.sparkSession), "text_no", "chunk_no"
    )
    grouped_maps = chunks_df.withColumn("map", compute_state_map("chunk")).groupBy(
        "text_no", "doc_id", "n_bytes"
    )
    sorted_maps_df = grouped_maps.agg(
        F.sort_array(F.collect_list(F.struct("chunk_no", "map")))["map"].alias("maps")
    )
    short_counts_df = partials_df.dropna(subset="n_tokens").select(
        "doc_id", "n_bytes", "n_tokens"
    )
    counts_df = short_counts_df.union(
        sorted_maps_df.select("doc_id", "n_bytes", compute_total_tokens("maps"))
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def _parts(batch: pa.RecordBatch, **column_values: object) -> pa.RecordBatch:
    """Build a ``_PARTIAL_COUNT_SCHEMA`` row for each row of ``batch``, filling missing columns with nulls."""
    columns = {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"]} | column_values
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(batch), field.type))
            for field in _PARTIAL_COUNT_SCHEMA
        ],
        schema=_PARTIAL_COUNT_SCHEMA,
    )
