"""Check that each stage's changes propagate to the packed sequences. The documents and password are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from nestlake.workspace import stage
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, table
from tests.support.compare import assert_rows

ITEM = generate_prose(900, 20)


def write_corpus(spark, data_dir, rows) -> str:
    doc_rows = [(doc_id, text, text and len(text) or None) for doc_id, text in rows]
    table(spark, doc_rows, "doc_id bigint, text string, n_chars bigint").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, word_vocabulary):
    clean = [
        (1, generate_prose(1)),
        (None, generate_prose(2)),
        (3, generate_prose(3, 3000)),
    ]
    duplicates = [(1, generate_prose(1)), (4, generate_prose(1) + "\n")]
    leaked = [(5, f"{generate_prose(5)} {ITEM}")]
    secret = (6, f"{generate_prose(6)} password=hunter22 é")
    masked = (6, f"{generate_prose(6)} password=[SECRET] é")
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*enumerate(EDGE_CASE_TEXTS, 100), *clean, *duplicates, *leaked, secret],
    )

    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    extra_rows_by_stage = [
        [*duplicates, *leaked, secret],
        [*leaked, secret],
        [secret],
        [masked],
    ]
    for (_, transform), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        assert_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(n, text, len(text)) for n, text in clean + extra_rows],
        )

    tokenizer = Tokenizer.from_file(word_vocabulary)
    pieces = corpus_pipeline.run(spark, data_dir).orderBy("piece").collect()
    assert {piece.doc_id for piece in pieces} == {1, None, 3, 6}
    for doc_id, text in [*clean, masked]:
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_handles_empty_corpus(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])), [])
