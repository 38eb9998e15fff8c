"""Round-trip tests for Elias-Fano encoding and token files."""

import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nestlake import llm
from nestlake.llm.elias_fano import EliasFanoReader, encode_ascending
from nestlake.llm.token_files import TokenFile, read_token_files, write_token_files
from nestlake.session import session_settings
from tests.llm.support import make_edge_case_rows, generate_prose, table
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def ids_of(word_vocabulary):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), max_size=40))
def test_elias_fano_round_trips_sorted_values(values):
    reader = EliasFanoReader(encode_ascending(np.array(sorted(values), np.int64)))
    assert reader.values(0, len(reader)).tolist() == sorted(values)


def test_elias_fano_supports_random_access_in_near_optimal_space():
    values = np.cumsum(np.random.default_rng(7).geometric(1 / 1200, 20_000))
    encoded = encode_ascending(values)
    assert 8 * len(encoded) / len(values) < math.log2(values[-1] / len(values)) + 2.2
    reader = EliasFanoReader(encoded)
    for start, stop in itertools.combinations_with_replacement(
        [0, 1, 255, 256, 257, 512, 9999, 19_999, 20_000], 2
    ):
        assert reader.values(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.values(0, 20_001)


def test_elias_fano_rejects_decreasing_values():
    with pytest.raises(ValueError, match="decrease"):
        encode_ascending(np.array([2, 1]))


def test_edge_case_rows_are_sorted_across_files(
    spark, tmp_path, word_vocabulary, ids_of
):
    rows = make_edge_case_rows() + [
        (2**62 - seed, generate_prose(seed)) for seed in range(40)
    ]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_batch_conf):
        write_token_files(
            table(spark, rows),
            str(tmp_path),
            word_vocabulary,
            end_id=2,
            tokens_per_file=500,
        )
    assert len(list(tmp_path.glob("tokens-*-00001.bin"))) > 1
    stored_df = read_token_files(spark, str(tmp_path))
    assert_rows(
        stored_df.select("doc_id", "ids"),
        [(doc_id, ids_of(text).tobytes()) for doc_id, text in rows],
    )
    sorted_rows = stored_df.orderBy("start").collect()
    assert [row.doc_id for row in sorted_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in sorted_rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in sorted_rows[:-1]),
    ]


def test_token_file_starts_with_raw_ids_and_supports_random_access(
    spark, tmp_path, word_vocabulary, ids_of
):
    texts = [generate_prose(seed, 9) for seed in range(300)]
    write_token_files(
        table(spark, enumerate(texts)), str(tmp_path), word_vocabulary, end_id=2
    )
    (path,) = tmp_path.glob("*.bin")
    expected_ids = np.concatenate([ids_of(text) for text in texts])
    assert np.fromfile(path, "<u2", len(expected_ids)).tolist() == expected_ids.tolist()
    assert (
        TokenFile(pa.OSFile(str(path))).document(277).tolist()
        == ids_of(texts[277]).tolist()
    )
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(tmp_path), word_vocabulary, end_id=2)


def test_handles_empty_table(spark, tmp_path, word_vocabulary):
    write_token_files(table(spark, []), str(tmp_path), word_vocabulary, end_id=2)
    assert_rows(read_token_files(spark, str(tmp_path)), [])


def test_sample_corpus_matches_reference(spark, sample_dir, ids_of):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = [ids_of(text) for text in docs["text"]]
    start_offsets = itertools.accumulate(map(len, ids), initial=0)
    expected = zip(docs["doc_id"], start_offsets, map(len, ids), map(zlib.crc32, ids))
    assert_rows(llm.stored_token_ids(spark, sample_dir), expected)
