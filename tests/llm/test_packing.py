"""Check the bin-packing plan against exhaustive search, and packed sequences against the tokenizers library."""

import functools
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from nestlake import llm
from nestlake.llm import encoding
from nestlake.llm.bin_plan import best_fit_decreasing, fix_dominant_bins, plan_bins
from nestlake.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_prose,
    table,
)
from tests.support.compare import assert_rows


def min_bin_count(lengths, capacity: int) -> int:
    @functools.cache
    def search(remaining: tuple, loads: tuple) -> int:
        if not remaining:
            return len(loads)
        options = [
            (*loads[:i], load + remaining[0], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(remaining[1:], tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return search(tuple(sorted(lengths, reverse=True)), ())


def get_bin_loads(plan) -> list[int]:
    return sorted(
        sum(length * copies for length, copies in contents)
        for count, contents in plan
        for _ in range(count)
    )


def reference_pieces(rows, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, start // capacity, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def count_gapless_sequences(packed_pieces, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return len(end_offsets)


def test_fixing_dominant_bins_preserves_optimality():
    rng, fixed_item_counts = random.Random(4), set()
    for _ in range(600):
        lengths = [
            rng.randint(rng.choice([1, 7]), 22) for _ in range(rng.randint(1, 9))
        ]
        fixed, remaining = fix_dominant_bins(Counter(lengths), 30)
        assert len(get_bin_loads(fixed)) + min_bin_count(
            Counter(remaining).elements(), 30
        ) == min_bin_count(lengths, 30)
        fixed_item_counts |= {
            sum(copies for _, copies in bins.contents) for bins in fixed
        }
    assert fixed_item_counts == {1, 2, 3}


def test_bulk_best_fit_matches_per_item_best_fit():
    rng = random.Random(5)
    for _ in range(100):
        lengths = rng.choices(rng.sample(range(1, 51), 8), k=120)
        loads = []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 50), default=0)
            loads = list((Counter(loads) - Counter([best_load])).elements()) + [
                best_load + length
            ]
        assert get_bin_loads(best_fit_decreasing(Counter(lengths), 50)) == sorted(loads)


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(6)
    histogram = {
        length: rng.randrange(10**12 // length) + 1 for length in range(1, 2049)
    }
    plan = plan_bins(histogram, 2048)
    planned_counts = Counter()
    for count, contents in plan:
        for length, copies in contents:
            planned_counts[length] += count * copies
    assert planned_counts == histogram and len(plan) < 4 * 2048


def test_cached_word_encoding_matches_full_text_encoding(
    byte_vocabulary, word_vocabulary, monkeypatch
):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 2000)
    monkeypatch.setattr(encoding, "_BYTES_PER_STEP", 900)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_prose(seed) for seed in range(30)
    ]
    for tokenizer_path in (byte_vocabulary, word_vocabulary):
        batches = list(
            encoding.Encoder(Path(tokenizer_path).read_text(encoding="utf-8")).encode(
                pa.array(texts), 7
            )
        )
        actual = [
            part.tolist()
            for _, ids, lengths in batches
            for part in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        expected = Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
        assert actual == [[*encoded.ids, 7] for encoded in expected]


def test_edge_case_rows_round_trip_through_packed_sequences(spark, word_vocabulary):
    rows = make_edge_case_rows(long_words=20_000)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            table(spark, rows), word_vocabulary, end_id=0, capacity=100
        ),
        capacity=100,
    )
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        reference_pieces(rows, word_vocabulary, 100),
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(pieces, 100) == len(sequences)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_fills_sequences_with_tied_lengths_and_preserves_columns(spark):
    pieces_df = table(
        spark,
        [(n, 0, (3, 7, 5, 5)[n % 4]) for n in range(2000)],
        "doc_id bigint, piece int, length int",
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert count_gapless_sequences(packed_df.collect(), 10) == 1000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(
            table(spark, [(1, 0, length)], "doc_id bigint, piece int, length int"),
            capacity=10,
        )


def test_handles_empty_table(spark, word_vocabulary):
    assert_rows(
        pack_pieces(tokenize_into_pieces(table(spark, []), word_vocabulary, end_id=0)),
        [],
    )


def test_sample_corpus_packs_close_to_lower_bound(spark, sample_dir, word_vocabulary):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    pieces = reference_pieces(zip(docs["doc_id"], docs["text"]), word_vocabulary, 2048)
    packed_df = llm.packed_documents(spark, sample_dir)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_gapless_sequences(packed_df.collect(), 2048)
        <= 1.005 * sum(piece[3] for piece in pieces) / 2048 + 1
    )
