"""Check spaced-seed overlap detection against a brute-force search of all alignments. Benchmark data is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from nestlake import llm
from nestlake.llm.decontamination import (
    BROADCAST_WORDS,
    SeedFamily,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_native_plan,
    make_edge_case_rows,
    generate_prose,
    table,
)
from tests.support.compare import assert_rows

ITEM_COLUMNS = "item_id bigint, text string"


def reference_overlap(
    doc: list[str], item: list[str]
) -> tuple[int, int, int, int] | None:
    matches = set()
    doc_word_by_pos = dict(enumerate(doc))
    for shift in {
        i - j
        for i, doc_word in enumerate(doc)
        for j, item_word in enumerate(item)
        if doc_word == item_word
    }:
        matching_positions = [
            pos
            for pos, word in enumerate(item)
            if doc_word_by_pos.get(pos + shift) == word
        ]
        for start in matching_positions:
            window = [pos for pos in matching_positions if start <= pos < start + 13]
            if len(window) >= min(11, len(item)) >= 6:
                matches |= {(pos, pos + shift) for pos in window}
    if not matches:
        return None
    item_positions, doc_positions = zip(*matches)
    return len(item), len(set(item_positions)), min(doc_positions), max(doc_positions)


@pytest.mark.parametrize(
    "settings",
    [{}, {"words_per_block": 60}, {"places_per_seed": 0}, {"broadcast_words": 0}],
    ids=str,
)
def test_detects_excerpts_with_random_substitutions(spark, settings):
    rng = random.Random(13)
    items = [
        [f"w{rng.randrange(400)}" for _ in range(size)]
        for size in (5, 6, 10, 11, 12, 13, 14, 30, 70)
    ]
    docs = []
    for _ in range(500):
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.3])
        excerpt = rng.choice(items)[rng.choice([0, 0, 3]) :]
        mutated = [
            "other" if rng.random() < substitution_rate else word for word in excerpt
        ]
        docs.append(
            ["filler"] * rng.choice([0, 1, 495, 505, 511, 1020])
            + mutated
            + ["filler"] * rng.randrange(3)
        )
    overlaps = {
        (n, m): reference_overlap(doc, item)
        for n, doc in enumerate(docs)
        for m, item in enumerate(items)
    }
    expected = [(*pair, *overlap) for pair, overlap in overlaps.items() if overlap]
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEM_COLUMNS)
    leaks_df = find_contamination(
        table(spark, enumerate(map(" ".join, docs))), benchmark_df, **settings
    )
    assert 100 < len(expected) < 400
    assert_rows(leaks_df, expected)


@pytest.mark.parametrize("broadcast_words", [BROADCAST_WORDS, 0])
def test_handles_mix_of_frequent_and_rare_seeds(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr("nestlake.llm.decontamination.BROADCAST_WORDS", broadcast_words)
    rng = random.Random(14)
    prefix = [f"task{n}" for n in range(12)]
    items = [
        prefix[: rng.randint(6, 12)] + rng.choices("abc", k=rng.randrange(9))
        for _ in range(90)
    ]
    docs = [
        prefix[rng.randrange(4) : rng.randint(6, 12)] + rng.choices("abc", k=9)
        for _ in range(150)
    ]
    overlaps = {
        (n, m): reference_overlap(doc, item)
        for n, doc in enumerate(docs)
        for m, item in enumerate(items)
    }
    expected = [(*pair, *overlap) for pair, overlap in overlaps.items() if overlap]
    clean_ids = set(range(len(docs))) - {row[0] for row in expected}
    assert 10 < len(clean_ids) < 140
    docs_df = table(spark, enumerate(map(" ".join, docs)))
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEM_COLUMNS)
    leaks_df = find_contamination(
        docs_df, benchmark_df, broadcast_words=broadcast_words
    )
    assert_native_plan(leaks_df)
    assert_rows(leaks_df, expected)
    assert_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id"),
        [(n,) for n in clean_ids],
    )


def test_handles_repeated_word_in_document_and_benchmark(spark):
    leaks_df = find_contamination(
        table(spark, [(None, "x " + "0 " * 20_000)]),
        table(spark, [(9, "0 " * 2000)], ITEM_COLUMNS),
    )
    assert_rows(leaks_df, [(None, 9, 2000, 2000, 1, 20_000)])


def test_matches_long_item_in_full(spark):
    text = " ".join(f"w{n}" for n in range(1500))
    leaks_df = find_contamination(
        table(spark, [(1, f"a b c {text} z")]), table(spark, [(9, text)], ITEM_COLUMNS)
    )
    assert_rows(leaks_df, [(1, 9, 1500, 1500, 3, 1502)])


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SeedFamily(masks=("111111",))
    with pytest.raises(ValueError, match="begins and ends"):
        SeedFamily(masks=("0111",))


@pytest.mark.parametrize("broadcast_words", [BROADCAST_WORDS, 0])
def test_checks_rows_with_null_or_duplicate_ids_independently(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr("nestlake.llm.decontamination.BROADCAST_WORDS", broadcast_words)
    item = "Straße: " + generate_prose(900, 12)
    leaked = [
        (104, item.upper().replace(" ", ",\n")),
        (None, item),
        *[(7, generate_prose(5, 50_000) + " " + item)] * 2,
    ]
    leaked.append((8, "前置き。これは試験のために作った問題です。"))
    items = [
        (1, item),
        (1, item),
        (None, "これは試験のために作った問題です"),
        (3, None),
        (4, ""),
    ]
    docs_df = table(spark, make_edge_case_rows() + leaked)
    benchmark_df = table(spark, items, ITEM_COLUMNS)
    leaks_df = find_contamination(
        docs_df, benchmark_df, broadcast_words=broadcast_words
    )
    assert_native_plan(leaks_df)
    actual_df = leaks_df.select("doc_id", "item_id", "matched_words")
    assert_rows(actual_df, [(104, 1, 13), (None, 1, 13), (7, 1, 13), (8, None, 16)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), make_edge_case_rows())


def test_handles_empty_tables(spark):
    assert_rows(
        find_contamination(
            table(spark, []), table(spark, [(1, generate_prose(1))], ITEM_COLUMNS)
        ),
        [],
    )
    assert_rows(
        find_contamination(
            table(spark, [(1, generate_prose(1))]), table(spark, [], ITEM_COLUMNS)
        ),
        [],
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    texts = {doc["doc_id"]: doc["text"].casefold() for doc in docs}
    expected = [
        (n, item["item_id"])
        for item in items
        for n, text in texts.items()
        if item["text"].casefold() in text
    ]
    assert expected
    assert_rows(
        llm.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )
