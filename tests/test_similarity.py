"""Tests that string and set similarity searches find the same pairs as a brute-force comparison."""

import itertools
import random

from nestlake.operators.similarity import find_similar_sets, find_pairs_within_one_edit
from tests.support.builders import make_df
from tests.support.compare import assert_rows


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_finds_all_string_pairs_within_one_edit(spark):
    texts = [
        "".join(letters)
        for length in range(4)
        for letters in itertools.product("aé\U0001d518", repeat=length)
    ]
    df = make_df(spark, [(text,) for text in [*texts, *texts, None]], "one string")
    distances = [
        (left, right, edit_distance(left, right))
        for left, right in itertools.product(texts, repeat=2)
    ]
    assert_rows(
        find_pairs_within_one_edit(df, df.toDF("other")),
        [pair for pair in distances if pair[2] <= 1],
    )


def test_finds_similar_sets_with_exact_jaccard_similarity(spark):
    rng = random.Random(2)
    sets = {"empty 1": set(), "empty 2": set()}
    for group in range(5):
        items = [rng.getrandbits(63) for _ in range(50)]
        sets |= {
            f"{group}-{i}": set(items[offset:])
            for i, offset in enumerate((0, 0, 0, 2, 10, 11, 30))
        }
    expected = [
        (left, right, similarity)
        for left, right in itertools.combinations(sorted(sets), 2)
        if sets[left]
        and (
            similarity := len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        )
        >= 0.8
    ]
    df = make_df(
        spark,
        [(name, sorted(items)) for name, items in sets.items()],
        "id string, items array<bigint>",
    )
    assert_rows(find_similar_sets(df, 0.8), expected)
