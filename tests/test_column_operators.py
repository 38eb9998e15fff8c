"""Tests for selecting, renaming, filling and profiling columns, and for deduplicating by key."""

import pytest
from pyspark.sql import functions as F

from nestlake.operators.columns import (
    drop_matching,
    fill_defaults,
    rename_matching,
    select_matching,
)
from nestlake.operators.latest import latest_per_key
from nestlake.operators.profile import profile_text_columns
from tests.support.builders import make_df
from tests.support.compare import assert_rows


@pytest.fixture
def wide(spark):
    return make_df(
        spark,
        [(1, None, 3, 4)],
        "`info_hours lost` int, `info_players_St. Kilt` int, `100` int, key int",
    )


def test_select_and_drop_by_pattern_handle_special_column_names(wide):
    assert select_matching(
        wide, "^info_", exclude="players", always=["key"]
    ).columns == ["key", "info_hours lost"]
    assert_rows(drop_matching(wide, "players|absent"), [(1, 3, 4)])


def test_rename_rejects_column_name_collisions(wide):
    assert rename_matching(wide, r"\s", ".").columns[:2] == [
        "info_hours.lost",
        "info_players_St..Kilt",
    ]
    with pytest.raises(ValueError, match="key"):
        rename_matching(wide, "100", "KEY")


def test_defaults_fill_nulls_and_missing_columns(wide):
    defaults = {"info_players_St. Kilt": "0", "stage": "League"}
    assert_rows(fill_defaults(wide, defaults), [(1, 0, 3, 4, "League")])
    assert_rows(fill_defaults(wide, defaults, missing="skip"), [(1, 0, 3, 4)])
    with pytest.raises(ValueError, match="stage"):
        fill_defaults(wide, defaults, missing="error")


def test_latest_per_key_keeps_entire_row_and_treats_null_version_as_oldest(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 2, 5, None),
        ("a", 1, 1, "y"),
        (None, None, 3, "z"),
    ]
    df = make_df(spark, rows, "key string, version int, seen int, value string")
    latest_df = latest_per_key(df, ["key"], ["version"], merged={"seen": F.min("seen")})
    assert_rows(latest_df, [("a", 2, 1, None), (None, None, 3, "z")])


def test_profile_handles_ties_and_all_null_columns(spark):
    rows = [
        ("b", None),
        ("12", None),
        ("b", None),
        ("12", None),
        ("é\U0001d518é", None),
        (None, None),
    ]
    profile_df = profile_text_columns(
        make_df(spark, rows, "`a.b` string, blank string")
    )
    assert_rows(
        profile_df,
        [("a.b", 6, 1, 3, 2, 3, "12", 2), ("blank", 6, 6, 0, 0, None, None, None)],
    )
