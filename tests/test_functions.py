"""Tests for column expressions on dirty data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from nestlake.functions import arrays, dates, text
from nestlake.session import session_settings
from tests.support.builders import make_df
from tests.support.compare import assert_rows


def test_array_aggregates_treat_null_as_empty(spark):
    df = make_df(spark, [([3, None, 1, 3],), ([],), (None,)], "items array<bigint>")
    items = F.col("items")
    result_df = df.select(
        arrays.length(items),
        arrays.total(items),
        arrays.count_where(items, lambda item: item > 1),
    )
    assert_rows(result_df, [(4, 7, 2), (0, 0, 0), (0, 0, 0)])


def test_flatten_arrays_skips_null_inner_arrays(spark):
    df = make_df(
        spark, [([[2, None], None, [], [1, 2]],)], "items array<array<bigint>>"
    )
    flattened = arrays.flatten_arrays(F.col("items"))
    assert_rows(
        df.select(flattened, arrays.sorted_distinct(flattened)),
        [([2, None, 1, 2], [1, 2])],
    )


def test_utc_timestamps_round_trip_in_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2016, 3, 13, 2, 30, 0, 1)
    instant = dates.utc_ntz_to_timestamp(F.col("time"))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = make_df(spark, [(dst_gap_time,)], "time timestamp_ntz")
        assert_rows(
            df.select(F.unix_micros(instant), dates.timestamp_to_utc_ntz(instant)),
            [(1457836200_000001, dst_gap_time)],
        )
