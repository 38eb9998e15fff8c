"""Test the shuffle volume and storage size of the typed load of the CSV export."""

import random
from pathlib import Path

from nestlake.plans import ball_csv_typed_load
from nestlake.sources.ball_csv import read_exported_ball_csv
from tests.support.builders import ball_row, write_tables
from tests.support.traffic import capture_io_metrics

BALLS = [ball_row(ball=f"{over}.{ball}") for over in range(1000) for ball in range(6)]


def test_full_rows_are_shuffled_once(spark, tmp_path):
    # Use random strings as venues so that the shuffled rows do not compress.
    wide_rows = [
        ball | {"venue": random.Random(seed).randbytes(100).hex()}
        for seed, ball in enumerate(BALLS)
    ]
    with capture_io_metrics(spark) as load_metrics:
        typed_df = ball_csv_typed_load(
            spark, write_tables(tmp_path, ball_rows=wide_rows + wide_rows[:10])
        )
    with capture_io_metrics(spark) as repartition_metrics:
        assert len(typed_df.repartition("over_no").collect()) == len(BALLS)
    with capture_io_metrics(spark) as hash_metrics:
        typed_df.selectExpr("xxhash64(*) AS hash").groupBy("hash").count().collect()
    assert load_metrics["shuffled"] < 1.2 * (
        repartition_metrics["shuffled"] + hash_metrics["shuffled"]
    )


def test_restored_export_is_smaller_than_raw_text(spark, tmp_path):
    export_df = read_exported_ball_csv(spark, write_tables(tmp_path, ball_rows=BALLS))
    stored_bytes = sum(
        Path(uri.removeprefix("file:")).stat().st_size for uri in export_df.inputFiles()
    )
    assert export_df.count() == len(BALLS)
    assert stored_bytes < sum(len(value) for row in BALLS for value in row.values()) / 3
