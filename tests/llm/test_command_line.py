"""Test the corpus job CLI using the shared test Spark session."""

from nestlake.llm.__main__ import main


def test_job_writes_files_and_result_to_given_paths(spark, tiny_dir, tmp_path):
    main(
        [
            "archived_pages",
            tiny_dir,
            "--out-dir",
            f"{tmp_path}/warc",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert list(tmp_path.glob("warc/*.warc.gz"))
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.read.parquet(f"{tiny_dir}/pages.parquet").count()
    )
