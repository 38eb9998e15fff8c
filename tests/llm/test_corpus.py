"""Check that corpus reads use all cores and repartition only when the file layout limits parallelism."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nestlake.llm import corpus
from nestlake.session import session_settings
from tests.llm.support import generate_prose
from tests.support.compare import assert_rows, get_physical_plan


@pytest.mark.parametrize(("rows_per_group", "shuffled"), [(400, True), (10, False)])
def test_repartitions_single_file_only_with_too_few_row_groups(
    spark, tmp_path, rows_per_group, shuffled
):
    texts = [generate_prose(seed) for seed in range(400)]
    docs_table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(
        docs_table,
        tmp_path / "documents.parquet",
        row_group_size=rows_per_group,
        write_statistics=False,
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        docs_df = corpus.documents(spark, str(tmp_path))
        assert ("Exchange" in get_physical_plan(docs_df)) == shuffled
        assert (
            docs_df.select(F.spark_partition_id()).distinct().count()
            == spark.sparkContext.defaultParallelism
        )
        assert_rows(docs_df, enumerate(texts))
