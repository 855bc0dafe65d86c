"""Tests that a table written by a single task can be scanned in parallel."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from stakeline import TableStore
from stakeline.sources.scratch import materialize


@pytest.mark.parametrize(
    "is_stored", [True, False], ids=["stored year", "intermediate table"]
)
def test_one_large_file_is_scanned_by_several_tasks(spark, tmp_path, is_stored):
    df = spark.range(2_000_000, numPartitions=1)
    df = df.select(xxhash64("id").alias("key"), lit(2025).alias("income_year"))
    store = TableStore(spark, str(tmp_path))
    written_df = (
        store.write_year("keys", df, 2025) if is_stored else materialize(df, "keys")
    )
    rows_per_task = [
        count for _, count in written_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(written_df.inputFiles()) == 1
    assert len(rows_per_task) > 1 and sum(rows_per_task) == 2_000_000
