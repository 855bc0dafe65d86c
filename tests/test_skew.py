"""Tests for skew handling: a hot key with a third of all rows must be split across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, spark_partition_id, when

from stakeline import Study
from stakeline.operators.joins import find_hot_keys, lookup_join, salted_lookup
from tests.made_up import holding_row, write_registers
from tests.support import session_conf

NUM_ROWS = 120_000

# Simulate cluster-scale data: no broadcast joins, and the hot partition exceeds the skew threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def hot_rows(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).otherwise(row_id % 1000)
    with session_conf(spark, LARGE_DATA_CONF):
        yield spark.range(NUM_ROWS, numPartitions=24).select(
            key.alias("key"), md5(row_id.cast("string")).alias("payload")
        )


def largest_task_share(df):
    column_pruning_guard = F.max(F.hash(*df.columns))
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), column_pruning_guard).collect()
    )
    row_counts = [row[1] for row in partition_stats]
    return max(row_counts) / sum(row_counts)


def make_aggregated_df(spark):
    return spark.range(5000).groupBy((col("id") % 1000).alias("key")).count()


def test_plain_join_to_aggregate_leaves_hot_key_in_one_task(spark, hot_rows):
    assert largest_task_share(hot_rows.join(make_aggregated_df(spark), "key")) > 1 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_hot_key(spark, hot_rows, how):
    joined_df = lookup_join(hot_rows, make_aggregated_df(spark), "key", how)
    assert largest_task_share(joined_df) < 0.06
    assert joined_df.count() == NUM_ROWS


def test_chained_lookup_joins_both_split_hot_key(spark, hot_rows):
    lookup_df = make_aggregated_df(spark)
    joined_df = lookup_join(hot_rows, lookup_df, "key", "inner")
    assert (
        largest_task_share(
            lookup_join(joined_df, lookup_df.toDF("key", "again"), "key", "inner")
        )
        < 0.06
    )


def test_lookup_join_matches_mixed_integer_types_and_keeps_null_keys(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 'a'), (NULL, 'b') AS rows(key, name)")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (1L, 'one'), (NULL, 'none') AS names(key, word)"
    )
    joined_df = lookup_join(df, lookup_df, "key", scatter_by="name")
    assert {row.name: row.word for row in joined_df.collect()} == {
        "a": "one",
        "b": None,
    }


def test_salting_splits_hot_key_without_adaptive_execution(spark, hot_rows):
    hot_keys = find_hot_keys(hot_rows, "key", min_share=0.01)
    assert hot_keys == [7]
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup(
            hot_rows, make_aggregated_df(spark), "key", lit(True), hot_keys
        )
        assert largest_task_share(joined_df) < 0.06
        assert joined_df.filter("count = 5").count() == joined_df.count() == NUM_ROWS


def test_holder_universe_splits_skewed_company_across_tasks(spark, tmp_path):
    company_ids = [f"{n % 5000 if n % 3 else 7:09}" for n in range(NUM_ROWS)]
    holdings = [
        holding_row(2024, company_id, (f"X{n}X", None, "SE"), 1)
        for n, company_id in enumerate(company_ids, 1000)
    ]
    entities = [
        {"company_id": company_id, "municipality": "0201"}
        for company_id in set(company_ids)
    ]
    input_dir = write_registers(
        tmp_path / "in", holdings=holdings, entity_snapshot=entities
    )
    study = Study.open(spark, input_dir)
    study.use("holdings", study.holdings.repartition(24))
    with session_conf(spark, LARGE_DATA_CONF):
        assert study.holder_universe.count() == NUM_ROWS
        assert largest_task_share(study.holder_universe) < 0.06
