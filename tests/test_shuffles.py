"""Tests that Bloom filters and bucketing limit shuffle volume when broadcast joins are disabled."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, lpad

from stakeline import Run, Study
from stakeline.operators import bloom, causes, employment, holders, ranking
from stakeline.sources.store import TableStore
from tests.made_up import make_df, holding_row, write_registers
from tests.support import (
    assert_same_rows,
    collect_rows,
    count_scanned_rows,
    count_shuffled_rows,
    session_conf,
)

NUM_COMPANIES = 100_000
COHORT_SIZE = 1000


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_companies_df(spark, count, step=1):
    return spark.range(0, count * step, step).select(
        lpad("id", 9, "0").alias("company_id")
    )


def test_establishment_shuffle_is_bounded_by_cohort_size(spark):
    constant_columns = {
        "municipality": lit("0201"),
        "has_employees": lit(True),
        "employees": lit(5),
    }
    establishments_df = make_companies_df(spark, NUM_COMPANIES).withColumns(
        constant_columns
    )
    jobs_df = employment.aggregate_jobs_by_location(
        establishments_df, make_companies_df(spark, COHORT_SIZE, step=7)
    )
    assert count_shuffled_rows(jobs_df) < 5 * COHORT_SIZE
    assert jobs_df.count() == COHORT_SIZE


def test_holder_shuffle_is_bounded_by_changed_group_count(spark):
    years = explode(lit([2023, 2024, 2025]))
    register_df = make_companies_df(spark, NUM_COMPANIES).withColumn(
        "income_year", years
    )
    changes_df = (
        make_companies_df(spark, COHORT_SIZE)
        .toDF("group_top")
        .withColumn("income_year", lit(2025))
    )
    filtered_df = causes.select_current_and_prior_year(
        register_df, changes_df, "group_top"
    )
    assert count_shuffled_rows(filtered_df) < 8 * COHORT_SIZE
    assert collect_rows(filtered_df.groupBy("income_year").count()) == [
        (2024, COHORT_SIZE),
        (2025, COHORT_SIZE),
    ]


@pytest.mark.parametrize(
    ("max_words", "most_strays"), [(bloom.MAX_WORDS, 0.01), (1500, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, monkeypatch, max_words, most_strays
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    keys_df = spark.range(20_000)
    might_contain = bloom.build_bloom_filter(keys_df)
    assert keys_df.filter(might_contain).count() == 20_000
    assert (
        spark.range(-NUM_COMPANIES, 0).filter(might_contain).count()
        < most_strays * NUM_COMPANIES
    )


def test_semi_join_preserves_duplicates_and_drops_null_keys(spark):
    df = make_df(spark, "key long", [(1,), (1,), (2,), (None,)])
    keys_df = make_df(spark, "key int", [(1,), (1,), (3,), (None,)])
    assert collect_rows(bloom.semi_join(df, keys_df, "key")) == [(1,), (1,)]
    assert collect_rows(bloom.semi_join(df, keys_df.limit(0), "key")) == []


@pytest.mark.parametrize("crowd", [0, 3000], ids=["no crowd", "a third in one company"])
def test_downstream_job_does_not_shuffle_bucketed_holders(
    spark, tmp_path, monkeypatch, crowd
):
    monkeypatch.setattr(holders, "MAX_ROWS_PER_WINDOW", 1000)
    monkeypatch.setattr("stakeline.sources.buckets.MIN_BUCKET_BYTES", 1)
    company_years = [(2023 + n % 3, f"{n % 500:09}") for n in range(6000)] + [
        (2024, "hot")
    ] * crowd
    rows = [
        holding_row(*key, (f"X{n:06}", None, "SE"), n % 7)
        for n, key in enumerate(company_years)
    ]
    run_dirs = write_registers(tmp_path / "in", holdings=rows), str(
        tmp_path / "it's out"
    )
    Run.open(spark, *run_dirs).save("stable_holders")

    downstream_run = Run.open(spark, *run_dirs)
    fresh_study = Study.open(spark, run_dirs[0])
    downstream_run.load("stable_holders")
    profiles_df = downstream_run.study.stable_profiles
    stored_df = downstream_run.study.stable_holders
    # A skewed company is pre-aggregated in each task, so only a few partial sums are shuffled.
    assert count_shuffled_rows(profiles_df) in (range(1, 20) if crowd else [0])
    assert_same_rows(profiles_df.collect(), fresh_study.stable_profiles.collect())
    ranked_df = holders.rank_holders(
        holders.merge_by_stable_key(fresh_study.classified_holdings)
    )
    assert_same_rows(stored_df.collect(), ranked_df.collect())
    assert count_scanned_rows(stored_df.filter("company_id = '000000250'")) < 6000 / 4
    assert spark.catalog.listTables() == []

    parts = downstream_run.store.parts("stable_holders")
    (bucket_dir,) = [
        part_dir
        for part, part_dir in parts.items()
        if "buckets of income_year=2024" in part
    ]
    bucket_tables = [
        pq.read_table(path) for path in Path(run_dirs[1], bucket_dir).glob("part-*")
    ]
    ids_per_bucket = [table["company_id"].to_pylist() for table in bucket_tables]
    assert len(ids_per_bucket) == 8 and all(
        ids == sorted(ids) and "hot" not in ids for ids in ids_per_bucket
    )


@pytest.mark.parametrize("crowd", [0, 1500], ids=["no crowd", "one crowded company"])
def test_basic_and_stable_models_merge_holdings_within_buckets(
    spark, tmp_path, monkeypatch, crowd
):
    monkeypatch.setattr(holders, "MAX_ROWS_PER_WINDOW", 1000)
    company_years = [(2023 + n % 3, f"{n % 50:09}") for n in range(6000)] + [
        (2024, "hot")
    ] * crowd
    rows = [
        holding_row(*key, (f"X{n:06}", None, "SE"), n % 7)
        for n, key in enumerate(company_years)
    ]
    input_dir = write_registers(tmp_path / "in", holdings=rows)
    run = Run.open(spark, input_dir, str(tmp_path / "out"))
    fresh_study = Study.open(spark, input_dir)
    run.save("classified_holdings")
    assert count_shuffled_rows(run.study.bucketed_holders.ordinary) == 0
    assert count_shuffled_rows(run.study.basic_nodes) < crowd + 200
    assert_same_rows(run.study.basic_nodes.collect(), fresh_study.basic_nodes.collect())
    run.save("stable_holders")
    assert_same_rows(
        run.study.stable_holders.collect(), fresh_study.stable_holders.collect()
    )


def test_stored_owners_are_shuffled_once_for_all_region_levels(spark, tmp_path):
    company_ids = [f"{n:09}" for n in range(10)]
    rows = [
        holding_row(2024, company_ids[n % 10], (f"X{n // 2:06}", None, "SE"), 1)
        for n in range(3000)
    ]
    entities = [
        {"company_id": key, "municipality": f"020{int(key) % 2}"} for key in company_ids
    ]
    input_dir = write_registers(
        tmp_path / "in", holdings=rows, entity_snapshot=entities
    )
    run = Run.open(spark, input_dir, str(tmp_path / "out"))
    run.save("stable_holders")
    counts_df = run.study.in_years([2024]).population_counts
    assert count_shuffled_rows(counts_df) < 3200
    assert collect_rows(counts_df, "region_level", "companies", "owners") == [
        ("county", 10, 1500),
        ("county_zone", 10, 1500),
        ("municipality", 5, 1500),
        ("municipality", 5, 1500),
    ]


def test_year_partitioned_write_does_not_sort_within_tasks(spark, tmp_path):
    df = spark.range(3000).withColumn("income_year", (2023 + col("id") % 3).cast("int"))
    store = TableStore(spark, str(tmp_path))
    store.write_years("numbers", df)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_rows(store.read("numbers")) == collect_rows(df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_skewed_company_filter_is_pushed_down_to_scan(spark, tmp_path):
    hot_key_df = make_companies_df(spark, 500).withColumn("company_id", lit("hot"))
    register_df = (
        make_companies_df(spark, NUM_COMPANIES)
        .union(hot_key_df)
        .withColumn("income_year", lit(2024))
    )
    register_df.write.parquet(str(tmp_path / "register"))
    df = spark.read.parquet(str(tmp_path / "register"))
    non_skewed_df, skewed_df = ranking.split_skewed_groups(df, df.columns, max_rows=100)
    assert count_scanned_rows(skewed_df) < 1000
    assert (non_skewed_df.count(), skewed_df.count()) == (NUM_COMPANIES, 500)


def test_foreign_share_is_aggregated_within_buckets(spark, tmp_path):
    rows = [
        holding_row(
            2023 + n % 3,
            f"{n % 50:09}",
            (f"X{n:06}", None, "SE" if n % 7 else "NO"),
            n % 11,
        )
        for n in range(600)
    ]
    input_dir = write_registers(tmp_path / "in", holdings=rows)
    run = Run.open(spark, input_dir, str(tmp_path / "out"))
    fresh_study = Study.open(spark, input_dir)
    run.save("classified_holdings")
    assert count_shuffled_rows(run.study.direct_foreign_share) == 0
    assert_same_rows(
        run.study.direct_foreign_share.collect(),
        fresh_study.direct_foreign_share.collect(),
    )
