"""Employment by workplace municipality, for the newly foreign-controlled cohort and all employers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    year,
)

from stakeline.functions.numbers import total, whole_units
from stakeline.operators.bloom import semi_join
from stakeline.operators.joins import aggregate_to_grid
from stakeline.settings import DEFAULT_SETTINGS, Settings


def aggregate_jobs_by_location(workplaces: DataFrame, cohort: DataFrame) -> DataFrame:
    """Aggregate current headcount and employer units by cohort company and municipality."""
    return (
        _filter_cohort_employers(workplaces, cohort)
        .groupBy("company_id", "municipality")
        .agg(total("employees").alias("employees"), count("*").alias("employer_units"))
    )


def employment_history(
    snapshots: DataFrame, cohort: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average the cohort's headcount by company, year and municipality, keeping null municipalities."""
    group_cols = ["company_id", "report_year", "municipality"]
    return _compute_yearly_average(
        _filter_cohort_employers(snapshots, cohort), group_cols, settings
    )


def compute_company_jobs(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each employer's average headcount per year."""
    employers = snapshots.filter(col("has_employees") & isnotnull("company_id"))
    return _compute_yearly_average(employers, ["company_id", "report_year"], settings)


def base_employment(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the average headcount per municipality and year, covering all employers."""
    employers = snapshots.filter(col("has_employees") & isnotnull("municipality"))
    return _compute_yearly_average(employers, ["municipality", "report_year"], settings)


def employment_totals(
    history: DataFrame, baseline: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute cohort and national headcount for every report year, in whole jobs."""
    years = snapshot_dates(history.sparkSession, settings).select("report_year")
    measures = ["cohort_jobs", "national_jobs"]
    return aggregate_to_grid(
        years,
        history.select("report_year", col("employees").alias("cohort_jobs")),
        baseline.select("report_year", col("employees").alias("national_jobs")),
    ).select("report_year", *[whole_units(name).alias(name) for name in measures])


def snapshot_dates(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the snapshot dates used in each yearly average, for the report's footnotes."""
    snapshot_date = explode(lit(list(settings.employment_dates))).alias("snapshot_date")
    dates = spark.range(1, numPartitions=1).select(snapshot_date)
    return dates.select(year("snapshot_date").alias("report_year"), "snapshot_date")


def _filter_cohort_employers(workplaces: DataFrame, cohort: DataFrame) -> DataFrame:
    return semi_join(workplaces.filter("has_employees"), cohort, "company_id")


def _compute_yearly_average(
    workplaces: DataFrame, group_cols: list[str], settings: Settings
) -> DataFrame:
    """Average headcount over all of a year's snapshots, counting zero where a group is missing."""
    counts_by_year = Counter(day.year for day in settings.employment_dates)
    snapshot_counts = map_from_arrays(
        lit(list(counts_by_year)), lit(list(counts_by_year.values()))
    )
    average = total("employees") / snapshot_counts[col("report_year")]
    return workplaces.groupBy(group_cols).agg(average.alias("employees"))
