"""Queries for the published report: events, their employment and locations, and denominators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import employment, events, population
from stakeline.operators.selection import MATCH_ALL_SEARCH, Search
from stakeline.plans import follow_ups, jobs
from stakeline.plans.rebuild import rebuild
from stakeline.plans.run import Run
from stakeline.plans.study import Study


def full_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, resuming any interrupted run, and return the control totals."""
    return rebuild(Run.open(spark, data_dir, output_dir))


def build_report_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the transitions to foreign control and the report's other initial sections."""
    return jobs.build_report_events(Run.open(spark, data_dir, output_dir))


def employment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the yearly employment of newly foreign-controlled companies to the report."""
    return jobs.employment_history(Run.open(spark, data_dir, output_dir))


def report_json_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and read back one nested JSON document per newly foreign-controlled company."""
    return follow_ups.publish_documents(Run.open(spark, data_dir, output_dir))


def export_events_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = MATCH_ALL_SEARCH,
) -> DataFrame:
    """Export matching events (all by default) as CSV for spreadsheets and return the records."""
    return jobs.export_events_csv(Run.open(spark, data_dir, output_dir), search)


def event_jobs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the current jobs of newly foreign-controlled companies by location."""
    return Study.open(spark, data_dir).event_jobs_by_location


def event_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's yearly headcount and the change since the event."""
    events_with_jobs = Study.open(spark, data_dir).bare_events_with_jobs
    return events_with_jobs.select(
        "income_year", "company_id", *events.get_job_columns()
    )


def event_job_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each event's change in jobs into growth, cuts, openings, closures and transfers."""
    return Study.open(spark, data_dir).event_job_flows


def peer_job_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each acquired employer's job growth with that of its domestic peers."""
    return Study.open(spark, data_dir).peer_job_growth


def event_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's head-office region, owner country and other tax zones with employees."""
    details = Study.open(spark, data_dir).event_details
    return details.select("income_year", "company_id", *events.PLACE_COLUMNS)


def multi_zone_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each acquired employer's jobs outside its head office's tax zone."""
    study = Study.open(spark, data_dir)
    study.keep("events", "municipality_dimension")
    return events.find_multi_zone_employers(
        study.events, study.employment_history, study.municipality_dimension
    )


def employment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the acquired companies' headcount with the national total, per year."""
    study = Study.open(spark, data_dir)
    return employment.employment_totals(study.employment_history, study.base_employment)


def base_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all employers' headcount per municipality and year."""
    return Study.open(spark, data_dir).base_employment


def municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report's municipalities with name, zone, current jobs and aid."""
    return Study.open(spark, data_dir).municipality_dimension


def holder_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holders of all unlisted companies with a known location, for population counts."""
    return Study.open(spark, data_dir).holder_universe


def population_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlisted companies and their owners per year, municipality, county and county-zone."""
    return Study.open(spark, data_dir).population_counts


def population_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the population counts by year, with one lookup key per region."""
    return Study.open(spark, data_dir).population_pivot


def approx_owner_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct owner counts within and across counties and years."""
    return population.approx_owner_population(holder_universe(spark, data_dir))
