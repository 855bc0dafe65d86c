"""Dashboard queries over the report: regional metrics, national KPIs and the event table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stakeline.operators import region_classes, selection
from stakeline.operators.joins import stack
from stakeline.operators.paging import Cursor, read_page
from stakeline.operators.regions import REGION_KEY
from stakeline.operators.selection import SELECTION_COLUMNS, Search, list_all_selections
from stakeline.plans import follow_ups
from stakeline.plans.run import Run
from stakeline.plans.study import Study
from stakeline.plans.tables import run_concurrently

# Saved dashboard searches: holding companies, a single letter within one year's sales, employers
# owned by persons born in the 1900s, and the capital's county.
SAVED_SEARCHES = (
    Search(text=" Holding "),
    Search(text="Ø", income_year=2025, cause="sale"),
    Search(text="F. 19", employers_only=True),
    Search(region=("county", "02")),
)
# Event table views: unfiltered, the saved searches, limited companies among the employers that
# pay the full payroll-tax rate, and one year in the capital.
TABLE_VIEWS = (
    Search(),
    *SAVED_SEARCHES,
    Search(text="as", employers_only=True, region=("zone", "I/Ia")),
    Search(income_year=2024, region=("municipality", "0201")),
)
# Typical user searches: the saved ones, a rare letter, a two-letter term, a country, a partial
# ID, and a term with no matches.
INDEX_SEARCHES = (
    *SAVED_SEARCHES,
    *(Search(text=text) for text in ("Å", "lt", "Sveits", "0025", "100% _")),
)
SEARCH_RESULT_COLUMNS = [
    "search_no",
    "income_year",
    "company_id",
    "cause",
    "company_name",
    "owner_label",
]
# Default sort orders for the event table, as (column, descending).
SORT_ORDERS = (("jobs_2026", True), ("change_pct", False), ("company_name", False))


def report_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counties, tax zones and municipalities that the report covers, with their names."""
    return Study.open(spark, data_dir).report_regions


def region_numerators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the metric numerators per region: events and their owners, aid and jobs."""
    return Study.open(spark, data_dir).region_numerators().drop(*SELECTION_COLUMNS)


def region_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the metric denominators per region: all companies, owners, jobs and aid."""
    return Study.open(spark, data_dir).region_denominators().drop(*SELECTION_COLUMNS)


def region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five takeover metrics per region, as absolute and relative values."""
    return (
        Study.open(spark, data_dir).region_metrics().drop(*SELECTION_COLUMNS, "events")
    )


def region_metrics_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regional metrics for every combination of year, cause and employer filter."""
    return (
        Study.open(spark, data_dir).region_metrics(list_all_selections()).drop("events")
    )


def region_quintile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin regions into quintiles by their share of companies, owners, aid and jobs."""
    shares = (
        Study.open(spark, data_dir).region_metrics().filter(col("metric") != "growth")
    )
    classified = region_classes.assign_quintile_classes(shares)
    return classified.select(*REGION_KEY, "metric", "relative_value", "map_class")


def region_growth_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin regions by the gap between acquired companies' job growth and regional job growth."""
    growth = (
        Study.open(spark, data_dir).region_metrics().filter(col("metric") == "growth")
    )
    classified = region_classes.assign_diverging_classes(growth)
    return classified.select(*REGION_KEY, "relative_value", "extent", "map_class")


def rank_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most and least affected regions for each metric."""
    return region_classes.rank_regions(
        Study.open(spark, data_dir).region_metrics()
    ).select(
        "region_level",
        "metric",
        "region_code",
        "region_rank",
        "list_name",
        "absolute_value",
        "relative_value",
        "events",
    )


def national_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national KPIs for every filter combination."""
    return Study.open(spark, data_dir).national_kpis(list_all_selections())


def country_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten owner countries by companies, owners, jobs and aid."""
    return Study.open(spark, data_dir).country_breakdown()


def country_breakdown_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top owner countries per head-office region, for every filter combination."""
    return Study.open(spark, data_dir).country_breakdown_by_region(
        list_all_selections()
    )


def year_cause_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each cause and metric by year, nationally and per county."""
    return Study.open(spark, data_dir).year_cause_matrix()


def year_cause_matrix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each cause and metric by year per region, for all companies and for employers only."""
    return Study.open(spark, data_dir).year_cause_matrix_by_region()


def publish_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard tables from the report and return each region's map class and rank."""
    return follow_ups.publish_dashboard(Run.open(spark, data_dir, output_dir))


def browse_events(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = TABLE_VIEWS
) -> DataFrame:
    """Filter, search and paginate the event table, sorted by each column in both directions."""
    return Study.open(spark, data_dir).browse_events(searches)


def search_events(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = SAVED_SEARCHES
) -> DataFrame:
    """Find events by year, cause, employer status, head-office region and free text."""
    study = Study.open(spark, data_dir)
    has_zone_filter = any(
        search.region and search.region[0] == "zone" for search in searches
    )
    events = study.event_details if has_zone_filter else study.searchable_events
    return selection.search_events(events, searches).select(SEARCH_RESULT_COLUMNS)


def search_event_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    searches: Sequence[Search] = INDEX_SEARCHES,
) -> DataFrame:
    """Write a trigram index of the events and run the searches against it."""
    run = Run.open(spark, data_dir, output_dir)
    follow_ups.index_events(run)
    index = follow_ups.open_search_index(run.store)
    results = run_concurrently(
        spark, *[partial(index.find, search) for search in searches]
    )
    numbered = [df.withColumn("search_no", lit(i)) for i, df in enumerate(results, 1)]
    return stack(*numbered).select(SEARCH_RESULT_COLUMNS)


def page_events(
    spark: SparkSession,
    data_dir: str,
    orders: Sequence[tuple[str, bool]] = SORT_ORDERS,
    pages: int = 2,
) -> DataFrame:
    """Return the first pages of the event table for each sort order, with the total row count."""
    study = Study.open(spark, data_dir)
    can_skip_details = {column for column, _ in orders} <= set(
        study.bare_events_with_jobs.columns
    )
    source = "bare_events_with_jobs" if can_skip_details else "event_details"
    study.keep(source)
    paged = [
        selection.get_first_pages(getattr(study, source), *order, pages)
        for order in orders
    ]
    return stack(*paged).select(
        "sort_order",
        "row_no",
        "page_no",
        "total_rows",
        "income_year",
        "company_id",
        "company_name",
        f"jobs_{study.settings.horizon_year}",
        "change_pct",
    )


def turn_event_pages(
    spark: SparkSession,
    data_dir: str,
    orders: Sequence[tuple[str, bool]] = SORT_ORDERS,
    pages: int = 3,
) -> DataFrame:
    """Fetch the first pages of the event table for each sort order using cursor pagination."""
    events = Study.open(spark, data_dir).event_table

    def paginate(cursor: Cursor) -> DataFrame:
        fetched_pages = [read_page(events, cursor)]
        while fetched_pages[-1].following and len(fetched_pages) < pages:
            fetched_pages.append(read_page(events, fetched_pages[-1].following))
        df = stack(*[page.rows for page in fetched_pages])
        order = lit(cursor.column).alias("sort_order")
        return df.select(
            order, "row_no", "page_no", "income_year", "company_id", "company_name"
        )

    return stack(
        *run_concurrently(
            spark, *[partial(paginate, Cursor(*order)) for order in orders]
        )
    )
