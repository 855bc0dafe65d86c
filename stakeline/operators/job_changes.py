"""Decompose acquired companies' job changes into flows and benchmark them against peers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    substring,
    try_divide,
    try_element_at,
    when,
)

from stakeline.functions.numbers import total, sum_if
from stakeline.operators.bloom import semi_join
from stakeline.operators.holdings import FOREIGN
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.operators.refined import LISTED
from stakeline.settings import DEFAULT_SETTINGS, Settings

FLOW_COLUMNS = ["grown", "shrunk", "opened", "closed", "moved_in", "moved_out"]
# A peer's job count must be within this factor of the company's, in either direction (inclusive).
PEER_SIZE_RATIO = 2
INDUSTRY_YEAR_KEY = ["industry", "income_year"]


def compute_job_flows(
    events: DataFrame, snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each event's net job change into the six ``FLOW_COLUMNS``.

    Retained establishments have grown or shrunk. Gained ones were opened or moved in from another
    parent, and lost ones were closed or moved out. Each snapshot in the event year is compared
    with the corresponding snapshot in the horizon year, and the results are averaged.
    ``events`` must include job counts and is scanned more than once.
    """
    snapshot_pairs, snapshots_per_year = _get_snapshot_pairs(settings)
    company_snapshots = semi_join(snapshots, events, "company_id")
    jobs = coalesce(when(col("has_employees"), col("employees")), lit(0)).alias("jobs")
    timeline_entry = struct("snapshot_date", struct("company_id", jobs))
    timelines = (
        semi_join(snapshots, company_snapshots, "establishment_id")
        .groupBy("establishment_id")
        .agg(map_from_entries(collect_set(timeline_entry)).alias("timeline"))
    )
    date_pairs = array([struct(*map(lit, pair)) for pair in snapshot_pairs])
    comparisons = timelines.select(
        "timeline", inline(date_pairs).alias("income_year", "start", "end")
    )

    old, new = (
        try_element_at("timeline", date_column) for date_column in ("start", "end")
    )
    is_retained = old.company_id == new.company_id
    job_delta = new.jobs - old.jobs
    outflow_type = (
        when(is_retained, "shrunk").when(new.isNull(), "closed").otherwise("moved_out")
    )
    inflow_type = (
        when(is_retained, "grown").when(old.isNull(), "opened").otherwise("moved_in")
    )
    flow_entries = [
        struct(
            snapshot.company_id.alias("company_id"),
            flow.alias("flow"),
            when(is_retained, greatest(change, lit(0)))
            .otherwise(snapshot.jobs)
            .alias("jobs"),
        )
        for snapshot, flow, change in (
            (old, outflow_type, -job_delta),
            (new, inflow_type, job_delta),
        )
    ]
    flows = (
        comparisons.select("income_year", inline(array(flow_entries)))
        .groupBy(COMPANY_YEAR_KEY)
        .agg(
            *[
                (sum_if(col("flow") == flow, "jobs") / snapshots_per_year).alias(flow)
                for flow in FLOW_COLUMNS
            ]
        )
    )
    return (
        events.join(flows, COMPANY_YEAR_KEY, "left")
        .fillna(0.0, FLOW_COLUMNS)
        .select(
            "income_year",
            "company_id",
            "jobs_before",
            *FLOW_COLUMNS,
            f"jobs_{settings.horizon_year}",
        )
    )


def find_domestic_peers(
    chain: DataFrame, jobs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unlisted company-years of employers that were never foreign-owned, with job counts.

    ``jobs`` holds ``employees`` per company and year. The result reports them as ``jobs_before``
    for the income year and ``jobs_after`` for the horizon year.
    """
    is_listed = (col("top_kind") == LISTED) & (col("depth") == 0)
    domestic = (
        chain.groupBy("company_id")
        .agg(
            collect_set(when(~is_listed, col("income_year"))).alias("years"),
            bool_or(col("top_kind") == FOREIGN).alias("was_foreign"),
        )
        .filter(~col("was_foreign"))
    )
    jobs_by_year = map_from_entries(collect_list(struct("report_year", "employees")))
    horizon_jobs = coalesce(
        try_element_at("jobs", lit(settings.horizon_year)), lit(0.0)
    )
    return (
        domestic.join(
            jobs.groupBy("company_id").agg(jobs_by_year.alias("jobs")), "company_id"
        )
        .withColumn("income_year", explode("years"))
        .select(*COMPANY_YEAR_KEY, try_element_at("jobs", "income_year"), horizon_jobs)
        .toDF(*COMPANY_YEAR_KEY, "jobs_before", "jobs_after")
        .filter(col("jobs_before") > 0)
    )


def compute_peer_growth(
    events: DataFrame,
    peers: DataFrame,
    entities: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute ``expected_jobs`` for each acquired employer from the growth rate of its ``peers``.

    Peers are the :func:`find_domestic_peers` rows in the same year and two-digit industry, from
    half to twice the employer's size. To avoid a range join, peers are aggregated by size and each
    range is the difference of two cumulative sums. An industry with n jobs has O(sqrt(n)) distinct
    sizes, so the window partitions stay small regardless of the number of companies.
    """
    industries = entities.select(
        "company_id", substring("industry_code", 1, 2).alias("industry")
    )
    employers = events.filter(col("jobs_before") > 0).join(
        industries, "company_id", "left"
    )
    size = col("jobs_before")
    band_key = [*INDUSTRY_YEAR_KEY, "jobs_before"]

    aggregates = {
        "peers": count("*"),
        "before": F.sum(size),
        "after": F.sum("jobs_after"),
    }
    totals_by_size = (
        peers.join(industries.dropna(), "company_id")
        .groupBy(*INDUSTRY_YEAR_KEY, size.alias("size"))
        .agg(
            lit(0).alias("sign"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )
    # Bounds are inclusive: at equal size, the sign sorts lower bound, then peers, then upper bound.
    bounds = create_map(lit(-1), size / PEER_SIZE_RATIO, lit(1), size * PEER_SIZE_RATIO)
    bands = employers.select(band_key).dropna().distinct()
    cumulative_window = Window.partitionBy(INDUSTRY_YEAR_KEY).orderBy("size", "sign")
    band_totals = (
        stack(totals_by_size, bands.select("*", explode(bounds).alias("sign", "size")))
        .withColumns(
            {
                name: col("sign") * F.sum(name).over(cumulative_window)
                for name in aggregates
            }
        )
        .filter(col("sign") != 0)
        .groupBy(band_key)
        .agg(*[total(name).alias(name) for name in aggregates])
    )
    return lookup_join(
        employers, band_totals, band_key, scatter_by="company_id"
    ).select(
        "income_year",
        "company_id",
        "industry",
        "jobs_before",
        f"jobs_{settings.horizon_year}",
        coalesce("peers", lit(0)).alias("peers"),
        try_divide(size * col("after"), "before").alias("expected_jobs"),
    )


def _get_snapshot_pairs(settings: Settings) -> tuple[list[tuple[int, date, date]], int]:
    """Return (year, snapshot date, matching horizon date) tuples and the snapshot count per year."""
    dates_by_year = {
        year: [day for day in settings.employment_dates if day.year == year]
        for year in (*settings.income_years, settings.horizon_year)
    }
    horizon_dates = dates_by_year[settings.horizon_year]
    if any(len(dates) != len(horizon_dates) for dates in dates_by_year.values()):
        raise ValueError(
            "job flows need as many snapshots in each income year as in the latest"
        )
    pairs = [
        (year, *pair)
        for year in settings.income_years
        for pair in zip(dates_by_year[year], horizon_dates)
    ]
    return pairs, len(horizon_dates)
