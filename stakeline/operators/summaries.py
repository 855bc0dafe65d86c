"""Report summaries: national KPIs, owner country rankings, and metrics by year and cause.

Unlike the regional metrics, these use each company's total jobs, regardless of workplace location.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    try_divide,
)

from stakeline.functions.numbers import percent_change, total, sum_if
from stakeline.operators.causes import ALREADY_FOREIGN, EVENT_CAUSES, MOVE, SALE
from stakeline.operators.events import with_country_name
from stakeline.operators.joins import aggregate_to_grid
from stakeline.operators.regions import (
    CELL_KEY,
    DENOMINATOR_COLUMNS,
    EVENT_KIND_COLUMNS,
    REGION_KEY,
    build_head_office_facts,
    build_metric_rows,
    union_with_national,
)
from stakeline.operators.selection import (
    SELECTION_COLUMNS,
    Selection,
    explode_selections,
    selected,
)
from stakeline.settings import DEFAULT_SETTINGS, Settings

SHARE_COLUMNS = {
    "companies": "company_share",
    "owners": "owner_share",
    "jobs": "job_share",
    "aid": "aid_share",
}
CAUSE_COLUMNS = {
    SALE: "sale_value",
    MOVE: "move_value",
    ALREADY_FOREIGN: "already_foreign_value",
}


def national_kpis(
    events: DataFrame,
    denominators: DataFrame,
    selections: Sequence[Selection],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute one row of KPIs per selection from events with jobs and the regional denominators.

    Events without a location are included, while the denominators cover only known counties.
    """
    cell_key = SELECTION_COLUMNS
    expand_to_cells = partial(selected, selections=selections, settings=settings)
    single_row = events.sparkSession.range(1, numPartitions=1)
    movers = (
        expand_to_cells(events.filter(col("cause") == MOVE))
        .select(*cell_key, "owner_label")
        .distinct()
    )
    growth = percent_change("jobs_before", "jobs_after")
    national_growth = percent_change("base_before", "base_after")
    return aggregate_to_grid(
        explode_selections(single_row, selections, settings).select(cell_key),
        *build_head_office_facts(events, cell_key, expand_to_cells),
        _aggregate_company_jobs(events, cell_key, expand_to_cells, settings),
        movers.select(*cell_key, lit(1).alias("movers")),
        denominators.filter(col("region_level") == "county").select(
            *cell_key, *DENOMINATOR_COLUMNS
        ),
    ).select(
        *cell_key,
        "events",
        "employer_events",
        "owners",
        "movers",
        "jobs_before",
        "jobs_after",
        "aid",
        try_divide("events", "all_companies").alias("company_share"),
        try_divide("owners", "all_owners").alias("owner_share"),
        try_divide("aid", "all_aid").alias("aid_share"),
        growth.alias("growth_pct"),
        national_growth.alias("national_growth_pct"),
        (growth - national_growth).alias("growth_gap"),
    )


def country_breakdown(
    events: DataFrame,
    countries: DataFrame,
    top: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
    cell_key: Sequence[str] = (),
    expand_to_cells: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Rank the top owner countries by each of four metrics, with shares and a breakdown by cause.

    By default all events are ranked together. With ``cell_key``, each cell is ranked separately:
    events are pre-aggregated by owner, then replicated into their cells by ``expand_to_cells``.
    Shares are relative to all events in a cell. The window functions run on one aggregated row per
    country.
    """
    metrics = list(SHARE_COLUMNS)
    by_owner = events.groupBy(*EVENT_KIND_COLUMNS, "owner_country", "owner_label").agg(
        count("*").alias("companies"),
        total(f"jobs_{settings.horizon_year}").alias("jobs"),
        total("aid").alias("aid"),
    )
    country_key = [*cell_key, "owner_country"]
    aggregated = (
        expand_to_cells(by_owner)
        .groupingSets([country_key, [*country_key, "cause"]], *country_key, "cause")
        .agg(
            count_distinct("owner_label").alias("owners"),
            *[F.sum(name).alias(name) for name in ("companies", "jobs", "aid")],
        )
    )
    metric_values = map_from_arrays(lit(metrics), array(*metrics).cast("array<double>"))
    is_country_total = isnull("cause")
    by_country = (
        aggregated.select("*", explode(metric_values).alias("metric", "value"))
        .groupBy("metric", *country_key)
        .agg(
            sum_if(is_country_total, "value").alias("metric_value"),
            *[sum_if(is_country_total, name).alias(name) for name in metrics],
            *[
                sum_if(col("cause") == cause, "value").alias(name)
                for cause, name in CAUSE_COLUMNS.items()
            ],
        )
    )
    metric_window = Window.partitionBy(*cell_key, "metric")
    rank = row_number().over(
        metric_window.orderBy(desc("metric_value"), "owner_country")
    )
    shares = [
        coalesce(try_divide(name, F.sum(name).over(metric_window)), name).alias(
            share_column
        )
        for name, share_column in SHARE_COLUMNS.items()
    ]
    return (
        with_country_name(by_country, countries)
        .select(
            *cell_key,
            "metric",
            rank.alias("country_rank"),
            "owner_country",
            "country_name",
            "metric_value",
            *shares,
            *CAUSE_COLUMNS.values(),
        )
        .filter(col("country_rank") <= top)
    )


def year_and_cause_selections(
    employers_only: bool = False, settings: Settings = DEFAULT_SETTINGS
) -> list[Selection]:
    """Return one selection for each combination of year and cause."""
    pairs = product(settings.income_years, EVENT_CAUSES)
    return [Selection(year, cause, employers_only) for year, cause in pairs]


def year_cause_matrix(
    events: DataFrame,
    denominators: DataFrame,
    expand_to_cells: Callable[[DataFrame], DataFrame],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the five metrics by year and cause, nationally and per region in ``denominators``.

    ``denominators`` must be built for :func:`year_and_cause_selections`. ``expand_to_cells`` must
    replicate rows into the same selections, both for their head office regions and nationally.
    """
    denominators = union_with_national(
        denominators, denominators.filter(col("region_level") == "county")
    )
    cells = aggregate_to_grid(
        denominators.select(CELL_KEY),
        *build_head_office_facts(events, CELL_KEY, expand_to_cells),
        _aggregate_company_jobs(events, CELL_KEY, expand_to_cells, settings),
        denominators.select(*CELL_KEY, *DENOMINATOR_COLUMNS),
    ).withColumns(
        {"income_year": col("year_filter").cast("int"), "cause": col("cause_filter")}
    )
    return build_metric_rows(
        cells, [*REGION_KEY, "employers_only", "income_year", "cause"], selected_years=1
    )


def _aggregate_company_jobs(
    events: DataFrame,
    cell_key: Sequence[str],
    expand_to_cells: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> DataFrame:
    by_kind = events.groupBy(EVENT_KIND_COLUMNS).agg(
        count_if("is_employer").alias("employer_events"),
        F.sum("jobs_before").alias("jobs_before"),
        F.sum(f"jobs_{settings.horizon_year}").alias("jobs_after"),
    )
    return expand_to_cells(by_kind).select(
        *cell_key, "employer_events", "jobs_before", "jobs_after"
    )
