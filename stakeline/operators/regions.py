"""Absolute and relative foreign takeover metrics per county, tax zone and municipality.

Companies, owners and aid are attributed to the head office location, and jobs to the workplace
location. A cell is one combination of selection and region.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from stakeline.functions.numbers import positive_or_null, percent_change, sum_if
from stakeline.operators.geography import (
    filter_known_counties,
    to_published_zone,
    with_published_zone,
)
from stakeline.operators.joins import stack, aggregate_to_grid
from stakeline.operators.selection import (
    ALL,
    LEVEL_COLUMNS,
    SELECTION_COLUMNS,
    Selection,
    explode_selections,
    selected,
)
from stakeline.settings import DEFAULT_SETTINGS, Settings

REGION_KEY = ["region_level", "region_code"]
CELL_KEY = [*SELECTION_COLUMNS, *REGION_KEY]
NATIONAL = "national"
# The columns that fully determine which cells an event belongs to.
EVENT_KIND_COLUMNS = ["municipality", "income_year", "cause", "is_employer"]
DENOMINATOR_COLUMNS = [
    "all_companies",
    "all_owners",
    "base_before",
    "base_after",
    "all_aid",
]


def list_regions(municipality_dim: DataFrame, counties: DataFrame) -> DataFrame:
    """List the known counties, the report's municipalities and their zones, with region names.

    Only counties are listed if ``municipality_dim`` has no ``tax_zone`` column.
    """
    levels = [counties.select(lit("county"), "county", "county_name")]
    if "tax_zone" in municipality_dim.columns:
        levels.append(
            municipality_dim.select(lit("zone"), "tax_zone", "tax_zone").distinct()
        )
        levels.append(
            municipality_dim.select(
                lit("municipality"), "municipality", "municipality_name"
            )
        )
    return stack(*[level.toDF(*REGION_KEY, "region_name") for level in levels])


def assign_regions(
    df: DataFrame, municipality_dim: DataFrame | None, counties: DataFrame
) -> DataFrame:
    """Explode each row into one row per region level, based on its municipality.

    Rows outside the known counties are dropped. Without ``municipality_dim`` to look up zones in,
    the zone level is omitted.
    """
    located = filter_known_counties(df, counties)
    return _explode_region_levels(
        located
        if municipality_dim is None
        else with_published_zone(located, municipality_dim)
    )


def union_with_national(regional: DataFrame, national: DataFrame) -> DataFrame:
    """Union regional and national rows, giving the latter the region key ('national', 'all')."""
    national_key = {"region_level": lit(NATIONAL), "region_code": lit(ALL)}
    return stack(regional, national.withColumns(national_key))


def build_head_office_facts(
    events: DataFrame,
    cell_key: Sequence[str],
    explode_to_cells: Callable[[DataFrame], DataFrame],
    kind_columns: Sequence[str] = tuple(EVENT_KIND_COLUMNS),
) -> list[DataFrame]:
    """Build additive facts per cell: event counts, distinct owners and aid (once per company).

    ``explode_to_cells`` replicates a row into every cell that its ``kind_columns`` match. The
    fan-out can be dozens of rows, so events are pre-aggregated: by owner, and by each aid
    recipient's set of event kinds.
    """
    owner_key = ["owner_label", "owner_country"]
    owners = (
        explode_to_cells(
            events.groupBy(*kind_columns, *owner_key).agg(F.count("*").alias("events"))
        )
        .groupBy(*cell_key, *owner_key)
        .agg(F.sum("events").alias("events"))
        .select(*cell_key, "events", lit(1).alias("owners"))
    )
    aid_by_kinds = (
        events.filter(isnotnull("aid"))
        .groupBy("company_id", "aid")
        .agg(sort_array(collect_set(struct(*kind_columns))).alias("kinds"))
        .groupBy("kinds")
        .agg(F.sum("aid").alias("aid"))
        .select("*", inline("kinds"))
    )
    return [
        owners,
        explode_to_cells(aid_by_kinds)
        .select(*cell_key, "kinds", "aid")
        .distinct()
        .drop("kinds"),
    ]


def compute_numerators(
    events: DataFrame,
    job_history: DataFrame,
    municipality_dim: DataFrame,
    counties: DataFrame,
    selections: Sequence[Selection],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate events, owners, aid and jobs per selection and region, filling empty cells with 0."""
    year = col("report_year")
    jobs = (
        events.select("company_id", *EVENT_KIND_COLUMNS)
        .drop("municipality")
        .join(job_history, "company_id")
        .groupBy(EVENT_KIND_COLUMNS)
        .agg(
            sum_if(year == col("income_year"), "employees").alias("jobs_before"),
            sum_if(year == settings.horizon_year, "employees").alias("jobs_after"),
        )
    )

    def explode_to_cells(df: DataFrame) -> DataFrame:
        return selected(
            assign_regions(df, municipality_dim, counties), selections, settings
        )

    return aggregate_to_grid(
        _build_cell_grid(municipality_dim, counties, selections, settings),
        *build_head_office_facts(events, CELL_KEY, explode_to_cells),
        explode_to_cells(jobs).select(*CELL_KEY, "jobs_before", "jobs_after"),
    )


def compute_denominators(
    population: DataFrame,
    baseline_jobs: DataFrame,
    municipality_dim: DataFrame,
    counties: DataFrame,
    selections: Sequence[Selection],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute total companies, owners, jobs and aid per selection and region.

    Companies, owners and jobs are summed over the selected years, as events are, so a company
    present in two years counts twice. Zone totals are the sum of their county-zone counts.
    """
    level = col("region_level")
    year = col("report_year")
    region_code = when(
        level == "county_zone", to_published_zone(col("tax_zone"))
    ).otherwise(coalesce("municipality", "county"))
    region_counts = (
        population.join(counties, "county", "left_semi")
        .withColumn("region_code", region_code)
        .replace("county_zone", "zone", "region_level")
    )

    def get_eligible_count(name: str) -> Column:
        count = when(col("employers_only"), col(f"employer_{name}")).otherwise(
            col(name)
        )
        return when(array_contains("years", col("income_year")), count).alias(
            f"all_{name}"
        )

    locations = municipality_dim.drop("municipality_name", "jobs")
    jobs_and_aid = _explode_region_levels(
        stack(locations, baseline_jobs.join(locations.drop("aid"), "municipality"))
    )
    jobs = col("employees")
    return aggregate_to_grid(
        _build_cell_grid(municipality_dim, counties, selections, settings),
        explode_selections(region_counts, selections, settings).select(
            *CELL_KEY, get_eligible_count("companies"), get_eligible_count("owners")
        ),
        explode_selections(jobs_and_aid, selections, settings).select(
            *CELL_KEY,
            when(array_contains("years", year), jobs).alias("base_before"),
            when(year == settings.horizon_year, jobs * size("years")).alias(
                "base_after"
            ),
            col("aid").alias("all_aid"),
        ),
    )


def region_metrics(
    numerators: DataFrame,
    denominators: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join numerators to denominators and return each cell's five metrics with its event count."""
    num_years = when(col("year_filter") == ALL, len(settings.income_years)).otherwise(1)
    baselines = {
        name: positive_or_null(name) for name in ("jobs_before", "base_before")
    }
    cells = numerators.join(denominators, CELL_KEY).withColumns(baselines)
    return build_metric_rows(cells, [*CELL_KEY, "events"], num_years)


def build_metric_rows(
    cells: DataFrame, id_columns: Sequence[str], selected_years: Column | int
) -> DataFrame:
    """Compute the five metrics from numerators and denominators, unpivoted to one row per metric.

    Absolute growth is in percent; relative growth is its difference from the region's overall
    growth, in percentage points.
    """
    growth = percent_change("jobs_before", "jobs_after")
    all_jobs = col("base_after") / selected_years
    metrics = {
        "companies": (col("events"), try_divide("events", "all_companies")),
        "owners": (col("owners"), try_divide("owners", "all_owners")),
        "aid": (col("aid"), try_divide("aid", "all_aid")),
        "jobs": (col("jobs_after"), try_divide("jobs_after", all_jobs)),
        "growth": (growth, growth - percent_change("base_before", "base_after")),
    }
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            absolute.cast("double").alias("absolute_value"),
            relative.alias("relative_value"),
        )
        for name, (absolute, relative) in metrics.items()
    ]
    return cells.select(*id_columns, inline(array(*metric_structs)))


def _explode_region_levels(df: DataFrame) -> DataFrame:
    levels = {
        level: column for level, column in LEVEL_COLUMNS.items() if column in df.columns
    }
    code_by_level = map_from_arrays(lit(list(levels)), array(*levels.values()))
    return df.select("*", explode(code_by_level).alias(*REGION_KEY))


def _build_cell_grid(
    municipality_dim: DataFrame,
    counties: DataFrame,
    selections: Sequence[Selection],
    settings: Settings,
) -> DataFrame:
    """Return all cell keys, allowing duplicates to avoid the shuffle in :func:`list_regions`."""
    locations = (
        stack(counties, municipality_dim)
        if "tax_zone" in municipality_dim.columns
        else counties
    )
    regions = _explode_region_levels(locations).filter(isnotnull("region_code"))
    return explode_selections(regions, selections, settings).select(CELL_KEY)
