"""Counts of unlisted companies and owners per region, used as denominators for relative metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from stakeline.functions.numbers import total
from stakeline.functions.text import extract_county_code
from stakeline.operators.geography import FULL_RATE_ZONE, to_published_zone
from stakeline.operators.joins import lookup_join, stack
from stakeline.settings import DEFAULT_SETTINGS, Settings

REGION_COLUMNS = ["income_year", "county", "tax_zone", "municipality"]
COUNT_COLUMNS = ["companies", "employer_companies", "owners", "employer_owners"]

# 2^14 registers give a HyperLogLog sketch a standard error of about 0.8 percent.
SKETCH_PRECISION = 14


def eligible_companies(directory: DataFrame, public_companies: DataFrame) -> DataFrame:
    """Return unlisted companies that have a municipality, with location and employer flag."""
    located = directory.filter(isnotnull("municipality"))
    return located.join(public_companies, "company_id", "left_anti").select(
        "company_id",
        "municipality",
        extract_county_code("municipality").alias("county"),
        coalesce("has_employees", lit(False)).alias("has_employees"),
    )


def filter_to_universe(
    df: DataFrame,
    eligible: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    is_bucketed: bool = False,
) -> DataFrame:
    """Filter to the configured income years and :func:`eligible_companies`, adding their columns.

    Set ``is_bucketed`` for input bucketed by company, which has no skewed keys and is not shuffled.
    """
    year_filtered = df.filter(col("income_year").isin(*settings.income_years))
    if is_bucketed:
        enriched = year_filtered.join(eligible, "company_id")
    else:
        enriched = lookup_join(year_filtered, eligible, "company_id", "inner")
    return enriched.select(*df.columns, *eligible.drop("company_id").columns)


def population_counts(
    companies: DataFrame, holders: DataFrame, zones: DataFrame | None
) -> DataFrame:
    """Compute exact company and owner counts per year for each municipality, county-zone and county.

    ``companies`` and ``holders`` are the company-years and holders from :func:`filter_to_universe`;
    a holder may have several rows. Without ``zones``, only county-level counts are returned.
    """
    level = (
        when(isnotnull("municipality"), "municipality")
        .when(isnotnull("tax_zone"), "county_zone")
        .otherwise("county")
    )
    company_counts = _group_by_region(companies, zones).agg(
        count("*").alias("companies"),
        count_if("has_employees").alias("employer_companies"),
    )
    owners = _deduplicate_owners_by_region(holders.dropna(subset="holder_key"), zones)
    return (
        stack(company_counts, owners)
        .groupBy(REGION_COLUMNS)
        .agg(*[total(name).alias(name) for name in COUNT_COLUMNS])
        .select(
            "income_year",
            level.alias("region_level"),
            *REGION_COLUMNS[1:],
            *COUNT_COLUMNS,
        )
    )


def _deduplicate_owners_by_region(
    holders: DataFrame, zones: DataFrame | None
) -> DataFrame:
    """Return indicator rows that sum to the distinct owner counts per year and region.

    Shuffling by owner, year and county avoids skew from large regions such as the capital.
    """
    if zones is None:
        is_employer = F.max(col("has_employees").cast("int"))
        by_county = _group_by_region(holders, None, "holder_key")
        return by_county.agg(
            lit(1).alias("owners"), is_employer.alias("employer_owners")
        )

    def build_region_entries(location: Column) -> Column:
        zone = location.tax_zone
        null_string = lit(None).cast("string")
        levels = (
            (null_string, null_string),
            (zone, null_string),
            (zone, location.municipality),
        )
        entries = [
            struct(
                tax_zone.alias("tax_zone"),
                municipality.alias("municipality"),
                flag.alias("employs"),
            )
            for tax_zone, municipality in levels
            for flag in (lit(False), location.has_employees.eqNullSafe(True))
        ]
        return array(*entries)

    locations = collect_set(struct("tax_zone", "municipality", "has_employees")).alias(
        "places"
    )
    regions = array_distinct(flatten(transform("places", build_region_entries)))
    employer_flag = col("employs").cast("int")
    return (
        _with_zones(holders, zones)
        .groupBy("holder_key", "income_year", "county")
        .agg(locations)
        .select("income_year", "county", inline(regions))
        .select(
            *REGION_COLUMNS,
            (1 - employer_flag).alias("owners"),
            employer_flag.alias("employer_owners"),
        )
    )


def _group_by_region(
    df: DataFrame, zones: DataFrame | None, *extra_keys: str
) -> GroupedData:
    if zones is None:
        null_columns = dict.fromkeys(
            ("tax_zone", "municipality"), lit(None).cast("string")
        )
        return df.withColumns(null_columns).groupBy(*extra_keys, *REGION_COLUMNS)
    county_key = [*extra_keys, "income_year", "county"]
    grouping_sets = [
        county_key,
        [*county_key, "tax_zone"],
        [*county_key, "tax_zone", "municipality"],
    ]
    return _with_zones(df, zones).groupingSets(
        grouping_sets, *extra_keys, *REGION_COLUMNS
    )


def _with_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast(zones.select("municipality", "tax_zone")), "municipality", "left"
    )
    return joined.fillna({"tax_zone": FULL_RATE_ZONE})


def population_pivot(
    population: DataFrame, counties: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the counts by year, with one row per ``region_key`` in the known counties."""
    level = col("region_level")
    zone = to_published_zone(col("tax_zone"))
    region_key = (
        when(level == "municipality", format_string("k:%s", "municipality"))
        .when(level == "county", format_string("f:%s", "county"))
        .otherwise(format_string("z:%s:%s", "county", zone))
    )
    yearly_counts = [
        F.sum(when(col("income_year") == year, col(name))).alias(f"{name}_{year}")
        for year in settings.income_years
        for name in COUNT_COLUMNS
    ]
    known_regions = population.join(counties, "county", "left_semi")
    return known_regions.groupBy(region_key.alias("region_key")).agg(*yearly_counts)


def approx_owner_population(universe: DataFrame) -> DataFrame:
    """Estimate distinct owners per year and county, with totals across either labelled 'all'.

    A single scan builds one HyperLogLog sketch per year and county. The totals merge those
    sketches, which avoids double-counting owners and shuffling holder keys.
    """
    sketches = universe.groupBy(
        col("income_year").cast("string").alias("year_filter"), "county"
    ).agg(
        count("*").alias("holder_rows"),
        hll_sketch_agg("holder_key", SKETCH_PRECISION).alias("sketch"),
    )
    return (
        sketches.cube("year_filter", "county")
        .agg(
            F.sum("holder_rows").alias("holder_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_owners"),
        )
        .fillna("all", ["year_filter", "county"])
    )
