"""Municipalities and their payroll-tax zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    split,
    upper,
    when,
)

from stakeline.functions.numbers import whole_units
from stakeline.functions.text import extract_county_code, strip_whitespace, title_case
from stakeline.operators.joins import stack
from stakeline.settings import DEFAULT_SETTINGS, Settings

# Zone codes used in the rule lists. Unlisted municipalities default to the full rate.
FULL_RATE_ZONE = "I"
REDUCED_ZONES = ("II", "III", "IV", "IVa", "V")
SPLIT_ZONE = "partial"
# Display labels for the two zones that are renamed in the report.
PUBLISHED_FULL_RATE_ZONE = "I/Ia"
PUBLISHED_SPLIT_ZONE = "delt"

RULE_JOIN_KEY = ["county", "rule_name"]


def explode_zone_rules(rule_lists: DataFrame) -> DataFrame:
    """Explode rule lists to one row per zone, county and trimmed, upper-cased municipality name."""
    exploded = rule_lists.withColumn("name", explode(split("municipality_names", ",")))
    return exploded.select(
        "tax_zone", "county", upper(strip_whitespace("name")).alias("rule_name")
    )


def assign_zones(
    municipalities: DataFrame, rules: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each municipality a zone. Names repeat across counties, so the join key includes county."""
    unique_rules = rules.groupBy(RULE_JOIN_KEY).agg(F.min("tax_zone").alias("tax_zone"))
    eligible = municipalities.filter(
        ~col("municipality").isin(*settings.zoneless_municipalities)
    )
    return (
        _with_rule_key(eligible)
        .join(unique_rules, RULE_JOIN_KEY, "left")
        .fillna({"tax_zone": FULL_RATE_ZONE})
        .select("municipality", "municipality_name", "tax_zone")
    )


def unmatched_zone_rules(rules: DataFrame, zones: DataFrame) -> DataFrame:
    """Return rules that match no municipality, usually because of a merger or a typo."""
    return rules.join(_with_rule_key(zones), RULE_JOIN_KEY, "left_anti").select(
        rules.columns
    )


def count_municipalities_by_zone(
    zones: DataFrame, municipalities: DataFrame, size_threshold: int = 50
) -> DataFrame:
    """Count municipalities per zone whose business activity (``size_index``) exceeds the threshold."""
    active = municipalities.filter(col("size_index") > size_threshold)
    return (
        zones.join(active, "municipality", "left_semi")
        .groupBy("tax_zone")
        .agg(count("*").alias("municipalities"))
    )


def to_published_zone(zone: Column) -> Column:
    """Map a zone code to its report label, defaulting unknown codes to the full-rate zone."""
    return (
        when(zone.isin(*REDUCED_ZONES), zone)
        .when(zone == SPLIT_ZONE, PUBLISHED_SPLIT_ZONE)
        .otherwise(PUBLISHED_FULL_RATE_ZONE)
    )


def municipality_totals(
    workplaces: DataFrame, aid: DataFrame, entities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Sum jobs and aid for municipalities in a known county that have employers or aid recipients.

    Jobs are attributed to the location of current ``workplaces``, and aid to the recipient's head office.
    """
    jobs = workplaces.filter("has_employees").select(
        "municipality", coalesce("employees", lit(0)).alias("jobs")
    )
    head_offices = entities.join(aid, "company_id", "left").select(
        "municipality", "municipality_name", "awards", "aid"
    )
    # Group by name first so that only numeric aggregates run over the large tables.
    sums = [F.sum(name).alias(name) for name in ("jobs", "awards", "aid")]
    totals = (
        stack(jobs, head_offices)
        .groupBy("municipality", "municipality_name")
        .agg(*sums)
        .groupBy("municipality")
        .agg(F.min("municipality_name").alias("name"), *sums)
        .filter(isnotnull("jobs") | isnotnull("awards"))
    )
    return filter_known_counties(totals, counties).select(
        "municipality",
        "county",
        coalesce(title_case("name"), "municipality").alias("municipality_name"),
        "jobs",
        whole_units("aid").alias("aid"),
    )


def municipality_dimension(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the municipality dimension by adding published zones to :func:`municipality_totals`."""
    return totals.join(
        zones.select("municipality", "tax_zone"), "municipality", "left"
    ).select(
        "municipality",
        "county",
        "municipality_name",
        to_published_zone(col("tax_zone")).alias("tax_zone"),
        "jobs",
        "aid",
    )


def filter_known_counties(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Derive ``county`` from the municipality code and keep only rows in a known county."""
    with_county = df.withColumn("county", extract_county_code("municipality"))
    return with_county.join(counties, "county", "left_semi")


def with_published_zone(df: DataFrame, municipality_dim: DataFrame) -> DataFrame:
    """Add ``tax_zone`` from the municipality dimension, defaulting to the full-rate zone."""
    zones = municipality_dim.select("municipality", "tax_zone")
    return df.join(zones, "municipality", "left").fillna(
        {"tax_zone": PUBLISHED_FULL_RATE_ZONE}
    )


def _with_rule_key(municipalities: DataFrame) -> DataFrame:
    return municipalities.withColumns(
        {
            "county": extract_county_code("municipality"),
            "rule_name": upper("municipality_name"),
        }
    )
