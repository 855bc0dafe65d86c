"""The basic control model: strict holder identity matching and one majority holder per level.

Control means a stake of more than half. Listed and public companies are not classified, and an
ownership chain that reaches one ends there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    when,
)

from stakeline.functions.text import name_key
from stakeline.operators.chains import attach_group_top
from stakeline.operators.establishments import employer_count_aggregates
from stakeline.operators.holdings import CORPORATE, FOREIGN, OTHER, PERSON
from stakeline.operators.joins import GROUP_YEAR_KEY, lookup_join, with_previous_year
from stakeline.operators.ranking import get_top_rows
from stakeline.settings import DEFAULT_SETTINGS, Settings

EXCLUDED_STATUS = "excluded_asa_vps"
HAS_PARENT_STATUS = "no_corp_parent"
FOREIGN_STATUSES = ("foreign_single", "foreign_sum")

# The status of a company with a domestic majority holder, by that holder's type.
DOMESTIC_STATUS_BY_HOLDER_TYPE = {
    CORPORATE: HAS_PARENT_STATUS,
    PERSON: "no_person_top",
    OTHER: "no_other_top",
}

# Maps the group top's status to the ultimate control class. Other statuses map to 'domestic'.
ULTIMATE_CLASS_BY_STATUS = {
    "foreign_single": "foreign",
    "foreign_sum": "foreign",
    "dispersed": "domestic_dispersed_top",
    EXCLUDED_STATUS: "domestic_listed_top",
    "parent_asa": "domestic_listed_top",
    HAS_PARENT_STATUS: "chain_cut",
}

STATUS_COLUMNS = [
    "income_year",
    "company_id",
    "top_key",
    "top_type",
    "top_name",
    "top_country",
    "top_stake",
    "foreign_block",
    "person_block",
    "direct_status",
    "tier",
]
CHAIN_COLUMNS = [
    "income_year",
    "company_id",
    "group_top",
    "depth",
    "top_status",
    "ultimate",
]
EMPLOYMENT_COLUMNS = ["has_employees", "employer_units", "employees"]


def direct_status(
    profile: DataFrame, public: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each company's direct control status and the ``tier`` of its largest stake."""
    threshold = settings.control_threshold
    stake = col("top_stake")
    status = (
        when(isnotnull("has_public_form"), EXCLUDED_STATUS)
        .when((stake > threshold) & (col("top_type") == FOREIGN), "foreign_single")
        .when(col("foreign_block") > threshold, "foreign_sum")
        .when(stake > threshold, _recode("top_type", DOMESTIC_STATUS_BY_HOLDER_TYPE))
        .otherwise("dispersed")
    )
    # Company law thresholds: squeeze-out, qualified majority, majority, blocking minority.
    tier = (
        when(stake > 0.9, "gt_90")
        .when(stake >= 2 / 3, "ge_2_3")
        .when(stake > 0.5, "gt_50")
        .when(stake > 1 / 3, "gt_1_3")
        .otherwise("le_1_3")
    )
    return (
        profile.join(public, "company_id", "left")
        .withColumns({"direct_status": status, "tier": tier})
        .drop("has_public_form")
    )


def build_control_chain(
    nodes: DataFrame, public: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each unlisted company's group top, that top's holders and the ultimate control class."""
    status = col("direct_status")
    holder_columns = ("top_name", "top_country", "top_stake", "foreign_block")
    inherited_columns = [name for name in holder_columns if name in nodes.columns]
    nodes_with_top = attach_group_top(
        nodes,
        public,
        has_parent=status == HAS_PARENT_STATUS,
        own_columns=["direct_status", "tier", "top_stake"],
        top_columns=["direct_status", *inherited_columns],
        max_depth=settings.max_chain_depth,
    ).filter(status != EXCLUDED_STATUS)
    fallback_status = when(col("has_public_form"), "parent_asa").otherwise(
        "parent_not_in_aksjebok"
    )
    ultimate = coalesce(
        when(status == "dispersed", "dispersed_skip"),
        _recode("top_status", ULTIMATE_CLASS_BY_STATUS),
        lit("domestic"),
    )
    return (
        nodes_with_top.withColumn(
            "top_status", coalesce("top.direct_status", fallback_status)
        )
        .withColumn("ultimate", ultimate)
        .select(
            *CHAIN_COLUMNS,
            "direct_status",
            "tier",
            col("top_stake").alias("own_top_stake"),
            *[f"top.{name}" for name in inherited_columns],
        )
    )


def link_foreign_owners(nodes: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up the largest foreign holder of each foreign-controlled company in the directory.

    An id match takes precedence over a name match. The id and country are resolved independently.
    """
    entry = struct("company_id", "law_country")
    by_id = directory.select(col("company_id").alias("owner_key"), entry.alias("by_id"))
    by_name = directory.groupBy("name_key").agg(F.min(entry).alias("by_name"))
    owners = nodes.filter(col("direct_status").isin(*FOREIGN_STATUSES))
    owners = lookup_join(owners, by_id, "owner_key").withColumn(
        "name_key", name_key("owner_name")
    )
    return lookup_join(owners, by_name, "name_key").select(
        "income_year",
        "company_id",
        "owner_name",
        "owner_country",
        "owner_stake",
        coalesce("by_id.company_id", "by_name.company_id").alias("linked_id"),
        coalesce("by_id.law_country", "by_name.law_country").alias("linked_country"),
    )


def build_control_result(
    chain: DataFrame, links: DataFrame, employment: DataFrame
) -> DataFrame:
    """Enrich the chain with each group top's foreign owner and each company's own employment."""
    owner_columns = [
        "owner_name",
        "owner_country",
        "owner_stake",
        "linked_id",
        "linked_country",
    ]
    return (
        lookup_join(
            chain, links.withColumnRenamed("company_id", "group_top"), GROUP_YEAR_KEY
        )
        .join(employment, "company_id", "left")
        .select(*chain.columns, *owner_columns, *EMPLOYMENT_COLUMNS)
    )


def find_control_transitions(
    result: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return companies whose ultimate control class changed from the previous year."""
    return (
        with_previous_year(result, ["ultimate", "group_top"], settings.income_years)
        .filter(col("previous.ultimate") != col("ultimate"))
        .select(
            "income_year",
            "company_id",
            col("previous.ultimate").alias("prev_ultimate"),
            col("ultimate").alias("curr_ultimate"),
            col("previous.group_top").alias("prev_group_top"),
            "group_top",
            "depth",
            "owner_name",
            "owner_country",
            "linked_id",
            *EMPLOYMENT_COLUMNS,
        )
    )


def compute_status_distribution(nodes: DataFrame) -> DataFrame:
    """Count companies per year and direct status."""
    return nodes.groupBy("income_year", "direct_status").agg(
        count("*").alias("companies")
    )


def compute_ultimate_distribution(result: DataFrame) -> DataFrame:
    """Count companies, employers and jobs per year and class, with chain depth statistics."""
    return result.groupBy("income_year", "ultimate").agg(
        *employer_count_aggregates(),
        count_if(col("depth") > 0).alias("via_chain"),
        F.max("depth").alias("max_depth"),
    )


def build_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Aggregate transitions into and out of foreign control by year and pair of classes."""
    return (
        transitions.filter(
            (col("prev_ultimate") == FOREIGN) | (col("curr_ultimate") == FOREIGN)
        )
        .groupBy("income_year", "prev_ultimate", "curr_ultimate")
        .agg(
            *employer_count_aggregates(), count_if(col("depth") > 0).alias("via_chain")
        )
    )


def compute_link_coverage(links: DataFrame) -> DataFrame:
    """Count foreign-controlled group tops per year: in total, with a linked owner, with a country.

    A company under direct foreign control is the top of its own chain, and only such companies can
    be the top of a foreign chain. ``links`` is therefore exactly those tops, so no chain traversal
    is needed.
    """
    return links.groupBy("income_year").agg(
        count("*").alias("foreign_tops"),
        count("linked_id").alias("linked"),
        count("owner_country").alias("with_country"),
    )


def get_top_takeovers(transitions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest employers that came under foreign control."""
    takeovers = transitions.filter(
        (col("curr_ultimate") == FOREIGN) & col("has_employees")
    ).select(
        "income_year",
        "company_id",
        "depth",
        "group_top",
        "owner_name",
        "owner_country",
        "linked_id",
        "employer_units",
        "employees",
    )
    order = [desc_nulls_last("employees"), asc("income_year"), asc("company_id")]
    return get_top_rows(takeovers, order, limit)


def _recode(column: str, mapping: dict[str, str]) -> Column:
    return coalesce(*[when(col(column) == old, new) for old, new in mapping.items()])
