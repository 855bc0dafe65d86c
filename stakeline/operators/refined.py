"""The refined control model, with stable holder keys and stakes summed into blocks by holder type.

Control requires a stake above 50 percent. Every company is classified, listed ones as 'listed'.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from stakeline.functions.numbers import total
from stakeline.operators.chains import attach_group_top, diagnose_truncated_chains
from stakeline.operators.holdings import CORPORATE, FOREIGN, PERSON
from stakeline.operators.joins import COMPANY_YEAR_KEY, stack, with_previous_year
from stakeline.settings import DEFAULT_SETTINGS, Settings

WALK = "walk"
LISTED = "listed"

# Control kind by the type of the majority holder. If no single holder has a majority, fall back to
# the block that does.
KIND_BY_HOLDER = {CORPORATE: WALK, FOREIGN: "foreign", PERSON: "synthetic_person"}
KIND_BY_BLOCK = {
    "foreign_block": "foreign",
    "person_block": "synthetic_person",
    "corporate_block": "jv_corporates",
}

# The first of these columns to differ between two years determines where in the chain control changed.
LOCUS_BY_COLUMN = {
    "own_top_key": "sold_here",
    "group_top": "inherited_from_above",
    "group_top_key": "sold_at_top",
}
DRIFT = "threshold_drift"

NODE_COLUMNS = [
    "income_year",
    "company_id",
    "top_key",
    "top_type",
    "top_stake",
    "foreign_block",
    "person_block",
    "corporate_block",
    "node_kind",
]


def build_control_nodes(
    profile: DataFrame,
    public_companies: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify each company's direct control as ``node_kind``. 'walk' means a domestic parent."""
    threshold = settings.control_threshold
    majority_type = when(col("top_stake") > threshold, col("top_type"))
    node_kind = coalesce(
        when(isnotnull("has_public_form"), LISTED),
        *[
            when(majority_type == holder_type, kind)
            for holder_type, kind in KIND_BY_HOLDER.items()
        ],
        *[when(col(block) > threshold, kind) for block, kind in KIND_BY_BLOCK.items()],
        lit("dispersed"),
    )
    with_listing = profile.join(public_companies, "company_id", "left")
    return with_listing.withColumn("node_kind", node_kind).select(NODE_COLUMNS)


def get_parent_links(nodes: DataFrame) -> DataFrame:
    """Return the ``parent_id`` of each company-year that has a domestic parent."""
    subsidiaries = nodes.filter(col("node_kind") == WALK)
    return subsidiaries.select(*COMPANY_YEAR_KEY, col("top_key").alias("parent_id"))


def control_chain(
    nodes: DataFrame, public_companies: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each company's ultimate parent and its control kind. Truncated chains stay 'walk'."""
    resolved = attach_group_top(
        nodes,
        public_companies,
        has_parent=col("node_kind") == WALK,
        own_columns=["top_key"],
        top_columns=["node_kind", "top_key"],
        max_depth=settings.max_chain_depth,
    )
    fallback_kind = when(col("has_public_form"), LISTED).otherwise(
        "external_not_in_register"
    )
    return resolved.select(
        "income_year",
        "company_id",
        "group_top",
        "depth",
        coalesce("top.node_kind", fallback_kind).alias("top_kind"),
        col("top_key").alias("own_top_key"),
        col("top.top_key").alias("group_top_key"),
    )


def control_changes(
    chain: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect year-over-year changes in ultimate control kind and where in the chain they occurred."""
    previous = col("previous")
    locus_cases = [
        when(~previous[column].eqNullSafe(col(column)), locus)
        for column, locus in LOCUS_BY_COLUMN.items()
    ]
    return (
        with_previous_year(chain, ["top_kind", *LOCUS_BY_COLUMN], settings.income_years)
        .filter(previous.top_kind != col("top_kind"))
        .select(
            "income_year",
            "company_id",
            previous.top_kind.alias("prev_kind"),
            col("top_kind").alias("curr_kind"),
            previous.group_top.alias("prev_group_top"),
            "group_top",
            "depth",
            coalesce(*locus_cases, lit(DRIFT)).alias("locus"),
        )
    )


def find_control_cycles(chain: DataFrame) -> DataFrame:
    """Find the cycle, or the ultimate parent beyond the depth limit, for each truncated chain."""
    return diagnose_truncated_chains(chain, is_cut=col("top_kind") == WALK)


def compare_variants(changes_by_variant: Mapping[str, DataFrame]) -> DataFrame:
    """Count transitions to foreign control, and those due to threshold drift, per variant and year."""
    labelled = [
        changes.withColumn("key_variant", lit(variant))
        for variant, changes in changes_by_variant.items()
    ]
    return (
        stack(*labelled)
        .filter(col("curr_kind") == FOREIGN)
        .groupBy("key_variant", "income_year")
        .agg(
            count("*").alias("into_foreign"),
            count_if(col("locus") == DRIFT).alias("drift"),
        )
    )


def roll_up_groups(
    chain: DataFrame, employment: DataFrame, aid: DataFrame
) -> DataFrame:
    """Aggregate companies, depth, jobs and aid per group. A standalone company is its own group."""
    return (
        chain.join(employment, "company_id", "left")
        .join(aid, "company_id", "left")
        .groupBy("income_year", "group_top", "top_kind")
        .agg(
            count("*").alias("companies"),
            F.max("depth").alias("max_depth"),
            count_if("has_employees").alias("employers"),
            total("employees").alias("employees"),
            total("aid").alias("aid"),
        )
    )
