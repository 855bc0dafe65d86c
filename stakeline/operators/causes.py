"""Attribute changes into foreign control to a sale, an owner's emigration or a stake increase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stakeline.functions.numbers import round_half_up, share_of
from stakeline.functions.text import first_name
from stakeline.operators.bloom import semi_join
from stakeline.operators.establishments import employer_count_aggregates
from stakeline.operators.holders import ownership_profile
from stakeline.operators.holdings import (
    FOREIGN,
    NAME_PREFIX,
    PERSON,
    PERSON_PREFIX,
    SERIAL_PREFIX,
    extract_birth_year,
)
from stakeline.operators.joins import COMPANY_YEAR_KEY, GROUP_YEAR_KEY, lookup_join
from stakeline.operators.ranking import get_top_rows
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources.scratch import materialize

SALE = "sale"
MOVE = "move"
ALREADY_FOREIGN = "already_foreign_owner"
# Changes with these causes count as events in the published report.
EVENT_CAUSES = (SALE, MOVE, ALREADY_FOREIGN)

OWNER_COLUMNS = [
    "owner_key",
    "owner_name",
    "owner_country",
    "owner_stake",
    "owner_is_person",
]
PRIOR_COLUMNS = ["prior_stake", "prior_type"]
MOVER_COLUMNS = ["mover_key", "mover_stake", "mover_country"]

# Maps key prefixes to registration forms, for owners without a foreign legal form.
ID_FORM_BY_PREFIX = {
    PERSON_PREFIX: "person",
    SERIAL_PREFIX: "serial_number",
    NAME_PREFIX: "name_only",
}


def select_current_and_prior_year(
    rows: DataFrame, cohort: DataFrame, company_column: str
) -> DataFrame:
    """Filter holdings or holders to each ``cohort`` row's company, in its year and the prior year."""
    year = col("income_year")
    company_years = cohort.select(company_column, explode(array(year, year - 1))).toDF(
        *COMPANY_YEAR_KEY
    )
    return semi_join(rows, company_years, COMPANY_YEAR_KEY)


def trace_foreign_owners(
    holders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each company-year's largest foreign holder against the prior year's holders.

    ``prior_*`` describe the holder with the same key. ``mover_*`` describe the domestic person
    with the same first name and the nearest stake within the tolerance, who is assumed to have
    emigrated. Every holder is compared with only one owner, so both matches take a single linear
    pass regardless of how many holders a company has. ``holders`` is read more than once.
    """
    owners = materialize(_get_largest_foreign_holders(holders), "foreign_owners")
    shifted_holders = holders.withColumn("income_year", col("income_year") + 1)
    prior_holders = lookup_join(
        shifted_holders, owners, COMPANY_YEAR_KEY, "inner"
    ).withColumn("stake", share_of("shares", "prior_total"))
    stake_diff = F.abs(col("stake") - col("owner_stake"))
    is_same_holder = col("holder_key") == col("owner_key")
    is_emigrant_candidate = (
        stake_diff <= settings.emigrant_tolerance
    ) & _is_same_person(settings)
    prior = struct(
        col("stake").alias("prior_stake"), col("holder_type").alias("prior_type")
    )
    mover = struct(
        stake_diff.alias("gap"),
        col("holder_key").alias("mover_key"),
        col("stake").alias("mover_stake"),
        col("country").alias("mover_country"),
    )
    history = (
        prior_holders.filter(is_same_holder | is_emigrant_candidate)
        .groupBy(COMPANY_YEAR_KEY)
        .agg(
            F.min(when(is_same_holder, prior)).alias("prior"),
            F.min(when(is_emigrant_candidate, mover)).alias("mover"),
        )
    )
    return owners.join(history, COMPANY_YEAR_KEY, "left").select(
        "income_year",
        "company_id",
        *OWNER_COLUMNS,
        *[f"prior.{name}" for name in PRIOR_COLUMNS],
        *[f"mover.{name}" for name in MOVER_COLUMNS],
    )


def _get_largest_foreign_holders(holders: DataFrame) -> DataFrame:
    prior_year_window = (
        Window.partitionBy("company_id").orderBy("income_year").rangeBetween(-1, -1)
    )
    return (
        ownership_profile(holders)
        .withColumn("prior_total", first("total_shares").over(prior_year_window))
        .filter(isnotnull("owner_type"))
        .withColumn("owner_is_person", col("owner_key").startswith(PERSON_PREFIX))
        .select(*COMPANY_YEAR_KEY, *OWNER_COLUMNS, "prior_total")
    )


def _is_same_person(settings: Settings) -> Column:
    """Match a domestic person to the foreign owner by first name and, if available, birth year.

    An emigrant may be assigned a serial number, and then has no birth year to compare.
    """
    same_birth_year = extract_birth_year("holder_key", settings) == extract_birth_year(
        "owner_key", settings
    )
    return (
        (col("holder_type") == PERSON)
        & (same_birth_year | ~col("owner_is_person"))
        & (first_name("holder_name") == first_name("owner_name"))
    )


def filter_emigrants(owners: DataFrame) -> DataFrame:
    """Return the traced owners that matched a domestic person from the prior year."""
    return owners.filter(isnotnull("mover_key")).select(
        "income_year",
        "company_id",
        "owner_key",
        "owner_stake",
        "owner_country",
        *MOVER_COLUMNS,
    )


def attribute_change_causes(changes: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the group top's traced owner and, for changes into foreign control, the ``cause``.

    The owner is traced once per group top and reused for all of its subsidiaries.
    """
    has_prior_stake = isnotnull("prior_stake")
    cause = (
        when(isnull("owner_key"), "unresolved")
        .when(isnotnull("mover_key"), MOVE)
        .when(~has_prior_stake, SALE)
        .when(col("prior_type") == FOREIGN, ALREADY_FOREIGN)
        .otherwise("stake_change")
    )
    owners_by_top = owners.withColumnRenamed("company_id", "group_top")
    return lookup_join(changes, owners_by_top, GROUP_YEAR_KEY).select(
        *changes.columns,
        *OWNER_COLUMNS,
        *PRIOR_COLUMNS,
        *MOVER_COLUMNS,
        when(col("curr_kind") == FOREIGN, cause).alias("cause"),
    )


def with_employment(attributed_changes: DataFrame, employment: DataFrame) -> DataFrame:
    """Add each company's own employer flag and headcount, keeping ``cause`` as the last column."""
    leading_columns = [name for name in attributed_changes.columns if name != "cause"]
    joined = attributed_changes.join(employment, "company_id", "left")
    return joined.select(*leading_columns, "has_employees", "employees", "cause")


def passages(attributed_changes: DataFrame) -> DataFrame:
    """Return the changes into foreign control that are reported as events."""
    return attributed_changes.filter(col("cause").isin(*EVENT_CAUSES))


def cause_by_locus(attributed_changes: DataFrame) -> DataFrame:
    """Count companies that came under foreign control per year, cause and position in the chain."""
    return (
        attributed_changes.filter(col("curr_kind") == FOREIGN)
        .groupBy("income_year", "cause", "locus")
        .agg(count("*").alias("companies"))
    )


def summarize_causes_by_owner_kind(attributed_changes: DataFrame) -> DataFrame:
    """Count companies, jobs and groups entering foreign control per year, cause and owner kind."""
    kind = when(col("owner_is_person"), "person").otherwise("corporate")
    return (
        attributed_changes.filter(col("curr_kind") == FOREIGN)
        .groupBy("income_year", "cause", kind.alias("owner_kind"))
        .agg(
            *employer_count_aggregates(),
            count_distinct("group_top").alias("group_tops"),
        )
    )


def controlling_owner_forms(
    events: DataFrame, legal_forms: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count events per year and registration form of the controlling owner."""
    foreign_entities = legal_forms.filter(
        col("legal_form").isin(*settings.foreign_forms)
    ).select(col("company_id").alias("owner_key"), "legal_form")
    key = col("owner_key")
    prefix_forms = [
        when(key.startswith(prefix), form) for prefix, form in ID_FORM_BY_PREFIX.items()
    ]
    owner_form = coalesce("legal_form", *prefix_forms, lit("other_entity"))
    return (
        lookup_join(events, foreign_entities, "owner_key")
        .groupBy("income_year", owner_form.alias("owner_form"))
        .agg(
            count("*").alias("events"),
            count_distinct("group_top").alias("group_tops"),
            count_distinct(key).alias("owners"),
        )
    )


def get_top_moves(attributed_changes: DataFrame, limit: int = 12) -> DataFrame:
    """Return the largest employers whose owner emigrated. Internal use only: exposes full names."""
    moves = attributed_changes.filter(
        (col("cause") == MOVE) & col("has_employees")
    ).select(
        "income_year",
        "company_id",
        "group_top",
        "owner_name",
        "mover_country",
        "owner_country",
        *[
            round_half_up(col(name), 3).alias(name)
            for name in ("mover_stake", "owner_stake")
        ],
        "employees",
    )
    order = [desc_nulls_last("employees"), asc("income_year"), asc("company_id")]
    return get_top_rows(moves, order, limit)


def get_top_move_destinations(
    attributed_changes: DataFrame, limit: int = 12
) -> DataFrame:
    """Return emigrants' destination countries per year, ranked by company count.

    ``limit`` applies to the whole result, which is sorted with the earliest year first.
    """
    destinations = (
        attributed_changes.filter(col("cause") == MOVE)
        .groupBy("income_year", "owner_country")
        .agg(
            count("*").alias("companies"),
            count_distinct("group_top").alias("group_tops"),
            count_if("has_employees").alias("employers"),
        )
    )
    order = [asc("income_year"), desc("companies"), asc_nulls_last("owner_country")]
    return get_top_rows(destinations, order, limit)
