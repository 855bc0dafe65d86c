"""Legal entity attributes from two registers: legal form, listing status, name and head office."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
)

from stakeline.functions.text import name_key
from stakeline.operators.joins import stack
from stakeline.settings import DEFAULT_SETTINGS, Settings


def flatten_entities(nested: DataFrame) -> DataFrame:
    """Flatten the current register's legal form and head office structs into top-level columns."""
    return nested.select(
        "company_id",
        "company_name",
        col("legal_form.code").alias("legal_form"),
        "has_employees",
        "employees",
        "business_address.municipality",
        "business_address.municipality_name",
    )


def merge_legal_forms(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Return one legal form per company. The fallback adds missing IDs but does not fill null forms."""
    fallback_only = fallback.join(primary, "company_id", "left_anti")
    return stack(
        primary.select("company_id", "legal_form", lit(False).alias("from_fallback")),
        fallback_only.select(
            "company_id", "legal_form", lit(True).alias("from_fallback")
        ),
    )


def listed_ids(listings: DataFrame) -> DataFrame:
    """Return the distinct IDs of companies ever registered in the securities depository."""
    return listings.select(col("company_id").cast("string")).dropna().distinct()


def public_companies(
    forms: DataFrame, listings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return companies that are listed or have the public legal form (``has_public_form``)."""
    by_form = forms.filter(col("legal_form") == settings.public_form)
    return (
        stack(
            by_form.select("company_id", lit(True).alias("has_public_form")),
            listings.select("company_id", lit(False).alias("has_public_form")).dropna(),
        )
        .groupBy("company_id")
        .agg(F.max("has_public_form").alias("has_public_form"))
    )


def company_directory(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return current company details, falling back to the snapshot for name and head office."""
    fallback = snapshot.select(
        "company_id", struct("company_name", "municipality").alias("old")
    )
    return current.join(fallback, "company_id", "full").select(
        "company_id",
        coalesce("company_name", "old.company_name").alias("company_name"),
        coalesce("municipality", "old.municipality").alias("municipality"),
        "has_employees",
        "employees",
    )


def foreign_entity_directory(
    snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return registered foreign entities, including deleted ones, with a name matching key."""
    return snapshot.filter(col("legal_form") == settings.foreign_entity_form).select(
        "company_id",
        "company_name",
        col("foreign_law_country_code").alias("law_country"),
        name_key("company_name").alias("name_key"),
    )


def profile_foreign_registrations(snapshot: DataFrame, top: int = 8) -> DataFrame:
    """Profile field completeness for the legal forms with the most entities registered abroad."""
    number_col = "foreign_registration_number"
    country_col = "foreign_law_country_code"
    return (
        snapshot.filter(isnotnull(number_col) | isnotnull(country_col))
        .groupBy("legal_form")
        .agg(
            count("*").alias("entities"),
            count(number_col).alias("with_number"),
            count(country_col).alias("with_law_country"),
        )
        .orderBy(desc("entities"), asc_nulls_last("legal_form"))
        .limit(top)
    )


def sample_foreign_branches(
    snapshot: DataFrame, size: int = 5, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first ``size`` branches by ID that have a governing-law country, for inspection."""
    is_branch = col("legal_form") == settings.branch_form
    return (
        snapshot.filter(is_branch & isnotnull("foreign_law_country_code"))
        .select(
            "company_id",
            "company_name",
            "legal_form",
            "foreign_law_country_code",
            "foreign_registration_number",
            "country_code",
        )
        .orderBy("company_id")
        .limit(size)
    )


def union_snapshots(entities: DataFrame, establishments: DataFrame) -> DataFrame:
    """Union the year-end entity and establishment snapshots under a common schema."""
    common_cols = ["municipality", "industry_code", "deletion_date"]
    return stack(
        entities.select(
            lit("entity").alias("record_kind"),
            col("company_id").alias("record_id"),
            col("company_name").alias("record_name"),
            "legal_form",
            *common_cols,
        ),
        establishments.select(
            lit("establishment").alias("record_kind"),
            col("establishment_id").alias("record_id"),
            col("establishment_name").alias("record_name"),
            col("company_id").alias("parent_id"),
            *common_cols,
        ),
    ).select(
        "record_kind",
        "record_id",
        "record_name",
        "parent_id",
        "legal_form",
        *common_cols,
    )


def snapshot_counts(records: DataFrame) -> DataFrame:
    """Return one row with the record count of each snapshot in :func:`union_snapshots`."""
    kind = col("record_kind")
    return records.agg(
        count_if(kind == "entity").alias("entities"),
        count_if(kind == "establishment").alias("establishments"),
    )
