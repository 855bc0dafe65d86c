"""Workplace snapshot normalization, employment per company, and parent company changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    lower,
    when,
    year,
)

from stakeline.functions.parsing import parse_headcount
from stakeline.operators.joins import lookup_join
from stakeline.operators.ranking import get_top_rows
from stakeline.settings import DEFAULT_SETTINGS, Settings


def parse_csv_dump(raw: DataFrame) -> DataFrame:
    """Parse the CSV dump into typed columns. Its flag is lowercase and is matched case-sensitively."""
    return raw.select(
        "establishment_id",
        "company_id",
        (col("has_employees") == "true").alias("has_employees"),
        parse_headcount(col("employees"), "int").alias("employees"),
    )


def parse_archived_snapshots(raw: DataFrame) -> DataFrame:
    """Parse the archived snapshots' flag (case-insensitive) and headcount from strings."""
    return raw.select(
        "establishment_id",
        "snapshot_date",
        "company_id",
        "municipality",
        (lower("has_employees") == "true").alias("has_employees"),
        parse_headcount(col("employees")).alias("employees"),
    )


def flatten_recent_snapshots(nested: DataFrame) -> DataFrame:
    """Flatten the recent snapshots to the schema of :func:`parse_archived_snapshots`."""
    return nested.select(
        "establishment_id",
        "snapshot_date",
        "company_id",
        "site_address.municipality",
        "has_employees",
        "employees",
    )


def employment_snapshots(
    archived: DataFrame, recent: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalize and union the archived and recent snapshots used in the yearly averages."""
    snapshot_date = col("snapshot_date")
    parsed_archived = parse_archived_snapshots(
        archived.filter(snapshot_date.isin(*settings.archived_dates))
    )
    flat_recent = flatten_recent_snapshots(
        recent.filter(snapshot_date.isin(*settings.recent_dates))
    )
    return parsed_archived.unionByName(flat_recent).select(
        "establishment_id",
        "snapshot_date",
        year(snapshot_date).alias("report_year"),
        "company_id",
        "municipality",
        "has_employees",
        "employees",
    )


def company_employment(dump: DataFrame) -> DataFrame:
    """Sum employer units and known headcount per parent. Headcounts below five are not published."""
    return dump.groupBy("company_id").agg(
        count_if("has_employees").alias("employer_units"),
        F.sum("employees").alias("employees"),
        bool_or("has_employees").alias("has_employees"),
    )


def employer_count_aggregates() -> list[Column]:
    """Return company, employer and job aggregates for rows with :func:`company_employment` columns."""
    return [
        count("*").alias("companies"),
        count_if("has_employees").alias("employers"),
        F.sum("employees").alias("employees"),
    ]


def with_parent_forms(
    transfers: DataFrame, forms: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the legal forms of ``old_parent`` and ``new_parent``, and flag if only the new is foreign."""
    is_foreign = {}
    for prefix in ("old", "new"):
        id_col = f"{prefix}_parent"
        form_col = f"{prefix}_form"
        transfers = lookup_join(
            transfers,
            forms.select("company_id", "legal_form").toDF(id_col, form_col),
            id_col,
        )
        is_foreign[prefix] = (
            col(form_col).isin(*settings.foreign_forms).eqNullSafe(True)
        )
    return transfers.withColumn(
        "to_foreign_form", is_foreign["new"] & ~is_foreign["old"]
    )


def find_reparented_workplaces(
    dump: DataFrame,
    later_snapshot: DataFrame,
    forms: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find workplaces whose parent changed in the later snapshot, keeping their earlier headcount.

    This captures asset sales, which never appear in the shareholder register.
    """
    new_parents = later_snapshot.select(
        "establishment_id", col("company_id").alias("new_parent")
    )
    transfers = (
        dump.withColumnRenamed("company_id", "old_parent")
        .join(new_parents, "establishment_id")
        .filter(col("old_parent") != col("new_parent"))
    )
    return with_parent_forms(transfers, forms, settings).select(
        "establishment_id",
        "old_parent",
        "new_parent",
        "old_form",
        "new_form",
        "has_employees",
        "employees",
        "to_foreign_form",
    )


def summarize_reparented(transfers: DataFrame) -> DataFrame:
    """Return one summary row for all parent changes and for those to a foreign legal form."""
    to_foreign = col("to_foreign_form")
    has_employees = col("has_employees")
    return transfers.agg(
        count("*").alias("moved"),
        count_if(has_employees).alias("moved_employers"),
        count_if(to_foreign).alias("to_foreign"),
        count_if(to_foreign & has_employees).alias("to_foreign_employers"),
        F.sum(when(to_foreign, col("employees"))).alias("to_foreign_employees"),
    )


def get_top_reparented(transfers: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest workplaces transferred to a foreign branch or entity."""
    foreign_transfers = transfers.filter("to_foreign_form").select(
        "establishment_id",
        "old_parent",
        "old_form",
        "new_parent",
        "new_form",
        "has_employees",
        "employees",
    )
    return get_top_rows(
        foreign_transfers,
        [desc_nulls_last("employees"), asc("establishment_id")],
        limit,
    )
