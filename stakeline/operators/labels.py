"""Manually maintained code lists, exposed as two-column lookup tables that join by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def counties(labels: DataFrame) -> DataFrame:
    """Return the known counties. Locations outside them are excluded from regional figures."""
    return _get_code_list(labels, "county", "county", "county_name")


def get_country_names(labels: DataFrame) -> DataFrame:
    """Return the country name for each owner country code."""
    return _get_code_list(labels, "country", "owner_country", "country_name")


def get_payroll_tax_schemes(labels: DataFrame) -> DataFrame:
    """Return the payroll-tax subset of the aid register's schemes."""
    return _get_code_list(labels, "scheme", "scheme_id", "scheme_name")


def get_zone_rates(labels: DataFrame) -> DataFrame:
    """Return the payroll-tax rate of each published zone as a string."""
    return _get_code_list(labels, "zone_rate", "tax_zone", "zone_rate")


def get_cause_labels(labels: DataFrame) -> DataFrame:
    """Return the display label for each cause."""
    return _get_code_list(labels, "cause", "cause", "cause_name")


def _get_code_list(
    labels: DataFrame, code_list: str, code_alias: str, caption_alias: str
) -> DataFrame:
    entries = labels.filter(col("code_list") == code_list)
    return entries.select(
        col("code").alias(code_alias), col("caption").alias(caption_alias)
    )
