"""State aid given as reduced payroll tax: award parsing, data quality checks and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    raise_error,
    trunc,
    when,
)

from stakeline.functions.parsing import is_not_blank, parse_amount, parse_date
from stakeline.settings import DEFAULT_SETTINGS, Settings

# Maps each raw string column to its typed column name and parser.
TYPED_FIELDS = {
    "award_date": ("awarded_on", parse_date),
    "received_date": ("received_on", parse_date),
    "amount": ("amount_value", parse_amount),
}


def parse_awards(
    raw_awards: DataFrame, schemes: DataFrame, strict: bool = True
) -> DataFrame:
    """Return the awards under the given schemes, with the scheme name and parsed dates and amount.

    Blank strings become null. Other unparseable values fail the job if ``strict`` is set, and
    become null otherwise.
    """
    typed_columns = []
    for field, (name, parse) in TYPED_FIELDS.items():
        value = parse(col(field))
        if strict:
            message = format_string(
                f"award %s: cannot read {field} '%s'", "award_id", field
            )
            value = coalesce(
                value, when(is_not_blank(col(field)), raise_error(message))
            )
        typed_columns.append(value.alias(name))
    return raw_awards.join(schemes, "scheme_id").select(
        *raw_awards.columns, "scheme_name", *typed_columns
    )


def find_unparseable_fields(raw_awards: DataFrame, schemes: DataFrame) -> DataFrame:
    """Return one row per award and unparseable field.

    ``blocks_load`` is true if the value would fail a strict load.
    """

    def get_unparseable_value(field: str) -> Column:
        raw_value, (_, parse) = col(field), TYPED_FIELDS[field]
        return when(
            is_not_blank(raw_value) & parse(raw_value).isNull(), raw_value
        ).alias(field)

    return (
        raw_awards.select(
            "award_id",
            "scheme_id",
            *[get_unparseable_value(field) for field in TYPED_FIELDS],
        )
        .unpivot(
            ["award_id", "scheme_id"], list(TYPED_FIELDS), "field_name", "raw_value"
        )
        .filter(isnotnull("raw_value"))
        .join(schemes, "scheme_id", "left")
        .select(
            "award_id",
            "scheme_id",
            "field_name",
            "raw_value",
            isnotnull("scheme_name").alias("blocks_load"),
        )
    )


def aid_by_recipient(
    awards: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count awards and sum aid per recipient under the latest year's schemes, net of repayments."""
    return (
        awards.filter(col("scheme_id").isin(*settings.aid_schemes))
        .groupBy("company_id")
        .agg(
            count("*").alias("awards"), F.sum(parse_amount(col("amount"))).alias("aid")
        )
    )


def aggregate_monthly_aid(parsed_awards: DataFrame) -> DataFrame:
    """Count awards and sum aid per recipient, scheme and award month. Supports streaming input."""
    month = trunc("awarded_on", "month").alias("award_month")
    return parsed_awards.groupBy("company_id", "scheme_id", month).agg(
        count("*").alias("awards"),
        F.sum("amount_value").alias("aid"),
        F.max("received_on").alias("last_received"),
    )


def awards_per_scheme(parsed_awards: DataFrame) -> DataFrame:
    """Count the awards under each scheme."""
    return parsed_awards.groupBy("scheme_id", "scheme_name").agg(
        count("*").alias("awards")
    )
