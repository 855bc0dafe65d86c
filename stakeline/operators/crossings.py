"""Detect holders whose stake crossed a company law threshold between consecutive years."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from stakeline.functions.numbers import share_of, sum_if
from stakeline.operators.holdings import build_identity_keys
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join
from stakeline.settings import DEFAULT_SETTINGS, Settings

# Thresholds keyed by the labels used in the external feed.
THRESHOLDS = {
    "t_0100": 0.1,
    "t_0333": 0.333,
    "t_0500": 0.5,
    "t_0667": 0.667,
    "t_0900": 0.9,
}


def threshold_crossings(
    holdings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Return one row per year, holder and threshold crossed since the previous year.

    A stake crosses a threshold if it exceeds it in exactly one of the two years. Holders are
    identified by their stable key, and a holder that is absent in a year has a stake of 0. The
    company must have shares in both years. Years are pivoted into columns of one row per holder,
    which avoids a self-join across years.
    """
    year = col("income_year")
    rows = holdings.filter(year.isin(*settings.compared_years))

    def sum_shares_by_year(prefix: str) -> list[Column]:
        return [
            sum_if(year == y, "shares").alias(f"{prefix}_{y}")
            for y in settings.compared_years
        ]

    def compute_stake(y: int) -> Column:
        return share_of(f"held_{y}", f"issued_{y}")

    key = build_identity_keys(settings)["stable_key"].alias("holder_key")
    held_shares = rows.groupBy("company_id", key, "holder_id").agg(
        *sum_shares_by_year("held")
    )
    issued_shares = rows.groupBy("company_id").agg(*sum_shares_by_year("issued"))
    stake_pairs = [
        struct(
            lit(y).alias("income_year"),
            compute_stake(y - 1).alias("prev_stake"),
            compute_stake(y).alias("stake"),
        )
        for y in settings.income_years
    ]
    threshold_map = map_from_arrays(
        lit(list(thresholds)), lit(list(thresholds.values()))
    )
    was_above, is_above = (col(name) > col("limit") for name in ("prev_stake", "stake"))
    return (
        lookup_join(
            held_shares.filter(isnotnull("holder_key")),
            issued_shares,
            "company_id",
            "inner",
        )
        .select("company_id", "holder_key", "holder_id", inline(array(stake_pairs)))
        .filter(greatest("prev_stake", "stake") > min(thresholds.values()))
        .select("*", explode(threshold_map).alias("threshold_label", "limit"))
        .filter(was_above != is_above)
        .select(
            "income_year",
            "company_id",
            "holder_key",
            "threshold_label",
            when(is_above, "up").otherwise("down").alias("crossing_direction"),
            "holder_id",
            "prev_stake",
            "stake",
        )
    )


def flag_reported_crossings(crossings: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``in_feed``: whether the crossing appears in the external feed. Null ids never match."""
    join_key = [*COMPANY_YEAR_KEY, "holder_id", "threshold_label", "crossing_direction"]
    reported = feed.select(*join_key, lit(True).alias("in_feed")).distinct()
    flagged = crossings.join(reported, join_key, "left").fillna({"in_feed": False})
    return flagged.select(*crossings.columns, "in_feed")
