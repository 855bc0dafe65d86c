"""Direct ownership model: the share of each company held directly by foreign shareholders.

Ownership chains are not traversed, listed companies are included, and exactly 50% is a majority.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from stakeline.functions.numbers import correlation, percentage, share_of, sum_if
from stakeline.functions.parsing import is_finite
from stakeline.operators.joins import (
    COMPANY_YEAR_KEY,
    lookup_join,
    stack,
    with_previous_year,
)
from stakeline.settings import DEFAULT_SETTINGS, Settings

# How a foreign majority was identified, in priority order: the first majority share sets the channel.
CHANNEL_BY_SHARE_COLUMN = {
    "utla_share": "UTLA_owner",
    "form_share": "NUF_or_UTLA_owner",
    "country_share": "foreign_landkode",
}


def compute_foreign_share(
    holdings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute foreign ownership fractions for each company-year with a positive share count."""
    by_country = col("by_country")
    by_form = col("by_form")
    conditions = {
        "foreign_share": by_country | by_form,
        "country_share": by_country,
        "form_share": by_form & ~by_country,
        "utla_share": col("holder_form") == settings.foreign_entity_form,
    }
    total_shares = F.sum("shares")
    fractions = [
        share_of(sum_if(cond, "shares"), total_shares).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        holdings.groupBy("income_year", "company_id")
        .agg(total_shares.alias("total_shares"), *fractions)
        .filter(col("total_shares") > 0)
    )


def compute_foreign_shift(
    shares: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare foreign shares year over year, flagging new majorities and first foreign stakes."""
    threshold = settings.control_threshold
    prev_share = col("previous.foreign_share")
    curr_share = col("foreign_share")
    channels = [
        when(col(share) >= threshold, name)
        for share, name in CHANNEL_BY_SHARE_COLUMN.items()
    ]
    return with_previous_year(shares, ["foreign_share"], settings.income_years).select(
        "income_year",
        "company_id",
        prev_share.alias("prev_share"),
        "foreign_share",
        "country_share",
        "form_share",
        "utla_share",
        ((prev_share < threshold) & (curr_share >= threshold)).alias("became_majority"),
        ((prev_share == 0) & (curr_share > 0)).alias("became_any"),
        coalesce(*channels, lit("mixed")).alias("channel"),
    )


def compute_foreign_prevalence(
    shares: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute yearly percentages of companies with any, majority or UTLA foreign ownership."""
    company_count = count("*")
    share = col("foreign_share")
    is_majority = share >= settings.control_threshold
    return shares.groupBy("income_year").agg(
        company_count.alias("companies"),
        percentage(count_if(share > 0), company_count, 2).alias("pct_any"),
        percentage(count_if(is_majority), company_count, 2).alias("pct_majority"),
        percentage(count_if(col("utla_share") > 0), company_count, 3).alias("pct_utla"),
    )


def summarize_foreign_shift(shift: DataFrame, employment: DataFrame) -> DataFrame:
    """Aggregate new majorities and their jobs by year and channel, with yearly subtotals as 'all'."""
    is_new = col("became_majority")
    return (
        shift.join(employment, "company_id", "left")
        .groupingSets(
            [["income_year", "channel"], ["income_year"]], "income_year", "channel"
        )
        .agg(
            count_if(is_new).alias("new_majorities"),
            count_if(is_new & col("has_employees")).alias("with_employees"),
            F.sum(when(is_new, col("employer_units"))).alias("employer_units"),
            F.sum(when(is_new, col("employees"))).alias("employees"),
            count_if("became_any").alias("first_foreign_stakes"),
        )
        .fillna({"channel": "all"})
    )


def reconcile_with_panel(
    shares: DataFrame,
    panel: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute yearly agreement metrics between our foreign shares and an external panel's."""
    years = list(settings.income_years)
    threshold = settings.control_threshold
    matched = lookup_join(
        panel.filter(col("income_year").isin(years)), shares, COMPANY_YEAR_KEY, "inner"
    )
    year_spine = panel.sparkSession.range(1).select(
        explode(lit(years)).alias("income_year")
    )
    estimate = when(is_finite(col("share_foreign")), col("share_foreign"))
    country_share = col("country_share")
    foreign_share = col("foreign_share")
    return (
        stack(matched, year_spine)
        .groupBy("income_year")
        .agg(
            count("company_id").alias("matched"),
            F.round(correlation(estimate, country_share), 4).alias("corr_country"),
            F.round(correlation(estimate, foreign_share), 4).alias("corr_total"),
            count_if(F.abs(estimate - country_share) < tolerance).alias(
                "agree_country"
            ),
            count_if(F.abs(estimate - foreign_share) < tolerance).alias("agree_total"),
            count_if((foreign_share >= threshold) & (estimate < threshold)).alias(
                "missed_majorities"
            ),
        )
    )


def count_form_only_crossings(
    crossings: DataFrame,
    holdings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    label: str = "t_0500",
) -> DataFrame:
    """Count threshold crossings by holders that are foreign by legal form but not by country code."""
    join_keys = [*COMPANY_YEAR_KEY, "holder_id"]
    in_years = col("income_year").isin(*settings.income_years)
    form_only = holdings.filter(in_years & col("by_form") & ~col("by_country"))
    at_threshold = crossings.filter(in_years & (col("threshold_label") == label))
    return (
        lookup_join(
            at_threshold, form_only.select(join_keys).distinct(), join_keys, "inner"
        )
        .groupBy("income_year", "threshold_label", "crossing_direction")
        .agg(count("*").alias("crossings"))
    )
