"""Aggregate register rows by holder key and build an ownership profile per company-year."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    element_at,
    explode,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from stakeline.functions.numbers import share_of, sum_if
from stakeline.operators import ranking
from stakeline.operators.holdings import CORPORATE, FOREIGN, OTHER, PERSON
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.operators.ranking import MAX_ROWS_PER_WINDOW
from stakeline.sources.buckets import BucketedTable
from stakeline.sources.scratch import estimated_bytes

# If a holder's rows have conflicting types, the earliest in this order takes precedence.
TYPE_PRECEDENCE = (FOREIGN, CORPORATE, OTHER, PERSON)
HOLDER_TYPE_BY_BLOCK = {
    "foreign_block": FOREIGN,
    "person_block": PERSON,
    "corporate_block": CORPORATE,
}

# The columns needed to determine control. All other holder columns are descriptive.
CONTROL_COLUMNS = ["income_year", "company_id", "holder_key", "holder_type", "shares"]
# Holder columns included in the ownership profile when present, mapped to their output suffixes.
PROFILE_FIELDS = {
    "holder_key": "key",
    "holder_type": "type",
    "holder_name": "name",
    "country": "country",
}


def merge_strict(classified: DataFrame) -> DataFrame:
    """Aggregate holdings to one row per company, year and strict key."""
    return _merge_by_key(classified, "strict_key", country=F.min("country"))


def merge_by_stable_key(classified: DataFrame) -> DataFrame:
    """Aggregate holdings to one row per company, year and stable key."""
    return _merge_by_key(classified, "stable_key", country=F.max("country"))


def _merge_by_key(classified: DataFrame, key: str, country: Column) -> DataFrame:
    """Aggregate by company, year and ``key``, using min/max so that row order does not matter.

    The holder type is aggregated as an integer. If the name and code columns are pruned downstream,
    only numeric aggregates remain, so Spark uses a hash aggregate instead of a sort aggregate.
    """
    types = lit(list(TYPE_PRECEDENCE))
    type_index = F.min(array_position(types, col("holder_type"))).cast("int")
    return classified.groupBy(*COMPANY_YEAR_KEY, col(key).alias("holder_key")).agg(
        element_at(types, type_index).alias("holder_type"),
        F.min("holder_name").alias("holder_name"),
        country.alias("country"),
        F.min("holder_form").alias("holder_form"),
        F.sum("shares").alias("shares"),
    )


def rank_holders(
    holders: DataFrame,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
    holdings: DataFrame | None = None,
) -> DataFrame:
    """Add each holder's stake and rank, ordered by shares descending and then by key, nulls last.

    Pass the source ``holdings`` to detect skewed companies without running the merge twice.
    """
    skew_options = {"max_rows_per_window": max_rows_per_window, "sized_by": holdings}
    return _with_rank(holders, partial(ranking.rank_and_total, **skew_options))


def bucket_by_company(
    rows: DataFrame, sized_by: DataFrame | None = None
) -> BucketedTable:
    """Bucket holdings or holders by company, keeping skewed company-years separate."""
    regular, skewed = ranking.split_skewed_groups(
        rows, COMPANY_YEAR_KEY, MAX_ROWS_PER_WINDOW, sized_by
    )
    return BucketedTable.deal(
        regular, skewed, estimated_bytes(rows if sized_by is None else sized_by)
    )


def append_to_buckets(
    stored_parts: Sequence[DataFrame], rows: DataFrame
) -> BucketedTable:
    """Append ``rows`` for new company-years to a stored table's parts, using the same bucketing.

    Stored rows are not reshuffled unless the bucket count differs between years.
    """
    if not (existing := BucketedTable.among(stored_parts)):
        return bucket_by_company(stack(*stored_parts, rows))
    regular, skewed = ranking.split_skewed_groups(
        rows, COMPANY_YEAR_KEY, MAX_ROWS_PER_WINDOW
    )
    num_buckets = existing[0].buckets
    appended = BucketedTable(
        regular.repartition(num_buckets, "company_id"), skewed, num_buckets
    )
    return BucketedTable.stack([*existing, appended])


def merge_and_rank_holders(classified: BucketedTable) -> BucketedTable:
    """Apply :func:`merge_by_stable_key` and rank holders within buckets, with no extra shuffle."""
    regular, skewed, num_buckets = classified
    if skewed is not None:
        skewed = _with_rank(merge_by_stable_key(skewed), ranking.rank_in_slices)
    return BucketedTable(
        _with_rank(merge_by_stable_key(regular), ranking.rank_in_windows),
        skewed,
        num_buckets,
    )


def merge_holders_with_stake(classified: BucketedTable) -> DataFrame:
    """Apply :func:`merge_by_stable_key` and add stakes within buckets, omitting names and ranks."""
    regular, skewed, _ = classified.map(
        lambda rows: merge_by_stable_key(rows).select(CONTROL_COLUMNS)
    )
    total_shares = F.sum("shares").over(Window.partitionBy(COMPANY_YEAR_KEY))
    regular_stakes = regular.withColumn("total_shares", total_shares).select(
        *CONTROL_COLUMNS, share_of("shares", "total_shares").alias("stake")
    )
    return (
        regular_stakes
        if skewed is None
        else regular_stakes.unionByName(with_stake(skewed))
    )


def _with_rank(holders: DataFrame, rank: Callable[..., DataFrame]) -> DataFrame:
    sort_order = [desc_nulls_last("shares"), asc_nulls_last("holder_key")]
    return rank(holders, COMPANY_YEAR_KEY, sort_order, "shares").select(
        "income_year",
        *[name for name in holders.columns if name != "income_year"],
        share_of("shares", "group_total").alias("stake"),
        col("rank").cast("int").alias("holder_rank"),
    )


def with_stake(holders: DataFrame) -> DataFrame:
    """Add each holder's stake without ranking. The stake is null unless total shares are positive."""
    totals = holders.groupBy(COMPANY_YEAR_KEY).agg(
        F.sum("shares").alias("total_shares")
    )
    with_total = lookup_join(holders, totals, COMPANY_YEAR_KEY)
    return with_total.withColumn("stake", share_of("shares", "total_shares")).drop(
        "total_shares"
    )


def ownership_profile(holders: DataFrame) -> DataFrame:
    """Summarise ownership per company-year in a single aggregation with a map-side combine.

    ``top_*`` columns describe the largest holder and ``owner_*`` the largest foreign one, if any.
    ``*_block`` columns hold the combined stake per holder type. Shares are summed before dividing,
    so that a stake of exactly half is exactly 0.5, with no floating-point error.
    """
    shares = col("shares")
    holder_type = col("holder_type")
    fields = {
        column: name
        for column, name in PROFILE_FIELDS.items()
        if column in holders.columns
    }
    # Structs compare field by field, so the minimum is the holder that rank_holders ranks first.
    rank_key = struct(
        shares.isNull().alias("lacks_shares"),
        (-shares).alias("minus_shares"),
        isnull("holder_key").alias("lacks_key"),
        *fields,
    )
    aggregated = holders.groupBy(COMPANY_YEAR_KEY).agg(
        F.sum(shares).alias("total_shares"),
        F.min(rank_key).alias("top"),
        F.min(when(holder_type == FOREIGN, rank_key)).alias("owner"),
        *[
            sum_if(holder_type == block_type, "shares").alias(name)
            for name, block_type in HOLDER_TYPE_BY_BLOCK.items()
        ],
    )

    def build_holder_columns(role: str) -> list[Column]:
        exprs = {name: col(role)[column] for column, name in fields.items()}
        exprs["stake"] = share_of(-col(role).minus_shares, "total_shares")
        return [expr.alias(f"{role}_{name}") for name, expr in exprs.items()]

    return aggregated.select(
        "income_year",
        "company_id",
        "total_shares",
        *build_holder_columns("top"),
        *build_holder_columns("owner"),
        *[
            coalesce(share_of(name, "total_shares"), lit(0.0)).alias(name)
            for name in HOLDER_TYPE_BY_BLOCK
        ],
    )


def compute_stake_quantiles(
    holders: DataFrame, percentiles: Sequence[int] = (20, 40, 60, 80, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of positive stakes per year and holder type.

    Uses mergeable sketches. Each result is an observed stake, with a rank error of at most 0.1%.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        holders.filter(col("stake") > 0)
        .groupBy("income_year", "holder_type")
        .agg(
            count("*").alias("holders"),
            percentile_approx("stake", fractions, accuracy=1000).alias("stakes"),
        )
    )
    stake_by_percentile = map_from_arrays(lit(list(percentiles)), "stakes")
    return summaries.select(
        "*", explode(stake_by_percentile).alias("percent_point", "stake")
    ).select("income_year", "holder_type", "percent_point", "holders", "stake")
