"""Skew-aware ranking and top-N queries that never sort a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from stakeline.operators.joins import lookup_join
from stakeline.sources.scratch import materialize

# Maximum size of a group that is ranked in a single task.
MAX_ROWS_PER_WINDOW = 100_000
# Maximum number of skewed group keys to put in an IN filter, which lets the scan skip other rows.
MAX_COLLECTED_GROUPS = 1000


def get_top_rows(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``row_no`` as the first column.

    Each task keeps only its local top rows, so the window processes at most ``limit`` rows.
    """
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def rank_and_total(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column],
    weight: str,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``rank`` in its group and the group's summed weight as ``group_total``.

    Regular groups use a window. Skewed groups are range-partitioned and ranked in parallel.
    ``order`` must have no ties, and ``rows`` may be read more than once. ``sized_by`` is an optional
    table that is cheaper to count and must have at least as many rows in each group.
    """
    regular, skewed = split_skewed_groups(
        rows, group_keys, max_rows_per_window, sized_by
    )
    ranked = rank_in_windows(regular, group_keys, order, weight)
    if skewed is None:
        return ranked
    return ranked.unionByName(rank_in_slices(skewed, group_keys, order, weight))


def split_skewed_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    max_rows: int,
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_rows`` and skewed groups (``None`` if there are none)."""
    group_sizes = (rows if sized_by is None else sized_by).groupBy(*group_keys).count()
    skewed = materialize(group_sizes.filter(col("count") > max_rows), "crowded_groups")
    hot_keys = [row[0] for row in skewed.take(MAX_COLLECTED_GROUPS + 1)]
    if not hot_keys:
        return rows, None
    pruned = (
        rows.filter(col(group_keys[0]).isin(hot_keys))
        if len(hot_keys) <= MAX_COLLECTED_GROUPS
        else rows
    )
    return lookup_join(rows, skewed, group_keys, "left_anti"), lookup_join(
        pruned, skewed, group_keys, "left_semi"
    )


def rank_in_windows(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[Column], weight: str
) -> DataFrame:
    """Compute :func:`rank_and_total` for groups that are each known to fit in a single task."""
    rank_window = Window.partitionBy(*group_keys).orderBy(*order)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "rank": row_number().over(rank_window),
            "group_total": F.sum(weight).over(group_window),
        }
    )


def rank_in_slices(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[Column], weight: str
) -> DataFrame:
    """Compute :func:`rank_and_total` for groups of any size. Group keys must not be null.

    A row's rank is its position within its group in a range partition (slice), plus the group's row
    count in preceding partitions. The partitions are materialized because Spark resamples the range
    bounds on every evaluation.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_keys, *order)
        .sortWithinPartitions(*group_keys, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        ),
        "ranked_slices",
    )
    partition_stats = partitioned.groupBy(*group_keys, "_slice").agg(
        F.min("_position").alias("start"),
        count("*").alias("size"),
        F.sum(weight).alias("weight"),
    )
    group_window = Window.partitionBy(*group_keys)
    preceding_count = F.sum("size").over(group_window.orderBy("_slice")) - col("size")
    offsets = partition_stats.select(
        *group_keys,
        "_slice",
        (preceding_count + 1 - col("start")).alias("_offset"),
        F.sum("weight").over(group_window).alias("group_total"),
    )
    return (
        lookup_join(partitioned, offsets, [*group_keys, "_slice"], "inner")
        .withColumn("rank", col("_position") + col("_offset"))
        .drop("_slice", "_position", "_offset")
    )
