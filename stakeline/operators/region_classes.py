"""Choropleth map classes and rankings for the regional metrics.

The windows run over aggregated data, so each partition has one row per region at any input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, row_number, when

from stakeline.operators.selection import SELECTION_COLUMNS

PEER_COLUMNS = [*SELECTION_COLUMNS, "region_level", "metric"]

QUINTILE_PERCENTILES = (20, 40, 60, 80)
# Bin edges of the seven diverging classes, as fractions of the extent.
DIVERGING_BIN_EDGES = (-0.66, -0.33, -0.05, 0.05, 0.33, 0.66)
EXTENT_QUANTILE = 0.9


def assign_quintile_classes(
    metrics: DataFrame, column: str = "relative_value"
) -> DataFrame:
    """Add ``map_class``: the quintile (1 to 5) for positive values, and 0 for all others.

    A value exceeds an interpolated percentile exactly when the count of smaller values exceeds that
    percentile's position. Comparing these as integers prevents floating-point error from
    misclassifying a value that falls on a bin edge.
    """
    is_positive = (col(column) > 0).eqNullSafe(True)
    peer_window = Window.partitionBy(*PEER_COLUMNS, is_positive)
    values_below = F.rank().over(peer_window.orderBy(column)) - 1
    last_position = count("*").over(peer_window) - 1
    edges_below = sum(
        (values_below * 100 > last_position * percentile).cast("int")
        for percentile in QUINTILE_PERCENTILES
    )
    return metrics.withColumn(
        "map_class", when(is_positive, edges_below + 1).otherwise(0)
    )


def assign_diverging_classes(
    metrics: DataFrame, column: str = "relative_value"
) -> DataFrame:
    """Add ``map_class`` (0 to 6, with 3 around zero), scaled to an outlier-robust ``extent``."""
    value = col(column)
    extent = F.percentile(F.abs(value), EXTENT_QUANTILE).over(
        Window.partitionBy(PEER_COLUMNS)
    )
    edges_below = sum(
        (value > col("extent") * edge).cast("int") for edge in DIVERGING_BIN_EDGES
    )
    with_extent = metrics.withColumn("extent", when(extent > 0, extent).otherwise(1.0))
    return with_extent.withColumn("map_class", edges_below)


def with_ranks(
    metrics: DataFrame,
    column: str = "relative_value",
    list_length: int = 8,
    min_events: int = 3,
) -> DataFrame:
    """Add ``region_rank`` (highest value first) and ``list_name``, the list a region appears in.

    Counties and zones are listed in full. Municipalities need at least ``min_events``, since ratios
    of small counts are noisy, and only the 'top' and 'bottom' of their ranking are listed. Both
    columns are null for a region with too few events or a null value.
    """
    is_municipality = col("region_level") == "municipality"
    is_ranked = isnotnull(column) & (~is_municipality | (col("events") >= min_events))
    peer_window = Window.partitionBy(*PEER_COLUMNS, is_ranked)
    rank = row_number().over(peer_window.orderBy(desc(column), "region_code"))
    list_name = (
        when(~is_municipality, "all")
        .when(rank <= list_length, "top")
        .when(rank > count("*").over(peer_window) - list_length, "bottom")
    )
    return metrics.withColumns(
        {"region_rank": when(is_ranked, rank), "list_name": when(is_ranked, list_name)}
    )


def rank_regions(metrics: DataFrame) -> DataFrame:
    """Apply :func:`with_ranks` and keep only the regions that appear in a list."""
    return with_ranks(metrics).filter(isnotnull("list_name"))


def build_map_table(metrics: DataFrame) -> DataFrame:
    """Add a map class and rank to every metric. Growth uses diverging classes, the rest quintiles."""
    # Repartition by the peer columns so that all the windows share a single shuffle.
    diverging = assign_diverging_classes(metrics.repartition(*PEER_COLUMNS))
    classified = assign_quintile_classes(
        diverging.withColumnRenamed("map_class", "diverging_class")
    )
    is_growth = col("metric") == "growth"
    return with_ranks(classified).select(
        *metrics.drop("events").columns,
        "events",
        when(is_growth, col("diverging_class"))
        .otherwise(col("map_class"))
        .alias("map_class"),
        when(is_growth, col("extent")).alias("extent"),
        "region_rank",
        "list_name",
    )
