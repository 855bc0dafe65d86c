"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stakeline.functions.numbers import total

# The company comes first, because Spark's sorts are fastest when the first key is selective.
COMPANY_YEAR_KEY = ["company_id", "income_year"]
GROUP_YEAR_KEY = ["group_top", "income_year"]

# Hashes do not compress, so lookup_join keeps only two bytes per row to limit shuffle size.
NUM_SALT_VALUES = 2**16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    scatter_by: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise, adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle and
    no downstream operator reuses its partitioning. Adding a hash of the key as a temporary join
    column guarantees both conditions and gives the sort a cheap prefix.

    Rows with a null join key never match. ``scatter_by`` names a column used to salt them.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = row_hash = xxhash64(*[col(key).cast("string") for key in join_keys])
    if scatter_by:
        for key in join_keys:
            row_hash = when(isnull(key), xxhash64(scatter_by)).otherwise(row_hash)
    hashed_rows = rows.withColumn("_route", pmod(row_hash, lit(NUM_SALT_VALUES)))
    hashed_table = table.withColumn("_route", pmod(key_hash, lit(NUM_SALT_VALUES)))
    return hashed_rows.join(hashed_table, ["_route", *join_keys], how).drop("_route")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    may_match: Column,
    hot_keys: Collection[str],
    num_salts: int = 64,
) -> DataFrame:
    """Left join like :func:`lookup_join`, using salting to handle skew without AQE.

    ``rows`` is scanned once. Rows that cannot match are spread across all partitions. Rows with
    ``hot_keys`` are spread over ``num_salts`` salts, and only those keys' lookup rows are replicated.
    """
    is_hot = col(on).isin(*hot_keys)
    row_hash = F.hash(*rows.columns)
    salt = (
        when(~may_match, row_hash)
        .when(is_hot, pmod(row_hash, lit(num_salts)))
        .otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    salted_table = table.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    # Force a sort-merge join: Spark sizes the table by its compressed files and might broadcast it.
    joined = rows.withColumn("_salt", salt).join(
        salted_table.hint("merge"), [on, "_salt"], "left"
    )
    return joined.drop("_salt")


def find_hot_keys(rows: DataFrame, column: str, min_share: float = 0.001) -> list[str]:
    """Return non-null keys found in at least ``min_share`` of rows (at most 1 / ``min_share`` keys)."""
    counts = (
        rows.groupBy(column).count().filter(col("count") >= rows.count() * min_share)
    )
    return sorted(key for key, _ in counts.dropna().collect())


def with_previous_year(
    panel: DataFrame, columns: Sequence[str], years: Iterable[int]
) -> DataFrame:
    """Return the company-years in ``years`` that also have a row exactly one year earlier.

    That row's ``columns`` are added as the struct ``previous``. The panel has one row per company
    and year, so the size of each window partition is bounded by the number of years.
    """
    years = list(years)
    year = col("income_year")
    company_window = Window.partitionBy("company_id").orderBy(year)
    return (
        panel.filter(
            year.isin(sorted({*years, *(target_year - 1 for target_year in years)}))
        )
        .withColumn("previous", lag(struct(year, *columns)).over(company_window))
        .filter(year.isin(years) & (col("previous.income_year") == year - 1))
    )


def stack(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def aggregate_to_grid(grid: DataFrame, *facts: DataFrame) -> DataFrame:
    """Sum the non-key columns of ``facts`` for each row of ``grid``, defaulting to 0.

    A single aggregation replaces one outer join per fact table. Facts with no grid row are dropped.
    """
    rows = stack(grid.withColumn("_on_grid", lit(True)), *facts)
    measures = [
        name for name in rows.columns if name not in (*grid.columns, "_on_grid")
    ]
    return (
        rows.groupBy(grid.columns)
        .agg(
            F.max("_on_grid").alias("_on_grid"),
            *[total(name).alias(name) for name in measures],
        )
        .filter("_on_grid")
        .drop("_on_grid")
    )
