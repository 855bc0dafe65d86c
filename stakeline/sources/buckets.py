"""Tables partitioned by year, then bucketed and sorted by company to avoid downstream shuffles.

Spark keeps bucketing metadata only in its catalog, so a directory is registered as an external
table just long enough to write it or plan its scan. Dropping that table leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stakeline.sources.scratch import (
    PARQUET_CODEC,
    estimated_bytes,
    eager_shuffle_cleanup,
    temporary_folder,
)

MIN_BUCKET_BYTES = 16 * 2**20


class BucketedTable(NamedTuple):
    """A table with its non-skewed company-years (``ordinary``) in ``buckets`` partitions.

    A single task writes and reads each bucket, so any skewed company-years (``crowded``) are
    stored separately as unbucketed files that many tasks can process in parallel.
    """

    ordinary: DataFrame
    crowded: DataFrame | None
    buckets: int

    @classmethod
    def deal(
        cls, df: DataFrame, skewed_df: DataFrame | None, size_bytes: int
    ) -> BucketedTable:
        """Repartition about ``size_bytes`` of rows into at most one bucket per shuffle partition."""
        spark = df.sparkSession
        target_buckets = max(
            size_bytes // MIN_BUCKET_BYTES, spark.sparkContext.defaultParallelism
        )
        num_buckets = min(
            target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return cls(df.repartition(num_buckets, "company_id"), skewed_df, num_buckets)

    @classmethod
    def among(cls, scans: Sequence[DataFrame]) -> list[BucketedTable]:
        """Return one table per stored year, or [] unless the bucketed scans share a bucket count."""
        counts = list(map(bucket_count, scans))
        if len(set(counts) - {0}) != 1:
            return []
        first, *others = [
            cls(scan, None, count) for scan, count in zip(scans, counts) if count
        ]
        unbucketed = [scan for scan, count in zip(scans, counts) if not count]
        return [
            first._replace(crowded=_union(list(filter(estimated_bytes, unbucketed)))),
            *others,
        ]

    @classmethod
    def stack(cls, tables: Sequence[BucketedTable]) -> BucketedTable:
        """Union tables that have the same number of buckets."""
        skewed = [table.crowded for table in tables if table.crowded is not None]
        return cls(
            _union([table.ordinary for table in tables]),
            _union(skewed),
            tables[0].buckets,
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> BucketedTable:
        """Apply ``transform`` to both DataFrames. It must treat each company-year independently."""
        skewed_df = None if self.crowded is None else transform(self.crowded)
        return BucketedTable(transform(self.ordinary), skewed_df, self.buckets)

    def whole(self) -> DataFrame:
        """Return the union of the non-skewed and skewed rows."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )


def write_buckets(df: DataFrame, num_buckets: int, path: str) -> None:
    """Write to a new directory, partitioned by year with one sorted file per bucket."""
    writer = df.write.partitionBy("income_year").bucketBy(num_buckets, "company_id")
    with _temporary_catalog_table(df.sparkSession) as table_name:
        sorted_writer = writer.sortBy("company_id")
        sorted_writer.saveAsTable(
            table_name, "parquet", path=path, compression=PARQUET_CODEC
        )


def read_buckets(
    spark: SparkSession, schema: StructType, num_buckets: int, path: str, year: int
) -> DataFrame:
    """Read one year's partition directory as a scan that Spark knows is bucketed by company."""
    file_schema = StructType([field for field in schema if field.name != "income_year"])
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({file_schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY (company_id) SORTED BY (company_id) INTO {num_buckets} BUCKETS
            LOCATION :path""",
            args={"path": path},
        )
        return (
            spark.table(table_name)
            .withColumn("income_year", lit(year))
            .select(schema.names)
        )


def bucket_count(piece: DataFrame) -> int:
    """Return the number of buckets in a scan of a stored table, or 0 for unbucketed files."""
    return piece._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()


@contextmanager
def bucketed_copy(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a temporary bucketed copy that can be grouped by ``key`` without another shuffle."""
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with temporary_folder(spark) as folder, _temporary_catalog_table(
        spark
    ) as table_name:
        with eager_shuffle_cleanup(spark):
            writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
            writer.saveAsTable(table_name, "parquet", path=folder.qualified("buckets"))
        yield spark.table(table_name)


def _union(dfs: Sequence[DataFrame]) -> DataFrame | None:
    return reduce(lambda acc, df: acc.unionByName(df), dfs) if dfs else None


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.stakeline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
