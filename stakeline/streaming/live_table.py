"""A keyed Parquet table maintained by a streaming aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rank
from pyspark.sql.streaming import StreamingQuery

from stakeline.sources.schemas import RAW_TABLES
from stakeline.sources.store import TableStore

ROWS_TABLE = "rows"
# A part is compacted only if it is at most this many times the combined size of all smaller parts.
MERGE_RATIO = 2


def read_raw_stream(
    spark: SparkSession,
    input_dir: str,
    raw_table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the raw table's declared schema."""
    reader = spark.readStream.schema(RAW_TABLES[raw_table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the :class:`LiveTable` at ``path`` as of its latest committed micro-batch."""
    return _merge_versions(TableStore(spark, path).read(ROWS_TABLE)).drop("_batch")


def _merge_versions(versions_df: DataFrame) -> DataFrame:
    """Return each key's rows from its latest batch, or its totals for a :class:`SummedTable`."""
    key = [field.name for field in versions_df.schema if field.metadata.get("key")]
    if any("formula" in field.metadata for field in versions_df.schema):
        return _sum_by_key(versions_df, key)
    batch_rank = rank().over(Window.partitionBy(key).orderBy(desc("_batch")))
    return (
        versions_df.withColumn("_age", batch_rank).filter(col("_age") == 1).drop("_age")
    )


def _sum_by_key(versions_df: DataFrame, key: list[str]) -> DataFrame:
    formulas = {
        field.name: field.metadata.get("formula") for field in versions_df.schema
    }
    derived_columns = {
        name: expr(formula) for name, formula in formulas.items() if formula
    }
    sums = [
        F.sum(name).alias(name)
        for name in formulas
        if name not in (*key, *derived_columns, "_batch")
    ]
    totals_df = versions_df.groupBy(key).agg(F.max("_batch").alias("_batch"), *sums)
    return totals_df.withColumns(derived_columns).to(versions_df.schema)


class LiveTable:
    """The result of a streaming aggregation, upserted by ``key`` into a directory.

    Each micro-batch writes only the keys it changed, and readers take each key's rows from its
    latest batch. Writes are idempotent: a batch replayed after a restart overwrites its own part
    from the same checkpointed state, so nothing is lost or double-counted. Small parts are
    compacted every ``merge_every`` batches, keeping reads cheap with logarithmic write amplification.

    ``finish`` transforms the updated aggregates into output rows. It may emit several rows per key.
    """

    def __init__(
        self,
        aggregates: DataFrame,
        key: Sequence[str],
        path: str,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
        merge_every: int = 50,
    ) -> None:
        self.spark = aggregates.sparkSession
        self.aggregates = aggregates
        self.key = list(key)
        self.path = path
        self.finish = finish
        self.merge_every = merge_every

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as ``processingTime='5 minutes'``."""
        writer = self.aggregates.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.path}/_checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the stream, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        if TableStore(self.spark, self.path).parts(ROWS_TABLE):
            return read_live_table(self.spark, self.path)
        return self.finish(self.spark.createDataFrame([], self.aggregates.schema))

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(self.spark, self.path)
        store.write_part(
            ROWS_TABLE,
            self._stamp(self.finish(batch_df), batch_id),
            f"batch {batch_id}",
        )
        if (batch_id + 1) % self.merge_every == 0:
            self._merge_small_parts(store, except_part=f"batch {batch_id}")

    def _merge_small_parts(self, store: TableStore, except_part: str) -> None:
        """Compact small parts, excluding the current batch because it may still be replayed."""
        sizes = {
            part: store.folder.size(folder)
            for part, folder in store.parts(ROWS_TABLE).items()
        }
        small_parts = sorted(sizes.keys() - {except_part}, key=sizes.get)
        while len(small_parts) > 1 and sizes[small_parts[-1]] > MERGE_RATIO * sum(
            map(sizes.get, small_parts[:-1])
        ):
            small_parts.pop()
        if len(small_parts) > 1:
            store.write_part(
                ROWS_TABLE,
                _merge_versions(store.read(ROWS_TABLE, small_parts)),
                small_parts[-1],
                replacing=small_parts,
            )

    def _stamp(self, rows: DataFrame, batch_id: int) -> DataFrame:
        columns = [
            col(name).alias(name, metadata=self._describe(name))
            for name in rows.columns
        ]
        return rows.select(*columns, lit(batch_id).cast("bigint").alias("_batch"))

    def _describe(self, column: str) -> dict:
        """Return the column metadata that readers need to merge the stored parts."""
        return {"key": column in self.key}


class SummedTable(LiveTable):
    """Running totals per ``key`` over a stream of ``rows``, with one query plan per micro-batch.

    ``summarize`` receives each batch as a static DataFrame, so it can inspect the data before
    joining, and returns the batch's partial sums. These are combined across the stored parts on
    read or during compaction. The stream is stateless, and a replayed batch overwrites its own
    part. ``formulas`` defines derived columns as SQL expressions over the sums.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        path: str,
        summarize: Callable[[DataFrame], DataFrame],
        formulas: Mapping[str, str],
    ) -> None:
        derived_columns = {name: expr(formula) for name, formula in formulas.items()}
        super().__init__(
            rows,
            key,
            path,
            lambda batch_df: summarize(batch_df).withColumns(derived_columns),
        )
        self.formulas = formulas

    def _describe(self, column: str) -> dict:
        return {**super()._describe(column), "formula": self.formulas.get(column, "")}
