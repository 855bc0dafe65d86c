"""Materialization of intermediate tables in the cluster's shared checkpoint folder.

A table that is read more than once, or that feeds the next loop iteration, is written as Parquet
and read back. This truncates its lineage, tolerates executor loss, enables column pruning and
predicate pushdown on later reads, and gives Spark accurate size statistics for broadcast decisions.
"""

from __future__ import annotations

import os
import uuid
from contextlib import AbstractContextManager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from stakeline.session import preferring
from stakeline.sources.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_DIR_ENV_VAR = "STAKELINE_LOCAL_CHECKPOINT_DIR"
# Names, IDs and keys have high cardinality, so compressing them needs a codec with entropy coding.
PARQUET_CODEC = "zstd"
# Scans split only at row group boundaries. A default-sized row group fits millions of holdings,
# which would limit read parallelism to the number of tasks that wrote the table.
ROW_GROUP_BYTES = 4 * 2**20
PARQUET_OPTIONS = {"compression": PARQUET_CODEC, "parquet.block.size": ROW_GROUP_BYTES}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for the session.

    The setting is required except in local mode, which falls back to the environment variable
    ``STAKELINE_LOCAL_CHECKPOINT_DIR`` and then to Spark's warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return os.environ.get(LOCAL_CHECKPOINT_DIR_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path whose contents are deleted on application exit."""
    return f"{_create_application_folder(spark, get_checkpoint_root(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Write the table to the checkpoint folder as Parquet and read it back."""
    spark = table.sparkSession
    path = new_scratch_path(spark, label)
    table.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Return a context manager that creates a temporary folder and deletes it on exit."""
    return Folder(
        spark, _create_application_folder(spark, get_checkpoint_root(spark))
    ).temporary()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files after each write instead of waiting for GC."""
    return preferring(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for scans but too high for joins."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast join threshold.

    Spark broadcasts such a table in the initial plan, so the other join side is not shuffled.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


@lru_cache(maxsize=8)
def _create_application_folder(spark: SparkSession, root: str) -> str:
    return Folder(spark, root).create_temporary("stakeline")
