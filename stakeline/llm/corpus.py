"""Shared helpers for reading corpus tables and for selecting and filtering documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory on any file system that Spark supports."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def texts_with_ids(docs: DataFrame) -> DataFrame:
    """Like :func:`texts`, but drop rows with a null id, since results could not reference them."""
    return texts(docs).filter(isnotnull("doc_id"))


def filter_by_ids(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose ``doc_id`` is in ``included_ids``, preserving all columns."""
    return _join_on_doc_id(docs, included_ids, "left_semi")


def exclude_by_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``excluded_ids``, preserving all columns."""
    return _join_on_doc_id(docs, excluded_ids, "left_anti")


def _join_on_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    join_keys = doc_ids.select(col("doc_id").alias("listed_id"))
    return docs.join(join_keys, docs["doc_id"] == join_keys["listed_id"], how)
