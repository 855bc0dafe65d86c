"""Queries that require a trained ML model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.learning import jobs
from stakeline.plans.run import Run


def takeover_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each company's foreign takeover risk in the latest year from prior-year data."""
    return jobs.takeover_risk_model(Run.open(spark, data_dir, output_dir))


def learned_person_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each personal holding a person ID that is stable across name changes and emigration."""
    return jobs.learned_person_linkage(Run.open(spark, data_dir, output_dir))
