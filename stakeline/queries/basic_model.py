"""Queries against the basic control model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import basic
from stakeline.plans import jobs
from stakeline.plans.run import Run
from stakeline.plans.study import Study


def basic_control_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's direct controlling owner and degree of control per year."""
    return Study.open(spark, data_dir).basic_nodes.select(basic.STATUS_COLUMNS)


def basic_control_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each unlisted company's ultimate parent via majority stakes and classify control."""
    return Study.open(spark, data_dir).basic_classes


def link_foreign_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each directly controlling foreign owner against the registered foreign entities."""
    return Study.open(spark, data_dir).foreign_owner_links


def basic_control_result(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the basic model and store ultimate parent, control class, foreign owner and employment."""
    return jobs.basic_control_result(Run.open(spark, data_dir, output_dir))


def basic_control_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies whose ultimate control class changed year over year."""
    return Study.open(spark, data_dir).basic_control_transitions


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies per year and direct control status."""
    return basic.compute_status_distribution(Study.open(spark, data_dir).basic_statuses)


def ultimate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies, employers and jobs per year and ultimate control class."""
    study = Study.open(spark, data_dir)
    with_employment_df = study.basic_classes.join(
        study.company_employment, "company_id", "left"
    )
    return basic.compute_ultimate_distribution(with_employment_df)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of transitions into and out of foreign control."""
    return basic.build_transition_matrix(basic_control_transitions(spark, data_dir))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many foreign-controlled ultimate parents have a linked owner and known country."""
    return basic.compute_link_coverage(link_foreign_owner(spark, data_dir))


def top_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 largest employers that came under foreign control."""
    return basic.get_top_takeovers(basic_control_transitions(spark, data_dir))
