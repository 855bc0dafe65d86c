"""Queries on the business, establishment and aid registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import aid, entities, establishments, labels
from stakeline.plans import jobs
from stakeline.plans.run import Run
from stakeline.plans.study import Study


def build_tax_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each municipality to its payroll-tax zone and save the mapping with a rule check."""
    return jobs.build_tax_zones(Run.open(spark, data_dir, output_dir))


def load_register_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the year-end entity and establishment snapshots and return the saved records."""
    return jobs.load_register_snapshots(Run.open(spark, data_dir, output_dir))


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities and establishments in the year-end snapshots."""
    study = Study.open(spark, data_dir)
    records = entities.union_snapshots(
        study.entity_snapshot, study.year_end_establishments
    )
    return entities.snapshot_counts(records)


def merge_legal_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one legal form per organisation, preferring the snapshot over the current register."""
    run = Run.open(spark, data_dir, output_dir)
    run.save("legal_forms")
    return run.study.legal_forms


def public_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that terminate control chains: listed or with a public legal form."""
    return Study.open(spark, data_dir).public_companies


def foreign_entity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered foreign entities with their name-matching keys."""
    return Study.open(spark, data_dir).foreign_entity_directory


def foreign_registration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of the foreign registration fields by legal form."""
    return entities.profile_foreign_registrations(
        Study.open(spark, data_dir).entity_snapshot
    )


def sample_foreign_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five branches of foreign companies that specify their governing law."""
    return entities.sample_foreign_branches(Study.open(spark, data_dir).entity_snapshot)


def company_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate employer units and known headcount per company from the establishment dump."""
    return Study.open(spark, data_dir).company_employment


def reparented_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments whose parent changed between the dump and the year-end snapshot."""
    return Study.open(spark, data_dir).reparented_establishments


def reparent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reparented establishments and those whose new parent has a foreign legal form."""
    return establishments.summarize_reparented(
        reparented_establishments(spark, data_dir)
    )


def top_reparented(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 largest establishments whose new parent has a foreign legal form."""
    return establishments.get_top_reparented(reparented_establishments(spark, data_dir))


def validate_aid_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable aid register dates and amounts and flag those that would fail the load."""
    study = Study.open(spark, data_dir)
    return aid.find_unparseable_fields(
        study.registers.aid_awards(), labels.get_payroll_tax_schemes(study.code_labels)
    )


def awards_per_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the awards under each payroll-tax scheme."""
    return aid.awards_per_scheme(Study.open(spark, data_dir).typed_awards)


def aid_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each recipient's payroll-tax aid under the latest year's schemes."""
    return Study.open(spark, data_dir).aid_by_recipient
