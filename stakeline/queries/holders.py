"""Queries on shareholders and direct foreign ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import beneficial, crossings, direct, fuzzy, holders, networks
from stakeline.plans import follow_ups, jobs
from stakeline.plans.run import Run
from stakeline.plans.study import Study


def classify_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a foreign flag, the holder type and both identity keys to every holding."""
    return Study.open(spark, data_dir).classified_holdings


def audit_shareholder_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every filing, quarantine invalid rows and report the affected results and events."""
    return follow_ups.audit_filings(Run.open(spark, data_dir, output_dir))


def strict_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's holders, identifying persons by full name and birth year."""
    return Study.open(spark, data_dir).strict_holders


def stable_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's holders, identifying persons by first name and birth year."""
    return Study.open(spark, data_dir).stable_holders


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate stake percentiles per year and holder type."""
    study = Study.open(spark, data_dir)
    study.keep("merged_holders")
    return holders.compute_stake_quantiles(holders.with_stake(study.merged_holders))


def fuzzy_link_foreign_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match foreign holders to registered foreign entities by name (edit distance <= 2)."""
    study = Study.open(spark, data_dir)
    return fuzzy.fuzzy_link_foreign_holders(
        study.model_holdings, study.foreign_entity_directory
    )


def direct_foreign_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's direct foreign ownership share per year."""
    return Study.open(spark, data_dir).direct_foreign_share


def direct_foreign_shift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the direct model and save the foreign shares that became a majority or first appeared."""
    return jobs.direct_foreign_shift(Run.open(spark, data_dir, output_dir))


def foreign_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of foreign holders and foreign majorities per year."""
    return direct.compute_foreign_prevalence(direct_foreign_share(spark, data_dir))


def shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new direct foreign majorities and their jobs per year and channel."""
    study = Study.open(spark, data_dir)
    return direct.summarize_foreign_shift(
        study.direct_foreign_shift, study.company_employment
    )


def reconcile_foreign_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the computed foreign shares with an external provider's estimates."""
    study = Study.open(spark, data_dir)
    panel = study.registers.parquet("comparison_panel")
    return direct.reconcile_with_panel(study.direct_foreign_share, panel)


def form_only_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported 50% threshold crossings by holders that are foreign only by legal form."""
    study = Study.open(spark, data_dir)
    feed = study.registers.parquet("threshold_crossings")
    return direct.count_form_only_crossings(feed, study.model_holdings)


def derive_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List holders whose stake crossed a threshold and flag those reported in the external feed."""
    study = Study.open(spark, data_dir)
    feed = study.registers.parquet("threshold_crossings")
    return crossings.flag_reported_crossings(
        crossings.threshold_crossings(study.holdings), feed
    )


def beneficial_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the owners of over 25% of each unlisted company, through all holding companies."""
    study = Study.open(spark, data_dir)
    study.keep("public_companies")
    return beneficial.find_beneficial_owners(
        study.staked_holders, study.public_companies
    )


def look_through_foreign_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's foreign share, including indirect stakes via corporate holders."""
    study = Study.open(spark, data_dir)
    study.keep("direct_foreign_share")
    return networks.look_through_share(study.model_holdings, study.direct_foreign_share)


def ownership_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the networks of organisations that hold shares in one another, per year."""
    return networks.find_ownership_networks(Study.open(spark, data_dir).holdings)
