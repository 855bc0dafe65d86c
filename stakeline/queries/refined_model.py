"""Queries on the refined control model: control changes, their locus and their cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import causes, events, refined
from stakeline.plans import jobs
from stakeline.plans.run import Run
from stakeline.plans.study import Study


def refined_control_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the holder or block of holders that directly controls each company, per year."""
    return Study.open(spark, data_dir).refined_nodes


def refined_control_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company's ultimate parent and ultimate control type, per year."""
    return Study.open(spark, data_dir).refined_control_chain


def control_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each truncated chain's ownership cycle, or its ultimate parent past the depth limit."""
    study = Study.open(spark, data_dir)
    study.keep("refined_control_chain")
    return refined.find_control_cycles(study.refined_control_chain)


def group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate members, jobs and aid per corporate group and year."""
    study = Study.open(spark, data_dir)
    return refined.roll_up_groups(
        study.refined_control_chain, study.company_employment, study.aid_by_recipient
    )


def control_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes in ultimate control type and their locus (where in the chain they occurred)."""
    return Study.open(spark, data_dir).control_changes


def compare_holder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions to foreign control under each of the two holder identity keys."""
    return Study.open(spark, data_dir).holder_key_comparison


def top_foreign_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's largest foreign holder and its prior-year stake."""
    return Study.open(spark, data_dir).foreign_owners.drop(*causes.MOVER_COLUMNS)


def match_emigrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emigrants by matching the largest foreign holders to prior-year domestic persons."""
    return causes.filter_emigrants(Study.open(spark, data_dir).foreign_owners)


def owner_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label foreign owners for publication, with initials and birth year for persons."""
    return events.build_owner_labels(Study.open(spark, data_dir).foreign_owners)


def control_change_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the refined model and save every control change with its locus and cause."""
    return jobs.control_change_causes(Run.open(spark, data_dir, output_dir))


def cause_by_locus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly foreign-controlled companies by year, cause and locus."""
    return causes.cause_by_locus(Study.open(spark, data_dir).foreign_changes)


def cause_by_owner_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly foreign-controlled companies, jobs and groups by year, cause and owner kind."""
    return causes.summarize_causes_by_owner_kind(
        Study.open(spark, data_dir).staffed_foreign_changes
    )


def controlling_owner_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by the controlling owner's registered form."""
    study = Study.open(spark, data_dir)
    transitions = causes.passages(study.foreign_changes)
    return causes.controlling_owner_forms(transitions, study.decisive_forms)


def top_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 12 largest employers that became foreign-controlled because an owner emigrated."""
    return causes.get_top_moves(Study.open(spark, data_dir).staffed_foreign_changes)


def top_move_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top destination countries of emigrating owners by company count."""
    return causes.get_top_move_destinations(
        Study.open(spark, data_dir).staffed_foreign_changes
    )


def foreign_control_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each owner country's count of controlled companies year over year."""
    return Study.open(spark, data_dir).foreign_control_accounts
