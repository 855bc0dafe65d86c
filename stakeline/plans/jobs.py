"""Batch jobs. Each job writes its tables and audit reports and returns its main result.

A job reuses tables written by earlier jobs in the same run and computes all other dependencies
from the registers.
"""

from __future__ import annotations

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from stakeline.operators import aid, employment, entities, geography, labels
from stakeline.operators.selection import MATCH_ALL_SEARCH, Search
from stakeline.plans.run import Run, job
from stakeline.sources import spreadsheet

log = logging.getLogger(__name__)

EXPORT_PREFIX = "export/"
ALL_EVENTS_EXPORT = "events"


@job
def build_tax_zones(run: Run) -> DataFrame:
    """Write each municipality's tax zone; report unmatched rules and municipalities per zone."""
    study = run.study
    run.save("tax_zones")
    run.audit(
        unmatched_zone_rules=geography.unmatched_zone_rules(
            study.zone_rules, study.tax_zones
        ),
        zone_counts=geography.count_municipalities_by_zone(
            study.tax_zones, study.municipalities
        ),
    )
    return study.tax_zones


@job
def load_register_snapshots(run: Run) -> DataFrame:
    """Write year-end entities and establishments; report row counts and sample foreign branches."""
    study = run.study
    run.save("entity_snapshot", "year_end_establishments")
    snapshots = entities.union_snapshots(
        study.entity_snapshot, study.year_end_establishments
    )
    branches = entities.sample_foreign_branches(
        study.entity_snapshot, settings=study.settings
    )
    run.audit(
        snapshot_counts=entities.snapshot_counts(snapshots),
        sample_foreign_branches=branches,
    )
    return snapshots


@job
def load_holdings(run: Run) -> DataFrame:
    """Write all years of the shareholder register as a single cleaned, typed table."""
    run.save("holdings")
    return run.study.holdings


@job
def direct_foreign_shift(run: Run) -> DataFrame:
    """Write legal forms, classified holdings, the direct model and the workplace tables."""
    run.save("legal_forms", "company_employment")
    run.save("classified_holdings", "reparented_establishments")
    run.save("direct_foreign_shift")
    return run.study.direct_foreign_shift


@job
def basic_control_result(run: Run) -> DataFrame:
    """Write listed IDs, classified holdings, and the basic model's result and transitions."""
    run.save("listed_ids", "classified_holdings")
    run.save("basic_control_result")
    run.save("basic_control_transitions")
    return run.study.basic_control_result


def store_refined_model(run: Run) -> None:
    """Write the holders, control chains and classified changes that yearly deliveries update."""
    run.save("stable_holders")
    run.save("refined_control_chain")
    run.save("classified_changes")


@job
def control_change_causes(run: Run) -> DataFrame:
    """Write the refined model and company employment; return changes with causes and employment."""
    run.save("company_employment")
    store_refined_model(run)
    return run.study.control_change_causes


@job
def load_aid_awards(run: Run) -> DataFrame:
    """Write the typed payroll-tax awards; report the number of stored awards per scheme."""
    run.save("typed_awards")
    run.audit(awards_per_scheme=aid.awards_per_scheme(run.study.typed_awards))
    return run.study.typed_awards


@job
def build_report_events(run: Run) -> DataFrame:
    """Publish the events, their current employment and the denominators; report control totals."""
    # Materialize the company directory, since both the events and the populations read it.
    run.study.keep("company_directory")
    run.save("events", "counties", "municipality_dimension", "population_counts")
    run.save("event_jobs_by_location", "population_pivot")
    run.audit(report_totals=run.study.report_totals)
    return run.study.events


@job
def employment_history(run: Run) -> DataFrame:
    """Add yearly employment to the stored report; report cohort and national headcount.

    The report's events define the cohort. The report is published first if it is missing.
    """
    study = run.study
    if not run.version("events"):
        build_report_events(run)
    run.load("events")
    run.save("employment_history", "base_employment", "snapshot_dates")
    history = study.employment_history
    baseline = study.base_employment
    run.audit(
        employment_totals=employment.employment_totals(
            history, baseline, study.settings
        )
    )
    return history


def export_events_csv(
    run: Run, search: Search = MATCH_ALL_SEARCH, name: str = ALL_EVENTS_EXPORT
) -> DataFrame:
    """Export the events matching ``search`` to export/<name> and return the exported records.

    The search is recorded with the export so that a rebuild can refresh it.
    """
    study = run.study
    with run.recording(EXPORT_PREFIX + name, search=asdict(search)):
        matching_events = study.find_events(search)
        csv_lines = spreadsheet.build_event_lines(
            matching_events, labels.get_cause_labels(study.code_labels), study.settings
        )
        write_csv = partial(
            spreadsheet.write_event_lines, csv_lines, settings=study.settings
        )
        path = run.store.publish(EXPORT_PREFIX + name, write_csv)
    log.info("exported to %s", path)
    return csv_lines


def get_exported_searches(run: Run) -> dict[str, Search]:
    """Return the search used for each stored export, keyed by export name."""
    return {
        name.removeprefix(EXPORT_PREFIX): Search.from_json(record["search"])
        for name, record in run.ledger.jobs.items()
        if name.startswith(EXPORT_PREFIX)
    }
