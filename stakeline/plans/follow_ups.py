"""Jobs that usually run after a rebuild and reuse its tables if ``load_finished_jobs`` is called."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stakeline.operators import (
    basic,
    causes,
    direct,
    entities,
    establishments,
    filings,
    region_classes,
)
from stakeline.operators.search_index import SearchIndex, write_search_index
from stakeline.operators.selection import list_all_selections
from stakeline.plans import jobs
from stakeline.plans.run import Run, job
from stakeline.plans.tables import run_concurrently
from stakeline.sources.store import TableStore

SEARCH_INDEX = "search_index"
# Stored tables that the dashboard is built from.
DASHBOARD_SOURCES = (
    "events",
    "counties",
    "municipality_dimension",
    "population_counts",
    "employment_history",
    "base_employment",
)


@job
def audit_models(run: Run) -> None:
    """Write audit reports for the three models: distributions, reconciliations and top cases."""
    study, settings = run.study, run.study.settings
    study.keep(
        "company_employment", "reparented_establishments", "direct_foreign_share"
    )
    study.keep("basic_nodes", "basic_control_result", "staffed_foreign_changes")
    study.keep("basic_control_transitions")
    shares = study.direct_foreign_share
    reparented = study.reparented_establishments
    transitions = study.basic_control_transitions
    changes = study.staffed_foreign_changes
    panel = study.registers.parquet("comparison_panel")
    crossings = study.registers.parquet("threshold_crossings")
    run.audit(
        foreign_registration_profile=entities.profile_foreign_registrations(
            study.entity_snapshot
        ),
        foreign_prevalence=direct.compute_foreign_prevalence(shares, settings),
        shift_summary=direct.summarize_foreign_shift(
            study.direct_foreign_shift, study.company_employment
        ),
        reconcile_foreign_share=direct.reconcile_with_panel(shares, panel, settings),
        form_only_crossings=direct.count_form_only_crossings(
            crossings, study.model_holdings, settings
        ),
        reparent_summary=establishments.summarize_reparented(reparented),
        top_reparented=establishments.get_top_reparented(reparented),
        status_distribution=basic.compute_status_distribution(study.basic_nodes),
        ultimate_distribution=basic.compute_ultimate_distribution(
            study.basic_control_result
        ),
        transition_matrix=basic.build_transition_matrix(transitions),
        link_coverage=basic.compute_link_coverage(study.foreign_owner_links),
        top_takeovers=basic.get_top_takeovers(transitions),
        compare_holder_keys=study.holder_key_comparison,
        cause_by_locus=causes.cause_by_locus(changes),
        cause_by_owner_kind=causes.summarize_causes_by_owner_kind(changes),
        top_moves=causes.get_top_moves(changes),
        top_move_destinations=causes.get_top_move_destinations(changes),
    )


@job
def publish_dashboard(run: Run) -> DataFrame:
    """Write the dashboard views for all selections as JSON Lines under dashboard/.

    All views are built from the stored report, which is published first if it is missing. Returns
    the map table.
    """
    if not all(map(run.version, DASHBOARD_SOURCES)):
        jobs.build_report_events(run)
        jobs.employment_history(run)
    run.load(*DASHBOARD_SOURCES)
    study = run.study
    selections = list_all_selections(study.settings)
    views = {
        "map": region_classes.build_map_table(study.region_metrics(selections)),
        "regions": study.report_regions,
        "national_kpis": study.national_kpis(selections),
        "country_breakdown_by_region": study.country_breakdown_by_region(selections),
        "year_cause_matrix_by_region": study.year_cause_matrix_by_region(),
        "events": study.event_details,
    }
    write_json = partial(run.store.write, file_format="json")
    write_tasks = [
        partial(write_json, f"dashboard/{name}", view) for name, view in views.items()
    ]
    return run_concurrently(study.spark, *write_tasks)[0]


@job
def publish_documents(run: Run) -> DataFrame:
    """Write and return the report's nested documents, one per company with an event."""
    run.save("company_documents")
    return run.study.company_documents


@job
def index_events(run: Run) -> None:
    """Write the event table with a trigram index, for use by :func:`open_search_index`."""
    run.store.publish(SEARCH_INDEX, partial(write_search_index, run.study.event_table))


def open_search_index(store: TableStore) -> SearchIndex:
    """Open the stored search index, which can be queried without reading the registers."""
    if not (paths := store.paths(SEARCH_INDEX)):
        raise FileNotFoundError(
            f"no search index in {store.folder.path}; run index_events first"
        )
    return SearchIndex(store.spark, *paths)


@job
def audit_filings(run: Run) -> DataFrame:
    """Write invalid shareholder rows for review, validation errors per filing, and error counts."""
    run.save("rows_to_review", "filing_faults")
    run.audit(faulty_filings=filings.summarize_faults(run.study.filing_faults))
    return run.study.filing_faults
