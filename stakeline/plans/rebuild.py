"""Resumable pipeline that builds the report from the raw registers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stakeline.learning import jobs as learning_jobs
from stakeline.operators import events
from stakeline.plans import deliveries, follow_ups, jobs
from stakeline.plans.run import Run
from stakeline.plans.tables import run_concurrently

log = logging.getLogger(__name__)

# Rebuild steps in dependency order. Jobs within a step run concurrently.
STEPS = (
    (jobs.build_tax_zones, jobs.load_register_snapshots),
    (jobs.direct_foreign_shift,),
    (jobs.basic_control_result, jobs.control_change_causes),
    (jobs.load_aid_awards,),
    (jobs.build_report_events,),
    (jobs.employment_history,),
)
JOBS = tuple(job for step in STEPS for job in step)
# On-demand jobs. Once one has run, every later rebuild keeps its output up to date.
FOLLOW_UPS = (
    jobs.load_holdings,
    follow_ups.publish_documents,
    follow_ups.publish_dashboard,
    follow_ups.index_events,
    follow_ups.audit_models,
    follow_ups.audit_filings,
    learning_jobs.takeover_risk_model,
    learning_jobs.learned_person_linkage,
)


def rebuild(run: Run, resume: bool = True) -> DataFrame:
    """Update the store and return one row of control totals for the stored report.

    Runs the steps in order, then refreshes any other stale output in the store, including exports.
    With ``resume``, completed jobs are skipped and the rest write only the tables and years whose
    inputs have changed. A failed job stops the run at the end of its step and leaves earlier
    output unchanged.
    """
    _refresh_inputs(run)
    if resume:
        run.resume()
    for step in STEPS:
        pending_jobs = [
            job
            for job in step
            if _check_and_log_pending(run, job.__name__, again=not resume)
        ]
        run_concurrently(run.study.spark, *[partial(job, run) for job in pending_jobs])
    for job in [job for job in FOLLOW_UPS if job.__name__ in run.ledger.jobs]:
        finish(run, job, again=not resume)
    for name, search in jobs.get_exported_searches(run).items():
        export_job = partial(jobs.export_events_csv, search=search, name=name)
        finish(run, export_job, jobs.EXPORT_PREFIX + name, again=not resume)
    for name in run.stored_tables():
        run.save(name)

    study = run.study
    return events.with_job_totals(
        study.report_totals,
        study.employment_history,
        study.base_employment,
        study.settings,
    )


def finish(
    run: Run, job: Callable, name: str | None = None, again: bool = False
) -> None:
    """Run a job unless it is recorded under ``name`` with fresh outputs; ``again`` forces it."""
    if _check_and_log_pending(run, name or job.__name__, again):
        job(run)


def load_finished_jobs(run: Run) -> list[str]:
    """Load fresh stored tables into the run's study and return the names of completed jobs.

    A table is fresh if its write was recorded, the input files, settings and deliveries it depends
    on are unchanged, and it has not been modified since.
    """
    _refresh_inputs(run)
    run.resume()
    return [job.__name__ for job in JOBS if run.ledger.is_finished(job.__name__)]


def _check_and_log_pending(run: Run, name: str, again: bool) -> bool:
    """Return whether a job needs to run, logging its name if so."""
    is_pending = again or not run.ledger.is_finished(name)
    if is_pending:
        log.info("running %s", name)
    return is_pending


def _refresh_inputs(run: Run) -> None:
    deliveries.require_complete_deliveries(run.store)
    run.take_up_inputs()
