"""Atomically publish the report, its documents, the dashboard and the export as an edition.

An update stages its writes in a draft of the store, then commits them by writing the next edition's
record. Until that commit, readers see a consistent snapshot of the previous edition. If an update
is interrupted, its completed jobs remain in the draft and are reused by the next update. Earlier
editions remain readable through ``TableStore.edition``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, lit

from stakeline.operators import events
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.operators.selection import ALL
from stakeline.plans import deliveries, follow_ups, jobs
from stakeline.plans.rebuild import finish, rebuild
from stakeline.plans.run import Run, stored_name
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources import spreadsheet
from stakeline.sources.store import TableStore

FULL_EXPORT = jobs.EXPORT_PREFIX + jobs.ALL_EVENTS_EXPORT


def refresh_publication(run: Run, **delivered_dfs: DataFrame) -> int:
    """Ingest raw rows by register name, e.g. ``aid_awards=df``, and publish the next edition.

    Only jobs that depend on changed inputs are run. If nothing has changed, as with a repeated
    delivery, no new edition is created. Returns the current edition number.
    """
    for register, df in delivered_dfs.items():
        deliveries.keep(run.store, register, df)
    with _draft_next_edition(run):
        rebuild(run)
        finish(run, follow_ups.publish_documents)
        finish(run, follow_ups.publish_dashboard)
        finish(run, jobs.export_events_csv, FULL_EXPORT)
    return run.store.editions.updates()


def revise_report(run: Run, year: int, delivery: DataFrame) -> DataFrame:
    """Propagate a new or corrected shareholder year to all stored outputs as a new edition.

    Returns the per-event diff, which is also written to ``audit/event_revisions``.
    """
    # The store retains superseded files, so this keeps reading the edition before the revision.
    previous_events = run.store.read(stored_name("events"))
    deliveries.save_year(run.store, year, delivery)
    with _draft_next_edition(run):
        rebuild(run)
    run.load("events", "employment_history")
    study = run.study
    run.audit(
        event_revisions=events.diff_event_editions(
            previous_events, study.events_with_jobs, study.settings
        )
    )
    return run.store.read("audit/event_revisions")


def compare_editions(
    store: TableStore, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every event in each complete edition, with its values from all four outputs.

    Values are read back from the published files, so they show whether an edition is consistent.
    """
    editions = {n: store.edition(n) for n in range(1, store.editions.updates() + 1)}
    required_outputs = (FULL_EXPORT, "dashboard/map", stored_name("company_documents"))
    complete_editions = [
        number
        for number, edition in editions.items()
        if all(map(edition.current, required_outputs))
    ]
    if not complete_editions:
        raise FileNotFoundError(f"no full edition in {store.folder.path}")
    return stack(
        *[
            _read_published_edition(number, editions[number], settings)
            for number in complete_editions
        ]
    )


@contextmanager
def _draft_next_edition(run: Run) -> Iterator[None]:
    editions = run.store.editions
    commit_marker = editions.next_file()
    with run.drafting(commit_marker):
        yield
        ledger = run.ledger
        records = {name: run.store.current(name) for name in ledger.outputs}
        has_staged_writes = any(
            record.get("awaits") == commit_marker for record in records.values()
        )
        if has_staged_writes or ledger.stamps != editions.read().get("inputs"):
            outputs = {
                name: {
                    "update": record["update"],
                    "parts": record["parts"],
                    **ledger.outputs[name],
                }
                for name, record in records.items()
                if record
            }
            editions.update(inputs=ledger.stamps, outputs=outputs)


def _read_published_edition(
    edition_number: int, edition: TableStore, settings: Settings
) -> DataFrame:
    (export_path,) = edition.paths(FULL_EXPORT)
    csv_lines = spreadsheet.read_event_lines(edition.spark, export_path, settings)

    documents = edition.read(stored_name("company_documents"))
    horizon_entries = F.filter(
        "job_history", lambda entry: entry.report_year == settings.horizon_year
    )
    document_jobs = aggregate(
        horizon_entries, lit(0.0), lambda acc, entry: acc + entry.employees
    )

    is_unfiltered = (
        (col("year_filter") == ALL)
        & (col("cause_filter") == ALL)
        & ~col("employers_only")
    )
    kpis = edition.read("dashboard/national_kpis").filter(is_unfiltered)
    is_county_aid = (col("region_level") == "county") & (col("metric") == "aid")
    aid_shares = edition.read("dashboard/map").filter(is_unfiltered & is_county_aid)
    aid_shares = aid_shares.select("region_code", "relative_value").toDF(
        "county", "county_aid_share"
    )
    return (
        lookup_join(edition.read(stored_name("events")), aid_shares, "county")
        .join(csv_lines, COMPANY_YEAR_KEY, "left")
        .join(
            documents.select("company_id", document_jobs.alias("jobs")),
            "company_id",
            "left",
        )
        .select(
            lit(edition_number).alias("edition"),
            "income_year",
            "company_id",
            "aid",
            "csv_line",
            documents.agg(count("*")).scalar().alias("documents"),
            coalesce("jobs", lit(0.0)).alias("document_jobs"),
            kpis.select("events").scalar().alias("kpi_events"),
            kpis.select("aid").scalar().alias("kpi_aid"),
            "county_aid_share",
        )
    )
