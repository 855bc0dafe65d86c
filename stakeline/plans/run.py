"""A study together with the store that its jobs write to, and the bookkeeping between them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import deliveries
from stakeline.plans.ledger import SETTINGS_KEY, Ledger, Fingerprints
from stakeline.plans.study import Study
from stakeline.plans.tables import run_concurrently
from stakeline.sources import lineage
from stakeline.sources.scratch import new_scratch_path
from stakeline.sources.store import TableStore

log = logging.getLogger(__name__)

# The tables that are published, as JSON Lines below report/. All others are internal Parquet.
REPORT_SECTIONS = (
    "events",
    "event_jobs_by_location",
    "counties",
    "municipality_dimension",
    "population_pivot",
    "employment_history",
    "base_employment",
    "snapshot_dates",
    "company_documents",
)
# The tables that can be renewed year by year, and on how many earlier years a row rests.
LOOKBACK_YEARS = {
    "holdings": 0,
    "classified_holdings": 0,
    "stable_holders": 0,
    "refined_control_chain": 0,
    "basic_control_result": 0,
    "population_counts": 0,
    "rows_to_review": 0,
    "direct_foreign_shift": 1,
    "basic_control_transitions": 1,
    "classified_changes": 1,
    "filing_faults": 1,
}
LOGGED_AUDIT_ROWS = 20


class Run:
    """A study and the store that its jobs write to.

    What was delivered to the store takes the place of the input's rows.
    """

    def __init__(self, study: Study, output_dir: str) -> None:
        self.study = study
        self.store = TableStore(study.spark, output_dir)
        self._input = study.registers
        self._delivered: Fingerprints = {}
        self._ledger: Ledger | None = None
        self._saved = lineage.LineageTracker()
        self.take_up_inputs()

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Run:
        """A run with the default settings. Without an output folder, its output is temporary."""
        return cls(
            Study.open(spark, data_dir), output_dir or new_scratch_path(spark, "output")
        )

    def take_up_inputs(self) -> None:
        """Begin the study anew, unless the run is unused and knows of all that was delivered."""
        delivered = deliveries.stamps(self.store)
        if self._ledger or delivered != self._delivered:
            registers = deliveries.apply_deliveries(self._input.reopened(), self.store)
            self.study = Study(registers, self.study.settings)
        self._delivered, self._ledger = delivered, None
        self._read_from_store: set[str] = set()
        self._resumes = False

    @property
    def ledger(self) -> Ledger:
        """What the stored outputs were built from, against the inputs as this run took them up."""
        if self._ledger is None:
            stamps = self._input.fingerprints() | self._delivered
            self._ledger = Ledger(
                self.store, stamps | {SETTINGS_KEY: repr(self.study.settings)}
            )
        return self._ledger

    def version(self, name: str) -> str | None:
        """The version of the stored copy of a table of the study, if there is a finished one."""
        return self.store.version(stored_name(name))

    def stored_tables(self) -> list[str]:
        """The tables of the study that any run has stored here."""
        names = [output.removeprefix("report/") for output in self.ledger.outputs]
        return [name for name in names if self.study.has_table(name)]

    def resume(self) -> None:
        """Read the stored tables that are fresh, and of the others renew only outdated years."""
        is_fresh = self.ledger.is_fresh
        self.load(
            *[name for name in self.stored_tables() if is_fresh(stored_name(name))]
        )
        self._resumes = True

    def save(self, *names: str) -> None:
        """Store tables that do not depend on each other, unless the study reads them from there."""
        ledger = self.ledger
        missing = [name for name in names if name not in self._read_from_store]
        run_concurrently(
            self.study.spark, *[partial(self._save, name) for name in missing]
        )
        if missing:
            ledger.record(
                {stored_name(name): self.study.sources(name) for name in missing}
            )
        self._read_from_store.update(missing)
        self._saved.note(*map(stored_name, names))

    def load(self, *names: str) -> None:
        """Let the study read tables that an earlier run has stored."""
        for name in set(names) - self._read_from_store:
            pieces = self.store.read_pieces(stored_name(name))
            self.study.use(
                name, *pieces, sources=self.ledger.sources(stored_name(name))
            )
        self._read_from_store.update(names)

    def audit(self, **reports: DataFrame) -> None:
        """Store small reports for a person to check, below audit/, and log their first rows."""
        run_concurrently(
            self.study.spark, *[partial(self._audit, *pair) for pair in reports.items()]
        )

    @contextmanager
    def recording(self, job: str, **details: Any) -> Iterator[None]:
        """Record a job as finished after the block, with all that it stored and its ``details``.

        What it writes besides tables of the study counts as made from every register it touched.
        Jobs that write no table in common may be recorded side by side.
        """
        ledger = self.ledger
        with (
            lineage.tracing() as sources,
            self._saved.gathering() as saved,
            self.store.written.gathering() as written,
        ):
            yield
        outputs = sorted(saved | written)
        others = [name for name in sorted(written) if not ledger.has_version(name)]
        ledger.record(
            dict.fromkeys(others, sources), {job: {"outputs": outputs, **details}}
        )

    @contextmanager
    def drafting(self, marker: str) -> Iterator[None]:
        """Within the block, write to a draft of the store that awaits the file ``marker``."""
        store, self.store = self.store, self.store.draft(marker)
        try:
            self.take_up_inputs()
            yield
        finally:
            self.store = store
            self.take_up_inputs()

    def _save(self, name: str) -> DataFrame:
        study = self.study
        years = self._outdated_years(name)
        if years:
            looked_at = range(LOOKBACK_YEARS[name] + 1)
            study = study.in_years(
                {year - back for year in years for back in looked_at}
            )
        table = getattr(study, name)
        if name in REPORT_SECTIONS:
            pieces = [self.store.write(stored_name(name), table, "json")]
        elif "income_year" in table.columns:
            self.store.write_years(name, study.as_stored(name), years)
            pieces = self.store.read_pieces(name)
        else:
            pieces = [self.store.write(name, table)]
        log.info(
            "stored %s%s", stored_name(name), f" for {sorted(years)}" if years else ""
        )
        return self.study.use(name, *pieces, sources=study.sources(name))

    def _outdated_years(self, name: str) -> set[int] | None:
        """The years to renew, if deliveries of shareholders are all that a stored table lacks."""
        if not self._resumes or name not in LOOKBACK_YEARS:
            return None
        delivered = set(map(deliveries.year_of, self.ledger.changed_inputs(name) or ()))
        if not delivered or None in delivered:
            return None
        return {
            year + ahead
            for year in delivered
            for ahead in range(LOOKBACK_YEARS[name] + 1)
        }

    def _audit(self, name: str, report: DataFrame) -> DataFrame:
        stored = self.store.write(f"audit/{name}", report, "json")
        if log.isEnabledFor(logging.INFO):
            rows = "".join(
                f"\n  {row.asDict()}" for row in stored.take(LOGGED_AUDIT_ROWS)
            )
            log.info("audit %s:%s", name, rows or " no rows")
        return stored


def job(function: Callable[[Run], Any]) -> Callable[[Run], Any]:
    """Mark a function of a run as a job, which is recorded under its name when it has finished."""

    @wraps(function)
    def recorded(run: Run) -> Any:
        with run.recording(function.__name__):
            return function(run)

    return recorded


def stored_name(name: str) -> str:
    """Where in the store a table of the study belongs."""
    return f"report/{name}" if name in REPORT_SECTIONS else name
