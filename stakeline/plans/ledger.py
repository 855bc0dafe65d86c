"""Track the lineage of stored outputs so that only stale outputs are rebuilt.

Input state is a set of fingerprints whose keys start with a register name, such as ``aid_awards``
or ``holdings/2025``. Each output is recorded with its own version and the fingerprints of the
registers read to build it. Dependencies are captured automatically; see ``sources.lineage``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from threading import Lock
from typing import Any

from stakeline.sources.store import TableStore

Fingerprints = dict[str, str]

# Every output depends on the settings.
SETTINGS_KEY = "settings"
# Sentinel added to the sources of any output that was built from a stale stored table.
OUTDATED_MARKER = "an outdated table"


class Ledger:
    """Tracks a store's ``outputs`` and completed ``jobs`` against current input fingerprints."""

    def __init__(self, store: TableStore, fingerprints: Fingerprints) -> None:
        self.store = store
        self.stamps = fingerprints
        self._updating = Lock()
        self._read()

    def changed_inputs(self, name: str) -> set[str] | None:
        """Return an output's changed input keys, or ``None`` if it is unknown, modified or invalid."""
        if (
            not self.has_version(name)
            or OUTDATED_MARKER in self.outputs[name]["sources"]
        ):
            return None
        entry = self.outputs[name]
        current_fingerprints = self._stamps_of(entry["sources"])
        return {
            key for key, _ in current_fingerprints.items() ^ entry["built_from"].items()
        }

    def has_version(self, name: str) -> bool:
        """Return whether an output's stored version matches the version in the ledger."""
        return name in self.outputs and self.outputs[name][
            "version"
        ] == self.store.version(name)

    def is_fresh(self, name: str) -> bool:
        """Return whether an output is up to date, so a rebuild would give the same result."""
        return self.changed_inputs(name) == set()

    def is_finished(self, job_name: str) -> bool:
        """Return whether a job has completed and all of its outputs are fresh."""
        return job_name in self.jobs and all(
            map(self.is_fresh, self.jobs[job_name]["outputs"])
        )

    def sources(self, name: str) -> set[str]:
        """Return the sources that downstream tables inherit from a stored output."""
        return (
            set(self.outputs[name]["sources"])
            if self.is_fresh(name)
            else {OUTDATED_MARKER}
        )

    def record(
        self,
        outputs: Mapping[str, Collection[str]],
        jobs: Mapping[str, Any] | None = None,
    ) -> None:
        """Record newly written outputs with their sources, and any completed jobs."""
        entries = {
            name: {
                "version": self.store.version(name),
                "sources": sorted(sources),
                "built_from": self._stamps_of(sources),
            }
            for name, sources in outputs.items()
        }
        with self._updating:
            self._read()
            self.outputs.update(entries)
            self.jobs.update(jobs or {})
            self.store.progress.update(outputs=self.outputs, jobs=self.jobs)

    def _read(self) -> None:
        state = self.store.progress.read()
        self.outputs: dict[str, dict] = state.get("outputs", {})
        self.jobs: dict[str, dict] = state.get("jobs", {})

    def _stamps_of(self, sources: Collection[str]) -> Fingerprints:
        dependencies = {SETTINGS_KEY, *sources}
        return {
            key: fingerprint
            for key, fingerprint in self.stamps.items()
            if key.split("/")[0] in dependencies
        }
