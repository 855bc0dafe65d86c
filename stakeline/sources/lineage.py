"""Lineage tracking for the registers a job reads and the tables it writes."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

_TRACKED_REGISTERS: ContextVar[set[str] | None] = ContextVar(
    "noted_registers", default=None
)


def note(*registers: str) -> None:
    """Record the registers as dependencies of the active tracing context, if there is one."""
    if (tracked := _TRACKED_REGISTERS.get()) is not None:
        tracked.update(registers)


@contextmanager
def tracing(ignoring: Collection[str] = ()) -> Iterator[set[str]]:
    """Collect the registers recorded within this context.

    On normal exit, all except those in ``ignoring`` propagate to the enclosing context.
    """
    tracked: set[str] = set()
    token = _TRACKED_REGISTERS.set(tracked)
    try:
        yield tracked
    finally:
        _TRACKED_REGISTERS.reset(token)
    note(*tracked.difference(ignoring))


class LineageTracker:
    """Records names in the enclosing contexts only, keeping concurrent contexts isolated."""

    def __init__(self) -> None:
        self._blocks: ContextVar[tuple[set[str], ...]] = ContextVar(
            "journal", default=()
        )

    def note(self, *names: str) -> None:
        """Record names in every enclosing context, including any inherited from a parent thread."""
        for tracked in self._blocks.get():
            tracked.update(names)

    @contextmanager
    def gathering(self) -> Iterator[set[str]]:
        """Collect the names recorded within this context."""
        tracked: set[str] = set()
        token = self._blocks.set((*self._blocks.get(), tracked))
        try:
            yield tracked
        finally:
            self._blocks.reset(token)
