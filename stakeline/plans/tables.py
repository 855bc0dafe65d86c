"""Named tables that are defined on first use and computed at most once."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, wraps
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stakeline.operators.joins import stack
from stakeline.sources import lineage
from stakeline.sources.scratch import materialize


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent Spark actions at once, so that the tail of one leaves no executor idle.

    All have ended, one way or the other, before the first error is raised.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [pool.submit(copy_context().run, target) for target in targets]
    return [action.result() for action in running]


class Tables:
    """Base for classes whose :func:`table` properties derive DataFrames from one another.

    Each table remembers the registers that were opened to define it, through whatever other tables.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._frames: dict[str, DataFrame] = {}
        self._sources: dict[str, frozenset[str]] = {}
        self._on_disk: dict[str, tuple[DataFrame, ...]] = {}
        self._locks: dict[str, RLock] = {}

    def keep(self, *names: str) -> None:
        """Compute these tables now, unless that has been done, and read them from disk hereafter.

        Whoever is about to read a table more than once, or shares it with another, calls this.
        """
        missing = [name for name in names if not self.is_kept(name)]
        run_concurrently(self.spark, *[partial(self._keep, name) for name in missing])

    def is_kept(self, name: str) -> bool:
        """Whether reading the table costs no more than a scan."""
        return name in self._on_disk

    def has_table(self, name: str) -> bool:
        """Whether there is a table of that name."""
        return isinstance(getattr(type(self), name, None), property)

    def use(
        self, name: str, *pieces: DataFrame, sources: Collection[str] | None = None
    ) -> DataFrame:
        """Take a stored copy, in one or more pieces, as the table for all that is derived from now.

        It counts as made from the same registers as before, unless other ``sources`` are given.
        """
        if not self.has_table(name):
            raise KeyError(f"{type(self).__name__} has no table {name!r}")
        with self._lock(name):
            self._frames[name] = stack(*pieces)
            self._sources[name] = (
                self.sources(name) if sources is None else frozenset(sources)
            )
            self._on_disk[name] = pieces
            return self._frames[name]

    def pieces(self, name: str) -> tuple[DataFrame, ...]:
        """The table in the pieces it is stored in; see ``TableStore.read_pieces``."""
        return self._on_disk.get(name, (getattr(self, name),))

    def sources(self, name: str) -> frozenset[str]:
        """The registers that a table was made from, once it has been defined."""
        with self._lock(name):
            return self._sources.get(name, frozenset())

    def _keep(self, name: str) -> DataFrame:
        with self._lock(name):
            frame = getattr(self, name)
            return (
                frame
                if self.is_kept(name)
                else self.use(name, materialize(frame, name))
            )

    def _lock(self, name: str) -> RLock:
        return self._locks.setdefault(name, RLock())


def table(define: Callable[..., DataFrame]) -> property:
    """Mark a method of a :class:`Tables` class as the definition of the table of that name."""

    @wraps(define)
    def get(tables: Tables) -> DataFrame:
        name = define.__name__
        with tables._lock(name):
            if name not in tables._frames:
                with lineage.tracing() as sources:
                    tables._frames[name] = define(tables)
                tables._sources[name] = frozenset(sources)
            lineage.note(*tables.sources(name))
            return tables._frames[name]

    return property(get)
