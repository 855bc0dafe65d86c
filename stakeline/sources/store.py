"""Table store for job outputs: named tables backed by plain Parquet or JSON files.

Each write goes to a new subdirectory of the table and is committed by updating the table's
``_current`` record. Writes are therefore atomic: readers see either the old or the new version,
and a failed job leaves the table unchanged. Files are never deleted.

To commit several tables atomically, write them through a :meth:`TableStore.draft`: their records
share a commit marker file and become visible only once it exists.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from contextlib import AbstractContextManager
from copy import copy
from datetime import datetime, timezone
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stakeline.session import preferring
from stakeline.sources.buckets import BucketedTable, read_buckets, write_buckets
from stakeline.sources.files import Folder
from stakeline.sources.lineage import LineageTracker
from stakeline.sources.records import VersionedRecord
from stakeline.sources.scratch import PARQUET_OPTIONS

# Part names: the single part of an unpartitioned table, and the prefix of a year partition.
UNPARTITIONED = "whole"
YEAR_PREFIX = "income_year="
# Optional prefixes of a year partition's name. They give its bucket count, or mark the part as
# patch rows or as the company-year keys that the patch replaces.
BUCKETS_MARKER = " buckets of "
PATCH_PREFIX = "patch of "
PATCHED_PREFIX = "patched in "
PATCH_KEY = ["company_id", "income_year"]

# A task that writes more year partitions than this falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS = 8

Parts = dict[str, str]


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per year partition, which avoids a sort."""
    return preferring(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_CONCURRENT_WRITERS)
    )


class TableStore:
    """Named tables under one root directory, with progress, delivery and edition metadata."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.progress = VersionedRecord(self.folder, "_progress")
        self.deliveries = VersionedRecord(self.folder, "_deliveries")
        self.editions = VersionedRecord(self.folder, "_editions")
        self.written = LineageTracker()
        self._awaited: str | None = None
        self._edition: dict[str, dict] | None = None

    def draft(self, commit_marker: str) -> TableStore:
        """Return a view whose writes stay hidden from other views until ``commit_marker`` exists."""
        view = copy(self)
        view._awaited = commit_marker
        return view

    def edition(self, number: int) -> TableStore:
        """Return a read-only snapshot of the tables as of an edition, numbered from 1."""
        if not 1 <= number <= self.editions.updates():
            raise FileNotFoundError(f"no edition {number} in {self.folder.path}")
        view = copy(self)
        view._edition = self.editions.read(number)["outputs"]
        return view

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        by_year: bool = False,
    ) -> DataFrame:
        """Overwrite the table and return the stored copy. JSON output includes null fields."""
        if by_year:
            self.write_years(name, df)
        else:
            parts = {UNPARTITIONED: self._write_files(name, df, file_format)}
            self._point_at(
                name, parts, format=file_format, schema=df.schema.jsonValue()
            )
        return self.read(name)

    def write_years(
        self,
        name: str,
        table: DataFrame | BucketedTable,
        years: Collection[int] | None = None,
    ) -> None:
        """Overwrite or clear the given year partitions (all by default) of a Parquet table."""
        year_filter = lit(True) if years is None else col("income_year").isin(*years)
        existing_parts = {} if years is None else self.parts(name)
        parts = {
            part: folder
            for part, folder in existing_parts.items()
            if _parse_partition_year(part) not in years
        }
        unbucketed_df = df = table
        if isinstance(table, BucketedTable):
            unbucketed_df = table.crowded
            df = table.ordinary
            folder = self._new_folder(name)
            write_buckets(
                df.filter(year_filter), table.buckets, self.folder.qualified(folder)
            )
            parts |= self._years_in(folder, f"{table.buckets}{BUCKETS_MARKER}")
        if unbucketed_df is not None:
            parts |= self._write_by_year(name, unbucketed_df.filter(year_filter))
        self._point_at(name, parts, format="parquet", schema=df.schema.jsonValue())

    def write_year(self, name: str, df: DataFrame, year: int) -> DataFrame:
        """Overwrite or clear one partition of a year-partitioned table and return the full table."""
        self.write_years(name, df, [year])
        return self.read(name)

    def write_part(
        self, name: str, df: DataFrame, part: str, replacing: Collection[str] = ()
    ) -> None:
        """Add or overwrite a part of a Parquet table, dropping the parts listed in ``replacing``."""
        parts = {
            other: folder
            for other, folder in self.parts(name).items()
            if other not in replacing
        }
        parts[part] = self._write_files(name, df, "parquet")
        self._point_at(name, parts, format="parquet", schema=df.schema.jsonValue())

    def patch(self, name: str, replaced_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace the company-years in ``replaced_df`` with the rows of ``updates_df``.

        The table must be partitioned by year. This is merge-on-read: only the patch is rewritten,
        and readers apply it to the unchanged base files until the partition is next overwritten.
        """
        current = self._require(name)
        schema = StructType.fromJson(current["schema"])
        existing_patch = self._scan_patch(current)
        keys_df = replaced_df.select(PATCH_KEY)
        updates_df = updates_df.select(schema.names)
        if PATCH_PREFIX in existing_patch:
            updates_df = updates_df.unionByName(
                existing_patch[PATCH_PREFIX].join(keys_df, PATCH_KEY, "left_anti")
            )
        if PATCHED_PREFIX in existing_patch:
            keys_df = keys_df.unionByName(existing_patch[PATCHED_PREFIX]).distinct()
        parts = {
            part: folder
            for part, folder in current["parts"].items()
            if not _is_patch(part)
        }
        parts |= self._write_by_year(
            name, updates_df, PATCH_PREFIX
        ) | self._write_by_year(name, keys_df, PATCHED_PREFIX)
        self._point_at(name, parts, format="parquet", schema=current["schema"])

    def publish(self, name: str, save: Callable[[str], None]) -> str:
        """Replace a model or export by calling ``save`` with a new path, and return that path."""
        folder = self._new_folder(name)
        save(self.folder.child(folder))
        self._point_at(name, {UNPARTITIONED: folder})
        return self.folder.child(folder)

    def read(self, name: str, parts: Collection[str] = ()) -> DataFrame:
        """Read the table, or only the given ``parts``, using its stored schema."""
        return _union_by_name(self.read_pieces(name, parts))

    def read_pieces(self, name: str, parts: Collection[str] = ()) -> list[DataFrame]:
        """Read each bucketed year, the unbucketed data and the patch as separate DataFrames.

        Their company-years are disjoint. Aggregating each separately lets Spark use the bucketing.
        """
        current = self._require(name)
        schema = StructType.fromJson(current["schema"])
        folders = {part: current["parts"][part] for part in parts or current["parts"]}
        reader = (
            self.spark.read.format(current["format"])
            .schema(schema)
            .option("mode", "FAILFAST")
        )
        if not any(YEAR_PREFIX in part for part in folders):
            return [reader.load(sorted(map(self.folder.child, folders.values())))]
        base_parts = {
            part: folder for part, folder in folders.items() if not _is_patch(part)
        }
        dfs = [
            scan for scans in self._scans(schema, base_parts).values() for scan in scans
        ]
        patch = self._scan_patch(current)
        if PATCHED_PREFIX in patch:
            dfs = [df.join(patch[PATCHED_PREFIX], PATCH_KEY, "left_anti") for df in dfs]
            dfs.append(
                patch[PATCH_PREFIX] if PATCH_PREFIX in patch else reader.load([])
            )
        return [df.select(schema.names) for df in dfs]

    def current(self, name: str) -> dict[str, Any]:
        """Return the table metadata visible to this view, if any, with its ``update`` number."""
        record = self._record(name)
        if self._edition is None:
            candidates = range(record.updates(), 0, -1)
        else:
            candidates = (
                [self._edition[name]["update"]] if name in self._edition else []
            )
        for version in candidates:
            metadata = record.read(version)
            if metadata.get("awaits") in (None, self._awaited) or self.folder.has(
                metadata["awaits"]
            ):
                return {**metadata, "update": version}
        return {}

    def parts(self, name: str) -> Parts:
        """Map each current part to its directory, relative to the store root."""
        return self.current(name).get("parts", {})

    def parts_of_years(self, name: str, years: Collection[int]) -> list[str]:
        """List the parts of a year-partitioned table for the given years, including patches."""
        return [
            part for part in self.parts(name) if _parse_partition_year(part) in years
        ]

    def years(self, name: str) -> set[int]:
        """Return the years for which a year-partitioned table has files."""
        return set(map(_parse_partition_year, self.parts(name)))

    def patch_sizes(self, name: str) -> dict[int, list[int]]:
        """Return the sizes in bytes of the base files and the patch files for each year."""
        sizes = defaultdict(lambda: [0, 0])
        for part, folder in self.parts(name).items():
            sizes[_parse_partition_year(part)][_is_patch(part)] += self.folder.size(
                folder
            )
        return dict(sizes)

    def paths(self, name: str) -> list[str]:
        """List the current data directories. Cleanup must keep these and ``_current``."""
        return [self.folder.child(folder) for folder in self.parts(name).values()]

    def version(self, name: str) -> str | None:
        """Return a token that changes when the table is replaced or loses files; None if absent."""
        if not (current := self.current(name)):
            return None
        size = sum(
            map(self.folder.size, filter(self.folder.has, current["parts"].values()))
        )
        return f"{current['update']}-{size}"

    def _require(self, name: str) -> dict[str, Any]:
        if not (current := self.current(name)):
            raise FileNotFoundError(f"no finished table at {self.folder.child(name)}")
        return current

    def _scan_patch(self, current: dict[str, Any]) -> dict[str, DataFrame]:
        parts = {
            part: folder for part, folder in current["parts"].items() if _is_patch(part)
        }
        scans_by_prefix = self._scans(StructType.fromJson(current["schema"]), parts)
        return {
            prefix: _union_by_name(scans) for prefix, scans in scans_by_prefix.items()
        }

    def _scans(self, schema: StructType, parts: Parts) -> dict[str, list[DataFrame]]:
        """Return scans of the year partitions, grouped by part name prefix."""
        folders = defaultdict(list)
        for part, folder in parts.items():
            folders[part.partition(YEAR_PREFIX)[0]].append(folder)
        return {
            prefix: [*self._scan_kind(schema, prefix, sorted(paths))]
            for prefix, paths in folders.items()
        }

    def _scan_kind(
        self, schema: StructType, prefix: str, folders: list[str]
    ) -> Iterable[DataFrame]:
        if prefix.endswith(BUCKETS_MARKER):
            n_buckets = int(prefix.removesuffix(BUCKETS_MARKER))
            for path in map(self.folder.qualified, folders):
                yield read_buckets(
                    self.spark, schema, n_buckets, path, _parse_partition_year(path)
                )
            return
        paths = map(self.folder.child, folders)
        for base_path, partition_paths in groupby(
            paths, key=lambda path: path.rpartition("/")[0]
        ):
            df = self.spark.read.schema(schema).load(
                list(partition_paths), "parquet", basePath=base_path
            )
            yield df.select(PATCH_KEY if prefix == PATCHED_PREFIX else schema.names)

    def _write_files(self, name: str, df: DataFrame, file_format: str) -> str:
        folder = self._new_folder(name)
        df.write.save(self.folder.child(folder), file_format, ignoreNullFields=False)
        return folder

    def _write_by_year(self, name: str, df: DataFrame, prefix: str = "") -> Parts:
        folder = self._new_folder(name)
        writer = df.write.partitionBy("income_year")
        with concurrent_partition_writers(self.spark):
            writer.options(**PARQUET_OPTIONS).parquet(self.folder.child(folder))
        return self._years_in(folder, prefix)

    def _years_in(self, folder: str, prefix: str) -> Parts:
        partitions = [
            part for part in self.folder.names(folder) if part.startswith(YEAR_PREFIX)
        ]
        return {prefix + partition: f"{folder}/{partition}" for partition in partitions}

    def _point_at(self, name: str, parts: Parts, **metadata: Any) -> None:
        self._record(name).update(parts=parts, awaits=self._awaited, **metadata)
        self.written.note(name)

    def _record(self, name: str) -> VersionedRecord:
        return VersionedRecord(self.folder, f"{name}/_current")

    def _new_folder(self, name: str) -> str:
        if self._edition is not None:
            raise PermissionError("an edition cannot be changed")
        if not all(segment.isidentifier() for segment in name.split("/")):
            raise ValueError(f"not a table name: {name!r}")
        return (
            f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        )


def _parse_partition_year(part: str) -> int:
    return int(part.rpartition(YEAR_PREFIX)[2])


def _is_patch(part: str) -> bool:
    return part.startswith((PATCH_PREFIX, PATCHED_PREFIX))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
