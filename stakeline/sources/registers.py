"""Access to the raw register tables in an input folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, split_part, xxhash64

from stakeline.sources import lineage, readers
from stakeline.sources.files import Folder
from stakeline.sources.schemas import RAW_TABLES

HOLDINGS_CSV = "holdings.csv"
DUMP_CSV = "establishment_dump.csv"
AWARDS_CSV = "aid_awards.csv"
ENTITIES_JSON = "entities_now.json"
ESTABLISHMENTS_JSON = "establishments_now.json"
# Maps each entry in an input folder to its raw table.
RAW_TABLE_BY_FILE = {
    HOLDINGS_CSV: "holdings",
    DUMP_CSV: "establishment_snapshots",
    AWARDS_CSV: "aid_awards",
    ENTITIES_JSON: "entities_now",
    ESTABLISHMENTS_JSON: "establishments_now",
    **{f"{table}.parquet": table for table in RAW_TABLES},
}

YEAR_OR_DATE_PATTERN = re.compile(r"\d{4}(-\d\d-\d\d)?")


class Registers:
    """Reads each raw table from its original source files, falling back to ``<table>.parquet``.

    ``holdings.csv/<year>``             semicolon-separated shareholder files
    ``establishment_dump.csv``          gzip CSV of the establishments on the dump date
    ``aid_awards.csv``                  the UTF-16 export of the aid register
    ``entities_now.json``               gzip JSON arrays of entities
    ``establishments_now.json/<date>``  gzip JSON arrays of establishments

    Each source is a file or a folder of files, and the year or date may be anywhere in its name.
    ``field_names`` maps our column names to the source names where they differ, per source or
    Parquet table; see ``schemas.NORWEGIAN_FIELD_NAMES``. Set ``single_line_holdings`` if the
    shareholder files have no multiline records, so that Spark can split each file across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        field_names: Mapping[str, Mapping[str, str]] | None = None,
        single_line_holdings: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.field_names = field_names or {}
        self.single_line_holdings = single_line_holdings
        self._opened: dict[str, DataFrame] = {}
        self._replacements: dict[str, DataFrame] = {}
        self._amendments: list[tuple[str, Callable[[DataFrame], DataFrame]]] = []

    def reopened(self) -> Registers:
        """Return a copy with an empty table cache, so that file listings are refreshed."""
        registers = copy(self)
        registers._opened = {}
        return registers

    def with_rows(self, table: str, df: DataFrame) -> Registers:
        """Return a copy that overrides a raw table with ``df``, even if the folder lacks it."""
        registers = copy(self)
        registers._replacements = {**self._replacements, table: df}
        registers._amendments = [pair for pair in self._amendments if pair[0] != table]
        return registers

    def amended(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> Registers:
        """Return a copy that applies ``transform`` to a raw table when it is read."""
        registers = copy(self)
        registers._amendments = [*self._amendments, (table, transform)]
        return registers

    def with_slices(
        self, table: str, column: str, values: Sequence, df: DataFrame
    ) -> Registers:
        """Return a copy in which ``df`` replaces a table's rows for the given years or dates."""
        is_replaced = col(column).isin(*values)
        return self.amended(
            table, lambda base_df: base_df.filter(~is_replaced).unionByName(df)
        )

    def with_holdings_of(self, years: Sequence[int], df: DataFrame) -> Registers:
        """Return a copy in which ``df`` replaces the raw holdings for the given years."""
        return self.with_slices("holdings", "income_year", years, df)

    def parquet(self, table: str) -> DataFrame:
        """Read a raw table from Parquet, listing and validating its files only once."""
        return self._table(table)

    def holdings(self) -> DataFrame:
        """Read the shareholder register for all years."""

        def read_files() -> DataFrame:
            paths_by_year = self._parts(HOLDINGS_CSV)
            return self.holdings_from(
                {int(year): path for year, path in paths_by_year.items()}
            )

        return self._table("holdings", HOLDINGS_CSV, read_files)

    def holdings_from(self, paths: Mapping[int, str]) -> DataFrame:
        """Read yearly shareholder files from any location, using this instance's read options."""
        names = self.field_names.get(HOLDINGS_CSV)
        df = readers.read_holdings_csv(
            self.spark, paths, names, not self.single_line_holdings
        )
        return readers.spread(df, "company_id", "holder_id")

    def establishments_on(self, snapshot_date: date) -> DataFrame:
        """Read the archived establishment snapshot for the given date."""
        return self.parquet("establishment_snapshots").filter(
            col("snapshot_date") == snapshot_date
        )

    def establishment_dump(self, dump_date: date) -> DataFrame:
        """Read the establishment dump, falling back to the archived snapshot for ``dump_date``."""
        if not self.folder.has(DUMP_CSV):
            return self.establishments_on(dump_date)
        lineage.note(RAW_TABLE_BY_FILE[DUMP_CSV])
        return readers.read_establishment_dump(self.spark, *self._delivery(DUMP_CSV))

    def aid_awards(self) -> DataFrame:
        """Read all awards in the aid register."""
        read_files = partial(
            readers.read_aid_export, self.spark, *self._delivery(AWARDS_CSV)
        )
        return self._table("aid_awards", AWARDS_CSV, read_files)

    def entities_now(self) -> DataFrame:
        """Read the current entity register without flattening nested fields."""
        read_files = partial(
            readers.read_entities_json, self.spark, *self._delivery(ENTITIES_JSON)
        )
        return self._table("entities_now", ENTITIES_JSON, read_files)

    def establishments_now(self) -> DataFrame:
        """Read the recent establishment snapshots without flattening nested fields."""

        def read_files() -> DataFrame:
            paths = self._parts(ESTABLISHMENTS_JSON)
            paths_by_date = {
                date.fromisoformat(iso_date): path for iso_date, path in paths.items()
            }
            names = self.field_names.get(ESTABLISHMENTS_JSON)
            return readers.read_establishments_json(self.spark, paths_by_date, names)

        return self._table("establishments_now", ESTABLISHMENTS_JSON, read_files)

    def tables(self) -> dict[str, DataFrame]:
        """Read every raw table in the folder, which may contain only a subset of the registers."""
        entries = [name for name in self.folder.names() if name in RAW_TABLE_BY_FILE]
        if not entries or DUMP_CSV in entries:
            raise ValueError(
                f"{self.folder.path} must hold registers, and no undated dump"
            )
        multi_format_loaders = (
            self.holdings,
            self.aid_awards,
            self.entities_now,
            self.establishments_now,
        )
        loaders = {table: partial(self.parquet, table) for table in RAW_TABLES}
        loaders |= {method.__name__: method for method in multi_format_loaders}
        return {
            RAW_TABLE_BY_FILE[entry]: loaders[RAW_TABLE_BY_FILE[entry]]()
            for entry in entries
        }

    def fingerprints(self) -> dict[str, str]:
        """Return a digest per register that changes when a file is added, removed or rewritten."""
        paths = [
            self.folder.child(name)
            for name in self.folder.names()
            if name in RAW_TABLE_BY_FILE
        ]
        # Only file metadata is used; Spark does not open a file unless its content is selected.
        files_df = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        field_names = lit(repr(self.field_names))
        digest = bit_xor(xxhash64(field_names, "path", "length", "modificationTime"))
        depth = self.folder.qualified("entry").count("/") + 1
        digests_df = files_df.groupBy(split_part("path", lit("/"), lit(depth))).agg(
            F.hex(digest)
        )
        digests: dict[str, str] = {}
        for entry, hex_digest in sorted(digests_df.collect()):
            digests[RAW_TABLE_BY_FILE[entry]] = (
                digests.get(RAW_TABLE_BY_FILE[entry], "") + hex_digest
            )
        return digests

    def _table(
        self,
        table: str,
        source: str = "",
        read_files: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Load a raw table and apply its registered transforms.

        An override takes precedence, followed by the original ``source`` files, then Parquet.
        """
        lineage.note(table)
        if table in self._replacements:
            df = self._replacements[table]
        else:
            df = (
                read_files()
                if source and self.folder.has(source)
                else self._parquet(table)
            )
        transforms = [
            transform for name, transform in self._amendments if name == table
        ]
        return reduce(lambda acc, transform: transform(acc), transforms, df)

    def _parquet(self, table: str) -> DataFrame:
        if table not in self._opened:
            path, names = self._delivery(f"{table}.parquet")
            df = readers.read_parquet(self.spark, RAW_TABLES[table], path, names=names)
            self._opened[table] = df
        return self._opened[table]

    def _delivery(self, name: str) -> tuple[str, readers.FieldNames]:
        return self.folder.child(name), self.field_names.get(name)

    def _parts(self, source: str) -> dict[str, str]:
        """Return the path of each source folder entry, keyed by the year or date in its name."""
        paths = {}
        for name in self.folder.names(source):
            if name.startswith(("_", ".")):
                continue
            path = self.folder.child(f"{source}/{name}")
            match = YEAR_OR_DATE_PATTERN.search(name)
            if not match or match.group() in paths:
                raise ValueError(
                    f"the name of {path} must hold a year or date of its own"
                )
            paths[match.group()] = path
        return paths
