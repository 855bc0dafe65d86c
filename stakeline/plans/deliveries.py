"""Ingest register data delivered after the input directory was created.

Raw delivered rows are saved in the store and override the input data in all later runs. Shareholder
deliveries overwrite the years they contain, establishment deliveries overwrite their snapshot
dates, and all other deliveries overwrite the entire register. A refiling overrides individual
company-years until the next full delivery of that year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.plans.ledger import Fingerprints
from stakeline.sources import readers
from stakeline.sources.registers import Registers
from stakeline.sources.schemas import RAW_TABLES
from stakeline.sources.store import UNPARTITIONED, YEAR_PREFIX, TableStore

HOLDINGS = "holdings"
DATED_REGISTERS = ("establishment_snapshots", "establishments_now")
# Delivery tables are named with this prefix followed by the register name.
DELIVERY_PREFIX = "delivered_"
DELIVERED_HOLDINGS = DELIVERY_PREFIX + HOLDINGS
REFILINGS = "refiled_holdings"


def keep(store: TableStore, register: str, df: DataFrame) -> None:
    """Save a delivery for any register, skipping partitions unchanged since the last delivery."""
    if register not in RAW_TABLES:
        raise ValueError(f"the register must be one of {', '.join(RAW_TABLES)}")
    df = readers.conform_to_schema(df, RAW_TABLES[register])
    if register == HOLDINGS:
        for year, year_df in _split_by_column(df, "income_year").items():
            save_year(store, year, year_df)
        return
    table_name = DELIVERY_PREFIX + register
    partitions = (
        _split_by_column(df, "snapshot_date")
        if register in DATED_REGISTERS
        else {UNPARTITIONED: df}
    )
    for partition, new_df in zip(map(str, partitions), partitions.values()):
        if partition not in store.parts(table_name) or not _have_equal_checksums(
            new_df, store.read(table_name, [partition])
        ):
            store.write_part(table_name, new_df, partition)


def save_year(store: TableStore, year: int, df: DataFrame) -> None:
    """Save one year of raw shareholder rows. The delivery may be empty."""
    state = store.deliveries.read()
    is_committed = year in state.get("years", []) and "partial_year" not in state
    if is_committed and year not in store.years(REFILINGS):
        stored_df = store.read(DELIVERED_HOLDINGS).filter(col("income_year") == year)
        if _have_equal_checksums(_conform_to_year(df, year), stored_df):
            return
    begin_year_delivery(store, year, df)
    commit_year_delivery(store, year)


def begin_year_delivery(store: TableStore, year: int, df: DataFrame) -> DataFrame:
    """Write and return a year's rows. Rebuilds are blocked until :func:`commit_year_delivery`."""
    require_complete_deliveries(store, except_year=year)
    df = _conform_to_year(df, year)
    store.deliveries.update(
        years=store.deliveries.read().get("years", []), partial_year=year
    )
    stored_df = store.write_year(DELIVERED_HOLDINGS, df, year)
    if year in store.years(REFILINGS):
        store.write_year(REFILINGS, stored_df.limit(0), year)
    return stored_df.filter(col("income_year") == year)


def commit_year_delivery(store: TableStore, year: int) -> None:
    """Mark the year's in-progress delivery as complete."""
    store.deliveries.update(years=sorted({*store.deliveries.read()["years"], year}))


def require_complete_deliveries(
    store: TableStore, except_year: int | None = None
) -> None:
    """Raise if the store has an interrupted delivery for a year other than ``except_year``."""
    partial_year = store.deliveries.read().get("partial_year")
    if partial_year not in (None, except_year):
        raise RuntimeError(
            f"the delivery for {partial_year} was stopped; repeat it first"
        )


def upsert_filings(store: TableStore, filings: DataFrame) -> None:
    """Upsert the raw rows of complete filings, replacing earlier refilings by company-year."""
    years = list(_split_by_column(filings, "income_year"))
    if store.years(REFILINGS):
        filings = _replace_filings(store.read(REFILINGS), filings)
    store.write_years(REFILINGS, filings, years)


def stamps(store: TableStore) -> Fingerprints:
    """Return a fingerprint for each active delivery: the directory that contains its rows."""
    fingerprints = {
        f"{HOLDINGS}/{year}": "no rows"
        for year in store.deliveries.read().get("years", [])
    }
    for register in _list_delivered_registers(store):
        for partition, directory in store.parts(DELIVERY_PREFIX + register).items():
            fingerprints[f"{register}/{partition.removeprefix(YEAR_PREFIX)}"] = (
                directory
            )
    for partition, directory in store.parts(REFILINGS).items():
        fingerprints[f"{HOLDINGS}/{partition.removeprefix(YEAR_PREFIX)}/refilings"] = (
            directory
        )
    return fingerprints


def year_of(fingerprint_key: str) -> int | None:
    """Parse the shareholder year from a :func:`stamps` key, or return ``None`` if it has none."""
    register, *rest = fingerprint_key.split("/")
    return int(rest[0]) if register == HOLDINGS and rest else None


def apply_deliveries(registers: Registers, store: TableStore) -> Registers:
    """Return the registers with all active deliveries and refilings applied."""
    for register in _list_delivered_registers(store):
        delivered_df = store.read(DELIVERY_PREFIX + register)
        if register == HOLDINGS:
            years = {
                *store.deliveries.read()["years"],
                *store.years(DELIVERED_HOLDINGS),
            }
            registers = registers.with_holdings_of(sorted(years), delivered_df)
        elif register in DATED_REGISTERS:
            snapshot_dates = list(
                map(date.fromisoformat, store.parts(DELIVERY_PREFIX + register))
            )
            registers = registers.with_slices(
                register, "snapshot_date", snapshot_dates, delivered_df
            )
        else:
            registers = registers.with_rows(register, delivered_df)
    if store.years(REFILINGS):
        filings = store.read(REFILINGS)
        registers = registers.amended(
            HOLDINGS, lambda df: _replace_filings(df, filings)
        )
    return registers


def _list_delivered_registers(store: TableStore) -> list[str]:
    delivery_tables = [
        name for name in store.folder.names() if name.startswith(DELIVERY_PREFIX)
    ]
    return [
        name.removeprefix(DELIVERY_PREFIX)
        for name in delivery_tables
        if store.current(name)
    ]


def _conform_to_year(df: DataFrame, year: int) -> DataFrame:
    return readers.conform_to_schema(
        df.withColumn("income_year", lit(year)), RAW_TABLES[HOLDINGS]
    )


def _replace_filings(df: DataFrame, filings: DataFrame) -> DataFrame:
    unmatched_df = lookup_join(
        df, filings.select(COMPANY_YEAR_KEY).distinct(), COMPANY_YEAR_KEY, "left_anti"
    )
    return stack(unmatched_df, filings).select(df.columns)


def _split_by_column(df: DataFrame, column: str) -> dict:
    """Split a delivery by year or date. The distinct values are few enough to collect."""
    values = [value for (value,) in df.select(column).distinct().collect()]
    if None in values:
        raise ValueError(f"every delivered row needs its {column}")
    return {value: df.filter(col(column) == value) for value in sorted(values)}


def _have_equal_checksums(*dfs: DataFrame) -> bool:
    """Check whether the DataFrames have the same rows in any order, using a sum of row hashes."""
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")).alias(
        "digest"
    )
    return len(set(stack(*[df.agg(checksum) for df in dfs]).collect())) == 1
