"""Build small register tables from Python values. All test names, IDs and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakeline.sources.schemas import RAW_TABLES

# A shareholder as recorded in the register: (ID, name, country).
Holder = tuple[str | None, str | None, str | None]


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from full-row tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, as accepted by `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping | tuple]) -> None:
    """Write rows to a single Parquet file using the named raw table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(RAW_TABLES[table_name], rows), path)


def write_registers(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all raw tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in RAW_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def holding_row(
    year: int,
    company_id: str,
    holder: Holder,
    shares: object,
    **extra_columns: str | None,
) -> dict:
    """Build a raw shareholder register row."""
    holder_id, holder_name, country = holder
    return {
        "income_year": year,
        "company_id": company_id,
        "holder_id": holder_id,
        "holder_name": holder_name,
        "country": country,
        "shares": None if shares is None else str(shares),
        **extra_columns,
    }


def archived_establishment_row(
    establishment_id: str,
    snapshot_date: str,
    company_id: str | None,
    employees: object = None,
    municipality: str | None = None,
    has_employees: str | None = "true",
) -> dict:
    """Build a raw establishment snapshot row in the archived schema."""
    return {
        "establishment_id": establishment_id,
        "snapshot_date": date.fromisoformat(snapshot_date),
        "company_id": company_id,
        "employees": None if employees is None else str(employees),
        "municipality": municipality,
        "has_employees": has_employees,
    }


def recent_establishment_row(
    establishment_id: str,
    snapshot_date: str,
    company_id: str | None,
    employees: int | None = None,
    municipality: str | None = None,
    has_employees: bool | None = True,
) -> dict:
    """Build a raw establishment snapshot row in the recent, nested schema."""
    return {
        "establishment_id": establishment_id,
        "snapshot_date": date.fromisoformat(snapshot_date),
        "company_id": company_id,
        "employees": employees,
        "site_address": {"municipality": municipality} if municipality else None,
        "has_employees": has_employees,
    }


def award_row(
    award_id: int,
    company_id: str | None,
    amount: str | None,
    scheme_id: str | None = "7000000552",
    award_date: str | None = "1.2.2026",
    received_date: str | None = "03.02.2026",
) -> dict:
    """Build a raw aid register row."""
    return {
        "award_id": award_id,
        "company_id": company_id,
        "amount": amount,
        "scheme_id": scheme_id,
        "award_date": award_date,
        "received_date": received_date,
    }
