"""Readers for the source file formats of the registers.

Each returns raw rows with a declared schema; type conversion and cleaning are left to the operators.
A path may be a file or a folder of files. Gzip, JSON arrays and multiline CSV are not splittable,
so Spark reads each such file in a single task: deliver large datasets as multiple files. CSV
records may end in LF or CRLF, and line endings may be mixed across files or within one file.

``names`` maps our column names to the source column names, where they differ.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StringType, StructField, StructType

from stakeline.sources import schemas
from stakeline.sources.csv_files import CsvDialect, read_header, read_records
from stakeline.sources.files import read_parquet_column_names

FieldNames = Mapping[str, str] | None


def read_parquet(
    spark: SparkSession, schema: str, *paths: str, names: FieldNames = None
) -> DataFrame:
    """Read Parquet files or folders into one DataFrame. The schema may include partition columns.

    Columns are validated first, because Spark would silently read a missing column as null.
    """
    target_schema = StructType.fromDDL(schema)
    source_schema = _rename_fields(target_schema, names or {})
    for path in paths:
        _require_columns(
            source_schema.names, read_parquet_column_names(spark, path), path
        )
    return _select_mapped_columns(
        spark.read.schema(source_schema).parquet(*paths), target_schema, names
    )


def read_holdings_csv(
    spark: SparkSession,
    paths_by_year: Mapping[int, str],
    names: FieldNames = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read yearly shareholder files, adding each file's year as ``income_year``.

    Empty strings become null, except in ``company_id``, the key of every downstream table. Pass
    ``line_breaks=False`` if no name spans lines: the files are then splittable, but a multiline
    record fails the read.
    """
    dialect = CsvDialect(";", line_breaks=line_breaks)
    yearly_dfs = [
        _read_csv(spark, path, schemas.HOLDINGS_DELIVERY, names, dialect).select(
            lit(year).alias("income_year"), "*"
        )
        for year, path in paths_by_year.items()
    ]
    return _union_by_name(spark, yearly_dfs, schemas.HOLDINGS).fillna("", "company_id")


def read_establishment_dump(
    spark: SparkSession, path: str, names: FieldNames = None
) -> DataFrame:
    """Read the comma-separated, usually gzipped establishment dump with all fields as strings."""
    return _read_csv(spark, path, schemas.ESTABLISHMENT_DUMP, names, CsvDialect())


def read_aid_export(
    spark: SparkSession, path: str, names: FieldNames = None
) -> DataFrame:
    """Read the state-aid register's UTF-16 export, whose remarks contain quotes and line breaks."""
    return _read_csv(spark, path, schemas.AID_AWARDS, names, CsvDialect(";", "UTF-16"))


def read_entities_json(
    spark: SparkSession, path: str, names: FieldNames = None
) -> DataFrame:
    """Read the current entity register from JSON arrays of nested objects."""
    return _read_json_arrays(spark, path, schemas.ENTITIES_NOW, names)


def read_establishments_json(
    spark: SparkSession, paths_by_date: Mapping[date, str], names: FieldNames = None
) -> DataFrame:
    """Read establishment snapshots from JSON arrays, adding a ``snapshot_date`` column."""
    snapshot_dfs = [
        _read_json_arrays(spark, path, schemas.ESTABLISHMENTS_DELIVERY, names).select(
            lit(snapshot_date).alias("snapshot_date"), "*"
        )
        for snapshot_date, path in paths_by_date.items()
    ]
    return _union_by_name(spark, snapshot_dfs, schemas.ESTABLISHMENTS_NOW)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` if the scan has so few partitions that most cores would idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *columns) if df.rdd.getNumPartitions() < cores / 2 else df
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Conform a DataFrame to ``schema``, raising ``ValueError`` if any column is missing."""
    target_schema = StructType.fromDDL(schema)
    _require_columns(target_schema.names, df.columns, "the delivery")
    return df.to(target_schema)


def _read_csv(
    spark: SparkSession, path: str, schema: str, names: FieldNames, dialect: CsvDialect
) -> DataFrame:
    """Read CSV files with the given schema.

    Without ``names``, the header must match the schema. Otherwise only the mapped columns are
    required: extra columns are ignored, and other missing columns are filled with null.
    """
    if not names:
        return read_records(spark, path, StructType.fromDDL(schema), dialect)
    header = read_header(spark, path, dialect)
    _require_columns(list(names.values()), header, path)
    string_schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = read_records(spark, path, string_schema, dialect)

    def resolve_column(field: StructField):
        source_name = names.get(field.name, field.name)
        column = col(f"`{source_name}`") if source_name in raw_df.columns else lit(None)
        return column.cast(field.dataType).alias(field.name)

    return raw_df.select(
        [resolve_column(field) for field in StructType.fromDDL(schema)]
    )


def _read_json_arrays(
    spark: SparkSession, path: str, schema: str, names: FieldNames
) -> DataFrame:
    target_schema = StructType.fromDDL(schema)
    source_schema = _rename_fields(target_schema, names or {})
    raw_df = spark.read.schema(source_schema).json(
        path, multiLine=True, mode="FAILFAST"
    )
    return _select_mapped_columns(raw_df, target_schema, names)


def _select_mapped_columns(
    df: DataFrame, target_schema: StructType, names: FieldNames
) -> DataFrame:
    if not names:
        return df
    return df.select(
        [
            df[names.get(f.name, f.name)].cast(f.dataType).alias(f.name)
            for f in target_schema
        ]
    )


def _rename_fields(data_type: DataType, names: Mapping[str, str]) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                names.get(field.name, field.name), _rename_fields(field.dataType, names)
            )
            for field in data_type
        ]
    )


def _require_columns(required: list[str], available: list[str], path: str) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")


def _union_by_name(spark: SparkSession, dfs: list[DataFrame], schema: str) -> DataFrame:
    if not dfs:
        return spark.createDataFrame([], schema)
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
