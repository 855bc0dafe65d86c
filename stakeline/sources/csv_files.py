"""Read CSV files with LF, CRLF or mixed line endings, including line breaks in quoted fields.

In multiline mode, Spark either uses one line separator for the whole scan, or auto-detects it and
then also normalizes it inside quotes. A first pass therefore detects each file's line endings, and
files with the same line endings are then parsed together.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count_if, lower, regexp_replace, substring_index
from pyspark.sql.types import StructType

from stakeline.functions.text import empty_as_null

FILE_PATH_COLUMN = "_metadata.file_path"


class CsvDialect(NamedTuple):
    """CSV format options for a source. ``line_breaks`` allows multiline quoted fields."""

    sep: str = ","
    encoding: str = "UTF-8"
    line_breaks: bool = True


class _LineEndings(NamedTuple):
    """A file's line endings after unquoted last fields. After a quote, Spark accepts LF or CRLF."""

    has_lf: bool = False
    is_mixed: bool = False
    header_keeps_cr: bool = False


def read_header(spark: SparkSession, path: str, dialect: CsvDialect) -> list[str]:
    """Return the column names of a CSV file or a directory of CSV files."""
    return _build_reader(spark, dialect).csv(path).columns


def read_records(
    spark: SparkSession, path: str, schema: StructType, dialect: CsvDialect
) -> DataFrame:
    """Read CSV files whose headers match ``schema``. The last column must be a string.

    Record terminators never leak into fields, and line breaks inside quotes are preserved. The one
    exception is a file detected as having mixed line endings, where a quoted last field loses a
    trailing carriage return. A record with too few or too many fields fails the job.
    """
    if not dialect.line_breaks:
        return _build_reader(spark, dialect).schema(schema).csv(path)
    file_groups = _group_files_by_line_endings(spark, path, schema.names[-1], dialect)
    if len(file_groups) <= 1:
        return _parse_csv(
            spark, path, schema, dialect, next(iter(file_groups), _LineEndings())
        )
    scans = [
        _parse_csv(spark, path, schema, dialect, *group)
        for group in file_groups.items()
    ]
    return reduce(lambda acc, scan: acc.unionByName(scan), scans)


def _build_reader(spark: SparkSession, dialect: CsvDialect) -> DataFrameReader:
    # Disable column pruning so that the parser detects rows with too few fields.
    return spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
        columnPruning=False,
    ).options(sep=dialect.sep, encoding=dialect.encoding, multiLine=dialect.line_breaks)


def _group_files_by_line_endings(
    spark: SparkSession, path: str, last_column: str, dialect: CsvDialect
) -> dict[_LineEndings, list[str]]:
    """Group file paths by their detected line endings.

    A quoted line break can be mistaken for a record terminator; at worst, the file counts as mixed.
    """
    if dialect.encoding == "UTF-8":
        lines = spark.read.text(path, lineSep="\n")
    else:
        raw_line_options = {
            "sep": "\x01",
            "quote": "",
            "lineSep": "\n",
            "multiLine": True,
        }
        lines = spark.read.csv(
            path, "value string", encoding=dialect.encoding, **raw_line_options
        )
    last_field = substring_index("value", dialect.sep, -1)
    is_unquoted = col("value").contains(dialect.sep) & ~last_field.contains('"')

    def any_unquoted(condition: Column) -> Column:
        return count_if(is_unquoted & condition) > 0

    has_lf = any_unquoted(~last_field.endswith("\r"))
    is_mixed = has_lf & any_unquoted(last_field.endswith("\r"))
    header_keeps_cr = is_mixed & any_unquoted(
        lower(last_field) == f"{last_column.lower()}\r"
    )
    file_groups = defaultdict(list)
    for file, *flags in (
        lines.groupBy(FILE_PATH_COLUMN).agg(has_lf, is_mixed, header_keeps_cr).collect()
    ):
        file_groups[_LineEndings(*flags)].append(file)
    return file_groups


def _parse_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: CsvDialect,
    endings: _LineEndings,
    files: list[str] | None = None,
) -> DataFrame:
    *leading, last = schema
    read_schema = StructType(leading).add(
        last.name + "\r" * endings.header_keeps_cr, last.dataType
    )
    reader = _build_reader(spark, dialect).option(
        "lineSep", "\n" if endings.has_lf else "\r\n"
    )
    if endings.has_lf:
        # Splitting on LF turns a blank CRLF line into a lone CR, so skip it as a comment.
        reader = reader.option("comment", "\r")
    df = reader.schema(read_schema).csv(path)
    df = (df.filter(col(FILE_PATH_COLUMN).isin(files)) if files else df).toDF(
        *schema.names
    )
    if not endings.is_mixed:
        return df
    trimmed = regexp_replace(f"`{last.name}`", r"\r\z", "")
    return df.withColumn(last.name, empty_as_null(trimmed))
