"""CSV export of the event table, formatted for spreadsheets with a Nordic locale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    replace,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from stakeline.functions.parsing import is_finite
from stakeline.functions.text import null_as_empty
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources.csv_files import CsvDialect, read_records
from stakeline.sources.files import Folder

SEPARATOR = ";"
LINE_END = "\r\n"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The low 33 bits of monotonically_increasing_id are the zero-based row index within a partition.
ROWS_PER_PARTITION = 2**33


def text_cell(text: Column | str) -> Column:
    """Format a text cell, quoting it only if it contains a semicolon, a quote or a line feed."""
    text = null_as_empty(text)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[;"\n]'), quoted).otherwise(text)


def format_integer_cell(name: str) -> Column:
    """Format an integer column as plain digits, with null as an empty string."""
    return null_as_empty(col(name).cast("string"))


def format_decimal_cell(name: str) -> Column:
    """Format a number with a decimal comma, rounded half up to at most one decimal place.

    Null and non-finite values become empty strings.
    """
    number = col(name)
    tenths = floor(number * 10 + 0.5).cast("decimal(20, 0)")
    digits = replace((tenths / 10).cast("decimal(20, 1)").cast("string"), lit(".0"))
    return when(is_finite(number), translate(digits, ".", ",")).otherwise("")


def build_event_cells(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Return the formatted cell expressions for an event, keyed by header in export order."""
    has_group = col("depth") > 0
    return {
        "income_year": format_integer_cell("income_year"),
        "cause": text_cell("cause_name"),
        "company_id": text_cell("company_id"),
        "company_name": text_cell("company_name"),
        "municipality": text_cell("municipality"),
        "municipality_name": text_cell("municipality_name"),
        "county_name": text_cell("county_name"),
        "tax_zone": text_cell("tax_zone"),
        "zone_rate": text_cell("zone_rate"),
        "other_zones": text_cell(array_join("other_zones", ", ")),
        **{
            f"jobs_{year}": format_decimal_cell(f"jobs_{year}")
            for year in settings.report_years
        },
        "change_pct": format_decimal_cell("change_pct"),
        "aid": format_integer_cell("aid"),
        "owner_label": text_cell("owner_label"),
        "owner_kind": when(col("owner_is_person"), "person").otherwise("selskap"),
        "country_name": text_cell("country_name"),
        "owner_country": text_cell("owner_country"),
        "stake_pct": format_decimal_cell("stake_pct"),
        "group_top": text_cell(when(has_group, col("group_top"))),
        "group_name": text_cell(when(has_group, col("group_name"))),
        "depth": format_integer_cell("depth"),
    }


def build_event_lines(
    details_df: DataFrame,
    cause_names_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Serialize each event into a ``csv_line`` column, without a line terminator."""
    csv_line = concat_ws(SEPARATOR, *build_event_cells(settings).values())
    events_df = details_df.join(cause_names_df, "cause", "left")
    return events_df.select("income_year", "company_id", csv_line.alias("csv_line"))


def write_event_lines(
    lines: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Write sorted UTF-8 CSV files to a new folder, each starting with a BOM and a header.

    Spark's CSV writer would also quote carriage returns and rewrite line feeds inside cells, so
    the serialized records are written as text. An empty export produces a header-only file.
    """
    header = BYTE_ORDER_MARK + SEPARATOR.join(build_event_cells(settings))
    if lines.isEmpty():
        records_df = lines.sparkSession.range(1, numPartitions=1).select(lit(header))
    else:
        is_first_in_partition = monotonically_increasing_id() % ROWS_PER_PARTITION == 0
        prefix = when(is_first_in_partition, header + LINE_END).otherwise("")
        records_df = lines.orderBy("income_year", "company_id").select(
            concat(prefix, "csv_line")
        )
    records_df.toDF("record").write.option("maxRecordsPerFile", 0).text(
        path, lineSep=LINE_END
    )
    Folder(lines.sparkSession, path).replace_suffix(".txt", ".csv")


def read_event_lines(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read an export back into the format returned by :func:`build_event_lines`."""
    schema = StructType(
        [StructField(name, StringType()) for name in build_event_cells(settings)]
    )
    return read_records(spark, path, schema, CsvDialect(SEPARATOR)).select(
        col("income_year").cast("int"),
        null_as_empty("company_id").alias("company_id"),
        concat_ws(SEPARATOR, *map(text_cell, schema.names)).alias("csv_line"),
    )
