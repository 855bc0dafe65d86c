"""Parse numbers and dates from raw register text. Malformed input yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, trim, when

# Spark's cast also accepts 'NaN', '12d' and hexadecimal floats, which are invalid in register data.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
DAY_MONTH_YEAR_PATTERN = r"\A *([0-9]{1,2})\.([0-9]{1,2})\.((?!0000)[0-9]{4}) *\z"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def is_not_blank(text: Column) -> Column:
    """Check whether the text is non-null and contains a character other than a space."""
    return text.isNotNull() & (trim(text) != "")


def parse_number(text: Column) -> Column:
    """Parse decimal text as a finite double, allowing surrounding spaces, a sign and an exponent."""
    number = text.try_cast("double")
    return when(is_finite(number) & text.rlike(DECIMAL_PATTERN), number)


def parse_amount(text: Column) -> Column:
    """Parse like :func:`parse_number`, accepting a comma or a point as the decimal separator."""
    return parse_number(replace(text, lit(","), lit(".")))


def parse_headcount(text: Column, integer_type: str = "bigint") -> Column:
    """Parse decimal text as an integer, rounding ties away from zero. Overflow yields null."""
    rounded = trim(text).try_cast("decimal(20, 0)").try_cast(integer_type)
    magnitude = F.abs(parse_number(text))
    return when(magnitude < 0.25, lit(0).cast(integer_type)).when(
        magnitude < 1e19, rounded
    )


def parse_date(text: Column) -> Column:
    """Parse day.month.year text as a valid calendar date. Leading zeros are optional."""
    iso_date = regexp_replace(text, DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return when(text.rlike(DAY_MONTH_YEAR_PATTERN), iso_date.try_cast("date"))
