"""Clean, normalise and format names and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

# Raw ids and country codes are padded with spaces and no-break spaces.
PADDING_CHARS = " \N{NO-BREAK SPACE}"
# Characters allowed in a name key. Listed individually because Java matches that faster than ranges.
NAME_KEY_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789ÆØÅÄÖÜ"


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def clean_code(code: Column | str) -> Column:
    """Trim padding from a code, returning null if the result is empty."""
    return empty_as_null(btrim(code, lit(PADDING_CHARS)))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def name_key(name: Column | str) -> Column:
    """Normalise a name into a match key that ignores case, spaces and punctuation.

    The sharp s is removed first, because upper-casing would expand it to "SS", which would be kept.
    """
    return regexp_replace(
        upper(replace(name, lit("ß"))), f"[^{NAME_KEY_ALPHABET}]+", ""
    )


def first_name(name: Column | str) -> Column:
    """Extract the first word, which is stable across surname changes, upper-cased per character."""
    return upper(replace(substring_index(trim(name), " ", 1), lit("ß"), lit("ẞ")))


def title_case(name: Column | str) -> Column:
    """Capitalise every run of letters, including those after hyphens, slashes and digits."""
    segments = regexp_extract_all(name, lit(r"(\p{L}+|\P{L}+)"))
    return array_join(transform(segments, initcap), "")


def initials(name: Column | str) -> Column:
    """Return dotted initials, splitting on hyphens and whitespace, or '?' if there are none."""
    letters = regexp_extract_all(name, lit(r"(?U)([^\s-])[^\s-]*"))
    dotted_initials = concat(array_join(letters, "."), lit("."))
    return when(size(letters) > 0, dotted_initials).otherwise("?")


def extract_county_code(municipality: Column | str) -> Column:
    """Return the county code, which is the first two characters of a municipality code."""
    return substring(municipality, 1, 2)
