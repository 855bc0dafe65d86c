"""Clean shareholder register rows, flag foreign holders, and assign holder types and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    right,
    upper,
    when,
)

from stakeline.functions.numbers import total
from stakeline.functions.parsing import parse_number
from stakeline.functions.text import (
    clean_code,
    empty_as_null,
    first_name,
    name_key,
    null_as_empty,
)
from stakeline.operators.joins import find_hot_keys, lookup_join, salted_lookup, stack
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources.scratch import estimated_bytes, is_broadcast

# Holder types. The "no_" prefix is the home country's code.
FOREIGN = "foreign"
CORPORATE = "no_corp"
PERSON = "no_person"
OTHER = "no_other"

# A holder key is either an organisation id or starts with one of these prefixes.
PERSON_PREFIX = "P|"
SERIAL_PREFIX = "L|"
NAME_PREFIX = "F|"

# Broadcast threshold for the legal forms table, and the estimated overhead per row beyond its text.
MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 48
# Files smaller than the threshold by this factor skip row sizing and rely on Spark's auto-broadcast.
FILE_EXPANSION_FACTOR = 64


def clean_holdings(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean and parse register rows. No rows are dropped: unparseable share counts become null."""
    return raw.select(
        "income_year",
        "company_id",
        clean_code("holder_id").alias("holder_id"),
        empty_as_null("holder_name").alias("holder_name"),
        upper(clean_code("country")).alias("country"),
        parse_number(col("shares")).alias("shares"),
        *extra_columns,
    )


def flag_foreign(
    holdings: DataFrame,
    legal_forms: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    salted: bool = False,
) -> DataFrame:
    """Add the holder's legal form and the foreign holder flags ``by_country`` and ``by_form``.

    ``legal_forms`` is broadcast if its estimated size allows. Otherwise only holdings whose id
    length is within the range of organisation id lengths are shuffled. This excludes most rows,
    including the hottest keys: birth years, serial numbers and null ids. If only the flags are
    needed, ``legal_forms`` can be prefiltered to foreign forms. It is scanned more than once.

    Adaptive query execution (AQE) handles skew in that shuffle. Where AQE cannot be relied on, as in
    streaming micro-batches, set ``salted`` to salt the hot keys, found by counting the holdings.
    """
    holder_forms = legal_forms.select("company_id", "legal_form").toDF(
        "holder_id", "holder_form"
    )
    return _join_legal_forms(holdings, holder_forms, salted).select(
        *holdings.columns,
        "holder_form",
        col("country")
        .isin(*settings.home_countries)
        .eqNullSafe(False)
        .alias("by_country"),
        col("holder_form")
        .isin(*settings.foreign_forms)
        .eqNullSafe(True)
        .alias("by_form"),
    )


def classify_holdings(
    flagged: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the holder type and both keys from :func:`build_identity_keys`."""
    id_length = length("holder_id")
    holder_type = (
        when(col("by_country") | col("by_form"), FOREIGN)
        .when(id_length == settings.organisation_id_length, CORPORATE)
        .when(id_length == settings.birth_year_length, PERSON)
        .otherwise(OTHER)
    )
    return flagged.withColumns(
        {"holder_type": holder_type, **build_identity_keys(settings)}
    )


def build_identity_keys(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Build the ``strict_key`` and ``stable_key`` expressions for cleaned holdings.

    The register identifies persons only by name and birth year. The strict key uses the full name;
    the stable key uses the first name, so that a surname change does not look like a new owner.
    """
    holder_id = col("holder_id")
    is_organisation = length(holder_id) == settings.organisation_id_length
    is_person = length(holder_id) == settings.birth_year_length

    def build_person_key(name: Column) -> Column:
        return concat(lit(PERSON_PREFIX), name, lit("|"), holder_id)

    normalised_name = name_key("holder_name")
    strict_key = (
        when(is_organisation, holder_id)
        .when(is_person, build_person_key(col("holder_name")))
        .otherwise(
            concat(
                lit(NAME_PREFIX), null_as_empty(holder_id), lit("|"), normalised_name
            )
        )
    )
    stable_key = (
        when(is_organisation, holder_id)
        .when(is_person, build_person_key(first_name("holder_name")))
        .when(holder_id.isNotNull(), concat(lit(SERIAL_PREFIX), holder_id))
        .otherwise(concat(lit(NAME_PREFIX), normalised_name))
    )
    return {"strict_key": strict_key, "stable_key": stable_key}


def extract_birth_year(
    person_key: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Extract the birth year from the end of a person key."""
    return right(person_key, lit(settings.birth_year_length))


def _join_legal_forms(
    holdings: DataFrame, holder_forms: DataFrame, salted: bool
) -> DataFrame:
    if (
        is_broadcast(holder_forms)
        and estimated_bytes(holder_forms) * FILE_EXPANSION_FACTOR <= MAX_BROADCAST_BYTES
    ):
        return holdings.join(holder_forms, "holder_id", "left")
    id_length = length("holder_id")
    row_bytes = octet_length(concat_ws("", *holder_forms.columns)) + ROW_OVERHEAD_BYTES
    stats = holder_forms.agg(total(row_bytes), F.min(id_length), F.max(id_length))
    size_bytes, min_length, max_length = stats.first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return holdings.join(broadcast(holder_forms), "holder_id", "left")
    may_match = id_length.between(min_length, max_length).eqNullSafe(True)
    if salted:
        hot_keys = find_hot_keys(holdings.filter(may_match), "holder_id")
        return salted_lookup(holdings, holder_forms, "holder_id", may_match, hot_keys)
    return stack(
        lookup_join(holdings.filter(may_match), holder_forms, "holder_id"),
        holdings.filter(~may_match),
    )
