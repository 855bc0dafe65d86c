"""Data quality checks and downstream impact analysis for shareholder filings.

A filing is one company's rows for one year. Invalid rows are reported, not removed: the control
models still use them, and this module flags the results that may be affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from stakeline.functions.numbers import total, sum_if
from stakeline.operators.chains import build_ancestor_paths
from stakeline.operators.holdings import clean_holdings, build_identity_keys
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.operators.refined import get_parent_links
from stakeline.settings import DEFAULT_SETTINGS, Settings

# Duplicates of a row are expanded in batches of this size to spread the work across tasks.
COPIES_PER_LOT = 10_000


def validate_raw_rows(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate rows into a ``raw`` struct with a ``copies`` count, shares and validation flags."""
    deduplicated = raw.groupBy(raw.columns).agg(F.count("*").alias("copies"))
    cleaned = clean_holdings(
        deduplicated.withColumn("raw", struct(raw.columns)), "raw", "copies"
    )
    return cleaned.select(
        "raw",
        "copies",
        "shares",
        (isnull("shares") | (col("shares") < 0)).alias("bad_shares"),
        build_identity_keys(settings)["stable_key"].isNull().alias("unidentified"),
    )


def rows_to_review(validated: DataFrame) -> DataFrame:
    """Return invalid and duplicate raw rows with ``reasons``. A first occurrence is not a duplicate."""
    first_idx = (~(col("bad_shares") | col("unidentified"))).cast("long")
    last_idx = col("copies") - 1
    batches = validated.filter(first_idx <= last_idx).withColumn(
        "lot", explode(sequence(first_idx, last_idx, lit(COPIES_PER_LOT)))
    )
    copy_idx = explode(
        sequence("lot", least(col("lot") + COPIES_PER_LOT - 1, last_idx))
    )
    checks = {name: col(name) for name in ("bad_shares", "unidentified")}
    checks["repeat"] = col("copy") > 0
    reasons = array_compact(
        array([when(failed, name) for name, failed in checks.items()])
    )
    expanded = batches.repartition("raw", "lot").withColumn("copy", copy_idx)
    return expanded.select("raw.*", reasons.alias("reasons"))


def validate_filings(validated: DataFrame) -> DataFrame:
    """Count rows and faults per filing. A non-positive share total also marks a filing as faulty."""
    fault_counts = {
        name: sum_if(col(name), "copies") for name in ("bad_shares", "unidentified")
    }
    fault_counts["repeats"] = total(col("copies") - 1)
    total_shares = total(col("shares") * col("copies"))
    return validated.groupBy("raw.income_year", "raw.company_id").agg(
        total("copies").alias("filing_rows"),
        *[count.alias(name) for name, count in fault_counts.items()],
        ((greatest(*fault_counts.values()) > 0) | (total_shares <= 0)).alias(
            "is_faulty"
        ),
    )


def trace_faults(
    filings: DataFrame,
    nodes: DataFrame,
    transitions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the faulty filings on each filing's control chain and flag the affected events.

    ``nearest_fault`` is the closest of the ``chain_faults``, searching up from the company itself.
    An event compares two years, so a fault on either year's chain flags it. ``filings`` is
    read more than once.
    """
    paths = build_ancestor_paths(get_parent_links(nodes), settings.max_chain_depth)
    path_nodes = paths.select(
        *COMPANY_YEAR_KEY, posexplode("walk").alias("step", "visited")
    )
    faulty = filings.filter("is_faulty").select(
        "income_year", col("company_id").alias("visited")
    )
    faulty_path_nodes = stack(
        faulty.withColumns({"company_id": col("visited"), "step": lit(0)}),
        lookup_join(
            path_nodes.filter(col("step") > 0),
            faulty,
            ["visited", "income_year"],
            "left_semi",
        ),
    )
    chain_faults = faulty_path_nodes.groupBy(COMPANY_YEAR_KEY).agg(
        F.count("*").cast("int").alias("chain_faults"),
        min_by("visited", "step").alias("nearest_fault"),
    )
    two_year_window = (
        Window.partitionBy("company_id").orderBy("income_year").rangeBetween(-1, 0)
    )
    is_affected = when(col("is_event"), F.max("chain_faults").over(two_year_window) > 0)
    return (
        filings.join(chain_faults, COMPANY_YEAR_KEY, "left")
        .fillna(0, "chain_faults")
        .join(
            transitions.select(*COMPANY_YEAR_KEY, lit(True).alias("is_event")),
            COMPANY_YEAR_KEY,
            "left",
        )
        .select(
            *filings.columns,
            "chain_faults",
            "nearest_fault",
            is_affected.alias("event_in_doubt"),
        )
    )


def summarize_faults(traced_filings: DataFrame) -> DataFrame:
    """Count filings, faulty filings and affected events per year."""
    return traced_filings.groupBy("income_year").agg(
        F.count("*").alias("filings"),
        count_if("is_faulty").alias("faulty_filings"),
        count_if("event_in_doubt").alias("events_in_doubt"),
    )
