"""Live table builders. Each takes a raw stream (see ``live_table.read_raw_stream``) and a path.

No watermarks are used: register corrections can arrive years later, and late rows must not be
dropped. All aggregates are order-independent, so arrival order and batch boundaries do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    max_by,
    size,
    sort_array,
    struct,
)

from stakeline.functions.numbers import total, sum_if
from stakeline.operators import aid, establishments, holdings
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources.scratch import materialize
from stakeline.streaming.live_table import LiveTable, SummedTable


def aid_totals(awards_df: DataFrame, schemes_df: DataFrame, path: str) -> LiveTable:
    """Sum payroll-tax aid per recipient, scheme and month. Unparseable values count as unknown."""
    monthly_df = aid.aggregate_monthly_aid(
        aid.parse_awards(awards_df, schemes_df, strict=False)
    )
    return LiveTable(monthly_df, ["company_id", "scheme_id", "award_month"], path)


def latest_establishments(snapshots_df: DataFrame, path: str) -> LiveTable:
    """Track each establishment's latest snapshot, with its first and last snapshot dates."""
    state_columns = ["company_id", "municipality", "has_employees", "employees"]
    latest_df = (
        establishments.parse_archived_snapshots(snapshots_df)
        .groupBy("establishment_id")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            count("*").alias("snapshots"),
            max_by(struct(*state_columns), "snapshot_date").alias("latest"),
        )
    )
    return LiveTable(
        latest_df.select("*", "latest.*").drop("latest"), ["establishment_id"], path
    )


def parent_changes(
    snapshots_df: DataFrame,
    legal_forms_df: DataFrame,
    path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Track every change of an establishment's parent company.

    The streaming state is the establishment's timeline, with one entry per snapshot date. A late
    row can shift or add a change but never removes the last remaining one, so the recomputed
    changes always replace the stored ones.
    """
    foreign_forms_df = _materialize_foreign_forms(legal_forms_df, settings)
    timeline_entry = struct("snapshot_date", "company_id")
    timelines_df = (
        snapshots_df.filter(isnotnull("company_id"))
        .groupBy("establishment_id")
        .agg(sort_array(collect_set(timeline_entry)).alias("timeline"))
    )

    def derive_changes(updated_timelines_df: DataFrame) -> DataFrame:
        changes_df = _extract_parent_changes(updated_timelines_df)
        flagged_df = establishments.with_parent_forms(
            changes_df, foreign_forms_df, settings
        )
        return flagged_df.select(*changes_df.columns, "to_foreign_form")

    return LiveTable(timelines_df, ["establishment_id"], path, derive_changes)


def _extract_parent_changes(timelines_df: DataFrame) -> DataFrame:
    consecutive_pairs = arrays_zip("timeline", F.slice("timeline", 2, size("timeline")))
    return (
        timelines_df.select(
            "establishment_id", inline(consecutive_pairs).alias("earlier", "later")
        )
        .filter(col("earlier.company_id") != col("later.company_id"))
        .select(
            "establishment_id",
            col("later.snapshot_date").alias("changed_on"),
            col("earlier.snapshot_date").alias("previous_date"),
            col("earlier.company_id").alias("old_parent"),
            col("later.company_id").alias("new_parent"),
        )
    )


def foreign_shares(
    filings_df: DataFrame,
    legal_forms_df: DataFrame,
    path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> LiveTable:
    """Compute the foreign ownership share and source row count for each company-year.

    If the legal forms table is too large to broadcast, each batch detects and salts its own hot
    holder keys, so skew can appear at any time. The legal forms may change between restarts.
    """
    foreign_forms_df = _materialize_foreign_forms(legal_forms_df, settings)
    key = ["income_year", "company_id"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        cleaned_df = holdings.clean_holdings(batch_df)
        flagged_df = holdings.flag_foreign(
            cleaned_df, foreign_forms_df, settings, salted=True
        )
        return flagged_df.groupBy(key).agg(
            count("*").alias("holding_rows"),
            count_if(isnull("shares")).alias("unreadable_rows"),
            total("shares").alias("total_shares"),
            sum_if(col("by_country") | col("by_form"), "shares").alias(
                "foreign_shares"
            ),
        )

    share_sql = "IF(total_shares > 0, foreign_shares / total_shares, NULL)"
    is_majority_sql = f"({share_sql} >= {settings.control_threshold}D) IS TRUE"
    formulas = {"foreign_share": share_sql, "is_majority": is_majority_sql}
    return SummedTable(filings_df, key, path, aggregate_batch, formulas)


def _materialize_foreign_forms(
    legal_forms_df: DataFrame, settings: Settings
) -> DataFrame:
    """Materialize the foreign legal forms once so batches do not rescan the business registers."""
    foreign_forms_df = legal_forms_df.filter(
        col("legal_form").isin(*settings.foreign_forms)
    )
    return materialize(foreign_forms_df, "foreign_forms")
