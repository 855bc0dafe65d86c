"""Filtering, search and pagination of the report's events."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from stakeline.operators.causes import EVENT_CAUSES
from stakeline.operators.ranking import (
    MAX_ROWS_PER_WINDOW,
    rank_and_total,
    get_top_rows,
)
from stakeline.settings import DEFAULT_SETTINGS, Settings

ALL = "all"
SELECTION_COLUMNS = ["year_filter", "cause_filter", "employers_only"]
SELECTIONS_SCHEMA = """array<struct<
    year_filter: string, cause_filter: string, employers_only: boolean, years: array<int>
>>"""

# Maps each region level to the column that holds its region code.
LEVEL_COLUMNS = {"county": "county", "zone": "tax_zone", "municipality": "municipality"}

SEARCHED_COLUMNS = [
    "company_name",
    "company_id",
    "municipality_name",
    "owner_label",
    "country_name",
    "group_name",
    "group_top",
]

FIRST_PAGE_ROWS = 60
NEXT_PAGE_ROWS = 100


@dataclass(frozen=True)
class Selection:
    """Filters that apply to every metric. ``None`` means all years or all causes."""

    income_year: int | None = None
    cause: str | None = None
    employers_only: bool = False

    def __post_init__(self) -> None:
        if self.cause not in (None, *EVENT_CAUSES):
            raise ValueError(f"cause must be one of {', '.join(EVENT_CAUSES)}")


@dataclass(frozen=True)
class Search(Selection):
    """A selection that also filters by head-office region, as (level, code), and by free text."""

    region: tuple[str, str] | None = None
    text: str = ""

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.region and self.region[0] not in LEVEL_COLUMNS:
            raise ValueError(f"region level must be one of {', '.join(LEVEL_COLUMNS)}")

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> Search:
        """Create a search from parsed JSON, converting the region list to a tuple."""
        region = fields.get("region")
        return cls(**{**fields, "region": region and tuple(region)})

    def condition(self) -> Column:
        """Build the predicate for events enriched with jobs and locations. Text matches literally."""
        predicate = lit(True)
        if self.income_year is not None:
            predicate &= col("income_year") == self.income_year
        if self.cause:
            predicate &= col("cause") == self.cause
        if self.employers_only:
            predicate &= col("is_employer")
        if self.region:
            level, code = self.region
            predicate &= (col("county") != "") & (col(LEVEL_COLUMNS[level]) == code)
        if self.text.strip():
            search_term = lower(lit(self.text.strip()))
            predicate &= build_search_text().contains(search_term)
        return predicate


MATCH_ALL_SEARCH = Search()


def build_search_text() -> Column:
    """Concatenate an event's searchable columns into one lowercase string."""
    return lower(concat_ws(" ", *SEARCHED_COLUMNS))


def list_all_selections(settings: Settings = DEFAULT_SETTINGS) -> list[Selection]:
    """Return every combination of the year, cause and employer filters."""
    combinations = product(
        (None, *settings.income_years), (None, *EVENT_CAUSES), (False, True)
    )
    return [Selection(*filters) for filters in combinations]


def explode_selections(
    df: DataFrame,
    selections: Sequence[Selection],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Replicate each row once per distinct selection, adding its filter columns and ``years``."""
    unique_filters = dict.fromkeys(
        (s.income_year, s.cause, s.employers_only) for s in selections
    )
    records = [
        {
            "year_filter": str(year or ALL),
            "cause_filter": cause or ALL,
            "employers_only": employers_only,
            "years": [year] if year else settings.income_years,
        }
        for year, cause, employers_only in unique_filters
    ]
    return df.select(
        "*", inline(F.from_json(lit(json.dumps(records)), SELECTIONS_SCHEMA))
    )


def selected(
    events: DataFrame,
    selections: Sequence[Selection],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per event and matching selection, evaluating all selections in a single pass."""
    return explode_selections(events, selections, settings).filter(
        array_contains("years", col("income_year"))
        & col("cause_filter").isin(ALL, col("cause"))
        & (col("is_employer") | ~col("employers_only"))
    )


def search_events(
    event_details: DataFrame, searches: Sequence[Search], first_no: int = 1
) -> DataFrame:
    """Return one row per search and matching event, tagged with ``search_no``, in a single pass."""
    hits = [
        when(search.condition(), search_no)
        for search_no, search in enumerate(searches, first_no)
    ]
    exploded = event_details.select(explode(array(*hits)).alias("search_no"), "*")
    return exploded.filter(isnotnull("search_no"))


def build_sort_order(column: str, descending: bool = False) -> list[Column]:
    """Build the event table's sort order for a column: nulls last, ties broken by year and company."""
    primary_sort = desc_nulls_last(column) if descending else asc_nulls_last(column)
    return [primary_sort, asc("income_year"), asc("company_id")]


def get_first_pages(
    events: DataFrame, column: str, descending: bool = False, pages: int = 1
) -> DataFrame:
    """Return the first pages of events sorted by ``column``, nulls last, with the total row count."""
    order = build_sort_order(column, descending)
    return get_top_rows(
        events, order, FIRST_PAGE_ROWS + (pages - 1) * NEXT_PAGE_ROWS
    ).select(
        lit(column).alias("sort_order"),
        "row_no",
        get_page_number(col("row_no")),
        events.agg(count("*")).scalar().alias("total_rows"),
        *events.columns,
    )


def get_table_columns(settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """Return the columns of the event table, all of which are sortable."""
    job_columns = [f"jobs_{year}" for year in settings.report_years]
    leading_columns = [
        "income_year",
        "cause_label",
        "company_name",
        "municipality_name",
        "tax_zone",
    ]
    owner_columns = ["owner_label", "owner_country", "stake_pct", "group_name"]
    return [*leading_columns, *job_columns, "change_pct", "aid", *owner_columns]


def paginate_search_results(
    events: DataFrame,
    searches: Sequence[Search],
    sort_orders: Sequence[tuple[str, bool]],
    columns: Sequence[str],
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Paginate the results of each search in each sort order, given as (column, descending).

    Searches are numbered from 0, and nulls sort last in both directions. A single ranking handles
    all sort orders: there is one sort key per data type and direction, and each row populates only
    the key for its own sort order.
    """
    results = search_events(events, searches, first_no=0).select(
        "search_no", "company_id", *columns
    )
    sort_structs = [
        struct(lit(column).alias("sort_column"), lit(descending).alias("descending"))
        for column, descending in sort_orders
    ]
    values_by_key = defaultdict(list)
    order_by_key = {}
    for column, descending in sort_orders:
        key = f"_{results.schema[column].dataType.typeName()}_{descending}"
        matches_order = (col("sort_column") == column) & (
            col("descending") == descending
        )
        values_by_key[key].append(when(matches_order, col(column)))
        order_by_key[key] = desc_nulls_last(key) if descending else asc_nulls_last(key)
    sort_keys = {
        key: coalesce(*candidates) for key, candidates in values_by_key.items()
    }
    exploded = results.select("*", inline(array(sort_structs))).withColumns(
        {**sort_keys, "_one": lit(1)}
    )

    group_keys = ["search_no", "sort_column", "descending"]
    order = [*order_by_key.values(), asc("income_year"), asc("company_id")]
    return rank_and_total(
        exploded, group_keys, order, "_one", max_rows_per_window
    ).select(
        *group_keys,
        col("rank").cast("int").alias("row_no"),
        get_page_number(col("rank")),
        col("group_total").alias("total_rows"),
        "company_id",
        *columns,
    )


def get_page_number(row_no: Column) -> Column:
    """Return the 1-based ``page_no`` for a 1-based row number."""
    page_index = ceil((row_no - FIRST_PAGE_ROWS) / NEXT_PAGE_ROWS)
    return (page_index + 1).cast("int").alias("page_no")
