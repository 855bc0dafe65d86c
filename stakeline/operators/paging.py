"""Keyset (cursor-based) pagination for the event table.

A cursor holds the sort key of the last row returned. The next page is a top-N query over the rows
after that key, so each task keeps only one page of rows. Later pages cost no more than the first,
and preceding rows never need to be ranked or counted.
"""

from __future__ import annotations

import base64
import json
from dataclasses import astuple, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stakeline.operators.ranking import get_top_rows
from stakeline.operators.selection import (
    FIRST_PAGE_ROWS,
    NEXT_PAGE_ROWS,
    get_page_number,
    build_sort_order,
)
from stakeline.sources.scratch import materialize


@dataclass(frozen=True)
class Cursor:
    """A sort order and position in the event table. The position defaults to the start.

    ``served`` counts the rows returned so far. ``last`` holds the sort value, income year and
    company id of the last one.
    """

    column: str
    descending: bool = False
    served: int = 0
    last: tuple | None = None

    def token(self) -> str:
        """Encode the cursor as a token that is safe to use in a URL or on a command line."""
        return base64.urlsafe_b64encode(json.dumps(astuple(self)).encode()).decode()

    @classmethod
    def from_token(cls, token: str) -> Cursor:
        """Decode a cursor from a :meth:`token`. Raises ``ValueError`` if the token is invalid."""
        try:
            column, descending, served, last = json.loads(
                base64.urlsafe_b64decode(token)
            )
            return cls(str(column), bool(descending), int(served), last and tuple(last))
        except (ValueError, TypeError) as error:
            raise ValueError(f"not a cursor: {token!r}") from error

    def is_beyond(self) -> Column:
        """Return a predicate matching rows after the cursor. Nulls sort last in both directions."""
        if self.last is None:
            return lit(True)
        (value, year, company_id), column = self.last, col(self.column)
        is_after_tiebreaker = (col("income_year") > year) | (
            (col("income_year") == year) & (col("company_id") > company_id)
        )
        if value is None:
            return column.isNull() & is_after_tiebreaker
        is_after_value = column < value if self.descending else column > value
        return (
            is_after_value | column.isNull() | ((column == value) & is_after_tiebreaker)
        )


class Page(NamedTuple):
    """A page of ``rows``, with ``row_no`` and ``page_no`` first, and the next page's cursor, if any."""

    rows: DataFrame
    following: Cursor | None


def read_page(events: DataFrame, cursor: Cursor) -> Page:
    """Read the page of events at ``cursor`` in a single scan, without a shuffle."""
    page_end = cursor.served + (NEXT_PAGE_ROWS if cursor.served else FIRST_PAGE_ROWS)
    sort_order = build_sort_order(cursor.column, cursor.descending)
    row_no = col("row_no") + cursor.served
    # Fetch one extra row to detect whether there is a next page.
    top_rows = get_top_rows(
        events.filter(cursor.is_beyond()), sort_order, page_end - cursor.served + 1
    )
    numbered = top_rows.select(
        row_no.alias("row_no"), get_page_number(row_no), *events.columns
    )
    rows = materialize(numbered, "page")

    boundary_rows = rows.filter(col("row_no") >= page_end).collect()
    if len(boundary_rows) < 2:
        return Page(rows, None)
    last_row = min(boundary_rows, key=lambda row: row.row_no)
    last_key = last_row[cursor.column], last_row.income_year, last_row.company_id
    return Page(
        rows.filter(col("row_no") <= page_end),
        replace(cursor, served=page_end, last=last_key),
    )
