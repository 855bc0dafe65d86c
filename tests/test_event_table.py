"""Test the search index against a full scan and cursor pagination against a full ranking on synthetic events."""

import random

import pytest
from pyspark.sql.functions import col

from stakeline import Cursor, Search, read_page
from stakeline.operators import paging, search_index, selection
from stakeline.operators.search_index import SearchIndex, write_search_index
from stakeline.sources.scratch import materialize
from tests.made_up import make_df
from tests.support import collect_rows, count_scanned_rows, count_shuffled_rows

NUM_EVENTS = 40_000
EVENTS_SCHEMA = "income_year int, cause string, change_pct double, " + ", ".join(
    f"{name} string" for name in selection.SEARCHED_COLUMNS
)
RARE_NAMES = [
    "Øst-Fisk",
    "100% _a_",
    "two\nlines",
    "ΟΔΟΣ İz",
    "\U0001f41f AS",
    "xyz yzx",
    "",
    None,
]


def make_events_df(spark, num_rows):
    rng = random.Random(num_rows)
    rows = [
        {
            "income_year": 2024 + i % 2,
            "company_id": f"{i // 2:09}",
            "cause": rng.choice(["sale", "move"]),
            "change_pct": rng.choice([None, None, None, -0.1, 0.0, 2.5, float("nan")]),
            "company_name": "".join(rng.choices("abcdefgh", k=3)) + " Holding",
        }
        for i in range(num_rows)
    ]
    for row, name in zip(rng.sample(rows, 2 * len(RARE_NAMES)), RARE_NAMES * 2):
        row["company_name"] = name
    rows[num_rows // 2]["group_top"] = "Q"
    return make_df(spark, EVENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def events(spark):
    return materialize(make_events_df(spark, NUM_EVENTS), "events")


@pytest.fixture(scope="module")
def index(spark, events, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    write_search_index(events, path)
    return SearchIndex(spark, path)


def keys(df):
    return collect_rows(df, "income_year", "company_id")


@pytest.mark.parametrize(
    "text",
    [
        "ø",
        "q",
        "_A",
        "% _",
        " ØST-fisk ",
        "o\nl",
        "ΟΣ İ",
        "\U0001f41f a",
        "holding 000012345",
    ],
)
def test_selective_search_scans_small_fraction_of_rows(events, index, text):
    search = Search(text=text)
    matches_df = index.find(search)
    assert matches_df.columns == events.columns
    assert keys(matches_df) == keys(events.filter(search.condition())) != []
    assert count_scanned_rows(matches_df) < NUM_EVENTS / 20


@pytest.mark.parametrize("text", ["xyzx", "no such firm", "ü"])
def test_search_excludes_ngram_false_positives(index, text):
    assert keys(index.find(Search(text=text))) == []


def test_ngram_filter_prunes_postings_scan(index):
    for predicate in (col("gram").isin("øst", "abc"), col("gram").startswith("ø")):
        assert count_scanned_rows(index.postings.filter(predicate)) < NUM_EVENTS / 5


def test_common_terms_and_filters_match_full_scan(events, index, monkeypatch):
    searches = [
        Search(),
        Search(text="g"),
        Search(2025, "move", text="hold"),
        Search(text="abc h"),
    ]
    for search in searches:
        assert keys(index.find(search)) == keys(events.filter(search.condition())) != []
    monkeypatch.setattr(search_index, "MAX_FETCHED_PAGES", 5)
    assert keys(index.find(search)) == keys(events.filter(search.condition()))


@pytest.mark.parametrize(
    "order",
    [("change_pct", False), ("change_pct", True), ("company_name", True)],
    ids=str,
)
def test_cursor_pagination_matches_full_ranking(spark, order):
    events_df = make_events_df(spark, 360)
    pages = []
    cursor = Cursor(*order)
    while cursor:
        page_df, cursor = read_page(events_df, Cursor.from_token(cursor.token()))
        pages.append(
            collect_rows(page_df, "row_no", "page_no", "income_year", "company_id")
        )
    ranked_df = selection.paginate_search_results(
        events_df, [Search()], [order], ["income_year", order[0]]
    )
    assert [len(page) for page in pages] == [60, 100, 100, 100]
    assert sum(pages, []) == collect_rows(
        ranked_df, "row_no", "page_no", "income_year", "company_id"
    )


def test_deep_page_avoids_shuffle_and_empty_input_returns_one_empty_page(
    events, monkeypatch
):
    monkeypatch.setattr(paging, "materialize", lambda df, _: df)
    deep_page = read_page(
        events, Cursor("company_name", served=30_060, last=("gaa", 2024, ""))
    )
    assert count_shuffled_rows(deep_page.rows) == 0 and deep_page.rows.count() == 100
    empty_page = read_page(events.limit(0), Cursor("company_name"))
    assert empty_page.rows.isEmpty() and empty_page.following is None
    with pytest.raises(ValueError, match="not a cursor"):
        Cursor.from_token("page 2")
