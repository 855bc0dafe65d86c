"""Test dashboard tables for all selections and regions against hand-computed and single-selection results."""

import random
from functools import cmp_to_key

import pytest

from stakeline import Search, Study
from stakeline.operators import region_classes, selection
from stakeline.operators.regions import CELL_KEY, REGION_KEY
from stakeline.operators.selection import list_all_selections
from stakeline.queries import dashboard, sql
from tests.made_up import make_df
from tests.small_country import make_company_id
from tests.support import assert_same_rows, index_by_key, collect_rows
from tests.test_report import metrics

UNFILTERED_PREDICATE = (
    "year_filter = 'all' AND cause_filter = 'all' AND NOT employers_only"
)


def test_owner_countries_per_region_and_selection(country):
    breakdown_df = country.country_breakdown_by_region(list_all_selections()).cache()
    county_df = breakdown_df.filter(
        f"{UNFILTERED_PREDICATE} AND region_code = '06' AND metric IN ('companies', 'jobs')"
    )
    assert collect_rows(county_df.drop(*CELL_KEY)) == [
        ("companies", 1, "CH", "CH", 1.0, 0.5, 0.5, 0.0, 0.0, 0.0, 1.0, 0.0),
        ("companies", 2, "SE", "Sverige", 1.0, 0.5, 0.5, 1.0, 1.0, 1.0, 0.0, 0.0),
        ("jobs", 1, "SE", "Sverige", 30.0, 0.5, 0.5, 1.0, 1.0, 30.0, 0.0, 0.0),
        ("jobs", 2, "CH", "CH", 0.0, 0.5, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert breakdown_df.filter(
        "year_filter = '2025' AND cause_filter = 'move'"
    ).isEmpty()
    # Municipality 0602 has an event but no jobs or aid, so it is excluded from the report regions.
    assert collect_rows(breakdown_df.select(REGION_KEY).distinct()) == sorted(
        [("national", "all"), *collect_rows(country.report_regions, *REGION_KEY)]
    )

    national_df = breakdown_df.filter(
        f"{UNFILTERED_PREDICATE} AND region_level = 'national'"
    ).drop(*CELL_KEY)
    assert_same_rows(national_df.collect(), country.country_breakdown().collect())
    sales_predicate = (
        "year_filter = '2024' AND cause_filter = 'sale' AND NOT employers_only"
    )
    assert_same_rows(
        breakdown_df.filter(f"{sales_predicate} AND region_code = 'I/Ia'")
        .drop(*CELL_KEY)
        .collect(),
        country.country_breakdown(
            Search(2024, "sale", region=("zone", "I/Ia"))
        ).collect(),
    )


def test_year_cause_matrix_covers_all_regions_with_and_without_employer_filter(country):
    matrix_df = country.year_cause_matrix_by_region()
    cells = index_by_key(
        matrix_df, "region_code", "employers_only", "income_year", "cause", "metric"
    )
    assert len(cells) == 7 * 2 * 2 * 3 * 5
    expected = {
        ("0601", False, 2024, "sale", "jobs"): (30.0, 1.5),
        ("V", True, 2024, "sale", "growth"): (50.0, pytest.approx(-10.0)),
        ("06", False, 2024, "move", "companies"): (1.0, 0.5),
        ("06", True, 2024, "move", "companies"): (1.0, 1.0),
        ("0201", True, 2024, "sale", "companies"): (0.0, 0.0),
        ("all", False, 2024, "sale", "aid"): (200.0, 0.2),
        ("all", False, 2025, "move", "growth"): (None, None),
    }
    assert {key: tuple(cells[key])[-2:] for key in expected} == expected


def test_map_table_retains_unranked_and_unlisted_regions(spark):
    values = [*map(float, range(1, 19)), 99.0, None]
    map_df = region_classes.build_map_table(
        metrics(spark, values, "municipality", [3] * 18 + [2, 3])
    )
    rows_by_region = {
        code: tuple(row)[-4:]
        for code, row in index_by_key(map_df, "region_code").items()
    }
    assert [rows_by_region[code] for code in ("19", "18", "17", "09", "00")] == [
        (0, None, None, None),
        (5, None, None, None),
        (5, None, 1, "top"),
        (3, None, 9, None),
        (1, None, 18, "bottom"),
    ]


def test_event_table_searches_and_sorts_by_display_names(country):
    searches = [
        Search(),
        Search(text="nord", region=("county", "06")),
        Search(text="no such firm"),
    ]
    results = country.browse_events(searches).collect()
    assert len(results) == (11 + 1) * 14 * 2
    assert {(row.search_no, row.total_rows, row.page_no) for row in results} == {
        (0, 11, 1),
        (1, 1, 1),
    }

    def get_company_order(column, descending):
        rows = sorted(row for row in results if row[:3] == (0, column, descending))
        return [int(row.company_id) - int(make_company_id(0)) for row in rows]

    assert get_company_order("municipality_name", False) == [
        1,
        7,
        9,
        0,
        2,
        4,
        5,
        10,
        11,
        12,
        40,
    ]
    assert get_company_order("municipality_name", True) == [
        2,
        4,
        5,
        10,
        11,
        12,
        40,
        0,
        1,
        7,
        9,
    ]
    assert get_company_order("cause_label", False) == [
        4,
        5,
        7,
        1,
        11,
        12,
        0,
        2,
        9,
        10,
        40,
    ]
    assert (
        get_company_order("aid", False)
        == get_company_order("aid", True)
        == [0, 1, 2, 4, 5, 7, 9, 10, 11, 12, 40]
    )


@pytest.mark.parametrize("rows_per_window", [1000, 50], ids=["one window", "slices"])
def test_all_sort_orders_match_python_sort(spark, rows_per_window):
    rng = random.Random(1)
    columns = ["income_year", "name", "aid", "pct"]
    column_values = [
        [2024, 2025],
        [None, "", "a", "Z", "Ø"],
        [None, -1, 2**60, 2**60 + 1],
        [None, 0.5, -2.0],
    ]
    rows = [(f"{n:03}", *map(rng.choice, column_values)) for n in range(170)]
    events_df = make_df(
        spark,
        "company_id string, income_year int, name string, aid long, pct double",
        rows,
    )
    sort_orders = [
        (column, descending) for column in columns for descending in (False, True)
    ]
    results = sorted(
        selection.paginate_search_results(
            events_df, [Search()], sort_orders, columns, rows_per_window
        ).collect()
    )

    for column, descending in sort_orders:
        column_index, sign = 1 + columns.index(column), -1 if descending else 1

        def compare_nulls_last(left, right):
            a, b = left[column_index], right[column_index]
            return (
                (a is None) - (b is None)
                if None in (a, b)
                else sign * ((a > b) - (a < b))
            )

        actual = [
            row
            for row in results
            if (row.sort_column, row.descending) == (column, descending)
        ]
        sorted_by_key = sorted(rows, key=lambda row: (row[1], row[0]))
        assert [row[6:] for row in actual] == sorted(
            sorted_by_key, key=cmp_to_key(compare_nulls_last)
        )
        assert [row.row_no for row in actual] == list(range(1, 171))
        assert [row.page_no for row in actual] == [1] * 60 + [2] * 100 + [3] * 10


def test_first_pages_can_be_sorted_by_region_columns(spark, country, monkeypatch):
    monkeypatch.setattr(Study, "open", lambda *_: country)
    sort_orders = [("municipality_name", True), ("tax_zone", True)]
    first_rows_df = dashboard.page_events(spark, "", sort_orders).filter("row_no = 1")
    assert collect_rows(first_rows_df, "sort_order", "company_id") == [
        ("municipality_name", make_company_id(2)),
        ("tax_zone", make_company_id(0)),
    ]
