"""Tests for events, employment and regional metrics against hand-calculated results."""

import random

import pytest

from stakeline import Search, Selection
from stakeline.operators import (
    events,
    population,
    region_classes,
    regions,
    selection,
    summaries,
)
from stakeline.operators.labels import get_country_names
from tests.made_up import make_df
from tests.small_country import make_company_id
from tests.support import index_by_key, collect_rows

METRICS_SCHEMA = """year_filter string, cause_filter string, employers_only boolean, region_level string,
    metric string, region_code string, relative_value double, events bigint"""


def metrics(spark, values, level="county", event_counts=None):
    counts = event_counts or [3] * len(values)
    rows = [
        ("all", "all", False, level, "jobs", f"{n:02}", value, count)
        for n, (value, count) in enumerate(zip(values, counts, strict=True))
    ]
    return make_df(spark, METRICS_SCHEMA, rows)


def collect_map_classes(classified_df):
    return [
        map_class
        for _, map_class in collect_rows(classified_df, "region_code", "map_class")
    ]


@pytest.fixture(scope="module")
def details(country):
    country.keep("event_details")
    return country.event_details


def test_event_details_prefer_current_register_over_snapshot(details):
    event = index_by_key(details, "company_id")[make_company_id(0)]
    assert event.company_name == 'Øst-Fisk "A;S"'
    assert (event.municipality, event.municipality_name) == ("0601", "Nord-Dal")
    assert (event.tax_zone, event.zone_rate, event.other_zones) == (
        "V",
        "0 %",
        ["I/Ia"],
    )
    assert (event.country_name, event.stake_pct, event.aid) == ("Sverige", 100.0, 200)
    assert (event.jobs_2024, event.jobs_2025, event.jobs_2026) == (20.0, 5.0, 30.0)
    assert event.change_pct == 50.0


def test_unmatched_companies_and_locations_default_to_empty_strings(details):
    details_by_company = index_by_key(details, "company_id")
    unregistered = details_by_company[make_company_id(7)]
    remote = details_by_company[make_company_id(9)]
    assert (unregistered.company_name, unregistered.tax_zone, unregistered.aid) == (
        "",
        "",
        None,
    )
    assert (unregistered.is_employer, unregistered.change_pct) == (False, None)
    assert (remote.county, remote.tax_zone, remote.country_name) == ("", "I/Ia", "GB")


def test_establishment_missing_from_snapshot_contributes_no_jobs(country):
    assert collect_rows(
        country.employment_history, "report_year", "municipality", "employees"
    ) == [
        (2024, None, 7.5),
        (2024, "0601", 12.5),
        (2025, "0601", 5.0),
        (2026, "0201", 10.0),
        (2026, "0601", 20.0),
    ]


def test_document_arrays_are_sorted_and_never_null(country):
    documents = index_by_key(country.company_documents, "company_id")
    assert documents[make_company_id(0)].locations == [("0201", 10), ("0601", 20)]
    assert documents[make_company_id(0)].job_history[:2] == [
        (2024, "0601", 12.5),
        (2024, None, 7.5),
    ]
    assert (
        documents[make_company_id(2)].locations,
        documents[make_company_id(2)].job_history,
    ) == ([], [])


def test_multi_zone_employers_report_jobs_outside_head_office_zone(country):
    employers_df = events.find_multi_zone_employers(
        country.events, country.employment_history, country.municipality_dimension
    )
    assert collect_rows(employers_df) == [(make_company_id(0), "V", 2, 30.0, 10.0, 200)]


def test_county_counts_deduplicate_owners_across_municipalities(spark):
    schema = """income_year int, company_id string, holder_key string, municipality string,
        county string, has_employees boolean"""
    rows = [
        (2024, "A", "owner", "0601", "06", True),
        (2024, "B", "owner", "0602", "06", False),
        (2024, "B", "other", "0602", "06", False),
        (2024, "C", None, "0603", "06", False),
    ]
    universe_df = make_df(spark, schema, rows)
    zones_df = make_df(spark, "municipality string, tax_zone string", [("0601", "V")])
    counts_df = population.population_counts(
        universe_df.drop("holder_key").distinct(), universe_df, zones_df
    )
    assert [row[1:] for row in collect_rows(counts_df)] == [
        ("county", "06", None, None, 3, 1, 2, 1),
        ("county_zone", "06", "I", None, 2, 0, 2, 0),
        ("county_zone", "06", "V", None, 1, 1, 1, 1),
        ("municipality", "06", "I", "0602", 1, 0, 2, 0),
        ("municipality", "06", "I", "0603", 1, 0, 0, 0),
        ("municipality", "06", "V", "0601", 1, 1, 1, 1),
    ]


def test_distinct_owner_estimates_are_within_tolerance_per_year_and_overall(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([2024, 2025]), county, f"owner {rng.randrange(num_owners)}")
        for county, num_owners in (("02", 40_000), ("06", 900), ("09", 4))
        for _ in range(num_owners * 2)
    ] + [(2024, "13", None), (2025, "09", None)]
    universe_df = make_df(
        spark, "income_year int, county string, holder_key string", rows
    )
    estimates = population.approx_owner_population(universe_df).collect()
    assert len(estimates) == 14
    for year_filter, county, holder_rows, estimate in estimates:
        keys = [
            k
            for y, c, k in rows
            if year_filter in ("all", str(y)) and county in ("all", c)
        ]
        assert holder_rows == len(keys)
        assert estimate == pytest.approx(len(set(keys) - {None}), rel=0.03)


def test_companies_are_counted_by_head_office_and_jobs_by_establishment(country):
    numerators = index_by_key(
        country.region_numerators(), "region_level", "region_code"
    )
    assert {region: tuple(row)[5:] for region, row in numerators.items()} == {
        ("county", "02"): (7, 5, 0, 0.0, 10.0),
        ("county", "06"): (2, 2, 200, 12.5, 20.0),
        ("municipality", "0201"): (7, 5, 0, 0.0, 10.0),
        ("municipality", "0601"): (1, 1, 200, 12.5, 20.0),
        ("zone", "I/Ia"): (8, 5, 0, 0.0, 10.0),
        ("zone", "V"): (1, 1, 200, 12.5, 20.0),
    }


def test_relative_metrics_use_the_selected_years(country):
    metrics_df = country.region_metrics(
        [Selection(), Selection(2024, "sale", employers_only=True)]
    )
    county_metrics = index_by_key(
        metrics_df.filter("region_code = '06'"), "year_filter", "metric"
    )
    assert county_metrics["all", "companies"].relative_value == 2 / 4
    assert county_metrics["all", "jobs"].relative_value == 1.0
    assert county_metrics["all", "growth"].absolute_value == pytest.approx(60)
    assert county_metrics["all", "growth"].relative_value == pytest.approx(
        60 - (40 / 17.5 - 1) * 100
    )
    assert county_metrics["2024", "companies"].relative_value == 1.0
    assert county_metrics["2024", "growth"].relative_value == 0.0


def test_aid_counts_once_for_a_company_with_two_events(spark):
    schema = "year string, company_id string, owner_label string, owner_country string, aid bigint"
    rows = [("2024", "A", "Alfa", "SE", 5), ("2026", "A", "Beta", "SE", 5)]
    rows += [("2026", "B", "Beta", "SE", 5), ("2026", "C", "Beta", "SE", 5)]

    def explode_periods(events_df):
        return events_df.selectExpr("*", "explode(array(year, 'all')) AS period")

    _, aid_df = regions.build_head_office_facts(
        make_df(spark, schema, rows), ["period"], explode_periods, ["year"]
    )
    assert collect_rows(aid_df.groupBy("period").sum()) == [
        ("2024", 5),
        ("2026", 15),
        ("all", 15),
    ]


def test_national_kpis_include_unlocated_events_and_empty_selections(country):
    kpis = index_by_key(
        country.national_kpis([Selection(), Selection(2025, "move")]), "year_filter"
    )
    assert tuple(kpis["all"])[3:10] == (11, 2, 6, 2, 20.0, 30.0, 200)
    assert kpis["all"].aid_share == 0.2
    assert (kpis["2025"].events, kpis["2025"].company_share) == (0, 0.0)
    assert (kpis["2025"].growth_pct, kpis["2025"].growth_gap) == (None, None)


def test_year_cause_matrix_at_zone_level(country):
    matrix_df = country.year_cause_matrix("zone", employers_only=True).filter(
        "metric = 'jobs'"
    )
    cells = index_by_key(matrix_df, "area", "income_year", "cause")
    assert len(cells) == 3 * 2 * 3
    assert tuple(cells["V", 2024, "sale"])[-2:] == (30.0, 1.5)
    assert tuple(cells["I/Ia", 2025, "move"])[-2:] == (0.0, 0.0)


def test_country_shares_are_computed_before_top_n_filter(country, details):
    top_df = summaries.country_breakdown(
        details, get_country_names(country.code_labels), top=1
    )
    companies_row = index_by_key(top_df, "metric")["companies"]
    assert (companies_row.country_name, companies_row.company_share) == (
        "Sverige",
        5 / 11,
    )
    assert (companies_row.sale_value, companies_row.already_foreign_value) == (2.0, 3.0)


def test_quintile_classes(spark):
    values = [None, -1.0, 0.0, 1.0, 2.0, 4.0, 10.0]
    assert collect_map_classes(
        region_classes.assign_quintile_classes(metrics(spark, values))
    ) == [0, 0, 0, 1, 2, 4, 5]


def test_value_on_quintile_boundary_gets_lower_class(spark):
    values = [0.1, 0.2, 0.3, 0.3, 0.5, 0.7]
    assert collect_map_classes(
        region_classes.assign_quintile_classes(metrics(spark, values))
    ) == [1, 1, 2, 2, 4, 5]


def test_diverging_classes(spark):
    varied_df = region_classes.assign_diverging_classes(
        metrics(spark, [-10.0, 0.0, 1.0, 10.0, None])
    )
    assert collect_map_classes(varied_df) == [0, 3, 4, 6, None]
    constant_df = region_classes.assign_diverging_classes(metrics(spark, [0.0, None]))
    assert collect_rows(constant_df, "extent") == [(1.0,), (1.0,)]


def test_top_and_bottom_municipalities_do_not_overlap(spark):
    values = [*map(float, range(10)), 99.0, None]
    ranked_df = region_classes.rank_regions(
        metrics(spark, values, "municipality", [3] * 10 + [2, 3])
    )
    assert collect_rows(ranked_df, "region_rank", "list_name", "region_code") == [
        (rank, "top" if rank <= 8 else "bottom", f"{10 - rank:02}")
        for rank in range(1, 11)
    ]


def test_searches_combine_filters_and_literal_text(details):
    expected = {
        Search(text=' øst-FISK "a'): [0, 2],
        Search(text="ost-fisk"): [],
        Search(text="k.%"): [],
        Search(text="f. 19", employers_only=True): [1],
        Search(text="sverige", cause="already_foreign_owner"): [4, 5, 7],
        Search(region=("zone", "I/Ia"), cause="sale"): [2, 10, 40],
        Search(region=("municipality", "0201"), income_year=2025): [40],
    }
    actual = collect_rows(
        selection.search_events(details, list(expected)), "search_no", "company_id"
    )
    assert actual == [
        (search_no, make_company_id(number))
        for search_no, company_numbers in enumerate(expected.values(), start=1)
        for number in company_numbers
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_pagination_sorts_nulls_last_in_both_directions(spark, descending):
    rows = [(2024, f"{n:03}", float(n) if n < 150 else None) for n in range(300)]
    df = make_df(spark, "income_year int, company_id string, change_pct double", rows)
    paged_rows = index_by_key(
        selection.get_first_pages(df, "change_pct", descending, pages=2), "row_no"
    )
    assert (len(paged_rows), paged_rows[1].total_rows) == (160, 300)
    assert paged_rows[1].change_pct == (149.0 if descending else 0.0)
    assert (paged_rows[151].change_pct, paged_rows[151].company_id) == (None, "150")
    assert [paged_rows[row_no].page_no for row_no in (1, 60, 61, 160)] == [1, 1, 2, 2]


def test_rejects_unknown_cause_and_region_level():
    with pytest.raises(ValueError, match="cause"):
        Selection(cause="gift")
    with pytest.raises(ValueError, match="level"):
        Search(region=("parish", "1"))
