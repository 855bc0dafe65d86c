"""Legal forms, establishments, tax zones and aid, checked against hand-computed results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from stakeline.operators import aid, direct, entities, establishments, geography
from stakeline.sources import schemas
from tests.made_up import archived_establishment_row, award_row, make_df
from tests.support import collect_rows

FORMS_SCHEMA = "company_id string, legal_form string"


@pytest.fixture
def schemes(spark):
    return make_df(
        spark, "scheme_id string, scheme_name string", [("7000000552", "Relief")]
    )


def test_fallback_fills_missing_ids_but_not_null_forms(spark):
    primary_df = make_df(spark, FORMS_SCHEMA, [("A", "AS"), ("B", None)])
    fallback_df = make_df(
        spark, FORMS_SCHEMA, [("A", "ASA"), ("B", "NUF"), ("C", "UTLA")]
    )
    assert collect_rows(entities.merge_legal_forms(primary_df, fallback_df)) == [
        ("A", "AS", False),
        ("B", None, False),
        ("C", "UTLA", True),
    ]


def test_company_employment_sums_all_known_headcounts(spark):
    establishment_values = [
        ("A", 7, "true"),
        ("A", None, "true"),
        ("A", 5, "True"),
        ("B", "5-9", None),
        (None, 6, "false"),
    ]
    rows = [
        archived_establishment_row(
            str(n), "2024-07-01", parent, employees, has_employees=flag
        )
        for n, (parent, employees, flag) in enumerate(establishment_values)
    ]
    dump_df = establishments.parse_csv_dump(
        make_df(spark, schemas.ESTABLISHMENT_SNAPSHOTS, rows)
    )
    assert collect_rows(establishments.company_employment(dump_df)) == [
        (None, 0, 6, False),
        ("A", 2, 12, True),
        ("B", 0, None, None),
    ]


def test_reparenting_requires_two_distinct_non_null_parents(spark):
    parent_pairs = [
        ("A", "NUF"),
        ("UTLA", "NUF"),
        ("A", "A"),
        ("A", None),
        (None, "NUF"),
    ]
    before_df, after_df = (
        make_df(
            spark,
            schemas.ESTABLISHMENT_SNAPSHOTS,
            [
                archived_establishment_row(
                    str(n), "2024-07-01", pair[snapshot_index], 9
                )
                for n, pair in enumerate(parent_pairs)
            ],
        )
        for snapshot_index in (0, 1)
    )
    forms_df = make_df(spark, FORMS_SCHEMA, [("NUF", "NUF"), ("UTLA", "UTLA")])
    reparented_df = establishments.find_reparented_workplaces(
        establishments.parse_csv_dump(before_df), after_df, forms_df
    )
    assert collect_rows(reparented_df, "establishment_id", "to_foreign_form") == [
        ("0", True),
        ("1", False),
    ]
    assert collect_rows(establishments.summarize_reparented(reparented_df)) == [
        (2, 2, 1, 1, 9)
    ]
    assert collect_rows(
        establishments.summarize_reparented(reparented_df.limit(0))
    ) == [(0, 0, 0, 0, None)]


def test_zone_rule_applies_only_within_its_county(country):
    assert collect_rows(country.tax_zones, "municipality", "tax_zone") == [
        ("0201", "I"),
        ("0202", "I"),
        ("0601", "V"),
        ("0602", "partial"),
    ]
    unmatched_df = geography.unmatched_zone_rules(country.zone_rules, country.tax_zones)
    assert collect_rows(unmatched_df) == [("V", "06", "BORTE")]
    counts_df = geography.count_municipalities_by_zone(
        country.tax_zones, country.municipalities
    )
    assert collect_rows(counts_df) == [("I", 2), ("V", 1)]


def test_parse_awards_accepts_blanks_and_ignores_other_schemes(spark, schemes):
    rows = [
        award_row(1, "A", " -1234,5 ", received_date=" "),
        award_row(2, "A", "kr 5", scheme_id="other", award_date="31.02.2026"),
    ]
    parsed_df = aid.parse_awards(make_df(spark, schemas.AID_AWARDS, rows), schemes)
    assert collect_rows(parsed_df, "awarded_on", "received_on", "amount_value") == [
        (date(2026, 2, 1), None, -1234.5)
    ]


@pytest.mark.parametrize(
    "defect", [{"award_date": "31.02.2026"}, {"amount": "0 - 500"}]
)
def test_parse_awards_error_includes_unparseable_value(spark, schemes, defect):
    raw_df = make_df(spark, schemas.AID_AWARDS, [{**award_row(7, "A", "1"), **defect}])
    ((field, value),) = defect.items()
    with pytest.raises(
        PySparkException, match=f"award 7: cannot read {field} '{value}'"
    ):
        aid.parse_awards(raw_df, schemes).collect()
    assert collect_rows(aid.find_unparseable_fields(raw_df, schemes)) == [
        (7, "7000000552", field, value, True)
    ]


def test_aid_totals_include_duplicates_and_subtract_repayments(spark):
    amounts = [("A", "10,5"), ("A", "10,5"), ("A", "-1"), ("B", "n/a"), (None, "2")]
    rows = [award_row(1, *pair) for pair in amounts] + [
        award_row(2, "A", "99", scheme_id="other")
    ]
    assert collect_rows(
        aid.aid_by_recipient(make_df(spark, schemas.AID_AWARDS, rows))
    ) == [
        (None, 1, 2.0),
        ("A", 3, 20.0),
        ("B", 1, None),
    ]


def test_reconciliation_matches_invalid_estimates_but_excludes_them_from_metrics(spark):
    shares_df = make_df(
        spark,
        "company_id string, income_year int, foreign_share double, country_share double",
        [("A", 2024, 1.0, 0.0), ("B", 2024, 0.25, 0.25)],
    )
    estimates = [
        ("A", 0.0),
        ("B", 0.25),
        ("B", None),
        ("A", float("-inf")),
        ("unknown", 1.0),
    ]
    panel_df = make_df(
        spark,
        schemas.COMPARISON_PANEL,
        [(company_id, 2024, share) for company_id, share in estimates],
    )
    assert collect_rows(direct.reconcile_with_panel(shares_df, panel_df)) == [
        (2024, 4, 1.0, -1.0, 2, 1, 1),
        (2025, 0, None, None, 0, 0, 0),
    ]
