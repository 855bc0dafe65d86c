"""Test audit reports and top-N rankings on small DataFrames with hand-computed expected results."""

from stakeline.operators import (
    basic,
    causes,
    direct,
    entities,
    establishments,
    population,
    refined,
)
from tests.made_up import make_df
from tests.support import collect_rows

STAFF_SCHEMA = "has_employees boolean, employer_units bigint, employees bigint"
RESULTS_SCHEMA = f"""income_year int, company_id string, ultimate string, group_top string, depth int,
    owner_name string, owner_country string, linked_id string, {STAFF_SCHEMA}"""
CHANGES_SCHEMA = """income_year int, company_id string, curr_kind string, cause string, locus string,
    group_top string, owner_is_person boolean, owner_country string, has_employees boolean,
    employees bigint"""


def results(spark):
    """Build control results: A is sold and bought back, B and C are sold, D skips a year, E is never foreign."""
    staff_by_company = {
        "A": (True, 2, 10),
        "B": (True, 1, None),
        "C": (True, 1, 10),
        "D": (None,) * 3,
    }
    control_history = {
        "A": {2023: "domestic", 2024: "foreign", 2025: "domestic"},
        "B": {2023: "domestic", 2024: "foreign"},
        "C": {2024: "domestic", 2025: "foreign"},
        "D": {2023: "domestic", 2025: "foreign"},
        "E": {2024: "domestic", 2025: "chain_cut"},
    }
    rows = [
        (
            year,
            company_id,
            ultimate,
            *(("A", 1) if (company_id, year) == ("B", 2024) else (company_id, 0)),
        )
        + (("ALFA AB", "SE", None) if ultimate == "foreign" else (None,) * 3)
        + staff_by_company.get(company_id, (False, 0, 0))
        for company_id, ultimate_by_year in control_history.items()
        for year, ultimate in ultimate_by_year.items()
    ]
    return make_df(spark, RESULTS_SCHEMA, rows)


def changes(spark):
    rows = [
        (2024, "A", "foreign", "move", "sold_here", "A", True, "CH", True, 7),
        (2024, "B", "foreign", "move", "sold_at_top", "A", True, "CH", True, None),
        (2024, "C", "foreign", "move", "sold_at_top", "C", False, None, True, 7),
        (2024, "D", "foreign", "move", "sold_here", "D", True, "SE", False, 9),
        (2024, "E", "foreign", "unresolved", "sold_here", "E", None, "SE", None, None),
        (2024, "F", "dispersed", None, "threshold_drift", "F", None, None, True, 99),
        (2025, "G", "foreign", "move", "threshold_drift", "G", True, "GB", True, 7),
    ]
    return make_df(spark, CHANGES_SCHEMA, rows)


def test_transitions_require_consecutive_years(spark):
    columns = [
        "income_year",
        "company_id",
        "prev_ultimate",
        "curr_ultimate",
        "prev_group_top",
    ]
    assert collect_rows(
        basic.find_control_transitions(results(spark)),
        *columns,
        "group_top",
        "owner_name",
    ) == [
        (2024, "A", "domestic", "foreign", "A", "A", "ALFA AB"),
        (2024, "B", "domestic", "foreign", "B", "A", "ALFA AB"),
        (2025, "A", "foreign", "domestic", "A", "A", None),
        (2025, "C", "domestic", "foreign", "C", "C", "ALFA AB"),
        (2025, "E", "domestic", "chain_cut", "E", "E", None),
    ]


def test_transition_matrix_only_counts_transitions_to_or_from_foreign_control(spark):
    assert collect_rows(
        basic.build_transition_matrix(basic.find_control_transitions(results(spark)))
    ) == [
        (2024, "domestic", "foreign", 2, 2, 10, 1),
        (2025, "domestic", "foreign", 1, 1, 10, 0),
        (2025, "foreign", "domestic", 1, 1, 10, 0),
    ]


def test_top_takeovers_break_ties_by_year_and_sort_null_headcounts_last(spark):
    transitions_df = basic.find_control_transitions(results(spark))
    ranked_rows = collect_rows(
        basic.get_top_takeovers(transitions_df), "row_no", "company_id", "employees"
    )
    assert ranked_rows == [(1, "A", 10), (2, "C", 10), (3, "B", None)]
    assert collect_rows(basic.get_top_takeovers(transitions_df, 1), "company_id") == [
        ("A",)
    ]


def test_ultimate_distribution_distinguishes_null_headcount_from_zero(spark):
    assert collect_rows(basic.compute_ultimate_distribution(results(spark))) == [
        (2023, "domestic", 3, 2, 10, 0, 0),
        (2024, "domestic", 2, 1, 10, 0, 0),
        (2024, "foreign", 2, 2, 10, 1, 1),
        (2025, "chain_cut", 1, 0, 0, 0, 0),
        (2025, "domestic", 1, 1, 10, 0, 0),
        (2025, "foreign", 2, 1, 10, 0, 0),
    ]
    null_headcount_df = basic.compute_ultimate_distribution(
        results(spark).filter("company_id = 'D'")
    )
    assert collect_rows(null_headcount_df, "employers", "employees") == [
        (0, None),
        (0, None),
    ]


def test_status_distribution(spark):
    rows = [
        (2024, "dispersed"),
        (2024, "dispersed"),
        (2024, "foreign_sum"),
        (2025, "dispersed"),
    ]
    nodes_df = make_df(spark, "income_year int, direct_status string", rows)
    assert collect_rows(basic.compute_status_distribution(nodes_df)) == [
        (2024, "dispersed", 2),
        (2024, "foreign_sum", 1),
        (2025, "dispersed", 1),
    ]


def test_link_coverage_counts_group_tops_and_excludes_subsidiaries(country):
    # 2023: companies 3 and 26. 2024: 0, 1, 3, 6, 7, 9 to 14 and 27. 2025: as in 2024, plus 40.
    assert collect_rows(basic.compute_link_coverage(country.foreign_owner_links)) == [
        (2023, 2, 1, 2),
        (2024, 12, 1, 12),
        (2025, 13, 1, 13),
    ]


def test_cause_by_locus(spark):
    assert collect_rows(causes.cause_by_locus(changes(spark))) == [
        (2024, "move", "sold_at_top", 2),
        (2024, "move", "sold_here", 2),
        (2024, "unresolved", "sold_here", 1),
        (2025, "move", "threshold_drift", 1),
    ]


def test_unknown_owner_kind_defaults_to_corporate(spark):
    assert collect_rows(causes.summarize_causes_by_owner_kind(changes(spark))) == [
        (2024, "move", "corporate", 1, 1, 7, 1),
        (2024, "move", "person", 3, 2, 16, 2),
        (2024, "unresolved", "corporate", 1, 0, None, 1),
        (2025, "move", "person", 1, 1, 7, 1),
    ]


def test_top_moves_include_only_employers_and_round_stakes(spark):
    moves_df = changes(spark).selectExpr(
        "*",
        "'KARI' owner_name",
        "'NO' mover_country",
        "0.6665D mover_stake",
        "2 / 3D owner_stake",
    )
    ranked_rows = collect_rows(causes.get_top_moves(moves_df), "row_no", "company_id")
    assert ranked_rows == [(1, "A"), (2, "C"), (3, "G"), (4, "B")]
    assert collect_rows(causes.get_top_moves(moves_df, 1)) == [
        (1, 2024, "A", "A", "KARI", "NO", "CH", 0.667, 0.667, 7)
    ]


def test_top_destinations_limit_applies_across_years(spark):
    assert collect_rows(causes.get_top_move_destinations(changes(spark), 3)) == [
        (1, 2024, "CH", 2, 1, 2),
        (2, 2024, "SE", 1, 1, 0),
        (3, 2024, None, 1, 1, 1),
    ]


def test_variants_are_compared_on_changes_into_foreign_control(spark):
    variants = {"all": changes(spark), "one": changes(spark).filter("company_id = 'G'")}
    assert collect_rows(refined.compare_variants(variants)) == [
        ("all", 2024, 5, 0),
        ("all", 2025, 1, 1),
        ("one", 2025, 1, 1),
    ]


def test_group_rollup_treats_missing_jobs_and_aid_as_zero(spark):
    chain_df = make_df(
        spark,
        "income_year int, company_id string, group_top string, depth int, top_kind string",
        [
            (2024, company_id, "A", depth, "foreign")
            for depth, company_id in enumerate("ABC")
        ]
        + [(2024, "D", "D", 0, "dispersed"), (2025, "B", "B", 0, "listed")],
    )
    staff_df = make_df(
        spark,
        f"company_id string, {STAFF_SCHEMA}",
        [("A", True, 1, None), ("B", True, 1, 6)],
    )
    aid_df = make_df(
        spark, "company_id string, aid double", [("B", 2.5), ("C", -1.0), ("Z", 9.0)]
    )
    assert collect_rows(refined.roll_up_groups(chain_df, staff_df, aid_df)) == [
        (2024, "A", "foreign", 3, 2, 2, 6, 1.5),
        (2024, "D", "dispersed", 1, 0, 0, 0, 0.0),
        (2025, "B", "listed", 1, 0, 1, 6, 2.5),
    ]


def test_foreign_prevalence_counts_exactly_half_as_majority(spark):
    rows = [(2024, 0.0, 0.0), (2024, 0.4999, 0.1), (2024, 0.5, 0.0), (2025, 0.0, 0.0)]
    shares_df = make_df(
        spark, "income_year int, foreign_share double, utla_share double", rows
    )
    assert collect_rows(direct.compute_foreign_prevalence(shares_df)) == [
        (2024, 3, 66.67, 33.33, 33.333),
        (2025, 1, 0.0, 0.0, 0.0),
    ]


def test_shift_summary_sums_jobs_of_new_majorities_only(spark):
    shift_df = make_df(
        spark,
        "income_year int, company_id string, channel string, became_majority boolean, "
        "became_any boolean",
        [
            (2024, "A", "UTLA_owner", True, True),
            (2024, "B", "UTLA_owner", True, False),
            (2024, "C", "mixed", False, True),
            (2025, "B", "foreign_landkode", True, False),
            (2025, "D", "foreign_landkode", True, False),
        ],
    )
    staff_rows = [("A", True, 2, 12), ("B", False, 0, None), ("C", True, 5, 50)]
    assert collect_rows(
        direct.summarize_foreign_shift(
            shift_df, make_df(spark, f"company_id string, {STAFF_SCHEMA}", staff_rows)
        )
    ) == [
        (2024, "UTLA_owner", 2, 1, 2, 12, 1),
        (2024, "all", 2, 1, 2, 12, 2),
        (2024, "mixed", 0, 0, None, None, 1),
        (2025, "all", 2, 0, 0, None, 0),
        (2025, "foreign_landkode", 2, 0, 0, None, 0),
    ]


def test_form_only_crossings_deduplicate_holdings_but_not_crossings(spark):
    key_schema = "income_year int, company_id string, holder_id string"
    flag_rows = [(2024, "A", "branch", True, False)] * 2 + [
        (2024, "A", "abroad", True, True)
    ]
    flagged_df = make_df(
        spark, f"{key_schema}, by_form boolean, by_country boolean", flag_rows
    )
    rows = [(2024, "A", "branch", "t_0500", "up")] * 2 + [
        (2024, "A", "branch", "t_0500", None)
    ]
    rows += [
        (2024, "A", "branch", "t_0100", "up"),
        (2025, "A", "branch", "t_0500", "up"),
    ]
    rows += [(2024, "A", "abroad", "t_0500", "up"), (2024, "A", None, "t_0500", "up")]
    crossings_df = make_df(
        spark, f"{key_schema}, threshold_label string, crossing_direction string", rows
    )
    assert collect_rows(direct.count_form_only_crossings(crossings_df, flagged_df)) == [
        (2024, "t_0500", None, 1),
        (2024, "t_0500", "up", 2),
    ]


def snapshot(spark):
    schema = """company_id string, legal_form string, foreign_registration_number string,
        foreign_law_country_code string, company_name string, country_code string"""
    rows = [
        ("4", "NUF", "r4", "SE"),
        ("2", "NUF", None, "DK"),
        ("1", "NUF", "r1", None),
    ]
    rows += [
        ("3", "NUF", None, "GB"),
        ("0", "UTLA", None, "DE"),
        ("5", None, "r5", None),
    ]
    return make_df(
        spark, schema, [(*row, None, None) for row in [*rows, ("6", "AS", None, None)]]
    )


def test_registration_profile_sorts_null_legal_form_last_on_ties(spark):
    expected = [("NUF", 4, 2, 3), ("UTLA", 1, 0, 1), (None, 1, 1, 0)]
    assert entities.profile_foreign_registrations(snapshot(spark)).collect() == expected
    assert (
        entities.profile_foreign_registrations(snapshot(spark), top=2).collect()
        == expected[:2]
    )


def test_sample_returns_first_branches_with_foreign_law_country(spark):
    sample_df = entities.sample_foreign_branches(snapshot(spark), size=2)
    assert collect_rows(sample_df, "company_id", "foreign_law_country_code") == [
        ("2", "DK"),
        ("3", "GB"),
    ]


def test_top_reparented_breaks_ties_by_id_and_sorts_null_headcounts_last(spark):
    schema = """establishment_id string, employees bigint, to_foreign_form boolean,
        old_parent string, old_form string, new_parent string, new_form string,
        has_employees boolean"""
    rows = [
        ("E1", None, True),
        ("E3", 8, True),
        ("E2", 8, True),
        ("E4", 0, True),
        ("E5", 99, False),
    ]
    reparented_df = make_df(
        spark, schema, [(*row, "A", "AS", "B", "NUF", True) for row in rows]
    )
    ranked_rows = collect_rows(
        establishments.get_top_reparented(reparented_df), "row_no", "establishment_id"
    )
    assert ranked_rows == [(1, "E2"), (2, "E3"), (3, "E4"), (4, "E1")]
    assert collect_rows(
        establishments.get_top_reparented(reparented_df, 1), "establishment_id"
    ) == [("E2",)]


def test_pivot_keys_encode_level_county_and_published_zone(spark):
    schema = """income_year int, region_level string, county string, tax_zone string,
        municipality string, companies bigint, employer_companies bigint, owners bigint,
        employer_owners bigint"""
    rows = [
        (2024, "county", "06", None, None, 9, 8, 7, 6),
        (2025, "county", "06", None, None, 5, 4, 3, 0),
        (2024, "county_zone", "06", "I", None, 1, 1, 1, 1),
        (2025, "county_zone", "06", "partial", None, 2, 2, 2, 2),
        (2025, "municipality", "06", "V", "0601", 3, 3, 3, 3),
        (2025, "county", "21", None, None, 4, 4, 4, 4),
    ]
    counties_df = make_df(spark, "county string", [("06",)])
    null_counts = (None,) * 4
    assert collect_rows(
        population.population_pivot(make_df(spark, schema, rows), counties_df)
    ) == [
        ("f:06", 9, 8, 7, 6, 5, 4, 3, 0),
        ("k:0601", *null_counts, 3, 3, 3, 3),
        ("z:06:I/Ia", 1, 1, 1, 1, *null_counts),
        ("z:06:delt", *null_counts, 2, 2, 2, 2),
    ]
