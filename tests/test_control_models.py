"""Test the direct, basic and refined control models against hand-computed expected results."""

import pytest

from stakeline import Settings, Study
from stakeline.operators import causes, events, refined
from tests.small_country import make_company_id
from tests.support import index_by_key, collect_rows


def in_2024(table):
    rows_by_id = index_by_key(table.filter("income_year = 2024"), "company_id")
    return {int(company_id) % 1000: row for company_id, row in rows_by_id.items()}


def test_control_changes_are_classified_by_locus_and_cause(country):
    changes = in_2024(country.control_change_causes)
    assert {
        n: (row.curr_kind, row.depth, row.locus, row.cause)
        for n, row in changes.items()
    } == {
        0: ("foreign", 0, "sold_here", "sale"),
        1: ("foreign", 0, "threshold_drift", "move"),
        2: ("foreign", 1, "sold_at_top", "sale"),
        4: ("foreign", 1, "sold_here", "already_foreign_owner"),
        5: ("foreign", 2, "inherited_from_above", "already_foreign_owner"),
        6: ("foreign", 0, "threshold_drift", "stake_change"),
        7: ("foreign", 0, "threshold_drift", "already_foreign_owner"),
        8: ("dispersed", 0, "sold_here", None),
        9: ("foreign", 0, "threshold_drift", "sale"),
        10: ("foreign", 0, "sold_here", "sale"),
        11: ("foreign", 0, "sold_here", "move"),
        12: ("foreign", 0, "threshold_drift", "move"),
        13: ("foreign", 0, "threshold_drift", "stake_change"),
        14: ("foreign", 0, "sold_here", "unresolved"),
        26: ("synthetic_person", 0, "sold_here", None),
    }


def test_chains_terminate_at_root_cycle_or_max_depth(country):
    refined_chain, basic_chain = map(
        in_2024, (country.refined_control_chain, country.basic_control_chain)
    )
    expected = {
        3: (make_company_id(3), 0, "foreign", "foreign"),
        15: (make_company_id(16), 1, "walk", "chain_cut"),
        16: (make_company_id(15), 1, "walk", "chain_cut"),
        17: (make_company_id(17), 0, "walk", "chain_cut"),
        18: (make_company_id(18), 0, "listed", None),
        19: (make_company_id(18), 1, "listed", "domestic_listed_top"),
        20: (make_company_id(20), 0, "listed", None),
        21: ("800000002", 1, "external_not_in_register", "domestic"),
        22: ("800000004", 1, "listed", "domestic_listed_top"),
        23: (make_company_id(23), 0, "jv_corporates", "dispersed_skip"),
        24: (make_company_id(23), 1, "jv_corporates", "domestic_dispersed_top"),
        25: (make_company_id(25), 0, "dispersed", "domestic"),
        37: (make_company_id(3), 10, "foreign", "foreign"),
        38: (make_company_id(28), 10, "walk", "chain_cut"),
        39: (make_company_id(39), 0, "dispersed", "dispersed_skip"),
    }
    for company_no, expected_row in expected.items():
        row = refined_chain[company_no]
        ultimate = (
            basic_chain[company_no].ultimate if company_no in basic_chain else None
        )
        assert (
            row.group_top,
            row.depth,
            row.top_kind,
            ultimate,
        ) == expected_row, company_no


def test_truncated_chains_are_diagnosed_as_cyclic_or_too_deep(country):
    cycles = in_2024(refined.find_control_cycles(country.refined_control_chain))
    assert {company_no: tuple(row)[2:] for company_no, row in cycles.items()} == {
        15: ("on_cycle", make_company_id(15), 0, 2),
        16: ("on_cycle", make_company_id(15), 0, 2),
        17: ("on_cycle", make_company_id(17), 0, 1),
        38: ("too_deep", make_company_id(3), 11, None),
    }


def test_exactly_half_is_a_direct_majority_but_not_control(country):
    assert in_2024(country.direct_foreign_shift)[8].became_majority
    node = in_2024(country.refined_nodes)[41]
    assert (node.foreign_block, node.node_kind) == (0.5, "dispersed")


def test_direct_model_assigns_channel_without_traversing_chains(country):
    shifts = index_by_key(country.direct_foreign_shift, "income_year", "company_id")
    assert shifts[2024, make_company_id(0)].channel == "foreign_landkode"
    assert shifts[2024, make_company_id(10)].channel == "UTLA_owner"
    assert shifts[2025, make_company_id(40)].channel == "NUF_or_UTLA_owner"
    assert shifts[2024, make_company_id(41)].channel == "mixed"
    assert shifts[2024, make_company_id(18)].became_majority
    assert not shifts[2024, make_company_id(2)].became_any
    assert (2024, make_company_id(27)) not in shifts
    assert (2024, make_company_id(39)) not in shifts


def test_direct_status_and_tier(country):
    nodes = in_2024(country.basic_nodes)
    assert {
        n: (nodes[n].direct_status, nodes[n].tier) for n in (0, 4, 6, 7, 9, 25, 26, 39)
    } == {
        0: ("foreign_single", "gt_90"),
        4: ("no_corp_parent", "gt_90"),
        6: ("foreign_single", "ge_2_3"),
        7: ("foreign_single", "gt_50"),
        9: ("foreign_sum", "gt_1_3"),
        25: ("no_other_top", "gt_90"),
        26: ("no_person_top", "gt_90"),
        39: ("dispersed", "le_1_3"),
    }


def test_only_stable_key_matches_same_person_across_surnames(country):
    assert in_2024(country.basic_nodes)[42].top_key == "P|OLA BERG|1965"
    assert in_2024(country.refined_nodes)[42].top_key == "P|KARI|1970"


def test_foreign_owners_are_linked_by_id_or_by_name(country):
    links = index_by_key(country.foreign_owner_links, "income_year", "company_id")
    expected = {
        (2024, 9): ("ALFA AB", None, None),
        (2024, 10): ("GAMMA GMBH", "800000001", "DE"),
        (2023, 26): ("Beta-Invest Ltd.", "800000005", "GB"),
    }
    for (year, company_no), expected_link in expected.items():
        link = links[year, make_company_id(company_no)]
        assert (link.owner_name, link.linked_id, link.linked_country) == expected_link


def test_subsidiaries_inherit_the_foreign_owner(country):
    result = in_2024(country.basic_control_result)
    assert (result[5].owner_name, result[5].own_top_stake) == ("ALFA AB", 1.0)
    assert (result[0].employees, result[2].employees) == (10, None)


def test_labels_mask_persons_and_optionally_emigrants_with_serial_numbers(country):
    labels = in_2024(events.build_owner_labels(country.foreign_owners))
    assert {
        n: (labels[n].owner_label, labels[n].masked_label) for n in (0, 1, 11, 14)
    } == {
        0: ("Alfa Ab", "Alfa Ab"),
        1: ("K.N.L. f. 1970", "K.N.L. f. 1970"),
        11: ("Kari Nord-Lie", "K.N.L. f. 1970"),
        14: ("Ukjent", "Ukjent"),
    }


def test_event_counts_by_owner_form(country):
    takeovers_df = causes.passages(country.foreign_changes)
    form_counts_df = causes.controlling_owner_forms(takeovers_df, country.legal_forms)
    assert collect_rows(form_counts_df) == [
        (2024, "UTLA", 1, 1, 1),
        (2024, "name_only", 1, 1, 1),
        (2024, "person", 2, 2, 1),
        (2024, "serial_number", 6, 4, 2),
        (2025, "NUF", 1, 1, 1),
    ]


def test_settings_override_depth_tolerance_and_masking(spark, country_dir):
    settings = Settings(max_chain_depth=11, emigrant_tolerance=0.01, mask_movers=True)
    study = Study.open(spark, country_dir, settings)
    published_events = in_2024(study.events)
    assert published_events[13].cause == "move"
    assert published_events[11].owner_label == "K.N.L. f. 1970"
    assert in_2024(study.refined_control_chain)[38].top_kind == "foreign"


@pytest.mark.parametrize(
    "fields", [{"control_threshold": 0.3}, {"max_chain_depth": 0}, {"income_years": []}]
)
def test_invalid_settings_are_rejected(fields):
    with pytest.raises(ValueError, match="must"):
        Settings.from_json(fields)
