"""Hand-built test cases for threshold crossings, beneficial owners and foreign control accounts."""

import random

import numpy as np
import pytest

from stakeline import Study
from stakeline.operators import beneficial, crossings, path_sums
from stakeline.operators.holdings import clean_holdings
from stakeline.sources.schemas import HOLDINGS, RAW_TABLES
from stakeline.sources.scratch import materialize
from tests.made_up import (
    archived_establishment_row,
    make_df,
    holding_row,
    write_registers,
)
from tests.small_country import (
    ALFA,
    BETA,
    KARI,
    KARI_RENAMED,
    NAMELESS,
    OLA,
    make_company_id,
    parent,
)
from tests.support import assert_same_rows, collect_rows, session_conf

HOLDERS_SCHEMA = "income_year int, company_id string, holder_key string, holder_type string, shares double"


def make_holding_rows(companies):
    return [
        holding_row(year, company_id, holder, shares)
        for company_id, holders_by_year in companies.items()
        for year, holders in holders_by_year.items()
        for holder, shares in holders.items()
    ]


def test_crossings_require_shares_in_both_years_and_use_exclusive_thresholds(spark):
    companies = {
        "half": {2023: {OLA: 10}, 2024: {OLA: 5, BETA: 5}},
        "renamed": {2024: {KARI: 1}, 2025: {KARI_RENAMED: 1}},
        "nameless": {2024: {OLA: 95, NAMELESS: 5}, 2025: {OLA: 80, NAMELESS: 20}},
        "gap": {2023: {OLA: 1}, 2025: {ALFA: 1}},
        "no shares": {2023: {OLA: 0}, 2024: {OLA: 1}},
    }
    crossings_df = crossings.threshold_crossings(
        clean_holdings(make_df(spark, HOLDINGS, make_holding_rows(companies)))
    )
    key_columns = (
        "company_id",
        "income_year",
        "holder_id",
        "crossing_direction",
        "threshold_label",
    )
    reports = [("half", 2024, "1965", "down", "t_0500")] * 2 + [
        ("half", 2024, None, "up", "t_0100")
    ]
    reported_df = make_df(
        spark,
        RAW_TABLES["threshold_crossings"],
        [dict(zip(key_columns, row)) for row in reports],
    )
    assert collect_rows(
        crossings.flag_reported_crossings(crossings_df, reported_df)
    ) == [
        (2024, "half", "F|BETAINVESTLTD", "t_0100", "up", None, 0.0, 0.5, False),
        (2024, "half", "F|BETAINVESTLTD", "t_0333", "up", None, 0.0, 0.5, False),
        (2024, "half", "P|OLA|1965", "t_0500", "down", "1965", 1.0, 0.5, True),
        (2024, "half", "P|OLA|1965", "t_0667", "down", "1965", 1.0, 0.5, False),
        (2024, "half", "P|OLA|1965", "t_0900", "down", "1965", 1.0, 0.5, False),
        (2025, "nameless", "P|OLA|1965", "t_0900", "down", "1965", 0.95, 0.8, False),
    ]


def compute_owners(spark, companies, public=()):
    """Compute beneficial owners. A "*" suffix marks a foreign holder; other uppercase names are domestic companies."""

    def get_holder_type(name):
        return (
            "foreign"
            if name.endswith("*")
            else "no_corp" if name.isupper() else "no_person"
        )

    rows = [
        (
            2024,
            company_id,
            name and name.rstrip("*"),
            get_holder_type(name or ""),
            float(shares),
        )
        for company_id, holders in companies.items()
        for name, shares in holders.items()
    ]
    listed_df = make_df(spark, "company_id string", [(name,) for name in public])
    return beneficial.find_beneficial_owners(
        make_df(spark, HOLDERS_SCHEMA, rows), listed_df
    ).drop("income_year")


def test_small_stakes_are_summed_across_ownership_paths(spark):
    companies = {
        "A": {"ola": 4, "B": 50, "kari": 25, None: 21},
        "B": {"ola": 40, "C": 20, "LISTED": 40},
        "C": {"ola*": 20, "D*": 80},
        "D": {"per": 1},
        "LISTED": {"kari": 1},
    }
    assert_same_rows(
        compute_owners(spark, companies, public=["LISTED"]).collect(),
        [
            ("A", "ola", 0.26, 0.04, 0.02, 0),
            ("B", "ola", 0.44, 0.4, 0.04, 0),
            ("B", "LISTED", 0.4, 0.4, 0.0, 0),
            ("C", "D", 0.8, 0.8, 0.8, 0),
            ("D", "per", 1.0, 1.0, 0.0, 0),
        ],
    )


def test_traversal_follows_self_loops_and_stops_at_depth_ten(spark):
    chain = {f"C{n}": {f"C{n - 1}" if n else "kari": 1} for n in range(12)}
    owners = collect_rows(compute_owners(spark, {"A": {"A": 80, "ola": 20}, **chain}))
    assert owners[0] == ("A", "ola", pytest.approx(1 - 0.8**11), 0.2, 0.0, 0)
    assert {row[0]: row[-1] for row in owners[1:]} == {f"C{n}": n for n in range(11)}


def reference_beneficial_owners(companies):
    """Compute the expected beneficial owners using dense ownership matrices."""
    company_index = {name: i for i, name in enumerate(companies)}
    holder_keys = sorted(
        {name.rstrip("*") for holders in companies.values() for name in holders}
    )
    holder_index = {key: i for i, key in enumerate(holder_keys)}
    adjacency = np.zeros((len(company_index), len(company_index)))
    terminal_stakes = np.zeros((2, len(company_index), len(holder_keys)))
    for company_id, holders in companies.items():
        for name, shares in holders.items():
            stake = max(shares, 0) / sum(holders.values())
            if name in company_index:
                adjacency[company_index[company_id], company_index[name]] = stake
            else:
                terminal_stakes[
                    int(name.endswith("*")),
                    company_index[company_id],
                    holder_index[name.rstrip("*")],
                ] = stake
    layers = np.array(
        [
            np.linalg.matrix_power(adjacency, depth) @ terminal_stakes
            for depth in range(11)
        ]
    )
    stakes_by_depth = layers.sum(axis=1)
    foreign_stakes = layers[:, 1].sum(axis=0)
    company_ids = list(companies)
    owners = []
    for i, j in np.argwhere(stakes_by_depth.sum(axis=0) > beneficial.MIN_INTEREST):
        stakes = stakes_by_depth[:, i, j].tolist()
        min_depth = int(np.flatnonzero(stakes)[0])
        owners.append(
            (
                company_ids[i],
                holder_keys[j],
                sum(stakes),
                stakes[0],
                float(foreign_stakes[i, j]),
                min_depth,
            )
        )
    return owners


def minority_web(size):
    """Generate companies with one majority owner and three corporate holders of 2 percent each."""
    rng = random.Random(size)
    return {
        f"C{n}": {
            f"owner{n}": 94,
            **{f"C{other}": 2 for other in rng.sample(range(size), 3)},
        }
        for n in range(size)
    }


@pytest.fixture
def written_rows(monkeypatch):
    """The number of rows in each intermediate table of the search for beneficial owners."""
    row_counts = []

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (beneficial, path_sums):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


def test_minority_stakes_are_summed_exactly_without_transitive_closure(
    spark, written_rows
):
    row_totals = []
    for companies in map(minority_web, (300, 600)):
        assert_same_rows(
            compute_owners(spark, companies).collect(),
            reference_beneficial_owners(companies),
        )
        row_totals.append(sum(written_rows))
        written_rows.clear()
    assert row_totals[1] < 2.5 * row_totals[0]


def test_low_weight_paths_count_toward_threshold_without_join_explosion(
    spark, written_rows
):
    size = 400
    companies = {
        "TOP": {
            "ola": 2450,
            "kari": 2350,
            "per": 4800,
            **{f"H{n}": 1 for n in range(size)},
        },
        **{
            f"H{n}": {f"owner{n}": 3, "ola*" if n % 3 else "kari": 1}
            for n in range(size)
        },
        **{f"S{n}": {"TOP": 99, f"S{n}": 1} for n in range(3)},
        "BIG": {"liv": 9600, **{f"H{n}": 1 for n in range(size)}},
        **{f"B{n}": {"BIG": 1} for n in range(size)},
    }
    owners = compute_owners(spark, companies).collect()
    assert_same_rows(owners, reference_beneficial_owners(companies))
    assert {row.owner_key for row in owners if row.company_id == "S0"} == {"ola", "per"}
    assert sum(written_rows) < size * size / 4


def test_low_weight_path_to_stake_inflated_by_negative_shares_is_not_pruned(spark):
    companies = {
        "A": {"ola": 9900, **{f"H{n}": 1 for n in range(100)}},
        **{f"H{n}": {"per": 1} for n in range(1, 100)},
        "H0": {"kari": 5000, "per": -4999},
    }
    owners = compute_owners(spark, companies).collect()
    assert_same_rows(owners, reference_beneficial_owners(companies))
    assert {row.owner_key for row in owners if row.company_id == "A"} == {"ola", "kari"}


def test_skips_bidirectional_search_when_few_low_weight_paths_exist(spark, monkeypatch):
    monkeypatch.setattr(
        beneficial, "sum_paths_between", lambda *_: pytest.fail("searched")
    )
    companies = {
        "A": {"ola": 9900, **{f"H{n}": 1 for n in range(100)}},
        **{f"H{n}": {"per": 999, "ola": 1} for n in range(100)},
    }
    assert_same_rows(
        compute_owners(spark, companies).collect(),
        reference_beneficial_owners(companies),
    )


def test_owners_are_exact_with_bloom_filters_and_shuffle_joins(spark):
    companies = {
        "TOP": {"ola": 2450, "per": 7450, **{f"H{n}": 1 for n in range(100)}},
        **{f"H{n}": {"ola*": 999, "per": 1} for n in range(100)},
        **{f"S{n}": {"TOP": 1} for n in range(3)},
        "ALONE": {"liv": 3, "kari": 1},
        "INFLATED": {"WIDE": 100, "liv": -99},
        "WIDE": {"liv": 995, "kari": 5},
    }
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            compute_owners(spark, companies).collect(),
            reference_beneficial_owners(companies),
        )


def test_foreign_control_accounts_report_all_inflows_and_outflows_by_country(
    spark, tmp_path
):
    other_swedish_holder = ("X00009", "OMEGA AB", "SE")
    companies = {
        make_company_id(0): {2023: {OLA: 1}, 2024: {ALFA: 1}},
        make_company_id(1): {2024: {parent(0): 1}},
        make_company_id(2): {2023: {ALFA: 1}, 2024: {BETA: 1}, 2025: {OLA: 1}},
        make_company_id(3): {
            2023: {ALFA: 1},
            2024: {other_swedish_holder: 1},
            2025: {other_swedish_holder: 1},
        },
    }
    establishments = [
        archived_establishment_row("E1", "2024-07-01", make_company_id(1), 8)
    ]
    input_dir = write_registers(
        tmp_path,
        holdings=make_holding_rows(companies),
        establishment_snapshots=establishments,
    )
    assert collect_rows(Study.open(spark, input_dir).foreign_control_accounts) == [
        (2024, "GB", 0, 0, 0, 1, 0, 0, 0, 1, 1, 0),
        (2024, "SE", 2, 1, 1, 0, 0, 0, 1, 3, 1, 8),
        (2025, "GB", 1, 0, 0, 0, 0, 1, 0, 0, 0, 0),
        (2025, "SE", 3, 0, 0, 0, 2, 0, 0, 1, 0, 0),
    ]
