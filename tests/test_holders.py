"""Holder keys, merging, ranking and stake distributions."""

import random
from bisect import bisect_left, bisect_right

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakeline.operators import basic, causes, holders, holdings
from stakeline.sources.schemas import HOLDINGS
from tests.made_up import make_df, holding_row
from tests.small_country import (
    ALFA,
    BETA,
    GAMMA,
    KARI,
    KARI_ABROAD,
    KARI_SERIAL,
    NAMELESS,
    OLA,
)
from tests.support import assert_same_rows, index_by_key, collect_rows, session_conf


def make_classified_holdings(spark, rows, forms=()):
    cleaned_df = holdings.clean_holdings(make_df(spark, HOLDINGS, rows))
    forms_df = make_df(spark, "company_id string, legal_form string", forms)
    return holdings.classify_holdings(holdings.flag_foreign(cleaned_df, forms_df))


def test_classification_assigns_holder_types_and_keys(spark):
    expected = {
        (" 1970 ", " kari Lie", " no "): (
            "no_person",
            "P| kari Lie|1970",
            "P|KARI|1970",
        ),
        ("1970", None, "se"): ("foreign", None, None),
        ("012345678", None, None): ("no_corp", "012345678", "012345678"),
        ("800000001", "Branch", "NOR"): ("foreign", "800000001", "800000001"),
        ("0000000041", "No-minee", "GB"): (
            "foreign",
            "F|0000000041|NOMINEE",
            "L|0000000041",
        ),
        ("X1", "", ""): ("no_other", None, "L|X1"),
        (" ", "Мир", None): ("no_other", "F||", "F|"),
    }
    rows = [holding_row(2024, str(n), holder, 1) for n, holder in enumerate(expected)]
    classified_df = make_classified_holdings(
        spark, rows, [("800000001", "NUF"), ("012345678", "AS")]
    )
    actual = collect_rows(
        classified_df, "company_id", "holder_type", "strict_key", "stable_key"
    )
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize("odd_ids", [[], [("1970", "UTLA")]])
def test_classification_is_unchanged_when_forms_exceed_broadcast_limit(
    spark, monkeypatch, odd_ids
):
    rows = [
        holding_row(2024, "A", holder, 1)
        for holder in (KARI, ALFA, GAMMA, GAMMA, NAMELESS)
    ]
    forms = [(GAMMA[0], "UTLA"), *odd_ids]
    broadcast_rows = collect_rows(make_classified_holdings(spark, rows, forms))
    monkeypatch.setattr(holdings, "MAX_BROADCAST_BYTES", 0)
    assert collect_rows(make_classified_holdings(spark, rows, forms)) == broadcast_rows


def test_holder_with_domestic_and_foreign_rows_is_foreign(spark):
    classified_df = make_classified_holdings(
        spark,
        [holding_row(2024, "A", KARI, 30), holding_row(2024, "A", KARI_ABROAD, 40)],
    )
    columns = ["holder_type", "country", "shares"]
    assert collect_rows(holders.merge_by_stable_key(classified_df), *columns) == [
        ("foreign", "NO", 70.0)
    ]
    assert collect_rows(holders.merge_strict(classified_df), *columns) == [
        ("foreign", "CH", 70.0)
    ]


def test_null_shares_and_keys_rank_last(spark):
    stakes = [(OLA, "n/a"), (NAMELESS, 5), (KARI, 5), (ALFA, 0)]
    rows = [holding_row(2024, "A", *stake) for stake in stakes] + [
        holding_row(2024, "B", OLA, 0)
    ]
    ranked_df = holders.rank_holders(
        holders.merge_by_stable_key(make_classified_holdings(spark, rows))
    )
    assert collect_rows(
        ranked_df, "company_id", "holder_rank", "holder_key", "stake"
    ) == [
        ("A", 1, "P|KARI|1970", 0.5),
        ("A", 2, None, 0.5),
        ("A", 3, "L|X00001", 0.0),
        ("A", 4, "P|OLA|1965", None),
        ("B", 1, "P|OLA|1965", None),
    ]


def test_sliced_ranking_of_skewed_companies_matches_unsliced_ranking(spark):
    rng = random.Random(1)
    holder_counts = {"A": 900, "B": 3, "C": 51, "D": 50}
    rows = [
        holding_row(
            year, company, (f"S{n:05}", None, "SE"), rng.choice([None, 1, 1, 1, 7, n])
        )
        for company, holder_count in holder_counts.items()
        for year in (2024, 2025)
        for n in range(holder_count)
    ] + [holding_row(2024, "A", NAMELESS, 1)]
    merged_df = holders.merge_by_stable_key(make_classified_holdings(spark, rows))
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sliced_df = holders.rank_holders(merged_df, max_rows_per_window=50)
        assert sum("ranked_slices" in path for path in sliced_df.inputFiles()) == 8
    assert_same_rows(sliced_df.collect(), holders.rank_holders(merged_df).collect())


STAKES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([KARI, KARI_ABROAD, OLA, ALFA, BETA, NAMELESS]),
        st.integers(0, 4),
    ),
    min_size=1,
    max_size=6,
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(companies=st.lists(STAKES_STRATEGY, min_size=20, max_size=40))
def test_ownership_profile_matches_ranking_when_holdings_are_split(spark, companies):
    original_rows, split_rows = [], []
    for company_index, stakes in enumerate(companies):
        for holder, shares in stakes:
            original_rows.append(holding_row(2024, str(company_index), holder, shares))
            split_rows += [
                holding_row(2024, str(company_index), holder, shares / 2)
            ] * 2
    ranked_df = holders.rank_holders(
        holders.merge_by_stable_key(make_classified_holdings(spark, original_rows))
    )
    profile_df = holders.ownership_profile(
        holders.merge_by_stable_key(make_classified_holdings(spark, split_rows[::-1]))
    )
    assert collect_rows(
        profile_df, "company_id", "top_key", "top_type", "top_stake"
    ) == collect_rows(
        ranked_df.filter("holder_rank = 1"),
        "company_id",
        "holder_key",
        "holder_type",
        "stake",
    )


def test_ownership_tiers_at_boundary_values(spark):
    stakes = {"a": [91, 9], "b": [90, 10], "c": [2, 1], "d": [1, 1], "e": [1, 1, 1]}
    rows = [
        holding_row(2024, company, (f"S{n}", "S", "NO"), shares)
        for company, share_counts in stakes.items()
        for n, shares in enumerate(share_counts)
    ]
    profile_df = holders.ownership_profile(
        holders.merge_strict(make_classified_holdings(spark, rows))
    )
    public_forms_df = make_df(spark, "company_id string, has_public_form boolean", [])
    tiers = collect_rows(
        basic.direct_status(profile_df, public_forms_df), "company_id", "tier"
    )
    assert [tier for _, tier in tiers] == [
        "gt_90",
        "ge_2_3",
        "ge_2_3",
        "gt_1_3",
        "le_1_3",
    ]


def test_emigrant_is_matched_by_first_name_and_nearest_stake(spark):
    older = ("1950", "KARI MO", "NO")
    younger = ("1990", "kari vik", "NO")
    prior_shares = {KARI: 302, older: 301, younger: 301, OLA: 96}
    foreign_owners = {
        "serial": KARI_SERIAL,
        "birth year": KARI_ABROAD,
        "stranger": ("1970", "SIRI", "CH"),
    }
    rows = [
        holding_row(2023, company, *stake)
        for company in foreign_owners
        for stake in prior_shares.items()
    ]
    rows += [
        holding_row(2024, company, owner, 300)
        for company, owner in foreign_owners.items()
    ]
    rows += [holding_row(2024, company, OLA, 700) for company in foreign_owners]
    merged_df = holders.merge_by_stable_key(make_classified_holdings(spark, rows))
    traced_owners = index_by_key(causes.trace_foreign_owners(merged_df), "company_id")
    assert {
        company: (row.mover_key, row.prior_type)
        for company, row in traced_owners.items()
    } == {
        "serial": ("P|KARI|1950", None),
        "birth year": ("P|KARI|1970", "no_person"),
        "stranger": (None, None),
    }


@pytest.mark.parametrize("size", [1, 7, 30_000])
def test_stake_quantiles_are_observed_values_within_rank_tolerance(spark, size):
    rng = random.Random(size)
    stakes = sorted(rng.choice([1.0, 0.5, rng.random() ** 4]) for _ in range(size))
    rows = [(2024, "foreign", stake) for stake in [*stakes, None, 0.0, -0.5]]
    stakes_df = make_df(
        spark, "income_year int, holder_type string, stake double", rows
    )
    quantiles = collect_rows(holders.compute_stake_quantiles(stakes_df.repartition(8)))
    assert [row[2] for row in quantiles] == [20, 40, 60, 80, 90, 99]
    for _, _, percentile, count, stake in quantiles:
        min_rank = bisect_left(stakes, stake) + 1
        max_rank = bisect_right(stakes, stake)
        tolerance = 0.002 * size + 1
        assert count == size
        assert min_rank <= max_rank
        assert min_rank - tolerance <= size * percentile / 100 <= max_rank + tolerance
