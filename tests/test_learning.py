"""Evaluation of fitted models on held-out outcomes. All personal data is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from stakeline import Run
from stakeline.learning import jobs, person_linkage, takeover_risk
from stakeline.operators.holdings import clean_holdings
from stakeline.queries import learned, sql
from stakeline.sources.schemas import HOLDINGS
from tests.made_up import make_df, holding_row, write_registers
from tests.support import collect_rows, count_shuffled_rows, session_conf


@pytest.fixture(scope="module")
def risk_run(spark, data_root):
    run = Run.open(spark, str(data_root / "sf0.1"))
    return run, jobs.takeover_risk_model(run)


def test_saved_model_reproduces_scores(risk_run):
    run, scored_df = risk_run
    study = run.study
    model = PipelineModel.load(*run.store.paths("models/takeover_risk"))
    cases_df = takeover_risk.build_risk_cases(
        study.refined_control_chain, study.refined_nodes, study.entity_snapshot
    )
    rescored_df = takeover_risk.score_cases(
        model, cases_df.filter("income_year = 2025")
    )
    assert collect_rows(rescored_df, "company_id", "risk") == collect_rows(
        scored_df, "company_id", "risk"
    )


def test_same_year_holdings_do_not_leak_into_risk_scores(spark, risk_run, data_root):
    run = Run.open(spark, str(data_root / "sf0.1"))
    country_override = when(col("income_year") == 2025, "SE").otherwise(col("country"))
    run.study.use(
        "holdings", run.study.holdings.withColumn("country", country_override)
    )
    risks = [
        collect_rows(df, "company_id", "risk")
        for df in (jobs.takeover_risk_model(run), risk_run[1])
    ]
    assert risks[0] == risks[1]


def test_model_trained_without_takeovers_predicts_zero_risk(country):
    cases_df = takeover_risk.build_risk_cases(
        country.refined_control_chain, country.refined_nodes, country.entity_snapshot
    )
    model = takeover_risk.fit_risk_model(cases_df.filter("not became_foreign"))
    assert set(collect_rows(takeover_risk.score_cases(model, cases_df), "risk")) == {
        (0.0,)
    }


def test_area_under_roc_gives_ties_half_credit(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    scored_df = make_df(spark, "became_foreign boolean, risk double", rows)
    assert takeover_risk.area_under_roc(scored_df) == pytest.approx(3.5 / 4)


def generate_holder_histories(seed, persons):
    """Yield (true person ID, holding row) pairs for people who change surname, move or emigrate.

    One person in ten has the same name and birth year as the previous one but lives elsewhere.
    """
    rng = random.Random(seed)
    for person_id in range(persons):
        if person_id % 10 != 1:
            first_name = f"GIVEN{int(300 * rng.random() ** 2)}"
            birth_year = str(rng.randrange(1940, 2000))
            birth_surname = f"FAMILY{rng.randrange(5000)}"
        surname = birth_surname
        holder_id = birth_year
        place = f"{rng.randrange(3000)} TOWN"
        country = "NO"
        companies = ["LISTED"] if rng.random() < 0.4 else []
        companies += [str(rng.randrange(persons)) for _ in range(2)]
        shares_by_company = {
            company: rng.choice([10, 100, rng.randrange(1000)]) for company in companies
        }
        for year in (2023, 2024, 2025):
            event_draw = rng.random() if year > 2023 and country == "NO" else 1
            if event_draw < 0.04:
                surname = (
                    rng.choice(["", f"{surname}-"]) + f"FAMILY{rng.randrange(5000)}"
                )
            elif event_draw < 0.06:
                place = f"{rng.randrange(3000)} TOWN"
            elif event_draw < 0.10:
                holder_id = rng.choice([birth_year, f"{person_id:010}"])
                place = None
                country = "CH"
            for company, shares in shares_by_company.items():
                if rng.random() < 0.95:
                    holder = (
                        holder_id if rng.random() < 0.98 else None
                    ), f"{first_name} {surname}"
                    reported_place = place if rng.random() < 0.97 else None
                    yield person_id, holding_row(
                        year,
                        company,
                        (*holder, country),
                        shares,
                        postal_place=reported_place,
                    )


def count_pairs_within_groups(group_keys):
    return sum(size * (size - 1) // 2 for size in Counter(group_keys).values())


def test_linkage_meets_pairwise_precision_and_recall_thresholds(spark, tmp_path):
    labeled_rows = list(generate_holder_histories(seed=11, persons=4000))
    data_dir = write_registers(tmp_path, holdings=[row for _, row in labeled_rows])
    key_columns = [
        "income_year",
        "company_id",
        "holder_id",
        "holder_name",
        "postal_place",
    ]
    linked_df = learned.learned_person_linkage(spark, data_dir)
    predicted_ids = {
        row[:-1]: row[-1] for row in collect_rows(linked_df, *key_columns, "person_id")
    }

    # Rows with identical holder fields match trivially, so evaluate only pairs of distinct aliases.
    aliases = set()
    for row_index, (true_id, row) in enumerate(labeled_rows):
        row_key = tuple(row[name] for name in key_columns)
        aliases.add((true_id, predicted_ids.get(row_key, row_index), *row_key[2:]))
    true_positives = count_pairs_within_groups(alias[:2] for alias in aliases)
    assert (
        true_positives / count_pairs_within_groups(alias[1] for alias in aliases) > 0.98
    )
    assert (
        true_positives / count_pairs_within_groups(alias[0] for alias in aliases) > 0.9
    )


def test_new_holder_is_not_linked_to_active_same_name_holder_at_another_address(
    spark, tmp_path
):
    kari = ("1970", "KARI LIE", "NO")
    rows = [
        holding_row(2023, "SOLD", kari, 1, postal_place="1 NORTH"),
        holding_row(2023, "KEPT", kari, 1, postal_place="1 NORTH"),
        holding_row(2024, "KEPT", kari, 1, postal_place="1 NORTH"),
        holding_row(2024, "BOUGHT", kari, 1, postal_place="2 SOUTH"),
    ]
    linked_df = learned.learned_person_linkage(
        spark, write_registers(tmp_path, holdings=rows)
    )
    assert sorted(Counter(collect_rows(linked_df, "person_id")).values()) == [1, 3]


def test_linkage_keeps_all_personal_holdings_and_excludes_corporate_holders(
    spark, tmp_path
):
    person = ("1970", " kari  LIE", "no")
    unnamed_person = ("1970", None, None)
    other_holders = [
        ("012345678", "FIRM AS", "NO"),
        ("0000000041", "NOMINEE LTD", "GB"),
        (None,) * 3,
    ]
    rows = [
        holding_row(2024, "A", holder, "n/a")
        for holder in (person, person, unnamed_person, *other_holders)
    ]
    linked_df = learned.learned_person_linkage(
        spark, write_registers(tmp_path, holdings=rows)
    )
    assert sorted(Counter(collect_rows(linked_df, "person_id")).values()) == [1, 2]


def test_unlinked_aliases_get_person_ids_without_shuffling_holdings(spark):
    rows = [
        holding_row(
            year, "A", ("1970", f"GIVEN{n} FAMILY{n}", "NO"), 1, postal_place="1 NORTH"
        )
        for n in range(500)
        for year in (2023, 2024)
    ]
    holdings_df = clean_holdings(make_df(spark, HOLDINGS, rows), "postal_place")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        linked_df = person_linkage.link_persons(holdings_df).holdings
        assert count_shuffled_rows(linked_df) < 50
        assert list(Counter(collect_rows(linked_df, "person_id")).values()) == [2] * 500
