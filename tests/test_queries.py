"""Built-in queries checked against their reference SQL on sample and dirty register data."""

import shutil

import pytest
from pyspark.sql import DataFrameWriter

from stakeline import Study
from stakeline.cli import QUERIES
from stakeline.queries import sql
from tests import unruly_country
from tests.made_up import write_registers
from tests.support import assert_matches_sql, collect_rows, run_sql, session_conf

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

CONTROL_TABLES = ["holdings", "entity_snapshot", "entities_now", "listed_companies"]
EMPLOYMENT_TABLES = ["establishment_snapshots", "establishments_now", *CONTROL_TABLES]
REQUIRED_TABLES = [
    (
        ["cause_by_locus", "controlling_owner_forms", "audit_shareholder_filings"],
        CONTROL_TABLES,
    ),
    (["event_jobs_by_location"], ["establishments_now", *CONTROL_TABLES]),
    (["event_employment", "page_events", "report_json_documents"], EMPLOYMENT_TABLES),
    (["event_job_flows", "peer_job_growth"], EMPLOYMENT_TABLES),
    (
        ["search_events", "national_kpis", "year_cause_matrix"],
        ["aid_awards", "code_labels", *EMPLOYMENT_TABLES],
    ),
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan_and_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan_and_init)
    return plans


@pytest.fixture(scope="module", params=["sample", "unruly"])
def study(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return Study.open(spark, str(data_root / "sf0.01"))
    data_dir = tmp_path_factory.mktemp("unruly")
    return Study.open(spark, write_registers(data_dir, **unruly_country.tables(seed=1)))


@pytest.mark.parametrize("name", ["population_counts", "cause_by_locus"])
def test_year_filter_is_pushed_down_to_holdings_scans(
    spark, country_dir, written_plans, name
):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = "\n".join(
            [get_executed_plan(QUERIES[name](spark, country_dir)), *written_plans]
        )
    scans = [
        line
        for line in plans.splitlines()
        if "FileScan" in line and "/holdings." in line
    ]
    assert scans and all(
        "In(income_year" in scan.partition("PushedFilters")[2] for scan in scans
    )


def test_basic_control_chain_does_not_aggregate_holder_names(
    spark, country_dir, written_plans
):
    QUERIES["basic_control_chain"](spark, country_dir)
    assert "min(holder_name" not in "".join(written_plans)


@pytest.mark.parametrize(
    ("table", "name"),
    [
        ("holdings", "cleaned_holdings"),
        ("establishment_dump", "typed_dump"),
        ("current_entities", "flat_entities"),
        ("employment_snapshots", "employment_snapshots"),
    ],
)
def test_typed_register_matches_reference_sql(study, table, name):
    assert_matches_sql(
        getattr(study, table), study.registers.folder.path, sql.build_statement(name)
    )


def test_owner_estimates_are_within_five_percent(spark, study):
    data_dir = study.registers.folder.path
    exact_counts_sql = """
        SELECT COALESCE(income_year::VARCHAR, 'all'), COALESCE(county, 'all'),
            count(*), count(DISTINCT holder_key)
        FROM holder_universe GROUP BY CUBE (income_year, county)"""
    _, exact_counts = run_sql(data_dir, sql.prepend_ctes(exact_counts_sql))
    estimates = collect_rows(QUERIES["approx_owner_population"](spark, data_dir))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05)) for row in sorted(exact_counts)
    ]


def test_stake_quantiles_are_within_rank_tolerance(spark, study):
    data_dir = study.registers.folder.path
    sorted_stakes_sql = """
        SELECT income_year, holder_type, list(stake ORDER BY stake)
        FROM stable_holders WHERE stake > 0 GROUP BY ALL"""
    _, groups = run_sql(data_dir, sql.prepend_ctes(sorted_stakes_sql))
    stakes_by_group = {group[:2]: group[2] for group in groups}
    quantiles = collect_rows(QUERIES["approx_stake_quantiles"](spark, data_dir))
    assert len(quantiles) == 6 * len(groups)
    for year, holder_type, percentile, holder_count, stake in quantiles:
        stakes = stakes_by_group[year, holder_type]
        rank_errors = [
            abs(rank - holder_count * percentile / 100)
            for rank, s in enumerate(stakes, 1)
            if s == stake
        ]
        assert holder_count == len(stakes)
        assert min(rank_errors) <= 0.002 * holder_count + 1
