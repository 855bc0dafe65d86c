"""Published editions: incremental refresh after a delivery and reader isolation during updates."""

import logging
import shutil
from pathlib import Path

import pytest

from stakeline import Registers, Run, Search, TableStore, cli, refresh_publication
from stakeline.plans import deliveries, follow_ups, jobs
from stakeline.plans.publication import compare_editions, revise_report
from stakeline.plans.rebuild import load_finished_jobs
from stakeline.sources.schemas import RAW_TABLES
from tests import small_country
from tests.made_up import (
    award_row,
    make_df,
    holding_row,
    recent_establishment_row,
    write_registers,
    write_rows,
)
from tests.small_country import ALFA, OLA, make_company_id
from tests.support import assert_same_rows, collect_rows
from tests.test_jobs import get_started_jobs

NORTHERN_SALES = Search(cause="sale", region=("county", "06"))


def publish_all_outputs(run):
    """Publish an edition and build the on-demand outputs."""
    refresh_publication(run)
    load_finished_jobs(run)
    jobs.export_events_csv(run, NORTHERN_SALES, "north")
    follow_ups.index_events(run)
    run.save("direct_foreign_share")


def read_output_rows(store, name):
    path, *_ = store.paths(name)
    if name.startswith(jobs.EXPORT_PREFIX):
        lines = [
            line
            for file in Path(path).glob("*.csv")
            for line in file.read_text().split("\n")
        ]
        return [(line,) for line in set(lines)]
    if name == follow_ups.SEARCH_INDEX:
        return follow_ups.open_search_index(store).find(Search()).collect()
    return store.read(name).collect()


def get_output_versions(run):
    return {name: run.store.version(name) for name in run.ledger.outputs}


@pytest.fixture(scope="module")
def first_edition(spark, tmp_path_factory):
    """Return the input and output paths of an edition where company 40, not 0, is sold in 2024."""
    base_dir = tmp_path_factory.mktemp("editions")
    owners = {make_company_id(0): OLA, make_company_id(40): ALFA}
    rows = [
        holding_row(2024, company_id, owner, 1) for company_id, owner in owners.items()
    ]
    for row in small_country.HOLDINGS:
        if row["income_year"] != 2024 or row["company_id"] not in owners:
            rows.append(row)
    input_dir = write_registers(
        base_dir / "in", **{**small_country.TABLES, "holdings": rows}
    )
    publish_all_outputs(Run.open(spark, input_dir, str(base_dir / "out")))
    return input_dir, base_dir / "out"


@pytest.fixture
def run(spark, first_edition, tmp_path, caplog):
    caplog.set_level(logging.INFO, "stakeline.plans.rebuild")
    input_dir, output_dir = first_edition
    return Run.open(
        spark, input_dir, str(shutil.copytree(output_dir, tmp_path / "out"))
    )


def test_ledger_records_source_lineage_of_outputs(run):
    sources = {
        name: set(entry["sources"]) for name, entry in run.ledger.outputs.items()
    }
    control_sources = {
        "holdings",
        "entity_snapshot",
        "entities_now",
        "listed_companies",
    }
    employment_sources = control_sources | {
        "establishment_snapshots",
        "establishments_now",
    }
    aid_sources = {"aid_awards", "code_labels"}
    publication_sources = RAW_TABLES.keys() - {
        "comparison_panel",
        "threshold_crossings",
    }
    assert (
        sources["tax_zones"]
        == sources["audit/zone_counts"]
        == {"municipalities", "zone_rules"}
    )
    assert sources["typed_awards"] == aid_sources
    assert (
        sources["refined_control_chain"]
        == sources["classified_changes"]
        == control_sources
    )
    assert (
        sources["report/company_documents"]
        == sources["report/employment_history"]
        == employment_sources
    )
    assert sources["report/events"] - control_sources == {
        "establishment_snapshots",
        *aid_sources,
    }
    assert sources["dashboard/map"] == sources["export/north"] == publication_sources


def test_incremental_revision_matches_full_rebuild(spark, run, country_dir, tmp_path):
    store = run.store
    output_names = list(run.ledger.outputs)
    partitions_before = {name: store.parts(name) for name in output_names}
    corrected_df = Registers(spark, country_dir).holdings().filter("income_year = 2024")
    assert (
        revise_report(run, 2024, corrected_df).filter("revision = 'added'").count() == 3
    )

    fresh_run = Run.open(spark, country_dir, str(tmp_path / "fresh"))
    publish_all_outputs(fresh_run)
    assert sorted(output_names) == sorted(fresh_run.ledger.outputs)
    for name in output_names:
        assert_same_rows(
            read_output_rows(store, name), read_output_rows(fresh_run.store, name)
        )

    def get_unchanged_years(name):
        return [
            partition[-4:]
            for partition, _ in sorted(
                partitions_before[name].items() & store.parts(name).items()
            )
        ]

    for name in ("classified_holdings", "stable_holders", "refined_control_chain"):
        assert get_unchanged_years(name) == ["2023", "2025"]
    assert get_unchanged_years("classified_changes") == [] and get_unchanged_years(
        "population_counts"
    ) == ["2025"]
    assert all(
        store.parts(name) == partitions_before[name]
        for name in ("legal_forms", "report/counties")
    )
    assert store.edition(1).parts("dashboard/map") == partitions_before["dashboard/map"]


def test_interrupted_refresh_publishes_nothing_and_resumes(
    spark, run, monkeypatch, caplog
):
    awards_df = make_df(
        spark,
        RAW_TABLES["aid_awards"],
        [award_row(n, make_company_id(0), "7") for n in (1, 2)],
    )
    versions_before = get_output_versions(run)

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(TableStore, "publish", fail_publish)
        refresh_publication(run, aid_awards=awards_df)
    assert get_started_jobs(caplog) == [
        "load_aid_awards",
        "build_report_events",
        "publish_dashboard",
        "index_events",
    ]
    assert (
        get_output_versions(run) == versions_before
        and run.store.editions.updates() == 1
    )

    assert refresh_publication(run) == 2
    assert get_started_jobs(caplog) == ["index_events", "export/events", "export/north"]
    assert (
        refresh_publication(run, aid_awards=awards_df.orderBy(-awards_df.award_id)) == 2
    )
    assert get_started_jobs(caplog) == []
    assert (
        get_output_versions(run)["population_counts"]
        == versions_before["population_counts"]
    )

    comparison_df = compare_editions(run.store).filter(
        f"company_id = '{make_company_id(0)}'"
    )
    assert collect_rows(
        comparison_df, "edition", "aid", "kpi_aid", "county_aid_share", "document_jobs"
    ) == [
        (1, 200, 200, 1.0, 30.0),
        (2, 14, 14, 1.0, 30.0),
    ]
    assert [
        ";14;Alfa Ab;" in line
        for _, line in collect_rows(comparison_df, "edition", "csv_line")
    ] == [
        False,
        True,
    ]
    with pytest.raises(PermissionError):
        run.store.edition(1).write("report/events", awards_df)


def test_malformed_delivery_preserves_edition_and_marks_downstream_outputs_stale(
    run, tmp_path
):
    write_rows(
        tmp_path / "new/aid_awards.parquet",
        "aid_awards",
        [award_row(1, make_company_id(0), "kr 5")],
    )
    path_args = [
        "--input",
        run.study.registers.folder.path,
        "--output",
        run.store.folder.path,
    ]
    versions_before = get_output_versions(run)
    with pytest.raises(Exception, match="cannot read amount"):
        cli.main(["publish", *path_args, "--delivery", str(tmp_path / "new")])
    assert get_output_versions(run) == versions_before

    # The history is built from events that do not include the delivery, so it must count as stale.
    run.take_up_inputs()
    jobs.employment_history(run)
    assert not run.ledger.is_fresh("report/employment_history")


def test_cli_searches_stored_index(run, capsys):
    cli.main(
        [
            "search",
            "--output",
            run.store.folder.path,
            "--text",
            "øst-f",
            "--sort",
            "aid",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        make_company_id(0) in stdout
        and make_company_id(1) not in stdout
        and "--after" not in stdout
    )


def test_delivery_overwrites_matching_dates_or_entire_register(
    spark, country_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    rows_by_register = {
        "establishments_now": [
            recent_establishment_row("E9", "2026-09-28", make_company_id(0))
        ],
        "listed_companies": [],
    }
    for register, rows in rows_by_register.items():
        deliveries.keep(store, register, make_df(spark, RAW_TABLES[register], rows))
    registers = Run.open(spark, country_dir, str(tmp_path)).study.registers
    snapshot_rows = collect_rows(
        registers.establishments_now(), "snapshot_date", "establishment_id"
    )
    assert [establishment_id for _, establishment_id in snapshot_rows] == [
        "E1",
        "E2",
        "E4",
        "E9",
    ]
    assert registers.parquet("listed_companies").isEmpty()

    with pytest.raises(ValueError, match="lacks the column"):
        deliveries.keep(store, "aid_awards", spark.range(1))
    with pytest.raises(ValueError, match="must be one of"):
        deliveries.keep(store, "awards", spark.range(1))
