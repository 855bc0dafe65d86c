"""End-to-end pipeline runs: outputs, resuming after failure, and adding a year."""

import csv
import io
import json
import logging
import shutil
from pathlib import Path

import pytest

from stakeline import Run, Search, Settings, Study, TableStore, cli, rebuild
from stakeline.plans import jobs
from stakeline.plans.publication import revise_report
from stakeline.plans.rebuild import load_finished_jobs
from stakeline.plans.run import REPORT_SECTIONS
from stakeline.queries import sql
from stakeline.sources.schemas import HOLDINGS
from tests import small_country
from tests.made_up import write_registers
from tests.small_country import ALFA, OLA, make_company_id
from tests.support import collect_rows, session_conf

EXPECTED_TOTALS = (11, 200, 1, 30, 2, 130, 1000, 39, 30.0, 130.0)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def list_current_files(table_dir):
    """List a table's current part files without using the library, as an external reader would."""
    latest_manifest = max(
        (table_dir / "_current").glob("*.json"), key=lambda path: int(path.stem)
    )
    (data_dir,) = json.loads(latest_manifest.read_text())["parts"].values()
    return sorted((table_dir / Path(data_dir).name).glob("part-*"))


def read_json_lines(table_dir):
    contents = [file.read_text("utf-8") for file in list_current_files(table_dir)]
    return [json.loads(line) for content in contents for line in content.splitlines()]


def get_started_jobs(caplog):
    start_messages = [
        message for message in caplog.messages if message.startswith("running ")
    ]
    caplog.clear()
    return [message.removeprefix("running ") for message in start_messages]


@pytest.fixture(scope="module")
def rebuilt(spark, country_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    assert collect_rows(rebuild(Run.open(spark, country_dir, str(output_dir)))) == [
        EXPECTED_TOTALS
    ]
    return output_dir


@pytest.fixture
def copied(rebuilt, tmp_path):
    """Return a copy of a completed run's output directory that a test can modify."""
    return shutil.copytree(rebuilt, tmp_path / "output")


def test_report_has_all_sections_with_explicit_nulls_and_unescaped_unicode(rebuilt):
    sections = {path.name for path in (rebuilt / "report").iterdir()}
    assert sections == set(REPORT_SECTIONS) - {"company_documents"}
    events = {
        event["company_id"]: event
        for event in read_json_lines(rebuilt / "report/events")
    }
    assert events[make_company_id(2)]["aid"] is None
    assert "Øst-Fisk" in "".join(
        path.read_text("utf-8") for path in get_file_mtimes(rebuilt / "report")
    )


def test_report_omits_holder_keys_and_masks_person_names(rebuilt):
    report_text = "".join(
        path.read_text("utf-8") for path in get_file_mtimes(rebuilt / "report")
    )
    assert "|" not in report_text
    person_events = [
        event
        for event in read_json_lines(rebuilt / "report/events")
        if event["owner_is_person"]
    ]
    assert {event["owner_label"] for event in person_events} == {"K.N.L. f. 1970"}


def test_jobs_write_audit_reports(rebuilt):
    audit = {path.name: read_json_lines(path) for path in (rebuilt / "audit").iterdir()}
    assert [rule["rule_name"] for rule in audit["unmatched_zone_rules"]] == ["BORTE"]
    assert audit["snapshot_counts"] == [{"entities": 47, "establishments": 1}]
    assert sorted(row["awards"] for row in audit["awards_per_scheme"]) == [1, 3]
    assert [tuple(row.values()) for row in audit["report_totals"]] == [
        EXPECTED_TOTALS[:8]
    ]
    assert sorted(row["cohort_jobs"] for row in audit["employment_totals"]) == [
        5,
        20,
        30,
    ]


def test_concurrent_jobs_record_only_their_own_outputs(spark, country_dir, rebuilt):
    recorded_jobs = Run.open(spark, country_dir, str(rebuilt)).ledger.jobs
    expected = {
        "build_tax_zones": [
            "audit/unmatched_zone_rules",
            "audit/zone_counts",
            "tax_zones",
        ],
        "basic_control_result": [
            "basic_control_result",
            "basic_control_transitions",
            "classified_holdings",
            "listed_ids",
        ],
        "control_change_causes": [
            "classified_changes",
            "company_employment",
            "refined_control_chain",
            "stable_holders",
        ],
    }
    assert {name: recorded_jobs[name]["outputs"] for name in expected} == expected


def test_rerun_does_not_rewrite_outputs(spark, country_dir, rebuilt):
    mtimes_before = get_file_mtimes(rebuilt)
    assert collect_rows(rebuild(Run.open(spark, country_dir, str(rebuilt)))) == [
        EXPECTED_TOTALS
    ]
    assert get_file_mtimes(rebuilt) == mtimes_before


def test_employment_history_reads_cohort_from_report_without_rewriting_events(
    spark, copied, tmp_path
):
    history_dir = copied / "report/employment_history"
    history_before = read_json_lines(history_dir)
    event_mtimes = get_file_mtimes(copied / "report/events")
    empty_holdings_dir = write_registers(
        tmp_path, **{**small_country.TABLES, "holdings": []}
    )
    jobs.employment_history(Run.open(spark, empty_holdings_dir, str(copied)))
    assert sorted(read_json_lines(history_dir), key=str) == sorted(
        history_before, key=str
    )
    assert get_file_mtimes(copied / "report/events") == event_mtimes


def test_interrupted_run_resumes_from_failed_job(
    spark, country_dir, tmp_path, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, "stakeline.plans.rebuild")
    original_write = TableStore.write_years

    def fail_after_partial_chain_write(store, name, df, *args, **kwargs):
        if name != "refined_control_chain":
            return original_write(store, name, df, *args, **kwargs)
        original_write(store, name, df.limit(5), *args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(TableStore, "write_years", fail_after_partial_chain_write)
        rebuild(Run.open(spark, country_dir, str(tmp_path)))
    assert get_started_jobs(caplog)[-1] == "control_change_causes"
    mtimes_before = get_file_mtimes(tmp_path / "basic_control_result")

    assert collect_rows(rebuild(Run.open(spark, country_dir, str(tmp_path)))) == [
        EXPECTED_TOTALS
    ]
    assert get_started_jobs(caplog) == [
        "control_change_causes",
        "load_aid_awards",
        "build_report_events",
        "employment_history",
    ]
    assert get_file_mtimes(tmp_path / "basic_control_result") == mtimes_before


def test_changed_settings_or_corrupt_outputs_invalidate_finished_jobs(
    spark, country_dir, copied
):
    def count_finished_jobs(**settings):
        study = Study.open(spark, country_dir, Settings(**settings))
        return len(load_finished_jobs(Run(study, str(copied))))

    assert count_finished_jobs() == 8
    assert count_finished_jobs(max_chain_depth=3) == 0
    next(iter(get_file_mtimes(copied / "typed_awards"))).write_bytes(b"")
    assert count_finished_jobs() == 7
    TableStore(spark, str(copied)).write("tax_zones", spark.range(1))
    assert load_finished_jobs(Run.open(spark, country_dir, str(copied))) == [
        "load_register_snapshots",
        "direct_foreign_shift",
        "basic_control_result",
        "control_change_causes",
        "build_report_events",
        "employment_history",
    ]
    assert collect_rows(rebuild(Run.open(spark, country_dir, str(copied)))) == [
        EXPECTED_TOTALS
    ]
    assert count_finished_jobs() == 8


def test_malformed_aid_export_does_not_overwrite_stored_awards(
    spark, rebuilt, tmp_path
):
    malformed_awards = [{**small_country.AID_AWARDS[0], "amount": "kr 5"}]
    data_dir = write_registers(
        tmp_path, **{**small_country.TABLES, "aid_awards": malformed_awards}
    )
    run = Run.open(spark, data_dir, str(rebuilt))
    with pytest.raises(Exception, match="cannot read amount"):
        jobs.load_aid_awards(run)
    assert run.store.read("typed_awards").count() == 4


def test_aid_totals_are_unchanged_by_load_when_scheme_has_no_label(spark, tmp_path):
    labels = [
        row for row in small_country.TABLES["code_labels"] if row[0] != "7000000552"
    ]
    data_dir = write_registers(
        tmp_path, **{**small_country.TABLES, "code_labels": labels}
    )
    run = Run.open(spark, data_dir)
    jobs.load_aid_awards(run)
    for study in (run.study, Study.open(spark, data_dir)):
        assert collect_rows(study.aid_by_recipient) == [
            (make_company_id(0), 2, 200.5),
            (make_company_id(3), 1, 800.0),
        ]


def test_every_exported_csv_file_is_spreadsheet_compatible(spark, country, tmp_path):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines_df = jobs.export_events_csv(Run(country, str(tmp_path)))
    files = list_current_files(tmp_path / "export/events")
    assert len(files) > 1
    records = []
    for file in files:
        content = file.read_bytes()
        assert content.startswith(b"\xef\xbb\xbfincome_year;")
        assert content.count(b"\n") == content.count(b"\r\n")
        header, *rows = csv.reader(
            io.StringIO(content.decode("utf-8-sig")), delimiter=";"
        )
        assert {len(row) for row in (header, *rows)} == {23}
        records += rows
    assert [(int(row[0]), row[2]) for row in records] == collect_rows(
        lines_df, "income_year", "company_id"
    )
    assert collect_rows(lines_df)[0][2] == (
        '2024;Sold;900000000;"Øst-Fisk ""A;S""";0601;Nord-Dal;Nord;V;0 %;I/Ia;20;5;30;50;200;'
        "Alfa Ab;selskap;Sverige;SE;100;;;0"
    )


def test_empty_search_result_exports_header_only(country, tmp_path):
    jobs.export_events_csv(
        Run(country, str(tmp_path)), Search(text="no such firm"), "nothing"
    )
    (file,) = list_current_files(tmp_path / "export/nothing")
    assert file.suffix == ".csv"
    assert file.read_bytes().endswith(b";depth\r\n")


def test_cli_runs_job_with_settings_file(spark, country_dir, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"year_end_date": "2024-09-29", "income_years": [2024]}')
    path_args = ["--input", country_dir, "--output", str(tmp_path / "out")]
    cli.main(
        ["job", "load_register_snapshots", *path_args, "--settings", str(settings_path)]
    )
    assert (
        read_json_lines(tmp_path / "out/audit/snapshot_counts")[0]["establishments"]
        == 3
    )


def test_cli_lists_and_runs_queries(spark, country_dir, capsys):
    cli.main(["list"])
    assert "cause_by_locus" in capsys.readouterr().out
    cli.main(["query", "aid_by_recipient", "--input", country_dir])
    assert "200.5" in capsys.readouterr().out
