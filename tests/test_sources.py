"""Tests for readers, the table store and the checkpoint directory. All test data is synthetic."""

import csv
import gzip
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stakeline import Registers, Study, TableStore
from stakeline.sources import readers, schemas, scratch
from tests.made_up import make_df, write_registers, write_rows
from tests.support import collect_rows, session_conf

EDGE_CASE_TEXTS = [
    'Å "sa"; så',
    " padded ",
    "two\nlines",
    "back\\slash\\",
    '"',
    "Мир",
    "#1",
]
EDGE_CASE_TEXTS += ["long " * 2000, "A\r\nB", "ends in a break\r\n"]


def write_csv(path, header, rows, encoding="utf-8", **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(path, "wt", encoding=encoding, newline="") as file:
        csv.writer(file, **dialect).writerows([header, *rows])


def write_json(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(json.dumps(records, ensure_ascii=False, indent=1).encode())
    )


def columns(schema):
    return [field.split()[0] for field in schema.split(",")]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_holdings_reader_preserves_text_and_infers_year_from_path(
    spark, tmp_path, encoding, line_end
):
    rows = [("007", None, "0170", name, None, " se", "1e3") for name in EDGE_CASE_TEXTS]
    for name in ("holders_2024.csv", "2025/part.csv"):
        path = tmp_path / "holdings.csv" / name
        header = columns(schemas.HOLDINGS_DELIVERY)
        write_csv(path, header, rows, encoding, delimiter=";", lineterminator=line_end)
    holdings_df = Registers(spark, str(tmp_path)).holdings()
    assert collect_rows(holdings_df) == [
        (year, *row) for year in (2024, 2025) for row in sorted(rows)
    ]


def test_single_line_holdings_are_splittable_and_fail_on_malformed_rows(
    spark, tmp_path
):
    header = columns(schemas.HOLDINGS_DELIVERY)
    path = tmp_path / "holdings.csv" / "2024.csv"
    rows = [(f"{n:09}", None, "1970", 'A "B"; C', None, "NO", "1") for n in range(2000)]
    write_csv(path, header, rows, delimiter=";")
    registers = Registers(spark, str(tmp_path), single_line_holdings=True)
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        holdings_df = registers.holdings()
        assert holdings_df.rdd.getNumPartitions() > 50
        assert collect_rows(holdings_df) == [(2024, *row) for row in rows]

    write_csv(
        path,
        header,
        [*rows, ("007", None, "1970", "A\nB", None, "NO", "1")],
        delimiter=";",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        registers.holdings().select("company_id").collect()


def test_rejects_duplicate_deliveries_for_same_year(spark, tmp_path):
    for name in ("2024.csv", "2024_corrected.csv"):
        write_csv(tmp_path / "holdings.csv" / name, ["company_id"], [])
    with pytest.raises(ValueError, match="of its own"):
        Registers(spark, str(tmp_path)).holdings()


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    header = columns(schemas.HOLDINGS_DELIVERY)[::-1]
    write_csv(tmp_path / "2024.csv", header, [header], delimiter=";")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        readers.read_holdings_csv(spark, {2024: str(tmp_path / "2024.csv")}).collect()


def test_reads_utf16_csv_with_all_fields_quoted(spark, tmp_path):
    fields = "012", "", "7", "1.2.2026", "", "1,5"
    rows = [
        (award_id, *fields, remark) for award_id, remark in enumerate(EDGE_CASE_TEXTS)
    ]
    header = columns(schemas.AID_AWARDS)
    path = tmp_path / "aid_awards.csv"
    write_csv(path, header, rows, "utf-16", delimiter=";", quoting=csv.QUOTE_ALL)
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert collect_rows(Registers(spark, str(tmp_path)).aid_awards()) == expected


def test_json_ignores_unknown_fields_and_keeps_incomplete_records(spark, tmp_path):
    records = [
        {
            "company_id": "001",
            "company_name": ' "Ø" ',
            "legal_form": {"code": "AS", "since": 1},
        },
        {"company_id": "002", "business_address": None, "links": [{"rel": "self"}]},
    ]
    write_json(tmp_path / "entities_now.json" / "part.json.gz", records)
    entities_df = Registers(spark, str(tmp_path)).entities_now()
    assert collect_rows(
        entities_df, "company_id", "company_name", "legal_form.code"
    ) == [
        ("001", ' "Ø" ', "AS"),
        ("002", None, None),
    ]


def test_maps_norwegian_source_field_names(spark, tmp_path):
    header = [
        "Orgnr",
        "Selskap",
        "Navn aksjonær",
        "Fødselsår/orgnr",
        "Landkode",
        "Antall aksjer",
    ]
    row = ["001", "FIRM", "KARI", "1970", "NOR", "5"]
    write_csv(tmp_path / "holdings.csv" / "2024.csv", header, [row], delimiter=";")
    header = [
        "organisasjonsnummer",
        "a.b",
        "antallAnsatte",
        "harRegistrertAntallAnsatte",
    ]
    dump_path = tmp_path / "establishment_dump.csv" / "dump.csv.gz"
    write_csv(dump_path, [*header, "overordnetEnhet"], [["E1", "", "7", "true", "001"]])
    establishment = {
        "overordnetEnhet": "001",
        "beliggenhetsadresse": {"kommunenummer": "0301"},
    }
    write_json(
        tmp_path / "establishments_now.json" / "all_2026-06-30.json.gz", [establishment]
    )

    registers = Registers(spark, str(tmp_path), schemas.NORWEGIAN_FIELD_NAMES)
    assert collect_rows(registers.holdings()) == [
        (2024, "001", None, "1970", "KARI", None, "NOR", "5")
    ]
    dump_df = registers.establishment_dump(date(2024, 7, 1))
    assert collect_rows(dump_df, "company_id", "employees") == [("001", "7")]
    current_df = registers.establishments_now()
    assert collect_rows(
        current_df, "snapshot_date", "company_id", "site_address.municipality"
    ) == [(date(2026, 6, 30), "001", "0301")]


def test_schema_validation_accepts_partition_columns_and_rejects_empty_directory(
    spark, tmp_path
):
    partition_dir = tmp_path / "ny leveranse" / "income_year=2024"
    partition_dir.mkdir(parents=True)
    with pytest.raises(ValueError, match="lacks the column"):
        readers.read_parquet(spark, schemas.COMPARISON_PANEL, str(partition_dir.parent))
    pq.write_table(
        pa.table({"company_id": ["A"], "share_foreign": [0.5]}),
        partition_dir / "100% [1].pq",
    )
    panel_df = readers.read_parquet(
        spark, schemas.COMPARISON_PANEL, str(partition_dir.parent)
    )
    assert collect_rows(panel_df, "company_id", "income_year", "share_foreign") == [
        ("A", 2024, 0.5)
    ]


def test_opening_and_validating_registers_triggers_no_spark_jobs(spark, country_dir):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    study = Study.open(spark, country_dir)
    assert (
        study.holdings.columns
        and study.company_directory.columns
        and study.tax_zones.columns
    )
    assert scheduler.numTotalJobs() == jobs_before


def test_parquet_files_are_read_as_one_table_and_must_have_every_column(
    spark, tmp_path
):
    paths = [str(tmp_path / f"{year}.parquet") for year in (2024, 2025, 2026)]
    write_rows(Path(paths[0]), "comparison_panel", [("A", 2024, 0.5)])
    write_rows(Path(paths[1]), "comparison_panel", [("A", 2025, None)])
    pq.write_table(pa.table({"company_id": ["A"]}), paths[2])
    assert (
        readers.read_parquet(spark, schemas.COMPARISON_PANEL, *paths[:2]).count() == 2
    )
    with pytest.raises(
        ValueError, match="lacks the column.* income_year, share_foreign"
    ):
        readers.read_parquet(spark, schemas.COMPARISON_PANEL, *paths)


def test_reads_year_partitioned_parquet_with_column_mapping(spark, tmp_path):
    partition_dir = tmp_path / "comparison_panel.parquet" / "income_year=2024"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"org": ["007"], "share_foreign": [0.5]}),
        partition_dir / "part.parquet",
    )
    registers = Registers(
        spark, str(tmp_path), {"comparison_panel.parquet": {"company_id": "org"}}
    )
    assert collect_rows(registers.parquet("comparison_panel")) == [("007", 2024, 0.5)]


def test_fingerprints_change_only_for_modified_registers(spark, tmp_path):
    input_dir = tmp_path / "my registers"
    registers = Registers(spark, write_registers(input_dir))
    before = registers.fingerprints()
    (input_dir / "notes.txt").write_text("not an input")
    assert (
        registers.fingerprints() == before
        and before.keys() == schemas.RAW_TABLES.keys()
    )
    write_rows(input_dir / "listed_companies.parquet", "listed_companies", [("A",)])
    write_csv(input_dir / "holdings.csv" / "2024" / "part.csv", ["company_id"], [])
    changed = dict(registers.fingerprints().items() - before.items())
    assert changed.keys() == {"listed_companies", "holdings"}


def test_draft_commits_multiple_tables_atomically(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("old", spark.range(1))
    store.draft("abandoned").write("old", spark.range(9))
    draft = store.draft("released")
    assert draft.read("old").count() == 1
    assert [draft.write(name, spark.range(2)).count() for name in ("old", "new")] == [
        2,
        2,
    ]
    assert store.read("old").count() == 1 and not store.version("new")
    store.folder.create_text("released")
    assert [store.read(name).count() for name in ("old", "new")] == [2, 2]


def test_patches_upsert_and_delete_rows_until_partition_is_overwritten(spark, tmp_path):
    def make_panel_df(*rows):
        return make_df(spark, "income_year int, company_id string, shares int", rows)

    store = TableStore(spark, str(tmp_path))
    unchanged_row = (2023, "A", 1)
    store.write(
        "panel",
        make_panel_df(unchanged_row, (2024, "A", 1), (2024, "A", 2), (2024, "B", 1)),
        by_year=True,
    )
    upserts_df = make_panel_df((2024, "A", 3), (2025, "C", 3), (2025, "D", 3))
    store.patch("panel", upserts_df, upserts_df)
    store.patch("panel", make_panel_df((2024, "B", 0), (2025, "D", 0)), make_panel_df())
    assert collect_rows(store.read("panel")) == [
        unchanged_row,
        (2024, "A", 3),
        (2025, "C", 3),
    ]
    overwritten_df = store.write_year("panel", make_panel_df((2024, "B", 4)), 2024)
    assert collect_rows(overwritten_df) == [
        unchanged_row,
        (2024, "B", 4),
        (2025, "C", 3),
    ]


def test_store_overwrites_full_table_or_single_year_partition(spark, tmp_path):
    def make_panel_df(*rows):
        return make_df(spark, "income_year int, company_id string", rows)

    store = TableStore(spark, str(tmp_path))
    store.write("panel", make_panel_df((2022, "old")), by_year=True)
    store.write("panel", make_panel_df((2023, "A"), (2024, "B")), by_year=True)
    overwritten_df = store.write_year(
        "panel", make_panel_df((2024, "C"), (2023, "other year")), 2024
    )
    assert collect_rows(overwritten_df) == [(2023, "A"), (2024, "C")]
    assert collect_rows(store.write_year("panel", make_panel_df(), 2024)) == [
        (2023, "A")
    ]
    assert store.write("empty", make_panel_df(), by_year=True).columns == [
        "income_year",
        "company_id",
    ]


def test_failed_write_leaves_table_intact_and_old_versions_stay_readable(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    first_version_df = store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers", spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL")
        )
    assert store.read("numbers").count() == 3
    assert store.write("numbers", spark.range(5)).count() == 5
    assert first_version_df.count() == 3


def test_progress_record_returns_latest_update(spark, tmp_path):
    progress = TableStore(spark, str(tmp_path)).progress
    assert progress.read() == {}
    for number in range(1, 20):
        progress.update(number=number)
        assert (progress.updates(), progress.read()) == (number, {"number": number})


def test_store_does_not_read_uncommitted_table(spark, tmp_path):
    write_rows(tmp_path / "half" / "part.parquet", "listed_companies", [("A",)])
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read("half")


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/", "a/*"])
def test_store_never_writes_outside_table_directory(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a table name"):
        TableStore(spark, str(tmp_path)).write(name, spark.range(1))


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    root = scratch.get_checkpoint_root(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(root in path for path in materialized_df.inputFiles())


def test_checkpoint_directory_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_checkpoint_directory_falls_back_to_env_var_then_warehouse(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "warehouse"}
    )
    monkeypatch.setenv(scratch.LOCAL_CHECKPOINT_DIR_ENV_VAR, "chosen")
    assert scratch.get_checkpoint_root(session) == "chosen"
    monkeypatch.delenv(scratch.LOCAL_CHECKPOINT_DIR_ENV_VAR)
    assert scratch.get_checkpoint_root(session) == "warehouse"
