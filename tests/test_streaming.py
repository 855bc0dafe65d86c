"""Tests for live tables: late-arriving data, corrections, and failure recovery."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from stakeline import TableStore
from stakeline.operators import holdings
from stakeline.streaming import tables
from stakeline.streaming.live_table import LiveTable, read_raw_stream
from tests.made_up import (
    archived_establishment_row,
    award_row,
    make_df,
    holding_row,
    write_rows,
)
from tests.small_country import ALFA, BRANCH, OLA
from tests.support import collect_rows, session_conf
from tests.test_skew import largest_task_share


@pytest.fixture
def inbox(spark, tmp_path):
    """Provide a factory returning a raw table's stream and a function that adds one file to it."""
    file_ids = count()
    (tmp_path / "inbox").mkdir()

    def open_stream(raw_table, files_per_batch=None):
        def write_file(*rows):
            write_rows(tmp_path / "unfinished.parquet", raw_table, rows)
            (tmp_path / "unfinished.parquet").rename(
                tmp_path / f"inbox/{next(file_ids)}.parquet"
            )

        return (
            read_raw_stream(spark, str(tmp_path / "inbox"), raw_table, files_per_batch),
            write_file,
        )

    return open_stream


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def forms(spark):
    return make_df(
        spark, "company_id string, legal_form string", [(BRANCH[0], "NUF"), ("A", "AS")]
    )


@pytest.fixture
def schemes(spark):
    return make_df(
        spark, "scheme_id string, scheme_name string", [("7000000552", "Relief")]
    )


def test_late_awards_update_monthly_totals(inbox, schemes, path):
    awards, write_file = inbox("aid_awards")
    assert tables.aid_totals(awards, schemes, path).read().count() == 0
    write_file(
        award_row(1, "A", "10,5"), award_row(2, None, "kr 5", award_date="31.02.2026")
    )
    tables.aid_totals(awards, schemes, path).catch_up()
    write_file(
        award_row(1, "A", "-0,5", award_date="28.2.2026", received_date="1.9.2027"),
        award_row(2, None, None, award_date=None, received_date=None),
        award_row(3, "A", "99", scheme_id="other"),
    )
    assert collect_rows(tables.aid_totals(awards, schemes, path).catch_up()) == [
        (None, "7000000552", None, 2, None, date(2026, 2, 3)),
        ("A", "7000000552", date(2026, 2, 1), 2, 10.0, date(2027, 9, 1)),
    ]


@pytest.mark.parametrize(
    "written", [False, True], ids=["before the write", "after the write"]
)
def test_failed_batch_retry_is_idempotent(inbox, schemes, path, monkeypatch, written):
    awards, write_file = inbox("aid_awards")
    table = tables.aid_totals(awards, schemes, path)
    table.merge_every = 2
    write_file(award_row(1, "A", "1"), award_row(2, "B", "5"))
    table.catch_up()
    original_upsert = LiveTable._upsert

    def failing_upsert(*args):
        if written:
            original_upsert(*args)
        raise OSError("stopped")

    write_file(award_row(3, "A", "2"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(LiveTable, "_upsert", failing_upsert)
        table.catch_up()
    assert collect_rows(table.catch_up(), "company_id", "aid") == [("A", 3), ("B", 5)]
    write_file(award_row(4, "A", "4"))
    assert collect_rows(table.catch_up(), "company_id", "awards", "aid") == [
        ("A", 3, 7),
        ("B", 1, 5),
    ]


def test_late_snapshot_does_not_overwrite_newer_snapshot(inbox, path):
    snapshots, write_file = inbox("establishment_snapshots", files_per_batch=1)
    write_file(
        archived_establishment_row(
            "E1", "2025-06-30", None, "7.5", has_employees="TRUE"
        )
    )
    write_file(
        archived_establishment_row("E1", "2024-07-01", "A", 5, "0201"),
        archived_establishment_row("E2", "2024-07-01", "B", "n/a"),
    )
    assert collect_rows(tables.latest_establishments(snapshots, path).catch_up()) == [
        ("E1", date(2024, 7, 1), date(2025, 6, 30), 2, None, None, True, 8),
        ("E2", date(2024, 7, 1), date(2024, 7, 1), 1, "B", None, True, None),
    ]


def test_late_snapshot_updates_stored_parent_changes(inbox, forms, path):
    snapshots, write_file = inbox("establishment_snapshots")
    table = tables.parent_changes(snapshots, forms, path)
    branch_id = BRANCH[0]
    write_file(
        archived_establishment_row("E1", "2024-01-01", "A"),
        archived_establishment_row("E1", "2024-05-01", branch_id),
    )
    assert collect_rows(table.catch_up(), "changed_on") == [(date(2024, 5, 1),)]
    write_file(
        archived_establishment_row("E1", "2024-02-01", None),
        archived_establishment_row("E1", "2024-03-01", branch_id),
        archived_establishment_row("E1", "2024-07-01", "A"),
        archived_establishment_row("E2", "2024-07-01", "A"),
    )
    assert collect_rows(table.catch_up()) == [
        ("E1", date(2024, 3, 1), date(2024, 1, 1), "A", branch_id, True),
        ("E1", date(2024, 7, 1), date(2024, 5, 1), branch_id, "A", False),
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "salted"])
def test_late_filing_can_create_foreign_majority(
    inbox, forms, path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(holdings, "MAX_BROADCAST_BYTES", broadcast_bytes)
    filings, write_file = inbox("holdings")
    table = tables.foreign_shares(filings, forms, path)
    write_file(
        holding_row(2023, "A", OLA, 50),
        holding_row(2023, "A", ALFA, 25),
        holding_row(2025, "A", OLA, "?"),
    )
    assert collect_rows(table.catch_up(), "is_majority") == [(False,), (False,)]
    write_file(holding_row(2023, "A", BRANCH, 25))
    assert collect_rows(table.catch_up()) == [
        (2023, "A", 3, 0, 100.0, 50.0, 0.5, True),
        (2025, "A", 1, 1, 0.0, 0.0, None, False),
    ]


def test_resumes_from_checkpoint_when_switching_between_broadcast_and_salted_joins(
    inbox, forms, path, monkeypatch
):
    filings, write_file = inbox("holdings")
    totals = []
    for broadcast_bytes in (2**20, 0, 0, 2**20):
        monkeypatch.setattr(holdings, "MAX_BROADCAST_BYTES", broadcast_bytes)
        write_file(
            holding_row(2024, "A", OLA, 4),
            *[holding_row(2024, "A", BRANCH, n) for n in (1, 2, 3)],
        )
        table = tables.foreign_shares(filings, forms, path)
        table.merge_every = 3
        totals += collect_rows(
            table.catch_up(), "holding_rows", "total_shares", "foreign_shares"
        )
    assert totals == [(4, 10, 6), (8, 20, 12), (12, 30, 18), (16, 40, 24)]


def test_salts_holder_key_that_becomes_hot_mid_stream(
    spark, inbox, forms, path, monkeypatch
):
    original_lookup = holdings.salted_lookup
    batch_stats = []

    def lookup_spy(*args):
        joined_df = original_lookup(*args)
        batch_stats.append((args[-1], largest_task_share(joined_df)))
        return joined_df

    monkeypatch.setattr(holdings, "salted_lookup", lookup_spy)
    monkeypatch.setattr(holdings, "MAX_BROADCAST_BYTES", 0)
    filings, write_file = inbox("holdings")
    uniform_rows = [
        holding_row(2024, "A", (f"{n:09}", None, "NO"), 1) for n in range(4000)
    ]
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_conf(spark, no_aqe_conf):
        query = tables.foreign_shares(filings, forms, path).start()
        for hot_row_count in (0, 2000):
            write_file(
                *uniform_rows,
                *[holding_row(2024, str(n), BRANCH, 1) for n in range(hot_row_count)],
            )
            query.processAllAvailable()
        query.stop()
    assert [hot_keys for hot_keys, _ in batch_stats] == [[], [BRANCH[0]]]
    assert max(share for _, share in batch_stats) < 0.1

    write_file(holding_row(2024, "A", BRANCH, 8000))
    resumed_df = tables.foreign_shares(filings, forms, path).catch_up()
    assert resumed_df.filter("is_majority").count() == 2001
    assert collect_rows(resumed_df.filter("company_id = 'A'"), "holding_rows") == [
        (8001,)
    ]


def test_retry_after_upsert_does_not_double_count_shares(
    inbox, forms, path, monkeypatch
):
    filings, write_file = inbox("holdings")
    table = tables.foreign_shares(filings, forms, path)
    original_upsert = LiveTable._upsert
    assert table.read().count() == 0

    def failing_upsert(*args):
        original_upsert(*args)
        raise OSError("stopped")

    write_file(holding_row(2024, "A", OLA, 3), holding_row(2024, "A", ALFA, 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(LiveTable, "_upsert", failing_upsert)
        table.catch_up()
    assert collect_rows(table.catch_up()) == [(2024, "A", 2, 0, 4.0, 1.0, 0.25, False)]


def test_compacts_small_batches_without_rewriting_large_batch(
    inbox, schemes, path, spark
):
    awards, write_file = inbox("aid_awards", files_per_batch=1)
    table = tables.aid_totals(awards, schemes, path)
    store = TableStore(spark, path)
    table.merge_every = 2
    write_file(*[award_row(n, str(n), "1") for n in range(20_000)])
    table.catch_up()
    large_batch_parts = store.parts("rows")
    for amount in ("2", "4", "8"):
        write_file(award_row(1, "7", amount))
    result_df = table.catch_up()
    assert (
        result_df.count(),
        collect_rows(result_df.filter("aid > 1"), "company_id", "aid"),
    ) == (20_000, [("7", 15)])
    assert (
        len(store.parts("rows")) == 3
        and large_batch_parts.items() <= store.parts("rows").items()
    )
