"""Test filing validation, job flows and peer growth against hand-computed expected results."""

import pytest

from stakeline import Run, Settings, Study
from stakeline.operators import filings, job_changes
from stakeline.plans import follow_ups
from stakeline.settings import DEFAULT_SETTINGS
from tests.made_up import (
    archived_establishment_row,
    holding_row,
    recent_establishment_row,
    write_registers,
)
from tests.small_country import ALFA, NAMELESS, OLA, PER, make_company_id, parent
from tests.support import collect_rows


def make_sale_holdings(company_id):
    return [
        holding_row(2023, company_id, OLA, 1),
        holding_row(2024, company_id, ALFA, 1),
    ]


def make_workplace_snapshots(*establishments):
    """Build snapshot rows from each establishment's (parent, jobs) tuples for 2024 and 2026."""
    archived_rows, recent_rows = [], []
    for i, (before, after) in enumerate(establishments):
        archived_rows += [
            archived_establishment_row(str(i), str(day), *before)
            for day in DEFAULT_SETTINGS.archived_dates
            if before
        ]
        recent_rows += [
            recent_establishment_row(str(i), str(day), *after)
            for day in DEFAULT_SETTINGS.recent_dates
            if after
        ]
    return {"establishment_snapshots": archived_rows, "establishments_now": recent_rows}


def test_filing_errors_are_quarantined_and_propagated_to_subsidiaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(filings, "COPIES_PER_LOT", 2)
    rows = [
        *make_sale_holdings(make_company_id(0)),
        holding_row(2023, make_company_id(0), PER, "1,5"),
        *make_sale_holdings(make_company_id(3)),
    ]
    rows += [
        holding_row(year, make_company_id(n), parent(n - 1), 1)
        for year in (2023, 2024)
        for n in (1, 2)
    ]
    rows += [holding_row(2023, make_company_id(1), parent(0), 1)] * 4
    rows += [holding_row(2024, make_company_id(4), NAMELESS, -1)] * 2
    rows += [
        holding_row(2024, make_company_id(5), OLA, 0),
        holding_row(2024, make_company_id(6), parent(99), 1),
    ]
    run = Run.open(spark, write_registers(tmp_path, holdings=rows))
    assert collect_rows(follow_ups.audit_filings(run)) == [
        (2023, make_company_id(0), 2, 1, 0, 0, True, 1, make_company_id(0), None),
        (2023, make_company_id(1), 5, 0, 0, 4, True, 2, make_company_id(1), None),
        (2023, make_company_id(2), 1, 0, 0, 0, False, 2, make_company_id(1), None),
        (2023, make_company_id(3), 1, 0, 0, 0, False, 0, None, None),
        *[
            (2024, make_company_id(n), 1, 0, 0, 0, False, 0, None, n < 3)
            for n in range(4)
        ],
        (2024, make_company_id(4), 2, 2, 2, 1, True, 1, make_company_id(4), None),
        (2024, make_company_id(5), 1, 0, 0, 0, True, 1, make_company_id(5), None),
        (2024, make_company_id(6), 1, 0, 0, 0, False, 0, None, None),
    ]
    assert collect_rows(
        run.store.read("rows_to_review"), "company_id", "shares", "reasons"
    ) == [
        (make_company_id(0), "1,5", ["bad_shares"]),
        *[(make_company_id(1), "1", ["repeat"])] * 4,
        (make_company_id(4), "-1", ["bad_shares", "unidentified"]),
        (make_company_id(4), "-1", ["bad_shares", "unidentified", "repeat"]),
    ]
    assert collect_rows(run.store.read("audit/faulty_filings")) == [
        (2023, 4, 2, 0),
        (2024, 7, 2, 3),
    ]


@pytest.fixture(scope="module")
def employers(spark, tmp_path_factory):
    """Return a study with three sold companies and domestic peer candidates named for how they compare with A."""
    peer_jobs = {
        "half": (20, 30),
        "twice": (80, None),
        "small": (19, 99),
        "large": (81, 99),
    }
    peer_jobs |= dict.fromkeys(
        ["listed", "foreign in 2022", "other trade", "no filing"], (40, 99)
    )
    holdings = [
        *make_sale_holdings("A"),
        *make_sale_holdings("B"),
        *make_sale_holdings("empty"),
        holding_row(2022, "foreign in 2022", ALFA, 1),
    ]
    holdings += [
        holding_row(2024, name, OLA, 1) for name in peer_jobs if name != "no filing"
    ]
    industry_codes = dict.fromkeys(peer_jobs, "35.1") | {
        "A": "35.200",
        "other trade": "47.110",
    }
    snapshots = make_workplace_snapshots(
        (("A", 10), ("A", 16)),
        (("A", 10), ("A", 9, None, False)),
        (None, ("A", 7)),
        (("A", 5), None),
        ((None, 50), ("A", 8)),
        (("A", 15), ("B", 11)),
        (("B", 6), ("B", 6)),
        *[
            ((name, jobs_before), (name, jobs_after))
            for name, (jobs_before, jobs_after) in peer_jobs.items()
        ],
    )
    snapshots["establishments_now"].append(
        recent_establishment_row("late", "2026-09-28", "A", 5)
    )
    data_dir = write_registers(
        tmp_path_factory.mktemp("employers"),
        holdings=holdings,
        entity_snapshot=[
            {"company_id": name, "industry_code": industry_codes[name]}
            for name in industry_codes
        ],
        listed_companies=[("listed",)],
        **snapshots,
    )
    return Study.open(spark, data_dir)


def test_job_flows_reconcile_with_published_change(employers):
    assert collect_rows(employers.event_job_flows) == [
        (2024, "A", 40.0, 6.0, 10.0, 9.5, 5.0, 8.0, 15.0, 33.5),
        (2024, "B", 6.0, 0.0, 0.0, 0.0, 0.0, 11.0, 0.0, 17.0),
        (2024, "empty", *[0.0] * 8),
    ]
    mismatched_settings = Settings(archived_dates=DEFAULT_SETTINGS.archived_dates[1:])
    with pytest.raises(ValueError, match="as many snapshots"):
        job_changes.compute_job_flows(
            employers.events, employers.employment_snapshots, mismatched_settings
        )


def test_peers_are_domestic_unlisted_and_from_half_to_twice_the_size(employers):
    assert collect_rows(employers.peer_job_growth) == [
        (2024, "A", "35", 40.0, 33.5, 2, 12.0),
        (2024, "B", None, 6.0, 17.0, 0, None),
    ]
