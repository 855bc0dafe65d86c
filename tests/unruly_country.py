"""Synthetic register data, randomly sampled from small value pools so edge cases occur often.

Every nullable field is sometimes null. The data includes duplicate IDs, negative amounts, and
empty, padded, quoted or non-Latin strings.
"""

from __future__ import annotations

import random
from itertools import cycle

from stakeline.settings import DEFAULT_SETTINGS
from tests import small_country
from tests.made_up import (
    archived_establishment_row,
    award_row,
    holding_row,
    recent_establishment_row,
)

NBSP = "\N{NO-BREAK SPACE}"
COMPANIES = [f"{number:09}" for number in range(400)] + ["1970", "77", ""]
NAMES = [
    *(None, "", " ", "-", "ООО МИР", 'A;"B"', "TWO\nLINES", "Große AG", "GROE A.G."),
    *(
        "KARI LIE",
        " kari  berg-ås",
        "KARI",
        "OLA LIE",
        "ØST HOLDING LTD",
        "ØST HOLDINGS LTD.",
    ),
]
COUNTRIES = [None, "", "NO", "NO", "NO", " nor ", "se", f"SE{NBSP}", "CH", "ZZ"]
SHARES = [
    None,
    "",
    "0",
    "1",
    "1",
    "2",
    "3",
    " 10 ",
    "1e2",
    "0.5",
    "-1",
    "1,5",
    "NaN",
    "5000000000",
]
FORMS = [None, "", "asa", "ASA", "NUF", "UTLA", *["AS"] * 14]
PLACES = [
    None,
    "",
    "0",
    "02",
    "0201",
    "0201",
    "0202",
    "0299",
    "0601",
    "0602",
    "2100",
    "9901",
]
HEADCOUNTS = [None, "", "0", "5", " 12 ", "7.5", "1e2", "-6", "5-9", "3000000000"]
INDUSTRIES = [None, "", "3", "35.200", "35.1", " 35", "47.110"]
SHARE_CLASSES = [None, "B", "ord", *["ORD"] * 14]
FLAGS = [None, "true", "true", "true", "True", " true", "false"]


def tables(seed: int) -> dict[str, list]:
    """Generate rows for all raw tables from the given seed, keyed by table name."""
    rng = random.Random(seed)
    return {
        **small_country.TABLES,
        **_generate_entity_tables(rng),
        **_generate_workplace_tables(rng),
        **_generate_shareholder_tables(rng),
        "aid_awards": _generate_awards(rng),
    }


def _generate_entity_tables(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    snapshot_rows = [
        {
            "company_id": company_id,
            "company_name": pick(NAMES),
            "legal_form": pick(FORMS),
            "municipality": pick(PLACES),
            "foreign_law_country_code": pick([None, None, "", "SE"]),
            "foreign_registration_number": pick([None, None, "1"]),
            "industry_code": INDUSTRIES[COMPANIES.index(company_id) % len(INDUSTRIES)],
        }
        for company_id in rng.sample(COMPANIES, 330)
    ]
    current_rows = [
        {
            "company_id": company_id,
            "company_name": pick(NAMES),
            "legal_form": pick([None, {"code": pick(FORMS)}]),
            "has_employees": pick([None, True, False]),
            "employees": pick([None, 0, 9]),
            "business_address": pick(
                [
                    None,
                    *[
                        {
                            "municipality": pick(PLACES),
                            "municipality_name": pick(NAMES[3:]),
                        }
                    ]
                    * 3,
                ]
            ),
        }
        for company_id in rng.sample(COMPANIES, 330)
    ]
    listed_rows = [(None,), *[(pick(COMPANIES),) for _ in range(8)] * 2]
    return {
        "entity_snapshot": snapshot_rows,
        "entities_now": current_rows,
        "listed_companies": listed_rows,
    }


def _generate_workplace_tables(rng: random.Random) -> dict[str, list]:
    pick = rng.choice
    archived_rows, recent_rows = [], []
    for establishment_id in map(str, range(500)):
        parent_ids = [None, pick(COMPANIES), *[pick(COMPANIES)] * 8]
        for snapshot_date in (
            DEFAULT_SETTINGS.dump_date,
            *DEFAULT_SETTINGS.archived_dates,
            DEFAULT_SETTINGS.year_end_date,
        ):
            values = pick(parent_ids), pick(HEADCOUNTS), pick(PLACES), pick(FLAGS)
            archived_rows.append(
                archived_establishment_row(
                    establishment_id, str(snapshot_date), *values
                )
            )
        for snapshot_date in (*DEFAULT_SETTINGS.recent_dates, "2026-12-31"):
            values = pick(parent_ids), pick([None, 0, 5, 40, -7]), pick(PLACES)
            recent_rows.append(
                recent_establishment_row(
                    establishment_id,
                    str(snapshot_date),
                    *values,
                    pick([None, True, True, False]),
                )
            )
    return {
        "establishment_snapshots": rng.sample(
            archived_rows, len(archived_rows) * 9 // 10
        ),
        "establishments_now": rng.sample(recent_rows, len(recent_rows) * 9 // 10),
    }


def _generate_shareholder_tables(rng: random.Random) -> dict[str, list]:
    pick = rng.choice

    def generate_holding() -> list:
        holder_id = pick(
            [None, " ", "1970", f" 1970{NBSP}", "1965", "77", *[pick(COMPANIES)] * 5]
        )
        return [holder_id, pick(NAMES), pick(COUNTRIES), pick(SHARES)]

    # A negative holding puts both a domestic parent and the combined foreign holders above 50%.
    shares_by_holder = {
        small_country.TRUST_ONE: 2,
        small_country.ALFA: 1,
        small_country.OLA: -2,
    }
    rows = [
        holding_row(2024, "overdrawn", *holding) for holding in shares_by_holder.items()
    ]
    for company_id in COMPANIES[20:]:
        holdings = [generate_holding() for _ in range(pick([1, 1, 2, 3, 6]))]
        for year in range(2022, 2027):
            for holding in holdings:
                mutation_draw = rng.random()
                if mutation_draw < 0.15:
                    holding[:] = generate_holding()
                elif mutation_draw < 0.4:
                    holding[2] = pick(COUNTRIES)
                rows += [
                    holding_row(year, company_id, tuple(holding[:3]), holding[3])
                ] * pick([0, 2, *[1] * 14])
    estimates = [None, 0.0, 0.5, 1.0, float("nan"), float("inf")]
    sampled_keys = [
        (row["company_id"], row["income_year"], row["holder_id"]) for row in rows[::2]
    ]
    return {
        "holdings": [
            {**row, "share_class": share_class}
            for row, share_class in zip(rows, cycle(SHARE_CLASSES))
        ],
        "comparison_panel": [(*key[:2], pick(estimates)) for key in sampled_keys],
        "threshold_crossings": [
            (*key, pick([None, "t_0500", "t_0500"]), pick([None, "up", "down"]))
            for key in sampled_keys
        ],
    }


def _generate_awards(rng: random.Random) -> list[dict]:
    pick = rng.choice
    dates = [None, "", " ", "1.2.2026", " 29.02.2024 "]
    amounts = [None, " ", "0,5", "-2.25", "1e3"]
    rows = []
    for _ in range(700):
        scheme_id = pick([None, "other", "7000000114", *DEFAULT_SETTINGS.aid_schemes])
        is_loaded = scheme_id not in (None, "other")
        award_date = pick(dates if is_loaded else [*dates, "31.02.2026", "2026-02-01"])
        amount = pick(amounts if is_loaded else [*amounts, "kr 5", "1.000,5"])
        rows.append(
            award_row(
                pick([1, 2]),
                pick([None, *COMPANIES]),
                amount,
                scheme_id,
                award_date,
                pick(dates),
            )
        )
    return rows
