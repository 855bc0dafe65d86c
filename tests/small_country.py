"""Synthetic national registers with one company per control or change-of-control scenario.

Holdings change only between 2023 and 2024, except for company 40, which is sold in 2025.
"""

from __future__ import annotations

from tests.made_up import (
    Holder,
    archived_establishment_row,
    award_row,
    holding_row,
    recent_establishment_row,
)

KARI = ("1970", "KARI NORD-LIE", "NO")
KARI_ABROAD = ("1970", "KARI NORD-LIE", "CH")
KARI_SERIAL = ("X00002", "KARI NORD-LIE", "CH")
KARI_RENAMED = ("1970", "Kari Lie", "NO")
OLA = ("1965", "OLA BERG", "NO")
PER = ("1980", "PER DAL", "NOR")
ALFA = ("X00001", "ALFA AB", "SE")
BETA = (None, "Beta-Invest Ltd.", "GB")
GAMMA = ("800000001", "GAMMA GMBH", "NO")
TRUST_ONE = ("800000002", "TRUST ONE", "NO")
TRUST_TWO = ("800000003", "TRUST TWO", "NO")
PUBLIC = ("800000004", "PUB ASA", "NO")
BRANCH = ("800000006", "DELTA NUF", "NO")
ESTATE = (None, "HANSEN ESTATE", None)
NAMELESS = (None, None, "SE")


def make_company_id(number: int) -> str:
    """Return the company ID for a test company number."""
    return str(900_000_000 + number)


def parent(number: int) -> Holder:
    """Return the shareholder tuple for a test company number."""
    return make_company_id(number), f"FIRM {number}", "NO"


# Shares by holder for each year from 2023; the last entry carries forward to later years.
OWNERSHIP: dict[int, list[dict[Holder, int]]] = {
    0: [{OLA: 100}, {ALFA: 100}],
    1: [{KARI: 100}, {KARI_ABROAD: 100}],
    2: [{parent(0): 100}],
    3: [{ALFA: 100}],
    4: [{OLA: 100}, {parent(3): 100}],
    5: [{parent(4): 100}],
    6: [{KARI: 60, OLA: 40}, {KARI_ABROAD: 80, OLA: 20}],
    7: [{ALFA: 40, OLA: 30, PER: 30}, {ALFA: 60, OLA: 20, PER: 20}],
    8: [{OLA: 100}, {ALFA: 50, OLA: 50}],
    9: [{OLA: 100}, {OLA: 40, ALFA: 30, BETA: 30}],
    10: [{OLA: 100}, {GAMMA: 100}],
    11: [{KARI: 100}, {KARI_SERIAL: 100}],
    12: [{KARI: 600, OLA: 400}, {KARI_ABROAD: 604, OLA: 396}],
    13: [{KARI: 600, OLA: 400}, {KARI_ABROAD: 605, OLA: 395}],
    14: [{OLA: 100}, {NAMELESS: 100}],
    15: [{parent(16): 100}],
    16: [{parent(15): 100}],
    17: [{parent(17): 60, OLA: 40}],
    18: [{OLA: 100}, {ALFA: 100}],
    19: [{parent(18): 100}],
    20: [{OLA: 100}, {ALFA: 100}],
    21: [{TRUST_ONE: 100}],
    22: [{PUBLIC: 100}],
    23: [{TRUST_ONE: 50, TRUST_TWO: 50}],
    24: [{parent(23): 100}],
    25: [{ESTATE: 100}],
    26: [{BETA: 100}, {OLA: 100}],
    27: [{}, {ALFA: 100}],
    28: [{parent(3): 100}],
    **{number: [{parent(number - 1): 100}] for number in range(29, 39)},
    39: [{OLA: 0}],
    40: [{OLA: 100}, {OLA: 100}, {BRANCH: 100}],
    41: [{ALFA: 17, BETA: 28, GAMMA: 5, OLA: 50}],
    42: [{KARI: 30, KARI_RENAMED: 30, OLA: 40}],
}

FORMS = {
    make_company_id(18): "ASA",
    "800000001": "UTLA",
    "800000002": "STI",
    "800000003": "STI",
    "800000004": "ASA",
    "800000005": "UTLA",
}
FOREIGN_ENTITIES = {
    "800000001": ("GAMMA GMBH", "DE"),
    "800000005": ("BETA INVEST LTD", "GB"),
}

HOLDINGS = [
    holding_row(year, make_company_id(number), holder, shares)
    for number, snapshots in OWNERSHIP.items()
    for year_index, year in enumerate((2023, 2024, 2025))
    for holder, shares in snapshots[min(year_index, len(snapshots) - 1)].items()
]

# Company 7 is missing from all business registers; company 9 is based outside the known counties.
ENTITY_SNAPSHOT = [
    {
        "company_id": make_company_id(number),
        "company_name": f"FIRM {number}",
        "legal_form": FORMS.get(make_company_id(number), "AS"),
        "municipality": {1: "0602", 9: "2100"}.get(number, "0201"),
    }
    for number in OWNERSHIP
    if number != 7
] + [
    {
        "company_id": company_id,
        "legal_form": legal_form,
        "company_name": FOREIGN_ENTITIES.get(company_id, (None, None))[0],
        "foreign_law_country_code": FOREIGN_ENTITIES.get(company_id, (None, None))[1],
    }
    for company_id, legal_form in FORMS.items()
    if company_id.startswith("8")
]

ENTITIES_NOW = [
    {
        "company_id": make_company_id(0),
        "company_name": 'ØST-FISK "A;S"',
        "has_employees": True,
        "employees": 30,
        "business_address": {"municipality": "0601", "municipality_name": "NORD-DAL"},
    },
    {
        "company_id": make_company_id(3),
        "has_employees": True,
        "business_address": {"municipality": "0201", "municipality_name": "STORBY"},
    },
    {"company_id": "800000006", "legal_form": {"code": "NUF"}},
]

# Company 0 has establishments in two zones and one with no address; company 3 has no control event.
ESTABLISHMENT_SNAPSHOTS = [
    archived_establishment_row("E1", "2024-07-01", make_company_id(0), 10, "0601"),
    archived_establishment_row("E1", "2024-07-02", make_company_id(0), 10, "0601"),
    archived_establishment_row(
        "E1", "2024-09-29", make_company_id(0), 15, "0601", has_employees="True"
    ),
    archived_establishment_row("E1", "2025-06-30", make_company_id(0), 10, "0601"),
    archived_establishment_row("E1", "2025-12-31", "800000006", 10, "0601"),
    archived_establishment_row("E3", "2024-07-02", make_company_id(0), 7, None),
    archived_establishment_row("E3", "2024-09-29", make_company_id(0), 8, None),
    archived_establishment_row("E4", "2024-07-02", make_company_id(3), 100, "0201"),
    archived_establishment_row("E4", "2024-09-29", make_company_id(3), 100, "0201"),
    archived_establishment_row("E4", "2025-06-30", make_company_id(3), 100, "0201"),
    archived_establishment_row("E4", "2025-09-30", make_company_id(3), 100, "0201"),
    archived_establishment_row("E5", "2024-07-01", make_company_id(1), "7.5", "0602"),
]
ESTABLISHMENTS_NOW = [
    recent_establishment_row(
        establishment_id,
        snapshot_date,
        make_company_id(number),
        employees,
        municipality,
    )
    for snapshot_date in ("2026-06-30", "2026-09-28")
    for establishment_id, number, employees, municipality in (
        ("E1", 0, 20, "0601"),
        ("E2", 0, 10, "0201"),
        ("E4", 3, 100, "0201"),
    )
]

AID_AWARDS = [
    award_row(1, make_company_id(0), "100,25"),
    award_row(1, make_company_id(0), "100,25"),
    award_row(2, make_company_id(3), "800"),
    award_row(3, make_company_id(0), "999", scheme_id="7000000114"),
    award_row(
        4, make_company_id(0), "kr 5", scheme_id="other", award_date="31.02.2026"
    ),
]

TABLES = {
    "holdings": HOLDINGS,
    "entity_snapshot": ENTITY_SNAPSHOT,
    "entities_now": ENTITIES_NOW,
    "listed_companies": [(make_company_id(20),), (make_company_id(20),), (None,)],
    "establishment_snapshots": ESTABLISHMENT_SNAPSHOTS,
    "establishments_now": ESTABLISHMENTS_NOW,
    "aid_awards": AID_AWARDS,
    "municipalities": [
        ("0201", "Storby", 900),
        ("0202", "Nord-Dal", 60),
        ("0601", "Nord-Dal", 70),
        ("0602", "Øya", 10),
        ("2100", "Isøya", 5),
    ],
    "zone_rules": [("V", "06", " nord-dal ,Borte"), ("partial", "06", "øya")],
    "code_labels": [
        ("02", "county", "Sør"),
        ("06", "county", "Nord"),
        ("SE", "country", "Sverige"),
        ("V", "zone_rate", "0 %"),
        ("I/Ia", "zone_rate", "14 %; Ia 10 %"),
        ("sale", "cause", "Sold"),
        ("move", "cause", "Moved"),
        ("already_foreign_owner", "cause", "Known owner"),
        ("7000000114", "scheme", "Earlier relief"),
        ("7000000552", "scheme", "Monthly relief"),
        ("7000000669", "scheme", "Small relief"),
    ],
}
