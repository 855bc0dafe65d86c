"""Schemas of the raw registers. IDs and codes are strings to preserve leading zeros."""

HOLDINGS_DELIVERY = """
    company_id string, share_class string, holder_id string, holder_name string,
    postal_place string, country string, shares string
"""

HOLDINGS = f"income_year int, {HOLDINGS_DELIVERY}"

ENTITY_SNAPSHOT = """
    company_id string, company_name string, legal_form string, municipality string,
    industry_code string, employees bigint, employees_reported boolean, country_code string,
    postal_country_code string, location_country_code string, foreign_law_country_code string,
    foreign_registration_number string, foreign_legal_form string, foreign_register_name string,
    foreign_reg_country string, foreign_reg_city string, foreign_reg_address string,
    deletion_date date
"""

ESTABLISHMENT_SNAPSHOTS = """
    establishment_id string, snapshot_date date, company_id string, establishment_name string,
    has_employees string, employees string, municipality string, country_code string,
    industry_code string, closing_date date, deletion_date date, handover_date date
"""

ESTABLISHMENT_DUMP = """
    establishment_id string, company_id string, establishment_name string, has_employees string,
    employees string, municipality string, country_code string, industry_code string,
    closing_date string, deletion_date string, handover_date string
"""

# The two current registers have many more fields; these partial schemas prune them on read.
ENTITIES_NOW = """
    company_id string, company_name string, legal_form struct<code: string>,
    has_employees boolean, employees bigint,
    business_address struct<municipality: string, municipality_name: string>
"""

ESTABLISHMENTS_DELIVERY = """
    establishment_id string, company_id string, has_employees boolean, employees bigint,
    site_address struct<municipality: string>
"""

ESTABLISHMENTS_NOW = f"snapshot_date date, {ESTABLISHMENTS_DELIVERY}"

AID_AWARDS = """
    award_id bigint, company_id string, recipient_name string, scheme_id string,
    award_date string, received_date string, amount string, remark string
"""

LISTED_COMPANIES = "company_id string"

COMPARISON_PANEL = "company_id string, income_year int, share_foreign double"

THRESHOLD_CROSSINGS = """
    company_id string, income_year int, holder_id string, threshold_label string,
    crossing_direction string
"""

MUNICIPALITIES = "municipality string, municipality_name string, size_index bigint"

ZONE_RULES = "tax_zone string, county string, municipality_names string"

CODE_LABELS = "code string, code_list string, caption string"

# The schema of each raw table, keyed by its name in an input folder.
RAW_TABLES = {
    "holdings": HOLDINGS,
    "entity_snapshot": ENTITY_SNAPSHOT,
    "entities_now": ENTITIES_NOW,
    "establishment_snapshots": ESTABLISHMENT_SNAPSHOTS,
    "establishments_now": ESTABLISHMENTS_NOW,
    "aid_awards": AID_AWARDS,
    "listed_companies": LISTED_COMPANIES,
    "comparison_panel": COMPARISON_PANEL,
    "threshold_crossings": THRESHOLD_CROSSINGS,
    "municipalities": MUNICIPALITIES,
    "zone_rules": ZONE_RULES,
    "code_labels": CODE_LABELS,
}

# Per-source mapping from our column names to the field names in the Norwegian register downloads.
NORWEGIAN_FIELD_NAMES = {
    "holdings.csv": {
        "company_id": "Orgnr",
        "holder_id": "Fødselsår/orgnr",
        "holder_name": "Navn aksjonær",
        "country": "Landkode",
        "shares": "Antall aksjer",
    },
    "establishment_dump.csv": {
        "establishment_id": "organisasjonsnummer",
        "company_id": "overordnetEnhet",
        "has_employees": "harRegistrertAntallAnsatte",
        "employees": "antallAnsatte",
    },
    "aid_awards.csv": {
        "company_id": "Organisasjonsnummer støttemottaker",
        "scheme_id": "Tilknyttet støtteordning",
        "award_date": "Tildelingsdato",
        "received_date": "Mottatt dato",
        "amount": "Tildelt beløp",
    },
    "entities_now.json": {
        "company_id": "organisasjonsnummer",
        "company_name": "navn",
        "legal_form": "organisasjonsform",
        "code": "kode",
        "has_employees": "harRegistrertAntallAnsatte",
        "employees": "antallAnsatte",
        "business_address": "forretningsadresse",
        "municipality": "kommunenummer",
        "municipality_name": "kommune",
    },
    "establishments_now.json": {
        "establishment_id": "organisasjonsnummer",
        "company_id": "overordnetEnhet",
        "has_employees": "harRegistrertAntallAnsatte",
        "employees": "antallAnsatte",
        "site_address": "beliggenhetsadresse",
        "municipality": "kommunenummer",
    },
}
