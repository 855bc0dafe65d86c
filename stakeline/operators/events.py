"""Events: published transitions to foreign control, enriched with names, locations, jobs and aid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from stakeline.functions.numbers import (
    positive_or_null,
    percent_change,
    total,
    sum_if,
    whole_units,
)
from stakeline.functions.text import (
    extract_county_code,
    empty_as_null,
    initials,
    null_as_empty,
    title_case,
)
from stakeline.operators import labels
from stakeline.operators.geography import with_published_zone
from stakeline.operators.holdings import extract_birth_year
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.settings import DEFAULT_SETTINGS, Settings

# Norwegian report labels for an unknown owner or country, and for "born".
UNKNOWN_LABEL = "Ukjent"
BIRTH_YEAR_SEPARATOR = " f. "

EVENT_COLUMNS = [
    "income_year",
    "company_id",
    "company_name",
    "cause",
    "municipality",
    "county",
    "has_employees",
    "employees",
    "aid",
    "owner_label",
    "owner_is_person",
    "owner_country",
    "stake_pct",
    "group_top",
    "group_name",
    "depth",
]
PLACE_COLUMNS = [
    "municipality_name",
    "county_name",
    "tax_zone",
    "zone_rate",
    "country_name",
    "other_zones",
]


def owner_label(mask_movers: bool, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Build a traced owner's public label, masking individuals as initials and birth year.

    Emigrants who were assigned a serial number are no longer classified as persons. ``mask_movers``
    masks their names too, using the birth year of the matched holder.
    """
    person_key = when(col("owner_is_person"), col("owner_key"))
    if mask_movers:
        person_key = person_key.otherwise(col("mover_key"))
    pseudonym = concat(
        initials("owner_name"),
        lit(BIRTH_YEAR_SEPARATOR),
        extract_birth_year(person_key, settings),
    )
    full_name = coalesce(title_case("owner_name"), lit(UNKNOWN_LABEL))
    return when(person_key.isNotNull(), pseudonym).otherwise(full_name)


def build_owner_labels(
    owners: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return :func:`owner_label` for each traced owner, with and without emigrant masking."""
    return owners.select(
        "income_year",
        "company_id",
        owner_label(False, settings).alias("owner_label"),
        owner_label(True, settings).alias("masked_label"),
    )


def bare_events(
    transitions: DataFrame, directory: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich control transitions with register data, dropping holder keys and filling null strings.

    Companies missing from the registers are kept, with an empty name and municipality.
    """
    group_names = directory.select("company_id", "company_name").toDF(
        "group_top", "group_name"
    )
    enriched = (
        lookup_join(transitions, group_names, "group_top")
        .withColumnRenamed("has_employees", "had_employees")
        .drop("employees")
        .join(directory, "company_id", "left")
    )
    return enriched.select(
        "income_year",
        "company_id",
        null_as_empty(title_case("company_name")).alias("company_name"),
        "cause",
        null_as_empty("municipality").alias("municipality"),
        coalesce("has_employees", "had_employees", lit(False)).alias("has_employees"),
        "employees",
        owner_label(settings.mask_movers, settings).alias("owner_label"),
        "owner_is_person",
        null_as_empty("owner_country").alias("owner_country"),
        (floor(col("owner_stake") * 1000 + 0.5) / 10).alias("stake_pct"),
        "group_top",
        null_as_empty(title_case("group_name")).alias("group_name"),
        "depth",
    )


def build_event_records(
    events: DataFrame, aid: DataFrame, counties: DataFrame
) -> DataFrame:
    """Build the published event records by adding aid and, where known, the county."""
    return (
        events.join(aid, "company_id", "left")
        .withColumns(
            {"aid": whole_units("aid"), "county": extract_county_code("municipality")}
        )
        .join(counties, "county", "left")
        .withColumn(
            "county", when(isnotnull("county_name"), col("county")).otherwise("")
        )
        .select(EVENT_COLUMNS)
    )


def diff_event_editions(
    old: DataFrame, new: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify how each event changed between two editions. ``new`` must include job counts."""
    jobs_col = f"jobs_{settings.horizon_year}"
    record = struct(EVENT_COLUMNS)
    editions = old.select(*COMPANY_YEAR_KEY, record.alias("old")).join(
        new.select(*COMPANY_YEAR_KEY, record.alias("new"), jobs_col),
        COMPANY_YEAR_KEY,
        "full",
    )
    revision = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("altered")
    )
    display_cols = ("cause", "owner_label", "stake_pct")
    return editions.select(
        "income_year",
        "company_id",
        revision.alias("revision"),
        *[col(f"old.{name}").alias(f"old_{name}") for name in display_cols],
        *[f"new.{name}" for name in display_cols],
        jobs_col,
    )


def get_job_columns(settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """Return the names of the columns added by :func:`with_jobs`."""
    yearly_cols = [f"jobs_{year}" for year in settings.report_years]
    return [*yearly_cols, "jobs_before", "change_pct", "is_employer"]


def with_jobs(
    events: DataFrame, history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the company's own yearly headcount and its percentage change since the event year."""
    job_cols = {year: f"jobs_{year}" for year in settings.report_years}
    yearly_jobs = history.groupBy("company_id").agg(
        *[
            sum_if(col("report_year") == year, "employees").alias(name)
            for year, name in job_cols.items()
        ]
    )
    jobs_at_event = [
        when(col("income_year") == year, col(name)) for year, name in job_cols.items()
    ]
    max_jobs = greatest(lit(0.0), *job_cols.values())
    growth = percent_change(
        positive_or_null("jobs_before"), job_cols[settings.horizon_year]
    )
    return (
        events.join(yearly_jobs, "company_id", "left")
        .fillna(0.0, list(job_cols.values()))
        .withColumn("jobs_before", coalesce(*jobs_at_event, lit(0.0)))
        .withColumn("change_pct", growth)
        .withColumn("is_employer", col("has_employees") | (max_jobs > 0))
        .select(*events.columns, *get_job_columns(settings))
    )


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` for ``owner_country``, falling back to the code if it has no name."""
    name = coalesce("country_name", empty_as_null("owner_country"), lit(UNKNOWN_LABEL))
    return df.join(countries, "owner_country", "left").withColumn("country_name", name)


def with_place_names(
    events: DataFrame, municipalities: DataFrame, code_labels: DataFrame
) -> DataFrame:
    """Add the head office municipality and owner country names used by search."""
    return (
        with_country_name(events, labels.get_country_names(code_labels))
        .join(
            municipalities.select("municipality", "municipality_name"),
            "municipality",
            "left",
        )
        .fillna("", "municipality_name")
    )


def with_places(
    events: DataFrame,
    history: DataFrame,
    municipality_dim: DataFrame,
    code_labels: DataFrame,
) -> DataFrame:
    """Add head office location details, the owner's country name and other zones with employees."""
    staffed_zones = (
        _get_staffed_locations(history, municipality_dim)
        .groupBy("company_id")
        .agg(sort_array(collect_set("tax_zone")).alias("zones"))
    )
    other_zones = array_remove(coalesce("zones", array()), col("tax_zone"))
    return (
        with_place_names(
            _with_head_office_zone(events, municipality_dim),
            municipality_dim,
            code_labels,
        )
        .join(labels.counties(code_labels), "county", "left")
        .join(labels.get_zone_rates(code_labels), "tax_zone", "left")
        .fillna("", ["county_name", "zone_rate"])
        .join(staffed_zones, "company_id", "left")
        .withColumn("other_zones", other_zones)
        .select(*events.columns, *PLACE_COLUMNS)
    )


def find_multi_zone_employers(
    events: DataFrame,
    history: DataFrame,
    municipality_dim: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sum each employer's latest jobs outside its head office zone, to which all its aid is booked."""
    head_offices = _with_head_office_zone(events, municipality_dim).select(
        "company_id", col("tax_zone").alias("head_zone"), "aid"
    )
    latest = history.filter(col("report_year") == settings.horizon_year)
    return (
        _get_staffed_locations(latest, municipality_dim)
        .join(head_offices.distinct(), "company_id")
        .groupBy("company_id", "head_zone")
        .agg(
            count_distinct("tax_zone").alias("zone_count"),
            F.sum("employees").alias("located_jobs"),
            sum_if(col("tax_zone") != col("head_zone"), "employees").alias(
                "jobs_outside"
            ),
            F.max("aid").alias("aid"),
        )
    )


def _with_head_office_zone(events: DataFrame, municipality_dim: DataFrame) -> DataFrame:
    zone = when(col("municipality") != "", col("tax_zone")).otherwise("")
    return with_published_zone(events, municipality_dim).withColumn("tax_zone", zone)


def _get_staffed_locations(
    history: DataFrame, municipality_dim: DataFrame
) -> DataFrame:
    staffed = history.filter((col("municipality") != "") & (col("employees") > 0))
    return with_published_zone(staffed, municipality_dim)


def company_documents(
    events: DataFrame, locations: DataFrame, history: DataFrame
) -> DataFrame:
    """Build one nested document per company. Array sizes are bounded by municipalities times years."""
    location = struct("municipality", "employees")
    company_locations = (
        locations.filter(isnotnull("municipality"))
        .groupBy("company_id")
        .agg(sort_array(collect_list(location)).alias("locations"))
    )
    entry = struct("report_year", "municipality", "employees")
    nulls_last_entry = struct(
        "report_year", isnull("municipality"), entry.alias("entry")
    )
    job_history = history.groupBy("company_id").agg(
        sort_array(collect_list(nulls_last_entry))
        .getField("entry")
        .alias("job_history")
    )
    return (
        events.select("company_id", "company_name")
        .distinct()
        .join(company_locations, "company_id", "left")
        .join(job_history, "company_id", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("locations", "job_history")}
        )
    )


def report_totals(
    events: DataFrame,
    locations: DataFrame,
    municipality_dim: DataFrame,
    pivot: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row of control totals for the report's events, locations, municipalities and counts."""
    location_totals = (
        locations.filter(isnotnull("municipality"))
        .groupBy("company_id")
        .agg(
            lit(1).alias("located_companies"), F.sum("employees").alias("located_jobs")
        )
        .drop("company_id")
    )
    counties = pivot.filter(col("region_key").startswith("f:"))
    return _compute_grand_totals(
        events.select(lit(1), "aid").toDF("events", "event_aid"),
        location_totals,
        municipality_dim.select(lit(1), "jobs", "aid").toDF(
            "municipality_count", "national_jobs", "national_aid"
        ),
        counties.select(f"companies_{max(settings.income_years)}"),
    )


def with_job_totals(
    totals: DataFrame,
    history: DataFrame,
    baseline: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the latest headcount of the cohort and of all employers to the control totals."""
    year = settings.horizon_year
    is_latest = col("report_year") == year
    return _compute_grand_totals(
        totals,
        history.filter(is_latest).select(col("employees").alias(f"cohort_jobs_{year}")),
        baseline.filter(is_latest).select(col("employees").alias(f"base_jobs_{year}")),
    )


def _compute_grand_totals(*dfs: DataFrame) -> DataFrame:
    combined = stack(*dfs)
    return combined.agg(*[total(name).alias(name) for name in combined.columns])
