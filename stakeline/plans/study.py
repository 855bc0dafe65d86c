"""Reporting layer of a study, covering the companies that came under foreign control."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakeline.operators import (
    causes,
    employment,
    events,
    geography,
    job_changes,
    labels,
    population,
    regions,
    selection,
    summaries,
)
from stakeline.operators.holdings import build_identity_keys
from stakeline.operators.joins import COMPANY_YEAR_KEY, stack
from stakeline.operators.selection import MATCH_ALL_SEARCH, Search, Selection, selected
from stakeline.plans.control_tables import ControlTables
from stakeline.plans.tables import run_concurrently, table
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources import lineage
from stakeline.sources.buckets import bucket_count
from stakeline.sources.registers import Registers
from stakeline.sources.scratch import materialize

UNFILTERED_SELECTIONS = (Selection(),)


class Study(ControlTables):
    """All tables derived from one set of registers, exposed as lazy properties.

    Nothing is read until a table is accessed. Shared upstream tables are materialized once in the
    checkpoint directory, so later queries against the same study are cheap.
    """

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Study:
        """Create a study from the registers in ``data_dir``."""
        return cls(Registers(spark, data_dir), settings)

    def in_years(self, years: Collection[int]) -> Study:
        """Return a study filtered to the given income years, reusing materialized tables."""
        year_filter = col("income_year").isin(*years)

        def filter_years(df: DataFrame) -> DataFrame:
            return df.filter(year_filter) if "income_year" in df.columns else df

        study = Study(self.registers.amended("holdings", filter_years), self.settings)
        for name, part_dfs in list(self._on_disk.items()):
            study.use(name, *map(filter_years, part_dfs), sources=self.sources(name))
        return study

    @table
    def bare_events(self) -> DataFrame:
        """Base events: transitions into foreign control with names, head office and owner label."""
        self.keep("foreign_changes", "company_directory")
        transitions_df = causes.with_employment(
            causes.passages(self.foreign_changes), self.company_employment
        )
        return events.bare_events(transitions_df, self.company_directory, self.settings)

    @table
    def events(self) -> DataFrame:
        """Publishable event records: base events enriched with county and aid."""
        self.keep("aid_by_recipient")
        return events.build_event_records(
            self.bare_events, self.aid_by_recipient, self.counties
        )

    @table
    def cohort(self) -> DataFrame:
        """IDs of companies with an event, read from ``events`` if it is already materialized."""
        if self.is_kept("events"):
            # Exclude aid and labels from lineage: they enrich events but never add or remove any.
            with lineage.tracing(ignoring=("aid_awards", "code_labels")):
                return self.events.select("company_id")
        self.keep("foreign_changes")
        return causes.passages(self.foreign_changes).select("company_id")

    @table
    def event_jobs_by_location(self) -> DataFrame:
        """The cohort's current jobs by location."""
        return employment.aggregate_jobs_by_location(
            self.current_establishments, self.cohort
        )

    @table
    def employment_history(self) -> DataFrame:
        """The cohort's headcount per year and municipality."""
        return employment.employment_history(
            self.employment_snapshots, self.cohort, self.settings
        )

    @table
    def base_employment(self) -> DataFrame:
        """Headcount across all employers per year and municipality."""
        return employment.base_employment(self.employment_snapshots, self.settings)

    @table
    def snapshot_dates(self) -> DataFrame:
        """Snapshot dates used to compute the yearly headcounts."""
        return employment.snapshot_dates(self.spark, self.settings)

    @table
    def municipality_totals(self) -> DataFrame:
        """Name, total jobs and total aid for each municipality in the report."""
        if self.is_kept("municipality_dimension"):
            return self.use(
                "municipality_totals", self.municipality_dimension.drop("tax_zone")
            )
        self.keep("aid_by_recipient")
        return geography.municipality_totals(
            self.current_establishments,
            self.aid_by_recipient,
            self.current_entities,
            self.counties,
        )

    @table
    def municipality_dimension(self) -> DataFrame:
        """Municipality totals enriched with tax zones."""
        return geography.municipality_dimension(
            self.municipality_totals, self.tax_zones
        )

    @table
    def report_regions(self) -> DataFrame:
        """Counties, tax zones and municipalities in the report, with their names."""
        self.keep("municipality_dimension")
        return regions.list_regions(self.municipality_dimension, self.counties)

    @table
    def eligible_companies(self) -> DataFrame:
        """Unlisted companies with a known location, used for the population counts."""
        return population.eligible_companies(
            self.company_directory, self.public_companies
        )

    @table
    def holder_universe(self) -> DataFrame:
        """Distinct holders of each eligible company in each reporting year."""
        return self._in_universe(self._keyed_holdings().distinct())

    @table
    def population_counts(self) -> DataFrame:
        """Company and owner counts per year and region."""
        return self._count_population(self.tax_zones)

    @table
    def county_population(self) -> DataFrame:
        """Company and owner counts per year and county. Does not require tax zones."""
        if self.is_kept("population_counts"):
            county_counts_df = self.population_counts.filter(
                col("region_level") == "county"
            )
            return self.use("county_population", county_counts_df)
        return self._count_population(zones=None)

    @table
    def population_pivot(self) -> DataFrame:
        """Population counts pivoted to one lookup key per region."""
        return population.population_pivot(
            self.population_counts, self.counties, self.settings
        )

    @table
    def bare_events_with_jobs(self) -> DataFrame:
        """Base events with each company's headcount by year."""
        return events.with_jobs(
            self.bare_events, self.employment_history, self.settings
        )

    @table
    def events_with_jobs(self) -> DataFrame:
        """Events with each company's headcount by year."""
        self.keep("employment_history")
        return events.with_jobs(self.events, self.employment_history, self.settings)

    @table
    def searchable_events(self) -> DataFrame:
        """Events with the columns needed for every search filter except tax zone."""
        municipalities_df = self.municipality_totals
        return events.with_place_names(
            self.events_with_jobs, municipalities_df, self.code_labels
        )

    @table
    def event_details(self) -> DataFrame:
        """Events enriched with jobs and locations for searching, sorting and exporting."""
        self.keep("employment_history", "municipality_dimension")
        return events.with_places(
            self.events_with_jobs,
            self.employment_history,
            self.municipality_dimension,
            self.code_labels,
        )

    @table
    def event_table(self) -> DataFrame:
        """Event details joined with cause labels for display in the event table."""
        self.keep("event_details")
        cause_labels_df = labels.get_cause_labels(self.code_labels).toDF(
            "cause", "cause_label"
        )
        return self.event_details.join(cause_labels_df, "cause", "left")

    @table
    def event_job_flows(self) -> DataFrame:
        """Change in jobs per event, broken down by type of establishment change."""
        self.keep("bare_events_with_jobs")
        snapshots_df = self.employment_snapshots
        return job_changes.compute_job_flows(
            self.bare_events_with_jobs, snapshots_df, self.settings
        )

    @table
    def peer_job_growth(self) -> DataFrame:
        """Each acquired employer's actual jobs and its expected jobs at the peer growth rate."""
        self.keep("refined_control_chain")
        self.keep("bare_events_with_jobs")
        jobs_df = employment.compute_company_jobs(
            self.employment_snapshots, self.settings
        )
        peers_df = job_changes.find_domestic_peers(
            self.refined_control_chain, jobs_df, self.settings
        )
        acquired_df = self.bare_events_with_jobs
        return job_changes.compute_peer_growth(
            acquired_df, peers_df, self.entity_snapshot, self.settings
        )

    @table
    def company_documents(self) -> DataFrame:
        """One nested document per company in the cohort."""
        return events.company_documents(
            self.bare_events, self.event_jobs_by_location, self.employment_history
        )

    @table
    def report_totals(self) -> DataFrame:
        """Control totals for events, municipalities, jobs and aid."""
        return events.report_totals(
            self.events,
            self.event_jobs_by_location,
            self.municipality_dimension,
            self.population_pivot,
            self.settings,
        )

    def region_numerators(
        self, selections: Sequence[Selection] = UNFILTERED_SELECTIONS
    ) -> DataFrame:
        """Aggregate events, owners, aid and jobs per selection and region."""
        self.keep("events_with_jobs", "municipality_dimension")
        return regions.compute_numerators(
            self.events_with_jobs,
            self.employment_history,
            self.municipality_dimension,
            self.counties,
            selections,
            self.settings,
        )

    def region_denominators(
        self, selections: Sequence[Selection] = UNFILTERED_SELECTIONS
    ) -> DataFrame:
        """Compute total companies, owners, jobs and aid per selection and region."""
        self.keep("population_counts", "municipality_dimension")
        return self._denominators(
            self.population_counts, self.municipality_dimension, selections
        )

    def county_denominators(
        self, selections: Sequence[Selection] = UNFILTERED_SELECTIONS
    ) -> DataFrame:
        """Compute total companies, owners, jobs and aid per selection and county."""
        self.keep("county_population", "municipality_totals")
        return self._denominators(
            self.county_population, self.municipality_totals, selections
        )

    def region_metrics(
        self, selections: Sequence[Selection] = UNFILTERED_SELECTIONS
    ) -> DataFrame:
        """Compute absolute and relative values of the five metrics per selection and region."""
        self.keep("company_directory", "public_companies")
        # Events run as many short sequential stages, leaving spare capacity for the denominators.
        numerators_df, denominators_df = run_concurrently(
            self.spark,
            lambda: self.region_numerators(selections),
            lambda: materialize(self.region_denominators(selections), "denominators"),
        )
        return regions.region_metrics(numerators_df, denominators_df, self.settings)

    def national_kpis(
        self, selections: Sequence[Selection] = UNFILTERED_SELECTIONS
    ) -> DataFrame:
        """Compute the national KPIs per selection."""
        self.keep("events_with_jobs", "county_population", "municipality_totals")
        denominators_df = self.county_denominators(selections)
        return summaries.national_kpis(
            self.events_with_jobs, denominators_df, selections, self.settings
        )

    def year_cause_matrix(
        self, level: str = "county", employers_only: bool = False
    ) -> DataFrame:
        """Compute the five metrics per year and cause for ``level`` regions and ``area`` 'all'."""
        selections = summaries.year_and_cause_selections(employers_only, self.settings)
        return (
            self._matrix(selections, counties_only=level == "county")
            .filter(col("region_level").isin(level, regions.NATIONAL))
            .withColumnRenamed("region_code", "area")
            .drop("region_level", "employers_only")
        )

    def year_cause_matrix_by_region(self) -> DataFrame:
        """Compute national and regional year-cause metrics for all companies and employers only."""
        build_selections = partial(
            summaries.year_and_cause_selections, settings=self.settings
        )
        return self._matrix(
            [
                *build_selections(employers_only=False),
                *build_selections(employers_only=True),
            ]
        )

    def find_events(self, search: Search = MATCH_ALL_SEARCH) -> DataFrame:
        """Return the event details matching ``search``."""
        self.keep("event_details")
        return self.event_details.filter(search.condition())

    def browse_events(
        self,
        searches: Sequence[Search],
        sort_orders: Sequence[tuple[str, bool]] | None = None,
    ) -> DataFrame:
        """Paginate the event table per search and (column, descending) order, defaulting to all."""
        columns = selection.get_table_columns(self.settings)
        sort_orders = sort_orders or [
            (column, descending) for column in columns for descending in (False, True)
        ]
        return selection.paginate_search_results(
            self.event_table, searches, sort_orders, columns
        )

    def country_breakdown(
        self, search: Search = MATCH_ALL_SEARCH, top: int = 10
    ) -> DataFrame:
        """Return the top owner countries among the events matching ``search``."""
        matched_df = (
            self.events_with_jobs
            if search == MATCH_ALL_SEARCH
            else self.find_events(search)
        )
        countries_df = labels.get_country_names(self.code_labels)
        return summaries.country_breakdown(matched_df, countries_df, top, self.settings)

    def country_breakdown_by_region(
        self, selections: Sequence[Selection] = UNFILTERED_SELECTIONS, top: int = 10
    ) -> DataFrame:
        """Return the top owner countries per selection, nationally and for each region."""
        self.keep("events_with_jobs", "municipality_dimension")
        countries_df = labels.get_country_names(self.code_labels)
        expand_to_cells = partial(self._in_cells, selections)
        return summaries.country_breakdown(
            self.events_with_jobs,
            countries_df,
            top,
            self.settings,
            regions.CELL_KEY,
            expand_to_cells,
        )

    def _keyed_holdings(self) -> DataFrame:
        """Return year, company and stable holder key. May contain duplicates; needs no legal form."""
        if self.is_kept("merged_holders") or self.is_kept("stable_holders"):
            return self.merged_holders.select("income_year", "company_id", "holder_key")
        stable_key = build_identity_keys(self.settings)["stable_key"]
        return self.holdings.select(
            "income_year", "company_id", stable_key.alias("holder_key")
        )

    def _in_universe(self, df: DataFrame, is_bucketed: bool = False) -> DataFrame:
        self.keep("eligible_companies")
        return population.filter_to_universe(
            df, self.eligible_companies, self.settings, is_bucketed
        )

    def _count_population(self, zones: DataFrame | None) -> DataFrame:
        is_materialized = self.is_kept("stable_holders")
        company_dfs, owner_dfs = [], []
        for part_df in (
            self.pieces("stable_holders")
            if is_materialized
            else [self._keyed_holdings()]
        ):
            is_bucketed = is_materialized and bucket_count(part_df) > 0
            company_dfs.append(
                self._in_universe(
                    part_df.select(COMPANY_YEAR_KEY).distinct(), is_bucketed
                )
            )
            owner_dfs.append(
                self._in_universe(
                    part_df.select(*COMPANY_YEAR_KEY, "holder_key"), is_bucketed
                )
            )
        return population.population_counts(
            stack(*company_dfs), stack(*owner_dfs), zones
        )

    def _denominators(
        self,
        counts_df: DataFrame,
        municipalities_df: DataFrame,
        selections: Sequence[Selection],
    ) -> DataFrame:
        jobs_df = self.base_employment
        return regions.compute_denominators(
            counts_df,
            jobs_df,
            municipalities_df,
            self.counties,
            selections,
            self.settings,
        )

    def _in_cells(
        self,
        selections: Sequence[Selection],
        df: DataFrame,
        counties_only: bool = False,
    ) -> DataFrame:
        """Expand each row to one per matching selection and region, including the national level."""
        if counties_only:
            regional_df = regions.assign_regions(df, None, self.counties)
        else:
            regional_df = regions.assign_regions(
                df, self.municipality_dimension, self.counties
            )
            regional_df = regional_df.join(
                self.report_regions, regions.REGION_KEY, "left_semi"
            )
        return selected(
            regions.union_with_national(regional_df, df), selections, self.settings
        )

    def _matrix(
        self, selections: Sequence[Selection], counties_only: bool = False
    ) -> DataFrame:
        self.keep("events_with_jobs", "base_employment")
        compute_denominators = (
            self.county_denominators if counties_only else self.region_denominators
        )
        denominators_df = materialize(compute_denominators(selections), "denominators")
        expand_to_cells = partial(
            self._in_cells, selections, counties_only=counties_only
        )
        return summaries.year_cause_matrix(
            self.events_with_jobs, denominators_df, expand_to_cells, self.settings
        )
