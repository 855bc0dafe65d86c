"""Staging layer of a study: cleaned and typed register tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakeline.operators import (
    aid,
    entities,
    establishments,
    geography,
    holdings,
    labels,
)
from stakeline.plans.tables import Tables, table
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources.registers import Registers


class RegisterTables(Tables):
    """Tables derived directly from the registers, upstream of the control models."""

    def __init__(
        self, registers: Registers, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(registers.spark)
        self.registers = registers
        self.settings = settings

    @table
    def entity_snapshot(self) -> DataFrame:
        """Year-end snapshot of the business register, including deleted entities."""
        return self.registers.parquet("entity_snapshot")

    @table
    def current_entities(self) -> DataFrame:
        """The current business register, flattened."""
        return entities.flatten_entities(self.registers.entities_now())

    @table
    def legal_forms(self) -> DataFrame:
        """One legal form per organisation, used for all years."""
        return entities.merge_legal_forms(self.entity_snapshot, self.current_entities)

    @table
    def decisive_forms(self) -> DataFrame:
        """The small subset of organisations whose legal form (foreign or public) affects control."""
        relevant_forms = [*self.settings.foreign_forms, self.settings.public_form]
        return self.legal_forms.filter(col("legal_form").isin(relevant_forms))

    @table
    def listed_ids(self) -> DataFrame:
        """IDs of companies ever registered in the securities depository."""
        return entities.listed_ids(self.registers.parquet("listed_companies"))

    @table
    def public_companies(self) -> DataFrame:
        """Companies that are listed or have the public legal form."""
        self.keep("decisive_forms")
        return entities.public_companies(
            self.decisive_forms, self.listed_ids, self.settings
        )

    @table
    def company_directory(self) -> DataFrame:
        """Best available name, head office and headcount for each company."""
        return entities.company_directory(self.current_entities, self.entity_snapshot)

    @table
    def foreign_entity_directory(self) -> DataFrame:
        """Registered foreign entities with their name keys."""
        return entities.foreign_entity_directory(self.entity_snapshot, self.settings)

    @table
    def holdings(self) -> DataFrame:
        """The cleaned shareholder register."""
        return holdings.clean_holdings(self.registers.holdings())

    @table
    def flagged_holdings(self) -> DataFrame:
        """Holdings with each holder's legal form and foreign flags."""
        self.keep("legal_forms")
        return holdings.flag_foreign(self.holdings, self.legal_forms, self.settings)

    @table
    def classified_holdings(self) -> DataFrame:
        """Flagged holdings with holder types and identity keys."""
        return holdings.classify_holdings(self.flagged_holdings, self.settings)

    @table
    def establishment_dump(self) -> DataFrame:
        """Typed establishment records as of the dump date."""
        return establishments.parse_csv_dump(
            self.registers.establishment_dump(self.settings.dump_date)
        )

    @table
    def year_end_establishments(self) -> DataFrame:
        """Archived year-end snapshot of establishments."""
        return self.registers.establishments_on(self.settings.year_end_date)

    @table
    def current_establishments(self) -> DataFrame:
        """The current establishment register, flattened."""
        snapshots_df = establishments.flatten_recent_snapshots(
            self.registers.establishments_now()
        )
        return snapshots_df.filter(col("snapshot_date") == self.settings.current_date)

    @table
    def employment_snapshots(self) -> DataFrame:
        """Typed establishment snapshots for every date used in the yearly averages."""
        return establishments.employment_snapshots(
            self.registers.parquet("establishment_snapshots"),
            self.registers.establishments_now(),
            self.settings,
        )

    @table
    def company_employment(self) -> DataFrame:
        """Employer units and headcount per company as of the dump date."""
        return establishments.company_employment(self.establishment_dump)

    @table
    def reparented_establishments(self) -> DataFrame:
        """Establishments that changed parent between the dump date and year end."""
        return establishments.find_reparented_workplaces(
            self.establishment_dump,
            self.year_end_establishments,
            self.legal_forms,
            self.settings,
        )

    @table
    def code_labels(self) -> DataFrame:
        """Manually maintained lookup table of code labels."""
        return self.registers.parquet("code_labels")

    @table
    def counties(self) -> DataFrame:
        """Lookup table of known counties and their names."""
        return labels.counties(self.code_labels)

    @table
    def municipalities(self) -> DataFrame:
        """The official list of municipalities."""
        return self.registers.parquet("municipalities")

    @table
    def zone_rules(self) -> DataFrame:
        """One rule per zone, county and municipality name."""
        return geography.explode_zone_rules(self.registers.parquet("zone_rules"))

    @table
    def tax_zones(self) -> DataFrame:
        """Each municipality's payroll-tax zone."""
        return geography.assign_zones(
            self.municipalities, self.zone_rules, self.settings
        )

    @table
    def typed_awards(self) -> DataFrame:
        """Payroll-tax aid awards, parsed with strict typing."""
        return aid.parse_awards(
            self.registers.aid_awards(),
            labels.get_payroll_tax_schemes(self.code_labels),
        )

    @table
    def aid_by_recipient(self) -> DataFrame:
        """Latest aid per recipient. Uses raw awards, as ``typed_awards`` omits unlabelled schemes."""
        return aid.aid_by_recipient(self.registers.aid_awards(), self.settings)
