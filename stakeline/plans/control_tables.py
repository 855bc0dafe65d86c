"""The second layer of a study: company ownership and control tables under three models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakeline.operators import (
    accounts,
    basic,
    causes,
    direct,
    filings,
    holders,
    holdings,
    refined,
)
from stakeline.operators.joins import stack
from stakeline.plans.register_tables import RegisterTables
from stakeline.plans.tables import table
from stakeline.sources.buckets import BucketedTable
from stakeline.sources.scratch import materialize


class ControlTables(RegisterTables):
    """Table definitions for the direct, basic and refined control models."""

    @table
    def model_holdings(self) -> DataFrame:
        """Classified holdings for the models, which need a holder's legal form only if foreign.

        Unless a job has already stored the classified holdings, this lets the largest table be
        joined to a small subset of the business register instead of the full register.
        """
        if self.is_kept("classified_holdings"):
            return self.classified_holdings
        return self._classify(self.holdings)

    @table
    def bucketed_holdings(self) -> BucketedTable:
        """Classified holdings bucketed for storage. Identity keys are derived after the shuffle."""
        derived_columns = ["holder_type", *holdings.build_identity_keys(self.settings)]
        flagged = self.classified_holdings.drop(*derived_columns)
        bucketed = holders.bucket_by_company(
            flagged, sized_by=self._cheapest_holdings()
        )
        return bucketed.map(lambda df: holdings.classify_holdings(df, self.settings))

    @table
    def direct_foreign_share(self) -> DataFrame:
        """Direct foreign ownership share per company-year."""
        return stack(
            *[
                direct.compute_foreign_share(df, self.settings)
                for df in self._model_pieces()
            ]
        )

    @table
    def direct_foreign_shift(self) -> DataFrame:
        """Direct foreign ownership share compared with the prior year."""
        return direct.compute_foreign_shift(self.direct_foreign_share, self.settings)

    @table
    def basic_nodes(self) -> DataFrame:
        """Top holders, blocks and direct status per company-year, using the strict identity key."""
        merged = map(holders.merge_strict, self._model_pieces())
        profile = stack(*map(holders.ownership_profile, merged))
        return basic.direct_status(profile, self.public_companies, self.settings)

    @table
    def basic_control_chain(self) -> DataFrame:
        """Group top and ultimate control of every unlisted company-year."""
        self.keep("basic_nodes", "public_companies")
        return basic.build_control_chain(
            self.basic_nodes, self.public_companies, self.settings
        )

    @table
    def basic_statuses(self) -> DataFrame:
        """Basic nodes without names and countries, which avoids sorting the register."""
        if self.is_kept("basic_nodes"):
            return self.use("basic_statuses", self.basic_nodes)
        profile = holders.ownership_profile(self._nameless_strict_holders())
        return basic.direct_status(profile, self.public_companies, self.settings)

    @table
    def basic_classes(self) -> DataFrame:
        """Basic control chain with only group tops and classes, built from ``basic_statuses``."""
        self.keep("basic_statuses", "public_companies")
        chain = basic.build_control_chain(
            self.basic_statuses, self.public_companies, self.settings
        )
        return chain.select(basic.CHAIN_COLUMNS)

    @table
    def foreign_owner_links(self) -> DataFrame:
        """Foreign owners with direct control, linked to the foreign entity directory."""
        return basic.link_foreign_owners(
            self.basic_nodes, self.foreign_entity_directory
        )

    @table
    def basic_control_result(self) -> DataFrame:
        """Basic control chain enriched with foreign owners and employment."""
        chain = self.basic_control_chain
        return basic.build_control_result(
            chain, self.foreign_owner_links, self.company_employment
        )

    @table
    def basic_control_transitions(self) -> DataFrame:
        """Year-over-year changes in control class under the basic model."""
        return basic.find_control_transitions(self.basic_control_result, self.settings)

    @table
    def merged_holders(self) -> DataFrame:
        """Holders merged by stable key, omitting names and ranks, which control does not use."""
        if self.is_kept("stable_holders"):
            return self.use(
                "merged_holders", self.stable_holders.select(holders.CONTROL_COLUMNS)
            )
        return holders.merge_by_stable_key(self.model_holdings).select(
            holders.CONTROL_COLUMNS
        )

    @table
    def staked_holders(self) -> DataFrame:
        """Merged holders with their stakes. The merge and the totals share a single shuffle."""
        bucketed = holders.bucket_by_company(
            self.model_holdings, sized_by=self._cheapest_holdings()
        )
        return holders.merge_holders_with_stake(bucketed)

    @table
    def strict_holders(self) -> DataFrame:
        """Holders merged by strict key and ranked, with stakes and legal forms."""
        merged = holders.merge_strict(self.classified_holdings)
        return holders.rank_holders(merged, holdings=self._cheapest_holdings())

    @table
    def bucketed_holders(self) -> BucketedTable:
        """Stable holders bucketed for storage, merged and ranked within the holdings' buckets."""
        is_stored = self.is_kept("classified_holdings")
        stored_parts = (
            BucketedTable.among(self.pieces("classified_holdings")) if is_stored else []
        )
        parts = stored_parts or [self.bucketed_holdings]
        return BucketedTable.stack(
            [holders.merge_and_rank_holders(part) for part in parts]
        )

    @table
    def stable_holders(self) -> DataFrame:
        """Holders merged by stable key and ranked, with stakes and legal forms."""
        return self.bucketed_holders.whole()

    @table
    def stable_profiles(self) -> DataFrame:
        """Largest holders and blocks per company-year. Reading stored buckets avoids a shuffle."""
        source_table = (
            "stable_holders" if self.is_kept("stable_holders") else "merged_holders"
        )
        parts = [
            part.select(holders.CONTROL_COLUMNS) for part in self.pieces(source_table)
        ]
        return stack(*map(holders.ownership_profile, parts))

    @table
    def refined_nodes(self) -> DataFrame:
        """Top holder, blocks and kind of direct control per company-year, using the stable key."""
        return refined.build_control_nodes(
            self.stable_profiles, self.public_companies, self.settings
        )

    @table
    def refined_control_chain(self) -> DataFrame:
        """Group top and kind of ultimate control of every company-year."""
        self.keep("refined_nodes", "public_companies")
        return refined.control_chain(
            self.refined_nodes, self.public_companies, self.settings
        )

    @table
    def compared_chain(self) -> DataFrame:
        """Refined chain for the compared years. Unless it is stored, only those years are read."""
        if self.is_kept("refined_control_chain") or self.is_kept("refined_nodes"):
            return self._in_compared_years(self.refined_control_chain)
        return self._compared_chain_of(self.stable_profiles)

    @table
    def control_changes(self) -> DataFrame:
        """Year-over-year changes in the kind of ultimate control, with their chain position."""
        return refined.control_changes(self.compared_chain, self.settings)

    @table
    def strict_key_changes(self) -> DataFrame:
        """Control changes that the refined model finds when using the strict identity key."""
        chain = self._compared_chain_of(
            holders.ownership_profile(self._nameless_strict_holders())
        )
        return refined.control_changes(chain, self.settings)

    @table
    def holder_key_comparison(self) -> DataFrame:
        """Transitions to foreign control, compared between the stable and strict identity keys."""
        self.keep("control_changes", "strict_key_changes")
        variants = {
            "first_name_dob": self.control_changes,
            "old_key": self.strict_key_changes,
        }
        return refined.compare_variants(variants)

    @table
    def foreign_owners(self) -> DataFrame:
        """Largest foreign holder per company-year, traced back to the prior year."""
        holdings_df = self.model_holdings
        foreign_holdings = holdings_df.filter(col("holder_type") == holdings.FOREIGN)
        named_holders = holders.merge_by_stable_key(
            causes.select_current_and_prior_year(
                holdings_df, foreign_holdings, "company_id"
            )
        )
        return causes.trace_foreign_owners(
            materialize(named_holders, "named_holders"), self.settings
        )

    @table
    def classified_changes(self) -> DataFrame:
        """All control changes with their owners and causes."""
        self.keep("control_changes")
        return self._explain(self.control_changes)

    @table
    def control_change_causes(self) -> DataFrame:
        """Classified control changes enriched with company employment."""
        return causes.with_employment(self.classified_changes, self.company_employment)

    @table
    def foreign_changes(self) -> DataFrame:
        """Classified changes to foreign control. None involves a widely held listed group top."""
        is_now_foreign = col("curr_kind") == holdings.FOREIGN
        if self.is_kept("classified_changes"):
            return self.use(
                "foreign_changes", self.classified_changes.filter(is_now_foreign)
            )
        self.keep("control_changes")
        return self._explain(self.control_changes.filter(is_now_foreign))

    @table
    def staffed_foreign_changes(self) -> DataFrame:
        """Changes to foreign control enriched with company employment."""
        return causes.with_employment(self.foreign_changes, self.company_employment)

    @table
    def foreign_control_accounts(self) -> DataFrame:
        """Year-over-year reconciliation of the stock of controlled companies per owner country."""
        self.keep("compared_chain")
        chain = self.compared_chain
        foreign_tops = chain.filter(
            (col("top_kind") == holdings.FOREIGN) & (col("depth") == 0)
        )
        profile = holders.ownership_profile(self._named_holders_of(foreign_tops))
        return accounts.build_control_accounts(
            chain, profile, self.company_employment, self.settings
        )

    @table
    def inspected_rows(self) -> DataFrame:
        """Deduplicated raw shareholder register rows, with copy counts and validation errors."""
        return filings.validate_raw_rows(self.registers.holdings(), self.settings)

    @table
    def rows_to_review(self) -> DataFrame:
        """Invalid rows as originally filed, with the reasons they failed validation."""
        self.keep("inspected_rows")
        return filings.rows_to_review(self.inspected_rows)

    @table
    def filing_faults(self) -> DataFrame:
        """Validation errors in each filing and along its control chain, with any affected event."""
        self.keep("inspected_rows", "refined_nodes")
        validated = materialize(
            filings.validate_filings(self.inspected_rows), "checked_filings"
        )
        transitions = causes.passages(self.foreign_changes)
        return filings.trace_faults(
            validated, self.refined_nodes, transitions, self.settings
        )

    def as_stored(self, name: str) -> DataFrame | BucketedTable:
        """Return the named table in its storage layout, bucketed where applicable."""
        if name == "classified_holdings":
            return self.bucketed_holdings
        return (
            self.bucketed_holders if name == "stable_holders" else getattr(self, name)
        )

    def _classify(self, df: DataFrame) -> DataFrame:
        self.keep("decisive_forms")
        flagged = holdings.flag_foreign(df, self.decisive_forms, self.settings)
        return holdings.classify_holdings(flagged, self.settings)

    def _model_pieces(self) -> tuple[DataFrame, ...]:
        is_stored = self.is_kept("classified_holdings")
        return self.pieces("classified_holdings" if is_stored else "model_holdings")

    def _in_compared_years(self, df: DataFrame) -> DataFrame:
        return df.filter(col("income_year").isin(*self.settings.compared_years))

    def _nameless_strict_holders(self) -> DataFrame:
        return holders.merge_strict(self.model_holdings).select(holders.CONTROL_COLUMNS)

    def _cheapest_holdings(self) -> DataFrame:
        return (
            self.classified_holdings
            if self.is_kept("classified_holdings")
            else self.holdings
        )

    def _compared_chain_of(self, profile: DataFrame) -> DataFrame:
        compared_profile = self._in_compared_years(profile)
        nodes = refined.build_control_nodes(
            compared_profile, self.public_companies, self.settings
        )
        nodes = materialize(nodes, "compared_nodes")
        return refined.control_chain(nodes, self.public_companies, self.settings)

    def _named_holders_of(self, group_members: DataFrame) -> DataFrame:
        """Return the holders of each member's group top, for the row's year and the prior year."""

        def filter_to_group_tops(df: DataFrame) -> DataFrame:
            return causes.select_current_and_prior_year(
                self._in_compared_years(df), group_members, "group_top"
            )

        if self.is_kept("stable_holders"):
            return filter_to_group_tops(self.stable_holders)
        if self.is_kept("classified_holdings"):
            return holders.merge_by_stable_key(
                filter_to_group_tops(self.classified_holdings)
            )
        return holders.merge_by_stable_key(
            self._classify(filter_to_group_tops(self.holdings))
        )

    def _explain(self, changes: DataFrame) -> DataFrame:
        named_holders = materialize(self._named_holders_of(changes), "named_holders")
        return causes.attribute_change_causes(
            changes, causes.trace_foreign_owners(named_holders, self.settings)
        )
