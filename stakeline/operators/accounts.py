"""Stocks and flows of foreign control: reconcile yearly company counts by owner country.

Events only cover companies that were domestic in the previous year. A country also gains new
companies and acquires them from other foreign owners, and loses companies in the same three ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from stakeline.functions.numbers import total
from stakeline.functions.text import null_as_empty
from stakeline.operators.holdings import FOREIGN
from stakeline.operators.joins import (
    COMPANY_YEAR_KEY,
    GROUP_YEAR_KEY,
    lookup_join,
    stack,
)
from stakeline.settings import DEFAULT_SETTINGS, Settings

# A stock followed by its three flows: companies that, in the comparison year, have no holdings, are
# not foreign-controlled, or have an owner in another country.
OPENING_ITEMS = ("opening", "disappeared", "released", "switched_out")
CLOSING_ITEMS = ("closing", "appeared", "taken_over", "switched_in")


def build_control_accounts(
    chain: DataFrame,
    profile: DataFrame,
    employment: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute opening stock, inflows, outflows and closing stock per year and owner country.

    ``profile`` describes the largest foreign holder of each foreign ``group_top`` in ``chain``.
    ``owner_changed`` counts companies in the closing stock that were foreign-controlled under a
    different owner in the previous year.
    """
    is_foreign = col("top_kind") == FOREIGN
    year = col("income_year")
    owners = profile.select(
        col("company_id").alias("group_top"), year, "owner_key", "owner_country"
    )
    foreign_controlled = lookup_join(chain.filter(is_foreign), owners, GROUP_YEAR_KEY)
    # Null means not foreign-controlled; an empty string means foreign with an unknown country.
    country = when(is_foreign, null_as_empty("owner_country")).alias("country")
    states = stack(foreign_controlled, chain.filter(~is_foreign)).select(
        *COMPANY_YEAR_KEY, struct(country, "owner_key").alias("state")
    )
    company_years = (
        states.groupBy("company_id")
        .agg(map_from_entries(collect_list(struct(year, "state"))).alias("states"))
        .join(employment.select("company_id", "employees"), "company_id", "left")
        .select("*", explode(lit(list(settings.income_years))).alias("income_year"))
    )
    prev = try_element_at("states", year - 1)
    curr = try_element_at("states", year)

    def build_entry(
        state: Column, other_state: Column, item_names: tuple[str, ...]
    ) -> Column:
        stock_item, absent_item, domestic_item, switched_item = item_names
        flow = (
            when(other_state.isNull(), absent_item)
            .when(other_state.country.isNull(), domestic_item)
            .when(other_state.country != state.country, switched_item)
        )
        return struct(
            state.country.alias("owner_country"),
            array(lit(stock_item), flow).alias("lines"),
        )

    entries = inline(
        array(
            build_entry(prev, curr, OPENING_ITEMS),
            build_entry(curr, prev, CLOSING_ITEMS),
        )
    )
    is_closing = array_contains("lines", "closing")
    has_new_owner = prev.country.isNotNull() & ~prev.owner_key.eqNullSafe(
        curr.owner_key
    )
    line_items = ("opening", *CLOSING_ITEMS[1:], *OPENING_ITEMS[1:], "closing")
    return (
        company_years.select("*", entries)
        .filter(isnotnull("owner_country"))
        .groupBy("income_year", "owner_country")
        .agg(
            *[
                count_if(array_contains("lines", item)).alias(item)
                for item in line_items
            ],
            count_if(is_closing & has_new_owner).alias("owner_changed"),
            total(when(is_closing, col("employees"))).alias("closing_employees"),
        )
    )
