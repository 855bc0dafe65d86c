"""Compute the ownership interest of given (company, owner) pairs using bidirectional search.

Each pair has two frontiers: the paths of exactly i edges up from the company, and those of exactly
j edges down from the owner. Every path of i + j edges between the two consists of one path from
each frontier, joined at a common node. Each iteration expands the frontier with fewer outgoing
edges, which avoids enumerating the many shareholders or subsidiaries of a high-degree parent
company while the other direction has a lower fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    product,
    when,
)

from stakeline.functions.numbers import sum_if
from stakeline.operators.bloom import build_prefilter
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.sources.scratch import materialize

OWNERSHIP_KEY = ["income_year", "company_id", "owner_key"]
FRONTIER_KEY = ["node", "income_year", "upward"]


def sum_paths_between(pairs: DataFrame, stakes: DataFrame, max_depth: int) -> DataFrame:
    """Return ``interest``, ``direct_stake``, ``foreign_interest`` and ``min_depth`` for each pair.

    ``pairs`` must be distinct. ``stakes`` has one ``stake`` per year, company and owner, with flags
    for whether the owner is foreign (``is_foreign``) and whether paths continue through it
    (``passes``). Paths have at most ``max_depth`` intermediate owners. Pairs with no path are
    omitted. Both inputs are read more than once.
    """
    is_target_owner = build_prefilter(pairs.select("owner_key", "income_year"), stakes)
    steps = materialize(
        _build_bidirectional_edges(stakes.filter(col("passes") | is_target_owner)),
        "steps",
    )
    companies = pairs.withColumns({"upward": lit(True), "node": _company_node_id()})
    owners = pairs.withColumns(
        {"upward": lit(False), "node": _holder_node_id(lit(False))}
    )
    active_frontiers = stack(
        companies, lookup_join(owners, _compute_degrees(steps), FRONTIER_KEY)
    ).withColumns({"weight": lit(1.0), "foreign_weight": lit(1.0), "climbs": lit(True)})

    frontiers_by_depth, frontiers = [], companies
    for depth in range(max_depth + 1):
        candidate_edges = steps.filter(
            build_prefilter(frontiers.select(FRONTIER_KEY), steps)
        )
        frontiers = materialize(
            _advance_frontiers(active_frontiers, candidate_edges), "frontiers"
        )
        frontiers_by_depth.append(frontiers.withColumn("depth", lit(depth)))
        if frontiers.isEmpty():
            break
        active_frontiers = _choose_search_direction(frontiers)
    return (
        stack(*frontiers_by_depth)
        .groupBy(*OWNERSHIP_KEY, "depth", "node")
        .agg(
            count("*").alias("sides"),
            product("weight").alias("weight"),
            product("foreign_weight").alias("foreign_weight"),
        )
        .filter(col("sides") == 2)
        .groupBy(OWNERSHIP_KEY)
        .agg(
            F.sum("weight").alias("interest"),
            sum_if(col("depth") == 0, "weight").alias("direct_stake"),
            F.sum("foreign_weight").alias("foreign_interest"),
            F.min("depth").alias("min_depth"),
        )
    )


def _company_node_id() -> Column:
    return concat(lit("company "), "company_id")


def _holder_node_id(is_pass_through: Column) -> Column:
    """Prefix the key by node type: it can be a domestic company in one filing and a foreign ultimate owner in another."""
    return concat(when(is_pass_through, "company ").otherwise("owner "), "owner_key")


def _build_bidirectional_edges(stakes: DataFrame) -> DataFrame:
    """Convert stakes to upward and downward edges, with the destination's degree as ``next_degree``.

    An upward edge to an ultimate owner stores that owner in ``goal``. A pair follows only the edge
    to its own owner, so these edges together add 1 to a company's degree. Every search starts
    upward, so the frontiers can only meet at a shareholder, and downward edges to companies that
    are not shareholders are omitted.
    """
    is_pass_through = col("passes")
    holder_node = _holder_node_id(col("passes"))
    foreign_stake = when(is_pass_through | col("is_foreign"), col("stake")).otherwise(
        0.0
    )
    common_columns = "income_year", "stake", foreign_stake.alias("foreign_stake")
    upward_edges = stakes.select(
        *common_columns,
        lit(True).alias("upward"),
        _company_node_id().alias("node"),
        holder_node.alias("next"),
        when(~is_pass_through, col("owner_key")).alias("goal"),
    )
    holders = stakes.filter(is_pass_through).select(
        col("owner_key").alias("company_id"), "income_year"
    )
    downward_edges = lookup_join(
        stakes, holders.distinct(), COMPANY_YEAR_KEY, "inner"
    ).select(
        *common_columns,
        lit(False).alias("upward"),
        holder_node.alias("node"),
        _company_node_id().alias("next"),
    )
    steps = stack(upward_edges, downward_edges)
    degrees = _compute_degrees(steps).withColumnRenamed("node", "next")
    edges_with_degree = lookup_join(steps, degrees, ["next", "income_year", "upward"])
    terminal_degree = (col("upward") & isnull("goal")).cast("int")
    return edges_with_degree.withColumn(
        "next_degree", coalesce("degree", lit(0)) + terminal_degree
    ).drop("degree")


def _compute_degrees(steps: DataFrame) -> DataFrame:
    return (
        steps.filter(isnull("goal"))
        .groupBy(FRONTIER_KEY)
        .agg(count("*").alias("degree"))
    )


def _choose_search_direction(frontiers: DataFrame) -> DataFrame:
    """Add ``climbs``, true if the pair expands upward next. Drop pairs with either frontier exhausted."""
    upward_degree, downward_degree = (
        F.sum(when(col("upward") == is_upward, col("degree")))
        for is_upward in (True, False)
    )
    directions = frontiers.groupBy(OWNERSHIP_KEY).agg(
        when(
            (upward_degree > 0) & (downward_degree > 0),
            upward_degree <= downward_degree,
        ).alias("climbs")
    )
    return lookup_join(
        frontiers, directions.filter(isnotnull("climbs")), OWNERSHIP_KEY, "inner"
    )


def _advance_frontiers(active_frontiers: DataFrame, steps: DataFrame) -> DataFrame:
    """Expand each pair's chosen frontier by one edge and return both frontiers."""
    should_expand = col("upward") == col("climbs")
    selected_frontiers = active_frontiers.filter(should_expand)
    terminal_edges = steps.filter(isnotnull("goal")).withColumnRenamed(
        "goal", "owner_key"
    )
    expanded_frontiers = (
        stack(
            lookup_join(
                selected_frontiers, steps.filter(isnull("goal")), FRONTIER_KEY, "inner"
            ),
            lookup_join(
                selected_frontiers,
                terminal_edges,
                [*FRONTIER_KEY, "owner_key"],
                "inner",
            ),
        )
        .groupBy(*OWNERSHIP_KEY, "upward", col("next").alias("node"))
        .agg(
            F.max("next_degree").alias("degree"),
            F.sum(col("weight") * col("stake")).alias("weight"),
            F.sum(col("foreign_weight") * col("foreign_stake")).alias("foreign_weight"),
        )
    )
    return stack(
        active_frontiers.filter(~should_expand).drop("climbs"), expanded_frontiers
    )
