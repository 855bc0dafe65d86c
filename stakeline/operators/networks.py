"""Look-through economic interest and ownership networks, including minority stakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    struct,
    when,
    xxhash64,
)

from stakeline.functions.numbers import total
from stakeline.operators.holdings import CORPORATE
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.settings import DEFAULT_SETTINGS, Settings
from stakeline.sources.scratch import materialize

HOLDER_YEAR_KEY = ["holder_id", "income_year"]

# Number of look-through levels to compute before materializing to truncate the lineage.
LEVELS_PER_PASS = 3
# Number of extra pointer hops towards a local leader before the graph is contracted.
LEADER_HOPS = 3


def look_through_share(
    classified: DataFrame, foreign_shares: DataFrame, levels: int = 10
) -> DataFrame:
    """Compute each company's direct plus indirect foreign share, up to ``levels`` of holders.

    Only companies that are themselves holders propagate a share, so every level except the last
    processes only the stakes in those companies, and only non-zero values are propagated.
    ``foreign_shares`` is scanned more than once.
    """
    corporate = classified.filter(
        (col("holder_type") == CORPORATE) & isnotnull("shares")
    )
    corporate = corporate.groupBy(*COMPANY_YEAR_KEY, "holder_id").agg(
        F.sum("shares").alias("shares")
    )
    direct = foreign_shares.select(
        *COMPANY_YEAR_KEY, "total_shares", col("foreign_share").alias("direct")
    )
    stakes = materialize(
        lookup_join(corporate, direct.drop("direct"), COMPANY_YEAR_KEY, "inner"),
        "stakes",
    )

    holders = stakes.select(HOLDER_YEAR_KEY).distinct().toDF(*COMPANY_YEAR_KEY)
    sources = stack(stakes, direct.filter(col("direct") != 0))
    sources = materialize(
        lookup_join(sources, holders, COMPANY_YEAR_KEY, "inner"), "stakes_in_holders"
    )
    stakes_in_holders = sources.filter(isnotnull("holder_id")).drop("direct")
    holder_direct_shares = sources.filter(isnull("holder_id")).select(direct.columns)

    current_shares = holder_direct_shares.withColumn("value", col("direct"))
    for level in range(1, levels):
        current_shares = _propagate_to_subsidiaries(
            current_shares, stakes_in_holders, holder_direct_shares
        )
        if level % LEVELS_PER_PASS == 0:
            current_shares = materialize(current_shares, "look_through")
    return _propagate_to_subsidiaries(current_shares, stakes, direct).select(
        "income_year",
        "company_id",
        col("direct").alias("direct_share"),
        col("value").alias("look_through_share"),
    )


def _propagate_to_subsidiaries(
    current_shares: DataFrame, stakes: DataFrame, direct: DataFrame
) -> DataFrame:
    holder_shares = current_shares.select(*COMPANY_YEAR_KEY, "value").toDF(
        *HOLDER_YEAR_KEY, "value"
    )
    inherited = lookup_join(stakes, holder_shares, HOLDER_YEAR_KEY, "inner").select(
        *COMPANY_YEAR_KEY,
        "total_shares",
        (col("shares") * col("value")).alias("inherited"),
    )
    updated_share = total("direct") + total("inherited") / F.max("total_shares")
    return (
        stack(direct, inherited)
        .groupBy(COMPANY_YEAR_KEY)
        .agg(total("direct").alias("direct"), updated_share.alias("value"))
    )


def find_ownership_networks(
    holdings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group organisations connected by any corporate shareholding into networks, per year.

    A network's id is its smallest member id. An unconnected company forms a network of size 1.
    """
    is_edge = (length("holder_id") == settings.organisation_id_length) & (
        col("shares") > 0
    )
    neighbour = when(is_edge, col("holder_id")).otherwise(col("company_id"))
    edges = holdings.select(
        "income_year", col("company_id").alias("node"), neighbour.alias("other")
    )
    return find_connected_components(edges, ["income_year"]).toDF(
        "income_year", "org_id", "network_id", "network_size"
    )


def find_connected_components(
    edges: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node id) and the component ``size``.

    ``edges`` holds undirected edges between ``node`` and ``other``, with one graph per value of
    ``group_keys``; a self-loop only declares a node. Each iteration contracts nodes into a nearby
    leader and keeps only the edges between leaders. The graph shrinks geometrically regardless of
    its diameter, and the edges of high-degree nodes are combined map-side before the shuffle.
    """
    remaining = materialize(_to_undirected_edges(edges, group_keys), "ties")
    leader_mappings = []
    while not leader_mappings or not remaining.isEmpty():
        leaders = materialize(_elect_leaders(remaining, group_keys), "leaders")
        leader_mappings.append(leaders)
        for endpoint in ("node", "other"):
            remaining = _replace_with_leader(remaining, leaders, endpoint, group_keys)
        leader_edges = remaining.filter(col("node") != col("other"))
        remaining = materialize(_to_undirected_edges(leader_edges, group_keys), "ties")

    members = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        members = _replace_with_leader(leaders, members, "leader", group_keys)
    members = materialize(members, "members")
    components = members.groupBy("leader", *group_keys).agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    labelled = lookup_join(members, components, ["leader", *group_keys])
    return labelled.select(*group_keys, "node", "component", "size")


def _to_undirected_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.select(*group_keys, *endpoints).distinct()


def _elect_leaders(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Point each node to the minimum of itself and its neighbours, then follow the pointers.

    Nodes are ordered by hash. Ordered by id, a chain of increasing ids would contract only at one end.
    """
    endpoints = ["node", "other"]
    hashed_ids = [
        struct(xxhash64(endpoint).alias("lot"), col(endpoint).alias("id"))
        for endpoint in endpoints
    ]
    min_endpoint = least(*hashed_ids).alias("first")
    candidates = edges.select(
        *group_keys, min_endpoint, explode(array(endpoints)).alias("node")
    )
    pointers = candidates.groupBy("node", *group_keys).agg(
        F.min("first").getField("id").alias("leader")
    )
    leaders = pointers = materialize(pointers, "pointers")
    for _ in range(LEADER_HOPS):
        leaders = _replace_with_leader(leaders, pointers, "leader", group_keys)
    return leaders


def _replace_with_leader(
    rows: DataFrame, leaders: DataFrame, column: str, group_keys: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.select("node", *group_keys, "leader").toDF(
        column, *group_keys, "_next"
    )
    joined = lookup_join(rows, leader_lookup, [column, *group_keys])
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
