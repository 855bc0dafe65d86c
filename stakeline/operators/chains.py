"""Majority ownership graph traversal. A company has at most one parent per year; cycles can occur.

Paths are joined to paths rather than to single edges, so their length multiplies in every pass
and the number of passes is logarithmic. Each pass extends only the incomplete paths.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
)

from stakeline.operators.bloom import build_prefilter
from stakeline.operators.joins import (
    COMPANY_YEAR_KEY,
    GROUP_YEAR_KEY,
    lookup_join,
    stack,
)
from stakeline.sources.scratch import materialize

# Number of joins between lineage truncations. Three joins quadruple the path length.
JOINS_PER_PASS = 3


def attach_group_top(
    nodes: DataFrame,
    public: DataFrame,
    has_parent: Column,
    own_columns: Sequence[str],
    top_columns: Sequence[str],
    max_depth: int,
) -> DataFrame:
    """Add each node's ``group_top`` and ``depth``, following ``top_key`` where ``has_parent`` holds.

    The node keeps its ``own_columns``, and the top's ``top_columns`` are added as the struct ``top``.
    The struct is null for a top without holdings, for which only ``has_public_form`` may be known.
    Nodes without a parent are their own top and skip the joins. ``nodes`` is read more than once.
    """
    node_columns = [*COMPANY_YEAR_KEY, *own_columns]
    top_exprs = [
        col("company_id").alias("group_top"),
        struct(*top_columns).alias("top"),
    ]
    roots = nodes.filter(~has_parent).select(
        *node_columns, *top_exprs, lit(0).alias("depth")
    )
    edges = nodes.filter(has_parent).select(
        *node_columns, col("top_key").alias("parent_id")
    )
    tops = nodes.filter(
        build_prefilter(
            edges.select("parent_id", "income_year").toDF(*COMPANY_YEAR_KEY), nodes
        )
    )
    subsidiaries = lookup_join(
        resolve_group_tops(edges, max_depth),
        tops.select("income_year", *top_exprs),
        GROUP_YEAR_KEY,
    )
    subsidiaries = lookup_join(
        subsidiaries, public.withColumnRenamed("company_id", "group_top"), "group_top"
    )
    return stack(roots, subsidiaries)


def resolve_group_tops(edges: DataFrame, max_depth: int) -> DataFrame:
    """Replace each edge's ``parent_id`` with the ``group_top`` it leads to and its ``depth``."""
    top_exprs = {"group_top": element_at("walk", -1), "depth": size("walk") - 1}
    return build_ancestor_paths(edges, max_depth).withColumns(top_exprs).drop("walk")


def build_ancestor_paths(edges: DataFrame, max_depth: int) -> DataFrame:
    """Replace each edge's ``parent_id`` with ``walk``: the company and its ancestors, in order.

    A walk stops at an id without a parent, after ``max_depth`` steps, or before it would revisit
    a company.
    """
    paths = edges.withColumn("ancestors", array("parent_id")).drop("parent_id")
    length = 1
    while length < max_depth:
        if length > 1:
            paths = materialize(paths, "ancestor_paths")
        num_joins = min(JOINS_PER_PASS, math.ceil(max_depth / length) - 1)
        paths = _extend_paths(paths, length, num_joins)
        length *= num_joins + 1
    # After the first repeated id a path only cycles, so deduplicating the ids gives the walk.
    ancestors = F.slice("ancestors", 1, max_depth)
    walk = array_distinct(concat(array("company_id"), ancestors))
    return paths.withColumn("walk", walk).drop("ancestors")


def _extend_paths(paths: DataFrame, length: int, num_joins: int) -> DataFrame:
    """Append up to ``num_joins`` segments to each path that has reached the full ``length``."""
    segments = paths.select(
        "income_year", col("company_id").alias("tip"), col("ancestors").alias("beyond")
    )
    is_extendable = size("ancestors") == length
    extended = coalesce(concat("ancestors", "beyond"), "ancestors")
    active = paths.filter(is_extendable)
    for segment_index in range(1, num_joins + 1):
        active = active.withColumn("tip", get("ancestors", segment_index * length - 1))
        active = lookup_join(
            active, segments, ["tip", "income_year"], scatter_by="company_id"
        )
        active = active.withColumn("ancestors", extended).drop("tip", "beyond")
    return active if length == 1 else active.unionByName(paths.filter(~is_extendable))


def diagnose_truncated_chains(chain: DataFrame, is_cut: Column) -> DataFrame:
    """Determine whether each truncated chain leads to a top beyond the depth limit or to a cycle.

    ``end_id`` is that top or the cycle's smallest id, and ``distance`` counts the steps to the top
    or to the first company on the cycle. ``chain`` is read more than once.
    """
    edges = chain.filter(is_cut).select(
        *COMPANY_YEAR_KEY, col("own_top_key").alias("parent_id")
    )
    # With cycle edges removed, every walk terminates at a cycle member or an untruncated chain.
    cycle_members = materialize(
        _find_cycle_members(_run_pointer_jumping(edges)), "cycle_members"
    )
    walks = _run_pointer_jumping(
        edges.join(cycle_members, COMPANY_YEAR_KEY, "left_anti")
    )

    terminal_nodes = cycle_members.withColumn("depth", lit(0)).unionByName(
        chain.filter(~is_cut).select(
            *COMPANY_YEAR_KEY, "depth", col("group_top").alias("end_id")
        ),
        allowMissingColumns=True,
    )
    off_cycle = lookup_join(
        walks,
        terminal_nodes.withColumnRenamed("company_id", "tip"),
        ["tip", "income_year"],
    )
    reason = when(isnull("cycle_length"), "too_deep").otherwise("below_cycle")
    columns = [
        "income_year",
        "company_id",
        "reason",
        "end_id",
        "distance",
        "cycle_length",
    ]
    off_cycle = off_cycle.withColumns(
        {"reason": reason, "distance": (col("steps") + col("depth")).cast("int")}
    )
    on_cycle = cycle_members.withColumns(
        {"reason": lit("on_cycle"), "distance": lit(0)}
    )
    return off_cycle.select(columns).unionByName(on_cycle.select(columns))


def _run_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Follow edges with no depth limit, returning each walk's last node (``tip``) and ``steps``.

    Walks that stay ``open`` have entered a cycle. Their tips are exactly the companies on cycles.
    For those companies, ``smallest`` (the minimum id visited) is the minimum id of their cycle.
    """
    walks = edges.select(
        *COMPANY_YEAR_KEY,
        col("parent_id").alias("tip"),
        lit(1).cast("bigint").alias("steps"),
        col("company_id").alias("smallest"),
        lit(True).alias("open"),
    )
    previous_counts = None
    while True:
        walks = materialize(_pointer_jump_step(walks), "walks")
        state = (
            walks.filter("open")
            .agg(
                count("*").alias("walks"),
                count_distinct("tip", "income_year").alias("tips"),
                count_if("improved").alias("improved"),
            )
            .first()
        )
        converged = (state.walks, state.tips) == previous_counts and state.improved == 0
        if converged or state.walks == 0:
            return walks
        previous_counts = state.walks, state.tips


def _pointer_jump_step(walks: DataFrame) -> DataFrame:
    state_columns = ["tip", "steps", "smallest", "open"]
    segments = walks.select(
        "income_year",
        col("company_id").alias("tip"),
        struct(*state_columns).alias("beyond"),
    )
    updates = {
        "tip": coalesce("beyond.tip", "tip"),
        "steps": col("steps") + coalesce("beyond.steps", lit(0)),
        "smallest": least("smallest", "beyond.smallest"),
        "open": coalesce("beyond.open", lit(False)),
    }
    active = walks.filter("open").withColumn("smallest_before", col("smallest"))
    for _ in range(JOINS_PER_PASS):
        active = lookup_join(active, segments, ["tip", "income_year"])
        active = active.withColumns(updates).drop("beyond")
    improved = (col("smallest") < col("smallest_before")).alias("improved")
    completed = walks.filter(~col("open")).withColumn("improved", lit(False))
    return active.select(*COMPANY_YEAR_KEY, *state_columns, improved).unionByName(
        completed
    )


def _find_cycle_members(walks: DataFrame) -> DataFrame:
    cyclic_walks = walks.filter("open")
    tips = cyclic_walks.select(col("tip").alias("company_id"), "income_year").distinct()
    members = cyclic_walks.join(tips, COMPANY_YEAR_KEY).select(
        *COMPANY_YEAR_KEY, col("smallest").alias("end_id")
    )
    cycle_key = ["end_id", "income_year"]
    lengths = members.groupBy(cycle_key).agg(
        count("*").cast("int").alias("cycle_length")
    )
    return lookup_join(members, lengths, cycle_key)
