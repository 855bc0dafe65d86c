"""Beneficial owners: holders whose direct and indirect interest in a company exceeds 25%."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    length,
    lit,
    log2,
    when,
)

from stakeline.functions.numbers import sum_if
from stakeline.operators.bloom import build_prefilter
from stakeline.operators.holders import with_stake
from stakeline.operators.holdings import CORPORATE, FOREIGN
from stakeline.operators.joins import COMPANY_YEAR_KEY, lookup_join, stack
from stakeline.operators.path_sums import OWNERSHIP_KEY, sum_paths_between
from stakeline.sources.scratch import materialize

# Slightly above 25%, so that rounding errors cannot make an interest of exactly 25% qualify.
MIN_INTEREST = 0.250001

# Until a company's paths reach this fan-out, traversing them all is cheaper than pruning.
DEFAULT_PATH_BUDGET = 64

VIA_YEAR_KEY = ["via", "income_year"]
SUM_COLUMNS = ["interest", "direct_stake", "foreign_interest"]


def find_beneficial_owners(
    holders: DataFrame,
    public: DataFrame,
    min_interest: float = MIN_INTEREST,
    max_depth: int = 10,
) -> DataFrame:
    """Return the owners whose total ``interest`` in a private company exceeds ``min_interest``.

    Interest is summed over all paths. A path goes from company to holder, through at most
    ``max_depth`` private domestic companies, which it may revisit, and ends at any other holder.
    ``holders`` has one row per company, year and key. It is read more than once, unless it already
    has a ``stake`` column.

    Joining every company to all of its upstream holders would multiply a large group's rows by its
    top's many small holders. A stake therefore counts as small if all such stakes combined could
    not give any owner half the threshold. Small stakes are looked up only for the few owners they
    could push over the threshold.

    In a dense graph of minority stakes, every company is reachable from every other, so low-weight
    paths are pruned, up to a quarter of the threshold per company. Pruned paths count in full
    during candidate selection, and the candidates' interests are then summed by bidirectional
    search. The result is exact.
    """
    stakes = _get_private_company_stakes(holders, public)
    edges = stakes.filter("passes")
    terminal_stakes = stakes.filter(~col("passes"))
    parents = edges.select("owner_key", "income_year").distinct().toDF(*VIA_YEAR_KEY)
    parents = materialize(parents, "holding_companies")
    # After the first hop, a path visits only holding companies.
    is_parent = build_prefilter(parents, stakes)
    paths = _aggregate_path_weights(
        stakes, parents, is_parent, max_depth, min_interest / 4
    )

    has_edges = build_prefilter(edges.select(COMPANY_YEAR_KEY), terminal_stakes)
    direct_only_interests = _compute_path_contributions(
        _to_zero_depth_paths(terminal_stakes.filter(~has_edges))
    )
    parent_terminal_stakes = terminal_stakes.withColumnRenamed(
        "company_id", "via"
    ).filter(is_parent)
    direct_paths = _to_zero_depth_paths(terminal_stakes.filter(has_edges))
    resolved, candidates = _compute_interests(
        paths, direct_paths, parent_terminal_stakes, min_interest, max_depth
    )

    has_pruned_paths = isnotnull("unexplored")
    results = [
        direct_only_interests,
        resolved,
        candidates.filter(~has_pruned_paths).drop("unexplored"),
    ]
    unresolved_pairs = candidates.filter(has_pruned_paths).select(OWNERSHIP_KEY)
    if not unresolved_pairs.isEmpty():
        results.append(sum_paths_between(unresolved_pairs, stakes, max_depth))
    return stack(*results).filter(col("interest") > min_interest)


def _get_private_company_stakes(holders: DataFrame, public: DataFrame) -> DataFrame:
    """Return the positive stakes in private companies, read from materialized data.

    ``passes`` is true if paths continue through the stake's holder.
    """
    holder_stakes = holders if "stake" in holders.columns else with_stake(holders)
    private_stakes = holder_stakes.join(public, "company_id", "left_anti").select(
        *COMPANY_YEAR_KEY,
        col("holder_key").alias("owner_key"),
        (col("holder_type") == FOREIGN).alias("is_foreign"),
        "stake",
        col("holder_type").eqNullSafe(CORPORATE).alias("is_corporate"),
    )
    private_stakes = materialize(private_stakes, "private_stakes")
    valid_stakes = private_stakes.filter(isnotnull("owner_key") & (col("stake") > 0))
    companies = (
        private_stakes.select(COMPANY_YEAR_KEY)
        .distinct()
        .toDF("owner_key", "income_year")
    )
    corporate_stakes = lookup_join(
        valid_stakes.filter("is_corporate"),
        companies.withColumn("passes", lit(True)),
        companies.columns,
    )
    stakes = stack(
        valid_stakes.filter(~col("is_corporate")),
        materialize(corporate_stakes, "corporate_stakes"),
    )
    return stakes.withColumn("passes", isnotnull("passes")).drop("is_corporate")


def _aggregate_path_weights(
    stakes: DataFrame,
    parents: DataFrame,
    is_parent: Column,
    max_depth: int,
    pruning_budget: float,
) -> DataFrame:
    """Sum the ``weight`` of the paths from a company to a ``via`` at each ``depth``, starting at 1.

    A company's ``pruning_budget`` is split evenly wherever its paths branch. Branches that cannot
    give an owner more than their ``portion`` of it are expanded only while a layer has no more rows
    than there are edges. Rows with a null ``via`` hold an upper bound on the contribution of the
    pruned branches, which stays within the budget.

    Holders with similar stakes are evaluated as one bucket (``bundle``), so pruned holders are
    never enumerated.
    """
    edges = stakes.filter("passes").select(
        col("company_id").alias("via"),
        "income_year",
        "owner_key",
        "stake",
        floor(log2("stake")).alias("bundle"),
    )
    bucket_key = [*VIA_YEAR_KEY, "bundle"]
    bucket_size = count("*")
    buckets = materialize(
        edges.groupBy(bucket_key).agg(
            F.sum("stake").alias("pooled"),
            when(bucket_size == 1, F.min("owner_key")).alias("only_holder"),
            bucket_size.alias("holders"),
            F.sum(bucket_size).over(Window.partitionBy(VIA_YEAR_KEY)).alias("branches"),
        ),
        "bundles",
    )
    is_multi_holder = col("holders") > 1
    members = materialize(
        lookup_join(edges, buckets.filter(is_multi_holder), bucket_key, "left_semi"),
        "members",
    )
    weight = col("weight")
    portion = col("portion") / col("branches")
    upper_bound = col("pooled") * _compute_interest_upper_bound(
        stakes, parents, max_depth
    )
    exceeds_budget = weight * upper_bound > pruning_budget * portion * col("holders")

    seed_columns = {"company_id": col("via"), "weight": lit(1.0), "portion": lit(1.0)}
    frontier = buckets.withColumns(seed_columns)
    row_budget = edges.count()
    layers = [
        frontier.select(
            *COMPANY_YEAR_KEY, "via", "weight", lit(0).alias("depth")
        ).limit(0)
    ]
    for depth in range(1, max_depth + 1):
        if depth > 1:
            next_frontier = lookup_join(
                layers[-1].drop("depth"),
                buckets.filter(is_parent),
                VIA_YEAR_KEY,
                "inner",
            )
            frontier = materialize(next_frontier, "forks")
        fanout_cutoff = _find_fanout_cutoff(frontier, row_budget)
        if fanout_cutoff is None:
            break
        should_expand = (
            exceeds_budget
            | (portion >= 1 / DEFAULT_PATH_BUDGET)
            | (col("branches") < fanout_cutoff)
        )
        layer_members = members.filter(is_parent) if depth > 1 else members
        single_row_columns = {
            "owner_key": when(should_expand, col("only_holder")),
            "stake": when(should_expand, col("pooled")).otherwise(upper_bound),
        }
        hops = stack(
            frontier.filter(~(should_expand & is_multi_holder)).withColumns(
                single_row_columns
            ),
            lookup_join(
                frontier.filter(should_expand & is_multi_holder),
                layer_members,
                bucket_key,
                "inner",
            ),
        )
        layer = hops.groupBy(*COMPANY_YEAR_KEY, col("owner_key").alias("via")).agg(
            F.sum(weight * col("stake")).alias("weight"),
            F.sum(portion).alias("portion"),
        )
        layers.append(materialize(layer, "paths").withColumn("depth", lit(depth)))
    return stack(*layers).drop("portion")


def _find_fanout_cutoff(frontier: DataFrame, row_budget: int) -> int | None:
    """Return the fan-out below which all frontier rows can be expanded within ``row_budget``.

    Return None if the frontier is empty.
    """
    histogram = (
        frontier.groupBy(length(F.bin("branches"))).agg(F.sum("holders")).collect()
    )
    cutoff = None
    for bit_length, holder_count in sorted(histogram):
        row_budget -= holder_count
        if row_budget < 0:
            return 2 ** (bit_length - 1)
        cutoff = 2**bit_length
    return cutoff


def _compute_interest_upper_bound(
    stakes: DataFrame, parents: DataFrame, max_depth: int
) -> Column:
    """Return an upper bound on any owner's interest in a holding company.

    The bound is 1 unless negative share counts inflate the stakes.
    """
    totals = (
        stakes.groupBy(COMPANY_YEAR_KEY).agg(F.sum("stake")).toDF(*VIA_YEAR_KEY, "held")
    )
    max_total = (
        totals.filter(col("held") > 1)
        .join(parents, VIA_YEAR_KEY)
        .agg(F.max("held"))
        .first()[0]
    )
    return F.pow(lit(max_total or 1.0), max_depth)


def _compute_interests(
    paths: DataFrame,
    direct_paths: DataFrame,
    terminal_stakes: DataFrame,
    min_interest: float,
    max_depth: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the interests resolved by direct and large stakes alone, and the remaining candidates.

    Candidates may exceed ``min_interest``. Their interests are also exact, unless some of the
    company's paths were pruned (``unexplored`` is not null).
    """
    is_expanded = isnotnull("via")
    weight = col("weight")
    expanded_paths = paths.filter(is_expanded)
    # Path weights sum to at most 1 per depth. If negative share counts inflate them, no stake is
    # treated as small.
    max_expected_weight = max_depth + 1
    is_large = col("stake") > min_interest / 2 / max_expected_weight
    weights = paths.groupBy(COMPANY_YEAR_KEY).agg(
        (sum_if(is_expanded, "weight") > max_expected_weight).alias("is_inflated"),
        F.sum(when(~is_expanded, weight)).alias("unexplored"),
    )
    inflated_or_pruned = weights.filter(col("is_inflated") | isnotnull("unexplored"))
    inflated_or_pruned = materialize(inflated_or_pruned, "unusual_weights")

    small_stakes = terminal_stakes.filter(~is_large)
    included_paths = [
        direct_paths,
        lookup_join(
            expanded_paths, terminal_stakes.filter(is_large), VIA_YEAR_KEY, "inner"
        ),
    ]
    expanded_paths = expanded_paths.filter(
        build_prefilter(small_stakes.select(VIA_YEAR_KEY).distinct(), expanded_paths)
    )
    inflated = inflated_or_pruned.filter("is_inflated")
    if not inflated.isEmpty():
        inflated_paths = lookup_join(
            expanded_paths, inflated, COMPANY_YEAR_KEY, "left_semi"
        )
        included_paths.append(
            lookup_join(inflated_paths, small_stakes, VIA_YEAR_KEY, "inner")
        )
        expanded_paths = lookup_join(
            expanded_paths, inflated, COMPANY_YEAR_KEY, "left_anti"
        )
    # Small stakes add at most half the threshold, and pruned paths at most a quarter.
    large_owners = _sum_contributions(
        _compute_path_contributions(stack(*included_paths))
    ).filter(col("interest") > min_interest / 5)
    large_owners = materialize(large_owners, "large_owners")

    lookup_pairs = large_owners.filter(
        build_prefilter(expanded_paths.select(COMPANY_YEAR_KEY), large_owners)
    ).select(OWNERSHIP_KEY)
    candidate_paths = lookup_join(
        expanded_paths, lookup_pairs, COMPANY_YEAR_KEY, "inner"
    )
    small_interests = _compute_path_contributions(
        lookup_join(
            candidate_paths, small_stakes, [*VIA_YEAR_KEY, "owner_key"], "inner"
        )
    )
    small_interests = materialize(small_interests, "small_interests")

    may_increase = build_prefilter(
        stack(small_interests, inflated_or_pruned).select(COMPANY_YEAR_KEY),
        large_owners,
    )
    totals = _sum_contributions(
        stack(large_owners.filter(may_increase), small_interests)
    )
    candidates = lookup_join(
        totals, inflated_or_pruned.drop("is_inflated"), COMPANY_YEAR_KEY
    ).filter(col("interest") + coalesce("unexplored", lit(0.0)) > min_interest)
    return large_owners.filter(~may_increase), materialize(
        candidates, "candidate_owners"
    )


def _to_zero_depth_paths(terminal_stakes: DataFrame) -> DataFrame:
    return terminal_stakes.withColumns({"weight": lit(1.0), "depth": lit(0)})


def _compute_path_contributions(paths: DataFrame) -> DataFrame:
    interest = col("weight") * col("stake")
    return paths.select(
        *OWNERSHIP_KEY,
        interest.alias("interest"),
        when(col("depth") == 0, interest).otherwise(0.0).alias("direct_stake"),
        when(col("is_foreign"), interest).otherwise(0.0).alias("foreign_interest"),
        col("depth").alias("min_depth"),
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    return contributions.groupBy(OWNERSHIP_KEY).agg(
        *sums, F.min("min_depth").alias("min_depth")
    )
