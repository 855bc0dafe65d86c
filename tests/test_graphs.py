"""Test graph operators against pure-Python traversals on random graphs with cycles, hubs and long chains."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from stakeline import Study
from stakeline.operators import chains, networks
from stakeline.sources.scratch import materialize
from tests.made_up import make_df, holding_row, write_registers
from tests.support import assert_same_rows

LINKS_SCHEMA = "income_year int, company_id string, parent_id string"


def random_parents(seed):
    """Generate a (year, company) -> parent map with a long chain, a long cycle and a tail into the cycle."""
    rng = random.Random(seed)
    ids = [f"{n:04}" for n in range(500)]
    parents = {}
    for year in (2024, 2025):
        rng.shuffle(ids)
        chain = ids[:70]
        cycle = ids[70:111]
        tail = ids[111:140]
        remaining = ids[140:]
        links = dict(zip(chain, chain[1:], strict=False))
        links.update(zip(cycle, [*cycle[1:], cycle[0]], strict=True))
        links.update(zip(tail, [*tail[1:], cycle[5]], strict=True))
        for n, company in enumerate(remaining):
            nearby_ids = remaining[max(n - 3, 0) : n + 2]
            if rng.random() < 0.85:
                links[company] = rng.choice(nearby_ids if rng.random() < 0.8 else ids)
        parents.update({(year, company): parent for company, parent in links.items()})
    return parents


def walk_ancestors(parents, year, company, max_depth=10**9):
    path = [company]
    while len(path) <= max_depth and parents.get((year, path[-1]), company) not in path:
        path.append(parents[year, path[-1]])
    return path


@pytest.mark.parametrize("max_depth", [1, 2, 4, 5, 10, 17])
def test_resolve_group_tops_matches_reference_traversal(spark, max_depth):
    parents = random_parents(max_depth)
    links_df = make_df(
        spark, LINKS_SCHEMA, [(*key, parent) for key, parent in parents.items()]
    )
    paths = {key: walk_ancestors(parents, *key, max_depth) for key in parents}
    group_tops_df = chains.resolve_group_tops(links_df, max_depth)
    assert_same_rows(
        group_tops_df.select(
            "income_year", "company_id", "group_top", "depth"
        ).collect(),
        [(*key, path[-1], len(path) - 1) for key, path in paths.items()],
    )


def reference_cycle_info(parents, year, company):
    path = walk_ancestors(parents, year, company)
    if (year, path[-1]) not in parents:
        return "too_deep", path[-1], len(path) - 1, None
    distance = path.index(parents[year, path[-1]])
    cycle = path[distance:]
    return "below_cycle" if distance else "on_cycle", min(cycle), distance, len(cycle)


@pytest.mark.parametrize(
    "parents", [random_parents(0), {(2024, "a"): "b"}], ids=["many", "none"]
)
def test_truncated_chains_resolve_to_root_or_cycle(spark, parents):
    rows = []
    for (year, company), parent in parents.items():
        path = walk_ancestors(parents, year, company, 10)
        rows.append(
            (
                year,
                company,
                parent,
                path[-1],
                len(path) - 1,
                (year, path[-1]) in parents,
            )
        )
    schema = """income_year int, company_id string, own_top_key string, group_top string,
        depth int, is_cut boolean"""
    chain_df = materialize(make_df(spark, schema, rows), "chain")
    assert_same_rows(
        chains.diagnose_truncated_chains(chain_df, col("is_cut")).collect(),
        [
            (*row[:2], *reference_cycle_info(parents, *row[:2]))
            for row in rows
            if row[-1]
        ],
    )


def reference_connected_components(edges):
    """Return (year, node, smallest node in its component, component size) for each node."""
    neighbours = defaultdict(set)
    for year, node, neighbour in edges:
        neighbours[year, node].add((year, neighbour))
        neighbours[year, neighbour].add((year, node))
    root_by_node = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in root_by_node:
                root_by_node[node] = root
                frontier.extend(neighbours[node])
    component_sizes = Counter(root_by_node.values())
    return [
        (*node, root[1], component_sizes[root]) for node, root in root_by_node.items()
    ]


def test_connected_components_handle_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(3)
    edges = [(2024, f"c{n:04}", f"c{n + 1:04}") for n in range(300)]
    edges += [(2024, "hub", f"leaf{n}") for n in range(300)] * 2
    edges += [
        (2025, *(f"c{n:04}" for n in rng.choices(range(400), k=2))) for _ in range(220)
    ]
    edges += [(2024, "alone", "alone"), (2025, "hub", "hub")]
    edges_df = make_df(spark, "income_year int, node string, other string", edges)
    components_df = networks.find_connected_components(edges_df, ["income_year"])
    assert_same_rows(components_df.collect(), reference_connected_components(edges))


def test_ownership_networks_match_reference_on_sample_data(spark, data_root):
    holdings_df = Study.open(spark, str(data_root / "sf0.01")).holdings
    edges = []
    for row in holdings_df.collect():
        is_edge = len(row.holder_id or "") == 9 and (row.shares or 0) > 0
        edges.append(
            (
                row.income_year,
                row.company_id,
                row.holder_id if is_edge else row.company_id,
            )
        )
    assert_same_rows(
        networks.find_ownership_networks(holdings_df).collect(),
        reference_connected_components(edges),
    )


def test_look_through_includes_minority_stakes_and_treasury_shares_up_to_ten_levels(
    spark, tmp_path
):
    def make_firm(company_no):
        return f"{company_no:09}", "FIRM", "NO"

    foreign_holder = ("X1", "ALFA", "SE")
    domestic_person = ("1965", "OLA", "NO")
    unknown_firm = make_firm(999)
    stakes_by_company = {
        0: [(foreign_holder, 1)],
        **{n: [(make_firm(n - 1), 1)] for n in range(1, 12)},
        20: [(foreign_holder, 1), (make_firm(20), 1)],
        21: [
            (make_firm(0), 1),
            (make_firm(0), 1),
            (make_firm(1), "n/a"),
            (unknown_firm, 3),
            (domestic_person, 3),
        ],
        22: [(foreign_holder, 0)],
    }
    rows = [
        holding_row(2024, make_firm(n)[0], *stake)
        for n, stakes in stakes_by_company.items()
        for stake in stakes
    ]
    study = Study.open(spark, write_registers(tmp_path, holdings=rows))
    result_df = networks.look_through_share(
        study.model_holdings, study.direct_foreign_share
    )
    assert {
        int(row.company_id): row.look_through_share for row in result_df.collect()
    } == {
        **dict.fromkeys(range(11), 1.0),
        11: 0.0,
        20: 1 - 0.5**11,
        21: 0.25,
    }
