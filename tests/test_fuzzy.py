"""Test fuzzy name matching against a brute-force pairwise comparison. All names are synthetic."""

import random

import pytest

from stakeline.operators import fuzzy
from tests.made_up import make_df
from tests.support import assert_same_rows


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def misspell(rng, name, alphabet):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randrange(2) :]
    return name


@pytest.mark.parametrize(
    ("alphabet", "lengths", "suffix", "max_edits", "max_bucket_entries"),
    [
        ("ABCÆØÅ", (6, 14), "HOLDINGLTD", 2, 32),
        ("AØ", (1, 9), "", 2, 3),
        ("ABØ", (4, 8), "INTERNATIONALE", 1, 3),
    ],
    ids=["shared suffix", "short and dense", "one edit"],
)
def test_similar_names_match_brute_force_pairs(
    spark, alphabet, lengths, suffix, max_edits, max_bucket_entries
):
    rng = random.Random(alphabet)
    reference_names = [
        "".join(rng.choices(alphabet, k=rng.randint(*lengths))) + suffix
        for _ in range(120)
    ]
    query_names = [misspell(rng, name, alphabet) for name in reference_names]
    matches_df = fuzzy.find_similar_names(
        make_df(
            spark,
            "name string",
            [(name,) for name in [*query_names, *query_names[:9], None]],
        ),
        make_df(spark, "name string", [(name,) for name in [*reference_names, None]]),
        max_edits,
        max_bucket_entries,
    )
    scored_pairs = [
        (a, b, edit_distance(a, b))
        for a in set(query_names)
        for b in set(reference_names)
    ]
    assert_same_rows(
        matches_df.collect(), [pair for pair in scored_pairs if pair[2] <= max_edits]
    )
