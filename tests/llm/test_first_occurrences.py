"""Test first-occurrence lookup, with direct and multi-level shuffles, against an in-memory index."""

import numpy as np
import pyarrow.compute as pc
import pytest

from stakeline.llm import first_occurrences
from stakeline.llm.first_occurrences import Occurrences, map_anchors
from stakeline.llm.tokens import mix64
from tests.llm.made_up import to_sorted_tuples

LENGTH = 30


@pytest.mark.parametrize("max_fan_out", [512, 5, 3])
def test_anchors_match_reference_at_any_shuffle_depth(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr(first_occurrences, "MAX_FAN_OUT", max_fan_out)
    values = np.random.default_rng(0).zipf(1.2, (200, LENGTH)) % 100_000
    rows = list(enumerate(values.tolist(), start=-50))

    def extract_occurrences(block):
        flat_values = (
            pc.list_flatten(pc.split_pattern(block["text"], " "))
            .cast("int64")
            .to_numpy()
        )
        return Occurrences(
            *np.divmod(np.arange(len(flat_values)), LENGTH), mix64(flat_values)
        )

    def list_anchors(doc_id, anchors):
        return [(doc_id, *anchor) for anchor in anchors.T.tolist()]

    texts = [(doc_id, " ".join(map(str, doc_values))) for doc_id, doc_values in rows]
    docs_df = spark.createDataFrame(texts, "doc_id long, text string")
    schema = "doc_id long, position long, source long, source_position long"
    anchors_df = map_anchors(docs_df, 20, extract_occurrences, list_anchors, schema)

    inverted_index = {}
    for doc_id, doc_values in rows:
        for position, value in enumerate(doc_values):
            inverted_index.setdefault(value, []).append((doc_id, position))
    cross_doc_postings = [
        postings
        for postings in inverted_index.values()
        if postings[0][0] != postings[-1][0]
    ]
    assert to_sorted_tuples(anchors_df) == to_sorted_tuples(
        (*repeat, *postings[0])
        for postings in cross_doc_postings
        for repeat in postings[1:]
    )


@pytest.mark.parametrize("blocks", [1, 512, 513, 250_000, 25_000_000])
def test_topology_limits_fan_out_and_routes_hashes_to_their_shards(blocks):
    topology = first_occurrences._ShuffleTopology.spanning(blocks)
    assert blocks <= topology.size <= 1.1 * blocks
    shards = np.random.default_rng(blocks).integers(topology.size, size=100_000)
    node = blocks - 1
    for level in range(topology.levels):
        routes = topology.routes(node, level, shards << first_occurrences.HASH_BITS)
        assert len(routes) <= first_occurrences.MAX_FAN_OUT
        node, indices = routes.popitem()
        shards = shards[indices]
    assert (shards == node).all()
