"""Tests for bin packing against a brute-force best-fit reference, and for cross-shard invariants."""

import random
from collections import defaultdict

import pytest

from stakeline.llm.packing import (
    PackingRules,
    measure_documents,
    pack,
    pack_texts,
    summarize_bins,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    filter_rows_with_id,
    to_sorted_tuples,
    with_conflicting_columns,
    words_of,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def items(spark, rows):
    schema = "doc_id long, n_tokens long, source string, cluster_id long"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def random_items(count, token_limit):
    """Generate skewed items: about a third share one source and a tenth share one cluster."""
    rng = random.Random(count)
    sources = ["hot", "hot", "hot", "a", "b", "c", "d", "e", None]
    clusters = [0, None, *range(1, 9)]
    return [
        (
            i,
            rng.randrange(token_limit),
            rng.choice(sources),
            (c := rng.choice(clusters)) and c * i % 97,
        )
        for i in range(count)
    ]


def satisfies_packing_rules(bin_items, rules):
    sources = [source for _, _, source, _ in bin_items]
    clusters = [cluster for *_, cluster in bin_items if cluster is not None]
    source_pairs = {
        (a, b) for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j
    }
    return (
        sum(size for _, size, *_ in bin_items) <= rules.capacity
        and len(set(clusters)) == len(clusters)
        and len(set(sources)) <= rules.max_sources
        and source_pairs.isdisjoint(rules.keep_apart)
    )


def test_packing_matches_best_fit_decreasing_reference(spark):
    rules = PackingRules(
        capacity=100, max_sources=2, keep_apart=(("a", "b"), ("c", "c"), ("a", "z"))
    )
    rows, bins = random_items(500, 60), []
    for item in sorted(rows, key=lambda row: (-row[1], row[0])):
        candidate_bins = [
            bin_items
            for bin_items in bins
            if satisfies_packing_rules([*bin_items, item], rules)
        ]
        if candidate_bins:
            max(
                candidate_bins, key=lambda bin_items: sum(row[1] for row in bin_items)
            ).append(item)
        else:
            bins.append([item])
    summaries = summarize_bins(pack(items(spark, rows), rules)).collect()
    assert {row.bin_id: sorted(row.doc_ids) for row in summaries} == {
        bin_id: sorted(item[0] for item in bin_items)
        for bin_id, bin_items in enumerate(bins)
    }


def test_sharded_packing_preserves_tokens_constraints_and_utilization(spark):
    rules = PackingRules(capacity=200, shard_pieces=500)
    rows = random_items(4000, 300)
    bins = defaultdict(list)
    tokens = defaultdict(list)
    for row in (
        pack(items(spark, rows), rules).orderBy("bin_offset", "n_tokens").collect()
    ):
        assert row.bin_offset == sum(size for _, size, *_ in bins[row.bin_id])
        bins[row.bin_id].append((row.doc_id, row.n_tokens, row.source, row.cluster_id))
        tokens[row.doc_id] += range(row.token_start, row.token_start + row.n_tokens)
    assert all(satisfies_packing_rules(bin_items, rules) for bin_items in bins.values())
    assert {i: sorted(positions) for i, positions in tokens.items()} == {
        i: [*range(n)] for i, n, *_ in rows
    }
    assert sum(size for _, size, *_ in rows) / (len(bins) * rules.capacity) > 0.97


def test_packing_is_independent_of_partitioning(spark):
    items_df = items(spark, random_items(600, 9))
    rules = PackingRules(capacity=20, shard_pieces=100)
    assert to_sorted_tuples(pack(items_df, rules)) == to_sorted_tuples(
        pack(items_df.repartition(3), rules)
    )


def test_edge_case_documents_are_packed_exactly_once(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*EDGE_CASE_ROWS, (1, "a copy"), (2, "a copy")]
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    packed_df = pack(measure_documents(with_conflicting_columns(docs_df)))
    assert dict(packed_df.groupBy("doc_id").sum("n_tokens").collect()) == {
        doc_id: len(words_of(text)) for doc_id, text, _ in filter_rows_with_id(rows)
    }
    assert packed_df.filter("doc_id IN (1, 2)").select("bin_id").distinct().count() == 2


def test_sequences_contain_text_pieces_in_order(spark):
    texts = [
        (1, " a b\nc  d e\tf "),
        (2, "g h"),
        (3, "g h"),
        (4, "i"),
        (4, "j k l"),
        (5, None),
    ]
    docs_df = spark.createDataFrame([(*row, "web") for row in texts], DOCUMENT_SCHEMA)
    assert to_sorted_tuples(
        pack_texts(with_conflicting_columns(docs_df), PackingRules(capacity=4))
    ) == [
        (0, [1], ["a b\nc  d "]),
        (1, [4, 4], ["j k l", "i"]),
        (2, [1, 2], ["e\tf ", "g h"]),
        (3, [3], ["g h"]),
    ]
    assert pack_texts(docs_df.limit(0)).collect() == []


def test_sequences_contain_each_word_of_edge_case_documents_once(spark):
    docs_df = spark.createDataFrame(
        [(*row, None) for row in EDGE_CASE_ROWS], DOCUMENT_SCHEMA
    )
    words_by_doc = defaultdict(list)
    for row in pack_texts(docs_df).collect():
        assert sum(len(words_of(text)) for text in row.texts) <= PackingRules().capacity
        for doc_id, text in zip(row.doc_ids, row.texts, strict=True):
            words_by_doc[doc_id] += words_of(text)
    assert {doc_id: sorted(words) for doc_id, words in words_by_doc.items()} == {
        doc_id: sorted(words_of(text))
        for doc_id, text in filter_rows_with_id(EDGE_CASE_ROWS)
        if words_of(text)
    }


def test_rejects_zero_capacity():
    with pytest.raises(ValueError, match="positive"):
        PackingRules(capacity=0)
