"""Test decontamination against a brute-force shingle search."""

import re

import pytest

from stakeline.llm import decontamination
from stakeline.llm.decontamination import (
    MAX_BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATED_ROW,
    ascii_lower,
    make_documents_df,
    filter_rows_with_id,
    to_sorted_tuples,
    random_words,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def reference_contamination(rows, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    shingle_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            shingle_index.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in set(filter_rows_with_id(rows)):
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, shingle_index)):
            for start in range(len(words) - length + 1):
                if item_ids := shingle_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.update(item_ids)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        ), bool(matched_positions)


@pytest.mark.parametrize("block_bytes", [MAX_BLOCK_BYTES, 20_000])
def test_contamination_matches_reference(spark, block_bytes):
    items = [(i, " ".join(random_words(i, 4 + i, vocabulary=2))) for i in range(22)]
    items += [
        (30, "ONE"),
        (31, "greatest, id!"),
        (32, None),
        (33, "?!"),
        (34, "σασ"),
        (35, "ΣΑΣ İ"),
    ]
    items += [
        (None, "the least id"),
        (100, LONG_TEXT[-200:]),
        (101, DUPLICATED_ROW[1]),
        items[5],
    ]
    rows = [
        (i, "-".join(random_words(500 + i, i, vocabulary=2)).upper())
        for i in range(120)
    ] + EDGE_CASE_ROWS
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), 10, block_bytes
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_contamination(rows, items)
    )


def test_contamination_requires_ten_consecutive_words(spark):
    item = random_words(1, 30)
    texts = [item[3:13], item[3:12], item[:9] + ["but"] + item[9:18], item[12:2:-1]]
    docs_df = make_documents_df(spark, [*enumerate(map(" ".join, texts)), (4, None)])
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item))])
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 4]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert to_sorted_tuples(result_df) == [(1, 2, [], [], False), (2, 0, [], [], False)]


@pytest.mark.parametrize("block_bytes", [MAX_BLOCK_BYTES, 1])
def test_plans_scan_documents_twice_without_python_udfs(
    spark, data_root, monkeypatch, block_bytes
):
    plans = []
    original_materialize = decontamination.materialize

    def materialize_spy(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    docs_df, benchmark_df = (
        spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
        for name in ("documents", "benchmark")
    )
    materialize_spy(
        find_contamination(docs_df, benchmark_df, 10, block_bytes), "result"
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", "".join(plans))) == 2
    if block_bytes == MAX_BLOCK_BYTES:
        assert "".join(plans).count("BroadcastHashJoin [shingle") >= 2
