"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest

import corpus_pipeline
from stakeline.llm.queries import load_production_vocabulary
from stakeline.llm.token_counts import PieceCounter
from stakeline.sources.scratch import materialize
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    words_of,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = " ".join(random_words(5000, 20))
FOOTER = "\n".join(" ".join(random_words(seed, 4)) for seed in range(6000, 6012))


def make_clean_text(seed):
    return " ".join(random_words(seed, 200))


def wrap_lines(words):
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, len(words), 20)
    )


# "grobnik" is an invented word that stands in for toxic language.
TEXTS = {
    **{i: make_clean_text(i) for i in range(30)},
    **{i: make_clean_text(i).replace(" ", " | ") for i in range(100, 130)},
    **{i: make_clean_text(i) + " grobnik" * 4 for i in range(200, 230)},
    300: f"{make_clean_text(300)}\n{FOOTER}",
    301: f"{make_clean_text(301)}\n{FOOTER}",
    302: f"{make_clean_text(300)}\n{FOOTER}",
    400: " ".join(apply_random_edits(random_words(1, 200), 1, 2)),
    401: make_clean_text(2),
    402: wrap_lines(random_words(402, 200)),
    403: wrap_lines([*random_words(402, 200)[:-1], "another"]),
    500: f"{make_clean_text(500)} {BENCHMARK_ITEM}",
}


def make_documents_df(spark, rows):
    rows = [
        (i, text, None, i and f"source {i % 3}", text and len(text) or None)
        for i, text in rows
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (i, int(i // 100 != 1), int(i // 100 == 2))
        for i in TEXTS
        if i < 300 and i % 100 < 24
    ]
    tables = {
        "documents": make_documents_df(spark, list(TEXTS.items())),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def run_stages(spark, docs_df, corpus_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        yield docs_df


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filtered_dfs, packed_df = run_stages(spark, docs_df, folder)
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in (docs_df, *filtered_dfs)
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {*range(100, 130), *range(200, 230)},
        {302},
        {400, 401, 403},
        {500},
    ]
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)

    final_rows = {row.doc_id: row for row in filtered_dfs[-1].collect()}
    assert {i for i, row in final_rows.items() if row.text != TEXTS[i]} == {301}
    assert final_rows[301].text.startswith(make_clean_text(301))
    assert all(row.n_chars == len(row.text) for row in final_rows.values())
    count_tokens = PieceCounter(load_production_vocabulary()).count
    token_counts = {
        i: sum(map(count_tokens, row.text.encode().split()))
        for i, row in final_rows.items()
    }
    assert dict(packed_df.select("doc_id", "n_tokens").collect()) == token_counts
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        packed_df.collect()
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd rows"])
def test_each_stage_handles_edge_case_input(spark, folder, rows):
    docs_df = make_documents_df(spark, rows)
    ids = [doc_id for doc_id, _ in rows]
    expected_by_stage = [
        [doc_id for doc_id, text in rows if words_of(text)],
        [doc_id for doc_id in ids if doc_id is not None],
        set(ids) - {None},
        ids,
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_by_stage):
        actual_ids = [
            row.doc_id
            for row in stage(spark, docs_df, folder).select("doc_id").collect()
        ]
        assert sorted(actual_ids, key=str) == sorted(expected_ids, key=str)
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert {row.doc_id for row in packed_df.collect()} == set(ids) - {None}


def test_distinct_texts_reusing_near_duplicate_ids_are_not_treated_as_trimmed(
    spark, folder
):
    docs_df = make_documents_df(
        spark, [(402, make_clean_text(7001)), (403, make_clean_text(7002))]
    )
    assert corpus_pipeline.deduplicate_documents(spark, docs_df, folder).count() == 2
