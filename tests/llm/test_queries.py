"""Test the predefined queries against reference SQL and on empty or malformed input."""

from urllib.parse import urlsplit

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from stakeline.llm import queries, sql
from tests.llm.made_up import to_sorted_tuples

QUERIES = [
    queries.near_duplicates,
    queries.packed_sequences,
    queries.benchmark_contamination,
    queries.repetition_verdicts,
    queries.token_counts,
    queries.quality_grades,
    queries.repeated_passages,
    queries.cross_entropy_scores,
    queries.deduplicated_lines,
]


def write_corpus(spark, data_dir, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text binary, source string")
    docs = docs.withColumn("text", col("text").cast("string"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.sql("SELECT 1L doc_id, 1 quality, 0 toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.sql("SELECT 1L item_id, 'an item' text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="module")
def broken_corpus(spark, tmp_path_factory):
    """Write a corpus with two null texts and one containing deliberately invalid UTF-8."""
    rows = [
        (1, None, None),
        (2, None, None),
        (3, b"\xff\xfe not \xc3\nutf-8 \xed\xa0\x80", None),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("broken"), rows)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.repetition_verdicts, sql.REPETITION_VERDICTS),
    ],
    ids=["near_duplicates", "benchmark_contamination", "repetition_verdicts"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(statement)
        result = query(spark, str(data_dir))
        assert result.columns == expected.columns
        assert to_sorted_tuples(result) == to_sorted_tuples(expected.fetchall())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_table_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_preserves_rows_with_null_or_invalid_utf8_text(spark, broken_corpus, query):
    ids = sorted(row.doc_id for row in query(spark, broken_corpus).collect())
    assert ids == ([] if query is queries.repeated_passages else [1, 2, 3])


def test_classifies_every_sample_page_by_site_or_learned_rules(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    urls = dict(
        spark.read.parquet(f"{data_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    verdicts = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in verdicts:
        assert (row.host, row.path) == urlsplit(urls[row.page_id])[1:3]
        matching_rules = [
            rule
            for rule in queries.SITE_VERDICTS
            if f".{rule}" in f".{row.host}{row.path}"
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        learned_verdict = "block" if row.antecedent else "allow"
        assert row.verdict == queries.SITE_VERDICTS.get(row.rule, learned_verdict)
    assert ["host:com", "path:de"] in [row.antecedent for row in verdicts]


def test_packed_sequences_respect_token_limit_and_separate_near_duplicates(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    chunks = queries.packed_sequences(spark, data_dir).cache()
    doc_totals = chunks.groupBy("doc_id", "cluster_id").sum("n_tokens")
    components = queries.near_duplicates(spark, data_dir)
    expected = queries.token_counts(spark, data_dir).join(components, "doc_id")
    assert to_sorted_tuples(doc_totals) == to_sorted_tuples(
        expected.select("doc_id", "component_id", "n_tokens")
    )
    duplicate_count = count("*") - count_distinct("cluster_id")
    bins = chunks.groupBy("bin_id").agg(
        F.sum("n_tokens").alias("tokens"), duplicate_count.alias("shared")
    )
    assert tuple(bins.agg(F.max("tokens"), F.max("shared")).first()) == (2048, 0)
