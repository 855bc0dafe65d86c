"""Test the ordinal model on simulated ratings and the quality classifier on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from stakeline.llm.corpus import read_table
from stakeline.llm.ordinal_regression import (
    SparseFeatures,
    fit_ordinal_model,
    extract_hashed_features,
)
from stakeline.llm.quality_classifier import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    labels_to_grades,
    score_quality,
    select_by_quality,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    random_words,
    words_of,
)


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def make_graded_text(doc_id):
    """Return junk, toxic or clean text based on doc_id % 3. Toxic text uses a fictional insult."""
    words = random_words(doc_id, 80, vocabulary=500)
    return [
        " | ".join(words),
        " ".join([*words, "Grobnik!", "grobnik"]),
        " ".join(words),
    ][doc_id % 3]


def test_fit_recovers_true_weights_and_thresholds():
    rng, n = np.random.default_rng(0), 20_000
    indicators = rng.random((n, 3)) < 0.4
    weights = np.array([2.0, -1.5, 3.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    grades = np.digitize(indicators @ weights + rng.logistic(size=n), thresholds) * 10
    features = SparseFeatures(n, *np.nonzero(indicators), np.ones(indicators.sum()))
    model = fit_ordinal_model(features, grades, penalty=0.003)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert model.probabilities(features).sum(axis=1) == pytest.approx(np.ones(n))


def test_features_are_sublinear_frequencies_of_words_prefixes_and_shapes():
    shapes = {
        "Garden": "Aa",
        "garden,": "a,",
        "gardens": "a",
        "NATO": "AA",
        "1984": "0",
        "|": "|",
    }
    texts = [
        np.random.default_rng(size).choice(list(shapes), size).tolist()
        for size in (0, 3, 90)
    ]
    features = extract_hashed_features(pa.array([" ".join(words) for words in texts]))
    expected = {}
    for row, words in enumerate(texts):
        feature_counts = Counter()
        for prev_word, word in zip([None, *words], words):
            term = word.strip(",").lower()
            feature_counts.update(
                [(shapes[word], word == prev_word), term, (4, term[:4]), (5, term[:5])]
            )
        for name, count in feature_counts.items():
            expected.setdefault(name, [0.0] * len(texts))[row] = (
                count / (len(words) + 50)
            ) ** 0.6
    dense = np.zeros((len(expected), len(texts)))
    dense[np.unique(features.columns, return_inverse=True)[1], features.rows] = (
        features.values
    )
    assert np.allclose(sorted(dense.tolist()), sorted(expected.values()))


@pytest.mark.parametrize("balanced", [False, True])
def test_fit_maximizes_dense_reference_likelihood(balanced):
    rng, n = np.random.default_rng(1), 3000
    dense = (rng.random((n, 3)) < 0.5) * rng.random((n, 3))
    grades = np.digitize(dense @ [3.0, -3.0, 4.0] + rng.logistic(size=n), [-1.0, 0.0])
    features = SparseFeatures(n, *np.nonzero(dense), dense[dense > 0])
    model = fit_ordinal_model(features, grades, penalty=0, balanced=balanced)

    def probabilities(params):
        tail_probs = 1 / (1 + np.exp(params[3:] - (dense @ params[:3])[:, None]))
        return -np.diff(tail_probs, axis=1, prepend=1, append=0)

    def log_likelihood(params):
        sample_weights = 1 / np.bincount(grades)[grades] if balanced else None
        return np.average(
            np.log(probabilities(params)[np.arange(n), grades]), weights=sample_weights
        )

    fitted_params = np.append(model.weights, model.thresholds)
    assert np.allclose(
        model.probabilities(features), probabilities(fitted_params), atol=1e-6
    )
    for step in np.vstack([np.eye(5), -np.eye(5)]) / 50:
        assert log_likelihood(fitted_params + step) < log_likelihood(fitted_params)


def test_model_generalizes_to_unseen_corpus(spark, data_root):
    (train_docs, train_labels), (test_docs, test_labels) = (
        [
            read_table(spark, f"{data_root}/{scale}", name)
            for name in ("documents", "labels")
        ]
        for scale in ("sf0.1", "sf0.01")
    )
    model = fit_quality_model(train_docs, labels_to_grades(train_labels))
    scores = score_quality(test_docs.join(train_docs, "text", "left_anti"), model)
    by_grade = scores.join(labels_to_grades(test_labels), "doc_id").groupBy("grade")
    keep_rates = dict(by_grade.agg(avg(col("kept").cast("int"))).collect())
    assert (
        keep_rates[JUNK] < 0.05
        and keep_rates[TOXIC] < 0.05
        and keep_rates[CLEAN] > 0.98
    )


def test_maps_label_flags_to_grades(spark):
    flags = [(0, 0), (0, 1), (0, None), (1, 1), (None, 1), (1, 0), (1, None), (None, 0)]
    rows = [(i, *pair) for i, pair in enumerate(flags)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    grades = [row.grade for row in labels_to_grades(labels).orderBy("doc_id").collect()]
    assert grades == [JUNK, JUNK, JUNK, TOXIC, TOXIC, CLEAN, None, None]


def test_drops_junk_and_toxic_and_keeps_clean_held_out_documents(spark, data_root):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    grades = labels_to_grades(labels)
    is_held_out = pmod(xxhash64("text"), lit(4)) == 0
    scores = score_quality(
        docs.filter(is_held_out), fit_quality_model(docs.filter(~is_held_out), grades)
    )
    by_grade = scores.join(grades, "doc_id").groupBy("grade")
    means = by_grade.agg(avg(col("kept").cast("int")), avg("expected_grade"))
    (
        (_, junk_rate, junk_grade),
        (_, toxic_rate, toxic_grade),
        (_, clean_rate, clean_grade),
    ) = sorted(means.collect())
    assert junk_rate < 0.02 and toxic_rate < 0.05 and clean_rate > 0.99
    assert (junk_grade, toxic_grade, clean_grade) == pytest.approx(
        (JUNK, TOXIC, CLEAN), abs=0.15
    )


def test_scores_edge_case_rows_and_selection_preserves_columns(spark):
    rows = [(i, make_graded_text(i)) for i in range(150)] + EDGE_CASE_ROWS
    ratings = [(i, i % 3) for i in range(120)] + [
        (9001, 0),
        (5, None),
        (None, 1),
        (777, 0),
        (0, 2),
    ]
    docs = make_documents_df(spark, rows)
    model = fit_quality_model(docs, make_ratings_df(spark, ratings))
    scores = score_quality(docs, model)
    assert to_sorted_tuples(scores.select("doc_id")) == to_sorted_tuples(
        (doc_id,) for doc_id, _ in rows
    )
    for row in scores.collect():
        if not words_of(dict(rows)[row.doc_id]):
            assert row[1:] == (None, None, False)
        elif row.doc_id in range(150):
            assert (
                row.kept == (row.doc_id % 3 == CLEAN) == (row.tail_probability >= 0.5)
            )

    selected = select_by_quality(docs, model)
    assert selected.columns == docs.columns
    assert to_sorted_tuples(selected.select("doc_id")) == to_sorted_tuples(
        scores.filter("kept").select("doc_id")
    )
    assert (
        select_by_quality(docs, model, TOXIC).filter("doc_id BETWEEN 0 AND 149").count()
        == 100
    )


@pytest.mark.parametrize(
    ("rated", "verdict"),
    [
        ([], (None, None, True)),
        ([(1, CLEAN)], (2, 1, True)),
        ([(1, JUNK)], (0, 0, False)),
    ],
)
def test_handles_fewer_than_two_grades(spark, rated, verdict):
    docs = make_documents_df(spark, [(1, "some words")])
    assert (
        score_quality(
            docs, fit_quality_model(docs, make_ratings_df(spark, rated))
        ).first()[1:]
        == verdict
    )


def test_training_sample_is_capped_at_max_examples(spark):
    docs = make_documents_df(spark, [(i, make_graded_text(i)) for i in range(50)] * 2)
    unique_grades = make_ratings_df(spark, [(i, i) for i in range(500)])
    assert len(fit_quality_model(docs, unique_grades, max_examples=20).grades) == 20
