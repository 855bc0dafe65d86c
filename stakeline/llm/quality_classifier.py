"""Ordinal quality classifier that trains on graded ratings and filters by tail probability."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from stakeline.llm import corpus
from stakeline.llm.batches import (
    Columns,
    arrow_schema,
    to_binary_array,
    flatten_binary_array,
    map_batches,
)
from stakeline.llm.ordinal_regression import (
    SparseFeatures,
    OrdinalModel,
    fit_ordinal_model,
    extract_hashed_features,
)
from stakeline.llm.tokens import counts_to_offsets

JUNK, TOXIC, CLEAN = 0, 1, 2

MODEL_COLUMNS = "grades array<long>, thresholds array<double>, columns array<long>, weights array<double>"


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map ``quality`` and ``toxic`` flags to ordinal grades: junk < well-formed but toxic < clean.

    The grade is null if the available flags do not determine it.
    """
    quality = col("quality").cast("int")
    toxic = col("toxic").cast("int")
    grade = when(quality == 0, JUNK).when(toxic == 1, TOXIC)
    return labels.select(
        "doc_id", grade.when((quality == 1) & (toxic == 0), CLEAN).alias("grade")
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8000,
    penalty: float = 0.0005,
) -> OrdinalModel:
    """Fit the model to ``ratings``, which map each ``doc_id`` to an integer ``grade``.

    Class weights are balanced so that common grades do not dominate rare ones. Predicted
    probabilities therefore assume that all grades are equally frequent.

    Training runs in a single task on at most ``max_examples`` rated documents, sampled by id hash.
    Ratings with no id, grade or matching document are ignored, and a document with multiple ratings
    gets the lowest grade. With fewer than two distinct grades, the model predicts the only grade
    for every text, or no grade at all.
    """
    grades = ratings.select(
        col("doc_id").cast("long"), col("grade").cast("long")
    ).dropna()
    texts = corpus.texts_with_ids(docs)
    sample = (
        corpus.filter_by_ids(
            grades.groupBy("doc_id").agg(F.min("grade").alias("grade")), texts
        )
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "grade")
    features = map_batches(
        examples.agg(F.min(_valid_utf8_text()).alias("text")),
        _example_features,
        "doc_id long, grade long, columns binary, values binary",
    )
    schema = arrow_schema(MODEL_COLUMNS)

    def fit_sample(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        (columns, offsets), (values, _) = flatten_binary_array(
            table["columns"]
        ), flatten_binary_array(table["values"])
        rows = np.repeat(np.arange(len(table), dtype=np.int32), np.diff(offsets) // 4)
        matrix = SparseFeatures(
            len(table), rows, columns.view(np.int32), values.view(np.float32)
        )
        model = fit_ordinal_model(
            matrix, table["grade"].to_numpy(), penalty, balanced=True
        )
        return pa.table(
            {name: [array] for name, array in model._asdict().items()}, schema=schema
        )

    single_group = features.withColumn("sample", lit(0)).groupBy("sample")
    model_table = single_group.applyInArrow(fit_sample, MODEL_COLUMNS).toArrow()
    return OrdinalModel(
        *(pc.list_flatten(column).to_numpy() for column in model_table.columns)
    )


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` without a shuffle.

    The tail probability is ``P(grade >= min_grade)``, and a text is kept if it is at least
    ``min_probability``. Null or empty texts have null scores and are not kept. A model with no
    grades also returns null scores, but keeps every text with at least one word. Texts are not
    truncated. Each input row produces one output row, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns an empty result.
    """
    df = docs.select(col("doc_id").cast("long"), _valid_utf8_text().alias("text"))
    return _score_rows(df, model, min_grade, min_probability)


def select_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` keeps, preserving all columns."""
    df = docs.select(struct("*").alias("row"), _valid_utf8_text().alias("text"))
    return (
        _score_rows(df, model, min_grade, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _example_features(batch: pa.RecordBatch) -> Columns:
    features = extract_hashed_features(batch["text"])
    offsets = counts_to_offsets(np.bincount(features.rows, minlength=features.n_texts))
    return {
        "doc_id": batch["doc_id"],
        "grade": batch["grade"],
        "columns": to_binary_array(features.columns, offsets),
        "values": to_binary_array(features.values, offsets),
    }


def _score_rows(
    df: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float
) -> DataFrame:
    """Score the ``text`` column, passing the first column of ``df`` through unchanged."""
    passthrough_field = df.schema[0]

    def score_batch(batch: pa.RecordBatch) -> Columns:
        features = extract_hashed_features(batch["text"])
        has_words = np.bincount(features.rows, minlength=features.n_texts) > 0
        probabilities = model.probabilities(features)[:, : len(model.grades)]
        tail_probability = probabilities @ (model.grades >= min_grade)
        is_unscored = ~has_words | (len(model.grades) == 0)
        return {
            passthrough_field.name: batch[passthrough_field.name],
            "expected_grade": pa.array(probabilities @ model.grades, mask=is_unscored),
            "tail_probability": pa.array(tail_probability, mask=is_unscored),
            "kept": has_words & (is_unscored | (tail_probability >= min_probability)),
        }

    schema = df.drop("text").schema.toDDL()
    schema += ", expected_grade double, tail_probability double, kept boolean"
    return map_batches(df, score_batch, schema)
