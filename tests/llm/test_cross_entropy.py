"""Test the distributed n-gram models against an in-memory reference implementation."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stakeline.llm import cross_entropy
from stakeline.llm.cross_entropy import NgramModel, cross_entropy_difference
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    filter_rows_with_id,
    to_sorted_tuples,
    random_words,
    words_of,
)


def reference_cross_entropy(rows, target_ids, model):
    def tokenize(text):
        words = [word.strip(".,;:") for word in words_of(ascii_lower(text))]
        return ("text start", *words, "text end") if words else ()

    def iter_token_ngrams(tokens):
        for i in range(1, len(tokens)):
            yield [tokens[i - n : i + 1] for n in range(min(model.order, i + 1))]

    def count_ngrams(corpus):
        ngrams = [
            ngram
            for tokens in corpus
            for token_ngrams in iter_token_ngrams(tokens)
            for ngram in token_ngrams
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def compute_loss(tokens, counts, n_held_out):
        bits = 0
        for token_ngrams in iter_token_ngrams(tokens):
            probability = 1 / vocab_size
            for ngram in token_ngrams:
                prior = model.prior if len(ngram) > 1 else vocab_size
                ngram_count = counts[0][ngram] - n_held_out
                context_count = counts[1][ngram[:-1]] - n_held_out
                probability = (ngram_count + prior * probability) / (
                    context_count + prior
                )
            bits -= math.log2(probability)
        return bits / (len(tokens) - 1) if tokens else None

    docs = [(doc_id, tokenize(text)) for doc_id, text in filter_rows_with_id(rows)]
    vocab_size = len({token for _, tokens in docs for token in tokens[1:]})
    target_counts = count_ngrams(
        tokens for doc_id, tokens in docs if doc_id in target_ids
    )
    background_counts = count_ngrams(tokens for _, tokens in docs)
    for doc_id, tokens in docs:
        is_target = doc_id in target_ids
        n_tokens = max(len(tokens) - 1, 0)
        yield doc_id, is_target, n_tokens, compute_loss(
            tokens, target_counts, is_target
        ), compute_loss(tokens, background_counts, 1)


def make_target_df(spark, ids):
    return make_documents_df(spark, [(doc_id, "not the text") for doc_id in ids])


SMALL_ROWS = [
    (i, ", ".join(random_words(i, i % 40, vocabulary=12)).title()) for i in range(150)
]


@pytest.mark.parametrize(
    ("rows", "target_ids", "model"),
    [
        (
            SMALL_ROWS + EDGE_CASE_ROWS,
            [*range(0, 150, 3), 3, 9001, 9008, 777, None],
            NgramModel(),
        ),
        (
            SMALL_ROWS,
            [*range(40), *range(500, 560)],
            NgramModel(3, prior=5, block_words=40),
        ),
        (SMALL_ROWS, [], NgramModel(order=1)),
    ],
    ids=["odd rows", "trigrams in many blocks", "no target"],
)
def test_losses_match_reference(spark, rows, target_ids, model):
    result_df = cross_entropy_difference(
        make_documents_df(spark, rows), make_target_df(spark, target_ids), model
    )
    actual = to_sorted_tuples(result_df)
    expected = to_sorted_tuples(reference_cross_entropy(rows, set(target_ids), model))
    assert len(actual) == len(expected)
    for (*actual_values, score), expected_row in zip(actual, expected):
        assert actual_values == pytest.approx(list(expected_row))
        assert score == pytest.approx(
            expected_row[3] - expected_row[4] if expected_row[2] else None
        )


def test_held_out_target_domain_documents_score_lowest(spark):
    def make_text(doc_id):
        """Generate text from one of two domains with equal word frequencies but different bigrams."""
        word_ids = [int(word[1:]) for word in random_words(doc_id, 100, vocabulary=30)]
        return " ".join(
            f"w{word_id} w{(word_id + 1 + doc_id % 2) % 30}" for word_id in word_ids
        )

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    )
    scores_df = cross_entropy_difference(
        docs_df, make_target_df(spark, range(0, 200, 2))
    ).filter("doc_id >= 200")
    assert [row.doc_id % 2 for row in scores_df.orderBy("score").collect()] == [
        0
    ] * 100 + [1] * 100


def test_count_packing_round_trip_is_lossless():
    counts = np.array([[0, 1], [15, 15], [0, 16], [2**24 + 1, 2**45 + 1]])
    packed = pa.table(cross_entropy._pack_counts(counts, np.array([0, 1, 4])))
    assert cross_entropy._unpack_counts(packed).tolist() == counts.tolist()
