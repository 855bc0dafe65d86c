"""Test the token-counting automaton against greedy matching and Hugging Face's WordPiece."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from stakeline.llm.queries import VOCABULARY_FILE
from stakeline.llm.token_counts import (
    MAX_VOCABULARY_BYTES,
    MIN_VECTORIZED_WORDS,
    UNKNOWN_NODE,
    PieceCounter,
    Vocabulary,
    count_tokens,
    read_rank_vocabulary,
    word_piece_vocabulary,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    words_of,
)

VOCABULARY_STRATEGY = st.frozensets(
    st.text("abé", min_size=1, max_size=5).map(str.encode), max_size=14
)


def count_tokens_greedily(word: bytes, vocabulary: Vocabulary) -> int:
    count = 0
    while word:
        pieces = vocabulary.continuing if count else vocabulary.initial
        length = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not length:
            return UNKNOWN_NODE
        word, count = word[length:], count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
def test_automaton_counts_match_greedy_reference(initial, continuing, words):
    vocabulary = Vocabulary(initial | {b"a"}, continuing | {b"b"})
    counter = PieceCounter(vocabulary)
    expected = [count_tokens_greedily(word.encode(), vocabulary) for word in words]
    assert [counter.count(word.encode()) for word in words] == expected
    for copies in (1, 8, MIN_VECTORIZED_WORDS):
        batch_counts = counter.count_all(pa.array(words * copies, pa.string()))
        assert batch_counts.tolist() == expected * copies


def test_counts_match_word_piece_tokenizer(spark):
    pieces = [
        "[UNK]",
        "a",
        "abcdx",
        "##b",
        "##c",
        "##cdy",
        "##dz",
        "w",
        "w1",
        "the",
        "Ü",
    ]
    pieces += [f"##{number}" for number in (*range(9), 12, 345)]
    model = WordPiece({piece: i for i, piece in enumerate(pieces)}, unk_token="[UNK]")
    rows = [*EDGE_CASE_ROWS, (1, "abcdz abcz abcdx ab a ##b")]

    def reference_counts(doc_id, text):
        tokens = [
            token.value for word in words_of(text) for token in model.tokenize(word)
        ]
        # WordPiece reads a literal "##" as a continuation prefix; we count such a word as unknown.
        n_unknown = tokens.count("[UNK]") + words_of(text).count("##b")
        return doc_id, len(words_of(text)), len(tokens), n_unknown

    result = count_tokens(make_documents_df(spark, rows), word_piece_vocabulary(pieces))
    assert to_sorted_tuples(result) == to_sorted_tuples(
        reference_counts(*row) for row in rows
    )
    assert (1, 6, 10, 2) in to_sorted_tuples(result)


def test_byte_level_vocabulary_has_no_unknown_words(spark, data_root):
    vocabulary = read_rank_vocabulary(
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    expected = [
        (
            row.doc_id,
            sum(
                count_tokens_greedily(word.encode(), vocabulary)
                for word in words_of(row.text)
            ),
            0,
        )
        for row in docs.collect()
    ]
    assert to_sorted_tuples(
        count_tokens(docs, vocabulary).drop("n_words")
    ) == to_sorted_tuples(expected)


def test_counts_very_long_word_in_linear_time():
    counter = PieceCounter(word_piece_vocabulary(["a", "##a", "##" + "a" * 5000 + "b"]))
    assert counter.count(b"a" * 1_000_000) == 1_000_000


def test_rejects_vocabulary_too_large_to_broadcast():
    with pytest.raises(ValueError, match="vocabulary"):
        PieceCounter(word_piece_vocabulary(["a" * (MAX_VOCABULARY_BYTES + 1)]))
