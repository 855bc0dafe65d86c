"""Test intra-document repeat detection against a brute-force window search and edit distances."""

import random

from stakeline.llm.inner_repeats import find_intra_document_repeats
from stakeline.llm.passages import remove_passages
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    to_sorted_tuples,
    random_words,
)
from tests.llm.test_passages import edit_distance, replace_words, table


def test_covers_all_exact_repeats_without_false_positives(spark):
    rng, texts = random.Random(3), []
    for seed in range(60):
        words = random_words(seed, 90)
        for excerpt_index in range(5):
            start = rng.randrange(len(words) - 10)
            excerpt = words[start : start + rng.randrange(20, 90)]
            words += apply_random_edits(
                excerpt, 10 * seed + excerpt_index, rng.choice([0, 0, 1, 2])
            )
        texts.append(words)

    reported_positions = set()
    for row in find_intra_document_repeats(table(spark, texts)).collect():
        passage = texts[row.doc_id][row.start_word : row.end_word]
        source_passage = texts[row.source_doc_id][row.source_start : row.source_end]
        assert row.source_doc_id == row.doc_id and row.source_start < row.start_word
        assert (
            len(passage) >= 50
            and edit_distance(passage, source_passage) <= row.edits <= len(passage) / 4
        )
        reported_positions.update(
            (row.doc_id, position) for position in range(row.start_word, row.end_word)
        )

    first_positions, repeated_positions = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_positions.setdefault((doc_id, *words[start : start + 50]), start)
                != start
            ):
                repeated_positions.update(
                    (doc_id, position) for position in range(start, start + 50)
                )
    assert len(repeated_positions) > 2000 and repeated_positions <= reported_positions


def test_finds_near_duplicates_and_repeats_after_partial_matches(spark):
    a = random_words(1, 54)
    b = random_words(2, 64)
    c = random_words(3, 50)
    texts = [
        random_words(4, 100)
        + a
        + replace_words(a, range(4, 50, 5))
        + random_words(5, 100),
        b
        + random_words(6, 500)
        + [word for position, word in enumerate(b) if position % 5 != 4],
        [*c, "one", *c[:30], *random_words(7, 200), *c[20:], *random_words(8, 200), *c],
        [*c[:49], "one", *c[:49], "two"],
    ]
    assert to_sorted_tuples(find_intra_document_repeats(table(spark, texts))) == [
        (0, 154, 208, 0, 100, 154, 10),
        (1, 564, 616, 1, 0, 64, 12),
        (2, 511, 561, 2, 0, 50, 0),
    ]


def test_handles_edge_case_rows_and_reduces_periodic_text_to_one_period(spark):
    periodic_row = (1, "Buy it NOW " + "buy it now " * 1999)
    docs_df = make_documents_df(
        spark,
        [periodic_row, periodic_row, (2, f"{LONG_TEXT} {LONG_TEXT}"), *EDGE_CASE_ROWS],
    )
    repeats_df = find_intra_document_repeats(docs_df).cache()
    assert to_sorted_tuples(repeats_df) == [
        (1, 3, 6000, 1, 0, 5997, 0),
        (2, 400_000, 800_000, 2, 0, 400_000, 0),
    ]
    assert (
        remove_passages(docs_df.filter("doc_id = 1"), repeats_df).first().text
        == "Buy it NOW "
    )
    for rows in ([], [(1, None)]):
        assert find_intra_document_repeats(make_documents_df(spark, rows)).isEmpty()
