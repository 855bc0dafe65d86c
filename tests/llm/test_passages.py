"""Tests for anchor chaining and repeated passage detection against brute-force references."""

import random
import time
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakeline.llm import first_occurrences
from stakeline.llm.chaining import chain_anchors
from stakeline.llm.passages import (
    SEED_CODE_DTYPE,
    PassageRules,
    remove_passages,
    find_repeated_passages,
)
from stakeline.llm.tokens import hash_strings
from stakeline.sources.scratch import get_checkpoint_root, materialize
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    filter_rows_with_id,
    to_sorted_tuples,
    random_words,
    words_of,
)


def table(spark, texts):
    return make_documents_df(
        spark, [(i, " ".join(words)) for i, words in enumerate(texts)]
    )


def replace_words(words, positions):
    """Return the words with synthetic substitutions at the given positions."""
    return [
        f"other{word}" if pos in positions else word for pos, word in enumerate(words)
    ]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_aligned_ranges(words, source):
    """Return ranges of at least 50 words covered by the best local alignments with `source`."""
    # Each edit costs four matches, so a qualifying range needs at least 40 matching words.
    if sum(map(set(source).__contains__, words)) < 40:
        return []
    best = (0, 0, 0)
    row = [(0, 0)] * (len(source) + 1)
    for end, word in enumerate(words, 1):
        prev_row, row = row, [(0, end)]
        for j, source_word in enumerate(source):
            steps = (
                (prev_row[j], 1 if word == source_word else -4),
                (prev_row[j + 1], -4),
                (row[j], -4),
            )
            row.append(
                max(
                    (0, end), *[(score + gain, start) for (score, start), gain in steps]
                )
            )
        best = max(best, (*max(row), end), key=lambda candidate: candidate[0])
    _, start, end = best
    remaining = find_aligned_ranges(
        [*words[:start], *[None] * (end - start), *words[end:]], source
    )
    return [range(start, end), *remaining] if end - start >= 50 else remaining


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(0, 60), min_size=1),
    st.integers(5, 80),
)
def test_chains_are_collinear_and_first_chain_is_optimal(pairs, max_gap):
    anchors = sorted(pairs.items())
    chains = chain_anchors(anchors, max_gap)
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    for chain in chains:
        for (x, y), (next_x, next_y) in zip(chain, chain[1:]):
            assert 0 < next_x - x <= max_gap and 0 < next_y - y <= max_gap

    if max_gap >= 60:
        best_scores = {}
        for x, y in anchors:
            predecessor_scores = [
                best_scores[a, b] - (x - a + y - b) / 2 for a, b in best_scores if b < y
            ]
            best_scores[x, y] = max_gap + max([0, *predecessor_scores])
        first = chains[0]
        assert max_gap * len(first) - (sum(first[-1]) - sum(first[0])) / 2 == max(
            best_scores.values()
        )


def test_covers_all_exact_repeats_without_false_positives(spark):
    rng = random.Random(1)
    texts = [random_words(seed, 300) for seed in range(3)]
    for seed in range(3, 260):
        texts.append(random_words(seed, rng.randrange(20)))
        for part in range(rng.randrange(1, 4)):
            source = rng.choice(texts[:-1])
            start = rng.randrange(len(source))
            excerpt = source[start : start + rng.randrange(20, 110)] + [
                f"joint{seed}x{part}"
            ]
            texts[-1] += apply_random_edits(
                excerpt, seed, rng.choice([0, 0, 1, 2]) if len(excerpt) > 9 else 0
            )
    rng.shuffle(texts)

    reported = set()
    for row in find_repeated_passages(table(spark, texts)).collect():
        passage = texts[row.doc_id][row.start_word : row.end_word]
        source_passage = texts[row.source_doc_id][row.source_start : row.source_end]
        assert (
            row.source_doc_id < row.doc_id
            and len(passage) == row.end_word - row.start_word >= 50
        )
        assert edit_distance(passage, source_passage) <= row.edits <= len(passage) / 4
        reported.update(
            (row.doc_id, pos) for pos in range(row.start_word, row.end_word)
        )

    first_doc_by_window, repeated = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))
    assert len(repeated) > 3000 and repeated <= reported


def test_near_repeats_cover_all_pairs_alignment_ranges(spark):
    rng = random.Random(3)
    texts = [random_words(seed, 200) for seed in range(12)]
    for seed in range(12, 80):
        texts.append(random_words(seed, rng.randrange(20)))
        for part in range(rng.randrange(1, 3)):
            source = rng.choice(texts[:-1])
            start = rng.randrange(max(len(source) - 50, 1))
            excerpt = source[start : start + rng.randrange(40, 110)]
            n_edits = round(len(excerpt) * rng.uniform(0.03, 0.12))
            texts[-1] += apply_random_edits(
                excerpt, 10 * seed + part, n_edits
            ) + random_words(-9 * seed - part, 8)
    rng.shuffle(texts)

    aligned_spans = [
        {(doc_id, pos) for pos in span}
        for doc_id, words in enumerate(texts)
        for source in texts[:doc_id]
        for span in find_aligned_ranges(words, source)
    ]
    reported = {
        (row.doc_id, pos)
        for row in find_repeated_passages(table(spark, texts)).collect()
        for pos in range(row.start_word, row.end_word)
    }
    repeated = set().union(*aligned_spans)
    assert len(aligned_spans) > 100 and repeated <= reported


def test_finds_complete_near_repeats_up_to_max_edit_rate(spark):
    rng, cases = random.Random(2), []
    for size in range(50, 101, 10):
        for percent in range(3, 11):
            n_edits = round(size * percent / 100)
            cases.append(
                (size, [size * (i + 1) // (n_edits + 1) for i in range(n_edits)])
            )
            cases.append((size, rng.sample(range(4, size - 4, 5), n_edits)))
    cases += [
        (54, range(4, 50, 5)),
        (99, range(4, 95, 5)),
        (50, [8, 10, 20, 23, 39, 41]),
    ]

    texts, expected = [], []
    for seed, (size, positions) in enumerate(cases):
        passage = random_words(seed, size)
        texts.append(
            random_words(seed + 1000, 20) + passage + random_words(seed + 2000, 20)
        )
        texts.append(
            random_words(seed + 3000, 30)
            + replace_words(passage, positions)
            + random_words(seed + 4000, 9)
        )
        expected.append(
            (2 * seed + 1, 30, 30 + size, 2 * seed, 20, 20 + size, len(positions))
        )
    assert to_sorted_tuples(
        find_repeated_passages(table(spark, texts))
    ) == to_sorted_tuples(expected)


def test_dense_insertions_and_deletions_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("stakeline.llm.passages.BLOCK_BYTES", 500)
    texts, expected = [], []
    for seed in range(20):
        original = random_words(seed, 64)
        shortened = [word for pos, word in enumerate(original) if pos % 5 != 4]
        texts += [original, shortened] if seed % 2 else [shortened, original]
        expected.append(
            (2 * seed + 1, 0, len(texts[-1]), 2 * seed, 0, len(texts[-2]), 12)
        )
    assert to_sorted_tuples(
        find_repeated_passages(table(spark, texts))
    ) == to_sorted_tuples(expected)


def test_fragments_in_earlier_documents_do_not_hide_a_repeat(spark):
    passage = random_words(1, 50)
    fragments = [
        random_words(2, 30) + passage[:40] + random_words(3, 30),
        random_words(4, 30) + passage[10:] + random_words(5, 9),
    ]
    texts = [
        *fragments,
        passage,
        passage,
        random_words(6, 7) + passage + random_words(7, 5),
    ]
    assert to_sorted_tuples(find_repeated_passages(table(spark, texts))) == [
        (3, 0, 50, 2, 0, 50, 0),
        (4, 7, 57, 2, 0, 50, 0),
    ]


def test_fragments_in_earlier_documents_do_not_hide_a_near_repeat(spark):
    a = random_words(1, 50)
    b = random_words(2, 54)
    c = random_words(3, 47)
    d = random_words(4, 400)
    cases = [
        (a, [a[:40], a[10:]], replace_words(a, [25]), 1),
        (b, [b[:49], b[5:]] * 20, replace_words(b, range(4, 50, 5)), 10),
        (c, [c[:40], c[7:]], [*c[:20], "three", "more", "words", *c[20:]], 3),
        (
            d,
            [d[i : i + 20] for i in range(0, 400, 10)],
            replace_words(d, range(9, 395, 12)),
            33,
        ),
    ]
    texts, expected = [], []
    for passage, fragments, edited_copy, n_edits in cases:
        for words in [*fragments, passage, edited_copy]:
            texts.append(
                random_words(len(texts) + 100, 30)
                + words
                + random_words(len(texts) + 1000, 30)
            )
        copy_id = len(texts) - 1
        expected.append(
            (
                copy_id,
                30,
                30 + len(edited_copy),
                copy_id - 1,
                30,
                30 + len(passage),
                n_edits,
            )
        )
    assert to_sorted_tuples(
        find_repeated_passages(table(spark, texts))
    ) == to_sorted_tuples(expected)


def test_finds_near_repeat_spanning_two_source_passages(spark):
    words = random_words(1, 140)
    texts = [words[:75], words[65:], words, replace_words(words[40:100], [30])]
    assert to_sorted_tuples(find_repeated_passages(table(spark, texts))) == [
        (2, 0, 75, 0, 0, 75, 0),
        (2, 65, 140, 1, 0, 75, 0),
        (3, 0, 60, 2, 40, 100, 1),
    ]


def test_earlier_occurrences_within_the_source_do_not_hide_a_near_repeat(spark):
    texts = []
    for seed in range(20):
        repeated_words = [word for word in random_words(seed, 8) for _ in range(17)]
        texts += [
            repeated_words,
            replace_words(repeated_words[seed : seed + 50], [8, 16, 25, 33, 41]),
        ]
    passages_df = find_repeated_passages(table(spark, texts)).drop(
        "source_start", "source_end"
    )
    assert to_sorted_tuples(passages_df) == to_sorted_tuples(
        (i + 1, 0, 50, i, 5) for i in range(0, 40, 2)
    )


def test_edited_copies_of_a_common_passage_each_point_to_the_original(spark):
    passage = random_words(0, 200)
    texts = [passage]
    texts += [
        random_words(i, 40)
        + apply_random_edits(passage, i, 8)
        + random_words(-i - 1000, 40)
        for i in range(1, 301)
    ]
    matches = (
        find_repeated_passages(table(spark, texts))
        .filter("source_doc_id = 0")
        .collect()
    )
    assert sum(row.end_word - row.start_word >= 180 for row in matches) >= 297
    assert all(
        40 <= row.start_word < row.end_word <= len(texts[row.doc_id]) - 40
        for row in matches
    )


def test_passage_detection_and_removal_handle_edge_cases(spark):
    passage = " ".join(random_words(1, 60))
    rows = [
        (1, passage),
        (2, f" Één\t {passage.upper()}\n end\n"),
        (3, "x " * 500),
        (4, "x " * 500),
    ]
    rows += [(5, " ".join(random_words(1, 49))), *EDGE_CASE_ROWS, (9100, LONG_TEXT)]
    docs_df = make_documents_df(spark, rows)
    passages_df = find_repeated_passages(docs_df)
    assert to_sorted_tuples(passages_df.filter("doc_id <> 4")) == [
        (2, 1, 61, 1, 0, 60, 0),
        (9100, 0, 400_000, 9007, 0, 400_000, 0),
    ]
    expected = {**dict(rows), 2: " Één\t end\n", 4: "", 9100: ""}
    assert to_sorted_tuples(remove_passages(docs_df, passages_df)) == to_sorted_tuples(
        (i, expected[i], len(words_of(text)) - len(words_of(expected[i])))
        for i, text in filter_rows_with_id(rows)
    )


def test_reports_passages_for_all_texts_sharing_a_doc_id(spark):
    long_text = " ".join(random_words(1, 300))
    short_text = " ".join(random_words(2, 60))
    docs_df = make_documents_df(
        spark, [(1, long_text), (2, short_text), (3, long_text), (3, short_text)]
    )
    assert to_sorted_tuples(find_repeated_passages(docs_df)) == [
        (3, 0, 300, 1, 0, 300, 0),
        (3, 0, 60, 2, 0, 60, 0),
    ]


def test_seed_code_collision_still_counts_as_an_edit(spark):
    words = "x32969", "x53783"
    assert len(set(hash_strings(pa.array(words)).astype(SEED_CODE_DTYPE))) == 1
    texts = [[*random_words(1, 30), word, *random_words(2, 30)] for word in words]
    assert to_sorted_tuples(find_repeated_passages(table(spark, texts))) == [
        (1, 0, 61, 0, 0, 61, 1)
    ]


def test_rejects_min_words_too_small_for_two_seeds():
    with pytest.raises(ValueError, match="two seeds"):
        PassageRules(min_words=20)


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_multi_pass_run_finds_same_passages_and_cleans_up_temp_files(
    spark, monkeypatch
):
    texts = [random_words(seed // 2, 80) for seed in range(12)]
    initial_files = list_shuffle_files(spark)
    labels = []

    def materialize_spy(df, label):
        existing_files = list_shuffle_files(spark)
        materialized_df = materialize(df, label)
        deadline = time.monotonic() + 5
        while (
            list_shuffle_files(spark) - existing_files and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        assert not list_shuffle_files(spark) - existing_files
        if label == "anchored":
            remaining_bytes = sum(
                file.stat().st_size
                for file in list_shuffle_files(spark) - initial_files
            )
            assert remaining_bytes < 6 * 80 * SEED_CODE_DTYPE.itemsize
        labels.append(label)
        return materialized_df

    monkeypatch.setattr(first_occurrences, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(first_occurrences, "materialize", materialize_spy)
    for name, value in {
        "BLOCK_BYTES": 1000,
        "MIN_WAVE_BYTES": 0,
        "materialize": materialize_spy,
    }.items():
        monkeypatch.setattr(f"stakeline.llm.passages.{name}", value)
    expected = [(n + 1, 0, 80, n, 0, 80, 0) for n in range(0, 12, 2)]
    assert to_sorted_tuples(
        find_repeated_passages(table(spark, texts))
    ) == to_sorted_tuples(expected)
    assert labels.count("answers") == 3 and labels.count("alignments") > 2
    assert not list(Path(get_checkpoint_root(spark)).glob("*/temporary-*"))
