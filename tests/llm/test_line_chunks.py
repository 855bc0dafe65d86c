"""Tests for line deduplication: chunk boundaries and duplicate chunk removal."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from stakeline.llm import line_chunks
from stakeline.llm.batches import map_batches
from stakeline.llm.line_chunks import drop_repeated_chunks, remove_repeated_chunks
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    filter_rows_with_id,
    to_sorted_tuples,
    words_of,
)


def make_lines(name, count):
    return [f"{name} línea {line_no}" for line_no in range(count)]


def chunk_with_spark(spark, texts):
    """Return each text's chunks as tuples of lines, treating every line pair as frequent."""
    rows = [(doc_id, 0, text) for doc_id, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text_hash long, text string")
    pairs_df = map_batches(docs_df, line_chunks._line_pairs, line_chunks.PAIR_COLUMNS)
    chunks = defaultdict(list)
    for row in line_chunks._split_into_chunks(pairs_df).orderBy("start").collect():
        content = texts[row.doc_id].encode()[row.start : row.end - 1]
        chunks[row.doc_id].append(tuple(content.decode().split("\n")))
    return [chunks[doc_id] for doc_id in range(len(texts))]


def compute_rolling_hashes(text):
    batch = pa.record_batch({"doc_id": [0], "text_hash": [0], "text": [text]})
    return line_chunks._line_pairs(batch)["hash"].tolist()


def reference_chunks(text, pair_counts):
    """Return the line range of each chunk, given corpus-wide line pair counts."""
    nonblank_lines = {
        line_no: line for line_no, line in enumerate(text.split("\n")) if words_of(line)
    }
    frequent_pairs = {
        i
        for i, pair in enumerate(pairwise(nonblank_lines.values()))
        if pair_counts[pair] > 1
    }
    hashes, chunks = compute_rolling_hashes(text), []
    for i, line_no in enumerate(nonblank_lines, -1):
        is_local_min = {i - 1, i + 1} <= frequent_pairs and hashes[i] < min(
            hashes[i - 1], hashes[i + 1]
        )
        if i not in frequent_pairs or is_local_min:
            chunks.append([])
        chunks[-1].append(line_no)
    return [range(chunk[0], chunk[-1] + 1) for chunk in chunks if len(chunk) > 1]


def reference_chunk_dedup(rows):
    rows = sorted(filter_rows_with_id(rows), key=lambda row: row[0])
    pair_counts = Counter()
    first_locations = {}
    for _, text in rows:
        pair_counts.update(pairwise(filter(words_of, (text or "").split("\n"))))
    for doc_id, text in rows:
        lines, duplicates = (text or "").split("\n"), []
        for chunk in reference_chunks(text or "", pair_counts):
            location = doc_id, chunk.start
            if (
                first_locations.setdefault(
                    tuple(lines[chunk.start : chunk.stop]), location
                )
                != location
            ):
                duplicates.append(chunk)
        gaps = [range(left.stop, right.start) for left, right in pairwise(duplicates)]
        blank_gaps = [
            gap for gap in gaps if not any(words_of(lines[line_no]) for line_no in gap)
        ]
        removed = {line_no for span in duplicates + blank_gaps for line_no in span}
        deduped_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, deduped_text, len(duplicates), len(removed)


def generate_overlapping_documents():
    rng = random.Random(0)
    blocks = [make_lines(f"block {size}", size) for size in (1, 2, 3, 8, 20)] + [
        [""] * 4,
        [" ", "x\r"],
    ]
    for doc_id in range(120):
        parts = rng.choices(
            [*blocks, make_lines(doc_id, rng.randrange(5))], k=rng.randrange(1, 5)
        )
        yield doc_id, "\n".join(line for part in parts for line in part)


def test_chunks_cover_text_and_have_at_least_two_lines(spark):
    texts = [make_lines("a", count) for count in (2, 3, 4, 5, 200)]
    for text, chunks in zip(
        texts, chunk_with_spark(spark, list(map("\n".join, texts)))
    ):
        assert [line for chunk in chunks for line in chunk] == text
        assert min(map(len, chunks)) >= 2


def test_chunk_boundaries_are_shift_invariant(spark):
    block = make_lines("block", 60)
    texts = [
        make_lines(f"before {shift}", shift) + block + make_lines("after", shift)
        for shift in range(12)
    ]
    baseline, *shifted = chunk_with_spark(spark, list(map("\n".join, texts)))
    inner_chunks = set(baseline[1:-1])
    assert len(inner_chunks) > 10
    assert all(inner_chunks <= set(chunks) for chunks in shifted)


@pytest.mark.parametrize("separator", ["\n", "\n\n"], ids=["lines", "paragraphs"])
def test_removes_duplicate_multiline_blocks_and_preserves_surrounding_text(
    spark, separator
):
    rows, expected = [], []
    for doc_id in range(100):
        size, copy_idx = divmod(doc_id, 10)
        prefix = make_lines(f"before {doc_id}", copy_idx % 4)
        suffix = make_lines(f"after {doc_id}", copy_idx % 3)
        text = "\n".join(
            [*prefix, separator.join(make_lines(f"block {size}", size + 1)), *suffix]
        )
        rows.append((doc_id, text))
        expected.append(
            (doc_id, "\n".join(prefix + suffix) if size and copy_idx else text)
        )
    result_df = remove_repeated_chunks(make_documents_df(spark, rows))
    assert to_sorted_tuples(result_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_chunk_dedup_matches_sequential_reference(spark):
    rows = [
        *generate_overlapping_documents(),
        *EDGE_CASE_ROWS,
        (9100, "an opening line\n" + LONG_TEXT),
    ]
    expected = to_sorted_tuples(reference_chunk_dedup(rows))
    assert (
        to_sorted_tuples(remove_repeated_chunks(make_documents_df(spark, rows)))
        == expected
    )
    assert sum(row[2] > 0 for row in expected) > 50


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_line_pairs = line_chunks._line_pairs

    def colliding_line_pairs(batch):
        pairs = original_line_pairs(batch)
        return {**pairs, "hash": pairs["hash"] * 0}

    monkeypatch.setattr(line_chunks, "_line_pairs", colliding_line_pairs)
    texts = ["a\nb", "a\nc", "A\nb", "a\n\nb", "a\nb ", "b\na"]
    result_df = remove_repeated_chunks(
        make_documents_df(spark, list(enumerate([*texts, "a\nc"])))
    )
    assert to_sorted_tuples(result_df) == [
        *[(i, text, 0, 0) for i, text in enumerate(texts)],
        (6, "", 1, 2),
    ]


def test_drops_documents_emptied_by_dedup_and_preserves_columns(spark):
    rows = [
        (1, "a\nb"),
        (2, "a\nb"),
        (3, "a"),
        (4, "a"),
        (5, "a\nc"),
        (6, None),
        (7, ""),
        (2, "c\nd"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_repeated_chunks(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        docs_df.filter("NOT (doc_id = 2 AND text = 'a\nb')")
    )
    assert drop_repeated_chunks(docs_df, min_copies=3).count() == len(rows)
