"""Substring deduplication: find passages that are exact or near duplicates of an earlier document.

1. Use every k-mer of every text as a seed. k is small enough that some survive a passage's edits.
2. Anchor each seed to its first occurrence in the corpus. A passage shared by a million documents
   then produces a million anchors per seed rather than a million squared.
3. Where a document's anchors are dense enough for a passage, chain them by source document.
4. Align the document with an excerpt of the source around each chain. Use word-level alignment
   for dense spans of shared seeds that the chain leaves uncovered.
5. Earlier documents containing only fragments of a passage can capture all of its anchors, so match
   windows against each other if all their seeds occurred earlier but no source has the full window.
6. For near duplicates, pair repeated seeds that are a passage length apart (so no fragment spans
   them) and not covered by a single passage. Anchor, chain and align the pairs like single seeds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from stakeline.llm import corpus
from stakeline.llm.batches import (
    Columns,
    to_binary_array,
    flatten_binary_array,
    map_batches,
    map_row_lists,
    map_rows,
)
from stakeline.llm.chaining import (
    Anchor,
    align_chain,
    find_best_passages,
    chain_anchors,
    find_dense_spans,
)
from stakeline.llm.first_occurrences import Occurrences, map_anchors
from stakeline.llm.local_alignment import Search, run_batched_searches
from stakeline.llm.tokens import (
    WORD_PATTERN,
    RollingHash,
    counts_to_offsets,
    coverage_mask,
    mix64,
    split_words,
    window_hashes,
)
from stakeline.operators.bloom import build_bloom_filter
from stakeline.operators.joins import stack
from stakeline.sources.scratch import eager_shuffle_cleanup, materialize

# Texts are encoded as fixed-width word hashes so that Spark can slice excerpts. Seeds only find
# candidates and use short codes. Alignment verifies them on codes with 1 in 2 ** 48 collision odds.
SEED_CODE_DTYPE = np.dtype("<u4")
CODE_BYTES = 6

# Each seed is paired with ``count`` consecutive seeds, starting ``skip`` seeds after it.
UNMATCHED_SEED_DTYPE = np.dtype(
    [("hash", "<u8"), ("position", "<i4"), ("skip", "<i4"), ("count", "<i4")]
)

# Approximate size of a block processed in memory, in bytes of text or in seed pairs.
BLOCK_BYTES = 4 << 20
BLOCK_PAIRS = 1 << 19

# Approximate disk budget for one wave's excerpts: a fraction of the corpus size, with a minimum.
WAVE_SHARE = 0.5
MIN_WAVE_BYTES = 1 << 30

CHAIN_TYPE = (
    "struct<source_doc_id long, positions array<int>, source_positions array<int>>"
)
CHAINED_COLUMNS = f"doc_id long, chains array<{CHAIN_TYPE}>, runs array<array<int>>"
PASSAGE_COLUMNS = "start_word int, end_word int, source_doc_id long, source_start int, source_end int, edits int"


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and search parameters for repeated passages.

    A passage has at least ``min_words`` words, and each of its prefixes and suffixes has at least
    ``edit_cost`` matching words per edit. A seed is any ``seed_words`` consecutive words. ``reach``
    is the maximum gap in words between chained seeds, and how far alignment extends past a chain.
    """

    min_words: int = 50
    edit_cost: int = 4
    seed_words: int = 4
    reach: int = 96

    def __post_init__(self) -> None:
        if self.min_seeds < 2 or self.reach < self.min_words:
            raise ValueError(
                "min_words must hold two seeds despite edits, and be within reach"
            )

    @property
    def max_edits(self) -> int:
        """Maximum number of word substitutions in a minimum-length passage."""
        return self.min_words // (self.edit_cost + 1)

    @property
    def min_seed_span(self) -> int:
        """Minimum distance between the first and last seed of a passage."""
        return self.min_words - self.seed_words

    @property
    def min_seeds(self) -> int:
        """Minimum number of intact seeds in a minimum-length passage with ``max_edits`` edits."""
        return self.min_seed_span + 1 - self.max_edits * self.seed_words


class _PendingAlignment(NamedTuple):
    """Word ranges of a text and a source excerpt that still need word-level alignment."""

    own: slice
    theirs: slice


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules | None = None
) -> DataFrame:
    """Return one row per passage that duplicates text from a document with a lower id.

    Words are split on ASCII whitespace, lowercased (A-Z only) and indexed from 0. The range
    ``[start_word, end_word)`` of ``doc_id`` is within ``edits`` insertions, deletions and
    substitutions of the range ``[source_start, source_end)`` of ``source_doc_id``.
    Passages in a document can overlap. They cover every exact duplicate of ``min_words`` words,
    except possibly in text that repeats every few words. Near duplicates are aligned with the first
    document containing each seed and, if that finds no passage, each distant seed pair.
    See ``inner_repeats`` for duplicates within a single document.

    Null, empty and short texts have no passages, and long texts are not truncated. Rows with a
    null id are dropped, and passages from rows with the same id are combined. Other columns are
    ignored, and empty input returns an empty result.
    """
    rules = rules or PassageRules()
    texts = corpus.texts_with_ids(docs)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = total_bytes // BLOCK_BYTES + 1
    wave_bytes = max(int(total_bytes * WAVE_SHARE), MIN_WAVE_BYTES)
    chained = _chain_seeds(
        _encode_word_codes(texts, SEED_CODE_DTYPE.itemsize), n_blocks, rules
    )
    aligned = _materialize_waves(
        _align_documents(wave, _encode_word_codes(wave_texts, CODE_BYTES), rules)
        for wave, wave_texts in _split_into_waves(chained, texts, wave_bytes, rules)
    )
    passages, windows = (
        aligned.select("doc_id", inline(name)) for name in aligned.columns[1:3]
    )
    first_pass = passages.unionByName(_match_windows(windows, rules))
    return _merge_passages(
        first_pass, _match_seed_pairs(aligned, n_blocks, wave_bytes, rules)
    ).distinct()


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from each text and return ``doc_id``, ``text`` and ``n_removed_words``.

    Each word is removed with its trailing whitespace; the rest of the text is unchanged. Every row
    with an id is returned, and null texts stay null.
    """

    def remove_ranges(
        doc_id: int, text: bytes | None, ranges: list[list[int]] | None
    ) -> Iterator[tuple]:
        if text is None or not ranges:
            yield doc_id, text, 0
            return
        starts = [match.start() for match in re.finditer(WORD_PATTERN.encode(), text)]
        word_mask = coverage_mask(*np.minimum(ranges, len(starts)).T, len(starts))
        byte_mask = np.repeat(
            np.append(False, word_mask), np.diff([0, *starts, len(text)])
        )
        yield doc_id, np.frombuffer(text, np.uint8)[~byte_mask].tobytes(), int(
            word_mask.sum()
        )

    ranges = passages.groupBy("doc_id").agg(
        collect_set(array("start_word", "end_word"))
    )
    texts = corpus.texts_with_ids(docs).withColumn("text", col("text").cast("binary"))
    schema = "doc_id long, text binary, n_removed_words long"
    result = map_rows(texts.join(ranges, "doc_id", "left"), remove_ranges, schema)
    return result.withColumn("text", col("text").cast("string"))


def in_dense_span(positions: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Given the sorted positions of repeated seeds, flag those that could be part of a passage."""
    return _in_spans(
        positions, _find_long_spans(_find_consecutive_runs(positions), rules)
    )


def _link_to_first_occurrence(occurrences: DataFrame, label: str) -> DataFrame:
    """Join each later occurrence of a ``hash`` to the first, for hashes in multiple documents.

    First occurrences are materialized before the join so that AQE can split skewed join keys.
    """
    first_occurrences = (
        occurrences.groupBy("hash")
        .agg(
            F.min(struct("doc_id", "position")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .filter(col("first.doc_id") < col("last_id"))
        .select("hash", "first.*")
        .toDF("hash", "source_doc_id", "source_position")
    )
    linked = occurrences.join(
        materialize(first_occurrences, f"first_{label}"), "hash"
    ).drop("hash")
    in_other_document = col("doc_id") != col("source_doc_id")
    return linked.filter(
        in_other_document | (col("position") != col("source_position"))
    )


def _chain_seeds(codes: DataFrame, n_blocks: int, rules: PassageRules) -> DataFrame:
    """Return each document's candidate ``chains`` and the first and last seed of its ``runs``.

    Seeds that a passage shares with its source have occurred earlier, so the passage lies in a span
    dense with anchors, regardless of their source. Every chain in that span is a candidate, even
    with a single anchor. An exact duplicate lies in a run of consecutive repeated seeds. Runs in
    slightly shorter spans are also kept, since a source lacks the words inserted in its duplicate.
    """

    def extract_seeds(block: pa.Table) -> Occurrences:
        data, offsets = flatten_binary_array(block["codes"])
        words = data.view(SEED_CODE_DTYPE)
        offsets = offsets // SEED_CODE_DTYPE.itemsize
        rows = np.repeat(np.arange(len(block)), np.diff(offsets))
        starts = np.flatnonzero(
            np.arange(len(words)) + rules.seed_words <= offsets[1:][rows]
        )
        rows = rows[starts]
        hashes = RollingHash(mix64(words)).runs(starts, rules.seed_words)
        return Occurrences(rows, starts - offsets[rows], hashes)

    def chain_document(doc_id: int, anchors: np.ndarray) -> Iterator[tuple]:
        positions = anchors[0]
        runs = _find_consecutive_runs(positions)
        spans = _find_long_spans(runs, rules)
        if len(spans):
            is_long = spans[:, 1] - spans[:, 0] >= rules.min_seed_span
            chains = _build_chains(
                doc_id, anchors[:, _in_spans(positions, spans[is_long])], rules
            )
            yield doc_id, chains, list(
                compress(runs, _in_spans(np.array(runs)[:, 0], spans))
            )

    return map_anchors(codes, n_blocks, extract_seeds, chain_document, CHAINED_COLUMNS)


def _find_consecutive_runs(positions: np.ndarray) -> list[tuple[int, int]]:
    """Return ``(first, last)`` for each run of consecutive positions."""
    if not len(positions):
        return []
    breaks = (positions[1:] - positions[:-1] > 1).nonzero()[0]
    starts = positions[1:][breaks].tolist()
    ends = positions[breaks].tolist()
    return list(zip([positions.item(0), *starts], [*ends, positions.item(-1)]))


def _find_long_spans(runs: list, rules: PassageRules) -> np.ndarray:
    """Return the first and last seed of each dense span long enough for a passage or its source."""
    min_span = rules.min_seed_span - rules.max_edits
    spans = find_dense_spans(runs, rules.edit_cost)
    long_spans = [(first, last) for first, last in spans if last - first >= min_span]
    return np.array(long_spans, np.int64).reshape(-1, 2)


def _in_spans(positions: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the positions inside any of the sorted, disjoint, inclusive spans."""
    return (spans + (0, 1)).ravel().searchsorted(positions, "right") % 2 == 1


def _build_chains(doc_id: int, anchors: np.ndarray, rules: PassageRules) -> list[tuple]:
    # Anchors are extended to full exact matches, so keep only the endpoints and a few in between.
    step = max(rules.reach // 4, 1)
    is_adjacent = (np.diff(anchors).T == (1, 0, 1)).all(axis=1)
    is_inner = (
        np.append(False, is_adjacent)
        & np.append(is_adjacent, False)
        & (anchors[0] % step > 0)
    )

    by_source, seen = defaultdict(dict), set()
    for position, source, source_position in anchors[:, ~is_inner].T.tolist():
        # In periodic text, many anchors share a source position. Keep only the first per step.
        dedup_key = position // step, source, source_position
        if source != doc_id and dedup_key not in seen:
            seen.add(dedup_key)
            by_source[source].setdefault(position, source_position)
    return [
        (source, *zip(*chain))
        for source, pairs in by_source.items()
        for chain in chain_anchors(list(pairs.items()), rules.reach)
    ]


def _encode_word_codes(texts: DataFrame, width: int) -> DataFrame:
    def encode_words(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], lower=True)
        codes = (
            words.hashes()
            .astype("<u8", copy=False)
            .view(f"V{width},V{8 - width}")["f0"]
        )
        return {
            "doc_id": batch["doc_id"],
            "codes": to_binary_array(codes.copy(), words.bounds),
        }

    return map_batches(texts, encode_words, "doc_id long, codes binary")


def _decode_word_codes(codes: bytes) -> np.ndarray:
    strided_view = np.ndarray(
        len(codes) // CODE_BYTES, "<u8", codes + bytes(8), 0, (CODE_BYTES,)
    )
    return strided_view & np.uint64(256**CODE_BYTES - 1)


def _split_into_waves(
    chained: DataFrame, texts: DataFrame, wave_bytes: int, rules: PassageRules
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield batches of documents whose excerpts fit in ``wave_bytes``, with the texts each needs.

    The fraction of repeated seeds rises with corpus size, so excerpts grow faster than the text.
    """
    span = array_max("source_positions") - array_min("source_positions")
    n_words = (
        chained.select(inline("chains")).agg(F.sum(span + 2 * rules.reach)).first()[0]
        or 0
    )
    n_waves = n_words * CODE_BYTES // wave_bytes + 1
    for index in range(n_waves):
        wave = chained.filter(
            pmod(xxhash64("doc_id", lit("wave")), lit(n_waves)) == index
        )
        ids = explode(array_append("chains.source_doc_id", col("doc_id")))
        yield wave, texts.filter(
            build_bloom_filter(wave.select(ids.alias("doc_id")).distinct())
        )


def _materialize_waves(waves: Iterator[DataFrame]) -> DataFrame:
    """Materialize and union the waves, cleaning up each wave's shuffle files before the next."""
    materialized = []
    for wave in waves:
        with eager_shuffle_cleanup(wave.sparkSession):
            materialized.append(materialize(wave, "alignments"))
    return stack(*materialized)


def _align_documents(
    chained: DataFrame, codes: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each document's aligned ``passages`` and its unmatched ``windows`` and ``seeds``.

    Documents with unmatched seeds keep their ``codes`` to avoid another scan of the corpus.
    """
    offset = greatest(array_min("source_positions") - rules.reach, lit(0))
    length = array_max("source_positions") + rules.reach - offset
    excerpt = substring("codes", offset * CODE_BYTES + 1, length * CODE_BYTES)
    chain = struct(
        "source_doc_id",
        "positions",
        "source_positions",
        offset.alias("offset"),
        excerpt.alias("excerpt"),
    )
    # Look up each document's own codes along with its sources' to join the corpus only once.
    lookups = stack(
        chained.select("doc_id", inline("chains")),
        chained.select("doc_id", col("doc_id").alias("source_doc_id"), "runs"),
    )
    is_self = isnotnull("runs")
    doc_data = when(is_self, struct("runs", "codes"))
    chain = when(~is_self, chain)
    # Small partitions can still be CPU-heavy, so set an explicit count to prevent AQE coalescing.
    n_partitions = int(chained.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = (
        lookups.join(
            codes.withColumnRenamed("doc_id", "source_doc_id"), "source_doc_id"
        )
        .select("doc_id", doc_data.alias("own"), chain.alias("chain"))
        .repartition(n_partitions, "doc_id")
        .groupBy("doc_id")
        .agg(collect_list("own").alias("own"), collect_list("chain").alias("chains"))
        .select("doc_id", inline("own"), "chains")
    )

    def align_document(
        doc_id: int, runs: list[list[int]], codes: bytes, chains: list[dict]
    ) -> Search[tuple]:
        text = _decode_word_codes(codes)
        passages, has_exact_match = yield from _find_maximal_passages(
            text, chains, rules
        )
        windows = _find_unmatched_windows(text, runs, has_exact_match, passages, rules)
        seeds = _find_unmatched_seeds(text, runs, passages, rules)
        n_pairs = int(seeds["count"].sum())
        return (
            doc_id,
            passages,
            windows,
            n_pairs,
            seeds.tobytes(),
            codes if n_pairs else None,
        )

    def align_batch(rows: list[tuple]) -> list[tuple]:
        return run_batched_searches(
            [align_document(*row) for row in rows], rules.edit_cost
        )

    schema = (
        f"doc_id long, passages array<struct<{PASSAGE_COLUMNS}>>, "
        "windows array<struct<position int, hash long, is_covered boolean>>, "
        "n_pairs long, seeds binary, codes binary"
    )
    return map_row_lists(documents, align_batch, schema)


def _find_maximal_passages(
    text: np.ndarray, chains: list[dict], rules: PassageRules
) -> Search[tuple[list[tuple], np.ndarray]]:
    """Return passages not contained in another, and a mask of exactly matched window starts."""
    candidates = []
    has_exact_match = np.zeros(len(text), bool)
    covered_to = np.zeros(len(text), np.int64)
    for chain in sorted(chains, key=_chain_sort_key):
        # Skip the chain if a passage already covers every window containing one of its seeds.
        first = max(chain["positions"][0] + rules.seed_words - rules.min_words, 0)
        last = min(chain["positions"][-1] + rules.min_words, len(text))
        if first >= last or covered_to[first] >= last:
            continue
        offset, source = chain["offset"], chain["source_doc_id"]
        anchors = [
            (x, y - offset)
            for x, y in zip(chain["positions"], chain["source_positions"])
        ]
        excerpt = _decode_word_codes(chain["excerpt"])
        for path in _iter_alignment_paths(text, excerpt, anchors, covered_to, rules):
            if isinstance(path, _PendingAlignment):
                local_anchors = yield text[path.own], excerpt[path.theirs]
                if not local_anchors:
                    continue
                x, y = path.own.start, path.theirs.start
                path = [(x + i, y + j) for i, j in local_anchors]
            blocks = align_chain(text, excerpt, path, rules.reach)
            for start, _, length in blocks:
                if length >= rules.min_words:
                    has_exact_match[start : start + length - rules.min_words + 1] = True
            best_passages = find_best_passages(blocks, rules.edit_cost, rules.min_words)
            for start, end, *source_span, edits in best_passages:
                if end - start >= rules.min_words:
                    candidates.append(
                        (start, end, source, *(y + offset for y in source_span), edits)
                    )
                    covered_to[start:end] = np.maximum(covered_to[start:end], end)

    passages = []
    for passage in sorted(
        candidates, key=lambda passage: (passage[0], -passage[1], passage[2:])
    ):
        if not passages or passage[1] > passages[-1][1]:
            passages.append(passage)
    return passages, has_exact_match


def _iter_alignment_paths(
    text: np.ndarray,
    excerpt: np.ndarray,
    chain: list[Anchor],
    covered_to: np.ndarray,
    rules: PassageRules,
) -> Iterator[list[Anchor] | _PendingAlignment]:
    """Yield anchor paths to align, if the excerpt and the text share enough seeds for a passage.

    The chain is normally yielded first. If the source repeats a seed, the chain can point to the
    wrong occurrence, so ranges still uncovered in ``covered_to`` get word-level alignment in chunks.
    For such a source, word-level alignment runs before the chain if every span fits in one chunk.
    """
    k = rules.seed_words
    reach = rules.reach
    padding = rules.min_words - 1
    offset = max(chain[0][0] - reach, 0)
    text_seeds = window_hashes(text[offset : chain[-1][0] + reach], k)
    source_seeds = np.sort(window_hashes(excerpt, k))
    if not len(source_seeds):
        return
    shared = (
        source_seeds.take(source_seeds.searchsorted(text_seeds), mode="clip")
        == text_seeds
    ).nonzero()[0]
    if len(shared) < 2 or shared[-1] - shared[0] < rules.min_seed_span:
        return
    spans = find_dense_spans(_find_consecutive_runs(offset + shared), rules.edit_cost)
    spans = [
        (first, last + k)
        for first, last in spans
        if last - first >= rules.min_seed_span
    ]
    if not spans:
        return
    is_repetitive = (source_seeds[1:] == source_seeds[:-1]).any()
    chain_first = not is_repetitive or any(end - start > reach for start, end in spans)
    if chain_first:
        yield chain

    xs, ys = zip(*chain)
    for start, end in spans:
        for chunk_start in range(start, end, reach):
            uncovered = (
                chunk_start
                + (
                    covered_to[chunk_start : min(chunk_start + reach, end)] == 0
                ).nonzero()[0]
            )
            while len(uncovered):
                x = max(int(uncovered[0]) - padding, start)
                x_end = min(int(uncovered[-1]) + 1 + padding, end)
                nearby_ys = ys[
                    bisect_left(xs, x - reach) : bisect_left(xs, x_end + reach)
                ]
                y = max(nearby_ys[0] - reach, 0)
                yield _PendingAlignment(
                    slice(x, x_end), slice(y, nearby_ys[-1] + reach)
                )
                if not covered_to[uncovered].any():
                    break
                uncovered = uncovered[covered_to[uncovered] == 0]
    if not chain_first and not all(covered_to[start:end].all() for start, end in spans):
        yield chain


def _chain_sort_key(chain: dict) -> tuple:
    return -len(chain["positions"]), chain["positions"][0], chain["source_doc_id"]


def _find_unmatched_windows(
    text: np.ndarray,
    runs: list[list[int]],
    has_exact_match: np.ndarray,
    passages: list[tuple],
    rules: PassageRules,
) -> list[tuple]:
    """Return the windows in ``runs`` with no exact match, flagging those covered by a passage."""
    window_size = rules.min_words
    is_candidate, is_covered = np.zeros((2, len(text)), bool)
    for first, last in runs:
        is_candidate[first : max(last - rules.min_seed_span + 1, 0)] = True
    starts = np.flatnonzero(is_candidate & ~has_exact_match)
    starts = starts[starts + window_size <= len(text)]
    if not len(starts):
        return []
    for start, end, *_ in passages:
        is_covered[start : end - window_size + 1] = True
    hashes = RollingHash(mix64(text)).runs(starts, window_size).view(np.int64)
    return list(zip(starts.tolist(), hashes.tolist(), is_covered[starts].tolist()))


def _match_windows(windows: DataFrame, rules: PassageRules) -> DataFrame:
    """Merge consecutive uncovered windows that match one earlier document into exact passages."""
    position = col("position")
    matches = (
        _link_to_first_occurrence(windows, "windows")
        .filter(~col("is_covered") & (col("doc_id") != col("source_doc_id")))
        .withColumn("shift", col("source_position") - position)
    )
    diagonal_keys = ["doc_id", "source_doc_id", "shift"]
    run_id = position - dense_rank().over(
        Window.partitionBy(diagonal_keys).orderBy(position)
    )
    start = F.min(position)
    end = F.max(position) + rules.min_words
    return (
        matches.withColumn("stretch", run_id)
        .groupBy(*diagonal_keys, "stretch")
        .agg(
            start.alias("start_word"),
            end.alias("end_word"),
            (start + col("shift")).alias("source_start"),
            (end + col("shift")).alias("source_end"),
            lit(0).alias("edits"),
        )
        .drop("shift", "stretch")
    )


def _find_unmatched_seeds(
    text: np.ndarray, runs: list[list[int]], passages: list[tuple], rules: PassageRules
) -> np.ndarray:
    """Return the repeated seeds that form pairs within one dense span but not within one passage.

    Insertions and deletions shift seeds, so the pair distance has a tolerance of ``max_edits``.
    """
    spans = _find_long_spans(runs, rules)
    if all(
        _is_in_passage(first, last + rules.seed_words, passages)
        for first, last in spans
    ):
        return np.zeros(0, UNMATCHED_SEED_DTYPE)
    positions = np.arange(
        runs[0][0], min(runs[-1][1], len(text) - rules.seed_words) + 1
    )
    positions = positions[_in_spans(positions, np.array(runs))]
    min_tail = positions + max(rules.min_seed_span - rules.max_edits, 1)
    for start, end, *_ in passages:
        in_passage = slice(*np.searchsorted(positions, (start, end)))
        min_tail[in_passage] = np.maximum(
            min_tail[in_passage], end - rules.seed_words + 1
        )
    span_ends = spans[:, 1]
    max_tail = np.minimum(
        positions + rules.min_seed_span + rules.max_edits,
        span_ends[np.searchsorted(span_ends, positions)],
    )
    heads = np.flatnonzero(min_tail <= max_tail)
    if not len(heads):
        return np.zeros(0, UNMATCHED_SEED_DTYPE)

    starts, ends = np.searchsorted(positions, (min_tail[heads], max_tail[heads] + 1))
    is_paired = coverage_mask(starts, ends, len(positions))
    is_paired[heads] = True
    indices = counts_to_offsets(is_paired)
    seeds = np.zeros(is_paired.sum(), UNMATCHED_SEED_DTYPE)
    seeds["position"] = positions[is_paired]
    seeds["hash"] = RollingHash(mix64(text)).runs(seeds["position"], rules.seed_words)
    seeds["skip"][indices[heads]] = indices[starts] - indices[heads]
    seeds["count"][indices[heads]] = ends - starts
    return seeds


def _is_in_passage(start: int, end: int, passages: list[tuple]) -> bool:
    """Check whether one passage contains the range. Passages must be sorted and not nested."""
    index = bisect_left(passages, (start + 1,))
    return index > 0 and passages[index - 1][1] >= end


def _match_seed_pairs(
    aligned: DataFrame, n_corpus_blocks: int, wave_bytes: int, rules: PassageRules
) -> DataFrame:
    """Find passages by aligning documents with the first occurrences of unmatched seed pairs."""

    def extract_pairs(block: pa.Table) -> Occurrences:
        data, offsets = flatten_binary_array(block["seeds"])
        seeds = data.view(UNMATCHED_SEED_DTYPE)
        rows = np.repeat(
            np.arange(len(block)), np.diff(offsets) // UNMATCHED_SEED_DTYPE.itemsize
        )
        heads = np.repeat(np.arange(len(seeds)), seeds["count"])
        ranks = np.arange(len(heads)) - counts_to_offsets(seeds["count"])[heads]
        tails = heads + seeds["skip"][heads] + ranks
        hashes = mix64(seeds["hash"])[heads] ^ seeds["hash"][tails]
        return Occurrences(rows[heads], seeds["position"][heads], hashes)

    def chain_document(doc_id: int, anchors: np.ndarray) -> Iterator[tuple]:
        is_distinct = np.append(True, np.diff(anchors).any(axis=0))
        if chains := _build_chains(doc_id, anchors[:, is_distinct], rules):
            yield doc_id, chains, []

    paired = aligned.filter(col("n_pairs") > 0)
    n_blocks = (paired.agg(F.sum("n_pairs")).first()[0] or 0) // BLOCK_PAIRS + 1
    seeds, codes = (paired.select("doc_id", name) for name in ("seeds", "codes"))
    chained = map_anchors(
        seeds.distinct(),
        n_blocks,
        extract_pairs,
        chain_document,
        CHAINED_COLUMNS,
        n_corpus_blocks,
    )
    return _materialize_waves(
        _align_documents(wave, wave_codes.distinct(), rules).select(
            "doc_id", inline("passages")
        )
        for wave, wave_codes in _split_into_waves(chained, codes, wave_bytes, rules)
    )


def _merge_passages(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Union two sets of passages, dropping any contained in a passage from the other set."""
    is_added = col("is_added")
    end = col("end_word")
    window = Window.partitionBy("doc_id").orderBy("start_word", end.desc(), is_added)
    existing_end, added_end = (
        F.max(when(side, end)).over(window) for side in (~is_added, is_added)
    )
    return (
        existing.withColumn("is_added", lit(False))
        .unionByName(added.withColumn("is_added", lit(True)))
        .withColumn("other_end", when(is_added, existing_end).otherwise(added_end))
        .filter(isnull("other_end") | (col("other_end") < end))
        .drop("is_added", "other_end")
    )
