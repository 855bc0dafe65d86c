"""Score documents by cross-entropy difference (Moore and Lewis 2010).

Two n-gram models with the same order, smoothing and vocabulary are trained, one on the target
documents and one on the whole corpus. Neither is pruned, collected or broadcast:

1. Documents are hash-partitioned into blocks of about a million words.
2. Each block counts its n-grams and routes each distinct n-gram to a shard by hash.
3. Each shard sums the counts it receives and returns the totals to each block, in request order.
4. Each block uses these responses to compute both losses for each of its tokens.

Counts are pre-aggregated, so a block sends each n-gram once regardless of its frequency. Each
request or response between a block and a shard is packed into a single row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from stakeline.llm import corpus
from stakeline.llm.batches import (
    Columns,
    arrow_schema,
    to_binary_array,
    flatten_binary_array,
    map_batches,
)
from stakeline.llm.tokens import (
    RollingHash,
    counts_to_offsets,
    hash_strings,
    split_words,
)

TRIMMED_PUNCTUATION = ".,;:"
# Sentinel hashes for the start-of-text and end-of-text tokens.
TEXT_START, TEXT_END = 1, 2
# Number of additional hash bytes that identify an n-gram within its shard.
FINGERPRINT_BYTES = 5

RESPONSE_COLUMNS = "block long, shard long, small_counts binary, large_counts binary"
REQUEST_COLUMNS = f"{RESPONSE_COLUMNS}, fingerprints binary"
SCORE_COLUMNS = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramModel:
    """Configuration shared by the target and background models.

    Unigrams use add-one smoothing over the vocabulary of the whole corpus. Each higher order is
    smoothed towards the next lower one, which is weighted as ``prior`` observations of the
    context. ``block_words`` bounds per-task memory and does not affect scores.
    """

    order: int = 2
    prior: float = 1000.0
    block_words: int = 1_000_000


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, model: NgramModel | None = None
) -> DataFrame:
    """Score each document by its loss under the target model minus its background model loss.

    ``target_ids`` identifies the target subset of ``docs``. Texts are split on ASCII whitespace,
    tokens are lowercased and trimmed of punctuation, and an end-of-text token is appended. Each
    token is predicted from leave-one-out counts. ``target_loss`` and ``background_loss`` are in
    bits per token, and ``score`` is their difference: lower means more similar to the target.

    A null or empty text has no tokens, and null losses and score. Texts are never truncated. Rows
    with a null id are dropped, and duplicate rows are each counted and returned. With no target
    documents, the target model is uniform. Other columns are ignored, and empty input produces an
    empty result.
    """
    model = model or NgramModel()
    texts = corpus.texts_with_ids(docs)
    word_counts = (
        map_batches(texts, _count_words, "word long, n long").groupBy("word").sum("n")
    )
    distinct_words, total_words = word_counts.agg(count("*"), F.sum("sum(n)")).first()
    vocabulary_size = distinct_words + 1
    n_blocks = n_shards = math.ceil((total_words or 1) / model.block_words)
    request_schema, response_schema, score_schema = map(
        arrow_schema, (REQUEST_COLUMNS, RESPONSE_COLUMNS, SCORE_COLUMNS)
    )

    def count_block(rows: pa.Table) -> pa.Table:
        return pa.table(
            _NgramBlock(rows, model).requests(n_shards), schema=request_schema
        )

    def sum_shard(requests: pa.Table) -> pa.Table:
        return pa.table(_aggregate_shard_counts(requests), schema=response_schema)

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            _NgramBlock(rows, model).scores(responses, vocabulary_size),
            schema=score_schema,
        )

    # Union the target ids in as marker rows to avoid a second shuffle of the texts.
    target_markers = target_ids.select(
        col("doc_id").cast("long"), lit(True).alias("is_listing")
    )
    block_rows = texts.unionByName(
        target_markers.dropna().distinct(), allowMissingColumns=True
    )
    block_rows = block_rows.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
    requests = block_rows.groupBy("block").applyInArrow(count_block, REQUEST_COLUMNS)
    responses = requests.groupBy("shard").applyInArrow(sum_shard, RESPONSE_COLUMNS)
    cogrouped = block_rows.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(score_block, SCORE_COLUMNS).withColumn(
        "score", col("target_loss") - col("background_loss")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in text order, and the word count of each text."""
    words = split_words(texts, lower=True)
    trimmed = pc.ascii_trim(words.vocabulary, TRIMMED_PUNCTUATION)
    return words.spread(hash_strings(trimmed)), words.counts


def _count_words(batch: pa.RecordBatch) -> Columns:
    unique_hashes, counts = np.unique(_hash_words(batch["text"])[0], return_counts=True)
    return {"word": unique_hashes.view(np.int64), "n": counts}


def _aggregate_shard_counts(requests: pa.Table) -> Columns:
    """Return corpus-wide target and background counts for the n-grams in each request to a shard."""
    fingerprint_bytes, offsets = flatten_binary_array(requests["fingerprints"])
    padded = np.zeros((len(fingerprint_bytes) // FINGERPRINT_BYTES, 8), np.uint8)
    padded[:, :FINGERPRINT_BYTES] = fingerprint_bytes.reshape(-1, FINGERPRINT_BYTES)
    ngram_ids = np.unique(padded.view(np.uint64).ravel(), return_inverse=True)[1]
    totals = np.stack(
        [np.bincount(ngram_ids, column) for column in _unpack_counts(requests).T],
        axis=1,
    )
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        **_pack_counts(totals[ngram_ids], offsets // FINGERPRINT_BYTES),
    }


def _pack_counts(count_pairs: np.ndarray, offsets: np.ndarray) -> Columns:
    """Encode (target, background) count pairs as binary columns, split into rows at ``offsets``.

    Most n-grams are rare, so both counts fit in one byte. A real pair never encodes to zero, so a
    zero byte is an escape marker for the next pair in ``large_counts``.
    """
    is_large = count_pairs[:, 1] >= 16
    small_counts = np.where(
        is_large, 0, 16 * count_pairs[:, 0] + count_pairs[:, 1]
    ).astype(np.uint8)
    large_counts = count_pairs[is_large].astype(np.int64)
    return {
        "small_counts": to_binary_array(small_counts, offsets),
        "large_counts": to_binary_array(
            large_counts, counts_to_offsets(is_large)[offsets]
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    small_counts, large_counts = (
        flatten_binary_array(rows[name])[0] for name in ("small_counts", "large_counts")
    )
    count_pairs = np.stack(np.divmod(small_counts, 16), axis=1).astype(float)
    count_pairs[small_counts == 0] = large_counts.view(np.int64).reshape(-1, 2)
    return count_pairs


class _NgramBlock:
    """The n-grams in a block of documents, for every n from 0 up to the model order.

    ``keys`` holds their distinct hashes, sorted so that it is independent of row order.
    ``kinds[n][i]`` is the index in ``keys`` of the n-gram ending at token ``i``, or -1 if none. The
    empty n-gram is the context for unigrams, and its count is the number of predicted tokens.
    """

    def __init__(self, rows: pa.Table, model: NgramModel) -> None:
        is_target_marker = rows["is_listing"].is_valid()
        docs = rows.filter(pc.invert(is_target_marker))
        self.model = model
        self.number = rows["block"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.in_target = np.isin(self.doc_ids, rows["doc_id"].filter(is_target_marker))

        hashes, word_counts = _hash_words(docs["text"].combine_chunks())
        lengths = np.where(word_counts > 0, word_counts + 2, 0)
        self.owners = np.repeat(np.arange(len(lengths)), lengths)
        self.positions = (
            np.arange(len(self.owners)) - counts_to_offsets(lengths)[self.owners]
        )
        is_last = self.positions == lengths[self.owners] - 1
        tokens = np.where(is_last, TEXT_END, TEXT_START).astype(np.uint64)
        tokens[(self.positions > 0) & ~is_last] = hashes

        rolling_hash = RollingHash(tokens)
        keys_by_order, self.kinds = [], []
        for n in range(model.order + 1):
            ends = np.flatnonzero(self.positions >= n - 1 if n else ~is_last)
            keys, inverse = np.unique(
                rolling_hash.runs(ends + 1 - n, n), return_inverse=True
            )
            keys_by_order.append(keys)
            self.kinds.append(np.full(len(tokens), -1, np.int32))
            self.kinds[n][ends] = inverse
        self.keys = np.sort(np.concatenate(keys_by_order))
        for keys, ngram_ids in zip(keys_by_order, self.kinds):
            ngram_ids[ngram_ids >= 0] = np.searchsorted(self.keys, keys)[
                ngram_ids[ngram_ids >= 0]
            ]

    def requests(self, n_shards: int) -> Columns:
        """Build one request row per shard with this block's target and background counts."""
        counts = np.zeros((len(self.keys), 2), np.int64)
        in_target = self.in_target[self.owners]
        for ngram_ids in self.kinds:
            for column, mask in enumerate(
                ((ngram_ids >= 0) & in_target, ngram_ids >= 0)
            ):
                counts[:, column] += np.bincount(
                    ngram_ids[mask], minlength=len(self.keys)
                )

        # Shard on the high bits of the hash, so the sorted keys are already grouped by shard.
        shard_of_key = (
            (self.keys >> np.uint64(32)) * np.uint64(n_shards)
        ) >> np.uint64(32)
        shard_ids, shard_sizes = np.unique(
            shard_of_key.view(np.int64), return_counts=True
        )
        low_bytes = (
            self.keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :FINGERPRINT_BYTES]
        )
        return {
            "block": np.full(len(shard_ids), self.number),
            "shard": shard_ids,
            "fingerprints": to_binary_array(low_bytes, counts_to_offsets(shard_sizes)),
            **_pack_counts(counts, counts_to_offsets(shard_sizes)),
        }

    def scores(self, responses: pa.Table, vocabulary_size: int) -> Columns:
        """Compute each document's mean losses from the shards' responses to :meth:`requests`."""
        target_totals, background_totals = _unpack_counts(responses.sort_by("shard")).T
        token_indices = np.flatnonzero(self.positions > 0)
        doc_indices = self.owners[token_indices]
        n_tokens = np.bincount(doc_indices, minlength=len(self.doc_ids))

        def compute_mean_loss(
            totals: np.ndarray, held_out: np.ndarray | int
        ) -> pa.Array:
            probability = np.full(len(token_indices), 1 / vocabulary_size)
            for n in range(1, self.model.order + 1):
                prior = vocabulary_size if n == 1 else self.model.prior
                ngram_ids = self.kinds[n][token_indices]
                context_ids = self.kinds[n - 1][token_indices - 1]
                ngram_counts = totals[ngram_ids] - held_out
                context_counts = totals[context_ids] - held_out
                smoothed = (ngram_counts + prior * probability) / (
                    np.maximum(context_counts, 0) + prior
                )
                probability = np.where(ngram_ids >= 0, smoothed, probability)
            total_bits = np.bincount(doc_indices, -np.log2(probability), len(n_tokens))
            return pa.array(total_bits / np.maximum(n_tokens, 1), mask=n_tokens == 0)

        return {
            "doc_id": self.doc_ids,
            "in_target": self.in_target,
            "n_tokens": n_tokens,
            "target_loss": compute_mean_loss(
                target_totals, self.in_target[doc_indices]
            ),
            "background_loss": compute_mean_loss(background_totals, 1),
        }
