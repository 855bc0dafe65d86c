"""Near-duplicate detection: connected components over the Jaccard similarity of shingle sets.

1. Compute a sketch of every text. Texts with identical shingle sets are represented by the lowest id.
2. Assign representatives that match on a sketch band to the same LSH bucket.
3. Re-bucket the members of skewed buckets by their rarest shingles (prefix filtering), which never
   separates a similar pair. Skew usually comes from shared boilerplate rather than duplicates.
4. Compare each member with its bucket's pivot. This connects a group of duplicates of any size with
   one comparison per member.
5. Compare members outside a bucket's largest component with its other components, covering more
   tiles each round, until they merge into the largest. Size and parity bitmap filters prune most
   pairs inside the join, so only likely matches are shuffled and joined to their texts.

Every link is verified against the full shingle sets of both texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from stakeline.llm import corpus
from stakeline.llm.batches import Columns, map_batches
from stakeline.llm.sketching import (
    band_keys,
    compute_sketches,
    shingle_hashes,
    shingle_set,
)
from stakeline.llm.tokens import as_bytes, counts_to_offsets
from stakeline.operators.joins import lookup_join
from stakeline.operators.networks import find_connected_components
from stakeline.sources.scratch import materialize

# Average number of bucket members per tile in the final comparison stage.
TILE_MEMBERS = 256
# Factor by which the range of tiles searched grows each round.
WAVE_GROWTH = 16
# The length of a parity bitmap, in 64-bit words.
PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability of about (1 - s ** rows) ** bands. By
    default that is 5 in 100 million at s = 0.8, and less than 1 in 10 ** 14 at s = 0.9.
    ``crowded_above`` only selects the search strategy for a bucket and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows: int = 4
    crowded_above: int = 8


def near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A component's id is its lowest
    document id, and that document is the one kept. The threshold is inclusive. A text shorter than
    the shingle width is a single shingle; a null or empty text has no shingles and matches nothing.
    Texts are compared in full, regardless of length.

    Rows with a null id are dropped. Rows with duplicate ids are all returned.
    Other columns are ignored, and an empty input returns an empty result.
    """
    config = config or SimilarityConfig()
    texts = corpus.texts_with_ids(docs)
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    non_empty = sketches.filter(col("size") > 0)
    min_id = F.min("doc_id").alias("doc_id")
    distinct_sets = non_empty.groupBy("digest", "size").agg(
        min_id, first("bands").alias("bands")
    )

    collisions = materialize(_find_band_collisions(distinct_sets), "bands")
    candidates = materialize(
        corpus.filter_by_ids(texts, collisions.select("doc_id").distinct()),
        "candidates",
    )
    members = materialize(
        _split_skewed_buckets(collisions, candidates, config), "buckets"
    )

    components = _compute_components(
        _confirm(_generate_pivot_pairs(members, config), candidates, config)
    )
    components = _merge_until_converged(members, components, candidates, config)

    representatives = non_empty.groupBy("digest").agg(min_id)
    digest_components = _with_component(representatives, components).drop("doc_id")
    component_id = coalesce("component_id", "doc_id")
    return lookup_join(sketches, digest_components, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig | None = None,
    earlier_texts: DataFrame | None = None,
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per component of :func:`near_duplicate_components`.

    ``earlier_texts`` holds additional versions of some documents, under the same ids. A document is
    dropped if any of its versions is linked to a document with a lower id.
    """
    texts = corpus.texts(docs)
    if earlier_texts is not None:
        texts = texts.union(corpus.texts(earlier_texts))
    versions = near_duplicate_components(texts, config).groupBy("doc_id")
    retained_ids = versions.agg(bool_and("kept").alias("kept")).filter("kept")
    return corpus.filter_by_ids(docs, retained_ids).dropDuplicates(["doc_id"])


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    width = config.shingle_words
    n_bands = config.bands
    rows_per_band = config.rows

    def sketch_texts(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = shingle_hashes(batch["text"], width)
        keys = band_keys(
            compute_sketches(shingles, sizes, n_bands * rows_per_band), n_bands
        ).view(np.int64)
        shingle_sets = np.split(shingles, counts_to_offsets(sizes)[1:-1])
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ],
            "bands": pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, n_bands), keys.ravel()
            ),
        }

    schema = "doc_id long, size long, digest binary, bands array<long>"
    return map_batches(texts, sketch_texts, schema)


def _find_band_collisions(sketches: DataFrame) -> DataFrame:
    return _filter_shared_buckets(
        sketches.select("doc_id", "size", explode("bands").alias("bucket"))
    )


def _filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Keep postings in buckets with multiple members, adding the bucket size as ``population``."""
    bucket_sizes = postings.groupBy("bucket").agg(count("*").alias("population"))
    return lookup_join(
        postings, bucket_sizes.filter(col("population") > 1), "bucket", "inner"
    )


def _split_skewed_buckets(
    collisions: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return bucket members, replacing skewed LSH buckets with buckets keyed by rare shingles.

    This is prefix filtering: with shingles sorted rarest first, two similar sets share a shingle
    near the start of both. ``skipped`` counts a member's shingles before the bucket's shingle. If
    this is the first bucket a pair shares, none of those shingles is in their intersection.
    """
    width = config.shingle_words

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = shingle_hashes(batch["text"], width)
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
            "size": np.repeat(sizes, sizes),
            "bucket": shingles.view(np.int64),
        }

    is_skewed = col("population") > config.crowded_above
    skewed_texts = corpus.filter_by_ids(texts, collisions.filter(is_skewed)).distinct()
    shingles = map_batches(
        skewed_texts, explode_shingles, "doc_id long, size long, bucket long"
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("population"), "bucket"
    )
    skipped = col("size") - row_number().over(frequency_window)
    prefixes = (
        _filter_shared_buckets(shingles)
        .withColumn("skipped", skipped)
        .filter(100 * col("skipped") <= (100 - config.min_percent) * col("size"))
    )
    non_skewed = collisions.filter(~is_skewed).withColumn("skipped", lit(0))
    return non_skewed.unionByName(prefixes).drop("population")


def _member_struct() -> Column:
    """Return a bucket member as a struct that sorts by skipped shingles, then size, then id."""
    return struct("skipped", "size", "doc_id")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, config: SimilarityConfig
) -> Column:
    return 100 * overlap >= config.min_percent * (size + other_size - overlap)


def _filter_feasible_pairs(
    candidate_pairs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct (member, ``other``) pairs whose maximum overlap meets the threshold."""
    size = col("size")
    other_size = col("other.size")
    max_overlap = least(size - col("skipped"), other_size - col("other.skipped"))
    feasible = candidate_pairs.filter(
        _meets_jaccard_threshold(max_overlap, size, other_size, config)
    )
    pairs = feasible.select("doc_id", col("other.doc_id").alias("other_id"))
    return pairs.filter(col("doc_id") != col("other_id")).distinct()


def _generate_pivot_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    pivots = members.groupBy("bucket").agg(F.min(_member_struct()).alias("other"))
    return _filter_feasible_pairs(
        lookup_join(members, pivots, "bucket", "inner"), config
    )


def _merge_until_converged(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Merge components until no pair within a bucket can link two of them.

    Each pair is considered only in the round that covers the distance between its tiles. For texts
    generated from one template, a few links per member connect nearly all of them, so later rounds
    have few members left to probe with.
    """
    tile_distances, parities = range(1), None
    while True:
        unresolved = materialize(
            _find_unresolved_members(members, components, config), "unsettled"
        )
        max_tiles = unresolved.filter("seeks").agg(F.max("tiles")).first()[0] or 0
        if max_tiles <= tile_distances.start:
            return components
        if parities is None:
            unresolved_texts = corpus.filter_by_ids(
                texts, unresolved.select("doc_id").distinct()
            )
            parities = materialize(
                _compute_parity_bitmaps(unresolved_texts, config).distinct(), "parities"
            )
        with_parity = lookup_join(unresolved, parities, ["doc_id", "size"], "inner")
        pairs = _generate_unresolved_pairs(with_parity, tile_distances, config)
        links = materialize(_confirm(pairs, texts, config), "links")
        if not links.isEmpty():
            components = _compute_components(links.union(components))
        if max_tiles <= tile_distances.stop:
            return components
        tile_distances = range(tile_distances.stop, tile_distances.stop * WAVE_GROWTH)


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that span multiple components, each assigned to a ``tile``.

    ``seeks`` flags the probe members: those outside the bucket's largest component. Members that
    cannot meet the threshold even against the bucket's smallest member are excluded.
    """
    members = _with_component(members, components)
    component_stats = members.groupBy("bucket", "component_id").agg(
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.min(_member_struct()).alias("pivot"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("components"),
        F.max(struct("members", "component_id"))
        .getField("component_id")
        .alias("largest"),
        ceil(F.sum("members") / TILE_MEMBERS).alias("tiles"),
        F.min("least_size").alias("least_size"),
        F.min("pivot").getField("doc_id").alias("pivot_id"),
    )
    size = col("size")
    return (
        lookup_join(
            members, bucket_stats.filter(col("components") > 1), "bucket", "inner"
        )
        .filter(col("doc_id") != col("pivot_id"))
        .filter(
            _meets_jaccard_threshold(
                size - col("skipped"), size, col("least_size"), config
            )
        )
        .select(
            *members.columns,
            "tiles",
            pmod(xxhash64("doc_id", "bucket"), "tiles").alias("tile"),
            (col("component_id") != col("largest")).alias("seeks"),
        )
    )


def _compute_parity_bitmaps(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute a bitmap for each text by toggling the bit selected by each shingle's hash.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes, Teodoro and Melo 2020).
    """
    width = config.shingle_words

    def build_bitmaps(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = shingle_hashes(batch["text"], width)
        offsets = np.arange(len(sizes) + 1) * PARITY_WORDS
        word_indices, bit_indices = np.divmod(
            shingles % np.uint64(64 * PARITY_WORDS), np.uint64(64)
        )
        bitmaps = np.zeros(offsets[-1], np.uint64)
        flat_indices = np.repeat(offsets[:-1], sizes) + word_indices.view(np.int64)
        np.bitwise_xor.at(bitmaps, flat_indices, np.uint64(1) << bit_indices)
        parity = pa.ListArray.from_arrays(offsets, bitmaps.view(np.int64))
        return {"doc_id": batch["doc_id"], "size": sizes, "parity": parity}

    return map_batches(
        texts, build_bitmaps, "doc_id long, size long, parity array<long>"
    )


def _generate_unresolved_pairs(
    members: DataFrame, tile_distances: range, config: SimilarityConfig
) -> DataFrame:
    """Return same-bucket pairs at the given tile distances that could link two components."""
    tile = col("tile")
    component_id = col("component_id")
    max_distance = tile_distances.stop - 1
    nearby_tiles = sequence(
        greatest(tile - max_distance, lit(0)),
        least(tile + max_distance, col("tiles") - 1),
    )
    probes = (
        members.filter("seeks")
        .withColumn("visited", explode(nearby_tiles))
        .filter(F.abs(col("visited") - tile) >= tile_distances.start)
    )
    targets = members.filter(col("tiles") > tile_distances.start).select(
        "bucket",
        tile.alias("visited"),
        _member_struct().alias("other"),
        component_id.alias("other_component"),
        col("seeks").alias("other_seeks"),
        col("parity").alias("other_parity"),
    )
    # Two probes match in both directions, so emit the pair only from the lower component id.
    should_emit = ~col("other_seeks") | (col("other_component") > component_id)
    hamming_distance = sum(
        bit_count(col("parity")[word].bitwiseXOR(col("other_parity")[word]))
        for word in range(PARITY_WORDS)
    )
    size = col("size")
    other_size = col("other.size")
    may_match = _meets_jaccard_threshold(
        (size + other_size - hamming_distance) / 2, size, other_size, config
    )
    candidate_pairs = probes.join(targets, ["bucket", "visited"])
    return _filter_feasible_pairs(
        candidate_pairs.filter(should_emit & may_match), config
    )


def _confirm(pairs: DataFrame, texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    width = config.shingle_words
    min_percent = config.min_percent

    def confirm_pairs(batch: pa.RecordBatch) -> Columns:
        get_shingles = lru_cache(maxsize=4)(lambda text: shingle_set(text, width))
        match_mask = []
        for text, other_text in zip(
            as_bytes(batch["text"]), as_bytes(batch["other_text"])
        ):
            left = get_shingles(text)
            right = get_shingles(other_text)
            overlap = len(left & right)
            union = len(left) + len(right) - overlap
            match_mask.append(overlap > 0 and 100 * overlap >= min_percent * union)
        return {name: batch[name].filter(match_mask) for name in ("doc_id", "other_id")}

    # A pivot can be a hot key. Join its text last, once the rows have their real size, so that
    # adaptive query execution can tell how far to split the skewed partitions.
    with_text = lookup_join(pairs, texts, "doc_id", "inner")
    with_both_texts = lookup_join(
        with_text, texts.toDF("other_id", "other_text"), "other_id", "inner"
    )
    return map_batches(with_both_texts, confirm_pairs, "doc_id long, other_id long")


def _compute_components(links: DataFrame) -> DataFrame:
    components = find_connected_components(links.toDF("node", "other")).select(
        "node", "component"
    )
    return materialize(components.toDF("doc_id", "component_id"), "components")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
