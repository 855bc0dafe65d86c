"""Best-fit packing of documents into training sequences, with conflicts between documents.

Documents are dealt into shards of a bounded size by a hash of their id, whatever their source or
cluster, and each shard is packed by best-fit decreasing in one task.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stakeline.llm import corpus
from stakeline.llm.batches import arrow_schema
from stakeline.llm.token_counts import Vocabulary, count_tokens
from stakeline.llm.tokens import WORD_PATTERN
from stakeline.operators.joins import lookup_join
from stakeline.sources.scratch import materialize

PLACEMENT_COLUMNS = (
    "doc_id long, piece long, token_start long, n_tokens long, source string, cluster_id long, "
    "bin_id long, bin_offset long"
)
# A bin's id is its shard's number followed by this many bits of its number within the shard.
BIN_NUMBER_BITS = 24


@dataclass(frozen=True)
class PackingRules:
    """What a bin may hold.

    ``keep_apart`` lists pairs of sources that may not meet. A pair may name one source twice, which
    allows a bin only one piece of it. A larger ``shard_pieces`` packs a little tighter, and slower.
    """

    capacity: int = 2048
    max_sources: int = 4
    keep_apart: tuple[tuple[str, str], ...] = ()
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_sources, self.shard_pieces) < 1:
            raise ValueError("capacity, max_sources and shard_pieces must be positive")


def measure_documents(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    components: DataFrame | None = None,
) -> DataFrame:
    """The input of :func:`pack`, from documents that have a ``source``.

    Tokens are the word pieces of the ``vocabulary``, or else words. Clusters are the ``components``
    of near duplicates, or else the copies of one text.
    """
    text = col("text").cast("string")
    copies = (
        _duplicate_cluster_id(text) if components is None else lit(None).cast("long")
    )
    rows = docs.select("doc_id", "source", copies.alias("cluster_id"), text)
    if vocabulary:
        rows = count_tokens(rows, vocabulary, "source", "cluster_id")
    else:
        rows = rows.withColumn("n_tokens", regexp_count("text", lit(WORD_PATTERN)))
    if components is not None:
        clusters = components.groupBy("doc_id").agg(
            F.min("component_id").alias("cluster_id")
        )
        rows = lookup_join(rows.drop("cluster_id"), clusters, "doc_id")
    return rows.select("doc_id", "n_tokens", "source", "cluster_id")


def pack(items: DataFrame, rules: PackingRules | None = None) -> DataFrame:
    """Place ``items``, with ``doc_id``, ``n_tokens``, ``source`` and ``cluster_id``, into bins.

    Only a document longer than a bin is cut, into full pieces and a rest. Each piece goes, longest
    first, into the fullest bin that has room, holds nothing of its cluster, and accepts its source.
    Ties go to the lower id and to the older bin. The result has a row for each piece: tokens
    ``token_start`` onwards of the document lie at ``bin_offset`` in bin ``bin_id``.

    A null, zero or negative length gives one piece without tokens. A null cluster conflicts with
    nothing, and null is a source like any other. Rows without an id are left out, and rows that are
    equal in the four columns are packed once. Other columns are ignored, and an empty table gives
    an empty result.
    """
    rules = rules or PackingRules()
    pieces = materialize(_split_into_pieces(items, rules.capacity), "pieces")
    shards = max(1, math.ceil(pieces.count() / rules.shard_pieces))
    schema = arrow_schema(PLACEMENT_COLUMNS)
    order = [("n_tokens", "descending")]
    order += [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster_id")
    ]

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(order)
        numbers, offsets = zip(*_pack_best_fit(shard, rules))
        first_id = key[0].as_py() << BIN_NUMBER_BITS
        placed = {
            "bin_id": [first_id + number for number in numbers],
            "bin_offset": offsets,
        }
        return pa.table(
            {**dict(zip(shard.column_names, shard.columns)), **placed}, schema=schema
        )

    dealt = pieces.withColumn("shard", pmod(xxhash64(*pieces.columns), lit(shards)))
    return dealt.groupBy("shard").applyInArrow(pack_shard, PLACEMENT_COLUMNS)


def summarize_bins(placements: DataFrame) -> DataFrame:
    """One row for each bin of :func:`pack`: its tokens, its sources and its documents in order."""
    in_order = sort_array(collect_list(struct("bin_offset", "doc_id")))
    return placements.groupBy("bin_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_set("source")).alias("sources"),
        in_order.getField("doc_id").alias("doc_ids"),
    )


def pack_texts(docs: DataFrame, rules: PackingRules | None = None) -> DataFrame:
    """The training sequences themselves: each ``bin_id`` with its ``doc_ids`` and ``texts``.

    The bins are those of :func:`pack` over :func:`measure_documents`, and both lists are in a bin's
    order. A word keeps the white space after it, so a document's pieces add up to its text from the
    first word on. Rows without an id or a word are in no sequence, and a repeated row is in one.
    Other columns are ignored, and an empty table gives an empty result.
    """
    document = ["doc_id", "cluster_id"]
    place = struct("bin_id", "bin_offset", "token_start", "n_tokens")
    places = pack(measure_documents(docs), rules).groupBy(document)
    texts = corpus.texts_with_ids(docs).withColumn(
        "cluster_id", _duplicate_cluster_id(col("text"))
    )
    placed = lookup_join(
        texts, places.agg(collect_list(place).alias("places")), document, "inner"
    )

    # As the element of an array, a text is split once rather than once for each of its pieces.
    words = regexp_extract_all("text", lit(WORD_PATTERN + r"\s*"), 0)
    piece = array_join(F.slice("words", col("token_start") + 1, col("n_tokens")), "")
    in_order = sort_array(collect_set(struct("bin_offset", "doc_id", "text")))
    return (
        placed.select("doc_id", "places", explode(array(words)).alias("words"))
        .select("doc_id", "words", inline("places"))
        .select("bin_id", "bin_offset", "doc_id", piece.alias("text"))
        .groupBy("bin_id")
        .agg(
            in_order.getField("doc_id").alias("doc_ids"),
            in_order.getField("text").alias("texts"),
        )
    )


def _duplicate_cluster_id(text: Column) -> Column:
    return when(text.rlike(WORD_PATTERN), xxhash64(text))


def _split_into_pieces(items: DataFrame, capacity: int) -> DataFrame:
    documents = items.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        greatest(col("n_tokens").cast("long"), lit(0)).alias("length"),
        col("source").cast("string"),
        col("cluster_id").cast("long"),
    )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    return (
        documents.distinct()
        .select("*", posexplode(starts).alias("piece", "token_start"))
        .withColumn("piece", col("piece").cast("long"))
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .drop("length")
    )


def _pack_best_fit(pieces: pa.Table, rules: PackingRules) -> Iterator[tuple[int, int]]:
    """The bin number and the offset of each piece in turn.

    The open bins are sorted by the room they have left, and carry a bitmap of their sources and one
    of their clusters. The search starts at the first bin with enough room and goes on through its
    successors until one is compatible.
    """
    sizes, sources, clusters = (
        pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
    )
    source_bits = _assign_bit_masks(sources)
    cluster_bits = _assign_bit_masks(clusters) | {None: 0}
    shunned = dict.fromkeys(source_bits, 0)
    for pair in rules.keep_apart:
        for one, other in (pair, pair[::-1]):
            shunned[one] = shunned.get(one, 0) | source_bits.get(other, 0)

    open_bins: list[tuple[int, int, int, int]] = []
    opened = 0
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            room, number, held_sources, held_clusters = open_bins[index]
            conflicts = held_clusters & cluster_bit or held_sources & shunned[source]
            if (
                not conflicts
                and (held_sources | source_bit).bit_count() <= rules.max_sources
            ):
                del open_bins[index]
                break
        else:
            room = rules.capacity
            number = opened
            held_sources = 0
            held_clusters = 0
            opened += 1
        filled = (
            room - size,
            number,
            held_sources | source_bit,
            held_clusters | cluster_bit,
        )
        insort(open_bins, filled)
        yield number, rules.capacity - room


def _assign_bit_masks(values: list) -> dict:
    return {value: 1 << index for index, value in enumerate(dict.fromkeys(values))}
