"""Mine hard negatives for contrastive training: rows similar to an anchor but with another label.

The search is exact. Rows are hash-partitioned by ID into blocks of bounded size, so frequent labels
or vectors do not cause skew. Each batch of anchors scans the blocks twice, first for positives and
then for negatives, and each block returns only its local top-k. Batches run sequentially to keep
the shuffle size at any time proportional to the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from stakeline.functions.parsing import is_finite
from stakeline.llm.batches import arrow_schema
from stakeline.llm.vertical_scan import MAX_SCORE, ScoreWindow, VerticalBlock
from stakeline.operators.joins import lookup_join
from stakeline.sources.scratch import materialize, new_scratch_path

CANDIDATE_COLUMNS = (
    "anchor_id long, positive struct<id: long, score: long>, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningRules:
    """Mining settings: positives per anchor, negatives per positive, and score thresholds.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. Lower
    scores are too easy, and higher ones are likely mislabeled positives. Each component x is
    quantized to floor(scale * x), so all scores are integers. ``block_cells`` is the approximate
    number of vector components per block or anchor batch; it does not affect the results.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256
    block_cells: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_cells) <= 0:
            raise ValueError(
                "positives, negatives, scale and block_cells must be positive"
            )

    def window(self, positive_score: int) -> ScoreWindow:
        """Return the allowed range of negative scores for ``positive_score``."""
        low = self.min_percent * positive_score
        high = self.max_percent * positive_score
        return -(-low // 100), high // 100


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rules: MiningRules | None = None
) -> DataFrame:
    """Build training triplets from rows with an integer ``vec_id``, ``embedding`` and ``label``.

    Candidates are ranked by descending inner product with the anchor, with ties broken by lowest
    ID. An anchor's positives are the top-ranked other rows with the same label. For each positive,
    the negatives are the top-ranked rows with a different label within its score window. Output
    columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null ID, label or vector, or with a null or non-finite component, are dropped.
    Vectors are never truncated; shorter or empty ones are zero-padded. Rows are deduplicated by ID,
    keeping the minimum by label and vector. Other columns are used only to evaluate ``is_anchor``,
    and empty input produces an empty result. Raises ``ValueError`` if a score could exceed 62 bits;
    use a smaller ``scale`` in that case.
    """
    rules = rules or MiningRules()
    spark = embeddings.sparkSession
    vectors = materialize(_quantize(embeddings, is_anchor, rules.scale), "vectors")
    max_abs = greatest(
        array_max("vector").cast("double"), -array_min("vector").cast("double")
    )
    num_rows, num_anchors, dimensions, max_component = vectors.agg(
        count("*"), count_if("is_anchor"), F.max(size("vector")), F.max(max_abs)
    ).first()
    search = _VectorSearch(rules, dimensions or 1, int(max_component or 0))
    if search.max_score > MAX_SCORE:
        raise ValueError(f"scores could exceed {MAX_SCORE}; choose a smaller scale")

    num_batches = max(math.ceil(num_anchors / search.block_rows), 1)
    paths = [new_scratch_path(spark, "triples") for _ in range(num_batches)]
    for batch, path in enumerate(paths):
        anchors = vectors.filter(
            col("is_anchor") & (_hash_bucket(lit(num_batches)) == batch)
        )
        triplets = search.negatives(
            vectors, num_rows, search.with_positives(vectors, anchors)
        )
        triplets.write.parquet(path)
    return spark.read.schema(triplets.schema).parquet(*paths)


def _quantize(embeddings: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: is_finite(x).eqNullSafe(True))
    valid_df = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & all_finite
    ).select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    min_record = F.min(struct("label", "vector")).alias("least")
    deduped_df = valid_df.groupBy("vec_id").agg(
        min_record, bool_or("is_anchor").alias("is_anchor")
    )
    return deduped_df.select("vec_id", "least.*", "is_anchor")


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("vec_id"), num_buckets)


@dataclass(frozen=True)
class _VectorSearch:
    """Top-k search for positives and negatives. ``largest`` is the maximum absolute component."""

    rules: MiningRules
    dimensions: int
    largest: int

    @property
    def max_score(self) -> int:
        return self.dimensions * self.largest**2

    @property
    def block_rows(self) -> int:
        return max(self.rules.block_cells // self.dimensions, 1)

    def with_positives(self, vectors: DataFrame, anchors: DataFrame) -> DataFrame:
        """Add ``positives`` by scanning only same-label blocks, and drop anchors that have none."""
        num_blocks = ceil(count("*") / self.block_rows).alias("blocks")
        labels = (
            vectors.groupBy("label").agg(num_blocks).join(anchors, "label", "left_semi")
        )
        labels = materialize(labels, "anchor_labels")
        vectors, queries = (
            lookup_join(df, labels, "label", "inner") for df in (vectors, anchors)
        )
        neighbors = self._best(
            vectors, queries, ["label", "block"], "vec_id", self.rules.positives
        )
        positive = struct(col("vec_id").alias("id"), "score")
        by_anchor = neighbors.groupBy("anchor_id").agg(collect_list(positive))
        return materialize(
            anchors.join(by_anchor.toDF("vec_id", "positives"), "vec_id"), "anchors"
        )

    def negatives(
        self, vectors: DataFrame, num_rows: int, anchors: DataFrame
    ) -> DataFrame:
        """Return training triplets for anchors that already have a ``positives`` column."""
        num_blocks = lit(max(math.ceil(num_rows / self.block_rows), 1)).cast("long")
        vectors, queries = (
            df.withColumn("blocks", num_blocks) for df in (vectors, anchors)
        )
        return self._best(
            vectors, queries, ["block"], "label", self.rules.negatives
        ).select(
            "anchor_id",
            col("positive.id").alias("positive_id"),
            "rank",
            col("vec_id").alias("negative_id"),
            col("positive.score").alias("positive_score"),
            col("score").alias("negative_score"),
        )

    def _best(
        self,
        vectors: DataFrame,
        anchors: DataFrame,
        group_keys: list[str],
        exclude_by: str,
        k: int,
    ) -> DataFrame:
        """Return and ``rank`` the top ``k`` rows that differ from each anchor in ``exclude_by``.

        Anchors with ``positives`` get up to ``k`` rows within each positive's score window.
        """
        schema = arrow_schema(CANDIDATE_COLUMNS)

        def scan_block(block: pa.Table, batch: pa.Table) -> pa.Table:
            rows = list(self._scan(block, batch, exclude_by, k)) if len(block) else []
            return pa.table(
                [[row[i] for row in rows] for i in range(len(schema))], schema=schema
            )

        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        blocked_df = vectors.select(
            "vec_id", "label", "vector", _hash_bucket(col("blocks")).alias("block")
        )
        replicated_anchors = anchors.toDF(*anchors.columns).withColumn(
            "block", block_ids
        )
        cogrouped = blocked_df.groupBy(group_keys).cogroup(
            replicated_anchors.groupBy(group_keys)
        )
        rank_window = Window.partitionBy("anchor_id", "positive").orderBy(
            desc("score"), "vec_id"
        )
        return (
            cogrouped.applyInArrow(scan_block, CANDIDATE_COLUMNS)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )

    def _scan(
        self, block: pa.Table, batch: pa.Table, exclude_by: str, k: int
    ) -> Iterator[tuple]:
        block = block.sort_by("vec_id")
        ids = block["vec_id"].to_numpy()
        encoded = block[exclude_by].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        anchor_codes = (
            pc.index_in(batch[exclude_by], encoded.dictionary).fill_null(-1).to_pylist()
        )
        vertical_block = VerticalBlock(self._matrix(block), self.max_score)
        full_range = -self.max_score, self.max_score

        anchors = batch.drop_columns("vector").to_pylist()
        for anchor, vector, anchor_code in zip(
            anchors, self._matrix(batch), anchor_codes
        ):
            positives = anchor.get("positives", [None])
            windows = [
                self.rules.window(pos["score"]) if pos else full_range
                for pos in positives
            ]
            results = vertical_block.search(vector, codes != anchor_code, windows, k)
            for positive, (indices, scores) in zip(positives, results):
                for vec_id, score in zip(ids[indices].tolist(), scores.tolist()):
                    yield anchor["vec_id"], positive, vec_id, score

    def _matrix(self, table: pa.Table) -> np.ndarray:
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        matrix = np.zeros((len(table), self.dimensions), np.int64)
        matrix[np.arange(self.dimensions) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        )
        return matrix
