"""Mine association rules from token itemsets to a single label, and match them via an inverted index."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from stakeline.functions.numbers import total
from stakeline.operators.joins import lookup_join
from stakeline.sources.scratch import materialize

# FP-growth enumerates every frequent subset of a basket, so cap the size of its input baskets.
MAX_BASKET_TOKENS = 12


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds that a rule must meet to be kept.

    A rule has at most ``max_tokens`` tokens. It must match at least ``min_examples`` positive
    examples, and these must make up at least ``min_support`` of all examples and at least
    ``min_confidence`` of the examples it matches.
    """

    min_support: float = 0.002
    min_examples: int = 10
    min_confidence: float = 0.95
    max_tokens: int = 3

    def __post_init__(self) -> None:
        if self.min_examples < 1 or not 1 <= self.max_tokens <= MAX_BASKET_TOKENS:
            raise ValueError(
                f"min_examples must be positive, and max_tokens 1 to {MAX_BASKET_TOKENS}"
            )


def mine_rules(examples: DataFrame, thresholds: RuleThresholds) -> DataFrame:
    """Mine rules from ``examples``, which have a unique ``key``, distinct ``tokens`` and ``positive``.

    FP-growth generates candidate itemsets from the positive examples. Candidates are then counted
    over all examples, and those that meet the thresholds are kept unless a proper subset also does.
    The output columns are the sorted ``antecedent``, its rarest token as ``key_token``, ``support``
    and ``confidence``. ``examples`` is scanned more than once.
    """
    n_examples = examples.count()
    min_count = max(
        math.ceil(thresholds.min_support * n_examples), thresholds.min_examples
    )
    count_aggs = [count("*").alias("examples"), count_if("positive").alias("positives")]
    by_token = examples.select("positive", explode("tokens").alias("token")).groupBy(
        "token"
    )
    frequent_tokens = materialize(
        by_token.agg(*count_aggs).filter(col("positives") >= min_count), "tokens"
    )
    baskets = (
        _filter_to_vocabulary(examples, frequent_tokens, "positive")
        .groupBy("tokens")
        .agg(*count_aggs)
    )
    baskets = materialize(baskets, "baskets")

    positive_baskets = _filter_to_vocabulary(
        examples.filter("positive"), frequent_tokens
    )
    candidates = _mine_frequent_itemsets(
        positive_baskets, min_count, thresholds.max_tokens
    )
    rarest_token = (
        F.min(struct("examples", "token")).getField("token").alias("key_token")
    )
    candidate_tokens = candidates.withColumn("token", explode("antecedent"))
    rule_index = (
        lookup_join(candidate_tokens, frequent_tokens, "token", "inner")
        .groupBy("antecedent")
        .agg(rarest_token)
    )
    scored_rules = (
        _join_matching_rules(baskets, materialize(rule_index, "candidate_rules"))
        .groupBy("antecedent", "key_token")
        .agg(*[total(name).alias(name) for name in ("examples", "positives")])
        .withColumn("support", try_divide("positives", lit(n_examples)))
        .withColumn("confidence", col("positives") / col("examples"))
        .filter(col("positives") >= min_count)
        .filter(col("confidence") >= thresholds.min_confidence)
    )
    rules = materialize(scored_rules.drop("examples", "positives"), "confident_rules")
    subset_matches = _join_matching_rules(
        rules.select(col("antecedent").alias("tokens")), rules
    )
    redundant_rules = subset_matches.filter(col("tokens") != col("antecedent")).select(
        "tokens"
    )
    return materialize(
        rules.join(redundant_rules.toDF("antecedent"), "antecedent", "left_anti"),
        "rules",
    )


def match_best_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``antecedent`` and ``confidence`` of the best matching rule for each ``key``.

    A rule matches if its antecedent is a subset of ``tokens``. Matches are ranked by highest
    confidence, then highest support, with ties broken by antecedent order.
    """
    vocabulary = rules.select(explode("antecedent").alias("token")).distinct()
    sort_key = struct(-col("confidence"), -col("support"), "antecedent", "confidence")
    best_matches = (
        _join_matching_rules(_filter_to_vocabulary(df, vocabulary), rules)
        .groupBy("key")
        .agg(F.min(sort_key))
    )
    return best_matches.toDF("key", "best").select(
        "key", "best.antecedent", "best.confidence"
    )


def _filter_to_vocabulary(
    df: DataFrame, vocabulary: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Drop out-of-vocabulary ``tokens`` for each key and sort the rest."""
    exploded = df.select("key", *passthrough_cols, explode("tokens").alias("token"))
    known_tokens = lookup_join(exploded, vocabulary, "token", "left_semi")
    return known_tokens.groupBy("key", *passthrough_cols).agg(
        sort_array(collect_set("token")).alias("tokens")
    )


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose antecedent it contains.

    The rules form an inverted index keyed only on each rule's rarest token, so a token that
    appears in nearly every basket causes almost no join fan-out.
    """
    exploded = baskets.withColumn("key_token", explode("tokens"))
    missing_tokens = array_except("antecedent", "tokens")
    return lookup_join(exploded, rules, "key_token", "inner").filter(
        size(missing_tokens) == 0
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return candidate itemsets of up to ``max_tokens`` tokens as ``antecedent``.

    Includes every itemset found in at least ``min_count`` baskets, and possibly false positives.
    """
    short_baskets = materialize(
        _split_long_baskets(baskets, max_tokens), "short_baskets"
    )
    n_baskets = short_baskets.count()
    if n_baskets < min_count:
        return short_baskets.limit(0).toDF("antecedent")
    # Subtract 0.5 because Spark converts minSupport back to a count and rounds up.
    model = FPGrowth(itemsCol="tokens", minSupport=(min_count - 0.5) / n_baskets).fit(
        short_baskets
    )
    itemsets = model.freqItemsets.filter(size("items") <= max_tokens)
    return itemsets.select(sort_array("items").alias("antecedent"))


def _split_long_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split each basket into chunks and emit every combination of ``max_tokens`` chunks.

    Otherwise, a site whose URLs all share forty tokens would produce 2 ** 40 frequent itemsets.
    Short baskets are unchanged, and any ``max_tokens`` tokens of a long basket still co-occur in
    at least one output basket.
    """
    chunk_size = MAX_BASKET_TOKENS // max_tokens
    n_chunks = greatest(ceil(size("tokens") / chunk_size).cast("int"), lit(max_tokens))
    chunk_cols = [f"run_{i}" for i in range(max_tokens)]
    first_chunk = lit(0)
    for i, name in enumerate(chunk_cols):
        baskets = baskets.withColumn(
            name, explode(sequence(first_chunk, n_chunks - max_tokens + i))
        )
        first_chunk = col(name) + 1
    chunks = [
        F.slice("tokens", col(name) * chunk_size + 1, chunk_size) for name in chunk_cols
    ]
    return baskets.select(concat(*chunks).alias("tokens"))
