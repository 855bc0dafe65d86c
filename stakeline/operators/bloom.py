"""Semi-joins that filter a register to a cohort without shuffling the whole register.

A cohort small enough to broadcast is joined directly. For a larger one, a Bloom filter of bounded
size drops nearly all non-matching rows during the scan, and the exact join runs on the rest.
All bits for a key are in one 64-bit word, so a membership test is one lookup in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from stakeline.operators.joins import lookup_join, stack
from stakeline.sources.scratch import is_broadcast, materialize

# These values give a false positive rate of about 0.5%. The filter is capped at 32 MiB, enough for
# 16 million keys; beyond that, the rate increases.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5
MAX_WORDS = 2**22
# Sort the words within each page to reduce the work of the single task that concatenates them.
WORDS_PER_PAGE = 1024


def semi_join(rows: DataFrame, cohort: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return exactly the ``rows`` whose join key is in ``cohort``. Handles skew on either side."""
    key_columns = [on] if isinstance(on, str) else list(on)
    cast_columns = [col(name).cast(rows.schema[name].dataType) for name in key_columns]
    keys = cohort.select(cast_columns)
    if not is_broadcast(keys):
        keys = materialize(keys.distinct(), "wanted_keys")
        if not is_broadcast(keys):
            rows = rows.filter(build_bloom_filter(keys))
    return lookup_join(rows, keys, key_columns, "left_semi")


def build_prefilter(keys: DataFrame, *tables: DataFrame) -> Column:
    """Return a :func:`build_bloom_filter` predicate, or true if all ``tables`` can be broadcast."""
    return lit(True) if all(map(is_broadcast, tables)) else build_bloom_filter(keys)


def build_bloom_filter(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches all ``keys``, with possible false positives.

    The filtered DataFrame must have columns with the same names and types as ``keys``.
    """
    num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(num_words)).cast("int")
    bit_positions = [
        shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    zero_words = keys.sparkSession.range(num_words).select("id", lit(0).cast("long"))
    words = (
        stack(
            zero_words.toDF("place", "bits"),
            keys.select(word_index, mask).toDF("place", "bits"),
        )
        .groupBy("place")
        .agg(bit_or("bits").alias("bits"))
    )
    sorted_bits = sort_array(collect_list(struct("place", "bits"))).getField("bits")
    pages = (
        words.groupBy(floor(col("place") / WORDS_PER_PAGE))
        .agg(sorted_bits)
        .toDF("place", "bits")
    )
    bitset = materialize(pages.agg(flatten(sorted_bits).alias("words")), "bloom_filter")
    return bitwise_not(get(bitset.scalar(), word_index)).bitwiseAND(mask) == 0
