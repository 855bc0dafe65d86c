"""Fuzzy name matching with an exact edit-distance join that avoids comparing all pairs.

If two names are at most k edits apart and one is split into k + 1 segments, some segment occurs
unchanged in the other, close to the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB
2011). Segments therefore serve as blocking keys: only names in the same bucket are compared. Common
segments such as legal suffixes cause skew, so oversized buckets are never joined directly. Instead,
the shared segment is removed from their names, and the remainders are split and bucketed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from stakeline.functions.text import name_key
from stakeline.operators.holdings import FOREIGN
from stakeline.operators.joins import lookup_join, stack
from stakeline.sources.scratch import materialize

# Maximum number of entries a name is compared with per bucket. Larger buckets are split further.
MAX_BUCKET_ENTRIES = 32


def fuzzy_link_foreign_holders(
    holdings: DataFrame, directory: DataFrame, max_edits: int = 2, min_length: int = 10
) -> DataFrame:
    """Match the name keys of foreign holders to directory entries within ``max_edits`` edits.

    Keys shorter than ``min_length`` are excluded because they are prone to false matches.
    """
    meets_min_length = length("name_key") >= min_length
    holders = holdings.filter(col("holder_type") == FOREIGN)
    holders = holders.select(name_key("holder_name").alias("name_key")).filter(
        meets_min_length
    )
    entries = directory.filter(meets_min_length).select(
        col("name_key").alias("entry"), "company_id"
    )
    matches = find_similar_names(holders, entries.select("entry"), max_edits)
    return lookup_join(entries, matches, "entry", "inner").select(
        col("name").alias("holder_namekey"),
        col("company_id").alias("linked_id"),
        "edit_distance",
    )


def find_similar_names(
    names: DataFrame,
    entries: DataFrame,
    max_edits: int,
    max_bucket_entries: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Return all distinct (name, entry, edit_distance) within ``max_edits``. Inputs are single-column."""
    pool = _build_candidate_pool(names, entries, max_edits)
    candidates = []
    while True:
        segments = _partition_by_segment(materialize(pool, "name_pool"), max_edits)
        entry_segments = segments.filter("is_entry")
        # Strings too short to split have a bounded number of spellings and are joined directly.
        bucket_sizes = (
            entry_segments.filter(col("width") > max_edits).groupBy("bucket").count()
        )
        oversized = materialize(
            bucket_sizes.filter(col("count") > max_bucket_entries), "crowded_buckets"
        )
        joinable = lookup_join(entry_segments, oversized, "bucket", "left_anti")
        candidates.append(
            lookup_join(
                segments.filter(~col("is_entry")).select("bucket", "name"),
                joinable.select("bucket", col("name").alias("entry")),
                "bucket",
                "inner",
            )
        )
        if oversized.isEmpty():
            break
        pool = lookup_join(segments, oversized, "bucket", "left_semi").distinct()
    distance = levenshtein("name", "entry", max_edits).alias("edit_distance")
    scored = stack(*candidates).select("name", "entry", distance)
    return scored.filter(col("edit_distance") >= 0).distinct()


def _build_candidate_pool(
    names: DataFrame, entries: DataFrame, max_edits: int
) -> DataFrame:
    """Bucket entries by ``width`` (the length of ``rest``) and names by each width they could match."""
    combined = stack(
        names.toDF("name").withColumn("is_entry", lit(False)),
        entries.toDF("name").withColumn("is_entry", lit(True)),
    )
    tolerance = when(col("is_entry"), 0).otherwise(max_edits)
    widths = sequence(
        greatest(length("name") - tolerance, lit(0)), length("name") + tolerance
    )
    return (
        combined.distinct()
        .withColumn("width", explode(widths))
        .withColumns({"rest": col("name"), "bucket": xxhash64("width")})
    )


def _partition_by_segment(pool: DataFrame, max_edits: int) -> DataFrame:
    """Emit one bucketed row per segment and candidate position, removing the segment from ``rest``.

    Only the first segment preceded by no more edits than segments needs to be found, which
    bounds how far that segment can have shifted from either end.
    """
    width = col("width")
    segment_idx = col("piece")
    shift = col("shift")
    length_diff = length("rest") - width
    max_shift = when(col("is_entry"), 0).otherwise(segment_idx)
    start, end = (
        floor(width * i / (max_edits + 1)).cast("int")
        for i in (segment_idx, segment_idx + 1)
    )
    position, size = start + shift + 1, end - start
    return (
        pool.withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(sequence(-max_shift, max_shift)))
        .filter(F.abs(length_diff - shift) <= max_edits - segment_idx)
        .filter((position >= 1) & (end + shift <= length("rest")))
        .select(
            "name",
            "is_entry",
            (width - size).alias("width"),
            overlay("rest", lit(""), position, size).alias("rest"),
            xxhash64("bucket", segment_idx, substring("rest", position, size)).alias(
                "bucket"
            ),
        )
    )
