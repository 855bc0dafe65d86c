"""A persisted trigram inverted index for searching events without a full scan.

The index maps each trigram of the searchable text to the events that contain it. A search
intersects the posting lists of its rarest trigrams, reads only the Parquet pages of those
candidates, and verifies each against its full text. The results are identical to a full scan.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
)

from stakeline.functions.numbers import total
from stakeline.operators.selection import Search, build_search_text

NGRAM_LENGTH = 3
NGRAMS_PER_SEARCH = 3
# Rows per Parquet page for events and postings. A scan can skip individual pages.
ROWS_PER_PAGE = 128
POSTINGS_PER_PAGE = 1024
PAGE_ROWS_OPTION = "parquet.page.row.count.limit"
# A search falls back to a full scan if it would exceed either limit: postings read (as a fraction
# of the event count) or pages fetched.
MAX_POSTINGS_SHARE = 0.5
MAX_FETCHED_PAGES = 500
# Spark pushes IN lists up to this length down to Parquet value by value, longer ones only as a range.
MAX_PUSHDOWN_VALUES = 10


def write_search_index(events: DataFrame, path: str) -> None:
    """Write the events, their sorted postings and the event count per n-gram to a new directory.

    The last two n-grams of a text are shorter, so every one- or two-character substring is the
    prefix of an n-gram.
    """
    spark = events.sparkSession
    numbered = events.withColumn("event_no", monotonically_increasing_id())
    paged = numbered.withColumn("stored_page", _page_number())
    paged.write.option(PAGE_ROWS_OPTION, ROWS_PER_PAGE).parquet(f"{path}/events")

    stored_events = spark.read.schema(paged.schema).parquet(f"{path}/events")
    ngrams = regexp_extract_all(
        build_search_text(), lit(f"(?s)(?=(.{{1,{NGRAM_LENGTH}}})).")
    )
    postings = stored_events.select(
        explode(array_distinct(ngrams)).alias("gram"), "event_no"
    )
    postings_writer = postings.orderBy("gram", "event_no").write
    postings_writer.option(PAGE_ROWS_OPTION, POSTINGS_PER_PAGE).parquet(
        f"{path}/postings"
    )

    counts = (
        spark.read.schema(postings.schema)
        .parquet(f"{path}/postings")
        .groupBy("gram")
        .count()
    )
    counts.sortWithinPartitions("gram").write.parquet(f"{path}/grams")


class SearchIndex:
    """Reader for an index written by :func:`write_search_index`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.events, self.postings, self.grams = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("events", "postings", "grams")
        )
        self._max_postings = MAX_POSTINGS_SHARE * self.events.count()

    def find(self, search: Search) -> DataFrame:
        """Return the events that match the search's filters and contain its text."""
        candidates = self.events
        pages = self._pages_with(search.text.strip())
        if pages is not None:
            batches = [
                pages[i : i + MAX_PUSHDOWN_VALUES]
                for i in range(0, len(pages), MAX_PUSHDOWN_VALUES)
            ]
            page_filter = reduce(or_, map(col("stored_page").isin, batches), lit(False))
            candidates = candidates.filter(page_filter)
        return candidates.filter(search.condition()).drop("event_no", "stored_page")

    def _pages_with(self, text: str) -> list[int] | None:
        """Return the pages that may contain the text, or ``None`` if a full scan is cheaper."""
        if not text:
            return None
        # Lowercase in Spark to match the index, since Python handles a few characters differently.
        text = self.spark.range(1, numPartitions=1).select(lower(lit(text))).first()[0]
        hits = (
            self._by_prefix(text)
            if len(text) < NGRAM_LENGTH
            else self._by_rarest_grams(text)
        )
        if hits is None:
            return None
        pages = [
            page
            for (page,) in hits.select(_page_number())
            .distinct()
            .take(MAX_FETCHED_PAGES + 1)
        ]
        return sorted(pages) if len(pages) <= MAX_FETCHED_PAGES else None

    def _by_prefix(self, text: str) -> DataFrame | None:
        has_prefix = col("gram").startswith(text)
        num_postings = self.grams.filter(has_prefix).agg(total("count")).first()[0]
        return (
            self.postings.filter(has_prefix)
            if num_postings <= self._max_postings
            else None
        )

    def _by_rarest_grams(self, text: str) -> DataFrame | None:
        ngrams = sorted(
            {text[i : i + NGRAM_LENGTH] for i in range(len(text) - NGRAM_LENGTH + 1)}
        )
        counts = dict.fromkeys(ngrams, 0) | dict(
            self.grams.filter(col("gram").isin(ngrams)).collect()
        )
        rarest = sorted(ngrams, key=counts.get)[:NGRAMS_PER_SEARCH]
        while sum(map(counts.get, rarest)) > self._max_postings:
            rarest.pop()
        hits = (
            self.postings.filter(col("gram").isin(rarest)).groupBy("event_no").count()
        )
        return hits.filter(col("count") == len(rarest)) if rarest else None


def _page_number() -> Column:
    return expr(f"event_no DIV {ROWS_PER_PAGE}")
