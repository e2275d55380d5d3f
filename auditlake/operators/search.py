"""Full-text search over event payloads, including JSON keys. All searches share one scan."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions import english
from auditlake.functions.json_numbers import (
    number_tag_sql,
    unwrap_numbers,
    wrap_numbers,
)
from auditlake.functions.json_values import with_column_computed_once
from auditlake.functions.text import expand_search_term, term, trigrams, tokenize
from auditlake.session import overridden, stage

MAX_PUSHED_TERMS = 1_000

MAX_SEPARATE_TERMS = 256
"""Maximum terms pushed to Parquet as separate predicates. Each adds a level of filter nesting."""

_EVENT_COLUMNS = ("event_id", "event_type", "timestamp")


def index_events(events: DataFrame) -> DataFrame:
    """Build inverted index postings: one row per term and event, with the term frequency.

    Each event's terms are sorted and run-length encoded within the row, so indexing needs no
    shuffle and frequent terms cause no skew.
    """
    terms = F.sort_array(F.array_compact(F.transform(tokenize("event_data"), term)))
    run_ends = (
        "filter(sequence(1, size(terms)), n -> NOT get(terms, n - 1) <=> get(terms, n))"
    )
    sorted_terms = with_column_computed_once(events, "terms", terms).select(
        "event_id", "terms"
    )
    return (
        with_column_computed_once(sorted_terms, "ends", F.expr(run_ends))
        .selectExpr("*", "posexplode(ends) AS (run, run_end)")
        .selectExpr(
            "get(terms, run_end - 1) AS term",
            "event_id",
            "bigint(run_end - coalesce(get(ends, run - 1), 0)) AS term_count",
        )
    )


def search_terms(searches: DataFrame) -> DataFrame:
    """Return one row per search and distinct term, with the term count `needed` for a match."""
    terms = F.array_distinct(
        F.array_compact(F.transform(tokenize("search_text"), term))
    )
    return searches.select(
        "search_id", F.size(terms).alias("needed"), F.explode(terms).alias("term")
    )


def _filter_all_terms_matched(hits: DataFrame, *event_columns: str) -> DataFrame:
    """Keep events matching all terms of a search, given one row per search, event and term."""
    return (
        hits.groupBy("search_id", "needed", *event_columns)
        .agg(F.count("*").alias("found"), F.sum("term_count").alias("hit_count"))
        .filter("found = needed")
        .drop("needed", "found")
    )


def search_events(searches: DataFrame, events: DataFrame) -> DataFrame:
    """Return events containing all terms of a search, with the total number of occurrences.

    The few search terms are expanded into their variants to avoid stemming every word in the log.
    """
    query_words = search_terms(searches).withColumn(
        "word", F.explode(expand_search_term(F.col("term")))
    )
    event_words = events.withColumn("word", F.explode(tokenize("event_data")))
    return _matching_events(event_words.join(stage(query_words), "word"))


def _matching_events(occurrences: DataFrame) -> DataFrame:
    """Find matching events from one row per term occurrence, using map-side partial aggregation."""
    hits = occurrences.groupBy("search_id", "needed", "term", *_EVENT_COLUMNS)
    return _filter_all_terms_matched(
        hits.agg(F.count("*").alias("term_count")), *_EVENT_COLUMNS
    )


def search_index(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the same matches as `search_events`, as event ids, using only the index.

    Short term lists are pushed down to the scan. Evaluate the result inside
    `term_pushdown_settings` so that the scan skips the pages of all other terms.
    """
    query_terms = stage(search_terms(searches))
    terms = [
        row.term
        for row in query_terms.select("term").distinct().take(MAX_PUSHED_TERMS + 1)
    ]
    if len(terms) <= MAX_PUSHED_TERMS:
        postings = postings.filter(F.col("term").isin(terms))
    return _filter_all_terms_matched(postings.join(query_terms, "term"), "event_id")


def term_pushdown_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables Parquet page pruning for each pushed-down term.

    With more than ten terms, Parquet would otherwise read all pages from the first to the last.
    """
    settings = {
        "spark.sql.parquet.pushdown.inFilterThreshold": MAX_SEPARATE_TERMS,
        # Dictionary filtering would re-decode a file's whole dictionary for each term not in it.
        "parquet.filter.dictionary.enabled": "false",
    }
    return overridden(spark, settings)


def search_events_in_english(searches: DataFrame, events: DataFrame) -> DataFrame:
    """Search like `search_events`, with full English stemming and stop word removal.

    `\\u` escapes are decoded, as in a database JSON column. Each distinct word in the log is
    stemmed once, and only if its prefix matches that of a search term.
    """
    terms = english.with_stem(english.explode_words(searches, F.col("search_text")))
    terms = stage(
        terms.groupBy("search_id")
        .agg(F.collect_set("term").alias("terms"))
        .selectExpr("search_id", "size(terms) AS needed", "explode(terms) AS term")
    )
    payload = F.col("event_data")
    tag = number_tag_sql("event_data")
    normalized = F.expr(
        unwrap_numbers(
            f"to_json(try_parse_json({wrap_numbers('event_data', tag)}))", tag
        )
    )
    unescaped = F.when(payload.contains("\\u") | payload.contains("\\/"), normalized)
    event_words = english.explode_words(events, F.coalesce(unescaped, payload))
    prefixes = terms.select(english.stem_prefix("term").alias("opening")).distinct()
    candidates = stage(
        event_words.join(
            prefixes, english.stem_prefix("word") == F.col("opening"), "left_semi"
        ).select("word", *_EVENT_COLUMNS)
    )
    matched_words = english.with_stem(candidates.select("word").distinct()).join(
        terms, "term"
    )
    return _matching_events(candidates.join(stage(matched_words), "word"))


def fuzzy_search_events(
    searches: DataFrame, events: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Return events with a word whose trigram similarity to a search word is at least `threshold`.

    Similar words share a trigram, so the log's distinct words are joined to the search words on
    trigrams. This finds every match without a cross join. The log is tokenized once, and words
    are deduplicated within each event.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")

    def explode_trigrams(df: DataFrame, word_col: str) -> DataFrame:
        return with_column_computed_once(df, "_all", trigrams(word_col)).selectExpr(
            *df.columns, f"size(_all) AS {word_col}_size", "explode(_all) AS trigram"
        )

    query_words = searches.select(
        "search_id", F.explode(F.array_distinct(tokenize("search_text"))).alias("asked")
    )
    tokenized = stage(
        events.select(
            "event_id", F.array_distinct(tokenize("event_data")).alias("words")
        )
    )
    event_words = tokenized.select("event_id", F.explode("words").alias("word"))
    similarity_upper_bound = F.least("word_size", "asked_size") / F.greatest(
        "word_size", "asked_size"
    )
    similar_words = (
        explode_trigrams(event_words.select("word").distinct(), "word")
        .join(explode_trigrams(query_words, "asked"), "trigram")
        .filter(similarity_upper_bound >= threshold)
        .groupBy("word", "word_size", "search_id", "asked", "asked_size")
        .agg(
            F.expr("count(*) / (word_size + asked_size - count(*))").alias("similarity")
        )
        .filter(F.col("similarity") >= threshold)
        .select("word", "search_id", "similarity")
    )
    return (
        event_words.join(stage(similar_words), "word")
        .groupBy("search_id", "event_id")
        .agg(F.expr("min(struct(-similarity AS distance, word)) AS best"))
        .selectExpr(
            "search_id",
            "event_id",
            "best.word AS matched_word",
            "-best.distance AS similarity",
        )
    )
