"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Two texts are duplicates if they are identical after collapsing each run of whitespace to a single
space. Candidates are narrowed down by length and then by a prefix hash. Only documents that match
another on both are read again and hashed in full. Finding duplicates shuffles no text, and every
grouping uses partial aggregation, so a very large duplicate group does not cause skew.

Null text is treated as empty, and a null `doc_id` sorts last. Identical rows count as duplicates,
and one of them is kept. Empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.documents import (
    SPACES,
    document_identity,
    deduplicate_by_group,
    clean_text,
)
from auditlake.operators.joins import bloom_filter, with_bloom_flag
from auditlake.session import stage

PREFIX_CHARACTERS = 256


def mark_copies(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS, digest_all: bool = True
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    In each duplicate group, the row with the smallest id is kept. Rows shown to be unique by
    length and prefix are kept without further comparison. Their digest is informational only,
    and is left null when `digest_all` is false.
    """
    candidate_ids = _find_duplicate_candidates(docs, prefix_characters)
    flagged = with_bloom_flag(
        docs.select("doc_id", "text"), candidate_ids, "doc_id", "survives"
    )
    digest = F.when(F.col("survives") | F.lit(digest_all), _text_digest()).alias(
        "text_sha256"
    )
    # The generated row ids are stable once staged.
    row_id = F.monotonically_increasing_id().alias("row")
    flagged = stage(
        flagged.select(F.col("doc_id").cast("long"), "survives", digest, row_id)
    )
    unique_docs = flagged.filter("NOT survives").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    return unique_docs.unionByName(_mark_by_digest(flagged.filter("survives")))


def drop_copies(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Deduplicate `docs` by text, keeping the first row of each duplicate group unchanged."""
    hashed = hash_duplicate_candidates(docs, prefix_characters)
    return deduplicate_by_group(docs, hashed.withColumnRenamed("text_sha256", "group"))


def hash_duplicate_candidates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return `identity` and `text_sha256` for rows that match another on length and prefix.

    Candidates are selected with a Bloom filter on id, so a few false positives may be hashed too.
    """
    candidates = bloom_filter(
        docs.select("doc_id", "text"),
        _find_duplicate_candidates(docs, prefix_characters),
        "doc_id",
    )
    return stage(
        candidates.select(
            document_identity(candidates).alias("identity"),
            _text_digest().alias("text_sha256"),
        )
    )


def _find_duplicate_candidates(docs: DataFrame, prefix_characters: int) -> DataFrame:
    """Return the `doc_id` of each row that matches another on both length and prefix hash."""
    candidates = stage(
        docs.select("doc_id", _normalize_text().alias("text")).select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, prefix_characters)).alias("prefix_hash"),
        )
    )
    for keys in (["length"], ["length", "prefix_hash"]):
        duplicate_keys = stage(
            candidates.groupBy(keys).count().filter("count > 1").select(keys)
        )
        candidates = candidates.join(duplicate_keys, keys, "left_semi")
    return candidates.select("doc_id")


def _mark_by_digest(hashed: DataFrame) -> DataFrame:
    """Compute the `mark_copies` columns from `doc_id`, `text_sha256` and a unique `row` id."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    groups = hashed.groupBy("text_sha256").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return hashed.join(stage(groups), "text_sha256").selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "row = first.row AS kept",
        "text_sha256",
    )


def _normalize_text() -> Column:
    # The pattern skips single spaces, which avoids nearly all replacements in typical text.
    return F.regexp_replace(clean_text(), rf"[{SPACES}](?:[{SPACES}]+|(?<!\x20))", " ")


def _text_digest() -> Column:
    return F.sha2(_normalize_text(), 256)
