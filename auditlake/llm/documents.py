"""Document schema conventions and helpers shared by the operators.

A document table has a bigint `doc_id` and a string `text`. Both are nullable, and duplicate rows
are allowed. Operators select the columns they need up front, so extra input columns cannot cause
name collisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.session import stage

SPACES = r"\x20\x09-\x0D"
"""Whitespace characters that separate words, for use inside a regex character class."""

_DRAWS = 2**53


def clean_text() -> Column:
    """Return the `text` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def document_identity(docs: DataFrame) -> Column:
    """Build a composite document key that handles null and duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        docs["doc_id"].isNull().alias("unnamed"),
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its id as a string, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`, independently of partitioning."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_DRAWS))
    # Pre-filter so that each task does not send its own `max_rows` rows to the global limit.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _DRAWS).orderBy(key_hash, key).limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and a `labels` array for at most `max_rows` labelled ids.

    A label is 1.0 if any row of `labels` for the id has a positive value in that column, null if
    all of its values are null, and 0.0 otherwise.
    """
    label_array = F.array(
        *(F.max(F.col(c).cast("double") > 0).cast("double") for c in label_cols)
    )
    valid_labels = labels.dropna(subset=["doc_id"]).dropna(
        "all", subset=list(label_cols)
    )
    labels_by_doc = valid_labels.groupBy("doc_id").agg(label_array.alias("labels"))
    sampled_labels = bounded_sample(stage(labels_by_doc), "doc_id", max_rows)
    return docs.select("doc_id", clean_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping a single row for the first document in each group.

    `members` has a `group` and an `identity` for each row of `docs` that may be in a group.
    """
    groups = members.groupBy("group").agg(
        F.min("identity").alias("first"), F.count("*").alias("size")
    )
    # Stage the groups so Spark knows their size up front. If it only found them to be few after
    # a shuffle, a single task would read all rows of a hot group.
    duplicates = stage(
        members.join(stage(groups.filter("size > 1")), "group")
        .groupBy("identity", F.expr("identity = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = docs.join(
        duplicates, document_identity(docs) == duplicates["identity"], "left_anti"
    )
    tied_keys = duplicates.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = docs.join(
        tied_keys, document_identity(docs) == tied_keys["identity"], "left_semi"
    )
    return unique_docs.union(tied_docs.dropDuplicates(["doc_id", "text"]))
