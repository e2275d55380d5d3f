"""Lookup-table language models: a text is a sequence of keys, each with a log probability.

The table grows with the corpus, so it stays distributed. For scoring, a bounded number of the most
frequent keys are broadcast and looked up while the texts are scanned. The remaining keys are
resolved with a join. This avoids shuffling text and keeps hot keys from skewing the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import rebatch_by_size, lengths_to_offsets
from auditlake.llm.documents import clean_text
from auditlake.session import stage

MAX_BROADCAST_WORDS = 2**19

MAX_BROADCAST_KEY_BYTES = 64
"""Longer keys are always joined, so that the number of keys bounds the size of a broadcast."""

_TEXT_CHUNK_BYTES = 2**20
"""Bounds memory use: each byte of text can become a key that takes about 40 bytes to process."""

_COUNTS_HELD = 2**19
"""Each task pre-aggregates its counts and flushes them once it has more than this many keys."""

KeyExtractor = Callable[[pa.Array], pa.Array]
"""Maps each text to a non-empty list of keys."""


@dataclass(frozen=True)
class KeyedModel:
    """A language model whose `table` has the `count_keys` columns and each key's `log10_p`."""

    keys_of: KeyExtractor
    table: DataFrame
    broadcast_keys: int
    """Maximum number of keys to broadcast. Does not affect results."""


def words_and_end(texts: pa.Array) -> pa.Array:
    """Tokenize each text into ASCII-lowercased words, followed by an empty end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


def count_keys(
    docs: DataFrame, train_filter: Column, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each `key` in all documents (`uses`) and in the training documents (`learned`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in rebatch_by_size(batches, limit=_TEXT_CHUNK_BYTES):
            for is_train in batch["learn"].unique():
                texts = batch["text"].filter(pc.equal(batch["learn"], is_train))
                keys, counts = _value_counts(extract_keys(texts).flatten())
                buffer.append(
                    pa.table(
                        {
                            "key": keys,
                            "uses": counts,
                            "learned": counts * is_train.as_py(),
                        }
                    )
                )
            if sum(map(len, buffer)) > 1.5 * _COUNTS_HELD:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _COUNTS_HELD:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    return stage(
        docs.select(clean_text(), F.coalesce(train_filter, F.lit(False)).alias("learn"))
        .mapInArrow(count_partition, f"key {key_type}, uses long, learned long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("learned").alias("learned"))
    )


def fit_unigram_baseline(
    docs: DataFrame, train_filter: Column
) -> tuple[KeyedModel, int]:
    """Fit a baseline unigram model and return it with the number of training tokens.

    Tokens come from `words_and_end`. Uses add-one smoothing, with one out-of-vocabulary entry.
    """
    counts = count_keys(docs, train_filter, words_and_end, "string")
    totals = counts.agg(
        F.zeroifnull(F.sum("learned")), F.count_if(F.col("learned") > 0)
    )
    num_tokens, vocab_size = totals.first()
    log10_p = F.log10((F.col("learned") + 1) / (num_tokens + vocab_size + 1))
    return (
        KeyedModel(
            words_and_end, counts.withColumn("log10_p", log10_p), MAX_BROADCAST_WORDS
        ),
        num_tokens,
    )


def score_texts(docs: DataFrame, **models: KeyedModel) -> DataFrame:
    """Score `docs` with all `models` in one scan. The models must have been built for `docs`.

    Every row, including duplicates and rows with a null id, yields its `doc_id` and a struct per
    model: the number of `keys`, how many were seen in training (`known`), and the text's
    `log10_p`. Null text is treated as empty.
    """
    sc = docs.sparkSession.sparkContext
    lookups = {}
    rare_keys = {}
    schema_fields = ["doc_id long"]
    for name, model in models.items():
        is_common = _is_common(model.table, model.broadcast_keys)
        table = model.table.selectExpr("*", "CAST(learned > 0 AS tinyint) AS known")
        common_keys = table.where(is_common).select("key", "known", "log10_p").toArrow()
        lookups[name] = model.keys_of, sc.broadcast(
            common_keys.to_pandas().set_index("key")
        )
        rare_keys[name] = table.where(~is_common)
        rest_field = f"rest: array<{dict(table.dtypes)['key']}>"
        schema_fields.append(
            f"{name} struct<keys: long, known: long, log10_p: double, {rest_field}>"
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, limit=_TEXT_CHUNK_BYTES):
            scores = {
                name: _sum_common_keys(extract_keys(batch["text"]), common_keys.value)
                for name, (extract_keys, common_keys) in lookups.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    texts = docs.select(F.col("doc_id").cast("long"), clean_text())
    partial_scores = texts.mapInArrow(score_partition, ", ".join(schema_fields))
    # The generated row ids are stable once staged.
    scored = partial_scores = stage(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    for name, table in rare_keys.items():
        rare_scores = (
            partial_scores.select("row", F.explode(f"{name}.rest").alias("key"))
            .join(table, "key")
            .groupBy("row")
            .agg(F.sum("known").alias("known"), F.sum("log10_p").alias("log10_p"))
        )
        totals = (
            F.expr(f"{name}.{n} + zeroifnull({n}) AS {n}") for n in ("known", "log10_p")
        )
        scored = scored.join(rare_scores, "row", "left").withColumn(
            name, F.struct(f"{name}.keys", *totals)
        )
        scored = scored.drop("known", "log10_p")
    return scored.drop("row")


def _is_common(table: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most `limit` of the most frequent keys, using a histogram."""
    is_short = F.octet_length(F.col("key").cast("string")) <= MAX_BROADCAST_KEY_BYTES
    frequency_bucket = F.floor(8 * F.log2("uses"))
    for bucket, num_keys in sorted(
        table.where(is_short).groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= num_keys
        if limit < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _value_counts(keys: pa.Array) -> tuple[pa.Array | np.ndarray, np.ndarray]:
    """Return the distinct `keys` and their counts. For integers, sorting is faster than hashing."""
    if pa.types.is_integer(keys.type):
        return np.unique(keys.to_numpy(), return_counts=True)
    distinct, counts = keys.value_counts().flatten()
    return distinct, counts.to_numpy()


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = groups.aggregate([("uses", "sum"), ("learned", "sum")])
    return sums.rename_columns(counts[0].column_names)


def _lookup_indices(keys: pa.Array, index: pd.Index) -> np.ndarray:
    """Return each key's position in `index`, or -1. Only distinct words become Python strings."""
    if pa.types.is_integer(keys.type):
        return index.get_indexer(keys.to_numpy())
    encoded = keys.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return index.get_indexer(distinct)[encoded.indices.to_numpy()]


def _sum_common_keys(key_lists: pa.Array, common_keys: pd.DataFrame) -> pa.StructArray:
    """Sum each list's scores for keys in `common_keys`, returning unmatched keys in `rest`."""
    keys = key_lists.flatten()
    lengths = key_lists.value_lengths().to_numpy()
    indices = _lookup_indices(keys, common_keys.index)
    offsets = lengths_to_offsets(lengths)
    unmatched = np.flatnonzero(indices < 0)
    fields = {"keys": lengths.astype(np.int64)}
    for name, dtype in (("known", np.int64), ("log10_p", np.float64)):
        values = (
            common_keys[name].to_numpy().take(indices)
            if len(common_keys)
            else np.zeros(len(keys), dtype)
        )
        values[unmatched] = 0
        fields[name] = np.add.reduceat(values, offsets[:-1], dtype=dtype)
    unmatched_offsets = np.searchsorted(unmatched, offsets).astype(np.int32)
    fields["rest"] = pa.ListArray.from_arrays(unmatched_offsets, keys.take(unmatched))
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
