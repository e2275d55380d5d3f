"""Language-model scoring by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has a context tree
over the preceding bytes, whose nodes count zeros and ones. A node's weighted probability is the
average of its own Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities. This mixes all prunings of the tree and sets each depth's weight in a prediction.

Spark counts every n-gram (a byte with its context) in the training text, without pruning. The full
trees are never materialized. They are split into tiers by depth, and each tier is partitioned into
subtrees whose n-grams differ only in two context bytes and the encoded byte. A subtree therefore
has at most 256 ** 3 n-grams, regardless of corpus size. Aggregates propagate up the tiers and
predictions propagate down. Counts are fixed after training, so scoring order does not matter.

A text is encoded as its ASCII-lowercased words, each followed by a space, and then an end marker.
A null or empty text is just the marker. Without training text, every byte costs eight bits.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from auditlake.llm.batches import as_lists, as_matrix, utf8_bytes
from auditlake.llm.keyed_models import (
    KeyedModel,
    count_keys,
    score_texts,
    words_and_end,
)
from auditlake.session import stage

DEPTH = 5
"""Maximum number of preceding bytes used as context for a prediction."""

END_MARKER = "\n"
"""Terminates a text and pads the context before its start. Never occurs inside a word."""

MAX_BROADCAST_NGRAMS = 2**20

GRAMS_AT_ONCE = 2**16
"""Target number of n-grams per hash bucket, so that small subtrees are processed together."""

_TIER_BYTES = 2
_BITS = 8


def compute_code_lengths(
    docs: DataFrame, train_filter: Column, depth: int = DEPTH
) -> DataFrame:
    """Return `doc_id`, `coded_bytes`, `log10_p` and `bits_per_byte` for each row of `docs`.

    The model is trained on the rows that match `train_filter`. Duplicate rows and rows with a
    null id are treated like any other. Empty input gives an empty result.
    """
    return score_texts(docs, tree=context_tree(docs, train_filter, depth)).select(
        "doc_id",
        F.col("tree.keys").alias("coded_bytes"),
        "tree.log10_p",
        bits_per_byte("tree"),
    )


def bits_per_byte(score_col: str) -> Column:
    """Compute the mean code length from a context tree's `score_texts` struct column."""
    return (
        -F.col(score_col)["log10_p"] / math.log10(2) / F.col(score_col)["keys"]
    ).alias("bits_per_byte")


def context_tree(
    docs: DataFrame, train_filter: Column, depth: int = DEPTH
) -> KeyedModel:
    """Fit a model of P(byte | context) for every n-gram that occurs in `docs`."""
    if not 0 <= depth <= 6:
        raise ValueError(
            "A context and its byte must fit a bigint, so depth is from 0 to 6."
        )
    extract_keys = partial(_encode_ngrams, depth=depth)
    counts = count_keys(docs, train_filter, extract_keys, "long")
    log10_p = " + ".join(f"log10(mixed[{bit}])" for bit in range(_BITS))
    table = _predict(counts, depth, depth).selectExpr(
        *counts.columns, f"{log10_p} AS log10_p"
    )
    return KeyedModel(extract_keys, stage(table), MAX_BROADCAST_NGRAMS)


class _WeightedPredictions(NamedTuple):
    """Arrays with one row per n-gram and one column per bit of its encoded byte."""

    mixed: np.ndarray
    """Contribution of the depths processed so far to the probability of the observed bit."""

    left: np.ndarray
    """Mixture weight remaining for deeper nodes."""

    log_weighted: np.ndarray
    """Log weighted probability of the topmost node, divided evenly among its n-grams."""


def _predict(ngrams: DataFrame, context_bytes: int, max_depth: int) -> DataFrame:
    """Add the `mixed` and `left` columns to `ngrams`, covering depths 0 through `max_depth`."""
    min_depth = max(context_bytes - _TIER_BYTES, 0)
    depths = range(max_depth, min_depth - 1, -1)
    num_buckets = ngrams.count() // GRAMS_AT_ONCE + 1

    def group_by_subtree(df: DataFrame) -> GroupedData:
        subtree = F.shiftright("key", 8).bitwiseAND(256**min_depth - 1)
        return df.withColumn(
            "bucket", F.pmod(F.hash(subtree), F.lit(num_buckets))
        ).groupBy("bucket")

    def summarize_bucket(bucket: pa.Table) -> pa.Table:
        indices, keys = pd.factorize(_truncate_context(bucket, min_depth))
        log_probs = _weight_subtrees(bucket, depths).log_weighted.T
        train_counts = np.bincount(indices, bucket["learned"].to_numpy())
        log_weighted = as_lists(
            np.column_stack([np.bincount(indices, log_p) for log_p in log_probs])
        )
        return pa.table(
            {"key": keys, "learned": train_counts, "log_weighted": log_weighted}
        )

    def predict_bucket(bucket: pa.Table, parent: pa.Table | None) -> pa.Table:
        mixed, remaining_weight, _ = _weight_subtrees(bucket, depths)
        if parent is not None:
            indices = pd.Index(parent["key"].to_numpy()).get_indexer(
                _truncate_context(bucket, min_depth)
            )
            weight = as_matrix(parent["left"], _BITS)[indices]
            mixed = as_matrix(parent["mixed"], _BITS)[indices] + weight * mixed
            remaining_weight = weight * remaining_weight
        bucket = bucket.drop_columns("bucket")
        return bucket.append_column("mixed", as_lists(mixed)).append_column(
            "left", as_lists(remaining_weight)
        )

    schema = f"{ngrams.schema.toDDL()}, mixed array<double>, left array<double>"
    if min_depth == 0:
        return group_by_subtree(ngrams).applyInArrow(
            lambda bucket: predict_bucket(bucket, None), schema
        )
    summary_schema = "key long, learned double, log_weighted array<double>"
    parent_tier = _predict(
        stage(group_by_subtree(ngrams).applyInArrow(summarize_bucket, summary_schema)),
        min_depth,
        min_depth - 1,
    )
    return (
        group_by_subtree(ngrams)
        .cogroup(group_by_subtree(parent_tier))
        .applyInArrow(predict_bucket, schema)
    )


def _weight_subtrees(ngrams: pa.Table, depths: range) -> _WeightedPredictions:
    """Compute weighted predictions bottom-up over `depths`. `ngrams` must hold whole subtrees."""
    shape = (len(ngrams), _BITS)
    train_counts = ngrams["learned"].to_numpy().astype(float)
    has_children = "log_weighted" in ngrams.column_names
    child_log_p = (
        as_matrix(ngrams["log_weighted"], _BITS).copy()
        if has_children
        else np.zeros(shape)
    )
    mixed = np.zeros(shape)
    remaining_weight = np.ones(shape)
    for depth in depths:
        keys = _truncate_context(ngrams, depth)
        for bit_index in range(_BITS):
            # A node is identified by its context and the preceding bits of the byte.
            (node, nodes), bit = (
                pd.factorize(keys >> (bit_index + 1)),
                (keys >> bit_index) & 1,
            )
            counts = (
                np.bincount(2 * node + bit, train_counts, 2 * len(nodes)).reshape(-1, 2)
                + 0.5
            )
            totals = counts.sum(axis=1)
            log_weighted = log_kt = (
                _log_gamma(counts).sum(axis=1) - _log_gamma(totals) - math.log(math.pi)
            )
            kt_weight = 1.0
            if has_children:
                log_sum = np.logaddexp(
                    log_kt, np.bincount(node, child_log_p[:, bit_index])
                )
                log_weighted = log_sum - math.log(2)
                kt_weight = np.exp(log_kt - log_sum)[node]
            estimate = counts[node, bit] / totals[node]
            mixed[:, bit_index] = (
                kt_weight * estimate + (1 - kt_weight) * mixed[:, bit_index]
            )
            remaining_weight[:, bit_index] *= 1 - kt_weight
            child_log_p[:, bit_index] = (log_weighted / np.bincount(node))[node]
        has_children = True
    return _WeightedPredictions(mixed, remaining_weight, child_log_p)


def _truncate_context(ngrams: pa.Table, context_bytes: int) -> np.ndarray:
    return ngrams["key"].to_numpy() & (256 ** (context_bytes + 1) - 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma via Stirling's series at x + 6, accurate to nine decimal places."""
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = math.prod(x + i for i in range(6))
    return (
        (z - 0.5) * np.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )


def _encode_ngrams(texts: pa.Array, depth: int) -> pa.Array:
    """Encode each byte as an integer key, with the preceding `depth` bytes in the higher bits."""
    normalized = pc.binary_join(words_and_end(texts), " ")
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(END_MARKER * depth, normalized, END_MARKER, "")
    )
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    is_within_text = np.ones(len(data), bool)
    is_within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    keys = (windows >> np.uint64(8 * (7 - depth))).astype(np.int64)[is_within_text]
    return pa.LargeListArray.from_arrays(
        offsets - depth * np.arange(len(offsets)), keys
    )
