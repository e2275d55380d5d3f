"""Quality classifier using gradient-boosted trees over document-level text features.

The model is trained on a bounded sample of labelled documents; only their features are collected
to the driver. Scoring is a single scan with no shuffle, and depends only on the text.

Null text is treated as empty and has all-zero features. Duplicate rows and rows with a null id are
scored like any other. Null labels are ignored, and conflicting labels resolve to the maximum. If a
labelled id has several texts, the shortest is used for training. With no labelled documents, every
score is 0.5. Empty input produces an empty result.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import as_lists, as_matrix
from auditlake.llm.boosting import Booster, Forest
from auditlake.llm.documents import labelled_sample, clean_text

MAX_TRAINING_ROWS = 50_000
"""Maximum number of labelled documents used for training."""

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop_or_comma": b".,",
    "other_punctuation": b"!\"'()-:;?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_IN_CLASS = np.array(
    [np.isin(np.arange(256), list(c)) for c in _BYTE_CLASSES.values()], float
)

FEATURE_NAMES = (
    "bytes",
    "words",
    "mean_word_length",
    "longest_word",
    "vocabulary_growth",
    "top_word_share",
    "doubled_word_share",
    "short_word_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
    "byte_entropy",
    *(f"{name}_share" for name in _BYTE_CLASSES),
)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    booster: Booster = Booster(),
) -> Forest:
    """Fit a classifier for the 0/1 column `label_col` of `labels`, on at most `max_rows` docs."""

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return as_lists(extract_features(texts))

    sample = labelled_sample(docs, labels, [label_col], max_rows)
    features = sample.select(
        "doc_id", F.col("labels")[0].alias("y"), featurize("text").alias("x")
    )
    table = (
        features.groupBy("doc_id", "y")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by("doc_id")
    )
    return booster.fit(as_matrix(table["x"], len(FEATURE_NAMES)), table["y"].to_numpy())


def quality_score(forest: Forest) -> Column:
    """Return the predicted probability of label 1 for each row's `text`."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(extract_features(texts)))

    return score(clean_text())


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. `texts` must not contain nulls."""
    rows = [
        _extract_text_features(text.as_py()) for text in texts.cast(pa.large_binary())
    ]
    return np.array(rows, float).reshape(-1, len(FEATURE_NAMES))


def _extract_text_features(text: bytes) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    word_counts = Counter(words)
    frequencies = np.fromiter(word_counts.values(), np.int64, len(word_counts))
    word_lengths = np.fromiter(map(len, word_counts), np.int64, len(word_counts))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_probs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_probs = byte_probs[byte_probs > 0]
    return [
        len(text),
        len(words),
        frequencies @ word_lengths / len(words),
        word_lengths.max(),
        math.log(1 + len(word_counts)) / math.log(1 + len(words)),
        frequencies.max() / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        frequencies @ (word_lengths <= 3) / len(words),
        len(words) / len(lines),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        -nonzero_probs @ np.log2(nonzero_probs),
        *(_IN_CLASS @ byte_probs),
    ]
