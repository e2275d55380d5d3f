"""Toxicity scoring with a classifier chain (Read et al., 2011): one linear model per category.

Each model uses the document's terms and the probabilities of earlier categories as features. In
training those probabilities are out-of-fold predictions, so later models learn how reliable they
are on unseen text. Terms are words and word prefixes, which generalize across inflections. Term
features are binary and their weights are non-negative, so an insult cannot be diluted with benign
text. Insults tend to co-occur, which spreads the weight across them. So that a single one is still
enough, an extra indicator feature records whether the text contains any *decisive* term.

The chain is fitted on a bounded sample of labelled documents. Scoring is one scan with no shuffle.

Null text is treated as empty. Duplicate rows and rows with a null id are scored normally. A null
label is ignored for its category, and conflicting labels resolve to the maximum. A category with no
labels gets probability 0.5, which rejects nothing. Empty input produces an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import filterfalse
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import as_matrix, chunk_slices, lengths_to_offsets
from auditlake.llm.boosting import sigmoid
from auditlake.llm.documents import labelled_sample, clean_text
from auditlake.session import stage

MAX_TRAINING_ROWS = 20_000
"""Maximum number of labelled documents in the training sample."""

MAX_TRAINING_TERMS = 16_000_000
"""Maximum total number of terms in the training sample. Documents are dropped to stay within it."""

FOLDS = 4
STEM_BYTES = (4, 6)

MIN_EVIDENCE = 5.0
"""Minimum log-likelihood ratio for a term's association with a category to be significant."""

DECISIVE_SHARE = 0.95
"""Minimum precision of a decisive term, smoothed by adding one negative document."""

_TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
_MIN_ODDS_RATIO = 4.0
_L2_PENALTY = 0.02
_TRAINING_STEPS = 400

_BAND_TERMS = 8
_BAND_STARTS = np.arange(-(2**31), 2**31, 2**28).astype(np.int32)


@dataclass(frozen=True)
class TermSets:
    """The distinct term hashes of each document, stored as a flat array with document offsets."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermSets:
        doc_terms = [_hash_terms(text) for text in texts.to_pylist()]
        terms = np.concatenate([np.zeros(0, np.int32), *doc_terms])
        return cls(
            terms,
            lengths_to_offsets(
                np.array([len(hashes) for hashes in doc_terms], np.int64)
            ),
        )

    def counts(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted terms and their document frequencies for the documents in `mask`."""
        return np.unique(
            self.terms[np.repeat(mask, np.diff(self.offsets))], return_counts=True
        )

    def cells(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse document-term matrix indices (rows, columns) for a sorted `vocabulary`."""
        matches = np.flatnonzero(pd.Series(self.terms, copy=False).isin(vocabulary))
        rows = np.searchsorted(self.offsets, matches, "right") - 1
        return rows, np.searchsorted(vocabulary, self.terms[matches])

    def has_any(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return a mask of the documents that contain any term in a sorted `vocabulary`."""
        return (
            np.bincount(self.cells(vocabulary)[0], minlength=len(self.offsets) - 1) > 0
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's logistic model. `input_weights` cover the intercept and earlier categories."""

    vocabulary: np.ndarray
    term_weights: np.ndarray
    input_weights: np.ndarray
    decisive: np.ndarray
    decisive_weight: float

    def probabilities(self, documents: TermSets, inputs: np.ndarray) -> np.ndarray:
        rows, columns = documents.cells(self.vocabulary)
        term_logits = np.bincount(rows, self.term_weights[columns], len(inputs))
        decisive_logits = self.decisive_weight * documents.has_any(self.decisive)
        return sigmoid(term_logits + decisive_logits + inputs @ self.input_weights)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers, in prediction order."""

    links: dict[str, CategoryClassifier]

    def probabilities(self) -> Column:
        """Return a struct column with each category's probability for the `text` column."""
        fields = pa.struct([(name, pa.float64()) for name in self.links])

        @F.arrow_udf(", ".join(f"`{name}` double" for name in self.links))
        def predict(texts: pa.Array) -> pa.Array:
            predictions = np.zeros((len(texts), len(self.links)))
            for chunk in chunk_slices(texts):
                predictions[chunk] = self.predict(TermSets.of(texts[chunk]))
            return pa.StructArray.from_arrays(list(predictions.T), fields=list(fields))

        return predict(clean_text())

    def predict(self, documents: TermSets) -> np.ndarray:
        """Return a probability matrix with one row per document and one column per category."""
        inputs = np.ones((len(documents.offsets) - 1, 1))
        for model in self.links.values():
            inputs = np.column_stack([inputs, model.probabilities(documents, inputs)])
        return inputs[:, 1:]


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that score above `threshold` in any of `categories`, leaving the rest unchanged."""
    probabilities = chain.probabilities()
    max_probability = F.array_max(
        F.array(*(probabilities[name] for name in categories))
    )
    return docs.where(max_probability <= threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TRAINING_TERMS,
) -> ClassifierChain:
    """Fit a classifier chain on `categories`, which are 0/1 columns of `labels`, in the given order.

    The training sample is capped at `max_rows` distinct documents and `max_terms` total terms.
    """

    @F.arrow_udf("array<int>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        documents = TermSets.of(texts)
        return pa.ListArray.from_arrays(
            documents.offsets.astype(np.int32), documents.terms
        )

    sample = labelled_sample(docs, labels, categories, max_rows)
    sample = sample.select("labels", extract_terms("text").alias("terms")).distinct()
    sample = stage(
        sample.selectExpr("*", "xxhash64(terms, labels) AS draw", "size(terms) AS size")
    )
    sizes = sample.select("draw", "size").orderBy("draw").limit(max_rows).toArrow()
    selected_hashes = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= max_terms
    ]
    is_selected = (
        F.col("draw") <= int(selected_hashes[-1])
        if len(selected_hashes)
        else F.lit(False)
    )
    documents, label_matrix = _collect_training_data(
        sample.where(is_selected), len(categories)
    )
    # Arrow's pool would otherwise retain the sample's memory, making it unavailable for training.
    pa.default_memory_pool().release_unused()
    return fit_chain(documents, dict(zip(categories, label_matrix.T)))


def fit_chain(
    documents: TermSets, labels: dict[str, np.ndarray], num_folds: int = FOLDS
) -> ClassifierChain:
    """Fit one classifier per category on randomly ordered `documents`. Missing labels are NaN.

    Near-duplicates with the same label are counted once. Otherwise they would leak across folds,
    and benign rare words in a heavily duplicated toxic text would appear predictive.
    """
    inputs = np.ones((len(documents.offsets) - 1, 1))
    fold_ids = np.arange(len(inputs)) % num_folds
    models = {}
    for category, raw_labels in labels.items():
        targets = _mask_near_duplicates(documents, raw_labels)
        models[category] = _fit_category_classifier(documents, inputs, targets)
        if len(models) < len(labels):
            out_of_fold = np.zeros(len(inputs))
            for is_held_out in (fold_ids == fold for fold in range(num_folds)):
                model = _fit_category_classifier(
                    documents, inputs, np.where(is_held_out, np.nan, targets)
                )
                out_of_fold[is_held_out] = model.probabilities(documents, inputs)[
                    is_held_out
                ]
            inputs = np.column_stack([inputs, out_of_fold])
    return ClassifierChain(models)


def _collect_training_data(
    sample: DataFrame, num_categories: int
) -> tuple[TermSets, np.ndarray]:
    """Collect terms and labels in `draw` order, as arrays that do not reference Arrow memory."""
    table = sample.toArrow().sort_by("draw")
    term_chunks = (chunk.flatten().to_numpy() for chunk in table["terms"].chunks)
    terms = np.concatenate([np.zeros(0, np.int32), *term_chunks])
    label_matrix = as_matrix(table["labels"], num_categories).copy()
    return TermSets(terms, lengths_to_offsets(table["size"].to_numpy())), label_matrix


def _mask_near_duplicates(documents: TermSets, labels: np.ndarray) -> np.ndarray:
    """Return `labels` with NaN for documents that share an LSH band and label with an earlier one.

    Terms are sorted hashes, so the first few at or above a given value form a MinHash band.
    """
    labels, seen = labels.astype(float), set()
    for row in np.flatnonzero(~np.isnan(labels)):
        terms = documents.terms[documents.offsets[row] : documents.offsets[row + 1]]
        bands = (
            terms[start : start + _BAND_TERMS]
            for start in terms.searchsorted(_BAND_STARTS)
        )
        band_keys = {
            (labels[row], band.tobytes()) for band in bands if len(band) == _BAND_TERMS
        }
        if not seen.isdisjoint(band_keys):
            labels[row] = np.nan
        seen |= band_keys
    return labels


def _fit_category_classifier(
    documents: TermSets, inputs: np.ndarray, labels: np.ndarray
) -> CategoryClassifier:
    """Fit an L2-regularized logistic regression with Rprop, keeping term weights non-negative."""
    vocabulary, decisive = _select_predictive_terms(documents, labels)
    rows, columns = documents.cells(vocabulary)
    num_terms = len(vocabulary)
    weights, prev_sign = np.zeros((2, num_terms + inputs.shape[1]))
    step = np.full(len(weights), 0.05)
    for _ in range(_TRAINING_STEPS):
        logits = (
            np.bincount(rows, weights[columns], len(labels))
            + inputs @ weights[num_terms:]
        )
        errors = np.nan_to_num(sigmoid(logits) - labels)
        gradient = np.append(
            np.bincount(columns, errors[rows], num_terms), errors @ inputs
        )
        sign = np.sign(gradient + _L2_PENALTY * weights)
        sign_changed = sign * prev_sign < 0
        step = np.clip(
            step * np.where(sign_changed, 0.5, 1 + 0.2 * sign * prev_sign), 1e-6, 1.0
        )
        prev_sign = np.where(sign_changed, 0, sign)
        weights -= step * prev_sign
        weights[:num_terms] = np.maximum(weights[:num_terms], 0)
    is_used = weights[:num_terms] > 0
    decisive_weight = _decisive_weight(
        labels[documents.has_any(decisive)], intercept=weights[num_terms]
    )
    return CategoryClassifier(
        vocabulary[is_used],
        weights[:num_terms][is_used],
        weights[num_terms:],
        decisive,
        decisive_weight,
    )


def _decisive_weight(labels: np.ndarray, intercept: float) -> float:
    """Return the weight that raises `intercept` to the smoothed log-odds of `labels`.

    `labels` belong to the documents that contain a decisive term. The weight is estimated
    separately because a joint fit would split it between this feature and the individual terms.
    """
    positives, negatives = ((labels == label).sum() + 1 for label in (1, 0))
    return max(np.log(positives / negatives) - intercept, 0.0)


def _select_predictive_terms(
    documents: TermSets, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that strongly and significantly predict label 1, and the decisive subset.

    Decisive terms must also pass a significance threshold corrected for multiple comparisons.
    """
    terms, positives = documents.counts(labels == 1)
    if not len(terms) or not (labels == 0).any():
        return terms[:0], terms[:0]
    all_terms, all_counts = documents.counts(~np.isnan(labels))
    doc_freq = all_counts[np.searchsorted(all_terms, terms)]
    negatives = doc_freq - positives
    base_rate = np.nanmean(labels)
    llr = positives * np.log(positives / (doc_freq * base_rate))
    llr += negatives * np.log(np.maximum(negatives, 1) / (doc_freq * (1 - base_rate)))
    raises_odds = positives * (1 - base_rate) >= _MIN_ODDS_RATIO * negatives * base_rate
    is_predictive = raises_odds & (llr >= MIN_EVIDENCE)
    precision = positives / (doc_freq + 1)
    is_candidate = (
        is_predictive & (llr >= np.log(len(all_terms))) & (precision >= DECISIVE_SHARE)
    )
    return terms[is_predictive], _select_decisive_terms(
        documents, labels, terms[is_candidate], precision[is_candidate]
    )


def _select_decisive_terms(
    documents: TermSets,
    labels: np.ndarray,
    candidates: np.ndarray,
    precision: np.ndarray,
) -> np.ndarray:
    """Greedily select `candidates`, most precise first, that stay precise on uncovered documents.

    A stem can also match unseen words, so a fragment is selected only if it covers a positive
    document that no previously selected whole word covers.
    """
    rows, columns = documents.cells(candidates)
    is_word = candidates % 2 == 1
    is_selected = np.zeros(len(candidates), bool)
    uncovered_labels = labels.copy()
    lacks_word = labels == 1
    for column in np.lexsort([~is_word, -precision]):
        matched_rows = rows[columns == column]
        positives, negatives = (
            (uncovered_labels[matched_rows] == label).sum() for label in (1, 0)
        )
        is_eligible = is_word[column] or lacks_word[matched_rows].any()
        if is_eligible and positives >= DECISIVE_SHARE * (positives + negatives):
            is_selected[column], uncovered_labels[matched_rows] = True, np.nan
            lacks_word[matched_rows] &= ~is_word[column]
    return candidates[is_selected]


def _hash_terms(text: str) -> np.ndarray:
    """Return the sorted, distinct hashes of the lowercased text's words (odd) and fragments (even).

    Fragments are stems and runs of symbols.
    """
    tokens = set(_TOKEN.findall(text.lower()))
    words = list(map(str.encode, filter(str.isalnum, tokens)))
    symbols = list(map(str.encode, filterfalse(str.isalnum, tokens)))
    stems = [
        token[:size]
        for size in STEM_BYTES
        for token in words + symbols
        if len(token) > size
    ]
    word_hashes, fragment_hashes = (
        np.fromiter(map(crc32, terms), np.uint32) for terms in (words, stems + symbols)
    )
    return np.unique(
        np.concatenate([word_hashes << 1 | 1, fragment_hashes << 1]).view(np.int32)
    )
