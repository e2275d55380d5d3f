"""Check context-tree weighting scores against a bit-by-bit reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditlake.llm import context_tree as trees
from auditlake.llm import keyed_models, plans
from auditlake.llm.context_tree import compute_code_lengths, context_tree
from auditlake.llm.keyed_models import score_texts, fit_unigram_baseline, words_and_end
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text, split_words
from tests.support import records


def iter_bit_decisions(text, depth):
    data = (
        b"\n" * depth
        + "".join(f"{word} " for word in split_words(text)).encode()
        + b"\n"
    )
    ngrams = Counter(
        data[start : start + depth + 1] for start in range(len(data) - depth)
    )
    for ngram, count in ngrams.items():
        bits = f"{ngram[-1]:08b}"
        for bit_index in range(8):
            yield ngram[:-1], bits[:bit_index], int(bits[bit_index]), count


class ReferenceContextTree:
    """Score each bit as the ratio of the root's weighted probability after and before seeing it."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.below = defaultdict(float)
        for text in texts:
            for context, bit_prefix, bit, count in iter_bit_decisions(text, depth):
                for start in range(depth + 1):
                    self.counts[context[start:], bit_prefix][bit] += count
        for context, bit_prefix in sorted(self.counts, key=lambda node: -len(node[0])):
            if context:
                node = context, bit_prefix
                weighted_log_p = self.weighted(
                    context, self.counts[node], self.below[node]
                )
                self.below[context[1:], bit_prefix] += weighted_log_p

    def weighted(self, context, counts, children_log_p):
        kt_log_p = sum(math.lgamma(n + 0.5) - math.lgamma(0.5) for n in counts)
        kt_log_p -= math.lgamma(sum(counts) + 1)
        if len(context) == self.depth:
            return kt_log_p
        return max(kt_log_p, children_log_p) + math.log(
            (1 + math.exp(-abs(kt_log_p - children_log_p))) / 2
        )

    def log10_p(self, text):
        total = 0
        for context, bit_prefix, bit, count in iter_bit_decisions(text, self.depth):
            delta = 0
            for suffix in (context[start:] for start in range(self.depth + 1)):
                counts = self.counts[suffix, bit_prefix]
                children_log_p = self.below[suffix, bit_prefix]
                updated_counts = [counts[0] + 1 - bit, counts[1] + bit]
                previous_log_p = self.weighted(suffix, counts, children_log_p)
                delta = (
                    self.weighted(suffix, updated_counts, children_log_p + delta)
                    - previous_log_p
                )
            total += count * delta
        return total / math.log(10)


def reference_word_scores(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), ""]
    )
    denominator = counts.total() + len(counts) + 1
    for tokens in ([*split_words(text), ""] for text in texts):
        log10_p = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        yield len(tokens), sum(counts[token] > 0 for token in tokens), log10_p


def test_scores_match_reference_regardless_of_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(trees, "GRAMS_AT_ONCE", 50)
    monkeypatch.setattr(keyed_models, "_COUNTS_HELD", 100)
    rows = EDGE_CASE_ROWS + [(n, generate_text(n)) for n in range(10, 40)]
    train_texts = [row[1] for row in rows if row[0] is not None and row[0] % 3]
    docs = make_corpus(spark, rows)
    is_train = F.col("doc_id") % 3 != 0
    models = {
        "tree": context_tree(docs, is_train, 5),
        "words": fit_unigram_baseline(docs, is_train)[0],
    }
    reference_tree = ReferenceContextTree(train_texts, 5)
    texts = [row[1] for row in rows]
    word_scores = reference_word_scores(texts, train_texts)
    expected = [
        (reference_tree.log10_p(text), *scores)
        for text, scores in zip(texts, word_scores)
    ]
    for broadcast_keys in (0, 30, 10**6):
        limited_models = {
            n: replace(model, broadcast_keys=broadcast_keys)
            for n, model in models.items()
        }
        scored = records(score_texts(docs, **limited_models))
        assert Counter(row["doc_id"] for row in scored) == Counter(
            row[0] for row in rows
        )
        actual = [(row["tree"]["log10_p"], *row["words"].values()) for row in scored]
        assert sorted(actual) == [
            pytest.approx(row, rel=1e-5) for row in sorted(expected)
        ]


def test_untrained_model_uses_eight_bits_per_byte(spark):
    scored = records(
        compute_code_lengths(make_corpus(spark, ["ab  É", None]), F.lit(False), depth=1)
    )
    assert sorted(row["coded_bytes"] for row in scored) == [1, 7]
    assert [row["bits_per_byte"] for row in scored] == pytest.approx([8, 8])


def test_empty_input_returns_no_scores(spark):
    assert (
        compute_code_lengths(make_corpus(spark, []), F.lit(True), depth=0).count() == 0
    )


def test_plan_reports_unigram_baseline_and_compresses_held_out_text(spark, sample_dir):
    docs = records(plans.read_table(spark, sample_dir, "documents").orderBy("doc_id"))
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    texts = [doc["text"] for doc in docs]
    expected = list(
        reference_word_scores(
            texts, [t for t, is_held_out in zip(texts, held_out) if not is_held_out]
        )
    )
    scored = records(plans.context_tree_scores(spark, sample_dir).orderBy("doc_id"))
    assert [row["held_out"] for row in scored] == held_out
    actual = [(row["n_tokens"], row["n_known"], row["base_score"]) for row in scored]
    assert actual == [pytest.approx(row) for row in expected]
    train_tokens = sum(row["n_tokens"] for row in scored if not row["held_out"])
    assert {row["train_tokens"] for row in scored} == {train_tokens}
    held_out_bits_per_byte = sorted(
        row["bits_per_byte"] for row in scored if row["held_out"]
    )
    assert 1 < held_out_bits_per_byte[len(held_out_bits_per_byte) // 2] < 3


@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c\x85 ", max_size=8), max_size=5))
def test_tokenizer_splits_only_on_ascii_whitespace(texts):
    actual = words_and_end(pa.array(texts, pa.string())).to_pylist()
    assert actual == [[*split_words(text), ""] for text in texts]
