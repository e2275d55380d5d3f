"""Evaluate the boosted-tree quality model and the toxicity classifier chain on held-out data.

The insults and threats are nonsense words, made up for these tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from auditlake.llm import plans, quality, toxicity
from auditlake.llm.boosting import Booster, sigmoid
from auditlake.llm.documents import bounded_sample, assign_fold
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    collect_tuples,
)
from tests.support import records

CATEGORIES = ["insult", "threat", "toxic"]
INSULTS = "grobnak zapfel murgle snivvet blorft quazzo drimple yarnuck".split()


def test_booster_learns_xor_and_vectorized_prediction_matches_tree_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 3))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.2)).astype(float)
    forest = Booster().fit(samples[:2500], labels[:2500])
    probabilities = forest.probabilities(samples[2500:])
    assert ((probabilities > 0.5) == labels[2500:]).mean() > 0.97

    def traverse(sample, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if sample[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    margins = [
        forest.prior + sum(traverse(row, *tree) for tree in trees)
        for row in samples[2500:]
    ]
    assert probabilities == pytest.approx(sigmoid(np.array(margins)))


def test_quality_is_predicted_for_held_out_documents(spark, sample_dir):
    labels = plans.read_table(spark, sample_dir, "labels")
    rows = records(
        plans.quality_scores(spark, sample_dir)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    for label, min_recall in ((1, 0.95), (0, 0.7)):
        assert (
            np.mean([r["predicted"] == label for r in rows if r["quality"] == label])
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    plans.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = plans.read_table(spark, sample_dir, "labels").withColumn(
        "fold", assign_fold(5)
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "if(fold = 0, 1 - quality, quality) AS quality"
    )
    flipped_labels.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    scores = (
        collect_tuples(plans.quality_scores(spark, input_dir))
        for input_dir in (sample_dir, tmp_path)
    )
    assert next(scores) == next(scores)


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1)], [(1, 1), (1, 0), (6, 0), (7, 1)]]
)
def test_scores_edge_case_rows_with_empty_null_or_conflicting_labels(spark, labels):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    forest = quality.fit_quality(docs, labels_df)
    chain = toxicity.fit_toxicity(docs, labels_df, ["quality"])
    columns = quality.quality_score(forest), chain.probabilities()["quality"]
    scores = np.array(collect_tuples(docs, *columns))
    assert (
        scores.shape == (len(EDGE_CASE_ROWS), 2) and ((0 < scores) & (scores < 1)).all()
    )
    assert (scores == 0.5).all() == (len(labels) < 3)
    assert collect_tuples(make_corpus(spark, []), *columns) == []


def test_training_uses_shortest_text_for_duplicate_ids(spark):
    short_rows = [(n, generate_text(n, 5 + 20 * (n % 2))) for n in range(200)]
    long_rows = [(n, generate_text(n, 90)) for n in range(200)]
    labels = spark.range(200).selectExpr("id AS doc_id", "id % 2 AS quality")
    expected, actual = (
        quality.fit_quality(make_corpus(spark, r), labels)
        for r in (short_rows, long_rows + short_rows)
    )
    assert np.array_equal(expected.thresholds, actual.thresholds)
    assert np.array_equal(expected.leaves, actual.leaves) and expected.leaves.any()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_tuples(bounded_sample(spark.range(5000, numPartitions=n), "id", 50))
        for n in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


@pytest.fixture(scope="module")
def abuse():
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        suffix = rng.choice(["", "s", "ish", "ing"])
        words = [
            generate_text(doc_id),
            f"Grobnak{suffix}!" * insult,
            f"(zapfel{suffix})" * threat,
        ]
        rows.append(
            (doc_id, " ".join(words), int(insult), int(threat), int(insult or threat))
        )
    return rows


@pytest.fixture(scope="module")
def chain(spark, abuse):
    labels = [
        (n, None if n % 5 == 0 else insult, *rest)
        for n, _, insult, *rest in abuse[:400]
    ]
    labels_df = spark.createDataFrame(
        labels, "doc_id long, insult int, threat int, toxic int"
    )
    return toxicity.fit_toxicity(
        make_corpus(spark, [row[:2] for row in abuse]), labels_df, CATEGORIES
    )


def test_chain_predicts_each_category_and_uses_earlier_predictions(spark, abuse, chain):
    held_out = make_corpus(spark, [row[:2] for row in abuse[400:]])
    scored = records(
        held_out.select("doc_id", chain.probabilities().alias("p")).orderBy("doc_id")
    )
    predicted = [
        tuple(int(row["p"][name] > 0.5) for name in CATEGORIES) for row in scored
    ]
    assert predicted == [row[2:] for row in abuse[400:]]
    assert (chain.links["toxic"].input_weights[1:] > 1).all()


def test_detects_unseen_insult_variant_at_end_of_long_text(spark, chain):
    docs = make_corpus(
        spark, [*EDGE_CASE_ROWS, (50, generate_text(2, 50_000) + " GROBNAKERY")]
    )
    filtered_df = toxicity.drop_toxic(docs, chain, ["toxic"])
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id", "text", "source") == sort_rows(
        EDGE_CASE_ROWS
    )


def test_overfitted_category_gets_low_weight_in_downstream_classifier():
    # Each positive document has unique words that predict its label but do not generalize.
    labels = (np.arange(2000) % 201 == 0).astype(float)
    documents = toxicity.TermSets.of(pa.array([f"{n} {n + 2000}" for n in range(2000)]))
    chain = toxicity.fit_chain(documents, {"first": labels, "second": labels})
    assert chain.predict(documents)[labels == 1, 0].min() > 0.8
    assert chain.links["second"].input_weights[1] < 0.1


def predict_toxic(train_examples, texts):
    """Fit a single-classifier chain on (text, label) pairs and predict which `texts` are toxic."""
    train_texts, labels = zip(*train_examples)
    chain = toxicity.fit_chain(
        toxicity.TermSets.of(pa.array(train_texts)), {"toxic": np.array(labels)}
    )
    return (chain.predict(toxicity.TermSets.of(pa.array(texts)))[:, 0] > 0.5).tolist()


def generate_benign_text(seed, num_words=60):
    return " ".join(
        f"w{word_id}" for word_id in random.Random(seed).sample(range(900), num_words)
    )


@pytest.fixture(scope="module")
def tirades():
    """Return (text, label) pairs where 10% are toxic, each containing five distinct insults."""
    rng = random.Random(2)
    toxic_examples = [
        (" ".join([generate_benign_text(n), *rng.sample(INSULTS, 5)]), 1)
        for n in range(100)
    ]
    return toxic_examples + [(generate_benign_text(n), 0) for n in range(100, 1000)]


def test_detects_single_insult_after_training_on_cooccurring_insults(tirades):
    assert all(
        predict_toxic(
            tirades, [f"{generate_benign_text(insult)} {insult}" for insult in INSULTS]
        )
    )


def test_word_sharing_prefix_with_insult_is_not_flagged(tirades):
    assert not any(
        predict_toxic(
            tirades,
            [f"{generate_benign_text(insult)} {insult[:4]}ette" for insult in INSULTS],
        )
    )


def test_rare_words_from_duplicated_toxic_text_are_not_flagged(tirades):
    rare_words = [f"r{word_id}" for word_id in range(60)]
    near_duplicates = [(" ".join([*rare_words, f"copy{n}"]), 1) for n in range(50)]
    texts = [
        " ".join([generate_benign_text(-n), *rare_words[n : n + 5]]) for n in range(55)
    ]
    assert not any(predict_toxic(tirades + near_duplicates, texts))


def test_toxicity_is_predicted_for_held_out_documents(spark, larger_dir):
    docs, labels = (
        plans.read_repartitioned(spark, larger_dir, name)
        for name in ("documents", "labels")
    )
    chain = toxicity.fit_toxicity(docs, labels.filter(assign_fold(5) != 0), ["toxic"])
    held_out = docs.join(labels.filter(assign_fold(5) == 0), "doc_id")
    actual, predicted = (
        np.array(collect_tuples(held_out, "toxic", chain.probabilities()["toxic"])).T
        > 0.5
    )
    assert predicted[actual].mean() > 0.75 and predicted[~actual].mean() < 0.01
