"""Test per-source targets, upsampling and training order in curriculum mixing."""

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from auditlake.llm import curriculum, plans
from auditlake.session import stage
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, collect_tuples, split_words
from tests.support import physical_plan, records


def make_schedules(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<int>"
    )


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_on_target(rows, allocations):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_targets(sizes)
    actual = Counter((row["doc_id"], row["size"], row["source"]) for row in allocations)
    assert actual == Counter(
        (n, len(split_words(text)), source) for n, text, source in rows
    )
    for row in allocations:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert all(0 < position < 1 for position in row["positions"])
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_plan_meets_targets_deterministically_without_python_udfs(
    spark, sample_dir, request
):
    docs = plans.read_table(spark, sample_dir, "documents")
    result = plans.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow", physical_plan(result))
    assert_on_target(collect_tuples(docs, "doc_id", "text", "source"), records(result))
    first_run = collect_tuples(result)
    request.getfixturevalue("as_if_large")
    assert (
        collect_tuples(plans.build_training_mix(docs.repartition(5)).allotments())
        == first_run
    )


def test_edge_case_row_counts_match_allocations(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    mix = plans.build_training_mix(docs)
    allocations = records(mix.allotments())
    ordered_df = mix.in_training_order()
    assert_on_target(EDGE_CASE_ROWS, allocations)
    assert ordered_df.columns == docs.columns
    expected = Counter(
        (row["doc_id"], row["size"]) for row in allocations for _ in row["positions"]
    )
    assert (
        Counter((r["doc_id"], len(split_words(r["text"]))) for r in records(ordered_df))
        == expected
    )


def test_training_order_follows_weight_schedules(spark):
    sources = ["fading", "late", "steady", "unlisted"]
    docs = make_corpus(spark, [(n, "one two", sources[n % 4]) for n in range(2400)])
    weights = make_schedules(spark, fading=[4, 4, 0], late=[0, 0, 4], steady=[2])
    mix = curriculum.mix_sources(docs, weights, volume=0.5, max_epochs=1)
    order = [row["source"] for row in records(mix.in_training_order())]
    assert Counter(order) == {"fading": 600, "late": 200, "steady": 400}
    quarters = [Counter(order[start : start + 300]) for start in range(0, 1200, 300)]
    assert [quarter["late"] for quarter in quarters] == pytest.approx(
        [0, 0, 50, 150], abs=1
    )
    assert [quarter["steady"] for quarter in quarters] == pytest.approx(
        [100] * 4, abs=1
    )


def test_allocations_follow_training_order_with_unsampled_documents_last(spark):
    docs = make_corpus(spark, [(n, "one two", "ab"[n % 2]) for n in range(200)])
    mix = curriculum.mix_sources(
        docs, make_schedules(spark, a=[3, 0], b=[0, 1]), 0.5, max_epochs=1
    )
    order = [row["doc_id"] for row in records(mix.in_training_order())]
    allocations = records(mix.allotments())
    assert [row["doc_id"] for row in allocations[:100]] == order
    assert [row["taken"] for row in allocations[100:]] == [0] * 100


def test_all_mixing_steps_use_native_spark_operators(spark, monkeypatch):
    captured_plans = []

    def stage_spy(df):
        captured_plans.append(physical_plan(df))
        return stage(df)

    monkeypatch.setattr(curriculum, "stage", stage_spy)
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "'one two' AS text", "'a' AS source"
    )
    stage_spy(plans.build_training_mix(docs).in_training_order())
    assert any("Window" in plan for plan in captured_plans)
    assert not re.search("Python|Arrow|ExistingRDD", "".join(captured_plans))


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="none of them negative"):
        curriculum.mix_sources(
            make_corpus(spark, [(1, "x", "a")]), make_schedules(spark, a=[1, -1]), 1, 1
        )


def test_empty_input_returns_empty_mix(spark):
    mix = plans.build_training_mix(make_corpus(spark, []))
    assert mix.allotments().count() == mix.in_training_order().count() == 0
