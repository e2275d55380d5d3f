"""Heavily duplicated rows (data skew) are distributed across tasks without data loss."""

import pytest

from auditlake.llm import exact_dedup, plans
from auditlake.session import overridden
from tests.llm.support import make_skewed_corpus, count_rows_per_task, collect_tuples

REPEATS = 200_000

# Scale Spark's size thresholds down to the input, or it would all be broadcast or coalesced.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def docs(spark):
    with overridden(spark, LOW_THRESHOLD_CONF):
        yield make_skewed_corpus(spark, REPEATS)


def test_exact_dedup_handles_skew_with_and_without_broadcast(spark, docs):
    marked = exact_dedup.mark_copies(docs)
    for conf in ({}, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with overridden(spark, conf):
            rows_per_task = count_rows_per_task(marked)
        assert sum(rows_per_task) == REPEATS + 10 and max(rows_per_task) < REPEATS / 2
    assert collect_tuples(marked.filter("kept AND doc_id IS NULL"), "group_size") == [
        (REPEATS,)
    ]


def test_training_mix_sort_handles_skew(docs):
    mix = plans.build_training_mix(docs)
    sampled_count = mix.allotments().selectExpr("sum(size(positions))").first()[0]
    for df, expected_count in (
        (mix.allotments(), REPEATS + 10),
        (mix.in_training_order(), sampled_count),
    ):
        rows_per_task = count_rows_per_task(df)
        assert (
            sum(rows_per_task) == expected_count
            and max(rows_per_task) < expected_count / 2
        )
