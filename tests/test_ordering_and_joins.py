"""Tests that skew-resistant operators match plain windows and joins, and balance partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlake.operators import joins, ordering
from auditlake.session import SALT_BUCKET_ROWS, SLICE_ROWS, overridden
from tests.support import assert_same_rows, at, largest_task_share, records

ORDER = ("time", "id")
BOUNDS = ("start", "end")
KEYS = ["hot", "hot", "hot", "a", "b", "", None]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    times = [*map(at, range(10)), *[at(5)] * 20]
    values = [*range(17), *[None] * 17]
    data = [
        (rng.choice(KEYS), rng.choice(times), n, rng.choice(values)) for n in range(300)
    ]
    return spark.createDataFrame(
        data, "key string, time timestamp, id long, value int"
    ).cache()


@pytest.fixture(scope="module")
def ranges(spark):
    rng = random.Random(4)
    bounds = [None, *map(at, range(-1, 12))]
    data = [
        (rng.choice([*KEYS, "none"]), n, *rng.choices(bounds, k=2)) for n in range(60)
    ]
    return spark.createDataFrame(
        data, "key string, n long, start timestamp, end timestamp"
    ).cache()


@pytest.fixture
def many_tasks(spark):
    """Yield a skewed DataFrame, with thresholds lowered to simulate cluster-scale tables."""
    conf = {
        SLICE_ROWS.key: 500,
        SALT_BUCKET_ROWS.key: 20,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with overridden(spark, conf):
        df = spark.range(120_000, numPartitions=16)
        yield df.selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_functions(rows, as_if_large, keys, descending):
    value = F.col("value")
    result = ordering.with_running_aggregates(
        rows,
        keys,
        ORDER,
        descending=descending,
        number=ordering.row_number(),
        high=ordering.preceding_max(value),
        low=ordering.preceding_min(value),
        peak=ordering.running_max(value),
    )
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if descending else F.asc, ORDER)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        F.row_number().over(window).alias("number"),
        F.max(value).over(preceding_window).alias("high"),
        F.min(value).over(preceding_window).alias("low"),
        F.max(value).over(window).alias("peak"),
    )
    assert_same_rows(records(result), records(expected))


def test_collect_ordered_lists_preserves_order_across_slices(rows, as_if_large):
    expected = {}
    for row in records(rows.orderBy(*ORDER)):
        expected.setdefault(row["key"], []).append(row["value"])
    result = ordering.collect_ordered_lists(rows, "key", ORDER, "value")
    assert {row["key"]: row["value"] for row in records(result)} == expected


def test_fan_out_join_matches_plain_join(rows, ranges, as_if_large):
    result = joins.fan_out_join(rows, ranges, ["key"], by="n")
    assert_same_rows(records(result), records(rows.join(ranges, "key")))


def test_numbered_range_join_numbers_rows_within_each_range(rows, ranges, as_if_large):
    sorted_rows = records(rows.orderBy(*ORDER))
    expected = []
    for range_row in records(ranges.dropna(subset="key")):
        start, end = range_row["start"] or at(-99), range_row["end"] or at(99)
        matches = [
            r
            for r in sorted_rows
            if r["key"] == range_row["key"] and start <= r["time"] < end
        ]
        expected += [
            range_row | row | {"range_position": n} for n, row in enumerate(matches, 1)
        ]
    result = joins.numbered_range_join(ranges, rows, ["key"], BOUNDS, ORDER)
    assert_same_rows(records(result), expected)


def test_range_join_strategies_return_same_rows(spark, rows, ranges):
    expected = records(joins.range_join(ranges, rows, ["key"], BOUNDS, ORDER))
    with overridden(spark, {SALT_BUCKET_ROWS.key: 2}):
        assert_same_rows(
            records(joins.range_join(ranges, rows, ["key"], BOUNDS, ORDER)), expected
        )


def test_forward_asof_join_includes_exact_timestamp_matches(rows, ranges, as_if_large):
    sorted_rows = records(rows.dropna(subset="key").orderBy(*ORDER))
    probes = ranges.dropna(subset="start")
    joined_rows = records(
        joins.forward_asof_join(probes, rows, ["key"], "start", ORDER)
    )
    assert len(joined_rows) == probes.count()
    for probe in joined_rows:
        same_key_rows = (row for row in sorted_rows if row["key"] == probe["key"])
        candidate_ids = (
            row["id"] for row in same_key_rows if row["time"] >= probe["start"]
        )
        assert (probe["next"] or {}).get("id") == next(candidate_ids, None)


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbering_splits_skewed_group_across_partitions(many_tasks, keys):
    numbered_df = ordering.with_running_aggregates(
        many_tasks, keys, ["id"], number=ordering.row_number()
    )
    assert largest_task_share(numbered_df.filter("number > 0")) < 0.15


def test_lookup_join_with_aggregate_splits_hot_key(many_tasks):
    max_ids_df = many_tasks.groupBy("key").agg(F.max("id").alias("highest"))
    joined_df = joins.join_lookup(many_tasks, max_ids_df, ["key"], "inner").filter(
        "highest >= id"
    )
    assert largest_task_share(joined_df) < 0.15


def test_fan_out_join_distributes_large_output_of_small_input(many_tasks):
    small_df = many_tasks.filter("id < 3000")
    joined_df = joins.fan_out_join(small_df.select("key"), small_df, ["key"], by="id")
    assert largest_task_share(joined_df) < 0.25


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    filtered_df = joins.bloom_filter(df, df.filter("id % 10 = 0"), "id")
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_100
    )


def test_bloom_flag_matches_bloom_filter_and_preserves_all_rows(spark):
    df = spark.range(1000).selectExpr("nullif(id, 1) AS id")
    keys_df = df.filter("id % 10 = 0 OR id IS NULL")
    flagged_df = joins.with_bloom_flag(df, keys_df, "id", "passes")
    assert flagged_df.columns == ["id", "passes"] and flagged_df.count() == 1000
    flagged_ids = {row.id for row in flagged_df.filter("passes").collect()}
    assert flagged_ids == {
        row.id for row in joins.bloom_filter(df, keys_df, "id").collect()
    }
    assert flagged_ids >= {None, *range(0, 1000, 10)}
