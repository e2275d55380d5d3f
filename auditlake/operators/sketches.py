"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import micros_between, utc_day
from auditlake.operators.reports import with_event_date

SKETCH_BITS = 14
"""2**14 HyperLogLog registers: at most 16 KiB, and a standard error near 0.8%."""

QUANTILE_ACCURACY = 2_000
"""Accuracy for `percentile_approx`. The relative rank error is at most 1 / accuracy."""


def _sketch(column: str) -> Column:
    """Build an HLL sketch of `column`, hashing values first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and HLL sketches of workflows and users per platform and day."""
    return (
        with_event_date(events)
        .groupBy("platform", "event_date")
        .agg(
            F.count("*").alias("event_count"),
            _sketch("correlation_id").alias("workflows"),
            _sketch("user_id").alias("users"),
        )
    )


def approx_workflow_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct workflows and users per platform by day, week and month.

    The daily `sketches` may have several rows per day, one for each batch of appended events.
    """
    periods = """stack(3, 'day', event_date, 'week', trunc(event_date, 'week'),
                          'month', trunc(event_date, 'month')) AS (period_kind, period_start)"""
    return (
        sketches.selectExpr("*", periods)
        .groupBy("platform", "period_kind", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("workflows")).alias(
                "approx_workflows"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_ingest_lag(events: DataFrame) -> DataFrame:
    """Estimate the median and tail ingestion lag per platform and ingestion date."""
    lag = micros_between("timestamp", "created_at")
    return (
        events.groupBy("platform", utc_day("created_at").alias("stored_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
                "lags"
            ),
            F.max(lag).alias("max_lag_micros"),
        )
        .selectExpr(
            "platform",
            "stored_date",
            "event_count",
            "lags[0] AS p50_lag_micros",
            "lags[1] AS p95_lag_micros",
            "lags[2] AS p99_lag_micros",
            "max_lag_micros",
        )
    )
