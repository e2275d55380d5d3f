"""Reports over the audit log and the workspace configuration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import (
    as_utc,
    timestamp_literal,
    local_day,
    to_micros,
    micros_between,
    utc_day,
)
from auditlake.operators.filters import (
    active_workspaces,
    filter_time_range,
    filter_by_values,
    filter_last_days,
)
from auditlake.operators.ordering import with_running_aggregates, row_number
from auditlake.operators.payloads import with_payload_fields
from auditlake.session import materialize_and_count
from auditlake.vocabulary import FINDING_TYPES, PAYLOAD_FIELDS, HIGH_SEVERITIES

STATISTICS_KEY = ("platform", "event_type", "event_date")


def with_event_date(events: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date of `timestamp`, unless the column already exists."""
    if "event_date" in events.columns:
        return events
    return events.withColumn("event_date", utc_day("timestamp"))


def _event_and_workflow_counts() -> tuple[Column, Column]:
    return (
        F.count("*").alias("event_count"),
        F.count_distinct("correlation_id").alias("workflow_count"),
    )


def event_statistics(events: DataFrame) -> DataFrame:
    """Count events and distinct workflows per platform, event type and UTC day."""
    return (
        with_event_date(events)
        .groupBy(*STATISTICS_KEY)
        .agg(*_event_and_workflow_counts())
    )


def local_day_statistics(events: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Count events and distinct workflows per platform and local date in each time zone."""
    local_dates = [
        F.struct(
            F.lit(zone).alias("zone_name"),
            local_day("timestamp", zone).alias("event_date"),
        )
        for zone in dict.fromkeys(time_zones)
    ]
    return (
        events.select(F.inline(F.array(*local_dates)), "platform", "correlation_id")
        .groupBy("zone_name", "event_date", "platform")
        .agg(*_event_and_workflow_counts())
    )


def with_recency_rank(events: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add `recency_rank`: 1 for the latest timestamp, with ties broken by descending event id."""
    return with_running_aggregates(
        events,
        [],
        ["timestamp", "event_id"],
        descending=True,
        row_count=row_count,
        recency_rank=row_number(),
    )


def recent_events(events: DataFrame, now: datetime, days: int = 7) -> DataFrame:
    """Return ranked events from the last `days` days, with workspace, framework and severity."""
    fields = ("workspace_id", "framework", "severity")
    recent = with_payload_fields(filter_last_days(events, now, days), *fields).select(
        "event_id", "event_type", "platform", "timestamp", "correlation_id", *fields
    )
    return with_recency_rank(*materialize_and_count(recent))


def latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` events. A per-partition top-N avoids a full shuffle."""
    latest = (
        events.select("event_id", "event_type", "platform", "timestamp")
        .orderBy(F.desc("timestamp"), F.desc("event_id"))
        .limit(limit)
    )
    return with_recency_rank(latest, limit).withColumn(
        "recency_rank", F.col("recency_rank").cast("int")
    )


def late_arrivals(
    events: DataFrame, threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return events whose ingestion lag exceeds `threshold`.

    A positive `days_late` means the event changed the statistics of an earlier day.
    """
    return events.select(
        "event_id",
        "platform",
        "event_type",
        "timestamp",
        "created_at",
        micros_between("timestamp", "created_at").alias("lag_micros"),
        F.datediff(utc_day("created_at"), utc_day("timestamp")).alias("days_late"),
    ).filter(F.col("lag_micros") > to_micros(threshold))


def count_distinct_where(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    condition: Column | str,
    output_col: str,
) -> DataFrame:
    """Count distinct non-null values per key in rows matching `condition`; 0 if none match."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return df.groupBy(*keys).agg(
        F.count_distinct(F.when(condition, F.col(value_col))).alias(output_col)
    )


def active_workspaces_summary(
    workspaces: DataFrame, integrations: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Summarize each active workspace's modules, enabled platforms and subscribed event types.

    Child tables are aggregated before joining to avoid integration-by-subscription fan-out.
    """
    join_keys = ["workspace_id"]
    platform_counts = count_distinct_where(
        integrations, join_keys, "platform", "enabled", "platforms"
    )
    type_counts = count_distinct_where(
        subscriptions, join_keys, "event_type", "enabled", "types"
    )
    return (
        active_workspaces(workspaces)
        .join(platform_counts, join_keys, "left")
        .join(type_counts, join_keys, "left")
        .selectExpr(
            "workspace_id",
            "name",
            "user_id",
            "frameworks",
            "jurisdiction",
            "size(modules) AS module_count",
            "github_repo",
            "coalesce(platforms, 0) AS active_integrations",
            "coalesce(types, 0) AS active_subscriptions",
        )
    )


def findings_rollup(events: DataFrame) -> DataFrame:
    """Count violations and gaps by framework, region and severity, with subtotals and a total.

    `detail_level` is the number of grouping columns, which distinguishes subtotals from nulls.
    """
    dimensions = ("framework", "region", "severity")
    findings = with_payload_fields(
        filter_by_values(events, event_type=FINDING_TYPES), *PAYLOAD_FIELDS
    )
    per_workspace = findings.groupBy(*dimensions, "workspace_id").agg(
        F.count_if(F.col("event_type") == "ViolationFound").alias("violations"),
        F.count_if(F.col("event_type") == "GapIdentified").alias("gaps"),
    )
    return (
        per_workspace.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.sum("violations").alias("violations"),
            F.sum("gaps").alias("gaps"),
            F.count_distinct("workspace_id").alias("workspace_count"),
        )
        .select("detail_level", *dimensions, "violations", "gaps", "workspace_count")
    )


def workspace_posture(
    workspaces: DataFrame,
    events: DataFrame,
    history: DataFrame,
    now: datetime,
    days: int = 30,
) -> DataFrame:
    """Report each active workspace's last audit, and findings and failed runs within `days`."""
    cutoff = timestamp_literal(as_utc(now) - timedelta(days=days))
    is_recent = F.col("timestamp") >= cutoff
    event_type = F.col("event_type")
    is_severe_finding = event_type.isin(*FINDING_TYPES) & F.col("severity").isin(
        *HIGH_SEVERITIES
    )
    per_framework = (
        with_payload_fields(
            filter_time_range(events, None, now),
            "workspace_id",
            "framework",
            "severity",
        )
        .filter("workspace_id IS NOT NULL")
        .groupBy("workspace_id", "framework")
        .agg(
            F.max("timestamp").alias("last_event_at"),
            F.max(F.when(event_type == "AuditCompleted", F.col("timestamp"))).alias(
                "last_audit_at"
            ),
            F.count_if(is_recent & (event_type == "ViolationFound")).alias(
                "violations"
            ),
            F.count_if(is_recent & (event_type == "GapIdentified")).alias("gaps"),
            F.count_if(is_recent & is_severe_finding).alias("severe_findings"),
        )
    )
    listed_frameworks = active_workspaces(workspaces).select(
        "workspace_id",
        F.explode_outer(F.array_distinct("frameworks")).alias("framework"),
        F.lit(True).alias("is_listed"),
    )
    is_unaudited = F.col("is_listed") & ~F.coalesce(
        F.col("last_audit_at") >= cutoff, F.lit(False)
    )
    failed_runs = (
        filter_by_values(history, status="failed")
        .filter(
            (F.col("started_at") >= cutoff)
            & (F.col("started_at") < timestamp_literal(now))
        )
        .groupBy("workspace_id")
        .agg(F.count("*").alias("failed_runs"))
    )
    count_cols = ["violations", "gaps", "severe_findings"]
    return (
        listed_frameworks.join(per_framework, ["workspace_id", "framework"], "full")
        .groupBy("workspace_id")
        .agg(
            F.max("is_listed").alias("is_active"),
            F.max("last_event_at").alias("last_event_at"),
            F.max("last_audit_at").alias("last_audit_at"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.sort_array(
                F.collect_list(F.when(is_unaudited, F.col("framework")))
            ).alias("unaudited_frameworks"),
        )
        .filter("is_active")
        .drop("is_active")
        .join(failed_runs, "workspace_id", "left")
        .fillna(0, [*count_cols, "failed_runs"])
    )
