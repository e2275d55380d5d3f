"""Rebuild workflow runs from the audit log, reconcile them with the history and compute metrics.

Events that share a correlation id are ordered by timestamp, then id. A *logged run* starts at
the first WorkflowStarted and ends at the next WorkflowComplete. A run is considered failed if the
payload of its completion event has an `error`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import extract_element_fields
from auditlake.functions.times import (
    as_utc,
    timestamp_literal,
    micros_between,
    utc_week,
)
from auditlake.functions.uuids import lower_hex
from auditlake.operators.filters import filter_by_values
from auditlake.operators.joins import join_lookup
from auditlake.operators.lookups import EVENT_ORDER
from auditlake.operators.ordering import (
    preceding_max,
    collect_ordered_lists,
    with_running_aggregates,
    row_number,
)
from auditlake.operators.payloads import with_payload_fields
from auditlake.session import materialize, materialize_and_count, stage
from auditlake.vocabulary import OPEN_STATUSES

MICROS_PER_SECOND = 1e6


def correlated_events(events: DataFrame) -> DataFrame:
    return events.filter("correlation_id IS NOT NULL")


def event_position() -> Column:
    """Return an event's sort key within its workflow as a comparable struct."""
    return F.struct(*EVENT_ORDER)


def completion_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return WorkflowComplete events as `ending` structs of position, error and `extra_columns`."""
    completions = with_payload_fields(
        filter_by_values(correlated_events(events), event_type="WorkflowComplete"),
        "error",
    )
    completion_struct = F.struct(event_position().alias("at"), "error", *extra_columns)
    return completions.select("correlation_id", completion_struct.alias("ending"))


def with_completion(workflows: DataFrame, completions: DataFrame) -> DataFrame:
    """Add `ending`: each workflow's first completion after its `start` position, or null."""
    join_keys = ["correlation_id"]
    first_completions = (
        join_lookup(
            completions, workflows.select(*join_keys, "start"), join_keys, "inner"
        )
        .filter("ending.at > start")
        .groupBy(join_keys)
        .agg(F.min("ending").alias("ending"))
    )
    return workflows.join(first_completions, join_keys, "left")


def run_status(has_later_events: Column) -> Column:
    """Derive a started run's status from its `ending` and whether any event follows its start."""
    return (
        F.when(F.isnotnull("ending.error"), "failed")
        .when(F.isnotnull("ending"), "completed")
        .when(has_later_events, "in_progress")
        .otherwise("started")
    )


def _starts(events: DataFrame) -> DataFrame:
    start_events = filter_by_values(
        correlated_events(events), event_type="WorkflowStarted"
    )
    start_struct = F.struct(
        event_position().alias("start"), "event_id", "workspace_id", "workflow_type"
    )
    return (
        with_payload_fields(start_events, "workspace_id", "workflow_type")
        .groupBy("correlation_id")
        .agg(F.min(start_struct).alias("first"))
        .select("correlation_id", "first.*")
    )


def _to_history_rows(
    runs: DataFrame, has_later_events: Column, *extra_columns: Column | str
) -> DataFrame:
    return runs.select(
        F.col("correlation_id").alias("workflow_id"),
        "workspace_id",
        F.coalesce("workflow_type", F.lit("unknown")).alias("workflow_type"),
        F.col("event_id").alias("trigger_event_id"),
        run_status(has_later_events).alias("status"),
        *extra_columns,
        F.col("start.timestamp").alias("started_at"),
        F.col("ending.at.timestamp").alias("completed_at"),
        F.col("ending.error").alias("error_message"),
    )


def logged_runs(events: DataFrame) -> DataFrame:
    """Return one row per logged run, using the workflow history columns but omitting steps."""
    last_positions = (
        correlated_events(events)
        .groupBy("correlation_id")
        .agg(F.max(event_position()).alias("last"))
    )
    runs = with_completion(materialize(_starts(events)), completion_events(events))
    return _to_history_rows(
        runs.join(last_positions, "correlation_id"), F.expr("last > start")
    )


def build_workflow_history(events: DataFrame) -> DataFrame:
    """Return each logged run with its ordered steps and its completion payload as `result`."""
    runs = materialize(
        with_completion(
            materialize(_starts(events)), completion_events(events, "event_data")
        )
    )
    run_bounds = runs.selectExpr("correlation_id", "start", "ending.at AS end")
    steps, step_count = materialize_and_count(
        correlated_events(events)
        .join(run_bounds, "correlation_id")
        .filter(
            (event_position() >= F.col("start"))
            & (F.isnull("end") | (event_position() <= F.col("end")))
        )
        .selectExpr("correlation_id", *EVENT_ORDER, "event_type AS steps")
    )
    step_lists = collect_ordered_lists(
        steps, "correlation_id", EVENT_ORDER, "steps", step_count
    )
    result = F.col("ending.event_data").alias("result")
    return _to_history_rows(
        runs.join(step_lists, "correlation_id"), F.size("steps") > 1, "steps", result
    )


def reconcile_workflows(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return runs that are missing from the log or the history, or whose statuses differ."""
    starts = (
        filter_by_values(correlated_events(events), event_type="WorkflowStarted")
        .groupBy("correlation_id")
        .agg(F.min(event_position()).alias("start"))
    )
    log_statuses = with_completion(starts, completion_events(events)).select(
        F.col("correlation_id").alias("workflow_id"),
        F.when(F.isnull("ending"), "open")
        .otherwise(run_status(F.lit(True)))
        .alias("log_status"),
    )
    history_status = F.col("history_status")
    statuses_match = F.when(
        F.col("log_status") == "open", history_status.isin(*OPEN_STATUSES)
    ).otherwise(history_status == F.col("log_status"))
    finding = (
        F.when(history_status.isNull(), "missing_in_history")
        .when(F.isnull("log_status"), "missing_in_log")
        .when(~statuses_match, "status_differs")
    )
    return (
        history.selectExpr("workflow_id", "status AS history_status")
        .join(log_statuses, "workflow_id", "full")
        .select("workflow_id", finding.alias("finding"), "history_status", "log_status")
        .filter("finding IS NOT NULL")
    )


def with_trigger(history: DataFrame, events: DataFrame, *columns: str) -> DataFrame:
    """Add a `trigger` struct of `columns` from each run's trigger event, or null if not logged."""
    triggers = events.select(
        F.col("event_id").alias("_event"), F.struct(*columns).alias("trigger")
    )
    join_condition = lower_hex("trigger_event_id") == F.col("_event")
    return history.join(triggers, join_condition, "left").drop("_event")


def workflow_triggers(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run with its trigger event and the latency from trigger to start."""
    return with_trigger(history, events, "event_type", "platform", "timestamp").select(
        "workflow_id",
        "status",
        "trigger_event_id",
        F.isnotnull("trigger").alias("trigger_found"),
        F.col("trigger.event_type").alias("trigger_type"),
        F.col("trigger.platform").alias("trigger_platform"),
        F.col("trigger.timestamp").alias("triggered_at"),
        micros_between("trigger.timestamp", "started_at").alias("reaction_micros"),
    )


def workflow_outcomes(
    history: DataFrame, now: datetime, stuck_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute failure rate, stuck runs and exact median and p95 duration per type and week.

    Spark's exact percentile holds a whole group in one task's memory, and there are few groups.
    Instead, durations are ranked in slices and filtered to the median and p95 ranks.
    """
    group_keys = ["workflow_type", "week_start"]
    duration_micros = micros_between("started_at", "completed_at")
    runs = history.withColumns(
        {
            "week_start": utc_week("started_at"),
            "is_open": F.col("status").isin(*OPEN_STATUSES),
            "duration": F.when(
                (F.col("status") == "completed") & (duration_micros >= 0),
                duration_micros,
            ),
        }
    )
    started_before_cutoff = F.col("started_at") < timestamp_literal(
        as_utc(now) - stuck_after
    )
    counts = stage(
        runs.groupBy(group_keys).agg(
            F.count("*").alias("run_count"),
            F.expr("count_if(status = 'completed')").alias("completed_runs"),
            F.expr("count_if(status = 'failed')").alias("failed_runs"),
            F.count_if("is_open").alias("open_runs"),
            F.count_if(F.col("is_open") & started_before_cutoff).alias("stuck_runs"),
            F.expr("(count(duration) + 1) div 2").alias("median_rank"),
            F.expr("(95 * count(duration) + 99) div 100").alias("p95_rank"),
        )
    )
    durations = runs.filter("duration IS NOT NULL").select(
        *group_keys, "duration", "id"
    )
    percentiles = (
        with_running_aggregates(
            durations, group_keys, ["duration", "id"], rank=row_number()
        )
        .join(counts.select(*group_keys, "median_rank", "p95_rank"), group_keys)
        .filter("rank IN (median_rank, p95_rank)")
        .groupBy(group_keys)
        .agg(
            F.min("duration").alias("median_micros"),
            F.max("duration").alias("p95_micros"),
        )
    )
    failure_rate = F.expr("try_divide(failed_runs, completed_runs + failed_runs)")
    return (
        counts.drop("median_rank", "p95_rank")
        .withColumn("failure_rate", failure_rate)
        .join(percentiles, group_keys, "left")
    )


def _exact_mean(integer_column: str) -> Column:
    """Compute the mean using a decimal sum, which avoids overflow and row-order dependence."""
    total = F.sum(F.col(integer_column).cast("decimal(20,0)")).cast("double")
    return F.try_divide(total, F.count(integer_column))


def workflow_step_statistics(history: DataFrame) -> DataFrame:
    """Aggregate attempts, failures and durations by workflow type and step name."""
    steps = extract_element_fields("steps", ["name", "status", "duration_ms"])
    duration_ms = F.col("step.duration_ms")
    attempts = (
        history.select("id", "workflow_type", F.explode(steps).alias("step"))
        .filter("step.name IS NOT NULL")
        .withColumn(
            "millis",
            F.when(duration_ms.rlike(r"^\d{1,12}\z"), duration_ms.cast("long")),
        )
    )
    return attempts.groupBy("workflow_type", F.col("step.name").alias("step_name")).agg(
        F.count("*").alias("attempts"),
        F.count_distinct("id").alias("run_count"),
        F.expr("count_if(step.status = 'failed')").alias("failed_attempts"),
        _exact_mean("millis").alias("mean_duration_ms"),
        F.max("millis").alias("max_duration_ms"),
    )


def platform_handoffs(events: DataFrame) -> DataFrame:
    """Compute the count and latency of workflow handoffs between each pair of platforms."""
    steps = correlated_events(events).select("correlation_id", *EVENT_ORDER, "platform")
    previous_event = preceding_max(F.struct(*EVENT_ORDER, "platform"))
    return (
        with_running_aggregates(
            steps, ["correlation_id"], EVENT_ORDER, previous=previous_event
        )
        .filter("previous.platform != platform")
        .withColumn("wait", micros_between("previous.timestamp", "timestamp"))
        .groupBy(
            F.col("previous.platform").alias("from_platform"),
            F.col("platform").alias("to_platform"),
        )
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("correlation_id").alias("workflow_count"),
            (_exact_mean("wait") / MICROS_PER_SECOND).alias("mean_wait_seconds"),
            (F.max("wait") / MICROS_PER_SECOND).alias("max_wait_seconds"),
        )
    )
