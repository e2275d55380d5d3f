"""Bulk audit lookups, implemented as joins against a table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import micros_between
from auditlake.functions.uuids import lower_hex
from auditlake.operators.filters import filter_by_values
from auditlake.operators.joins import (
    fan_out_join,
    join_lookup,
    semi_join,
    numbered_range_join,
    range_join,
    bloom_filter,
)
from auditlake.operators.ordering import (
    preceding_max,
    with_running_aggregates,
    row_number,
)
from auditlake.operators.payloads import with_payload_fields
from auditlake.session import materialize_and_count
from auditlake.vocabulary import OPEN_STATUSES

REQUEST_BOUNDS = ("from_time", "to_time")
EVENT_ORDER = ("timestamp", "id")

_EVENT_COLUMNS = ("event_id", "event_type", "platform", "timestamp")


def filter_requests_by_kind(
    requests: DataFrame, kind: str, value_alias: str
) -> DataFrame:
    """Return the requests of one kind, with `lookup_value` renamed to `value_alias`."""
    return filter_by_values(requests, lookup_kind=kind).select(
        "request_id", F.col("lookup_value").alias(value_alias), *REQUEST_BOUNDS
    )


def events_by_id(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per event request, with the matching event if any. Ids are case-insensitive.

    The log is prefiltered with a semi join, for which Spark can broadcast a short list of ids.
    The outer join alone would shuffle every payload.
    """
    join_keys = ["event_id"]
    event_requests = filter_requests_by_kind(requests, "event", *join_keys).withColumn(
        "event_id", lower_hex("event_id")
    )
    matched_events = semi_join(events, event_requests, join_keys).select(
        *join_keys, F.struct(*_EVENT_COLUMNS, "event_data").alias("event")
    )
    return join_lookup(event_requests, matched_events, join_keys, "left").selectExpr(
        "request_id", "event IS NOT NULL AS is_found", "event.*"
    )


def correlation_trail(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return each requested workflow's ordered events, with the time since the previous step.

    Each trail is numbered only once, even if several requests refer to it.
    """
    join_keys = ["correlation_id"]
    trail_requests = filter_requests_by_kind(
        requests, "correlation", "correlation_id"
    ).select("request_id", *join_keys)
    steps, step_count = materialize_and_count(
        semi_join(
            events.select(*join_keys, "id", *_EVENT_COLUMNS), trail_requests, join_keys
        )
    )
    trail = with_running_aggregates(
        steps,
        join_keys,
        EVENT_ORDER,
        row_count=step_count,
        step_number=row_number(),
        previous_at=preceding_max(F.col("timestamp")),
    )
    return fan_out_join(trail, trail_requests, join_keys, by="request_id").select(
        "request_id",
        "step_number",
        "correlation_id",
        *_EVENT_COLUMNS,
        micros_between("previous_at", "timestamp").alias("micros_since_previous"),
    )


def user_trail(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return each requested user's events within the request's time range, numbered in order."""
    user_requests = filter_requests_by_kind(requests, "user", "user_id")
    events = bloom_filter(
        events.filter("user_id IS NOT NULL"), user_requests, "user_id"
    )
    actions = with_payload_fields(events, "workspace_id").select(
        "user_id", "id", *_EVENT_COLUMNS, "workspace_id"
    )
    trail = numbered_range_join(
        user_requests, actions, ["user_id"], REQUEST_BOUNDS, EVENT_ORDER
    )
    return trail.selectExpr(
        "request_id",
        "range_position AS step_number",
        "user_id",
        *_EVENT_COLUMNS,
        "workspace_id",
    )


def find_workspaces(requests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return the workspaces that match each request by id, owner or jurisdiction."""
    join_keys = ["lookup_kind", "lookup_value"]
    columns = ("workspace_id", "user_id", "name", "jurisdiction", "active")
    workspace_lookup = workspaces.selectExpr(
        "stack(3, 'workspace', workspace_id, 'user', user_id, 'jurisdiction', jurisdiction)"
        " AS (lookup_kind, lookup_value)",
        *columns,
    )
    workspace_requests = filter_by_values(
        requests, lookup_kind=["workspace", "user", "jurisdiction"]
    )
    matches = fan_out_join(
        workspace_requests, workspace_lookup, join_keys, by="workspace_id"
    )
    return matches.select("request_id", "lookup_kind", *columns)


def requested_workspaces(requests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return the workspaces referenced by any workspace request, including inactive ones."""
    requested_ids = (
        filter_requests_by_kind(requests, "workspace", "workspace_id")
        .select("workspace_id")
        .distinct()
    )
    return workspaces.join(requested_ids, "workspace_id", "left_semi")


def workspace_integrations(workspaces: DataFrame, integrations: DataFrame) -> DataFrame:
    """Return each workspace's integrations, or one null-padded row if it has none."""
    return (
        workspaces.select("workspace_id")
        .join(integrations, "workspace_id", "left")
        .selectExpr(
            "workspace_id",
            "id AS integration_id",
            "platform",
            "configuration",
            "last_sync",
        )
    )


def workspace_subscriptions(
    workspaces: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return each workspace's subscriptions, or one null-padded row if it has none."""
    return (
        workspaces.select("workspace_id")
        .join(subscriptions, "workspace_id", "left")
        .selectExpr(
            "workspace_id", "id AS subscription_id", "event_type", "platform", "filters"
        )
    )


def rules_by_priority(
    rules: DataFrame,
    workspace_id: str | None = None,
    event_type: str | None = None,
    enabled: bool | None = True,
) -> DataFrame:
    """Rank rules in execution order: by priority descending with nulls first, then by id.

    `rule_rank` is the rank within a workspace and event type, and `overall_rank` is the rank
    across all selected rules.
    """
    selected = filter_by_values(
        rules, workspace_id=workspace_id, event_type=event_type, enabled=enabled
    )
    columns = ("workspace_id", "event_type", "rule_name", "priority")
    selected = selected.selectExpr(
        "id AS rule_id", *columns, "-bigint(priority) AS _turn"
    )
    order_by = ["_turn", "rule_id"]
    rule_count = selected.count()
    globally_ranked = with_running_aggregates(
        selected, [], order_by, row_count=rule_count, overall_rank=row_number()
    )
    ranked = with_running_aggregates(
        globally_ranked,
        ["workspace_id", "event_type"],
        order_by,
        row_count=rule_count,
        rule_rank=row_number(),
    )
    return ranked.selectExpr(
        "rule_id", *columns, "int(rule_rank) AS rule_rank", "overall_rank"
    )


def find_workflows(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Look up runs by id, and a workspace's open or failed runs within a time range."""
    columns = (
        "workflow_id",
        "workspace_id",
        "workflow_type",
        "status",
        "started_at",
        "completed_at",
        "error_message",
    )
    by_id = filter_requests_by_kind(requests, "correlation", "workflow_id").join(
        history, "workflow_id"
    )
    by_workspace = range_join(
        filter_requests_by_kind(requests, "workspace", "workspace_id"),
        filter_by_values(history, status=[*OPEN_STATUSES, "failed"]).select(
            "id", *columns
        ),
        ["workspace_id"],
        REQUEST_BOUNDS,
        ("started_at", "id"),
    )
    return by_id.select("request_id", *columns).union(
        by_workspace.select("request_id", *columns)
    )


def latest_workflows(history: DataFrame, limit: int = 100) -> DataFrame:
    """Return the `limit` most recently started runs, breaking ties by ascending workflow id."""
    columns = ("workflow_id", "workspace_id", "workflow_type", "status", "started_at")
    order_by = ["_age", "workflow_id"]
    latest_runs = (
        history.selectExpr(*columns, "completed_at", "-unix_micros(started_at) AS _age")
        .orderBy(order_by)
        .limit(limit)
    )
    return with_running_aggregates(
        latest_runs, [], order_by, row_count=limit, recency_rank=row_number()
    ).selectExpr(*columns, "completed_at", "int(recency_rank) AS recency_rank")
