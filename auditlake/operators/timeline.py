"""Configuration history and point-in-time action planning.

Requests take effect at their `requested_at`, across all tables. A rule's workspace must therefore
exist at that time, and a workspace delete cascades to the child rows that exist at that time.
Each event is evaluated against the configuration in effect when the broker received it.

The atomic unit is the set of a statement's requests that share a timestamp. A time-based batch
boundary cannot split that set, so the result is the same in one batch or in many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators import merging, routing, statements
from auditlake.operators.change_requests import (
    REQUEST_ORDER,
    parse_requests,
    requests_on,
)
from auditlake.operators.conditions import (
    ConditionPaths,
    matches_predicates,
    with_predicates,
)
from auditlake.operators.filters import active_workspaces
from auditlake.operators.joins import join_lookup, semi_join, range_join
from auditlake.operators.ordering import (
    get_max_id,
    preceding_max,
    preceding_min,
    with_running_aggregates,
)
from auditlake.schemas import WORKSPACES, Table
from auditlake.session import (
    run_concurrently,
    materialize,
    materialize_and_count,
    stage,
)

VALIDITY_COLUMNS = ("valid_from", "valid_to")

_ARRIVAL_ORDER = ("received_at", "topic_offset")


def parse_workspace_requests(
    requests: DataFrame, workspaces: DataFrame, history: DataFrame
) -> DataFrame:
    """Parse workspace requests, setting `fault` on all those in a blocked or failed statement."""
    requests = requests.withColumn(
        "statement_id", F.struct("statement_id", "requested_at")
    )
    evaluated = statements.evaluate_deletes(
        statements.workspace_delete_requests(requests), history
    )
    blocked = evaluated.filter("is_blocked").select("statement_id").distinct()
    blocked = blocked.withColumn("reason", F.lit("blocked"))
    parsed = parse_requests(requests_on(requests, WORKSPACES), WORKSPACES)
    parsed, row_count = materialize_and_count(
        _mark_failed_requests(parsed, "delete", blocked)
    )

    # A delete makes a key reusable, so inserts conflict only if they follow the same delete.
    delete_order = F.when(
        F.expr("change_kind = 'delete' AND fault IS NULL"), F.struct(*REQUEST_ORDER)
    )
    inserts_and_deletes = parsed.filter("change_kind != 'update'")
    inserts = (
        with_running_aggregates(
            inserts_and_deletes,
            WORKSPACES.key,
            REQUEST_ORDER,
            row_count=row_count,
            last=preceding_max(delete_order),
        )
        .filter("change_kind = 'insert'")
        .withColumn("freed_by", F.expr("coalesce(string(last.change_id), '')"))
    )
    existing = workspaces.withColumn("freed_by", F.lit(""))
    key_cols = [*WORKSPACES.key, "freed_by"]
    failed = statements.failed_inserts(inserts, existing, key_cols, REQUEST_ORDER)
    evaluated = _mark_failed_requests(parsed, "insert", failed)
    return evaluated.withColumn("statement_id", F.col("statement_id.statement_id"))


def _mark_failed_requests(
    parsed: DataFrame, change_kind: str, failed: DataFrame
) -> DataFrame:
    """Fill a null `fault` on `change_kind` requests with their failed statement's `reason`."""
    failed = failed.withColumn("change_kind", F.lit(change_kind))
    return (
        join_lookup(parsed, failed, ["statement_id", "change_kind"], "left")
        .withColumn("fault", F.coalesce("fault", "reason"))
        .drop("reason")
    )


def parse_child_requests(
    table: Table, requests: DataFrame, workspaces: DataFrame, changes: DataFrame | None
) -> DataFrame:
    """Parse requests on a child table and add `is_orphan` as of each request's timestamp."""
    parsed = parse_requests(requests_on(requests, table), table)
    if changes is None:
        return merging.with_orphan_flag(parsed, workspaces)
    existence_changes = changes.filter("outcome IN ('inserted', 'deleted')").selectExpr(
        "workspace_id", *REQUEST_ORDER, "outcome = 'inserted' AS _exists"
    )
    timeline, row_count = materialize_and_count(
        parsed.unionByName(existence_changes, allowMissingColumns=True)
    )
    last_state = preceding_max(
        F.when(F.isnotnull("_exists"), F.struct(*REQUEST_ORDER, "_exists"))
    )
    return (
        with_running_aggregates(
            timeline,
            ["workspace_id"],
            REQUEST_ORDER,
            row_count=row_count,
            _last=last_state,
        )
        .filter("_exists IS NULL")
        .join(
            workspaces.selectExpr("workspace_id", "true AS _stored"),
            "workspace_id",
            "left",
        )
        .withColumn("is_orphan", F.expr("NOT coalesce(_last._exists, _stored, false)"))
        .drop("_exists", "_last", "_stored")
    )


def with_cascaded_deletes(
    table: Table, requests_with_ids: DataFrame, existing: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add a cascading delete for each existing or requested row at its workspace's next deletion.

    The added deletes have no `target_table` because they were not explicitly requested.
    """
    key_cols = list(dict.fromkeys(["workspace_id", *table.key]))
    inserts = requests_with_ids.filter("change_kind = 'insert' AND fault IS NULL")
    deletions = changes.filter("outcome = 'deleted'").select(
        "workspace_id",
        *REQUEST_ORDER,
        F.struct(*REQUEST_ORDER, "change_kind").alias("_deletion"),
    )
    # Existing rows have a null request time, so they precede every request.
    child_rows = inserts.select(*key_cols, *REQUEST_ORDER).unionByName(
        existing.select(key_cols), True
    )
    timeline, row_count = materialize_and_count(
        semi_join(child_rows, deletions, ["workspace_id"]).unionByName(deletions, True)
    )
    order_cols = [*REQUEST_ORDER, *key_cols[1:]]
    next_deletion = preceding_min(F.col("_deletion"))
    with_next_deletion = with_running_aggregates(
        timeline,
        ["workspace_id"],
        order_cols,
        descending=True,
        row_count=row_count,
        _next=next_deletion,
    )
    cascaded = with_next_deletion.filter(
        "_deletion IS NULL AND _next IS NOT NULL"
    ).select(*key_cols, "_next.*")
    return requests_with_ids.unionByName(
        materialize(cascaded.distinct()), allowMissingColumns=True
    )


def workspace_changes(
    requests: DataFrame, workspaces: DataFrame, history: DataFrame
) -> DataFrame:
    """Resolve the outcome of each workspace request without modifying any table."""
    parsed = parse_workspace_requests(requests, workspaces, history)
    requests_with_ids, _ = merging.with_row_ids(parsed, get_max_id(workspaces))
    return merging.resolve_requests(WORKSPACES, requests_with_ids, workspaces)


def child_versions(
    table: Table,
    existing: DataFrame,
    requests: DataFrame,
    workspaces: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Build a child table's `row_versions` from its requests and the workspace `changes`.

    Requests cannot reference ids generated in this batch, since clients could not have known them.
    """
    max_id = get_max_id(existing)
    sanitized = requests.withColumn(
        "rule_id", F.when(F.col("rule_id") <= max_id, F.col("rule_id"))
    )
    requests_with_ids, _ = merging.with_row_ids(
        parse_child_requests(table, sanitized, workspaces, changes), max_id
    )
    all_requests = with_cascaded_deletes(table, requests_with_ids, existing, changes)
    return merging.row_versions(
        table, existing, merging.resolve_requests(table, all_requests, existing)
    )


def plan_point_in_time_actions(
    events: DataFrame, workspaces: DataFrame, rules: DataFrame, integrations: DataFrame
) -> DataFrame:
    """Plan ranked actions for `events` from workspace, rule and integration row versions.

    Only workspaces that the events route to are staged. Each later step is a range join, so the
    cost of a high-volume, frequently updated workspace is bounded by its actual matches.
    """

    def point_in_time_join(versions: DataFrame, df: DataFrame, *keys: str) -> DataFrame:
        return range_join(versions, df, keys, VALIDITY_COLUMNS, _ARRIVAL_ORDER).drop(
            *VALIDITY_COLUMNS
        )

    def stage_affected(versions: DataFrame) -> DataFrame:
        return stage(semi_join(versions, affected_workspaces, WORKSPACES.key))

    addresses = routing.explode_workspace_addresses(
        active_workspaces(workspaces), *VALIDITY_COLUMNS
    )
    affected_workspaces = stage(
        semi_join(addresses, routing.with_address(events), ["address"])
    )
    listeners, platforms = run_concurrently(
        events.sparkSession,
        lambda: stage_affected(
            routing.enabled_rules(rules, "priority", "actions", *VALIDITY_COLUMNS)
        ),
        lambda: stage_affected(
            routing.connected_platforms(integrations, *VALIDITY_COLUMNS)
        ),
    )
    distinct_addresses = affected_workspaces.select(
        "workspace_id", "address"
    ).distinct()
    paths = ConditionPaths(
        listeners.join(distinct_addresses, "workspace_id"), ["address", "event_type"]
    )
    keyed_events = routing.with_routing_fields(events, paths).select(
        "address", "event_id", "event_type", "paths", "fields", *_ARRIVAL_ORDER
    )
    matches = point_in_time_join(affected_workspaces, keyed_events, "address")
    candidates = point_in_time_join(
        with_predicates(listeners), matches, "workspace_id", "event_type"
    )
    fired_rules = candidates.filter(matches_predicates()).drop(
        "paths", "fields", "tests", "conditions"
    )
    actions = routing.explode_actions(routing.rank_fired_rules(fired_rules))
    return point_in_time_join(
        platforms, actions, "workspace_id", "action_platform"
    ).select(
        "event_id",
        "received_at",
        "workspace_id",
        "rule_id",
        "rule_rank",
        *routing.ACTION_COLUMNS,
    )
