"""Maintain the workspace configuration and workflow history tables and enforce their constraints.

Every job records the outcome of each request in the same commit as the table it changed. Reruns
skip requests that already have an outcome, which makes the jobs idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators import merging, statements, timeline
from auditlake.operators.change_requests import parse_requests, requests_on
from auditlake.operators.joins import join_lookup, semi_join
from auditlake.operators.ordering import assign_ids, get_max_id
from auditlake.schemas import (
    AUDIT_EVENTS,
    CASCADING_TABLES,
    WORKFLOW_HISTORY,
    WORKSPACES,
    Table,
)
from auditlake.session import run_concurrently, materialize, materialize_and_count
from auditlake.sources.store import Snapshot, Store, Transaction
from auditlake.sources.tables import table_path

OUTCOMES_TABLE = "change_outcomes"
"""One row per request: its `outcome`, the rejection `reason` and the inserted row id, if any."""


def bootstrap_tables(store: Store, data_dir: str, *tables: Table) -> Store:
    """Initialize `tables` from `data_dir`, unless they already exist in the store."""
    with store.transaction() as pending:
        for table in tables:
            pending.attach(table.name, table_path(data_dir, table), table.schema)
    return store


def last_id(pending: Transaction, table: Table) -> int:
    """Return the highest id ever assigned in the table. Ids of deleted rows are not reused."""
    if f"{table.name}.last_id" not in pending.marks:
        set_last_id(pending, table, get_max_id(pending.read(table.name)))
    return pending.marks[f"{table.name}.last_id"]


def set_last_id(pending: Transaction, table: Table, value: int) -> None:
    pending.marks[f"{table.name}.last_id"] = value


def with_row_ids(pending: Transaction, table: Table, parsed: DataFrame) -> DataFrame:
    """Assign ids from the table's sequence to the inserts in `parsed`."""
    requests_with_ids, new_last_id = merging.with_row_ids(
        parsed, last_id(pending, table)
    )
    set_last_id(pending, table, new_last_id)
    return requests_with_ids


def get_unprocessed_requests(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the requests that have no recorded outcome yet."""
    return requests.join(
        snapshot.read(OUTCOMES_TABLE, "change_id long"), "change_id", "left_anti"
    )


def record_outcomes(pending: Transaction, requests: DataFrame) -> None:
    """Append `requests` to the outcomes table. Requires `outcome`, `fault` and `id` columns."""
    outcomes = requests.selectExpr(
        "change_id",
        "statement_id",
        "requested_at",
        "target_table",
        "change_kind",
        "workspace_id",
        "outcome",
        "fault AS reason",
        "if(outcome = 'inserted', id, NULL) AS row_id",
    )
    pending.append(OUTCOMES_TABLE, outcomes)


def merge_requests(
    pending: Transaction, table: Table, requests: DataFrame, *kinds: str
) -> None:
    """Apply each request on `table` independently, in request order.

    For workspaces, only updates are supported: see `insert_workspaces` and `delete_workspaces`.
    """
    if table is WORKSPACES and kinds != ("update",):
        raise ValueError("Workspaces are inserted and deleted by whole statements")
    stored = pending.read(table.name)
    previous_last_id = last_id(pending, table)
    # Requests may not reference ids assigned by this merge, since no caller could have known them.
    parsed = parse_requests(
        get_unprocessed_requests(pending, requests_on(requests, table, *kinds)), table
    )
    parsed = parsed.withColumn(
        "rule_id", F.when(F.col("rule_id") <= previous_last_id, F.col("rule_id"))
    )
    if table.has_parent:
        parsed = merging.with_orphan_flag(parsed, pending.read(WORKSPACES.name))
    resolved = merging.resolve_requests(
        table, with_row_ids(pending, table, parsed), stored
    )
    _write_resolved(pending, table, stored, resolved)


def _write_resolved(
    pending: Transaction, table: Table, stored: DataFrame, resolved: DataFrame
) -> None:
    changed = merging.changed_rows(table, stored, resolved)
    run_concurrently(
        pending.spark,
        lambda: pending.upsert(table.name, changed, table.key, removed="is_removed"),
        lambda: record_outcomes(pending, resolved.filter("target_table IS NOT NULL")),
    )


def insert_workspaces(pending: Transaction, requests: DataFrame) -> None:
    """Run the workspace insert statements in order. Each statement is atomic."""
    inserts = get_unprocessed_requests(
        pending, requests_on(requests, WORKSPACES, "insert")
    )
    parsed = materialize(parse_requests(inserts, WORKSPACES))
    failed = statements.failed_inserts(
        parsed, pending.read(WORKSPACES.name), WORKSPACES.key
    )
    accepted, count = materialize_and_count(
        parsed.join(failed, "statement_id", "left_anti")
    )

    previous_last_id = last_id(pending, WORKSPACES)
    set_last_id(pending, WORKSPACES, previous_last_id + count)
    requested_at = F.col("requested_at")
    inserted = assign_ids(
        accepted, previous_last_id, ["statement_id", "change_id"], count
    ).withColumns(
        {
            "created_at": requested_at,
            "updated_at": requested_at,
            "outcome": F.lit("inserted"),
        }
    )
    rejected = parsed.join(failed, "statement_id").withColumns(
        {"fault": F.col("reason"), "outcome": F.lit("failed")}
    )
    run_concurrently(
        pending.spark,
        lambda: pending.upsert(WORKSPACES.name, inserted, WORKSPACES.key),
        lambda: record_outcomes(
            pending, inserted.unionByName(rejected, allowMissingColumns=True)
        ),
    )


def delete_workspaces(pending: Transaction, requests: DataFrame) -> None:
    """Delete workspaces, cascading to their integrations, subscriptions and rules.

    A statement that targets a workspace with workflow history is 'blocked' and deletes nothing.
    """
    deletes = materialize(
        get_unprocessed_requests(
            pending, statements.workspace_delete_requests(requests)
        )
    )
    evaluated = materialize(
        statements.evaluate_deletes(deletes, pending.read(WORKFLOW_HISTORY.name))
    )
    existing = pending.read(WORKSPACES.name).select("id", "workspace_id")
    outcome = "CASE WHEN is_blocked THEN 'blocked' WHEN id IS NULL THEN 'absent' ELSE 'deleted' END"
    outcomes = (
        deletes.join(evaluated, ["statement_id", "workspace_id"])
        .join(existing, "workspace_id", "left")
        .withColumn("outcome", F.expr(outcome))
        .withColumn("fault", F.when(F.col("history_rows") > 0, "has workflow history"))
    )

    def delete_from(table: Table) -> None:
        last_id(pending, table)
        rows_to_delete = semi_join(
            pending.read(table.name),
            evaluated.filter("NOT is_blocked"),
            ["workspace_id"],
        )
        pending.delete(table.name, rows_to_delete, table.key)

    run_concurrently(
        pending.spark,
        lambda: record_outcomes(pending, outcomes),
        *(partial(delete_from, table) for table in (WORKSPACES, *CASCADING_TABLES)),
    )


def reject_mutations(
    pending: Transaction, requests: DataFrame, events: DataFrame
) -> None:
    """Record the outcome of each update or delete on the audit log without applying it."""
    mutations = get_unprocessed_requests(
        pending, requests_on(requests, AUDIT_EVENTS, "update", "delete")
    )
    evaluated = statements.evaluate_mutations(mutations, events)
    outcomes = join_lookup(mutations, evaluated, ["statement_id"], "inner").selectExpr(
        "*",
        "error_message AS fault",
        "string(NULL) AS workspace_id",
        "bigint(NULL) AS id",
    )
    record_outcomes(pending, outcomes)


def apply_in_time_order(
    pending: Transaction, requests: DataFrame
) -> dict[str, DataFrame]:
    """Apply the requests on workspaces and on any of their child tables that exist in the store.

    Returns each table's row version history, keyed by table name. A table that no request can
    affect is neither merged nor written.
    """
    tables = [
        WORKSPACES,
        *(table for table in CASCADING_TABLES if pending.has(table.name)),
    ]
    stored = {table.name: pending.read(table.name) for table in tables}
    requests, delete_count, *request_counts = materialize_and_count(
        get_unprocessed_requests(pending, requests),
        f"target_table = '{WORKSPACES.name}' AND change_kind = 'delete'",
        *(f"target_table = '{name}'" for name in stored),
    )
    counts_by_table, workspaces, workspace_changes = (
        dict(zip(stored, request_counts)),
        stored[WORKSPACES.name],
        None,
    )
    if counts_by_table[WORKSPACES.name]:
        history = pending.read(WORKFLOW_HISTORY.name)
        parsed = timeline.parse_workspace_requests(requests, workspaces, history)
        requests_with_ids = with_row_ids(pending, WORKSPACES, parsed)
        workspace_changes = merging.resolve_requests(
            WORKSPACES, requests_with_ids, workspaces
        )

    def resolve_child(table: Table) -> DataFrame:
        child_requests = timeline.parse_child_requests(
            table, requests, workspaces, workspace_changes
        )
        child_requests = with_row_ids(pending, table, child_requests)
        if delete_count:
            child_requests = timeline.with_cascaded_deletes(
                table, child_requests, stored[table.name], workspace_changes
            )
        return merging.resolve_requests(table, child_requests, stored[table.name])

    def apply_changes(table: Table) -> DataFrame:
        if not counts_by_table[table.name] and not delete_count:
            return merging.unchanged_row_versions(table, stored[table.name])
        resolved = workspace_changes if table is WORKSPACES else resolve_child(table)
        versions, _ = run_concurrently(
            pending.spark,
            lambda: merging.row_versions(table, stored[table.name], resolved),
            lambda: _write_resolved(pending, table, stored[table.name], resolved),
        )
        return versions

    return dict(
        zip(
            stored,
            run_concurrently(
                pending.spark, *(partial(apply_changes, t) for t in tables)
            ),
        )
    )
