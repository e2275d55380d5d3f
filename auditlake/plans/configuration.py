"""Plans that apply change requests to the workspace configuration and the workflow history."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.jobs import configuration
from auditlake.jobs.configuration import OUTCOMES_TABLE
from auditlake.operators import constraints, merging, statements, timeline
from auditlake.operators.change_requests import with_requested_key
from auditlake.operators.filters import filter_by_values
from auditlake.plans.common import create_store_with_tables
from auditlake.schemas import (
    AUTOMATION_RULES,
    CASCADING_TABLES,
    CHANGE_REQUESTS,
    EVENT_SUBSCRIPTIONS,
    PLATFORM_INTEGRATIONS,
    STORED_TABLES,
    WORKFLOW_HISTORY,
    WORKSPACES,
    Table,
)
from auditlake.session import run_concurrently
from auditlake.sources.store import Snapshot
from auditlake.sources.tables import scan_table, scan_tables
from auditlake.streaming.changes import start_change_merge
from auditlake.streaming.replay import replay


def insert_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each workspace insert statement atomically and return the inserted workspaces."""
    store = create_store_with_tables(spark, data_dir, WORKSPACES)
    with store.transaction() as txn:
        configuration.insert_workspaces(
            txn, scan_table(spark, data_dir, CHANGE_REQUESTS)
        )
    return _with_inserting_request(store.snapshot(), WORKSPACES).filter(
        "change_id IS NOT NULL"
    )


def update_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the workspace updates and return every workspace with its count of applied updates."""
    snapshot = _merge(spark, data_dir, WORKSPACES, "update")
    update_counts = (
        filter_by_values(snapshot.read(OUTCOMES_TABLE), outcome="updated")
        .groupBy("workspace_id")
        .agg(F.count("*").alias("updates_applied"))
    )
    return (
        snapshot.read(WORKSPACES.name)
        .join(update_counts, "workspace_id", "left")
        .select(
            *WORKSPACES.columns,
            F.zeroifnull("updates_applied").alias("updates_applied"),
        )
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workspace delete statements and return the rows left in the four affected tables."""
    tables = (WORKSPACES, *CASCADING_TABLES)
    store = create_store_with_tables(spark, data_dir, *tables, WORKFLOW_HISTORY)
    with store.transaction() as txn:
        configuration.delete_workspaces(
            txn, scan_table(spark, data_dir, CHANGE_REQUESTS)
        )
    snapshot = store.snapshot()
    remaining_rows = (
        snapshot.read(table.name).select(
            F.lit(table.name).alias("table_name"), "id", "workspace_id"
        )
        for table in tables
    )
    return reduce(DataFrame.union, remaining_rows)


def blocked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete statements that workflow history would block, per workspace."""
    requests, history = scan_tables(spark, data_dir, CHANGE_REQUESTS, WORKFLOW_HISTORY)
    evaluated_deletes = statements.evaluate_deletes(
        statements.workspace_delete_requests(requests), history
    )
    return evaluated_deletes.filter("is_blocked").drop("is_blocked")


def merge_integrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge platform integration change requests in one batch and return the resulting table."""
    return _with_is_new(
        _merge(spark, data_dir, PLATFORM_INTEGRATIONS), PLATFORM_INTEGRATIONS
    )


def merge_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge subscription change requests as a stream and return the resulting table."""
    store = create_store_with_tables(spark, data_dir, WORKSPACES, EVENT_SUBSCRIPTIONS)
    requests = scan_table(spark, data_dir, CHANGE_REQUESTS)
    replay(
        filter_by_values(requests, target_table=EVENT_SUBSCRIPTIONS.name),
        "requested_at",
        lambda stream: start_change_merge(stream, store, EVENT_SUBSCRIPTIONS),
    )
    return _with_is_new(store.snapshot(), EVENT_SUBSCRIPTIONS)


def merge_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge automation rule change requests and return each resulting rule with its origin."""
    rules = _with_inserting_request(
        _merge(spark, data_dir, AUTOMATION_RULES), AUTOMATION_RULES
    )
    return rules.selectExpr(
        "if(change_id IS NULL, 'stored', 'inserted') AS origin",
        "coalesce(change_id, id) AS origin_id",
        *AUTOMATION_RULES.columns,
    )


def insert_workflow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the reported runs into the workflow history and return each request's outcome."""
    snapshot = _merge(spark, data_dir, WORKFLOW_HISTORY, "insert")
    outcomes = snapshot.read(OUTCOMES_TABLE).selectExpr(
        "change_id", "outcome", "row_id AS id"
    )
    columns = (
        "workflow_id",
        "workspace_id",
        "status",
        "started_at",
        "completed_at",
        "created_at",
    )
    inserted = outcomes.join(snapshot.read(WORKFLOW_HISTORY.name), "id")
    return inserted.unionByName(
        outcomes.filter("id IS NULL"), allowMissingColumns=True
    ).select("change_id", "outcome", *columns)


def workspace_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each workspace's version history, with validity intervals, from the change requests."""
    requests, workspaces, history = scan_tables(
        spark, data_dir, CHANGE_REQUESTS, WORKSPACES, WORKFLOW_HISTORY
    )
    changes = timeline.workspace_changes(requests, workspaces, history)
    versions = merging.row_versions(WORKSPACES, workspaces, changes)
    return versions.select(*WORKSPACES.columns, *timeline.VALIDITY_COLUMNS)


def configuration_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each integration, subscription and rule, and why it ended."""
    requests, workspaces, history = scan_tables(
        spark, data_dir, CHANGE_REQUESTS, WORKSPACES, WORKFLOW_HISTORY
    )
    changes = timeline.workspace_changes(requests, workspaces, history)

    def build_versions(table: Table) -> DataFrame:
        stored_rows = scan_table(spark, data_dir, table)
        timestamp_column = (
            "updated_at" if "updated_at" in table.columns else "created_at"
        )
        return timeline.child_versions(
            table, stored_rows, requests, workspaces, changes
        ).withColumns(
            {
                "table_name": F.lit(table.name),
                "origin": F.expr("if(inserted_by IS NULL, 'stored', 'inserted')"),
                "origin_id": F.coalesce("inserted_by", "id"),
                "valid_from": F.coalesce("valid_from", timestamp_column),
            }
        )

    table_versions = run_concurrently(
        spark, *(partial(build_versions, table) for table in CASCADING_TABLES)
    )
    metadata_columns = [
        "table_name",
        "origin",
        "origin_id",
        "version",
        *timeline.VALIDITY_COLUMNS,
        "ended_by",
    ]
    shared_columns = ["workspace_id", "enabled", "platform", "event_type"]
    table_specific_columns = [
        f.name
        for table in CASCADING_TABLES
        for f in table.writable
        if f.name not in shared_columns
    ]
    all_versions = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_versions
    )
    return all_versions.select(
        *metadata_columns, *shared_columns, *table_specific_columns
    )


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insert requests that reference a nonexistent workspace."""
    requests, workspaces = scan_tables(spark, data_dir, CHANGE_REQUESTS, WORKSPACES)
    child_tables = [table.name for table in STORED_TABLES if table.has_parent]
    inserts = filter_by_values(
        requests, change_kind="insert", target_table=child_tables
    )
    orphans = constraints.find_orphans(
        with_requested_key(inserts, "workspace_id"), workspaces
    )
    return orphans.select("change_id", "target_table", "workspace_id").distinct()


def _merge(spark: SparkSession, data_dir: str, table: Table, *kinds: str) -> Snapshot:
    store = create_store_with_tables(spark, data_dir, WORKSPACES, table)
    requests = scan_table(spark, data_dir, CHANGE_REQUESTS)
    with store.transaction() as txn:
        configuration.merge_requests(txn, table, requests, *kinds)
    return store.snapshot()


def _with_inserting_request(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return the table with the `change_id` of the request that inserted each row, if any."""
    inserts = filter_by_values(
        snapshot.read(OUTCOMES_TABLE), target_table=table.name, outcome="inserted"
    )
    origins = inserts.selectExpr("row_id AS id", "change_id")
    return snapshot.read(table.name).join(origins, "id", "left")


def _with_is_new(snapshot: Snapshot, table: Table) -> DataFrame:
    df = _with_inserting_request(snapshot, table)
    return df.selectExpr(*table.columns, "change_id IS NOT NULL AS is_new")
