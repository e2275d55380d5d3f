"""Batch and streaming plans for tracking workflows and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.jobs.history import upsert_history
from auditlake.operators import lineage, workflows
from auditlake.operators.filters import filter_by_values
from auditlake.plans.common import create_empty_store, now, create_store_with_tables
from auditlake.schemas import AUDIT_EVENTS, WORKFLOW_HISTORY, WORKSPACES
from auditlake.sources.tables import scan_table, scan_tables
from auditlake.streaming import bursts, deadlines, tracker
from auditlake.streaming.replay import replay
from auditlake.vocabulary import AUDIT_TYPES


def build_workflow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each workflow run's steps, timestamps and outcome from the audit log alone."""
    return workflows.build_workflow_history(scan_table(spark, data_dir, AUDIT_EVENTS))


def upsert_workflow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert workflow history from the audit log and return each run with its merge action."""
    store = create_store_with_tables(spark, data_dir, WORKSPACES, WORKFLOW_HISTORY)
    with store.transaction() as txn:
        merge_actions = upsert_history(
            txn, scan_table(spark, data_dir, AUDIT_EVENTS), now(spark)
        )
    return (
        store.read(WORKFLOW_HISTORY.name)
        .drop("id", "steps", "result", "created_at")
        .join(merge_actions, "workflow_id", "left")
        .fillna("kept", ["merge_action"])
    )


def reconcile_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs with discrepancies between the audit log and the workflow history."""
    tables = scan_tables(spark, data_dir, AUDIT_EVENTS, WORKFLOW_HISTORY)
    return workflows.reconcile_workflows(*tables)


def workflow_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's trigger event and the latency from trigger to start."""
    tables = scan_tables(spark, data_dir, WORKFLOW_HISTORY, AUDIT_EVENTS)
    return workflows.workflow_triggers(*tables)


def workflow_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run's lineage to its root run, detecting cycles."""
    return lineage.workflow_lineage(
        *scan_tables(spark, data_dir, WORKFLOW_HISTORY, AUDIT_EVENTS)
    )


def workflow_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly reliability and duration statistics per workflow type."""
    return workflows.workflow_outcomes(
        scan_table(spark, data_dir, WORKFLOW_HISTORY), now(spark)
    )


def workflow_step_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report step durations and failures per workflow type."""
    return workflows.workflow_step_statistics(
        scan_table(spark, data_dir, WORKFLOW_HISTORY)
    )


def platform_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workflow handoff latency between platforms."""
    return workflows.platform_handoffs(scan_table(spark, data_dir, AUDIT_EVENTS))


def stream_workflow_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log through the workflow tracker and return each workflow's latest state."""
    store = create_empty_store(spark)
    events = scan_table(spark, data_dir, AUDIT_EVENTS)
    replay(
        events,
        "created_at",
        lambda stream: tracker.start_workflow_tracker(stream, store),
    )
    return tracker.workflow_states(store.snapshot())


def stream_violation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream violation events and return one-hour windows in which a workspace had five or more."""
    store = create_empty_store(spark)
    events = filter_by_values(
        scan_table(spark, data_dir, AUDIT_EVENTS), event_type="ViolationFound"
    )
    replay(
        events,
        "created_at",
        lambda stream: bursts.start_violation_alerts(stream, store),
    )
    return store.read(bursts.ALERTS)


def stream_audit_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream audit lifecycle events and classify audits as completed within an hour or overdue."""
    store = create_empty_store(spark)
    events = filter_by_values(
        scan_table(spark, data_dir, AUDIT_EVENTS), event_type=AUDIT_TYPES
    )
    replay(
        events,
        "created_at",
        lambda stream: deadlines.start_audit_deadlines(stream, store),
    )
    return store.read(deadlines.AUDITS)
