"""Update the workflow history from the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import timestamp_literal
from auditlake.jobs.configuration import last_id, set_last_id
from auditlake.operators.constraints import apply_defaults
from auditlake.operators.filters import filter_by_values
from auditlake.operators.merging import with_orphan_flag
from auditlake.operators.ordering import assign_ids
from auditlake.operators.workflows import logged_runs
from auditlake.schemas import WORKFLOW_HISTORY, WORKSPACES
from auditlake.session import materialize_and_count
from auditlake.sources.store import Transaction
from auditlake.vocabulary import OPEN_STATUSES

ORPHANED_RUNS_TABLE = "orphaned_runs"

_COMPLETION_COLUMNS = ("status", "completed_at", "error_message")
_IS_NEW = "stored_status IS NULL AND NOT is_orphan"


def upsert_history(pending: Transaction, events: DataFrame, now: datetime) -> DataFrame:
    """Update open runs that the log shows as finished, and insert runs missing from the history.

    New runs of unknown workspaces are quarantined. Returns the `merge_action` of each changed run.
    """
    stored = pending.read(WORKFLOW_HISTORY.name)
    runs, new_count = materialize_and_count(
        with_orphan_flag(logged_runs(events), pending.read(WORKSPACES.name)).join(
            stored.selectExpr("workflow_id", "status AS stored_status"),
            "workflow_id",
            "left",
        ),
        _IS_NEW,
    )
    finished_runs = filter_by_values(runs, stored_status=OPEN_STATUSES).filter(
        "completed_at IS NOT NULL"
    )
    updates = stored.drop(*_COMPLETION_COLUMNS).join(
        finished_runs.select("workflow_id", *_COMPLETION_COLUMNS), "workflow_id"
    )

    previous_last_id = last_id(pending, WORKFLOW_HISTORY)
    set_last_id(pending, WORKFLOW_HISTORY, previous_last_id + new_count)
    inserts = assign_ids(
        runs.filter(_IS_NEW), previous_last_id, ["started_at", "workflow_id"], new_count
    )
    inserts = apply_defaults(
        inserts, WORKFLOW_HISTORY.fields, timestamp_literal(now)
    ).select(updates.columns)

    pending.upsert(WORKFLOW_HISTORY.name, updates.union(inserts), WORKFLOW_HISTORY.key)
    orphaned = runs.filter("stored_status IS NULL AND is_orphan")
    pending.replace(ORPHANED_RUNS_TABLE, orphaned.drop("stored_status", "is_orphan"))
    return finished_runs.selectExpr("workflow_id", "'updated' AS merge_action").union(
        runs.filter(_IS_NEW).select("workflow_id", F.lit("inserted"))
    )
