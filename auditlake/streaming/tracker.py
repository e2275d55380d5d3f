"""Track the current state of each workflow from events that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.workflows import (
    completion_events,
    correlated_events,
    event_position,
    run_status,
    with_completion,
)
from auditlake.session import stage
from auditlake.sources.store import Snapshot, Store, Transaction
from auditlake.streaming.runner import UNTIL_DRAINED, Schedule, start

WORKFLOW_STATES = "workflow_states"
COMPLETIONS = "workflow_completions"

_KEY = ["correlation_id"]


def start_workflow_tracker(
    events: DataFrame, store: Store, *, schedule: Schedule = UNTIL_DRAINED
) -> StreamingQuery:
    """Upsert the state of the workflows affected by each micro-batch of logged events.

    A workflow's state is one fixed-size row. A late-arriving start event can change which
    completion ends the run, so completions are stored in a separate table.
    """
    return start(events, store, "workflow_tracker", _upsert_workflow_states, schedule)


def workflow_states(snapshot: Snapshot) -> DataFrame:
    """Return one row per workflow with its status, start and end times, and latest event."""
    status = F.when(F.isnull("start"), "unstarted").otherwise(
        run_status(F.expr("last.at > start"))
    )
    return snapshot.read(WORKFLOW_STATES).select(
        "correlation_id",
        status.alias("status"),
        F.col("start.timestamp").alias("started_at"),
        F.col("ending.at.timestamp").alias("completed_at"),
        "event_count",
        F.col("last.event_type").alias("last_event_type"),
        F.col("last.at.timestamp").alias("last_event_at"),
    )


def _upsert_workflow_states(pending: Transaction, batch: DataFrame) -> None:
    event_states = correlated_events(batch).select(
        *_KEY,
        F.lit(1).alias("event_count"),
        F.when(F.col("event_type") == "WorkflowStarted", event_position()).alias(
            "start"
        ),
        F.struct(event_position().alias("at"), "event_type").alias("last"),
    )
    batch_states = merged_states = stage(_merge_states(event_states))
    if pending.has(WORKFLOW_STATES):
        previous_states = pending.read(WORKFLOW_STATES).join(
            batch_states, _KEY, "left_semi"
        )
        merged_states = _merge_states(
            previous_states.select(batch_states.columns).union(batch_states)
        )
    pending.append(COMPLETIONS, completion_events(batch))
    completions = pending.read(COMPLETIONS).join(batch_states, _KEY, "left_semi")
    pending.upsert(WORKFLOW_STATES, with_completion(merged_states, completions), _KEY)


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy(_KEY).agg(
        F.sum("event_count").alias("event_count"),
        F.min("start").alias("start"),
        F.max("last").alias("last"),
    )
