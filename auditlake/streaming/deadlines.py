"""Detect audits that are not completed within their deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.times import to_micros, micros_between
from auditlake.operators.filters import filter_by_values
from auditlake.operators.joins import semi_join, forward_asof_join
from auditlake.operators.lookups import EVENT_ORDER
from auditlake.sources.store import Store, Transaction
from auditlake.streaming.runner import UNTIL_DRAINED, Schedule, start
from auditlake.vocabulary import AUDIT_TYPES

AUDITS = "audits"
AUDIT_STEPS = "audit_steps"

_BUCKET_KEY = ["correlation_id", "period"]


def start_audit_deadlines(
    events: DataFrame,
    store: Store,
    *,
    deadline: timedelta = timedelta(hours=1),
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Maintain one row per started audit, with its first completion within `deadline`, if any.

    An audit is marked overdue until its completion arrives, which may be before the start event or
    weeks after it. A stream-stream join would need a watermark and could not retract results, so
    starts and completions are stored in a table, in time buckets of length `deadline`. Each
    micro-batch rematches only the audits of its own workflows in the same or adjacent buckets.
    """
    deadline_micros = to_micros(deadline)

    def upsert_audits(txn: Transaction, batch: DataFrame) -> None:
        if (
            txn.marks.setdefault(f"{AUDITS}.deadline_micros", deadline_micros)
            != deadline_micros
        ):
            raise ValueError(
                f"The audits in {store.root} were paired under another deadline"
            )
        steps = filter_by_values(batch, event_type=AUDIT_TYPES).selectExpr(
            "event_id",
            "event_type = 'AuditStarted' AS is_start",
            "correlation_id",
            f"floor(unix_micros(timestamp) / {deadline_micros}BD) AS period",
            *EVENT_ORDER,
        )
        existing_steps = txn.read(AUDIT_STEPS, steps.schema)
        new_steps = txn.append(AUDIT_STEPS, steps)
        starts = _filter_nearby_steps(
            existing_steps.filter("is_start"), new_steps.filter("NOT is_start"), [-1, 0]
        ).unionByName(new_steps.filter("is_start"))
        completions = _filter_nearby_steps(
            existing_steps.union(new_steps).filter("NOT is_start"),
            new_steps,
            [-1, 0, 1],
        )
        txn.upsert(
            AUDITS,
            _match_audit_completions(starts, completions, deadline_micros),
            ["start_event_id"],
        )

    return start(events, store, "audit_deadlines", upsert_audits, schedule)


def _filter_nearby_steps(
    steps: DataFrame, new_steps: DataFrame, offsets: list[int]
) -> DataFrame:
    periods = F.array(*(F.col("period") + offset for offset in offsets))
    return semi_join(
        steps, new_steps.withColumn("period", F.explode(periods)), _BUCKET_KEY
    )


def _match_audit_completions(
    starts: DataFrame, completions: DataFrame, deadline_micros: int
) -> DataFrame:
    join_keys = ["correlation_id"]
    joined = forward_asof_join(
        starts.selectExpr(
            "event_id AS start_event_id", *join_keys, "timestamp AS started_at"
        ),
        completions.select(*join_keys, *EVENT_ORDER, "event_id"),
        join_keys,
        "started_at",
        EVENT_ORDER,
    )
    duration_micros = micros_between("started_at", "next.timestamp")
    within_deadline = F.coalesce(duration_micros <= deadline_micros, F.lit(False))
    return joined.select(
        "start_event_id",
        *join_keys,
        "started_at",
        F.when(within_deadline, F.col("next.event_id")).alias("end_event_id"),
        F.when(within_deadline, duration_micros).alias("duration_micros"),
        (~within_deadline).alias("is_overdue"),
    )
