"""Sliding-window alerts for bursts of violations in a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.filters import filter_by_values
from auditlake.operators.payloads import with_payload_fields
from auditlake.session import overridden
from auditlake.sources.store import Store, Transaction
from auditlake.streaming.runner import UNTIL_DRAINED, Schedule, start
from auditlake.vocabulary import HIGH_SEVERITIES

ALERTS = "violation_alerts"

# Window state is never evicted, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def detect_violation_bursts(
    events: DataFrame,
    threshold: int = 5,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Return the sliding windows in which a workspace has at least `threshold` violations.

    `events` may be a batch or streaming DataFrame.
    """
    violations = filter_by_values(events, event_type="ViolationFound")
    return (
        with_payload_fields(violations, "workspace_id", "severity")
        .filter("workspace_id IS NOT NULL")
        .groupBy("workspace_id", F.window("timestamp", window_duration, slide_duration))
        .agg(
            F.count("*").alias("violations"),
            F.count_if(F.col("severity").isin(*HIGH_SEVERITIES)).alias(
                "severe_violations"
            ),
        )
        .filter(F.col("violations") >= threshold)
        .selectExpr(
            "workspace_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "violations",
            "severe_violations",
        )
    )


def start_violation_alerts(
    events: DataFrame,
    store: Store,
    *,
    threshold: int = 5,
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Upsert an alert for each workspace and one-hour window with at least `threshold` violations.

    There is no watermark, so late events always count and windows never close. The number of state
    partitions is fixed by the session's shuffle partition count when the query first starts.
    """

    def upsert_alerts(txn: Transaction, updated_windows: DataFrame) -> None:
        txn.upsert(ALERTS, updated_windows, ["workspace_id", "window_start"])

    bursts = detect_violation_bursts(events, threshold)
    with overridden(events.sparkSession, _ROCKSDB_STATE_CONF):
        return start(
            bursts, store, ALERTS, upsert_alerts, schedule, output_mode="update"
        )
