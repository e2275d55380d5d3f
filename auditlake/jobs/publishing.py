"""Publish the platforms' pending outbox actions to the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import with_fields
from auditlake.functions.times import RFC_3339_OPTIONS
from auditlake.functions.uuids import uuid_v7
from auditlake.operators.ordering import with_running_aggregates, row_number
from auditlake.session import run_concurrently, materialize
from auditlake.sources.store import Store
from auditlake.sources.topics import Topic
from auditlake.vocabulary import PAYLOAD_FIELDS

PROCESSED_TABLE = "outbox_handled"
REJECTS_TABLE = "outbox_rejects"

EVENT_VERSION = 1


def assign_event_ids(outbox: DataFrame, producer_id: int = 0) -> DataFrame:
    """Add a deterministic, time-ordered `event_id` to each row."""
    event_id = uuid_v7(F.col("occurred_at"), F.col("outbox_id"), producer_id)
    return outbox.withColumn("event_id", event_id)


def to_messages(valid_rows: DataFrame, producer_id: int = 0) -> DataFrame:
    """Serialize each outbox row as a JSON message, keyed by its workspace."""
    event = F.struct(
        "outbox_id",
        "event_id",
        F.lit(EVENT_VERSION).alias("event_version"),
        "event_type",
        "platform",
        F.col("occurred_at").alias("timestamp"),
        "correlation_id",
        "user_id",
        "workspace_id",
        "jurisdiction",
        F.struct("change_severity").alias("risk_context"),
        "summary",
    )
    return assign_event_ids(valid_rows, producer_id).select(
        "outbox_id",
        "occurred_at",
        F.col("workspace_id").alias("message_key"),
        F.to_json(event, RFC_3339_OPTIONS).alias("message_value"),
    )


def publish_outbox(
    outbox: DataFrame, topic: Topic, store: Store, producer_id: int = 0
) -> None:
    """Publish unprocessed outbox rows to `topic`, and write invalid ones to the rejects table.

    Delivery is at least once: rows are marked processed only after all are sent. If the job fails
    in between, a rerun resends them with the same event ids, and consumers deduplicate them.
    """
    reason = """CASE WHEN platform IS NULL THEN 'no platform'
                     WHEN event_type IS NULL THEN 'no event type'
                     WHEN occurred_at IS NULL THEN 'no time'
                     WHEN unix_micros(occurred_at) < 0 THEN 'before 1970' END"""
    with store.transaction() as pending:
        unprocessed = materialize(
            outbox.dropDuplicates(["outbox_id"])
            .join(
                pending.read(PROCESSED_TABLE, "outbox_id long"),
                "outbox_id",
                "left_anti",
            )
            .withColumn("reason", F.expr(reason))
        )
        messages = to_messages(unprocessed.filter("reason IS NULL"), producer_id)
        run_concurrently(
            store.spark,
            lambda: topic.send(messages, ["occurred_at", "outbox_id"]),
            lambda: pending.append(
                REJECTS_TABLE, unprocessed.filter("reason IS NOT NULL")
            ),
            lambda: pending.append(PROCESSED_TABLE, unprocessed.select("outbox_id")),
        )


def decode_published_events(messages: DataFrame) -> DataFrame:
    """Decode published messages and add each one's position within its message key."""
    envelope = "outbox_id event_id event_type platform timestamp correlation_id user_id".split()
    paths = {name: name for name in (*envelope, "summary")} | PAYLOAD_FIELDS
    numbered = with_running_aggregates(
        messages,
        ["message_key"],
        ["topic_partition", "topic_offset"],
        place=row_number(),
    )
    return with_fields(numbered, "message_value", paths).selectExpr(
        "bigint(outbox_id) AS outbox_id",
        "message_key",
        "if(message_key IS NULL, NULL, place) AS key_position",
        "message_value",
        "event_id",
        "event_type",
        "platform",
        "CAST(timestamp AS TIMESTAMP_LTZ) AS timestamp",
        "correlation_id",
        "user_id",
        "framework",
        "region",
        "severity",
        "summary",
    )
