"""Send unsynced events to platform integrations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import timestamp_literal
from auditlake.operators.routing import unsynced_events
from auditlake.schemas import PLATFORM_INTEGRATIONS, WORKSPACES
from auditlake.session import materialize
from auditlake.sources.store import Transaction

OUTBOUND_TABLE = "sync_outbound"
"""Events queued for each integration. Payloads stay in the log, referenced by `event_id`."""


def sync_integrations(
    pending: Transaction, events: DataFrame, now: datetime
) -> DataFrame:
    """Queue unsynced events up to `now`, and advance each `last_sync` to the latest one queued.

    The watermarks are computed from the written queue and committed with it, so they never advance
    past an unsent event and a rerun sends no duplicates. Returns `events_sent` per `id`.
    """
    integrations = pending.read(PLATFORM_INTEGRATIONS.name)
    unsynced = unsynced_events(
        events, pending.read(WORKSPACES.name), integrations, until=now
    )
    sync_stats = materialize(
        pending.append(
            OUTBOUND_TABLE,
            unsynced.drop("id").withColumn("sent_at", timestamp_literal(now)),
        )
        .groupBy(F.col("integration_id").alias("id"))
        .agg(F.count("*").alias("events_sent"), F.max("timestamp").alias("last_sync"))
    )
    synced_integrations = integrations.drop("last_sync").join(sync_stats, "id")
    updates = synced_integrations.withColumn("updated_at", timestamp_literal(now))
    pending.upsert(PLATFORM_INTEGRATIONS.name, updates, PLATFORM_INTEGRATIONS.key)
    return sync_stats.select("id", "events_sent")
