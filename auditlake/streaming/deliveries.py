"""Deliver events to subscribed workspaces exactly once and in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.messages import ARRIVAL_ORDER
from auditlake.operators.ordering import with_running_aggregates, row_number
from auditlake.operators.routing import Router
from auditlake.schemas import EVENT_SUBSCRIPTIONS, WORKSPACES
from auditlake.session import run_concurrently, materialize_and_count
from auditlake.sources.store import Store, Transaction
from auditlake.streaming.arrivals import deduplicate_deliveries
from auditlake.streaming.runner import UNTIL_DRAINED, Prepared, Schedule, start

DELIVERIES = "deliveries"
DELIVERY_COUNTS = "delivery_counts"

_KEY = ["workspace_id"]


def start_deliveries(
    deliveries: DataFrame,
    config_store: Store,
    output_store: Store,
    *,
    name: str = "deliveries",
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Append each new event and its payload to the outbound table for every subscriber.

    `delivery_number` is a per-workspace sequence number in arrival order, which lets subscribers
    detect gaps. The counters are committed with the deliveries, so a restart never skips or
    repeats a number.
    """
    config_tables = (WORKSPACES, EVENT_SUBSCRIPTIONS)
    router_cache = Prepared(config_store, config_tables, Router)

    def deliver_batch(txn: Transaction, batch: DataFrame) -> None:
        router, events = run_concurrently(
            txn.spark,
            router_cache.current,
            lambda: deduplicate_deliveries(txn, name, batch),
        )
        with_sent_platform = events.withColumn("platform", F.col("sent_platform"))
        routed, routed_count = materialize_and_count(
            router.route(with_sent_platform, *ARRIVAL_ORDER)
        )
        previous_counts = txn.read(
            DELIVERY_COUNTS, "workspace_id string, delivered long"
        )
        numbered_deliveries = (
            with_running_aggregates(
                routed, _KEY, ARRIVAL_ORDER, row_count=routed_count, place=row_number()
            )
            .join(previous_counts, _KEY, "left")
            .join(events.select("event_id", "event_data"), "event_id")
            .selectExpr(
                "workspace_id",
                "event_id",
                "subscription_id",
                "event_type",
                "received_at",
                "coalesce(delivered, 0) + place AS delivery_number",
                "event_data",
            )
        )
        written_deliveries = txn.append(DELIVERIES, numbered_deliveries)
        updated_counts = written_deliveries.groupBy(_KEY).agg(
            F.max("delivery_number").alias("delivered")
        )
        txn.upsert(DELIVERY_COUNTS, updated_counts, _KEY)

    return start(deliveries, output_store, name, deliver_batch, schedule)
