"""The workspace monitor, which evaluates automation rules against the event topic.

The resulting actions are written to a table for platforms to consume. No platform is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from auditlake.jobs.configuration import apply_in_time_order
from auditlake.operators import timeline
from auditlake.operators.routing import RuleEngine
from auditlake.schemas import (
    AUTOMATION_RULES,
    BUS_MESSAGES,
    CHANGE_REQUESTS,
    PLATFORM_INTEGRATIONS,
    WORKSPACES,
)
from auditlake.session import run_concurrently, small_broadcasts
from auditlake.sources.store import Store, Transaction
from auditlake.streaming.arrivals import deduplicate_deliveries
from auditlake.streaming.runner import UNTIL_DRAINED, Prepared, Schedule, start

ACTIONS = "actions"
MONITOR_TABLES = (WORKSPACES, AUTOMATION_RULES, PLATFORM_INTEGRATIONS)


def start_monitor(
    deliveries: DataFrame,
    config_store: Store,
    output_store: Store,
    *,
    name: str = "monitor",
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Append the actions for each new event to `output_store`, skipping invalid messages.

    Each micro-batch reads one consistent snapshot of `config_store`, the latest when it starts.
    """
    rule_engine_cache = Prepared(config_store, MONITOR_TABLES, RuleEngine)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        rule_engine, events = run_concurrently(
            txn.spark,
            rule_engine_cache.current,
            lambda: deduplicate_deliveries(txn, name, batch),
        )
        txn.append(ACTIONS, rule_engine.ranked_actions(events))

    return start(deliveries, output_store, name, process_batch, schedule)


def start_live_monitor(
    deliveries: DataFrame,
    requests: DataFrame,
    store: Store,
    *,
    name: str = "live_monitor",
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Start a monitor that also applies a stream of configuration change `requests` to `store`.

    Changes and events within a micro-batch are interleaved by timestamp, so each event is evaluated
    against the configuration as of its receive time, regardless of batch boundaries. Late-arriving
    changes do not revise the actions of events already processed.

    Each batch joins the configuration dozens of times, so it runs under `small_broadcasts`.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        changes = batch.filter("change_id IS NOT NULL").select(CHANGE_REQUESTS.columns)
        messages = batch.filter("change_id IS NULL").select(BUS_MESSAGES.columns)
        # Configure both sessions: the stream has its own SparkSession, and a join is planned in
        # the session of its left side.
        with small_broadcasts(txn.spark), small_broadcasts(batch.sparkSession):
            config_versions, events = run_concurrently(
                txn.spark,
                lambda: apply_in_time_order(txn, changes),
                lambda: deduplicate_deliveries(txn, name, messages),
            )
            config_tables = (config_versions[table.name] for table in MONITOR_TABLES)
            txn.append(
                ACTIONS, timeline.plan_point_in_time_actions(events, *config_tables)
            )

    combined_stream = deliveries.unionByName(requests, allowMissingColumns=True)
    return start(combined_stream, store, name, process_batch, schedule)
