"""Event routing plans: workspace matching, subscriptions, rules, actions and syncs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.jobs import sync
from auditlake.operators import coverage, routing
from auditlake.plans.common import create_empty_store, now, create_store_with_tables
from auditlake.schemas import (
    AUDIT_EVENTS,
    AUTOMATION_RULES,
    BUS_MESSAGES,
    CHANGE_REQUESTS,
    EVENT_SUBSCRIPTIONS,
    PLATFORM_INTEGRATIONS,
    WORKFLOW_HISTORY,
    WORKSPACES,
    Table,
)
from auditlake.session import run_concurrently
from auditlake.sources.tables import scan_repartitioned, scan_table, scan_tables
from auditlake.streaming import deliveries, monitor
from auditlake.streaming.replay import batches_of, even_cuts, replay


def match_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged event to the active workspaces it applies to."""
    return routing.match_workspaces(
        *_load_events_and_workspaces(spark, data_dir), "event_type"
    )


def route_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged events that each subscription would have received."""
    return routing.route_subscriptions(
        *_load_events_and_workspaces(spark, data_dir, EVENT_SUBSCRIPTIONS)
    )


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules triggered by each logged event, with their execution order."""
    return routing.evaluate_rules(
        *_load_events_and_workspaces(spark, data_dir, AUTOMATION_RULES)
    )


def plan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the actions that logged events trigger on connected platforms."""
    tables = _load_events_and_workspaces(
        spark, data_dir, AUTOMATION_RULES, PLATFORM_INTEGRATIONS
    )
    with create_empty_store(spark).transaction() as txn:
        return txn.append(monitor.ACTIONS, routing.plan_actions(*tables))


def pending_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enabled integration's backlog, oldest event first."""
    return routing.pending_sync(
        *_load_events_and_workspaces(spark, data_dir, PLATFORM_INTEGRATIONS)
    )


def sync_integrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each integration's backlog and return the integrations with updated sync watermarks."""
    store = create_store_with_tables(spark, data_dir, WORKSPACES, PLATFORM_INTEGRATIONS)
    events = scan_table(spark, data_dir, AUDIT_EVENTS)
    with store.transaction() as txn:
        sent_counts = sync.sync_integrations(txn, events, now(spark))
    return (
        store.read(PLATFORM_INTEGRATIONS.name)
        .select("id", "workspace_id", "platform", "enabled", "last_sync", "updated_at")
        .join(sent_counts, "id", "left")
        .fillna(0, ["events_sent"])
    )


def spec_regeneration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each workspace's spec stayed stale after each regulatory update."""
    return routing.spec_regeneration_status(
        *_load_events_and_workspaces(spark, data_dir)
    )


def regulatory_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of each regulatory update, including workspaces that would miss it."""
    tables = _load_events_and_workspaces(
        spark, data_dir, EVENT_SUBSCRIPTIONS, AUTOMATION_RULES
    )
    return coverage.regulatory_impact(*tables)


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule, enabled or not, would have fired over the whole log."""
    return coverage.rule_usage(
        *_load_events_and_workspaces(spark, data_dir, AUTOMATION_RULES)
    )


def unrouted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged events that match no subscription, with the reason for each."""
    return coverage.unrouted_events(
        *_load_events_and_workspaces(spark, data_dir, EVENT_SUBSCRIPTIONS)
    )


def workspace_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending messages through the automation rules and return the resulting actions."""
    config_store = create_store_with_tables(spark, data_dir, *monitor.MONITOR_TABLES)
    output_store = create_empty_store(spark)
    replay(
        scan_table(spark, data_dir, BUS_MESSAGES),
        "received_at",
        lambda stream: monitor.start_monitor(stream, config_store, output_store),
    )
    return output_store.read(monitor.ACTIONS)


def monitor_live_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and configuration changes together and return the resulting actions."""
    messages, requests = scan_tables(spark, data_dir, BUS_MESSAGES, CHANGE_REQUESTS)
    batch_boundaries = even_cuts(messages, "received_at")
    store, *batches = run_concurrently(
        spark,
        lambda: create_store_with_tables(
            spark, data_dir, *monitor.MONITOR_TABLES, WORKFLOW_HISTORY
        ),
        lambda: batches_of(messages, "received_at", batch_boundaries),
        lambda: batches_of(requests, "requested_at", batch_boundaries),
    )
    for message_batch, request_batch in zip(*batches):
        monitor.start_live_monitor(
            message_batch, request_batch, store
        ).awaitTermination()
    return store.read(monitor.ACTIONS)


def deliver_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending messages to subscribers and return the deliveries with sequence numbers."""
    config_store = create_store_with_tables(
        spark, data_dir, WORKSPACES, EVENT_SUBSCRIPTIONS
    )
    output_store = create_empty_store(spark)
    replay(
        scan_table(spark, data_dir, BUS_MESSAGES),
        "received_at",
        lambda stream: deliveries.start_deliveries(stream, config_store, output_store),
    )
    return output_store.read(deliveries.DELIVERIES).drop("event_data")


def _load_events_and_workspaces(
    spark: SparkSession, data_dir: str, *more: Table
) -> list[DataFrame]:
    events = scan_repartitioned(spark, data_dir, AUDIT_EVENTS)
    return [events, *scan_tables(spark, data_dir, WORKSPACES, *more)]
