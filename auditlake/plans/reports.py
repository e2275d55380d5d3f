"""Event and workspace reporting plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.jobs import derived
from auditlake.operators import reports, sketches
from auditlake.plans.common import create_empty_store, now
from auditlake.schemas import (
    AUDIT_EVENTS,
    EVENT_SUBSCRIPTIONS,
    PLATFORM_INTEGRATIONS,
    WORKFLOW_HISTORY,
    WORKSPACES,
)
from auditlake.sources.tables import scan_table, scan_tables

REGULATOR_ZONES = ("America/New_York", "Europe/Berlin", "Asia/Kolkata")


def event_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct workflows per platform, event type and UTC day."""
    return reports.event_statistics(scan_table(spark, data_dir, AUDIT_EVENTS))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the past week's events newest first, with workspace, framework and severity."""
    return reports.recent_events(scan_table(spark, data_dir, AUDIT_EVENTS), now(spark))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest events as a quick health check of the event bus."""
    return reports.latest_events(scan_table(spark, data_dir, AUDIT_EVENTS))


def active_workspaces_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the modules, platforms and event types configured for each active workspace."""
    return reports.active_workspaces_summary(
        *scan_tables(
            spark, data_dir, WORKSPACES, PLATFORM_INTEGRATIONS, EVENT_SUBSCRIPTIONS
        )
    )


def local_day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and workflows by local date in the New York, Berlin and Kolkata time zones."""
    return reports.local_day_statistics(
        scan_table(spark, data_dir, AUDIT_EVENTS), REGULATOR_ZONES
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events ingested more than an hour after their event time."""
    return reports.late_arrivals(scan_table(spark, data_dir, AUDIT_EVENTS))


def findings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up violations and gaps by framework, region and severity, including a grand total."""
    return reports.findings_rollup(scan_table(spark, data_dir, AUDIT_EVENTS))


def workspace_posture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audits, findings and failed runs for each active workspace."""
    tables = scan_tables(spark, data_dir, WORKSPACES, AUDIT_EVENTS, WORKFLOW_HISTORY)
    return reports.workspace_posture(*tables, now(spark))


def approx_workflow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct workflows and users per period."""
    store = create_empty_store(spark)
    with store.transaction() as txn:
        derived.append_sketches(txn, scan_table(spark, data_dir, AUDIT_EVENTS))
    return sketches.approx_workflow_counts(store.read(derived.SKETCHES_TABLE))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag per platform and day."""
    return sketches.approx_ingest_lag(scan_table(spark, data_dir, AUDIT_EVENTS))
