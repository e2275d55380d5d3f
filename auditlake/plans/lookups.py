"""Plans for filtering tables and running auditors' lookups."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators import filters, lookups
from auditlake.operators.filters import filter_events, filter_by_values
from auditlake.operators.payloads import with_payload_fields
from auditlake.operators.reports import with_recency_rank
from auditlake.schemas import (
    AUDIT_EVENTS,
    AUTOMATION_RULES,
    EVENT_SUBSCRIPTIONS,
    LOOKUP_REQUESTS,
    PLATFORM_INTEGRATIONS,
    WORKFLOW_HISTORY,
    WORKSPACES,
)
from auditlake.sources.tables import scan_table, scan_tables
from auditlake.vocabulary import REGULATORY_TYPES, HIGH_SEVERITIES

REVIEW_WEEK = (
    datetime(2025, 3, 3, 12, tzinfo=timezone.utc),
    datetime(2025, 3, 10, 12, tzinfo=timezone.utc),
)

_SUMMARY_COLUMNS = ("event_id", "event_type", "platform", "timestamp")
_ENVELOPE_COLUMNS = (*_SUMMARY_COLUMNS, "correlation_id", "user_id")


def registered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the sixteen types that the consumer handles."""
    return filters.registered_events(scan_table(spark, data_dir, AUDIT_EVENTS)).select(
        *_SUMMARY_COLUMNS
    )


def events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested event id, returning the stored event or a 'not found' result."""
    return lookups.events_by_id(
        *scan_tables(spark, data_dir, LOOKUP_REQUESTS, AUDIT_EVENTS)
    )


def events_by_platform_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select `scraper` events, all GapIdentified events and ViolationFound events from `scan`."""
    return filters.filter_by_selections(
        scan_table(spark, data_dir, AUDIT_EVENTS),
        platform={"platform": "scraper"},
        type={"event_type": "GapIdentified"},
        both={"platform": "scan", "event_type": "ViolationFound"},
    ).select("selection", *_ENVELOPE_COLUMNS)


def events_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the events in `REVIEW_WEEK`, newest first."""
    events = filters.filter_time_range(
        scan_table(spark, data_dir, AUDIT_EVENTS), *REVIEW_WEEK
    )
    return with_recency_rank(events.select(*_ENVELOPE_COLUMNS))


def events_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the events for two frameworks and, separately, the events for one region."""
    return filters.filter_by_selections(
        with_payload_fields(
            scan_table(spark, data_dir, AUDIT_EVENTS), "framework", "region"
        ),
        framework={"framework": ["PAYNOR_3", "ORDAN410"]},
        region={"region": "ESTMORA"},
    ).select("selection", "event_id", "event_type", "timestamp", "framework", "region")


def events_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select events with high or critical severity."""
    events = filter_events(
        scan_table(spark, data_dir, AUDIT_EVENTS), severity=HIGH_SEVERITIES
    )
    return events.select(*_SUMMARY_COLUMNS, "severity", "workspace_id", "framework")


def correlation_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of each requested workflow, with the time between steps."""
    return lookups.correlation_trail(
        *scan_tables(spark, data_dir, LOOKUP_REQUESTS, AUDIT_EVENTS)
    )


def user_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of each requested user for the requested period."""
    return lookups.user_trail(
        *scan_tables(spark, data_dir, LOOKUP_REQUESTS, AUDIT_EVENTS)
    )


def find_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested workspaces by id, owner or region."""
    return lookups.find_workspaces(
        *scan_tables(spark, data_dir, LOOKUP_REQUESTS, WORKSPACES)
    )


def workspaces_with_frameworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active workspaces with either of two frameworks, flagging those that have both."""
    active_workspaces = filters.active_workspaces(
        scan_table(spark, data_dir, WORKSPACES)
    )
    return filters.workspaces_with_frameworks(
        active_workspaces, ["HELDRA", "TRUVEK2"]
    ).select("workspace_id", "name", "jurisdiction", "matched_frameworks", "has_all")


def find_integrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested workspace has the `code` and `scan` integrations enabled."""
    integrations = scan_table(spark, data_dir, PLATFORM_INTEGRATIONS)
    matching_integrations = filter_by_values(
        integrations, enabled=True, platform=["code", "scan"]
    )
    return lookups.workspace_integrations(
        _load_requested_workspaces(spark, data_dir), matching_integrations
    )


def find_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested workspace has an enabled subscription to regulatory events."""
    subscriptions = scan_table(spark, data_dir, EVENT_SUBSCRIPTIONS)
    matching_subscriptions = filter_by_values(
        subscriptions, enabled=True, event_type=REGULATORY_TYPES
    )
    return lookups.workspace_subscriptions(
        _load_requested_workspaces(spark, data_dir), matching_subscriptions
    )


def rules_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the enabled automation rules in execution order."""
    return lookups.rules_by_priority(scan_table(spark, data_dir, AUTOMATION_RULES))


def find_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested run, or the open or failed runs of a requested workspace."""
    return lookups.find_workflows(
        *scan_tables(spark, data_dir, LOOKUP_REQUESTS, WORKFLOW_HISTORY)
    )


def latest_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently started runs."""
    return lookups.latest_workflows(scan_table(spark, data_dir, WORKFLOW_HISTORY))


def _load_requested_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.requested_workspaces(
        *scan_tables(spark, data_dir, LOOKUP_REQUESTS, WORKSPACES)
    )
