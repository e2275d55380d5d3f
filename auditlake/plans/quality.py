"""Data quality checks for incoming messages and stored data. Input tables are never modified."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.jobs.ingest import screen_messages
from auditlake.operators import constraints, integrity, messages, statements
from auditlake.operators.messages import ARRIVAL_ORDER, MESSAGE_KEY
from auditlake.plans.common import create_empty_store
from auditlake.schemas import (
    AUDIT_EVENTS,
    AUDIT_SNAPSHOT,
    BUS_MESSAGES,
    CHANGE_REQUESTS,
    ENVELOPE,
    EVENT_SUBSCRIPTIONS,
    PLATFORM_INTEGRATIONS,
    STORED_TABLES,
    WORKFLOW_HISTORY,
    WORKSPACES,
)
from auditlake.sources.tables import scan_table, scan_tables
from auditlake.vocabulary import PLATFORMS, WORKFLOW_STATUSES


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's envelope fields as strings and flag whether it parsed as JSON."""
    deduplicated = messages.deduplicate_messages(
        scan_table(spark, data_dir, BUS_MESSAGES)
    )
    return (
        messages.decode_events(deduplicated)
        .withColumn("event_data", F.when(F.col("decoded"), F.col("message_value")))
        .select(*MESSAGE_KEY, "decoded", *messages.ENVELOPE_COLUMNS, "event_data")
        .withColumnRenamed("timestamp", "timestamp_text")
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required envelope fields missing from each message."""
    return constraints.check_required(
        _load_envelopes(spark, data_dir), ENVELOPE
    ).selectExpr(*MESSAGE_KEY, "violations", "size(violations) = 0 AS passed")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each message's event id, version and timestamp, and report malformed fields."""
    return constraints.check_types(_load_envelopes(spark, data_dir), ENVELOPE).select(
        *MESSAGE_KEY, "event_id", "event_version", "timestamp", "violations"
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the audit log's column length limits to envelope strings and report violations."""
    return constraints.check_lengths(_load_envelopes(spark, data_dir), ENVELOPE).select(
        *MESSAGE_KEY,
        "event_type",
        "platform",
        "correlation_id",
        "user_id",
        "violations",
    )


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages the audit log would reject, with reasons, for their producers to fix."""
    tables = scan_tables(spark, data_dir, BUS_MESSAGES, AUDIT_EVENTS)
    return screen_messages(create_empty_store(spark), *tables)


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries that fail with a decoding error, a missing handler or a storage error."""
    deliveries, events = scan_tables(spark, data_dir, BUS_MESSAGES, AUDIT_EVENTS)
    validation_results = messages.validate(deliveries).select(
        *ARRIVAL_ORDER, "event_id", "fault"
    )
    outcomes = messages.dry_run(*messages.stage_deliveries(validation_results), events)
    return messages.error_counts(messages.aggregate_ingest_metrics(outcomes))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate event ids as harmless redeliveries or ids reused for different content."""
    deliveries, events = scan_tables(spark, data_dir, BUS_MESSAGES, AUDIT_EVENTS)
    return messages.duplicate_event_ids(messages.valid_messages(deliveries), events)


def delivery_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure deviations from exactly-once, in-order delivery per topic partition."""
    deliveries = scan_table(spark, data_dir, BUS_MESSAGES)
    return messages.delivery_order_check(messages.validate(deliveries))


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows violating each declared constraint, since files do not enforce them."""
    workspaces = scan_table(spark, data_dir, WORKSPACES)
    findings = []
    for table in STORED_TABLES:
        violation_counts = integrity.check_constraints(
            scan_table(spark, data_dir, table), table, workspaces
        )
        findings.append(
            violation_counts.select(F.lit(table.name).alias("table_name"), "*")
        )
    return reduce(DataFrame.union, findings)


def check_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that use an undocumented platform or workflow status."""
    checks = [
        (AUDIT_EVENTS, "platform", PLATFORMS),
        (PLATFORM_INTEGRATIONS, "platform", PLATFORMS),
        (EVENT_SUBSCRIPTIONS, "platform", PLATFORMS),
        (WORKFLOW_HISTORY, "status", WORKFLOW_STATUSES),
    ]
    findings = []
    for table, column, allowed_values in checks:
        unknown_values = integrity.check_vocabulary(
            scan_table(spark, data_dir, table), column, allowed_values
        )
        findings.append(
            unknown_values.select(F.lit(table.name).alias("table_name"), "*")
        )
    return reduce(DataFrame.union, findings)


def audit_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the platforms whose event ids are not reliably time-ordered."""
    return integrity.audit_event_ids(scan_table(spark, data_dir, AUDIT_EVENTS))


def audit_immutability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the audit log with an earlier snapshot to detect tampering and data loss."""
    return integrity.audit_immutability(
        *scan_tables(spark, data_dir, AUDIT_SNAPSHOT, AUDIT_EVENTS)
    )


def reject_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each update or delete statement on the audit log without executing it."""
    return statements.evaluate_mutations(
        *scan_tables(spark, data_dir, CHANGE_REQUESTS, AUDIT_EVENTS)
    )


def _load_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load message envelopes, deduplicating after decoding to avoid shuffling the payloads."""
    decoded = messages.decode_events(scan_table(spark, data_dir, BUS_MESSAGES)).filter(
        "decoded"
    )
    return decoded.select(*MESSAGE_KEY, *messages.ENVELOPE_COLUMNS).distinct()
