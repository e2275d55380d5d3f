"""Storage plans: catalog setup, JDBC transfer, legacy import, compaction and evidence export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import utc_day
from auditlake.jobs import adoption, compaction, evidence
from auditlake.operators.filters import filter_by_values
from auditlake.operators.ordering import get_max_id
from auditlake.operators.reports import with_event_date
from auditlake.plans.common import create_empty_store, now
from auditlake.schemas import (
    AUDIT_EVENTS,
    BUS_MESSAGES,
    LEGACY_ROWS,
    LOOKUP_REQUESTS,
    STORED_TABLES,
    WORKSPACES,
)
from auditlake.session import scratch_folder
from auditlake.sources import audit_log, catalog
from auditlake.sources.database import (
    EVENTS_TABLE,
    Database,
    create_embedded_table,
    embedded_database,
)
from auditlake.sources.tables import scan_table, scan_tables
from auditlake.streaming.consumer import start_database_consumer
from auditlake.streaming.replay import replay

JDBC_URL_SETTING = "spark.auditlake.jdbcUrl"
JDBC_TABLE_SETTING = "spark.auditlake.jdbcTable"
JDBC_PROPERTY_PREFIX = "spark.auditlake.jdbc."
CATALOG_DATABASE = "auditlake"


def create_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and report views in the SQL catalog and return their row counts."""
    location = scratch_folder(spark, "catalog")
    catalog.create_catalog(spark, data_dir, CATALOG_DATABASE, location, now(spark))
    object_kinds = {table.name: "table" for table in STORED_TABLES} | dict.fromkeys(
        catalog.VIEWS, "view"
    )
    count_queries = (
        f"SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count"
        f" FROM {CATALOG_DATABASE}.{name}"
        for name, kind in object_kinds.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def database_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the audit log to a relational database over JDBC and return the target table's rows.

    Connects to `spark.auditlake.jdbcUrl`, or to an embedded database if it is unset. The table is
    `spark.auditlake.jdbcTable`, and each `spark.auditlake.jdbc.NAME` is a connection property.
    """
    database = _get_configured_database(spark) or _create_embedded_database(spark)
    table = AUDIT_EVENTS.named(spark.conf.get(JDBC_TABLE_SETTING, AUDIT_EVENTS.name))
    database.copy(scan_table(spark, data_dir, AUDIT_EVENTS), table)
    return database.read(table)


def consume_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending messages into an existing relational table and return its final rows.

    Uses the same settings as `database_transfer`. If no URL is set, the table is created in an
    embedded database and seeded from the audit log.
    """
    table = AUDIT_EVENTS.named(spark.conf.get(JDBC_TABLE_SETTING, EVENTS_TABLE))
    events, messages = scan_tables(spark, data_dir, AUDIT_EVENTS, BUS_MESSAGES)
    database, store = _get_configured_database(spark), create_empty_store(spark)
    if database is None:
        database = _create_embedded_database(spark)
        create_embedded_table(database, table, get_max_id(events) + 1)
        database.copy(events, table)
    initial_max_id = get_max_id(database.read(table))
    replay(
        messages,
        "received_at",
        lambda stream: start_database_consumer(stream, database, table.name, store),
    )
    return database.read(table).withColumn("is_new", F.col("id") > initial_max_id)


def adopt_legacy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid rows from unvalidated legacy tables and return each row's outcome."""
    legacy_rows = scan_table(spark, data_dir, LEGACY_ROWS)
    store = create_empty_store(spark)
    sources = {
        table.name: filter_by_values(legacy_rows, table_name=table.name)
        for table in STORED_TABLES
    }
    adoption.import_tables(store, sources)
    return adoption.read_import_outcomes(store.snapshot())


def compact_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the file layout of daily appends, compact the log and return per-day statistics."""
    store = create_empty_store(spark)
    appends_path = scratch_folder(spark, "appends")
    partition_cols = ("event_date", "stored_date")
    events = with_event_date(scan_table(spark, data_dir, AUDIT_EVENTS))
    events = events.withColumn("stored_date", utc_day("created_at")).hint(
        "rebalance", *partition_cols
    )
    events.write.partitionBy(*partition_cols).parquet(appends_path)
    audit_log.initialize_from_import(store, appends_path)

    file_counts_before = compaction.compact_log(store).selectExpr(
        "event_date", "files AS files_before"
    )
    return (
        audit_log.appended(store.snapshot())
        .withColumn("file", F.input_file_name())
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(F.octet_length("event_data")).alias("payload_bytes"),
            F.count_distinct("file").alias("files_after"),
        )
        .join(file_counts_before, "event_date")
        .select(
            "event_date",
            "event_count",
            "min_id",
            "max_id",
            "payload_bytes",
            "files_before",
            "files_after",
        )
    )


def export_workspace_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events for each workspace request to files and return the manifest."""
    tables = scan_tables(spark, data_dir, LOOKUP_REQUESTS, WORKSPACES, AUDIT_EVENTS)
    return evidence.export_workspace_evidence(
        *tables, scratch_folder(spark, "evidence")
    )


def _get_configured_database(spark: SparkSession) -> Database | None:
    url = spark.conf.get(JDBC_URL_SETTING, None)
    properties = {
        key.removeprefix(JDBC_PROPERTY_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_PROPERTY_PREFIX)
    }
    return Database(spark, url, properties) if url else None


def _create_embedded_database(spark: SparkSession) -> Database:
    return embedded_database(spark, scratch_folder(spark, "database"))
