"""Shared plan helpers for the report time and for initializing stores from input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from auditlake.functions.times import as_utc
from auditlake.jobs import configuration
from auditlake.schemas import AUDIT_EVENTS, Table
from auditlake.session import scratch_folder
from auditlake.sources import audit_log
from auditlake.sources.store import Store
from auditlake.sources.tables import table_path

NOW_SETTING = "spark.auditlake.now"
DEFAULT_NOW = "2025-04-01T00:00:00Z"


def now(spark: SparkSession) -> datetime:
    """Return the as-of time for reports, read from the Spark config for reproducibility."""
    return as_utc(datetime.fromisoformat(spark.conf.get(NOW_SETTING, DEFAULT_NOW)))


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_folder(spark, "store"))


def create_store_with_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Store:
    """Create a store with `tables` initialized from `data_dir`."""
    return configuration.bootstrap_tables(create_empty_store(spark), data_dir, *tables)


def create_store_with_log(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with its audit log initialized from `data_dir`."""
    store = create_empty_store(spark)
    audit_log.initialize_from_import(store, table_path(data_dir, AUDIT_EVENTS))
    return store
