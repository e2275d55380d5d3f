"""Plans that train models on historical data and score records after the training cutoff."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from auditlake.jobs import models
from auditlake.plans.common import create_empty_store
from auditlake.schemas import AUDIT_EVENTS, WORKFLOW_HISTORY, WORKSPACES
from auditlake.sources.tables import scan_table, scan_tables

TRAINING_CUTOFF = datetime(2025, 3, 15, tzinfo=timezone.utc)


def predict_workflow_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent run's failure probability from the data available at its start."""
    tables = scan_tables(spark, data_dir, WORKFLOW_HISTORY, WORKSPACES, AUDIT_EVENTS)
    with create_empty_store(spark).transaction() as txn:
        return models.predict_workflow_failure(txn, *tables, TRAINING_CUTOFF)


def infer_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity from each unlabeled or recent event's summary, in a separate table."""
    events = scan_table(spark, data_dir, AUDIT_EVENTS)
    with create_empty_store(spark).transaction() as txn:
        return models.infer_severity(txn, events, TRAINING_CUTOFF)
