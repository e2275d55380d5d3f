"""Tests that the models beat a baseline, are deterministic and have no label leakage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from auditlake.functions.times import timestamp_literal
from auditlake.jobs import models
from auditlake.plans import predictions
from auditlake.plans.predictions import TRAINING_CUTOFF
from auditlake.schemas import AUDIT_EVENTS, WORKFLOW_HISTORY, WORKSPACES
from auditlake.sources.tables import scan_tables
from auditlake.vocabulary import SEVERITIES
from tests.row_by_row import field_text, parse_json_object
from tests.support import assert_same_rows, read_table, records


def test_failure_model_meets_auc_threshold_on_holdout_runs(spark, larger_dir, store):
    tables = scan_tables(spark, larger_dir, WORKFLOW_HISTORY, WORKSPACES, AUDIT_EVENTS)
    with store.transaction() as txn:
        scores = records(models.predict_workflow_failure(txn, *tables, TRAINING_CUTOFF))
    failed_scores, completed_scores = (
        [row["failure_probability"] for row in scores if row["actual_failed"] is label]
        for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in failed_scores
        for neg in completed_scores
    )
    auc = u_statistic / len(failed_scores) / len(completed_scores)
    assert auc >= 0.7
    assert store.snapshot().marks["failure_scores.roc_auc"] == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_failure_probabilities(
    spark, awkward_dir, store
):
    history, *other_tables = scan_tables(
        spark, awkward_dir, WORKFLOW_HISTORY, WORKSPACES, AUDIT_EVENTS
    )
    is_holdout = F.col("started_at") >= timestamp_literal(TRAINING_CUTOFF)
    relabeled_df = history.withColumn(
        "status", F.when(is_holdout, "failed").otherwise(F.col("status"))
    )
    with store.transaction() as txn:
        relabeled_scores = models.predict_workflow_failure(
            txn, relabeled_df, *other_tables, TRAINING_CUTOFF
        )
    scores = records(
        predictions.predict_workflow_failure(spark, awkward_dir).drop("actual_failed")
    )
    assert len(scores) == history.filter(is_holdout).count()
    assert all(0 <= row["failure_probability"] <= 1 for row in scores)
    assert_same_rows(records(relabeled_scores.drop("actual_failed")), scores)


def test_severity_model_beats_majority_class_baseline_on_holdout_events(
    spark, larger_dir
):
    scored_rows = records(predictions.infer_severity(spark, larger_dir))
    labeled_rows = [row for row in scored_rows if row["actual_severity"]]
    correct_count = sum(
        row["actual_severity"] == row["predicted_severity"] for row in labeled_rows
    )
    majority_count = max(
        Counter(row["actual_severity"] for row in labeled_rows).values()
    )
    assert (correct_count - majority_count) / len(labeled_rows) >= 0.2


def test_severity_predictions_cover_non_training_events_and_are_deterministic(
    spark, awkward_dir
):
    expected_ids = set()
    for row in read_table(awkward_dir, AUDIT_EVENTS):
        payload = parse_json_object(row["event_data"])
        is_labeled = field_text(payload, "risk_context.change_severity") in SEVERITIES
        if field_text(payload, "summary") is not None:
            if not is_labeled or row["timestamp"] >= TRAINING_CUTOFF:
                expected_ids.add(row["event_id"])
    scored_rows = records(predictions.infer_severity(spark, awkward_dir))
    assert sorted(row["event_id"] for row in scored_rows) == sorted(expected_ids)
    assert all(row["predicted_severity"] in SEVERITIES for row in scored_rows)
    assert all(0.25 <= row["confidence"] <= 1 for row in scored_rows)
    assert_same_rows(
        records(predictions.infer_severity(spark, awkward_dir)), scored_rows
    )
