"""Models that predict workflow failure and event severity from historical data.

Both represent a row as a list of tokens, train on rows before a split time, and are saved and
reloaded for scoring. Their evaluation metric on the later rows is logged and stored in `marks`.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.text import tokenize
from auditlake.functions.times import timestamp_literal
from auditlake.functions.uuids import lower_hex
from auditlake.operators.joins import bloom_filter
from auditlake.operators.ordering import with_running_aggregates, running_sum
from auditlake.operators.payloads import with_payload_fields
from auditlake.operators.workflows import with_trigger
from auditlake.session import materialize, materialize_and_count, stage_and_aggregate
from auditlake.sources.store import Transaction
from auditlake.vocabulary import SEVERITIES

FAILURE_SCORES_TABLE = "failure_scores"
SEVERITY_MODEL_TABLE = "severity_model"
SEVERITY_SUGGESTIONS_TABLE = "severity_suggestions"

NUM_RUN_FEATURES = 2**12

CHI_SQUARE_THRESHOLD = 16.27
"""Chi-square critical value for p = 0.001 with three degrees of freedom (four labels)."""

_PRIOR_TOKEN = ""
"""Sentinel token for the severity model's priors. Added to every event; never matches a word."""

logger = logging.getLogger(__name__)


def predict_workflow_failure(
    pending: Transaction,
    history: DataFrame,
    workspaces: DataFrame,
    events: DataFrame,
    split_time: datetime,
) -> DataFrame:
    """Score runs started from `split_time` on, using logistic regression on earlier finished runs.

    Features are limited to what is known when a run starts: its type, its workspace's module
    count, and the type and severity of its trigger.
    """
    module_counts = workspaces.selectExpr("workspace_id", "size(modules) AS modules")
    triggers = history.select(lower_hex("trigger_event_id").alias("event_id"))
    triggers = with_payload_fields(
        bloom_filter(events, triggers, "event_id"), "severity"
    )
    runs = with_trigger(history, triggers, "event_type", "severity")
    tokens = _build_feature_tokens(
        "workflow_type", "trigger.event_type", "trigger.severity", "isnull(modules)"
    )
    features = materialize(
        runs.join(module_counts, "workspace_id", "left").select(
            "workflow_id",
            "workflow_type",
            tokens.alias("tokens"),
            # Include the logarithm so that risk can vary non-linearly with the module count.
            F.zeroifnull("modules").alias("size"),
            F.log1p(F.zeroifnull("modules")).alias("log_size"),
            F.expr(
                "CASE status WHEN 'failed' THEN 1D WHEN 'completed' THEN 0D END AS label"
            ),
            (F.col("started_at") < timestamp_literal(split_time)).alias("is_past"),
        )
    )
    model = _fit_failure_model(
        pending, features.filter("is_past AND label IS NOT NULL")
    )
    predictions = model.transform(features.filter("NOT is_past")).select(
        "workflow_id",
        "workflow_type",
        _round_probability(vector_to_array("probability")[1]).alias(
            "failure_probability"
        ),
        (F.col("label") == 1).alias("actual_failed"),
    )
    scores = pending.replace(FAILURE_SCORES_TABLE, predictions)
    auc = roc_auc(scores, "failure_probability", "actual_failed")
    _log_metric(pending, f"{FAILURE_SCORES_TABLE}.roc_auc", auc)
    return scores


def infer_severity(
    pending: Transaction, events: DataFrame, split_time: datetime
) -> DataFrame:
    """Suggest a severity for each event that has a summary and is not in the training set.

    The model is naive Bayes over the summary's words, the event type and the platform. Most words
    are uninformative and would only add noise, so features are selected with a chi-square test.
    The model is saved as a table and applied with a join, so its size is not limited.
    """
    severity_names = F.lit(list(SEVERITIES))
    label = F.nullif(F.array_position(severity_names, F.col("severity")), F.lit(0)) - 1
    tokens = F.array_distinct(
        F.concat(tokenize("summary"), _build_feature_tokens("event_type", "platform"))
    )
    features, *label_counts = materialize_and_count(
        with_payload_fields(events, "severity", "summary")
        .filter("summary IS NOT NULL")
        .select(
            "event_id",
            tokens.alias("tokens"),
            label.cast("double").alias("label"),
            (
                label.isNotNull() & (F.col("timestamp") < timestamp_literal(split_time))
            ).alias("is_example"),
        ),
        *(f"is_example AND label = {index}" for index in range(len(SEVERITIES))),
    )
    model = pending.replace(
        SEVERITY_MODEL_TABLE,
        _fit_severity_model(features.filter("is_example"), label_counts),
    )
    log_p_sums = F.array(
        *(F.sum(F.col("log_p")[label]) for label in range(len(SEVERITIES)))
    )
    max_log_p = F.array_max("log_p")
    softmax_denominator = F.aggregate(
        "log_p", F.lit(0.0), lambda acc, log_p: acc + F.exp(log_p - max_log_p)
    )
    predicted_severity = F.element_at(
        severity_names, F.array_position("log_p", max_log_p).cast("int")
    )
    predictions = (
        features.filter("NOT is_example")
        .withColumn("token", F.explode(F.array_append("tokens", _PRIOR_TOKEN)))
        .join(model, "token")
        .groupBy("event_id", "label")
        .agg(log_p_sums.alias("log_p"))
        .select(
            "event_id",
            F.get(severity_names, F.col("label").cast("int")).alias("actual_severity"),
            predicted_severity.alias("predicted_severity"),
            _round_probability(1 / softmax_denominator).alias("confidence"),
        )
    )
    suggestions = pending.replace(SEVERITY_SUGGESTIONS_TABLE, predictions)
    accuracy = suggestions.selectExpr(
        "avg(int(actual_severity = predicted_severity))"
    ).first()[0]
    _log_metric(pending, f"{SEVERITY_SUGGESTIONS_TABLE}.accuracy", accuracy)
    return suggestions


def roc_auc(
    predictions: DataFrame, score_column: str, label_column: str
) -> float | None:
    """Compute the ROC AUC, counting ties as half. Returns None unless both classes are present."""
    counts_by_score = predictions.groupBy(score_column).agg(
        F.count_if(label_column).alias("positives"),
        F.count_if(~F.col(label_column)).alias("negatives"),
    )
    ranked = with_running_aggregates(
        counts_by_score, [], [score_column], not_above=running_sum(F.col("negatives"))
    )
    u_statistic = "sum(positives * (not_above - negatives / 2))"
    pair_count = "double(sum(positives)) * sum(negatives)"
    return ranked.selectExpr(f"try_divide({u_statistic}, {pair_count})").first()[0]


def _build_feature_tokens(*expressions: str) -> Column:
    """Build an array with one `expression=value` token per SQL expression."""
    return F.array(
        *(F.concat_ws("=", F.lit(e), F.expr(e).cast("string")) for e in expressions)
    )


def _fit_severity_model(training_data: DataFrame, label_counts: list[int]) -> DataFrame:
    """Return each selected `token` with its per-label `log_p`, as decimals so that sums are exact.

    A token is selected if a chi-square test shows its label distribution differs from the priors.
    """
    labels = range(len(label_counts))
    priors = [(count + 1) / (sum(label_counts) + len(labels)) for count in label_counts]
    chi_square = " + ".join(
        f"pow(uses[{label}] - count * {prior}D, 2) / (count * {prior}D)"
        for label, prior in enumerate(priors)
    )
    counts_per_label = F.array(
        *(F.count_if(F.col("label") == label) for label in labels)
    )
    selected_tokens, *totals = stage_and_aggregate(
        training_data.select(F.explode("tokens").alias("token"), "label")
        .groupBy("token")
        .agg(counts_per_label.alias("uses"), F.count("*").alias("count"))
        .filter(f"{chi_square} > {CHI_SQUARE_THRESHOLD}"),
        *(f"sum(uses[{label}] + 1)" for label in labels),
    )
    smoothed_log_p = (
        F.log((F.col("uses")[label] + 1) / totals[label]) for label in labels
    )
    log_priors = training_data.sparkSession.range(1).select(
        F.lit(_PRIOR_TOKEN), F.array(*(F.log(F.lit(prior)) for prior in priors))
    )
    model = selected_tokens.select(
        "token", F.array(*smoothed_log_p).alias("log_p")
    ).union(log_priors)
    return model.withColumn("log_p", F.col("log_p").cast("array<decimal(18,12)>"))


def _fit_failure_model(pending: Transaction, training_data: DataFrame) -> PipelineModel:
    """Fit, save and reload the model. One dummy row per label ensures both classes are present."""
    dummy_rows = training_data.sparkSession.range(2, numPartitions=1)
    training_data = training_data.select("tokens", "size", "log_size", "label").union(
        dummy_rows.selectExpr("array()", "0", "0D", "double(id)")
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=NUM_RUN_FEATURES),
        VectorAssembler(inputCols=["hashed", "size", "log_size"], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4),
    ]
    path = (
        f"{pending.store.location('models')}/{FAILURE_SCORES_TABLE}-{uuid.uuid4().hex}"
    )
    Pipeline(stages=stages).fit(training_data).save(path)
    pending.marks[f"{FAILURE_SCORES_TABLE}.model"] = path
    return PipelineModel.load(path)


def _round_probability(probability: Column) -> Column:
    """Round to six decimals to hide floating-point noise from nondeterministic summation order."""
    return F.round(probability, 6)


def _log_metric(pending: Transaction, metric: str, value: float | None) -> None:
    pending.marks[metric] = value
    logger.info("%s: %s", metric, value)
