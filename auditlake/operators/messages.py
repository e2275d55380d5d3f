"""Decoding, validation and classification of raw bus deliveries for ingestion as events.

A *message* is identified by its partition and offset and may be *delivered* several times. It is
*valid* if it is a single JSON object of a handled type whose envelope matches the audit log schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import (
    with_column_computed_once,
    parse_strict_object,
)
from auditlake.functions.times import utc_day
from auditlake.operators import constraints
from auditlake.operators.joins import prefilter_by_event_id, split_possible_duplicates
from auditlake.operators.ordering import (
    requires_slicing,
    preceding_max,
    with_running_aggregates,
    running_sum,
)
from auditlake.schemas import BUS_MESSAGES, ENVELOPE
from auditlake.session import materialize_and_count, stage_and_aggregate
from auditlake.vocabulary import HANDLED_TYPES

MESSAGE_KEY = list(BUS_MESSAGES.key)
ARRIVAL_ORDER = ["received_at", *MESSAGE_KEY]
ENVELOPE_COLUMNS = [field.name for field in ENVELOPE]

ERROR_TYPES = ("decode", "unhandled", "storage")
"""Messages with a 'decode' or 'unhandled' error reach no handler, so do not count as consumed."""


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Keep one delivery per message, shuffling only the payloads of possible duplicates."""
    unique, possible_duplicates = split_possible_duplicates(deliveries, MESSAGE_KEY)
    return unique.union(possible_duplicates.dropDuplicates(MESSAGE_KEY))


def count_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per message, with its delivery count in `deliveries`."""
    first_values = [
        F.first(name).alias(name)
        for name in deliveries.columns
        if name not in MESSAGE_KEY
    ]
    return deliveries.groupBy(MESSAGE_KEY).agg(
        F.count("*").alias("deliveries"), *first_values
    )


def decode_events(deliveries: DataFrame) -> DataFrame:
    """Add the `decoded` flag and the envelope fields as unvalidated strings."""
    return parse_strict_object(deliveries, "message_value", ENVELOPE_COLUMNS)


def validate(
    deliveries: DataFrame, handled_types: Sequence[str] = HANDLED_TYPES
) -> DataFrame:
    """Add the typed envelope columns and `fault`, the first failed validation rule, if any.

    `sent_platform` is the original platform, before spaces beyond its length limit are trimmed.
    """
    validated = decode_events(deliveries).withColumns(
        {
            "_handled": F.col("event_type").isin(*handled_types),
            "sent_platform": F.col("platform"),
        }
    )
    validated = constraints.check_required(validated, ENVELOPE, into="_missing")
    validated = constraints.check_types(validated, ENVELOPE, into="_malformed")
    validated = constraints.check_lengths(validated, ENVELOPE, into="_overlong")
    validation_error = F.expr("""CASE WHEN NOT decoded THEN 'decode'
                WHEN _handled IS NOT TRUE THEN 'unhandled'
                WHEN size(_missing) > 0 THEN 'required'
                WHEN size(_malformed) > 0 THEN 'type'
                WHEN size(_overlong) > 0 THEN 'length' END""")
    return with_column_computed_once(validated, "fault", validation_error).drop(
        "decoded", "_handled", "_missing", "_malformed", "_overlong"
    )


def valid_messages(
    deliveries: DataFrame, handled_types: Sequence[str] = HANDLED_TYPES
) -> DataFrame:
    return validate(deliveries, handled_types).filter("fault IS NULL").drop("fault")


def stage_deliveries(validated: DataFrame) -> tuple[DataFrame, int]:
    """Stage validated deliveries with a unique `copy` id, and return them with their row count.

    Downstream steps then avoid reparsing and read the payloads only to store them. A batch too
    small to need slicing is coalesced to one partition, so it is classified without a shuffle.
    """
    with_ids = validated.withColumn("copy", F.monotonically_increasing_id())
    staged, row_count = stage_and_aggregate(with_ids, "count(*)")
    return (
        staged
        if requires_slicing(staged.sparkSession, row_count)
        else staged.coalesce(1)
    ), row_count


def accepted_messages(validated: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the arrival columns of the first valid message per event id not in `stored_events`.

    An invalid message never prevents a later one with the same event id from being accepted.
    """
    return (
        validated.filter("fault IS NULL")
        .groupBy("event_id")
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
        .join(stored_events.select("event_id"), "event_id", "left_anti")
        .select("first.*")
    )


def classify_messages(staged: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return one narrow row per message from `stage_deliveries`, with one of its `copy` ids.

    Each row has `is_accepted` and any extra columns of `accepted`. Deliveries that are not accepted
    are counted in `refused_deliveries`, with a `reason` and its `error_type`. Joining on the
    message key rather than the event id avoids hot keys.
    """
    accepted_flags = accepted.drop("received_at").withColumn("is_accepted", F.lit(True))
    return (
        count_deliveries(staged.select(*ARRIVAL_ORDER, "fault", "copy"))
        .join(accepted_flags, MESSAGE_KEY, "left")
        .fillna(False, ["is_accepted"])
        .withColumn("refused_deliveries", F.expr("deliveries - int(is_accepted)"))
        .withColumn(
            "reason",
            F.expr("if(refused_deliveries > 0, nvl(fault, 'duplicate'), NULL)"),
        )
        .withColumn(
            "error_type", F.expr(f"if(reason NOT IN {ERROR_TYPES}, 'storage', reason)")
        )
        .drop("fault")
    )


def dry_run(staged: DataFrame, row_count: int, events: DataFrame) -> DataFrame:
    """Classify staged deliveries as if ingesting them into a log that contains `events`."""
    stored_ids = prefilter_by_event_id(events.select("event_id"), staged, row_count)
    return classify_messages(staged, accepted_messages(staged, stored_ids))


def to_events(valid_df: DataFrame) -> DataFrame:
    """Map valid messages to the log's columns. A null timestamp defaults to the arrival time."""
    return valid_df.withColumns(
        {
            "timestamp": F.coalesce("timestamp", "received_at"),
            "created_at": F.col("received_at"),
        }
    ).withColumnRenamed("message_value", "event_data")


def quarantine(staged: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the raw messages that have a rejected delivery, with the rejection reason."""
    rejection_columns = ("error_type", "reason", "refused_deliveries")
    rejected = classified.filter("refused_deliveries > 0").select(
        "copy", *rejection_columns
    )
    columns = (*MESSAGE_KEY, "received_at", *rejection_columns, "message_value")
    return staged.join(rejected, "copy").select(*columns)


def aggregate_ingest_metrics(classified: DataFrame) -> DataFrame:
    """Aggregate metrics by arrival day, partition and error type, mergeable across batches."""
    received_date = utc_day("received_at").alias("received_date")
    return classified.groupBy(received_date, "topic_partition", "error_type").agg(
        F.count_if("is_accepted").alias("stored"),
        F.sum("refused_deliveries").alias("refused"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max("topic_offset").alias("last_offset"),
    )


def ingest_counts(metrics: DataFrame) -> DataFrame:
    """Count deliveries received, consumed and stored per arrival day, with running totals."""
    storage_errors = F.sum(F.expr("if(error_type = 'storage', refused, 0)"))
    daily_counts = metrics.groupBy("received_date").agg(
        F.sum(F.expr("stored + refused")).alias("received"),
        (F.sum("stored") + storage_errors).alias("consumed"),
        F.sum("stored").alias("stored"),
        storage_errors.alias("storage_errors"),
    )
    running_totals = {
        f"{name}_total": running_sum(F.col(name)) for name in ("consumed", "stored")
    }
    return with_running_aggregates(
        daily_counts, [], ["received_date"], **running_totals
    )


def error_counts(metrics: DataFrame) -> DataFrame:
    """Count rejected deliveries by error type, with the first and last arrival times."""
    return (
        metrics.filter("error_type IS NOT NULL")
        .groupBy("error_type")
        .agg(
            F.sum("refused").alias("error_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def duplicate_event_ids(valid_df: DataFrame, events: DataFrame) -> DataFrame:
    """Report repeated or already stored event ids, and how many duplicates differ in payload.

    The stored event takes precedence, or else the first arrival. Payloads are compared by SHA-256
    digest to avoid shuffling them, and the log is prefiltered to the incoming ids before hashing.
    """
    incoming_digests, digest_count = materialize_and_count(
        valid_df.groupBy("event_id", F.sha2("message_value", 256).alias("digest")).agg(
            F.count("*").alias("deliveries"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"),
        )
    )
    stored_digests = prefilter_by_event_id(
        events, incoming_digests, digest_count
    ).select("event_id", F.sha2("event_data", 256).alias("stored_digest"))
    same_as_stored = F.expr("if(digest = stored_digest, deliveries, 0)")
    return (
        incoming_digests.join(stored_digests, "event_id", "left")
        .groupBy("event_id", F.isnotnull("stored_digest").alias("in_log"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(same_as_stored).alias("same_as_stored"),
            F.min(F.struct("arrival", "deliveries")).alias("first"),
        )
        .filter("in_log OR deliveries > 1")
        .selectExpr(
            "event_id",
            "in_log",
            "deliveries",
            "if(in_log, NULL, first.arrival.topic_partition) AS winner_partition",
            "if(in_log, NULL, first.arrival.topic_offset) AS winner_offset",
            "deliveries - if(in_log, 0, 1) AS refused",
            "deliveries - if(in_log, same_as_stored, first.deliveries) AS differing",
        )
    )


def delivery_order_check(validated: DataFrame) -> DataFrame:
    """Count redeliveries, missing offsets and out-of-order events per topic partition.

    A valid message is out of order if an earlier offset with the same key has a later timestamp.
    """
    is_comparable = "fault IS NULL AND message_key IS NOT NULL"
    event_times = validated.selectExpr(
        *MESSAGE_KEY,
        "message_key",
        f"if({is_comparable}, timestamp, NULL) AS happened_at",
    )
    messages, message_count = materialize_and_count(count_deliveries(event_times))
    ordered = with_running_aggregates(
        messages,
        ["topic_partition", "message_key"],
        ["topic_offset"],
        row_count=message_count,
        latest_before=preceding_max(F.col("happened_at")),
    )
    return ordered.groupBy("topic_partition").agg(
        F.count("*").alias("message_count"),
        F.expr("sum(deliveries) - count(*)").alias("repeated_deliveries"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.expr("max(topic_offset) - min(topic_offset) - count(*) + 1").alias(
            "missing_offsets"
        ),
        F.expr("count_if(happened_at < latest_before)").alias("out_of_order"),
    )
