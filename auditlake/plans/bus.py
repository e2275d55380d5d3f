"""The bus at work: publishing, consuming and backfilling."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import timestamp_literal
from auditlake.jobs import derived, ingest, publishing
from auditlake.jobs.live_reports import LiveLog
from auditlake.operators import messages, ordering
from auditlake.plans.common import create_empty_store, create_store_with_log
from auditlake.schemas import (
    AUDIT_EVENTS,
    BUS_MESSAGES,
    LOOKUP_REQUESTS,
    PLATFORM_OUTBOX,
    SAVED_SEARCHES,
)
from auditlake.session import run_concurrently, materialize_and_count, scratch_folder
from auditlake.sources import audit_log
from auditlake.sources.json_lines import write_json_lines
from auditlake.sources.store import Snapshot, Store
from auditlake.sources.tables import scan_table, scan_tables
from auditlake.sources.topics import FolderTopic
from auditlake.streaming.consumer import Follower, run_bus, start_audit_consumer
from auditlake.streaming.replay import batches_of, scratch_feed
from auditlake.streaming.runner import Schedule
from auditlake.vocabulary import PAYLOAD_FIELDS

RESTART_TEST_CUTOFF = datetime(2025, 4, 8, tzinfo=timezone.utc)
REPORT_TIMES = [datetime(2025, 4, day, tzinfo=timezone.utc) for day in (8, 15)]


class DrillInterruption(RuntimeError):
    """Stops the consumer on purpose, between writing a batch and saving its progress."""


def audit_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the waiting messages into the audit log, and give the events that it gained."""
    return audit_log.appended(_consume(spark, data_dir)).select(AUDIT_EVENTS.columns)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer, and give its counters per day of arrival."""
    return messages.ingest_counts(_consume(spark, data_dir).read(ingest.TALLIES))


def stream_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer while it corrects the stored daily statistics after every batch."""
    return _consume(spark, data_dir, derived.extend_statistics).read(
        derived.STATISTICS_TABLE
    )


def audit_consumer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill the consumer's recovery, and account for every delivery per partition.

    The consumer takes the messages before `DRILL_STOP` and stops. It resumes with the rest and is
    interrupted right after writing them. On the next start Spark runs that batch again, and a last
    start finds nothing new. Neither of those two may change the store.
    """
    store = create_store_with_log(spark, data_dir)
    deliveries = scan_table(spark, data_dir, BUS_MESSAGES)
    topic = scratch_feed(deliveries)
    is_early = F.col("received_at") < timestamp_literal(RESTART_TEST_CUTOFF)
    topic.add(deliveries.filter(is_early))
    start_audit_consumer(topic.stream(), store).awaitTermination()
    topic.add(deliveries.filter(~is_early))
    _consume_until_interrupted(topic.stream(), store)
    state = store.snapshot()
    for _ in range(2):
        start_audit_consumer(topic.stream(), store).awaitTermination()
    if store.snapshot().version != state.version:
        raise RuntimeError("The consumer wrote again although no message was new")

    is_late = F.col("created_at") >= timestamp_literal(RESTART_TEST_CUTOFF)
    stored = (
        audit_log.appended(state)
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("stored"),
            F.count_if(is_late).alias("stored_after_restart"),
        )
    )
    counted = (
        state.read(ingest.TALLIES)
        .groupBy("topic_partition")
        .agg(
            F.expr("max(last_offset) + 1").alias("next_offset"),
            F.expr("sum(stored + refused)").alias("deliveries"),
            F.sum("refused").alias("refused"),
        )
    )
    columns = ("next_offset", "deliveries", "stored", "stored_after_restart", "refused")
    accounts = counted.join(stored, "topic_partition", "left").fillna(0)
    return accounts.select("topic_partition", *columns)


def live_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a week of messages at a time, and after each list recent events, trails and hits."""
    store = create_store_with_log(spark, data_dir)
    deliveries, *asked = scan_tables(
        spark, data_dir, BUS_MESSAGES, LOOKUP_REQUESTS, SAVED_SEARCHES
    )
    topic = scratch_feed(deliveries)
    is_early = F.col("received_at") < timestamp_literal(REPORT_TIMES[0])

    def report(now: datetime, received: DataFrame) -> DataFrame:
        topic.add(received)
        start_audit_consumer(
            topic.stream(),
            store,
            keep_current=[derived.extend_search_index],
            schedule=Schedule(
                after_batch=lambda state: LiveLog(state, now).register_views()
            ),
        ).awaitTermination()
        return LiveLog(store.snapshot(), now).listings(*asked)

    first, last = map(
        report, REPORT_TIMES, map(deliveries.where, [is_early, ~is_early])
    )
    return first.union(last)


def rebuild_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages as JSON lines, then fill an empty log from that archive."""
    store = create_empty_store(spark)
    archive = scratch_folder(spark, "archive")
    write_json_lines(scan_table(spark, data_dir, BUS_MESSAGES), archive)
    ingest.load_archive(store, archive)
    return audit_log.appended(store.snapshot()).select(
        "event_id",
        *messages.MESSAGE_KEY,
        "event_type",
        "platform",
        "timestamp",
        "event_date",
        *PAYLOAD_FIELDS,
    )


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the outbox to a topic, and give the messages as a consumer would find them."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    outbox = scan_table(spark, data_dir, PLATFORM_OUTBOX)
    publishing.publish_outbox(outbox, topic, create_empty_store(spark))
    return publishing.decode_published_events(topic.read())


def bus_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the outbox over a topic into the log, and show its effect on the statistics."""
    store = create_store_with_log(spark, data_dir)
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    return run_bus(scan_table(spark, data_dir, PLATFORM_OUTBOX), topic, store)


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each outbox row the time-ordered UUID under which it would be published."""
    rows = scan_table(spark, data_dir, PLATFORM_OUTBOX).select(
        "outbox_id", "occurred_at"
    )
    return publishing.assign_event_ids(rows.distinct()).selectExpr(
        "outbox_id", "event_id", "left(event_id, 15) AS id_prefix"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the outbox rows in time order, carrying on from the log's highest id."""
    outbox, events = scan_tables(spark, data_dir, PLATFORM_OUTBOX, AUDIT_EVENTS)
    rows, count = materialize_and_count(
        outbox.selectExpr(
            "outbox_id", "occurred_at", "occurred_at IS NULL AS undated"
        ).distinct()
    )
    order = ["undated", "occurred_at", "outbox_id"]
    return ordering.assign_ids(rows, ordering.get_max_id(events), order, count).drop(
        "undated"
    )


def _consume(spark: SparkSession, data_dir: str, *keep_current: Follower) -> Snapshot:
    store, batches = run_concurrently(
        spark,
        lambda: create_store_with_log(spark, data_dir),
        lambda: batches_of(scan_table(spark, data_dir, BUS_MESSAGES), "received_at"),
    )
    for stream in batches:
        start_audit_consumer(
            stream, store, keep_current=keep_current
        ).awaitTermination()
    return store.snapshot()


def _consume_until_interrupted(deliveries: DataFrame, store: Store) -> None:
    def interrupt(_: Snapshot) -> None:
        raise DrillInterruption("Interrupted on purpose, as part of the recovery drill")

    query = start_audit_consumer(
        deliveries, store, schedule=Schedule(after_batch=interrupt)
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if DrillInterruption.__name__ not in str(error):
            raise
