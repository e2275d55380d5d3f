"""Read and write a store's append-only audit log.

Appended events are partitioned by UTC date. Besides the log columns, each row stores the four
standard payload fields, so filters on them avoid JSON parsing, and its source message's topic
partition and offset. A log can also be initialized from existing Parquet files, which are read
in place until compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.functions.json_values import with_fields
from auditlake.functions.times import utc_day
from auditlake.schemas import AUDIT_EVENTS, BUS_MESSAGES
from auditlake.session import SLICE_ROWS, run_concurrently
from auditlake.sources import id_ledger
from auditlake.sources.feeds import Feed
from auditlake.sources.store import LOG_TABLES, Snapshot, Store, Transaction
from auditlake.sources.tiers import append_merging
from auditlake.vocabulary import PAYLOAD_FIELDS

APPENDED, IMPORTED = LOG_TABLES
EVENT_IDS = "event_ids"

_LAST_ID_KEY = "events.last_id"
_IDS_REGISTERED = "imported_events.ids_listed"


def initialize_from_import(store: Store, path: str) -> None:
    """Initialize an empty log from the events at `path`. Idempotent for the same path."""
    with store.transaction() as txn:
        if _LAST_ID_KEY not in txn.marks:
            txn.attach(IMPORTED, path, AUDIT_EVENTS.schema)
            txn.marks[_LAST_ID_KEY] = (
                txn.read(IMPORTED).agg(F.max("id")).first()[0] or 0
            )
            txn.marks[IMPORTED] = path
        elif txn.marks.get(IMPORTED) != path:
            raise ValueError(
                f"The log at {store.root} is not empty and did not start from {path}"
            )


def last_id(state: Snapshot) -> int:
    """Return the log's maximum ID from snapshot metadata, without scanning the log."""
    return state.marks.get(_LAST_ID_KEY, 0)


def imported(state: Snapshot) -> DataFrame:
    """Read the imported events that have not been compacted yet, adding `event_date`."""
    return state.read(IMPORTED, AUDIT_EVENTS.schema).withColumn(
        "event_date", utc_day("timestamp")
    )


def appended(state: Snapshot) -> DataFrame:
    """Read the date-partitioned events with all stored columns."""
    return state.read(APPENDED, _stored_schema())


def read(state: Snapshot, payload_fields: bool = False) -> DataFrame:
    """Read all events with `event_date` and, optionally, the standard payload fields."""
    imported_events = imported(state)
    if payload_fields:
        imported_events = with_fields(imported_events, "event_data", PAYLOAD_FIELDS)
    return imported_events.union(appended(state).select(imported_events.columns))


def forward_new_events(state: Snapshot, feed: Feed) -> None:
    """Incrementally append new events to `feed` for downstream streaming jobs.

    The log's directories cannot be streamed directly: they also hold compacted and uncommitted files.
    """
    events = read(state)
    last_forwarded_id = feed.read().agg(F.max("id")).first()[0]
    if last_forwarded_id is None:
        feed.add(events)
    elif last_forwarded_id < last_id(state):
        feed.add(events.filter(F.col("id") > last_forwarded_id))


def register_imported_ids(txn: Transaction, compacted: DataFrame | None = None) -> None:
    """Record imported event IDs in the ledger once, so batches need not scan the imported files.

    If given, `compacted` must contain all imported events and is read instead of those files.
    """
    if txn.has(IMPORTED) and not txn.marks.get(_IDS_REGISTERED):
        events = (
            imported(txn)
            if compacted is None
            else compacted.filter("topic_offset IS NULL")
        )
        id_ledger.record_ids(txn, EVENT_IDS, events, in_bulk=True)
        txn.marks[_IDS_REGISTERED] = True


def get_known_ids(
    state: Snapshot, incoming: DataFrame, incoming_count: int
) -> DataFrame:
    """Return logged event IDs, including at least those that also appear in `incoming`.

    `register_imported_ids` must have been called first.
    """
    return id_ledger.lookup_ids(state, EVENT_IDS, incoming, incoming_count)


def with_stored_columns(events: DataFrame) -> DataFrame:
    """Project events that already have `event_date` onto the log's storage schema.

    Imported events have no source message, so their topic partition and offset are null.
    """
    missing_cols = [name for name in BUS_MESSAGES.key if name not in events.columns]
    events = events.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("long")))
    return with_fields(events, "event_data", PAYLOAD_FIELDS).select(
        _stored_schema().names
    )


def append(
    txn: Transaction, events: DataFrame, max_id: int, in_bulk: bool = False
) -> None:
    """Append new, validated events with IDs greater than `last_id` and up to `max_id`.

    Events appended with `in_bulk` are never merged with subsequent small batches.
    """
    spark, dated_events = txn.spark, events.withColumn(
        "event_date", utc_day("timestamp")
    )
    is_small_batch = max_id - last_id(txn) <= SLICE_ROWS.value(spark) and not in_bulk
    if is_small_batch:
        # Otherwise Spark would use a single task and write the date partitions sequentially.
        dated_events = dated_events.repartition(
            spark.sparkContext.defaultParallelism, "event_date"
        )

    def write_partitions() -> None:
        output_df = with_stored_columns(dated_events)
        append_merging(
            txn,
            APPENDED,
            output_df,
            ["event_date"],
            ["timestamp"],
            in_bulk,
            is_small_batch,
        )

    run_concurrently(
        spark,
        write_partitions,
        lambda: id_ledger.record_ids(txn, EVENT_IDS, events, in_bulk),
    )
    txn.marks[_LAST_ID_KEY] = max_id


def _stored_schema() -> StructType:
    schema = AUDIT_EVENTS.schema
    for name in BUS_MESSAGES.key:
        schema.add(name, "long")
    for name in PAYLOAD_FIELDS:
        schema.add(name, "string")
    return schema.add("event_date", "date")
