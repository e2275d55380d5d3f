"""Plans for parsing, profiling and searching event payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_values import parse_strict_object
from auditlake.jobs import derived
from auditlake.jobs.live_reports import LiveLog
from auditlake.operators import messages, payloads, search
from auditlake.operators.dispatch import Dispatcher, Handler
from auditlake.operators.filters import filter_by_values
from auditlake.plans.common import create_empty_store
from auditlake.schemas import (
    AUDIT_EVENTS,
    BUS_MESSAGES,
    PROSE_EVENTS,
    PROSE_SEARCHES,
    SAVED_SEARCHES,
)
from auditlake.sources.store import Store
from auditlake.sources.tables import scan_repartitioned, scan_table
from auditlake.vocabulary import FINDING_TYPES, HANDLED_TYPES, REGULATORY_TYPES

INDEX_STORE_SETTING = "spark.auditlake.indexStore"


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's workspace, framework, region and severity into columns."""
    return payloads.extract_payload_fields(scan_table(spark, data_dir, AUDIT_EVENTS))


def extract_payload_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's `jurisdiction` as JSON, regardless of the structure the producer used."""
    events = scan_table(spark, data_dir, AUDIT_EVENTS)
    return payloads.extract_payload_object(events, "jurisdiction")


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message to canonical JSON and count the messages with the same value."""
    deduplicated = messages.deduplicate_messages(
        scan_table(spark, data_dir, BUS_MESSAGES)
    )
    decoded = parse_strict_object(deduplicated, "message_value", []).filter("decoded")
    return payloads.normalize_payloads(
        decoded.select(*messages.MESSAGE_KEY, "message_value"), "message_value"
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types observed for each event type and version."""
    return payloads.payload_key_profile(
        scan_repartitioned(spark, data_dir, AUDIT_EVENTS)
    )


def dispatch_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch events by type to three handlers, each extracting one field as `detail`."""

    def make_handler(field_name: str) -> Handler:
        return lambda events: payloads.with_payload_fields(events, field_name).select(
            "event_id", "event_type", F.col(field_name).alias("detail")
        )

    other_types = [
        event_type
        for event_type in HANDLED_TYPES
        if event_type not in REGULATORY_TYPES + FINDING_TYPES
    ]
    return (
        Dispatcher()
        .register("regulatory", REGULATORY_TYPES, make_handler("framework"))
        .register("finding", FINDING_TYPES, make_handler("severity"))
        .register("audit", other_types, make_handler("platform"))
        .dispatch(scan_table(spark, data_dir, AUDIT_EVENTS))
        .select("event_id", "event_type", "handler_name", "detail")
    )


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit log's inverted index of term frequencies per event."""
    store = create_empty_store(spark)
    with store.transaction() as txn:
        derived.extend_search_index(txn, scan_table(spark, data_dir, AUDIT_EVENTS))
    return store.read(derived.POSTINGS_TABLE)


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved keyword search, find the events whose payload contains all its terms."""
    return search.search_events(*_load_searches_and_events(spark, data_dir, "words"))


def search_indexed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword searches against the inverted index without reading indexed payloads.

    Uses the index in the store at `spark.auditlake.indexStore`, or builds one if that is unset.
    """
    searches = scan_table(spark, data_dir, SAVED_SEARCHES)
    if store_path := spark.conf.get(INDEX_STORE_SETTING, None):
        return LiveLog(Store(spark, store_path).snapshot()).search(searches)
    postings = build_search_index(spark, data_dir)
    return search.search_index(
        filter_by_values(searches, search_mode="words"), postings
    )


def search_events_full_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword searches with English stemming, so that 'encryption' matches 'encrypted'."""
    return search.search_events_in_english(
        *_load_searches_and_events(spark, data_dir, "words")
    )


def search_prose_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search events containing full English documents, including addresses and compound words."""
    searches = filter_by_values(
        scan_table(spark, data_dir, PROSE_SEARCHES), search_mode="words"
    )
    return search.search_events_in_english(
        searches, scan_repartitioned(spark, data_dir, PROSE_EVENTS)
    )


def fuzzy_search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved fuzzy search, find the events containing a similarly spelled word."""
    return search.fuzzy_search_events(
        *_load_searches_and_events(spark, data_dir, "fuzzy")
    )


def _load_searches_and_events(
    spark: SparkSession, data_dir: str, mode: str
) -> tuple[DataFrame, DataFrame]:
    searches = filter_by_values(
        scan_table(spark, data_dir, SAVED_SEARCHES), search_mode=mode
    )
    return searches, scan_repartitioned(spark, data_dir, AUDIT_EVENTS)
