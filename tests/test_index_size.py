"""Tests that the search index stays compact and is written in segments of bounded size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from auditlake.jobs import compaction, derived, live_reports
from auditlake.operators import search
from auditlake.plans import bus, payloads
from auditlake.plans.common import create_store_with_log
from auditlake.schemas import (
    AUDIT_EVENTS,
    BUS_MESSAGES,
    LOOKUP_REQUESTS,
    SAVED_SEARCHES,
)
from auditlake.session import SMALL_TABLE_BYTES, overridden, shared_folder, stage
from auditlake.sources import audit_log
from tests.support import (
    assert_same_rows,
    make_event,
    frame,
    make_message,
    records,
    collect_sorted_rows,
    count_scanned_rows,
    write_table,
)

EVENT_COUNT = 40_000
WORDS = [f"w{n}" for n in range(20)]


def list_index_files(postings):
    return [Path(uri.removeprefix("file:")) for uri in postings.inputFiles()]


def list_all_index_files(spark):
    return set(
        Path(shared_folder(spark)).glob(
            f"auditlake/store-*/{derived.POSTINGS_TABLE}/*/*.parquet"
        )
    )


def id_bytes_per_posting(files):
    """Return the mean uncompressed `event_id` bytes per posting. Plain encoding takes 40."""
    row_groups = [
        g for file in files for g in pq.read_metadata(file).to_dict()["row_groups"]
    ]
    id_chunks = [
        c
        for group in row_groups
        for c in group["columns"]
        if c["path_in_schema"] == "event_id"
    ]
    return sum(c["total_uncompressed_size"] for c in id_chunks) / sum(
        c["num_values"] for c in id_chunks
    )


@pytest.fixture
def long_log(spark, tmp_path):
    """Yield a directory whose log is read by a single task, like each file of a large log."""
    events = [
        make_event(n, payload={f"k{n % 1000}": " ".join(WORDS)})
        for n in range(EVENT_COUNT)
    ]
    write_table(tmp_path, AUDIT_EVENTS, events)
    saved_search = {"search_id": 1, "search_mode": "words", "search_text": "w3 k7"}
    write_table(tmp_path, SAVED_SEARCHES, [saved_search])
    with overridden(spark, {SMALL_TABLE_BYTES.key: 0}):
        yield tmp_path


def test_index_does_not_store_full_event_id_per_posting(spark, long_log):
    postings = payloads.build_search_index(spark, long_log)
    assert postings.count() == EVENT_COUNT * (len(WORDS) + 1)
    assert id_bytes_per_posting(list_index_files(postings)) < 5


@pytest.mark.parametrize("limit", [{"segmentEvents": 10}, {"segmentBytes": 220}])
def test_each_file_is_one_sorted_segment(spark, store, limit):
    rows = [make_event(n, payload={"z": f"leak leak {n:03}"}) for n in range(200)]
    events = frame(spark, AUDIT_EVENTS, rows).coalesce(1)

    def get_max_events_per_file():
        postings = store.read(derived.POSTINGS_TABLE)
        assert_same_rows(records(postings), records(search.index_events(events)))
        segments = [
            pq.ParquetFile(file).read().to_pydict()
            for file in list_index_files(postings)
        ]
        assert all(segment["term"] == sorted(segment["term"]) for segment in segments)
        return max(len(set(segment["event_id"])) for segment in segments)

    with overridden(
        spark, {f"spark.auditlake.{key}": size for key, size in limit.items()}
    ):
        for batch_df in (events.filter("id < 100"), events):
            with store.transaction() as txn:
                derived.extend_search_index(txn, batch_df)
    assert get_max_events_per_file() == 10
    with overridden(spark, {"spark.auditlake.segmentEvents": 50}):
        compaction.compact_tables(store)
    assert 40 <= get_max_events_per_file() <= 50


def test_consumer_maintains_compact_index_of_existing_and_new_events(spark, long_log):
    write_table(long_log, BUS_MESSAGES, [make_message(EVENT_COUNT + 7, k7="w3")])
    write_table(long_log, LOOKUP_REQUESTS, [])
    existing_files = list_all_index_files(spark)
    hits = bus.live_log_reports(spark, long_log).filter("report = 'search'")
    expected = [(n,) for n in range(7, EVENT_COUNT + 8, 1000) for _ in bus.REPORT_TIMES]
    assert collect_sorted_rows(hits, "event_id") == expected
    assert id_bytes_per_posting(list_all_index_files(spark) - existing_files) < 5


def test_search_without_store_builds_compact_index(spark, long_log):
    existing_files = list_all_index_files(spark)
    hits = payloads.search_indexed_events(spark, long_log)
    assert collect_sorted_rows(hits, "event_id", "hit_count") == [
        (n, 2) for n in range(7, EVENT_COUNT, 1000)
    ]
    assert id_bytes_per_posting(list_all_index_files(spark) - existing_files) < 5


def test_report_with_many_terms_skips_nonmatching_parquet_pages(
    spark, long_log, monkeypatch
):
    store = create_store_with_log(spark, long_log)
    scanned_counts = []
    with store.transaction() as txn:
        derived.extend_search_index(txn, audit_log.read(txn).filter("id < 20000"))

    def stage_spy(df):
        if any(f"/{derived.POSTINGS_TABLE}/" in path for path in df.inputFiles()):
            scanned_counts.append(count_scanned_rows(df))
        return stage(df)

    monkeypatch.setattr(live_reports, "stage", stage_spy)
    search_texts = ["k7 w9", " ".join(f"absent{n}" for n in range(250)), "", None]
    searches = [
        {"search_id": n, "search_mode": "words", "search_text": text}
        for n, text in enumerate(search_texts)
    ]
    listings = live_reports.LiveLog(store.snapshot()).listings(
        frame(spark, LOOKUP_REQUESTS, []), frame(spark, SAVED_SEARCHES, searches)
    )
    hits = collect_sorted_rows(
        listings.filter("report = 'search'"), "request_id", "event_id"
    )
    assert hits == [(0, n) for n in range(7, EVENT_COUNT, 1000)]
    assert 0 < sum(scanned_counts) < store.read(derived.POSTINGS_TABLE).count() / 3
