"""Tests for live reports on the audit log maintained by the consumer."""

import re
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

from auditlake.jobs import derived
from auditlake.jobs.live_reports import LiveLog
from auditlake.operators.search import search_events
from auditlake.plans import bus
from auditlake.plans.common import create_store_with_log
from auditlake.schemas import (
    AUDIT_EVENTS,
    BUS_MESSAGES,
    LOOKUP_REQUESTS,
    SAVED_SEARCHES,
)
from auditlake.session import overridden, shared_folder
from auditlake.sources import audit_log
from auditlake.sources.tables import scan_table
from auditlake.vocabulary import PAYLOAD_FIELDS
from tests.row_by_row import field_text, parse_json_object
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    frame,
    physical_plan,
    read_table,
    records,
    collect_sorted_rows,
    write_table,
)

MINUTES_PER_DAY = 24 * 60


def reference_listings(events, requests, hits, as_of):
    listings = defaultdict(list)
    listings["recent", 0] = [
        e for e in events if e["timestamp"] >= as_of - timedelta(days=7)
    ]
    for request in requests:
        kind, value = request["lookup_kind"], request["lookup_value"]
        if kind in ("correlation", "user") and value is not None:
            matches = [e for e in events if e[f"{kind}_id"] == value]
            if kind == "user" and request["from_time"]:
                matches = [e for e in matches if e["timestamp"] >= request["from_time"]]
            if kind == "user" and request["to_time"]:
                matches = [e for e in matches if e["timestamp"] < request["to_time"]]
            listings[kind, request["request_id"]] = matches
    events_by_id = {e["event_id"]: e for e in events}
    for hit in hits:
        if hit["event_id"] in events_by_id:
            listings["search", hit["search_id"]].append(events_by_id[hit["event_id"]])
    for (report, request_id), matches in listings.items():
        matches = sorted(
            matches, key=lambda e: (e["timestamp"], e["event_id"]), reverse=True
        )
        for rank, row in enumerate(matches, 1):
            payload = parse_json_object(row["event_data"])
            fields = {
                name: field_text(payload, path) for name, path in PAYLOAD_FIELDS.items()
            }
            metadata = {
                "as_of": as_of,
                "report": report,
                "request_id": request_id,
                "recency_rank": rank,
            }
            yield row | fields | metadata


def test_reports_match_log_as_of_each_report_time(spark, awkward_dir):
    existing_events = read_table(awkward_dir, AUDIT_EVENTS)
    new_events = records(bus.audit_consumer(spark, awkward_dir))
    searches = scan_table(spark, awkward_dir, SAVED_SEARCHES).filter(
        "search_mode = 'words'"
    )
    hits = records(
        search_events(
            searches, frame(spark, AUDIT_EVENTS, existing_events + new_events)
        )
    )
    result, expected = bus.live_log_reports(spark, awkward_dir), []
    for as_of in bus.REPORT_TIMES:
        events = existing_events + [
            e
            for e in new_events
            if as_of == bus.REPORT_TIMES[-1] or e["created_at"] < as_of
        ]
        expected += reference_listings(
            events, read_table(awkward_dir, LOOKUP_REQUESTS), hits, as_of
        )
    assert {row["report"] for row in expected} == {
        "recent",
        "correlation",
        "user",
        "search",
    }
    assert_same_rows(
        records(result), [{n: row[n] for n in result.columns} for row in expected]
    )
    assert spark.sql("SELECT sum(event_count) FROM event_statistics").first()[0] == len(
        existing_events + new_events
    )


def make_lookup_request(request_id, kind, value, start=None, end=None):
    request = {"request_id": request_id, "lookup_kind": kind, "lookup_value": value}
    return request | {"from_time": start, "to_time": end}


def get_audit_trails(spark, directory, events, requests):
    write_table(directory, AUDIT_EVENTS, events)
    log = LiveLog(
        create_store_with_log(spark, directory).snapshot(), at(100 * MINUTES_PER_DAY)
    )
    return log.listings(
        frame(spark, LOOKUP_REQUESTS, requests), frame(spark, SAVED_SEARCHES, [])
    )


def test_audit_trail_is_not_materialized_per_request(spark, tmp_path):
    events = [make_event(n, user_id="busy", correlation_id="busy") for n in range(1000)]
    requests = [
        make_lookup_request(n, kind, "busy")
        for n in range(100)
        for kind in ("user", "correlation")
    ]
    scratch_dir = Path(shared_folder(spark))
    existing_files = set(scratch_dir.rglob("part-*"))
    trails = get_audit_trails(spark, tmp_path, events, requests)
    bytes_written = sum(
        file.stat().st_size
        for file in set(scratch_dir.rglob("part-*")) - existing_files
    )
    rank_counts = trails.groupBy("event_id", "recency_rank").count()
    assert collect_sorted_rows(rank_counts) == [
        (n, 1000 - n, len(requests)) for n in range(1000)
    ]
    assert bytes_written / (len(events) * len(requests)) < 5


def test_audit_trail_ranking_handles_ties_null_timestamps_and_duplicate_request_ids(
    spark, tmp_path
):
    timestamps = {1: at(5), 2: at(5), 3: at(1), 4: None}
    events = [
        make_event(n, user_id="a", id=9 - n, timestamp=ts)
        for n, ts in timestamps.items()
    ]
    events.append(make_event(5, user_id="b", id=1, timestamp=at(3), correlation_id="a"))
    requests = [
        make_lookup_request(1, "user", "a"),
        make_lookup_request(2, "user", "a", end=at(5)),
        *(make_lookup_request(n, "correlation", "a", start=at(9)) for n in (7, 8, 9)),
        *(make_lookup_request(4, "user", user, start=at(1)) for user in "ab"),
        *[make_lookup_request(5, "user", "b")] * 2,
        make_lookup_request(6, "correlation", None),
    ]
    expected = {
        1: [2, 1, 3, 4],
        2: [3],
        4: [2, 1, 5, 3],
        5: [5, 5],
        7: [5],
        8: [5],
        9: [5],
    }
    trails = get_audit_trails(spark, tmp_path, events, requests)
    assert collect_sorted_rows(trails, "request_id", "recency_rank", "event_id") == [
        (request_id, rank, n)
        for request_id, event_ids in expected.items()
        for rank, n in enumerate(event_ids, 1)
    ]


def test_audit_trails_and_searches_share_one_scan_and_parse_only_matched_events(
    spark, tmp_path, as_if_large, written_plans
):
    events = [
        make_event(
            1, user_id="a", correlation_id="b", payload={"workspace_id": "leak"}
        ),
        *[make_event(2, user_id="b", correlation_id="a")] * 2,
        make_event(3, payload={"summary": "leak"}),
        make_event(4, user_id="a", event_data=None),
        make_event(5),
    ]
    write_table(tmp_path, AUDIT_EVENTS, events)
    store = create_store_with_log(spark, tmp_path)
    with store.transaction() as txn:
        derived.extend_search_index(txn, audit_log.read(txn))
    requests = [
        make_lookup_request(n, "user", user)
        for n, user in enumerate(["a", "a", "a", "b", None])
    ]
    requests.append(make_lookup_request(5, "correlation", "b"))
    saved_search = {"search_id": 6, "search_mode": "words", "search_text": "leak"}

    written_plans.clear()
    listings = LiveLog(store.snapshot(), at(100 * MINUTES_PER_DAY)).listings(
        frame(spark, LOOKUP_REQUESTS, requests),
        frame(spark, SAVED_SEARCHES, [saved_search]),
    )
    expected = {0: [4, 1], 1: [4, 1], 2: [4, 1], 3: [2, 2], 5: [1], 6: [3, 1]}
    assert collect_sorted_rows(
        listings, "request_id", "recency_rank", "event_id", "workspace_id"
    ) == [
        (request_id, rank, n, "leak" if n == 1 else None)
        for request_id, event_ids in expected.items()
        for rank, n in enumerate(event_ids, 1)
    ]
    plans = [*written_plans, physical_plan(listings)]
    shared_plan, recent_plan = (
        plan for plan in plans for _ in re.findall("ReadSchema.*event_data", plan)
    )
    assert "GreaterThanOrEqual(timestamp" in recent_plan
    plan_before_parsing = shared_plan[: shared_plan.index("from_json")]
    assert len(re.findall(r"\n\(\d+\) BroadcastHashJoin", plan_before_parsing)) == 3
