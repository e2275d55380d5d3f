"""Tests for event IDs, topics, and publishing from the outbox to the audit log."""

import json
from collections import Counter
from uuid import RFC_4122, UUID

from auditlake.functions.times import EPOCH
from auditlake.jobs import publishing
from auditlake.plans import bus, payloads
from auditlake.schemas import BUS_MESSAGES, PLATFORM_OUTBOX
from tests.row_by_row import parse_json_object
from tests.support import (
    TICK,
    assert_same_rows,
    at,
    collect_column,
    frame,
    read_table,
    records,
)


def read_outbox_rows(data_dir):
    return {row["outbox_id"]: row for row in read_table(data_dir, PLATFORM_OUTBOX)}


def is_dated(row):
    return row["occurred_at"] is not None and row["occurred_at"] >= EPOCH


def make_action(outbox_id, **overrides):
    row = {"platform": "scan", "event_type": "LawFetched", "workspace_id": "ws1"}
    return row | {"outbox_id": outbox_id, "occurred_at": at(outbox_id)} | overrides


def test_event_ids_are_unique_uuid7_and_encode_event_time(spark, data_dir):
    outbox = read_outbox_rows(data_dir)
    assigned = records(bus.assign_event_ids(spark, data_dir))
    assert len(assigned) == len(outbox)
    distinct_ids = {row["event_id"] for row in assigned} - {None}
    assert len(distinct_ids) == sum(map(is_dated, outbox.values()))
    for row in assigned:
        source = outbox[row["outbox_id"]]
        if is_dated(source):
            parsed = UUID(row["event_id"])
            assert (str(parsed), parsed.version, parsed.variant) == (
                row["event_id"],
                7,
                RFC_4122,
            )
            assert parsed.int >> 80 == (source["occurred_at"] - EPOCH) // (1000 * TICK)
            assert row["id_prefix"] == row["event_id"][:15]


def test_event_id_depends_only_on_row_and_producer(spark):
    def get_first_id(rows, producer=0):
        assigned_df = publishing.assign_event_ids(
            frame(spark, PLATFORM_OUTBOX, rows), producer
        )
        return collect_column(assigned_df, "event_id", "outbox_id")[0]

    assert (
        get_first_id([make_action(1)])
        == get_first_id([make_action(2), make_action(1)])
        != get_first_id([make_action(1)], 1)
    )


def test_published_messages_match_outbox_and_preserve_per_key_order(spark, data_dir):
    valid_rows = [
        row
        for row in read_outbox_rows(data_dir).values()
        if is_dated(row) and None not in (row["platform"], row["event_type"])
    ]
    key_counts, expected = Counter(), []
    for row in sorted(
        valid_rows, key=lambda row: (row["occurred_at"], row["outbox_id"])
    ):
        key = row.pop("workspace_id")
        key_counts[key] += 1
        row.update(row.pop("jurisdiction") or {"framework": None, "region": None})
        row.update(
            timestamp=row.pop("occurred_at"), severity=row.pop("change_severity")
        )
        row.update(
            message_key=key, key_position=None if key is None else key_counts[key]
        )
        expected.append(row)
    published = records(bus.publish_events(spark, data_dir))
    for row in published:
        value = json.loads(row.pop("message_value"))
        assert (value["event_id"], value["event_version"]) == (row.pop("event_id"), 1)
        assert value.get("workspace_id") == row["message_key"]
    assert_same_rows(published, expected)


def test_messages_are_equal_iff_json_values_are_equal(spark, data_dir):
    def canonicalize_json(text):
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)

    values = {
        (row["topic_partition"], row["topic_offset"]): canonicalize_json(
            row["message_value"]
        )
        for row in read_table(data_dir, BUS_MESSAGES)
        if parse_json_object(row["message_value"]) is not None
    }
    counts = Counter(values.values())
    normalized = records(payloads.payload_text(spark, data_dir))
    assert len(normalized) == len(values)
    for row in normalized:
        value = values[row["topic_partition"], row["topic_offset"]]
        assert (canonicalize_json(row["normalized_text"]), row["equal_messages"]) == (
            value,
            counts[value],
        )
