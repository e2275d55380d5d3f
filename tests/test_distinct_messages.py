"""Tests that message deduplication removes duplicates without shuffling other payloads."""

from auditlake.operators import joins
from auditlake.operators.messages import MESSAGE_KEY, deduplicate_messages
from auditlake.schemas import BUS_MESSAGES
from auditlake.sources.tables import scan_table
from tests.support import (
    assert_same_rows,
    frame,
    make_message,
    records,
    collect_sorted_rows,
    count_shuffled_rows,
    write_table,
)


def test_shuffles_only_duplicate_payloads(spark, tmp_path):
    write_table(
        tmp_path, BUS_MESSAGES, [make_message(n) for n in (*range(500), *[7] * 200)]
    )
    deduplicated_df = deduplicate_messages(scan_table(spark, tmp_path, BUS_MESSAGES))
    assert collect_sorted_rows(deduplicated_df, "topic_offset") == [
        (n,) for n in range(500)
    ]
    assert count_shuffled_rows(deduplicated_df, "topic_offset") == 1


def test_deduplicates_null_keys_and_conflicting_payloads_with_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    # Synthetic edge cases that a real broker would not produce.
    edge_cases = [
        make_message(1, "other text"),
        make_message(2) | {"message_value": None},
        make_message(3) | {"topic_partition": None},
        make_message(4) | {"topic_partition": 3, "topic_offset": None},
        *(make_message(n) | dict.fromkeys(MESSAGE_KEY) for n in (5, 6)),
    ]
    for rows in ([], [*edge_cases, *(make_message(n % 80) for n in range(100))]):
        messages_df = frame(spark, BUS_MESSAGES, rows).coalesce(1)
        expected = records(messages_df.dropDuplicates(MESSAGE_KEY))
        assert_same_rows(records(deduplicate_messages(messages_df)), expected)
