"""Incrementally update the tables derived from the audit log."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.reports import (
    STATISTICS_KEY,
    event_statistics,
    with_event_date,
)
from auditlake.operators.search import index_events
from auditlake.operators.sketches import daily_sketches
from auditlake.session import SEGMENT_BYTES, SEGMENT_EVENTS, stage
from auditlake.sources.store import Snapshot, Transaction

POSTINGS_TABLE = "postings"
SKETCHES_TABLE = "daily_sketches"
STATISTICS_TABLE = "event_statistics"

# Parquet falls back from dictionary encoding if the dictionary exceeds its page or saves no space
# on the first data page, so both pages fit twice a segment's events. Later pages are small, since
# searches read whole pages: Parquet checks page size after `min` rows, then every `max` rows.
_POSTINGS_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(4 * 2**20),
    "parquet.page.size": str(8 * 2**10),
    "parquet.page.row.count.limit": str(2 * SEGMENT_EVENTS.default),
    "parquet.page.size.row.check.min": str(2 * SEGMENT_EVENTS.default),
    "parquet.page.size.row.check.max": str(2_000),
}


def extend_search_index(pending: Transaction, log: DataFrame) -> None:
    """Index the new events in `log`. Each index file is sorted by term.

    A file covers one log segment regardless of the log's size, so its postings can be sorted in
    memory and event ids are dictionary-encoded rather than repeated for each term.
    """
    is_new = _advance_watermark(pending, POSTINGS_TABLE, log)
    if is_new is not None:
        postings = index_events(_partition_by_id_range(log.filter(is_new)))
        pending.append(
            POSTINGS_TABLE,
            postings.sortWithinPartitions("term"),
            **_POSTINGS_WRITE_OPTIONS,
        )


def compact_search_index(pending: Transaction) -> None:
    """Compact the index into one directory of full segments without changing its contents."""
    postings = pending.read(POSTINGS_TABLE)
    event_count = postings.agg(F.approx_count_distinct("event_id")).first()[0]
    num_segments = max(math.ceil(event_count / SEGMENT_EVENTS.value(pending.spark)), 1)
    repartitioned = postings.repartitionByRange(num_segments, "event_id")
    pending.replace(
        POSTINGS_TABLE,
        repartitioned.sortWithinPartitions("term"),
        **_POSTINGS_WRITE_OPTIONS,
    )


def get_watermark(snapshot: Snapshot, table: str) -> int | None:
    """Return the highest log `id` processed into a derived table, or None if there is none."""
    return snapshot.marks.get(f"{table}.through_id")


def append_sketches(pending: Transaction, log: DataFrame) -> None:
    """Build sketches for the new events in `log`. Sketches are mergeable, so appending suffices."""
    is_new = _advance_watermark(pending, SKETCHES_TABLE, log)
    if is_new is not None:
        pending.append(SKETCHES_TABLE, daily_sketches(log.filter(is_new)))


def extend_statistics(pending: Transaction, log: DataFrame) -> None:
    """Update the daily statistics with the new events in `log`, including late-arriving ones.

    Distinct counts are not additive, so a workflow is counted only if it is new to its group. That
    check reads the affected days of the log and shuffles only the matching rows.
    """
    is_new = _advance_watermark(pending, STATISTICS_TABLE, log)
    if is_new is None:
        return
    old_events = with_event_date(log.filter(~is_new))
    new_events = with_event_date(log.filter(is_new))
    if not pending.has(STATISTICS_TABLE):
        pending.append(STATISTICS_TABLE, event_statistics(new_events))
        return
    group_key = list(STATISTICS_KEY)
    workflow_key = [*STATISTICS_KEY, "correlation_id"]
    new_counts = stage(new_events.groupBy(workflow_key).count())
    # The filter is always true, but Spark needs one to apply dynamic partition pruning.
    existing_workflows = (
        old_events.join(new_counts.filter("count > 0"), workflow_key, "left_semi")
        .select(workflow_key)
        .distinct()
    )
    increments = new_counts.selectExpr(
        *group_key, "count", "if(correlation_id IS NULL, 0L, 1L)"
    )
    double_count_corrections = existing_workflows.selectExpr(*group_key, "0L", "-1L")
    totals = (
        pending.read(STATISTICS_TABLE)
        .join(new_counts.select(group_key).distinct(), group_key, "left_semi")
        .union(increments)
        .union(double_count_corrections)
        .groupBy(group_key)
        .agg(*(F.sum(name).alias(name) for name in ("event_count", "workflow_count")))
    )
    pending.upsert(STATISTICS_TABLE, totals, group_key)


def _partition_by_id_range(events: DataFrame) -> DataFrame:
    """Return the payloads of `events`, range-partitioned by `id` if they exceed one segment."""
    spark = events.sparkSession
    payloads = events.select("id", "event_id", "event_data")
    event_count, total_bytes = payloads.selectExpr(
        "count(*)", "sum(octet_length(event_data))"
    ).first()
    num_segments = max(
        event_count / SEGMENT_EVENTS.value(spark),
        (total_bytes or 0) / SEGMENT_BYTES.value(spark),
    )
    if num_segments <= 1:
        return payloads
    num_partitions = max(math.ceil(num_segments), spark.sparkContext.defaultParallelism)
    return payloads.repartitionByRange(num_partitions, "id")


def _advance_watermark(
    pending: Transaction, table: str, log: DataFrame
) -> Column | None:
    """Advance the watermark of `table` to the end of `log`, whose ids increase monotonically.

    Returns a predicate that selects the new events, or None if there is nothing to write.
    """
    watermark = get_watermark(pending, table)
    is_new = F.lit(True) if watermark is None else F.col("id") > watermark
    max_id = log.filter(is_new).agg(F.max("id")).first()[0]
    if max_id is None and pending.has(table):
        return None
    pending.marks[f"{table}.through_id"] = max_id
    return is_new
