"""A ledger of all event IDs a job has processed, for deduplication without a full scan.

A duplicate can arrive at any time with any timestamp, so only the ID can narrow the lookup. A
UUIDv7 embeds a timestamp, and the ledger is partitioned by the week of that timestamp, with one
extra partition for all other IDs. Each batch reads only the partitions for its own IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import SECONDS_PER_DAY
from auditlake.functions.uuids import uuid_v7_millis
from auditlake.operators.joins import prefilter_by_event_id
from auditlake.sources.store import Snapshot, Transaction
from auditlake.sources.tiers import append_merging

_MILLIS_PER_WEEK = 7 * SECONDS_PER_DAY * 1000
_UNDATED_WEEK = -1


def record_ids(
    txn: Transaction, ledger_table: str, events: DataFrame, in_bulk: bool = False
) -> None:
    ids = events.select("event_id", _id_week())
    append_merging(txn, ledger_table, ids, ["id_week"], in_bulk=in_bulk)


def lookup_ids(
    snapshot: Snapshot, ledger_table: str, incoming: DataFrame, incoming_count: int
) -> DataFrame:
    """Return a superset of the recorded IDs matching `incoming`, without shuffling the ledger."""
    ids = snapshot.read(ledger_table, "event_id string, id_week long")
    if not snapshot.has(ledger_table):
        return ids.select("event_id")
    # A 48-bit millisecond timestamp spans under 500,000 weeks, small enough to broadcast. The
    # predicate is always true, but dynamic partition pruning needs a filter on this join side.
    weeks = (
        incoming.select(_id_week()).distinct().filter(F.col("id_week") >= _UNDATED_WEEK)
    )
    candidate_ids = ids.join(F.broadcast(weeks), "id_week", "left_semi").select(
        "event_id"
    )
    return prefilter_by_event_id(candidate_ids, incoming, incoming_count)


def _id_week() -> Column:
    week = F.floor(uuid_v7_millis(F.col("event_id")) / _MILLIS_PER_WEEK)
    return F.coalesce(week, F.lit(_UNDATED_WEEK)).alias("id_week")
