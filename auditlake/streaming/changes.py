"""Apply a stream of change requests to a configuration table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from auditlake.jobs.configuration import merge_requests
from auditlake.schemas import Table
from auditlake.sources.store import Store, Transaction
from auditlake.streaming.runner import UNTIL_DRAINED, Schedule, start


def start_change_merge(
    requests: DataFrame,
    store: Store,
    table: Table,
    *,
    schedule: Schedule = UNTIL_DRAINED,
) -> StreamingQuery:
    """Merge incoming change requests into `table`. Each micro-batch writes only changed rows."""

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        merge_requests(txn, table, batch)

    return start(requests, store, f"merge_{table.name}", merge_batch, schedule)
