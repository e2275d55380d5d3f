"""Micro-batch deduplication for jobs that consume the topic without keeping an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditlake.operators import messages
from auditlake.operators.constraints import enforce_unique
from auditlake.session import materialize, materialize_and_count
from auditlake.sources import id_ledger
from auditlake.sources.store import Transaction


def deduplicate_deliveries(
    txn: Transaction, job_name: str, deliveries: DataFrame
) -> DataFrame:
    """Return one event for each ID the job has not yet processed, using its first valid message.

    The IDs are recorded in the same commit as the job's output and never expire.
    """
    ledger_table = f"{job_name}_seen_events"
    valid_messages, valid_count = materialize_and_count(
        messages.valid_messages(deliveries)
    )
    seen_ids = id_ledger.lookup_ids(txn, ledger_table, valid_messages, valid_count)
    new_events = materialize(
        enforce_unique(valid_messages, seen_ids, ["event_id"], messages.ARRIVAL_ORDER)
    )
    id_ledger.record_ids(txn, ledger_table, new_events)
    return messages.to_events(new_events)
