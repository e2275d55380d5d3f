"""Tests for backfilling, querying and compacting a managed audit log."""

import pytest

from auditlake.errors import ImmutableEventError
from auditlake.jobs import compaction, derived
from auditlake.operators import sketches
from auditlake.operators.integrity import differing_groups
from auditlake.schemas import AUDIT_EVENTS, BUS_MESSAGES
from auditlake.sources import audit_log
from auditlake.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    collect_column,
    make_event,
    frame,
    physical_plan,
    records,
    uuid,
    write_table,
)

MINUTES_PER_DAY = 24 * 60


def read_log(store):
    return audit_log.read(store.snapshot())


def test_initialize_rejects_second_import_source(store, tmp_path):
    write_table(tmp_path, AUDIT_EVENTS, [make_event(1)])
    for _ in range(2):
        audit_log.initialize_from_import(store, table_path(tmp_path, AUDIT_EVENTS))
    with pytest.raises(ValueError, match="not empty"):
        audit_log.initialize_from_import(store, str(tmp_path / "other"))


def import_log(store, directory, rows):
    write_table(directory, AUDIT_EVENTS, rows)
    audit_log.initialize_from_import(store, table_path(directory, AUDIT_EVENTS))
    return records(read_log(store))


def test_compaction_scans_imported_files_only_to_checksum_and_copy(
    store, tmp_path, written_plans, monkeypatch
):
    def differing_groups_spy(*args):
        diff_df = differing_groups(*args)
        written_plans.append(physical_plan(diff_df))
        return diff_df

    monkeypatch.setattr(compaction, "differing_groups", differing_groups_spy)
    rows = [
        make_event(1),
        make_event(1),
        make_event(2, event_id=None, event_data=None),
        make_event(MINUTES_PER_DAY, id=None),
    ]
    events = import_log(store, tmp_path, rows)
    stats_before = compaction.compact_log(store)

    assert "".join(written_plans).count(f"{AUDIT_EVENTS.name}.parquet") == 2
    assert stats_before.columns == ["event_date", "files", "bytes", "folder"]
    assert_same_rows(records(read_log(store)), events)
    ids = collect_column(store.read(audit_log.EVENT_IDS), "event_id", "event_id")
    assert ids == [None, uuid(1), uuid(1), uuid(MINUTES_PER_DAY)]


@pytest.mark.parametrize(
    "damage", [lambda df: df.distinct(), lambda df: df.fillna("", ["user_id"])]
)
def test_compaction_detects_dropped_duplicate_or_changed_value(
    store, tmp_path, monkeypatch, damage
):
    events = import_log(
        store,
        tmp_path,
        [
            make_event(1, user_id="a"),
            make_event(MINUTES_PER_DAY),
            make_event(MINUTES_PER_DAY),
        ],
    )
    original_fn = audit_log.with_stored_columns
    monkeypatch.setattr(
        audit_log, "with_stored_columns", lambda df: damage(original_fn(df))
    )
    with pytest.raises(compaction.CompactionMismatchError, match="2025-03-02"):
        compaction.compact_log(store)
    assert_same_rows(records(read_log(store)), events)


def test_incremental_sketches_count_each_workflow_once(spark, store):
    rows = [make_event(n, correlation_id=name) for n, name in enumerate("aab")]
    for num_events in (0, 1, 3, 3):
        with store.transaction() as txn:
            derived.append_sketches(txn, frame(spark, AUDIT_EVENTS, rows[:num_events]))
    estimates = records(
        sketches.approx_workflow_counts(store.read(derived.SKETCHES_TABLE))
    )
    assert [(row["event_count"], row["approx_workflows"]) for row in estimates] == [
        (3, 2)
    ] * 3
