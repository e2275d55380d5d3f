"""Tests for the catalog, database transfer and evidence export."""

import json
from pathlib import Path

import pytest
from auditlake.jobs.evidence import export_workspace_evidence
from auditlake.plans import reports, sql, storage
from auditlake.plans.common import now
from auditlake.schemas import (
    AUDIT_EVENTS,
    BUS_MESSAGES,
    LOOKUP_REQUESTS,
    STORED_TABLES,
    WORKSPACES,
)
from auditlake.sources import catalog
from auditlake.sources.tables import SchemaMismatchError, read_validated, scan_tables
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    frame,
    make_message,
    read_table,
    records,
    collect_sorted_rows,
    run_sql,
    write_table,
)


def test_views_match_reports_and_reflect_table_inserts(spark, awkward_dir, tmp_path):
    for _ in range(2):
        catalog.create_catalog(spark, awkward_dir, "trial", str(tmp_path), now(spark))
    for name in catalog.VIEWS:
        view_df = spark.table(f"trial.{name}")
        report_df = getattr(reports, name)(spark, awkward_dir)
        assert view_df.dtypes == report_df.dtypes
        assert_same_rows(records(view_df), records(report_df))

    assert (
        spark.catalog.getTable("trial.audit_events").description == AUDIT_EVENTS.comment
    )
    documented_cols = {
        c.name for c in spark.catalog.listColumns("trial.audit_events") if c.description
    }
    assert documented_cols >= {"event_id", "event_data", "correlation_id"}

    count_query = "SELECT sum(event_count) FROM trial.event_statistics"
    count_before = spark.sql(count_query).first()[0]
    frame(spark, AUDIT_EVENTS, [make_event(1)]).write.insertInto("trial.audit_events")
    assert spark.sql(count_query).first()[0] == count_before + 1


def test_schema_validation_rejects_missing_or_mistyped_columns(spark, tmp_path):
    path = str(tmp_path / "events")
    events_df = frame(spark, AUDIT_EVENTS, [make_event(1)])
    events_df.drop("user_id").withColumn(
        "id", events_df.id.cast("string")
    ).write.parquet(path)
    with pytest.raises(
        SchemaMismatchError, match="id is string, not bigint; user_id is missing"
    ):
        read_validated(spark, path, AUDIT_EVENTS)


def test_recent_events_view_prunes_old_partitions(spark, tmp_path):
    for table in STORED_TABLES:
        rows = [
            make_event(1),
            make_event(20 * 24 * 60, payload='{"workspace_id": 0.0005}'),
        ]
        write_table(tmp_path, table, rows if table is AUDIT_EVENTS else [])
    catalog.create_catalog(
        spark, tmp_path, "pruned", str(tmp_path / "db"), at(20 * 24 * 60)
    )
    # Corrupt the older partition's file so the query fails unless that partition is pruned.
    min((tmp_path / "db" / "audit_events").rglob("*.parquet")).write_bytes(b"damaged")
    assert collect_sorted_rows(spark.table("pruned.recent_events"), "workspace_id") == [
        ("0.0005",)
    ]


def test_database_consumer_inserts_same_events_as_audit_consumer(spark, awkward_dir):
    result_df = storage.consume_to_database(spark, awkward_dir)
    expected = run_sql(awkward_dir, sql.build_statement("audit_consumer")).drop_columns(
        "id"
    )
    assert_same_rows(
        records(result_df.filter("is_new").drop("id", "is_new")), expected.to_pylist()
    )
    existing_rows = records(result_df.filter("NOT is_new").drop("is_new"))
    assert_same_rows(existing_rows, read_table(awkward_dir, AUDIT_EVENTS))


def test_database_consumer_accepts_shared_folder_uri(spark, tmp_path, monkeypatch):
    write_table(tmp_path, AUDIT_EVENTS, [make_event(1)])
    write_table(tmp_path, BUS_MESSAGES, [make_message(1), make_message(7)])
    monkeypatch.setattr(
        "auditlake.session.shared_folder", lambda _: f"file://{tmp_path}/shared"
    )
    result_df = storage.consume_to_database(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "id", "event_id", "is_new") == [
        (1, 1, False),
        (2, 7, True),
    ]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_transfer_creates_database_in_shared_folder(
    spark, tmp_path, monkeypatch, scheme
):
    write_table(tmp_path, AUDIT_EVENTS, [make_event(1), make_event(2, user_id="")])
    shared_dir = tmp_path / "shared files"
    monkeypatch.setattr(
        "auditlake.session.shared_folder", lambda _: f"{scheme}{shared_dir}"
    )
    result_df = storage.database_transfer(spark, str(tmp_path))
    assert_same_rows(records(result_df), read_table(tmp_path, AUDIT_EVENTS))
    assert len(list(shared_dir.glob("auditlake/database-*/service.properties"))) == 1


def test_evidence_export_is_sorted_and_preserves_payloads(spark, awkward_dir, tmp_path):
    tables = scan_tables(spark, awkward_dir, LOOKUP_REQUESTS, WORKSPACES, AUDIT_EVENTS)
    export_workspace_evidence(*tables, str(tmp_path))
    files = sorted(Path(tmp_path, "events").glob("*.json"))
    lines = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    sort_keys = [(line["request_id"], line["timestamp"], line["id"]) for line in lines]
    payloads = {
        row["event_id"]: row["event_data"]
        for row in read_table(awkward_dir, AUDIT_EVENTS)
    }
    assert sort_keys and sort_keys == sorted(set(sort_keys))
    assert all(line["event_data"] == payloads[line["event_id"]] for line in lines)


def test_compaction_reports_stats_for_every_date_partition(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        f"""SELECT event_date, count(*) AS event_count, min(id) AS min_id, max(id) AS max_id,
                   sum(strlen(event_data))::BIGINT AS payload_bytes, 1 AS files_after,
                   count(DISTINCT epoch_us(created_at) // 86400000000) AS files_before
            FROM ({sql.build_statement("steps/logged")}) GROUP BY event_date""",
    )
    assert_same_rows(
        records(storage.compact_audit_log(spark, awkward_dir)), expected.to_pylist()
    )
