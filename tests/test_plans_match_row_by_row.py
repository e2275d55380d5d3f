"""Compare the change request plans with a row-by-row reference implementation."""

from collections import Counter
from itertools import groupby
from operator import itemgetter

import pytest

from auditlake.plans import configuration, routing, sql
from auditlake.schemas import (
    AUTOMATION_RULES,
    CASCADING_TABLES,
    EVENT_SUBSCRIPTIONS,
    PLATFORM_INTEGRATIONS,
    WORKFLOW_HISTORY,
    WORKSPACES,
)
from tests.row_by_row import Configuration, parse_request_values
from tests.support import assert_same_rows, records, run_sql

JSON_COLUMNS = ["settings", "configuration", "filters", "conditions", "actions"]


@pytest.fixture
def slow(data_dir):
    return Configuration(data_dir)


def assert_matches(result_df, expected):
    assert expected
    expected_rows = [
        {name: row.get(name) for name in result_df.columns} for row in expected
    ]
    assert_same_rows(records(result_df), expected_rows, JSON_COLUMNS)


def test_insert_workspaces(spark, data_dir, slow):
    max_existing_id = slow.last_id[WORKSPACES.name]
    for statement in slow.statements("insert"):
        slow.insert_statement(statement)
    inserted = [
        row for row in slow.rows[WORKSPACES.name] if row["id"] > max_existing_id
    ]
    assert_matches(configuration.insert_workspaces(spark, data_dir), inserted)


def test_update_workspaces(spark, data_dir, slow):
    update_counts = Counter()
    for request in slow.requests_on(WORKSPACES, "update"):
        if slow.apply(WORKSPACES, request) == "updated":
            update_counts[
                parse_request_values(WORKSPACES, request)["workspace_id"]
            ] += 1
    expected = [
        row | {"updates_applied": update_counts[row["workspace_id"]]}
        for row in slow.rows[WORKSPACES.name]
    ]
    assert_matches(configuration.update_workspaces(spark, data_dir), expected)


@pytest.mark.parametrize(
    "table, plan",
    [
        (PLATFORM_INTEGRATIONS, configuration.merge_integrations),
        (EVENT_SUBSCRIPTIONS, configuration.merge_subscriptions),
    ],
    ids=["integrations", "subscriptions"],
)
def test_merge_by_natural_key(spark, data_dir, slow, table, plan):
    outcomes = {slow.apply(table, request) for request in slow.requests_on(table)}
    assert len(outcomes) == 7
    expected = [row | {"is_new": "change_id" in row} for row in slow.rows[table.name]]
    assert_matches(plan(spark, data_dir), expected)


def test_merge_rules(spark, data_dir, slow):
    max_existing_id = slow.last_id[AUTOMATION_RULES.name]
    for request in slow.requests_on(AUTOMATION_RULES):
        if (
            request["change_kind"] == "insert"
            or (request["rule_id"] or 0) <= max_existing_id
        ):
            slow.apply(AUTOMATION_RULES, request)
    expected = [
        row
        | {"origin": "inserted" if "change_id" in row else "stored"}
        | {"origin_id": row.get("change_id", row["id"])}
        for row in slow.rows[AUTOMATION_RULES.name]
    ]
    assert_matches(configuration.merge_rules(spark, data_dir), expected)


def test_insert_workflow_runs(spark, data_dir, slow):
    expected = []
    for request in slow.requests_on(WORKFLOW_HISTORY, "insert"):
        outcome = slow.apply(WORKFLOW_HISTORY, request)
        run = slow.rows[WORKFLOW_HISTORY.name][-1] if outcome == "inserted" else {}
        expected.append(run | {"change_id": request["change_id"], "outcome": outcome})
    assert_matches(configuration.insert_workflow_runs(spark, data_dir), expected)


def test_workspace_versions_match_point_in_time_snapshots(spark, data_dir, slow):
    versions = records(configuration.workspace_versions(spark, data_dir))

    def select_columns(rows):
        return [{name: row[name] for name in WORKSPACES.columns} for row in rows]

    for as_of, requests in groupby(
        slow.requests_on(WORKSPACES), lambda r: r["requested_at"]
    ):
        for _, statement in groupby(requests, lambda r: r["statement_id"]):
            slow.apply_together(list(statement))
        snapshot = [
            row
            for row in versions
            if (row["valid_from"] is None or row["valid_from"] <= as_of)
            and (row["valid_to"] is None or as_of < row["valid_to"])
        ]
        assert_same_rows(
            select_columns(snapshot),
            select_columns(slow.rows[WORKSPACES.name]),
            JSON_COLUMNS,
        )


def test_live_monitor_uses_configuration_as_of_event_arrival(spark, data_dir, slow):
    events = (
        run_sql(data_dir, sql.build_statement("steps/arrived"))
        .sort_by("received_at")
        .to_pylist()
    )
    pending = [
        list(group) for _, group in groupby(slow.requests, lambda r: r["statement_id"])
    ]
    expected = []
    for event in events:
        while pending and pending[0][0]["requested_at"] <= event["received_at"]:
            slow.apply_together(pending.pop(0))
        expected.extend(slow.actions(event))
    assert_matches(routing.monitor_live_configuration(spark, data_dir), expected)


def test_configuration_versions_capture_full_row_history(spark, data_dir, slow):
    history = []
    open_versions = {}
    max_existing_id = slow.last_id[AUTOMATION_RULES.name]

    def open_version(table, row, valid_from, version):
        origin = (
            ("inserted", row["change_id"])
            if "change_id" in row
            else ("stored", row["id"])
        )
        metadata = {
            "table_name": table.name,
            "valid_from": valid_from,
            "version": version,
        }
        history.append(row | metadata | dict(zip(("origin", "origin_id"), origin)))
        open_versions[table.name, row["id"]] = history[-1]

    def close_version(key, request, ended_by):
        open_versions[key].update(valid_to=request["requested_at"], ended_by=ended_by)
        return open_versions.pop(key)

    for table in CASCADING_TABLES:
        for row in slow.rows[table.name]:
            open_version(table, row, row.get("updated_at", row["created_at"]), 1)
    child_tables = {table.name: table for table in CASCADING_TABLES}
    for (name, _), statement in groupby(
        slow.requests, itemgetter("target_table", "statement_id")
    ):
        requests = list(statement)
        if name == WORKSPACES.name:
            slow.apply_together(requests)
            remaining = {
                (child, row["id"]) for child in child_tables for row in slow.rows[child]
            }
            for key in open_versions.keys() - remaining:
                close_version(key, requests[0], "cascade")
        for request in requests if name in child_tables else ():
            table, requested_at = child_tables[name], request["requested_at"]
            if (
                request["change_kind"] != "insert"
                and (request["rule_id"] or 0) > max_existing_id
            ):
                request = request | {"rule_id": None}
            values = parse_request_values(table, request) or {}
            row = slow.find(table, values | {"id": request["rule_id"]})
            outcome = slow.apply(table, request)
            if outcome == "inserted":
                open_version(table, slow.rows[name][-1], requested_at, 1)
            elif outcome == "updated":
                open_version(
                    table,
                    row,
                    requested_at,
                    close_version((name, row["id"]), request, "update")["version"] + 1,
                )
            elif outcome == "deleted":
                close_version((name, row["id"]), request, "delete")
    assert {state.get("ended_by") for state in history} == {
        None,
        "update",
        "delete",
        "cascade",
    }
    assert_matches(configuration.configuration_versions(spark, data_dir), history)
