"""Tests for statement atomicity, cascades and idempotency in jobs that modify stored tables."""

import random

import pytest

from auditlake.jobs import configuration, history, sync
from auditlake.operators.statements import IMMUTABLE_MESSAGE, failed_inserts
from auditlake.schemas import (
    AUDIT_EVENTS,
    CASCADING_TABLES,
    CHANGE_REQUESTS,
    PLATFORM_INTEGRATIONS,
    WORKFLOW_HISTORY,
    WORKSPACES,
)
from tests.support import (
    at,
    collect_column,
    make_event,
    frame,
    records,
    make_change_request,
    store_tables,
    uuid,
    make_workspace,
)


def run_and_assert_idempotent(store, job, rows):
    """Run `job` twice and return its (outcome, reason) pairs, which a rerun must not change."""
    for _ in range(2):
        with store.transaction() as txn:
            job(txn, frame(store.spark, CHANGE_REQUESTS, rows))
    outcomes = records(store.read(configuration.OUTCOMES_TABLE).orderBy("change_id"))
    return [(row["outcome"], row["reason"]) for row in outcomes]


def test_invalid_row_fails_whole_statement_and_releases_its_keys(store):
    rows = [
        make_change_request(1, WORKSPACES, "insert", make_workspace(2), statement_id=1),
        make_change_request(
            2, WORKSPACES, "insert", make_workspace(3, name=None), statement_id=1
        ),
        make_change_request(3, WORKSPACES, "insert", make_workspace(2)),
        make_change_request(4, WORKSPACES, "insert", make_workspace(2)),
    ]
    store_tables(store, workspaces=[make_workspace(1)])
    assert run_and_assert_idempotent(store, configuration.insert_workspaces, rows) == [
        ("failed", "null name"),
        ("failed", "null name"),
        ("inserted", None),
        ("failed", "taken key"),
    ]
    assert collect_column(store.read(WORKSPACES.name), "workspace_id", "id") == [
        "ws1",
        "ws2",
    ]


def test_apply_in_time_order_keeps_first_insert_and_allows_reinsert_after_delete(store):
    steps = [
        ("insert", "first"),
        ("insert", "second"),
        ("delete", ""),
        ("insert", "third"),
    ]
    rows = [
        make_change_request(
            n,
            WORKSPACES,
            kind,
            make_workspace(1, name=name),
            statement_id=-n,
            requested_at=at(0),
        )
        for n, (kind, name) in enumerate(steps)
    ]
    store_tables(store, workspaces=[], workflow_history=[])
    outcomes = run_and_assert_idempotent(store, configuration.apply_in_time_order, rows)
    assert [outcome for outcome, _ in outcomes] == [
        "inserted",
        "invalid",
        "deleted",
        "inserted",
    ]
    assert collect_column(store.read(WORKSPACES.name), "name", "id") == ["third"]


@pytest.mark.parametrize("chains, length", [(1, 100_000), (10_000, 9), (1, 9)])
def test_chained_key_conflicts_fail_every_other_statement(spark, chains, length):
    inserts_df = spark.range(chains * length).selectExpr(
        "id AS statement_id",
        f"id div {length} AS chain",
        "explode(array(id, id + 1)) AS name",
        "string(NULL) AS fault",
    )
    failed_df = failed_inserts(inserts_df, inserts_df.limit(0), ["chain", "name"])
    expected = [number for number in range(chains * length) if number % length % 2]
    assert collect_column(failed_df, "statement_id", "statement_id") == expected


def test_random_key_conflicts_match_sequential_execution(spark, as_if_large):
    rng = random.Random(5)
    used_keys = set()
    inserts = []
    expected = []
    for statement_id in range(600):
        keys = set(rng.sample(range(700), rng.randint(1, 3)))
        if statement_id % 3 == 0:
            keys.add(-1)
        inserts += [(statement_id, key, None) for key in keys]
        if used_keys.isdisjoint(keys):
            used_keys |= keys
        else:
            expected.append(statement_id)
    inserts_df = spark.createDataFrame(
        inserts, "statement_id long, name long, fault string"
    )
    failed_df = failed_inserts(inserts_df, inserts_df.limit(0), ["name"])
    assert collect_column(failed_df, "statement_id", "statement_id") == expected


@pytest.mark.parametrize("batches", [[[1, 2, 3]], [[1], [2, 3]], [[1], [2], [3]]])
def test_statement_spanning_timestamps_is_independent_of_batch_boundaries(
    store, batches
):
    store_tables(
        store,
        workspaces=[make_workspace(n) for n in (1, 2, 3)],
        workflow_history=[{"id": 1, "workflow_id": "wf", "workspace_id": "ws2"}],
    )
    for batch in batches:
        rows = [
            make_change_request(
                n, WORKSPACES, "delete", make_workspace(n), statement_id=1
            )
            for n in batch
        ]
        with store.transaction() as txn:
            configuration.apply_in_time_order(
                txn, frame(store.spark, CHANGE_REQUESTS, rows)
            )
    assert collect_column(store.read(WORKSPACES.name), "workspace_id", "id") == ["ws2"]


def test_skips_merge_for_tables_without_requests(spark, store):
    store_tables(
        store,
        workspaces=[make_workspace(1)],
        platform_integrations=[],
        automation_rules=[],
    )
    insert_request = make_change_request(
        1, PLATFORM_INTEGRATIONS, "insert", {"workspace_id": "ws1", "platform": "scan"}
    )
    for rows, written_tables in [
        ([], set()),
        ([insert_request], {"platform_integrations", configuration.OUTCOMES_TABLE}),
    ]:
        before, requests = store.snapshot().folders(), frame(
            spark, CHANGE_REQUESTS, rows
        )
        with store.transaction() as txn:
            versions = configuration.apply_in_time_order(txn, requests)
        after = store.snapshot().folders()
        assert {
            name for name in after if after[name] != before.get(name)
        } == written_tables
        assert [df.count() for df in versions.values()] == [1, len(rows), 0]


def test_history_reference_blocks_whole_statement_and_other_deletes_cascade(store):
    child_rows = [
        {
            "id": n,
            "workspace_id": f"ws{n}",
            "platform": "scan",
            "event_type": "LawFetched",
        }
        for n in (1, 2, 3)
    ]
    store_tables(
        store,
        workspaces=[make_workspace(n) for n in (1, 2, 3)],
        workflow_history=[{"id": 1, "workflow_id": "wf", "workspace_id": "ws1"}],
        **{table.name: child_rows for table in CASCADING_TABLES},
    )
    rows = [
        make_change_request(
            n,
            WORKSPACES,
            "delete",
            {"workspace_id": f"ws{n}"},
            statement_id=statement_id,
        )
        for n, statement_id in [(1, 1), (2, 1), (3, 2), (4, 2)]
    ]
    outcomes = run_and_assert_idempotent(store, configuration.delete_workspaces, rows)
    assert [outcome for outcome, _ in outcomes] == [
        "blocked",
        "blocked",
        "deleted",
        "absent",
    ]
    for table in (WORKSPACES, *CASCADING_TABLES):
        assert collect_column(store.read(table.name), "workspace_id", "id") == [
            "ws1",
            "ws2",
        ]
    with store.transaction() as txn:
        assert configuration.last_id(txn, WORKSPACES) == 3


def test_noop_update_sets_updated_at_and_is_not_reapplied(store):
    key = {"workspace_id": "ws1", "platform": "scan"}
    kinds = ["update", "insert", "insert", "delete", "insert", "update"]
    rows = [
        make_change_request(n, PLATFORM_INTEGRATIONS, kind, key)
        for n, kind in enumerate(kinds)
    ]
    store_tables(store, workspaces=[make_workspace(1)], platform_integrations=[])

    def merge(txn, requests):
        configuration.merge_requests(txn, PLATFORM_INTEGRATIONS, requests)

    outcomes = [outcome for outcome, _ in run_and_assert_idempotent(store, merge, rows)]
    assert outcomes == [
        "absent",
        "inserted",
        "duplicate",
        "deleted",
        "inserted",
        "updated",
    ]
    [row] = records(store.read(PLATFORM_INTEGRATIONS.name))
    assert (row["created_at"], row["updated_at"]) == (at(4), at(5))


def test_statement_mutating_audit_log_is_rejected_atomically(spark, store):
    rows = [
        make_change_request(
            n, AUDIT_EVENTS, "delete", {"event_id": uuid(n)}, statement_id=statement_id
        )
        for n, statement_id in [(1, 1), (2, 1), (3, 2)]
    ]

    def reject(txn, requests):
        configuration.reject_mutations(
            txn, requests, frame(spark, AUDIT_EVENTS, [make_event(1)])
        )

    rejected = ("rejected", IMMUTABLE_MESSAGE)
    assert run_and_assert_idempotent(store, reject, rows) == [
        rejected,
        rejected,
        ("no_effect", None),
    ]


def test_upsert_history_is_idempotent(spark, store):
    existing_run = {"id": 7, "workflow_id": "old", "status": "started"}
    store_tables(store, workspaces=[make_workspace(1)], workflow_history=[existing_run])
    events = [
        make_event(1, "WorkflowStarted", correlation_id="old"),
        make_event(2, "WorkflowComplete", correlation_id="old"),
        make_event(3, "WorkflowStarted", {"workspace_id": "ws1"}, correlation_id="new"),
        make_event(
            4, "WorkflowStarted", {"workspace_id": "gone"}, correlation_id="orphan"
        ),
    ]
    for expected in (["inserted", "updated"], []):
        with store.transaction() as txn:
            actions = history.upsert_history(
                txn, frame(spark, AUDIT_EVENTS, events), at(9)
            )
        assert collect_column(actions, "merge_action", "workflow_id") == expected
        runs = records(store.read(WORKFLOW_HISTORY.name).orderBy("id"))
        assert [(run["id"], run["status"]) for run in runs] == [
            (7, "completed"),
            (8, "started"),
        ]
        assert collect_column(
            store.read(history.ORPHANED_RUNS_TABLE), "workflow_id", "workflow_id"
        ) == ["orphan"]


def test_sync_sends_each_event_once_and_excludes_future_events(spark, store):
    integration = {
        "id": 1,
        "workspace_id": "ws1",
        "platform": "scan",
        "last_sync": at(1),
    }
    store_tables(
        store, workspaces=[make_workspace(1)], platform_integrations=[integration]
    )
    rows = [make_event(n, payload={"workspace_id": "ws1"}) for n in (1, 2, 3)]
    events = frame(spark, AUDIT_EVENTS, rows)
    for now, expected in [(2, [2]), (2, [2]), (5, [2, 3])]:
        with store.transaction() as txn:
            sync.sync_integrations(txn, events, at(now))
        assert collect_column(
            store.read(sync.OUTBOUND_TABLE), "event_id", "timestamp"
        ) == [*map(uuid, expected)]
