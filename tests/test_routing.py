"""Tests for routing, rules and coverage, using small inputs and hard-coded expected rows."""

import json
import re

import pytest

from auditlake.operators import coverage, lookups, routing
from auditlake.schemas import (
    AUDIT_EVENTS,
    AUTOMATION_RULES,
    EVENT_SUBSCRIPTIONS,
    LOOKUP_REQUESTS,
    PLATFORM_INTEGRATIONS,
    WORKSPACES,
)
from tests.support import (
    at,
    make_event,
    frame,
    largest_task_share,
    physical_plan,
    collect_sorted_rows,
    make_workspace,
)

UPDATE = "RegulatoryUpdate"
HIGH_ONLY = '{"risk_context.change_severity": ["HIGH"]}'


def update(number, severity="LOW", region="EU", **payload):
    scope = {"jurisdiction": {"framework": "GDPR", "region": region}}
    return make_event(
        number,
        UPDATE,
        scope | {"risk_context": {"change_severity": severity}} | payload,
    )


def make_listener(row_id, workspace_number, **overrides):
    row = {
        "id": row_id,
        "workspace_id": f"ws{workspace_number}",
        "event_type": UPDATE,
        "platform": "scan",
    }
    return row | {"conditions": "{}", "actions": "[]"} | overrides


@pytest.fixture(params=["plain", "crowded"])
def log_and_workspaces(spark, request):
    """Return events and workspaces, parametrized over regular and skew joins.

    Two events match both ws1 and ws2 by jurisdiction.
    """
    workspaces = [
        make_workspace(1, frameworks=["GDPR", "GDPR"]),
        make_workspace(2, frameworks=["SOC2", "GDPR"]),
        make_workspace(3, frameworks=["GDPR"], active=False),
        make_workspace(4, frameworks=["gdpr", None]),
    ]
    events = [
        update(1, "HIGH"),
        update(2),
        update(3, workspace_id="ws1"),
        update(4, workspace_id="ws3"),
        update(5, workspace_id="ws4"),
        update(6, workspace_id="nobody"),
        update(7, region="US"),
        update(8, region=None),
    ]
    if request.param == "crowded":
        request.getfixturevalue("every_key_crowded")
    return frame(spark, AUDIT_EVENTS, events), frame(spark, WORKSPACES, workspaces)


@pytest.fixture
def subscriptions(spark):
    rows = [
        make_listener(1, 1, filters=HIGH_ONLY),
        make_listener(2, 2, enabled=False),
        make_listener(3, 2, platform="code"),
        make_listener(4, 3, filters=None),
    ]
    return frame(spark, EVENT_SUBSCRIPTIONS, rows)


@pytest.fixture
def rules(spark):
    actions = (
        '[{"type": "a", "platform": "code"}, 7, {"type": 0.0005, "platform": "scan"}]'
    )
    rows = [
        make_listener(1, 1, priority=5, conditions=HIGH_ONLY, actions=actions),
        make_listener(2, 1, priority=None),
        make_listener(3, 1, conditions='{"risk_context.change_severity": "HIGH"}'),
        make_listener(4, 2, enabled=False),
    ]
    return frame(spark, AUTOMATION_RULES, rows)


@pytest.fixture
def integrations(spark):
    rows = [
        make_listener(1, 1, last_sync=at(1)),
        make_listener(2, 1, platform="code", enabled=False),
    ]
    return frame(spark, PLATFORM_INTEGRATIONS, [*rows, make_listener(3, 2)])


def test_workspace_matches_and_pending_sync_queue(log_and_workspaces, integrations):
    assert collect_sorted_rows(routing.match_workspaces(*log_and_workspaces)) == [
        (1, "ws1", "jurisdiction"),
        (1, "ws2", "jurisdiction"),
        (2, "ws1", "jurisdiction"),
        (2, "ws2", "jurisdiction"),
        (3, "ws1", "direct"),
        (5, "ws4", "direct"),
    ]
    queued_df = routing.pending_sync(*log_and_workspaces, integrations)
    queue_positions = collect_sorted_rows(
        queued_df, "integration_id", "event_id", "queue_position"
    )
    assert queue_positions == [(1, 2, 1), (1, 3, 2), (3, 1, 1), (3, 2, 2)]


def test_each_event_is_routed_or_has_unrouted_reason(log_and_workspaces, subscriptions):
    routed_df = routing.route_subscriptions(*log_and_workspaces, subscriptions)
    assert collect_sorted_rows(routed_df) == [(1, "ws1", 1, UPDATE, "scan")]
    unrouted_df = coverage.unrouted_events(*log_and_workspaces, subscriptions)
    assert collect_sorted_rows(unrouted_df, "event_id", "reason") == [
        (2, "filtered"),
        (3, "filtered"),
        (4, "inactive_workspace"),
        (5, "no_subscription"),
        (6, "unknown_workspace"),
        (7, "no_workspace"),
        (8, "no_scope"),
    ]


def test_rules_fire_by_priority_and_actions_require_enabled_integration(
    log_and_workspaces, rules, integrations
):
    fired_df = routing.evaluate_rules(*log_and_workspaces, rules)
    ranks = collect_sorted_rows(fired_df, "event_id", "rule_id", "rule_rank")
    assert ranks == [(1, 1, 2), (1, 2, 1), (2, 2, 1), (3, 2, 1)]
    actions_df = routing.plan_actions(*log_and_workspaces, rules, integrations)
    assert collect_sorted_rows(actions_df) == [(1, "ws1", 1, 3, "0.0005", "scan")]


def test_rule_usage_and_regulatory_impact(log_and_workspaces, subscriptions, rules):
    assert collect_sorted_rows(coverage.rule_usage(*log_and_workspaces, rules)) == [
        (1, "ws1", True, 3, 1, at(1), at(1)),
        (2, "ws1", True, 3, 3, at(1), at(3)),
        (3, "ws1", True, 3, 0, None, None),
        (4, "ws2", False, 2, 2, at(1), at(2)),
    ]
    impact_df = coverage.regulatory_impact(*log_and_workspaces, subscriptions, rules)
    count_cols = (
        f"{kind}_workspaces"
        for kind in ("affected", "notified", "reacting", "uncovered")
    )
    rows = collect_sorted_rows(
        impact_df.filter("affected_owners = 1"), "event_id", *count_cols
    )
    assert rows == [(1, 2, 1, 1, 1), (2, 2, 0, 1, 1), (3, 1, 0, 1, 0), (5, 1, 0, 0, 1)]


@pytest.mark.parametrize("other_paths", [3, 500])
def test_rule_matches_are_independent_of_json_paths_in_other_workspaces(
    spark, other_paths
):
    deep_path = ".".join("k" * 20)
    long_key = "x" * 300
    payload = f"""{{"workspace_id": "ws1", "details": {{"fine": 12500000.5, "rate": 0.0005}},
        "k": {'{"k": ' * 19}"end"{"}" * 19}, "{long_key}": true, "": {{"": "blank"}}, "a.b": "x",
        "quoted": "{{\\"a\\": 1}}", "escaped": "\\u007b\\"a\\": 1}}", "list": [{{"a": 1}}],
        "twice": {{"a": 1}}, "twice": {{"b": 2}}, "none": null}}"""
    matching = [
        ("details.fine", "12500000.5"),
        ("details.rate", "0.0005"),
        ("details", '{"fine":12500000.5,"rate":0.0005}'),
        (deep_path, "end"),
        (long_key, "true"),
        (".", "blank"),
        ("quoted", '{"a": 1}'),
        ("twice.b", "2"),
    ]
    non_matching = [("details.rate", "5.0E-4"), ("Details.rate", "0.0005")]
    non_matching += [("a.b", "x"), ("none", "null")]
    non_matching += [
        (f"{key}.a", "1") for key in ("quoted", "escaped", "list", "twice")
    ]
    ws1_conditions = [
        json.dumps({path: [value]}) for path, value in matching + non_matching
    ]
    ws2_conditions = [
        json.dumps({f"{deep_path}.{n}": ["x"]}) for n in range(other_paths)
    ]
    rules = [
        make_listener(n, 1 + (n >= len(ws1_conditions)), conditions=c)
        for n, c in enumerate(ws1_conditions + ws2_conditions)
    ]
    fired_df = routing.evaluate_rules(
        frame(spark, AUDIT_EVENTS, [make_event(1, UPDATE, payload)]),
        frame(spark, WORKSPACES, [make_workspace(1), make_workspace(2)]),
        frame(spark, AUTOMATION_RULES, rules),
    )
    assert collect_sorted_rows(fired_df, "rule_id") == [
        (n,) for n in range(len(matching))
    ]
    assert "Python" not in physical_plan(fired_df)


@pytest.mark.parametrize(
    "name", ["find_workspaces", "match_workspaces", "unsynced_events"]
)
def test_skewed_region_is_distributed_across_tasks_by_default(spark, name):
    def replicate_row(table, count, row, *override_exprs):
        override_cols = [expression.split()[-1] for expression in override_exprs]
        df = frame(spark, table, [row]).selectExpr(
            "*", f"explode(sequence(1L, {count})) n"
        )
        return (
            df.drop(*override_cols)
            .selectExpr("*", *override_exprs)
            .select(table.columns)
        )

    id_exprs = ("n AS id", "concat('ws', n) AS workspace_id")
    workspaces_df = replicate_row(
        WORKSPACES, 20_000, make_workspace(1, frameworks=["GDPR"]), *id_exprs
    )
    events_df = replicate_row(
        AUDIT_EVENTS, 2_000, update(1), "n AS id", "string(n) AS event_id"
    )
    if name == "find_workspaces":
        request_row = {"lookup_kind": "jurisdiction", "lookup_value": "EU"}
        requests_df = replicate_row(
            LOOKUP_REQUESTS, 2_000, request_row, "n AS request_id"
        )
        result_df = lookups.find_workspaces(requests_df, workspaces_df)
    elif name == "match_workspaces":
        result_df = routing.match_workspaces(events_df, workspaces_df)
    else:
        integrations_df = replicate_row(
            PLATFORM_INTEGRATIONS, 20_000, make_listener(1, 1), *id_exprs
        )
        result_df = routing.unsynced_events(events_df, workspaces_df, integrations_df)
    assert largest_task_share(result_df, of_rows=40_000_000) < 0.25


def test_non_skewed_keys_add_no_extra_shuffle(spark, as_if_large):
    tables = frame(spark, AUDIT_EVENTS, [update(1)]), frame(
        spark, WORKSPACES, [make_workspace(1)]
    )
    plan = physical_plan(routing.match_workspaces(*tables))
    assert len(re.findall(r"\) Exchange", plan)) == 2 and "Union" not in plan
