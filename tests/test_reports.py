"""Tests for reports, filters, approximate aggregations and event handlers."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from auditlake.operators import filters, lookups, reports
from auditlake.operators.dispatch import Dispatcher
from auditlake.operators.integrity import audit_event_ids
from auditlake.operators.lineage import workflow_lineage
from auditlake.plans import reports as plans
from auditlake.schemas import (
    AUDIT_EVENTS,
    AUTOMATION_RULES,
    EVENT_SUBSCRIPTIONS,
    PLATFORM_INTEGRATIONS,
    WORKFLOW_HISTORY,
    WORKSPACES,
)
from tests.support import (
    T0,
    TICK,
    collect_column,
    make_event,
    frame,
    read_table,
    records,
    collect_sorted_rows,
    uuid,
    make_workspace,
)


def test_statistics_count_distinct_workflows_per_utc_day(spark):
    late_evening = datetime.fromisoformat("2024-01-01T23:30:00-05:00")
    rows = [
        make_event(number, timestamp=late_evening, correlation_id=workflow_id)
        for number, workflow_id in enumerate(["a", "a", None])
    ]
    [row] = records(reports.event_statistics(frame(spark, AUDIT_EVENTS, rows)))
    assert row["event_date"] == date(2024, 1, 2)
    assert (row["event_count"], row["workflow_count"]) == (3, 1)


def test_recent_events_include_seven_day_boundary_and_future_events(spark):
    week = timedelta(days=7)
    rows = [
        make_event(n, timestamp=t)
        for n, t in enumerate([T0 - week - TICK, T0 - week, T0 + week])
    ]
    recent_df = reports.recent_events(frame(spark, AUDIT_EVENTS, rows), T0)
    assert collect_column(recent_df, "event_id", "recency_rank") == [uuid(2), uuid(1)]


def test_summary_counts_distinct_enabled_event_types(spark):
    workspaces = [
        make_workspace(1),
        make_workspace(2),
        make_workspace(3),
        make_workspace(4, active=False),
    ]
    settings = [("ws1", "scan", True), ("ws1", "code", True), ("ws2", "scan", False)]
    child_rows = [
        {
            "workspace_id": name,
            "event_type": "LawFetched",
            "platform": platform,
            "enabled": enabled,
        }
        for name, platform, enabled in settings
    ]
    summary_df = reports.active_workspaces_summary(
        frame(spark, WORKSPACES, workspaces),
        frame(spark, PLATFORM_INTEGRATIONS, child_rows),
        frame(spark, EVENT_SUBSCRIPTIONS, child_rows),
    )
    assert collect_column(summary_df, "active_integrations", "workspace_id") == [
        2,
        0,
        0,
    ]
    assert collect_column(summary_df, "active_subscriptions", "workspace_id") == [
        1,
        0,
        0,
    ]


def test_rules_sort_null_priority_first_and_support_filters(spark):
    rows = [
        {"id": n, "workspace_id": "ws1", "priority": p}
        for n, p in enumerate([0, None, 5])
    ]
    rows.append({"id": 3, "workspace_id": "ws2", "enabled": False})
    rules_df = frame(spark, AUTOMATION_RULES, rows)
    assert collect_column(
        lookups.rules_by_priority(rules_df), "priority", "overall_rank"
    ) == [None, 5, 0]
    filtered_df = lookups.rules_by_priority(rules_df, workspace_id="ws2", enabled=None)
    assert collect_column(filtered_df, "rule_id", "overall_rank") == [3]


@pytest.mark.parametrize("mode, expected", [("any", ["ws0", "ws1"]), ("all", ["ws0"])])
def test_filters_workspaces_by_any_or_all_frameworks(spark, mode, expected):
    framework_lists = [["SOC2", None, "HIPAA"], ["SOC2", "SOC2"], ["soc2"], []]
    rows = [
        make_workspace(n, frameworks=names) for n, names in enumerate(framework_lists)
    ]
    workspaces_df = frame(spark, WORKSPACES, rows)
    matches_df = filters.workspaces_with_frameworks(
        workspaces_df, ["SOC2", "HIPAA"], mode
    )
    assert collect_column(matches_df, "workspace_id", "workspace_id") == expected


def test_dispatcher_rejects_duplicate_handler_for_event_type():
    dispatcher = Dispatcher().register("first", "LawFetched", lambda events: events)
    with pytest.raises(ValueError, match="LawFetched"):
        dispatcher.register(
            "second", ["SpecUpdated", "LawFetched"], lambda events: events
        )


def test_lineage_resolves_long_chains_and_detects_cycles(spark):
    parents = {n: n - 1 for n in range(1, 70)} | {0: 0}
    parents |= {100: 101, 101: 100, 110: 111, 111: 112, 112: 110, 113: 110, 114: 113}
    events_df = frame(
        spark, AUDIT_EVENTS, [make_event(n, correlation_id=str(n)) for n in parents]
    )
    runs = [
        {"workflow_id": str(n), "trigger_event_id": uuid(p)} for n, p in parents.items()
    ]
    lineage_df = workflow_lineage(frame(spark, WORKFLOW_HISTORY, runs), events_df)
    assert {
        int(row["workflow_id"]): (
            row["root_workflow_id"],
            row["depth"],
            row["chain_size"],
        )
        for row in records(lineage_df)
    } == {n: ("0", n, 70) if n < 100 else (None, None, None) for n in parents}


def test_approx_distinct_counts_are_within_tolerance_for_every_period(spark, data_dir):
    periods = defaultdict(list)
    for row in read_table(data_dir, AUDIT_EVENTS):
        day = row["timestamp"].date()
        starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period_kind, start in starts.items():
            periods[row["platform"], period_kind, start].append(row)
    estimates = records(plans.approx_workflow_counts(spark, data_dir))
    assert len(estimates) == len(periods)
    for estimate in estimates:
        rows = periods[
            estimate["platform"], estimate["period_kind"], estimate["period_start"]
        ]
        assert estimate["event_count"] == len(rows)
        for metric, column in [
            ("approx_workflows", "correlation_id"),
            ("approx_users", "user_id"),
        ]:
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimate[metric] - exact_count) <= 0.03 * exact_count


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table(data_dir, AUDIT_EVENTS):
        lag = (row["created_at"] - row["timestamp"]) // TICK
        groups[row["platform"], row["created_at"].date()].append(lag)
    estimates = records(plans.approx_ingest_lag(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        lags = sorted(groups[estimate["platform"], estimate["stored_date"]])
        assert (estimate["event_count"], estimate["max_lag_micros"]) == (
            len(lags),
            lags[-1],
        )
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) * len(lags) / 100), 1)
            max_rank = math.ceil((percentile + 0.5) * len(lags) / 100)
            assert (
                lags[min_rank - 1]
                <= estimate[f"p{percentile}_lag_micros"]
                <= lags[max_rank - 1]
            )


def test_findings_rollup_distinguishes_null_groups_from_subtotals(spark):
    scope = {"workspace_id": "ws1", "jurisdiction": {"framework": "GDPR"}}
    events = [
        make_event(
            1, "ViolationFound", scope | {"risk_context": {"change_severity": "HIGH"}}
        ),
        make_event(2, "GapIdentified", scope),
        make_event(3, "GapIdentified"),
        make_event(4, "LawFetched", scope),
    ]
    assert set(
        reports.findings_rollup(frame(spark, AUDIT_EVENTS, events)).collect()
    ) == {
        (0, None, None, None, 1, 2, 1),
        (1, "GDPR", None, None, 1, 1, 1),
        (2, "GDPR", None, None, 1, 1, 1),
        (3, "GDPR", None, "HIGH", 1, 0, 1),
        (3, "GDPR", None, None, 0, 1, 1),
        *((level, None, None, None, 0, 1, 0) for level in (1, 2, 3)),
    }


def test_posture_thirty_day_window_includes_start_and_excludes_now(spark):
    window_start = T0 - timedelta(days=30)

    def make_workspace_event(
        number, event_type, timestamp, framework=None, severity=None
    ):
        scope = {"workspace_id": "ws1", "jurisdiction": {"framework": framework}}
        risk = {"risk_context": {"change_severity": severity}}
        return make_event(number, event_type, scope | risk, timestamp=timestamp)

    events = [
        make_workspace_event(1, "AuditCompleted", window_start, "GDPR"),
        make_workspace_event(2, "AuditCompleted", window_start - TICK, "SOC2"),
        make_workspace_event(3, "ViolationFound", T0 - TICK, severity="CRITICAL"),
        make_workspace_event(4, "GapIdentified", window_start, severity="high"),
        make_workspace_event(5, "ViolationFound", T0, severity="HIGH"),
    ]
    workspaces = [
        make_workspace(1, frameworks=["SOC2", "GDPR", None, "HIPAA", "SOC2"]),
        make_workspace(2),
        make_workspace(3, active=False),
    ]
    runs = [
        {"workspace_id": "ws1", "status": "failed", "started_at": ts}
        for ts in (window_start, T0)
    ]
    tables = zip(
        (WORKSPACES, AUDIT_EVENTS, WORKFLOW_HISTORY), (workspaces, events, runs)
    )
    assert collect_sorted_rows(
        reports.workspace_posture(*(frame(spark, *table) for table in tables), T0)
    ) == [
        ("ws1", T0 - TICK, window_start, 1, 1, 1, ["HIPAA", "SOC2"], 1),
        ("ws2", None, None, 0, 0, 0, [], 0),
    ]


def test_event_id_drift_uses_event_time_truncated_to_milliseconds(spark):
    def make_drifted_event(drift_ms):
        timestamp_hex = f"{int(T0.timestamp()) * 1000 + drift_ms:012x}"
        event_id = f"{timestamp_hex[:8]}-{timestamp_hex[8:]}-7000-8000-000000000000"
        return make_event(
            0, event_id=event_id, platform=str(drift_ms), timestamp=T0 + 500 * TICK
        )

    events_df = frame(
        spark, AUDIT_EVENTS, map(make_drifted_event, [-60_000, 60_000, 60_001])
    )
    assert collect_sorted_rows(
        audit_event_ids(events_df), "platform", "time_mismatches", "max_drift_ms"
    ) == [
        ("-60000", 0, 60_000),
        ("60000", 0, 60_000),
        ("60001", 1, 60_001),
    ]
