"""Tests for column defaults, constraint checks and audit log immutability."""

from datetime import datetime, timezone

import pytest

from auditlake.functions.times import timestamp_literal
from auditlake.operators import constraints, statements
from auditlake.operators.change_requests import parse_requests
from auditlake.operators.integrity import check_constraints, differing_groups
from auditlake.plans import quality
from auditlake.schemas import (
    AUDIT_EVENTS,
    AUTOMATION_RULES,
    CHANGE_REQUESTS,
    PLATFORM_INTEGRATIONS,
    WORKSPACES,
    Field,
    Kind,
)
from tests.support import (
    T0,
    TICK,
    at,
    collect_column,
    make_event,
    frame,
    records,
    make_change_request,
    make_text_df,
    uuid,
)


def convert_values(spark, check_fn, field, values):
    rows = records(check_fn(make_text_df(spark, values), [field]).orderBy("n"))
    return ["refused" if row["violations"] == ["text"] else row["text"] for row in rows]


def test_length_check_truncates_only_trailing_spaces(spark):
    values = ["abc", "ab ", "abc  ", "🔒🔒🔒", None, "abcd", "abc\t", "abc d"]
    result = convert_values(
        spark, constraints.check_lengths, Field("text", Kind.TEXT, 3), values
    )
    assert result == ["abc", "ab ", "abc", "🔒🔒🔒", None] + ["refused"] * 3


def test_uuid_check_accepts_any_version_and_case(spark):
    values = [
        "ABCDEF00-0000-4000-8000-000000000001",
        f"{uuid(1)}\n",
        uuid(1).replace("-", ""),
    ]
    result = convert_values(
        spark, constraints.check_types, Field("text", Kind.UUID), values
    )
    assert result == [values[0].lower(), "refused", "refused"]


def test_integer_check_requires_ascii_digits_in_int32_range(spark):
    values = ["+007", "-2147483648", "2147483648", "1.0", " 1", "１", ""]
    result = convert_values(
        spark, constraints.check_types, Field("text", Kind.INT), values
    )
    assert result == [7, -(2**31)] + ["refused"] * 5


def test_timestamp_check_requires_valid_date_and_timezone(spark):
    values = [
        "2024-01-01T23:30:00.9999999-05:00",
        "2024-01-01T23:30:00",
        "2023-02-29T00:00:00Z",
    ]
    result = convert_values(
        spark, constraints.check_types, Field("text", Kind.INSTANT), values
    )
    assert result == [
        datetime(2024, 1, 2, 4, 30, 0, 999999, timezone.utc),
        "refused",
        "refused",
    ]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    def get_row_with_defaults(query):
        df = constraints.apply_defaults(
            spark.sql(query), AUTOMATION_RULES.fields, timestamp_literal(T0)
        )
        return records(df)[0]

    defaults = {"enabled": True, "created_at": T0, "updated_at": T0}
    assert (
        get_row_with_defaults("SELECT 1 AS id") == {"id": 1, "priority": 0} | defaults
    )
    assert (
        get_row_with_defaults("SELECT int(NULL) AS priority")
        == {"priority": None} | defaults
    )


def test_parse_requests_reports_validation_errors(spark):
    cases = {
        '{"priority": null, "unknown": 1}': None,
        '{"priority": "1", "priority": 1}': None,
        '{"priority": 1.0}': "mistyped priority",
        '{"enabled": null}': "null enabled",
        '{"rule_name": "%s"}' % ("x" * 256): "overlong rule_name",
        "[]": "unreadable",
    }
    rows = [
        make_change_request(n, AUTOMATION_RULES, "update", data)
        for n, data in enumerate(cases)
    ]
    rows.append(
        make_change_request(9, AUTOMATION_RULES, "insert", {"workspace_id": "ws1"})
    )
    parsed_df = parse_requests(frame(spark, CHANGE_REQUESTS, rows), AUTOMATION_RULES)
    assert collect_column(parsed_df, "fault", "change_id") == [
        *cases.values(),
        "missing rule_name",
    ]


def test_forbid_mutations_raises_only_for_existing_events(spark):
    log_df = frame(spark, AUDIT_EVENTS, [make_event(1)])
    unmatched = make_change_request(1, AUDIT_EVENTS, "delete", {"event_id": uuid(2)})
    matched = make_change_request(
        2, AUDIT_EVENTS, "update", {"event_id": uuid(1).upper()}
    )
    statements.forbid_mutations(frame(spark, CHANGE_REQUESTS, [unmatched]), log_df)
    with pytest.raises(statements.ImmutableEventError, match="statement 2"):
        statements.forbid_mutations(
            frame(spark, CHANGE_REQUESTS, [unmatched, matched]), log_df
        )


def test_differing_groups_detects_timestamp_null_and_duplicate_differences(spark):
    left = [
        make_event(n, platform=name)
        for n, name in enumerate(["same", "time", "null", "twice"])
    ]
    right = [left[0], left[1] | {"timestamp": at(1) + TICK}, left[2] | {"user_id": ""}]
    right += [left[3]] * 2
    tables = (frame(spark, AUDIT_EVENTS, rows) for rows in (left, right))
    diff_df = differing_groups(*tables, "platform")
    assert collect_column(diff_df, "platform", "platform") == ["null", "time", "twice"]


def test_counts_violations_per_constraint(spark):
    def count_violations(table, rows):
        workspaces = frame(spark, WORKSPACES, [{"workspace_id": "ws1"}])
        counts = check_constraints(frame(spark, table, rows), table, workspaces)
        return dict(counts.filter("violations > 0").collect())

    events = [
        make_event(1, payload='"any value is JSON"'),
        make_event(1, payload="{}]", platform=None),
        make_event(2, payload="1, 2", platform="p" * 51, event_id=uuid(2).upper()),
    ]
    assert count_violations(AUDIT_EVENTS, events) == {
        "required platform": 1,
        "length platform": 1,
        "uuid event_id": 1,
        "json event_data": 2,
        "unique id": 1,
        "unique event_id": 1,
    }
    integrations = [
        {"id": n, "workspace_id": f"ws{min(n, 2)}", "platform": "scan"}
        for n in (1, 2, 3)
    ]
    assert count_violations(PLATFORM_INTEGRATIONS, integrations) == {
        "unique workspace_id, platform": 1,
        "parent workspace_id": 2,
    }


def test_sample_tables_satisfy_constraints(spark, sample_dir):
    results = records(quality.check_stored_tables(spark, sample_dir))
    assert len({row["table_name"] for row in results}) == 6
    assert {row["violations"] for row in results} == {0}
