"""Test that JSON injection into the decoder's wrapper is rejected and numbers are preserved exactly.

The injection payloads and numeric edge cases are synthetic test data.
"""

import json

import pytest

from auditlake import schemas
from auditlake.plans.index import PLANS
from tests.support import (
    make_event,
    make_message,
    make_change_request,
    collect_sorted_rows,
    make_workspace,
    write_table,
)

NUMBERS = [
    "0.0005",
    "12500000.5",
    "340282366920938463463374607431768211457",
    "1e400",
    "-0",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    messages = [make_message(n, workspace_id="ws1") for n in range(1, 4)]
    messages[1]["message_value"] = '],"items":[' + messages[1]["message_value"]
    messages[2]["message_value"] += '],"items":[{},{}'
    common_fields = {
        "id": 1,
        "workspace_id": "ws1",
        "event_type": "ScanRequested",
        "platform": "scan",
    }
    settings_json = f'{{"workspace_id": "ws3", "settings": [{", ".join(NUMBERS)}]}}'
    changes = [
        ("delete", '],"items":[{"workspace_id":"ws1"}'),
        ("update", '{"workspace_id":"ws2","name":"changed"}],"items":[{}'),
        ("update", '{"workspace_id": "ws2", "name": 0.5}'),
        ("update", '{"workspace_id": "ws2", "modules": ["a", 0.5]}'),
        ("update", settings_json),
    ]
    payloads = [
        f'{{"workspace_id": {{"n": [{n}, "{n}"]}}, "jurisdiction": {n}}}'
        for n in NUMBERS
    ]
    rows_by_table = {
        "audit_events": [
            make_event(100 + n, payload=payload) for n, payload in enumerate(payloads)
        ],
        "workspaces": [make_workspace(n) for n in (1, 2, 3)],
        "platform_integrations": [common_fields],
        "automation_rules": [
            common_fields | {"conditions": "{}", "actions": json.dumps([common_fields])}
        ],
        "bus_messages": messages,
        "change_requests": [
            make_change_request(n, schemas.WORKSPACES, *c)
            for n, c in enumerate(changes)
        ],
    }
    path = tmp_path_factory.mktemp("untrusted")
    for table in (
        *schemas.STORED_TABLES,
        schemas.BUS_MESSAGES,
        schemas.CHANGE_REQUESTS,
    ):
        write_table(path, table, rows_by_table.get(table.name, []))
    return str(path)


@pytest.mark.parametrize(
    "plan, columns, expected",
    [
        ("decode_events", "topic_offset decoded", [(1, True), (2, False), (3, False)]),
        ("audit_consumer", "event_id", [(1,)]),
        ("quarantine_events", "topic_offset reason", [(2, "decode"), (3, "decode")]),
        ("payload_text", "topic_offset", [(1,)]),
        ("workspace_monitor", "event_id", [(1,)]),
        ("cascade_delete", "workspace_id", [("ws1",)] * 3 + [("ws2",), ("ws3",)]),
        (
            "update_workspaces",
            "id updates_applied settings",
            [(1, 0, "{}"), (2, 0, "{}"), (3, 1, f"[{','.join(NUMBERS)}]")],
        ),
        (
            "extract_payload_fields",
            "event_id workspace_id",
            [(100 + index, f'{{"n":[{n},"{n}"]}}') for index, n in enumerate(NUMBERS)],
        ),
        (
            "extract_payload_object",
            "event_id jurisdiction_json json_kind",
            [(100 + index, n, "number") for index, n in enumerate(NUMBERS)],
        ),
    ],
)
def test_plan_rejects_json_injection_and_preserves_numbers(
    spark, folder, plan, columns, expected
):
    assert collect_sorted_rows(PLANS[plan](spark, folder), *columns.split()) == expected
