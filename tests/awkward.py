"""Generate a small dataset dominated by edge cases.

All data, including the corrupted messages, is synthetic. Values have low cardinality to force key
collisions, timestamp ties and boundary conditions. Keys are skewed: one hot key in each list
accounts for over a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from auditlake import schemas
from tests.support import TICK, write_table

ABSENT = object()

WORKSPACE_IDS = ["hot", "", "5", "é🔒", "ws ", "WS", *(f"ws{n}" for n in range(12))]
FRAMEWORKS = ["HELDRA", "TRUVEK2", "PAYNOR_3", "heldra", "A", "AB", ""]
REGIONS = ["ESTMORA", "C", "BC", ""]
LONGEST_PLATFORM = "p" * 50
PLATFORMS = ["scan", "code", "scraper", "Scan", LONGEST_PLATFORM]
TYPES = [
    "ViolationFound",
    "RegulatoryUpdate",
    "WorkflowStarted",
    "WorkflowComplete",
    "AuditStarted",
    "AuditCompleted",
    "SpecUpdated",
    "GapIdentified",
    "AuditStarted ",
]
WORKFLOW_IDS = ["hot", "", *(f"wf{n}" for n in range(60))]
USERS = ["hot", "", "ann", "bo", None]
SUMMARIES = [
    "Records recorded: the recording of keys",
    "ings eds sing bed uses as is",
    "PRÜFUNG der Straße, 監査記録 und 🔒 pass-word",
    'quote " backslash \\ line\nbreak pasword',
    "key_store " * 300 + "needle",
    "",
]
CONDITIONS = [
    {},
    {"risk_context.change_severity": ["HIGH", "CRITICAL"]},
    {"risk_context.change_severity": ["3", "1.5", "true", ""]},
    {"risk_context.change_severity": [3, None, "LOW"]},
    {"jurisdiction": ["ESTMORA", "{}"]},
    {"jurisdiction.framework": ["HELDRA", "A"], "details.module": ["x"]},
    {"details.Module": ["y"]},
    {'details.it\'s "odd"[0]': ["z"]},
    {"details.module.deeper": ["x"]},
    {"tags": ['["b","a"]']},
    {"jurisdiction.framework": []},
    {"jurisdiction.framework": "HELDRA"},
    {"platform": None},
    ["HIGH"],
    "{}",
    None,
]
ACTIONS = [
    [{"type": "scan", "platform": "scan"}, {"type": "scan", "platform": "scan"}],
    [None, {"platform": "code"}, {"type": "lost"}, {"type": 7, "platform": "scan"}],
    [
        '{"type": "quoted", "platform": "scan"}',
        4,
        [{"platform": "scan"}],
        {"platform": "scan"},
    ],
    {"type": "alone", "platform": "scan"},
    [],
]
STEPS = [
    [
        {"name": "a", "status": "failed", "duration_ms": 5},
        {"name": "a", "duration_ms": "007"},
    ],
    [
        {"name": "b", "duration_ms": 12.0},
        {"name": 1, "duration_ms": -4},
        {"status": "failed"},
    ],
    [3, '{"name": "quoted"}', None, {"name": "b", "duration_ms": 10**12}],
    [{"name": "", "duration_ms": 10**12 - 1}],
    {"name": "alone"},
    [],
]
VALID_TIMESTAMPS = [
    "2025-03-02T23:59:59.9999999Z",
    "2025-04-02T00:30:00+18:00",
    "2024-02-29T12:00:00.5-05:30",
    "2025-04-02T10:00:00Z",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-02-29T00:00:00Z",
    "2025-04-02T24:00:00Z",
    "2025-04-02T10:00:60Z",
    "2025-04-02T10:00:00+18:01",
    "2025-04-02 10:00:00Z",
    "2025-04-02T10:00:00",
    "2025-04-02T10:00:00Z\n",
    "2025-04-02T10:00:00.1234567890Z",
    1743552000,
]
BOUNDARY_TIMESTAMPS = [
    datetime(2025, *parts, tzinfo=timezone.utc)
    for parts in [(3, 9, 5), (3, 2), (3, 3, 12), (3, 10, 12), (3, 25), (3, 31), (4, 1)]
]


class RandomDataGenerator(random.Random):
    def one(self, *choices):
        return self.choice(choices)

    def skewed(self, choices):
        return choices[0] if self.random() < 0.35 else self.choice(choices)

    def mostly(self, default, *alternatives, odds=0.08):
        return self.choice(alternatives) if self.random() < odds else default

    def moment(self):
        step = self.one(TICK, timedelta(minutes=15), timedelta(hours=1))
        return self.skewed(BOUNDARY_TIMESTAMPS) + step * self.randint(-2, 2)

    def arrival(self):
        return datetime(2025, 4, 8, tzinfo=timezone.utc) + timedelta(
            hours=6 * self.randint(-9, 9)
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 3)
        self.shuffle(rows)
        return rows

    def text(self, fields):
        present_fields = {
            key: value for key, value in fields.items() if value is not ABSENT
        }
        return json.dumps(present_fields, ensure_ascii=self.random() < 0.3)

    def damaged(self, text):
        return self.mostly(
            text,
            f" \n{text}\t",
            '{"platform": 1, "workspace_id": "overridden", ' + text[1:],
            text[:-1],
            f"{text} ok",
            f"{text}]",
            f"{text},{text}",
            f"{text[:-1]},}}",
            f'{text[:-1]}, "n": NaN}}',
            text.replace('"', "'"),
            f"[{text}]",
            "null",
            "",
            None,
            odds=0.12,
        )


def _make_event_id(index):
    return f"019578{index % 3}a-bcde-{'74'[index % 7 == 0]}000-8000-{index:012x}"


def _generate_payload(rng):
    jurisdiction = {
        "framework": rng.skewed([*FRAMEWORKS, None]),
        "region": rng.skewed(REGIONS),
    }
    severity = rng.one(
        "HIGH", "CRITICAL", "LOW", "high", "", 3, 1.5, True, None, {"b": 1, "a": 2}
    )
    return {
        "workspace_id": rng.skewed(
            [*WORKSPACE_IDS, "unknown", 5, None, *[ABSENT] * 12]
        ),
        "jurisdiction": rng.mostly(
            jurisdiction,
            json.dumps(jurisdiction),
            [jurisdiction],
            "ESTMORA",
            "",
            {},
            4,
            False,
            None,
            ABSENT,
            odds=0.2,
        ),
        "risk_context": rng.mostly({"change_severity": severity}, "HIGH", ABSENT),
        "details": rng.one(
            {"module": "x"}, {"Module": "y"}, {'it\'s "odd"[0]': "z"}, ABSENT
        ),
        "details.module": rng.mostly(ABSENT, "x"),
        "Workspace_ID": rng.mostly(ABSENT, "hot"),
        "tags": rng.one(["b", "a"], [], ABSENT),
        "summary": rng.one(*SUMMARIES, ABSENT),
        "workflow_type": rng.one("audit", "", None, ABSENT),
        "error": rng.one("lost", "", {"code": 1}, None, ABSENT, ABSENT),
    }


def _generate_events(rng):
    return [
        {
            "id": index * 3,
            "event_id": _make_event_id(index * 37 % 500),
            "event_version": rng.one(1, 2),
            "event_type": rng.choice(TYPES),
            "platform": rng.skewed(PLATFORMS),
            "timestamp": rng.moment(),
            "correlation_id": rng.skewed([*WORKFLOW_IDS, *[None] * 8]),
            "user_id": rng.skewed(USERS),
            "event_data": rng.mostly(
                rng.text(_generate_payload(rng)), "[1]", '"a"', "null", odds=0.02
            ),
            "created_at": rng.moment(),
        }
        for index in range(500)
    ]


def _generate_snapshot(rng, events):
    changes = [
        {"user_id": None},
        {"event_data": "{ }", "platform": "x"},
        {"created_at": rng.moment()},
    ]
    snapshot_rows = [row | rng.mostly({}, *changes, odds=0.3) for row in events[:60]]
    return [*snapshot_rows, events[0] | {"id": -1, "event_id": _make_event_id(9999)}]


def _generate_messages(rng):
    rows = []
    for offset in range(400):
        event_id = _make_event_id(rng.mostly(rng.randint(470, 900), 700, odds=0.2))
        envelope = {
            "event_id": rng.mostly(
                event_id, event_id.upper(), f"{event_id}\n", "", 7, None, odds=0.2
            ),
            "event_version": rng.mostly(
                1, "+02", -(2**31), 2**31, 1.0, True, " 1", "１", ABSENT
            ),
            "event_type": rng.mostly(rng.skewed(TYPES), "x" * 101, None, ABSENT),
            "platform": rng.mostly(
                rng.skewed(PLATFORMS),
                f"{LONGEST_PLATFORM} ",
                f"{LONGEST_PLATFORM}\t",
                "",
                None,
            ),
            "timestamp": rng.mostly(
                rng.one(*VALID_TIMESTAMPS, ABSENT), *INVALID_TIMESTAMPS
            ),
            "correlation_id": rng.mostly(
                rng.skewed(WORKFLOW_IDS), 12, {"a": [1]}, "c" * 256
            ),
            "user_id": rng.mostly(
                rng.skewed(USERS), "🔒" * 255, "🔒" * 256, "u" + " " * 300
            ),
        }
        rows.append(
            {
                "topic_offset": offset * 2 // 3 * 2,
                "topic_partition": offset % 2 * 5,
                "received_at": rng.arrival(),
                "message_key": rng.skewed(["hot", "", "other", None]),
                "message_value": rng.damaged(
                    rng.text(envelope | _generate_payload(rng))
                ),
            }
        )
    return rng.with_copies(rows)


def _generate_outbox(rng):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    rows = [
        {
            "outbox_id": outbox_id,
            "platform": rng.mostly(
                rng.skewed(PLATFORMS), f"{LONGEST_PLATFORM} ", "p" * 51, None
            ),
            "event_type": rng.mostly(rng.choice(TYPES), None),
            "occurred_at": rng.mostly(
                rng.moment(), epoch, epoch - TICK, None, odds=0.15
            ),
            "correlation_id": rng.skewed([*WORKFLOW_IDS, None]),
            "user_id": rng.mostly(rng.skewed(USERS), "u" * 256),
            "workspace_id": rng.skewed([*WORKSPACE_IDS, None, None]),
            "jurisdiction": rng.one({"framework": "A", "region": None}, None),
            "change_severity": rng.one("HIGH", None),
            "summary": rng.one(*SUMMARIES, None),
        }
        for outbox_id in [-(2**63), 2**63 - 1, *range(-10, 110)]
    ]
    return rng.with_copies(rows)


def _workspaces(rng):
    return [
        {
            "id": index * 2,
            "workspace_id": workspace_id,
            "user_id": rng.skewed(USERS[:-1]),
            "name": rng.one("Same", " padded "),
            "frameworks": [
                rng.skewed([*FRAMEWORKS, None]) for _ in range(rng.randint(0, 5))
            ],
            "jurisdiction": rng.skewed(REGIONS),
            "modules": rng.choices(["API", None], k=rng.randint(0, 3)),
            "active": index % 5 != 4,
            "settings": rng.one("{}", None),
        }
        for index, workspace_id in enumerate(WORKSPACE_IDS)
    ]


def _assign_ids(rows):
    return [row | {"id": row_id} for row_id, row in enumerate(rows, start=1)]


def _generate_integrations(rng):
    return _assign_ids(
        {
            "workspace_id": workspace_id,
            "platform": platform,
            "enabled": rng.random() < 0.8,
            "last_sync": rng.one(rng.moment(), rng.moment(), None),
        }
        for workspace_id in WORKSPACE_IDS[:-1]
        for platform in PLATFORMS
        if rng.random() < 0.7
    )


def _generate_subscriptions(rng):
    return _assign_ids(
        {
            "workspace_id": workspace_id,
            "event_type": event_type,
            "platform": platform,
            "enabled": rng.random() < 0.8,
            "filters": rng.mostly(json.dumps(rng.skewed(CONDITIONS)), None),
        }
        for workspace_id in WORKSPACE_IDS[:-1]
        for event_type in TYPES
        for platform in PLATFORMS
        if rng.random() < 0.6
    )


def _generate_rules(rng):
    return _assign_ids(
        {
            "workspace_id": rng.skewed(WORKSPACE_IDS),
            "rule_name": rng.one("Same", "Other"),
            "event_type": rng.skewed(TYPES[:4]),
            "conditions": json.dumps(rng.skewed(CONDITIONS)),
            "actions": json.dumps(rng.choice(ACTIONS)),
            "enabled": rng.random() < 0.8,
            "priority": rng.one(0, 5, -(2**31), 2**31 - 1, None),
        }
        for _ in range(150)
    )


def _generate_history(rng, events):
    rows = []
    for workflow_id in [*WORKFLOW_IDS[:50], *(f"unlogged{n}" for n in range(70))]:
        trigger_id = rng.choice(events)["event_id"]
        rows.append(
            {
                "workflow_id": workflow_id,
                "workspace_id": rng.skewed([*WORKSPACE_IDS[:8], None]),
                "workflow_type": rng.one("audit", "audit", "Audit"),
                "trigger_event_id": rng.mostly(
                    trigger_id, trigger_id.upper(), "manual", odds=0.2
                ),
                "status": rng.skewed(
                    ["completed", "failed", "started", "in_progress", "open"]
                ),
                "steps": json.dumps(rng.choice(STEPS)),
                "started_at": rng.moment(),
                "completed_at": rng.mostly(rng.moment(), None),
                "error_message": rng.one("old", None),
            }
        )
    return _assign_ids(rows)


def _generate_field_value(rng, field, is_insert):
    """Return a `row_data` field value: usually valid, sometimes missing, null or invalid."""
    key_values = {
        "workspace_id": [*WORKSPACE_IDS, *(f"new{n}" for n in range(16))],
        "workflow_id": [*WORKFLOW_IDS[45:], "hot"],
        "event_type": TYPES[:2],
        "platform": PLATFORMS[:3],
        "jurisdiction": REGIONS,
    }
    kind = schemas.Kind
    limit = field.limit or 9
    valid_values, invalid_values = {
        kind.TEXT: (
            key_values.get(field.name, ["a", "", "b" + " " * limit]),
            [5, "🔒" * (limit + 1)],
        ),
        kind.BOOLEAN: ([True, True, False], ["true", 1]),
        kind.INT: ([3, -(2**31)], [2**31, 1.0, "3", True]),
        kind.TEXT_LIST: (
            [["HELDRA", None, "HELDRA"], ["A"], [], [None]],
            ["[]", [1], ["a", ["b"]]],
        ),
        kind.INSTANT: (VALID_TIMESTAMPS[:-1], INVALID_TIMESTAMPS),
        kind.JSON: (ACTIONS if field.name == "actions" else CONDITIONS[:-1], [False]),
    }[field.kind]
    is_required = field.name in key_values or (is_insert and field.must_be_given)
    if not is_required and rng.random() < 0.55:
        return rng.mostly(ABSENT, None, odds=0.3 if field.nullable else 0.02)
    return rng.mostly(
        rng.skewed(valid_values), *invalid_values, None, ABSENT, odds=0.04
    )


def _generate_change_requests(rng, events):
    rows = []
    for statement_id in rng.sample(range(5000), 900):
        table = rng.skewed([schemas.WORKSPACES, *schemas.STORED_TABLES])
        kind = rng.one("insert", "insert", "update", "update", "delete")
        requested_at = rng.arrival()
        for _ in range(rng.one(1, 1, 2)):
            if table is schemas.AUDIT_EVENTS:
                data = {
                    "event_id": rng.one(
                        rng.choice(events)["event_id"].upper(), "x", None
                    )
                }
            else:
                data = {
                    f.name: _generate_field_value(rng, f, kind == "insert")
                    for f in table.writable
                }
            rows.append(
                {
                    "change_id": len(rows),
                    "statement_id": statement_id,
                    "requested_at": requested_at,
                    "target_table": table.name,
                    "change_kind": kind,
                    "rule_id": rng.mostly(rng.randint(1, 160), None),
                    "row_data": rng.damaged(
                        rng.text(data | {"id": "ignored", "created_at": 1})
                    ),
                }
            )
    return rng.with_copies(rows)


def _generate_lookup_requests(rng, events):
    values_by_kind = {
        "event": [
            events[0]["event_id"].upper(),
            *(row["event_id"] for row in events[:9]),
            "x",
        ],
        "correlation": WORKFLOW_IDS,
        "user": USERS,
        "workspace": [*WORKSPACE_IDS, "unknown"],
        "jurisdiction": REGIONS,
    }
    return [
        {
            "request_id": request_id,
            "lookup_kind": kind,
            "lookup_value": rng.mostly(rng.skewed(values_by_kind[kind]), None),
            "from_time": rng.one(rng.moment(), None),
            "to_time": rng.one(rng.moment(), None),
        }
        for request_id, kind in enumerate(list(values_by_kind) * 25)
    ]


def _generate_searches():
    texts = [
        "RECORDS keys",
        "the of",
        "prüfung",
        "needle store",
        "ings",
        "sing",
        "passwort 監査記",
    ]
    searches = [
        (mode, text) for mode in ("words", "fuzzy") for text in [*texts, "", None]
    ]
    return [
        {"search_id": search_id, "search_mode": mode, "search_text": text}
        for search_id, (mode, text) in enumerate(searches)
    ]


def write_edge_case_tables(output_dir, seed=1):
    rng = RandomDataGenerator(seed)
    events = _generate_events(rng)
    for table, rows in [
        (schemas.AUDIT_EVENTS, events),
        (schemas.AUDIT_SNAPSHOT, _generate_snapshot(rng, events)),
        (schemas.BUS_MESSAGES, _generate_messages(rng)),
        (schemas.PLATFORM_OUTBOX, _generate_outbox(rng)),
        (schemas.WORKSPACES, _workspaces(rng)),
        (schemas.PLATFORM_INTEGRATIONS, _generate_integrations(rng)),
        (schemas.EVENT_SUBSCRIPTIONS, _generate_subscriptions(rng)),
        (schemas.AUTOMATION_RULES, _generate_rules(rng)),
        (schemas.WORKFLOW_HISTORY, _generate_history(rng, events)),
        (schemas.CHANGE_REQUESTS, _generate_change_requests(rng, events)),
        (schemas.LOOKUP_REQUESTS, _generate_lookup_requests(rng, events)),
        (schemas.SAVED_SEARCHES, _generate_searches()),
    ]:
        write_table(output_dir, table, rows)
