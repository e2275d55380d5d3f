"""Naive reference implementation that applies change requests sequentially to lists of dicts."""

import json
import re
from datetime import datetime, timedelta
from itertools import groupby

from auditlake.schemas import (
    AUTOMATION_RULES,
    CASCADING_TABLES,
    CHANGE_REQUESTS,
    PLATFORM_INTEGRATIONS,
    STORED_TABLES,
    WORKFLOW_HISTORY,
    WORKSPACES,
    Kind,
)
from tests.support import read_table


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def field_text(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def matches_conditions(conditions, payload):
    return isinstance(conditions, dict) and all(
        isinstance(allowed, list)
        and field_text(payload, path)
        in [item for item in allowed if isinstance(item, str)]
        for path, allowed in conditions.items()
    )


def _cast_value(field, value):
    """Cast `value` to the field's storage type, raising ValueError if it is invalid."""
    if value is None and field.nullable:
        return None
    if field.kind is Kind.JSON and value is not None:
        return json.dumps(value)
    if field.kind is Kind.TEXT and isinstance(value, str):
        if not field.limit or not value[field.limit :].strip(" "):
            return value[: field.limit]
    if field.kind is Kind.BOOLEAN and isinstance(value, bool):
        return value
    if field.kind is Kind.INT and type(value) is int and -(2**31) <= value < 2**31:
        return value
    if field.kind is Kind.TEXT_LIST and isinstance(value, list):
        if all(item is None or isinstance(item, str) for item in value):
            return value
    if field.kind is Kind.INSTANT and isinstance(value, str):
        if re.fullmatch(
            r"[\d-]{10}T(?!24)[\d:]{8}(\.\d{1,9})?(Z|[+-]\d\d:\d\d)", value
        ):
            if abs(datetime.fromisoformat(value).utcoffset()) <= timedelta(hours=18):
                return datetime.fromisoformat(value)
    raise ValueError(field.name)


def parse_request_values(table, request):
    """Return the request's typed column values, or None if parsing or schema validation fails."""
    data = parse_json_object(request["row_data"])
    if data is None:
        return None
    is_insert = request["change_kind"] == "insert"
    for field in table.writable:
        is_required = field.name in table.key or (is_insert and field.must_be_given)
        if is_required and field.name not in data:
            return None
    try:
        return {
            f.name: _cast_value(f, data[f.name])
            for f in table.writable
            if f.name in data
        }
    except ValueError:
        return None


class Configuration:
    """In-memory tables loaded from a directory. Inserted rows carry their request's `change_id`."""

    def __init__(self, data_dir):
        self.rows = {
            table.name: read_table(data_dir, table) for table in STORED_TABLES[1:]
        }
        self.last_id = {
            name: max(row["id"] for row in rows) for name, rows in self.rows.items()
        }
        requests_by_id = {
            row["change_id"]: row for row in read_table(data_dir, CHANGE_REQUESTS)
        }
        self.requests = sorted(
            requests_by_id.values(), key=lambda r: (r["requested_at"], r["change_id"])
        )

    def requests_on(self, table, *kinds):
        return [
            request
            for request in self.requests
            if request["target_table"] == table.name
            and (not kinds or request["change_kind"] in kinds)
        ]

    def statements(self, kind):
        by_statement = sorted(
            self.requests_on(WORKSPACES, kind), key=lambda r: r["statement_id"]
        )
        return [
            list(group)
            for _, group in groupby(by_statement, lambda r: r["statement_id"])
        ]

    def find(self, table, values):
        key = [values.get(name) for name in table.key]
        return next(
            (r for r in self.rows[table.name] if [r[n] for n in table.key] == key), None
        )

    def apply(self, table, request):
        values = parse_request_values(table, request)
        if values is None:
            return "invalid"
        requested_at = request["requested_at"]
        if request["change_kind"] == "insert":
            self.last_id[table.name] += 1
            if self.find(table, values):
                return "duplicate"
            if table.has_parent and values.get("workspace_id") is not None:
                if not self.find(WORKSPACES, values):
                    return "orphan"
            generated = {
                "id": self.last_id[table.name],
                "created_at": requested_at,
                "updated_at": requested_at,
            }
            defaults = {field.name: field.default for field in table.writable}
            lineage = {"change_id": request["change_id"]}
            self.rows[table.name].append(defaults | values | generated | lineage)
            return "inserted"
        row = self.find(table, values | {"id": request["rule_id"]})
        if row is None:
            return "absent"
        if request["change_kind"] == "delete":
            self.rows[table.name].remove(row)
            return "deleted"
        row.update(values, workspace_id=row["workspace_id"], updated_at=requested_at)
        return "updated"

    def insert_statement(self, requests):
        rows = [parse_request_values(WORKSPACES, request) for request in requests]
        if None in rows or len({row["workspace_id"] for row in rows}) < len(rows):
            return
        if not any(self.find(WORKSPACES, row) for row in rows):
            for request in requests:
                self.apply(WORKSPACES, request)

    def delete_statement(self, requests):
        workspace_ids = [
            field_text(parse_json_object(r["row_data"]), "workspace_id")
            for r in requests
        ]
        ids_with_history = {
            run["workspace_id"] for run in self.rows[WORKFLOW_HISTORY.name]
        } - {None}
        if ids_with_history.isdisjoint(workspace_ids):
            for request, workspace_id in zip(requests, workspace_ids):
                if self.apply(WORKSPACES, request) == "deleted":
                    for table in CASCADING_TABLES:
                        remaining_rows = [
                            r
                            for r in self.rows[table.name]
                            if r["workspace_id"] != workspace_id
                        ]
                        self.rows[table.name] = remaining_rows

    def apply_together(self, requests):
        """Apply all requests belonging to a single statement."""
        table = next(t for t in STORED_TABLES if t.name == requests[0]["target_table"])
        if table is WORKSPACES and requests[0]["change_kind"] == "insert":
            self.insert_statement(requests)
        elif table is WORKSPACES and requests[0]["change_kind"] == "delete":
            self.delete_statement(requests)
        elif table is WORKSPACES or table in CASCADING_TABLES:
            for request in requests:
                self.apply(table, request)

    def affected_by(self, payload):
        target_workspace_id = field_text(payload, "workspace_id")
        framework = field_text(payload, "jurisdiction.framework")
        region = field_text(payload, "jurisdiction.region")
        for row in self.rows[WORKSPACES.name]:
            in_scope = framework is not None and framework in row["frameworks"]
            is_affected = row["workspace_id"] == target_workspace_id or (
                target_workspace_id is None
                and in_scope
                and row["jurisdiction"] == region
            )
            if row["active"] and is_affected:
                yield row["workspace_id"]

    def actions(self, event):
        payload = json.loads(event["event_data"])
        for workspace_id in self.affected_by(payload):
            matched_rules = [
                rule
                for rule in self.rows[AUTOMATION_RULES.name]
                if (rule["workspace_id"], rule["event_type"])
                == (workspace_id, event["event_type"])
                and rule["enabled"]
                and matches_conditions(json.loads(rule["conditions"]), payload)
            ]
            matched_rules.sort(
                key=lambda r: (
                    r["priority"] is not None,
                    -(r["priority"] or 0),
                    r["id"],
                )
            )
            for rank, rule in enumerate(matched_rules, start=1):
                rule_actions = json.loads(rule["actions"])
                for position, action in enumerate(
                    rule_actions if isinstance(rule_actions, list) else [], 1
                ):
                    platform = field_text(action, "platform")
                    integration_key = {
                        "workspace_id": workspace_id,
                        "platform": platform,
                    }
                    if (self.find(PLATFORM_INTEGRATIONS, integration_key) or {}).get(
                        "enabled"
                    ):
                        yield {
                            "event_id": event["event_id"],
                            "received_at": event["received_at"],
                            "workspace_id": workspace_id,
                            "rule_id": rule["id"],
                            "rule_rank": rank,
                            "action_position": position,
                            "action_type": field_text(action, "type"),
                            "action_platform": platform,
                        }
