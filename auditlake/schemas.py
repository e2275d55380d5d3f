"""Table schemas: the source of truth for reads, validation, defaults and the catalog."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class Kind(Enum):
    """A logical column type. Several share a Spark type but are validated differently."""

    BIGINT = "bigint"
    INT = "int"
    BOOLEAN = "boolean"
    TEXT = "text"
    TEXT_LIST = "text list"
    UUID = "uuid"
    JSON = "json"
    INSTANT = "instant"
    JURISDICTION = "jurisdiction"


_SPARK_TYPES = {
    Kind.BIGINT: LongType(),
    Kind.INT: IntegerType(),
    Kind.BOOLEAN: BooleanType(),
    Kind.TEXT: StringType(),
    Kind.TEXT_LIST: ArrayType(StringType()),
    Kind.UUID: StringType(),
    Kind.JSON: StringType(),
    Kind.INSTANT: TimestampType(),
    Kind.JURISDICTION: StructType().add("framework", "string").add("region", "string"),
}

NOW = object()
"""Sentinel default that resolves to the write timestamp."""

GENERATED_COLUMNS = ("id", "created_at", "updated_at")


@dataclass(frozen=True)
class Field:
    """A column definition: logical type, maximum length in code points and default on insert."""

    name: str
    kind: Kind
    limit: int | None = None
    nullable: bool = False
    default: object = None
    comment: str | None = None

    @property
    def data_type(self) -> DataType:
        return _SPARK_TYPES[self.kind]

    @property
    def must_be_given(self) -> bool:
        return not self.nullable and self.default is None


@dataclass(frozen=True)
class Table:
    """A table definition: its columns and the key that identifies a row."""

    name: str
    comment: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    has_parent: bool = False
    """Whether a non-null `workspace_id` must exist in the workspaces table (a foreign key)."""

    def named(self, name: str) -> Table:
        """Return a copy of this table definition with the given name."""
        return replace(self, name=name)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def writable(self) -> list[Field]:
        """The fields that a writer may set, excluding generated columns."""
        return [field for field in self.fields if field.name not in GENERATED_COLUMNS]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


_ID = Field("id", Kind.BIGINT, comment="Increasing surrogate key; it may have gaps")
_WORKSPACE_ID = Field("workspace_id", Kind.TEXT, 255)
_EVENT_TYPE = Field("event_type", Kind.TEXT, 100)
_PLATFORM = Field("platform", Kind.TEXT, 50)
_ENABLED = Field("enabled", Kind.BOOLEAN, default=True)
_CREATED_AT = Field(
    "created_at", Kind.INSTANT, default=NOW, comment="When the row was stored"
)
_UPDATED_AT = Field(
    "updated_at", Kind.INSTANT, default=NOW, comment="When it was last touched"
)

AUDIT_EVENTS = Table(
    "audit_events",
    "Every event that the platforms reported. Rows are added, never changed.",
    key=("event_id",),
    fields=(
        _ID,
        Field(
            "event_id", Kind.UUID, comment="Lower-case UUID; version 7 ids sort by time"
        ),
        Field("event_version", Kind.INT),
        _EVENT_TYPE,
        _PLATFORM,
        Field(
            "timestamp", Kind.INSTANT, default=NOW, comment="When the event happened"
        ),
        Field(
            "correlation_id",
            Kind.TEXT,
            255,
            nullable=True,
            comment="The event's workflow",
        ),
        Field("user_id", Kind.TEXT, 255, nullable=True),
        Field(
            "event_data", Kind.JSON, comment="The whole event as it was sent, in JSON"
        ),
        _CREATED_AT,
    ),
)

ENVELOPE = tuple(field for field in AUDIT_EVENTS.writable if field.name != "event_data")
"""The audit log columns that appear as top-level fields in a message."""

WORKSPACES = Table(
    "workspaces",
    "What each customer project must comply with, and where.",
    key=("workspace_id",),
    fields=(
        _ID,
        _WORKSPACE_ID,
        Field("user_id", Kind.TEXT, 255, comment="The owner"),
        Field("name", Kind.TEXT, 500),
        Field("frameworks", Kind.TEXT_LIST, default=[]),
        Field("jurisdiction", Kind.TEXT, 50, comment="The region whose notices apply"),
        Field("modules", Kind.TEXT_LIST, default=[]),
        Field("github_repo", Kind.TEXT, 500, nullable=True),
        Field("active", Kind.BOOLEAN, default=True),
        Field("settings", Kind.JSON, nullable=True, default="{}"),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

PLATFORM_INTEGRATIONS = Table(
    "platform_integrations",
    "The platforms that each workspace has connected, and how far each has synced.",
    key=("workspace_id", "platform"),
    has_parent=True,
    fields=(
        _ID,
        _WORKSPACE_ID,
        _PLATFORM,
        _ENABLED,
        Field("configuration", Kind.JSON, nullable=True, default="{}"),
        Field(
            "last_sync",
            Kind.INSTANT,
            nullable=True,
            comment="Null until the first sync",
        ),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

EVENT_SUBSCRIPTIONS = Table(
    "event_subscriptions",
    "The events that each workspace wants delivered, by type and producing platform.",
    key=("workspace_id", "event_type", "platform"),
    has_parent=True,
    fields=(
        _ID,
        _WORKSPACE_ID,
        _EVENT_TYPE,
        _PLATFORM,
        _ENABLED,
        Field("filters", Kind.JSON, nullable=True, default="{}"),
        _CREATED_AT,
    ),
)

AUTOMATION_RULES = Table(
    "automation_rules",
    "What each workspace does when an event meets its conditions.",
    key=("id",),
    has_parent=True,
    fields=(
        _ID,
        _WORKSPACE_ID,
        Field("rule_name", Kind.TEXT, 255),
        _EVENT_TYPE,
        Field("conditions", Kind.JSON),
        Field("actions", Kind.JSON),
        _ENABLED,
        Field(
            "priority",
            Kind.INT,
            nullable=True,
            default=0,
            comment="Null, then highest first",
        ),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

WORKFLOW_HISTORY = Table(
    "workflow_history",
    "One row per workflow run, as the runner recorded it.",
    key=("workflow_id",),
    has_parent=True,
    fields=(
        _ID,
        Field(
            "workflow_id",
            Kind.TEXT,
            255,
            comment="The correlation id of the run's events",
        ),
        Field("workspace_id", Kind.TEXT, 255, nullable=True),
        Field("workflow_type", Kind.TEXT, 100),
        Field("trigger_event_id", Kind.TEXT, 255),
        Field("status", Kind.TEXT, 50),
        Field("steps", Kind.JSON, default="[]"),
        Field("result", Kind.JSON, nullable=True),
        Field("started_at", Kind.INSTANT),
        Field("completed_at", Kind.INSTANT, nullable=True),
        Field("error_message", Kind.TEXT, nullable=True),
        _CREATED_AT,
    ),
)

AUDIT_SNAPSHOT = Table(
    "audit_snapshot",
    "An earlier export of the audit log.",
    AUDIT_EVENTS.key,
    AUDIT_EVENTS.fields,
)

BUS_MESSAGES = Table(
    "bus_messages",
    "Raw deliveries from the event topic. A message delivered again is an exact copy.",
    key=("topic_partition", "topic_offset"),
    fields=(
        Field("topic_offset", Kind.BIGINT),
        Field("topic_partition", Kind.BIGINT),
        Field("received_at", Kind.INSTANT),
        Field("message_key", Kind.TEXT, nullable=True),
        Field("message_value", Kind.TEXT, nullable=True),
    ),
)

PLATFORM_OUTBOX = Table(
    "platform_outbox",
    "Platform actions waiting to be published. Rows with one id are exact copies.",
    key=("outbox_id",),
    fields=(
        Field("outbox_id", Kind.BIGINT),
        Field("platform", Kind.TEXT, nullable=True),
        Field("event_type", Kind.TEXT, nullable=True),
        Field("occurred_at", Kind.INSTANT, nullable=True),
        Field("correlation_id", Kind.TEXT, nullable=True),
        Field("user_id", Kind.TEXT, nullable=True),
        Field("workspace_id", Kind.TEXT, nullable=True),
        Field("jurisdiction", Kind.JURISDICTION, nullable=True),
        Field("change_severity", Kind.TEXT, nullable=True),
        Field("summary", Kind.TEXT, nullable=True),
    ),
)

CHANGE_REQUESTS = Table(
    "change_requests",
    "Writes that were asked for, not yet checked. Rows with one id are exact copies.",
    key=("change_id",),
    fields=(
        Field("change_id", Kind.BIGINT),
        Field("statement_id", Kind.BIGINT),
        Field("requested_at", Kind.INSTANT),
        Field("target_table", Kind.TEXT),
        Field("change_kind", Kind.TEXT),
        Field("rule_id", Kind.BIGINT, nullable=True),
        Field("row_data", Kind.TEXT, nullable=True),
    ),
)

LOOKUP_REQUESTS = Table(
    "lookup_requests",
    "Auditors' questions. A null time bound is open.",
    key=("request_id",),
    fields=(
        Field("request_id", Kind.BIGINT),
        Field("lookup_kind", Kind.TEXT),
        Field("lookup_value", Kind.TEXT, nullable=True),
        Field("from_time", Kind.INSTANT, nullable=True),
        Field("to_time", Kind.INSTANT, nullable=True),
    ),
)

SAVED_SEARCHES = Table(
    "saved_searches",
    "Standing searches of the audit log.",
    key=("search_id",),
    fields=(
        Field("search_id", Kind.BIGINT),
        Field("search_mode", Kind.TEXT),
        Field("search_text", Kind.TEXT, nullable=True),
    ),
)

PROSE_EVENTS = Table(
    "prose_events",
    "Further stored events, whose payloads carry the text of documents.",
    AUDIT_EVENTS.key,
    AUDIT_EVENTS.fields,
)

PROSE_SEARCHES = Table(
    "prose_searches",
    "Standing searches of those documents.",
    SAVED_SEARCHES.key,
    SAVED_SEARCHES.fields,
)

CASCADING_TABLES = (PLATFORM_INTEGRATIONS, EVENT_SUBSCRIPTIONS, AUTOMATION_RULES)
"""The child tables that a workspace delete cascades to."""

STORED_TABLES = (AUDIT_EVENTS, WORKSPACES, *CASCADING_TABLES, WORKFLOW_HISTORY)

LEGACY_ROWS = Table(
    "legacy_rows",
    "Copies of the stored tables that no constraint has guarded, told apart by `table_name`.",
    key=("source_row",),
    fields=(
        Field("source_row", Kind.BIGINT),
        Field("table_name", Kind.TEXT),
        *{
            field.name: Field(field.name, field.kind, nullable=True)
            for table in STORED_TABLES
            for field in table.fields
        }.values(),
    ),
)
