"""Register the stored tables and report views in the Spark SQL catalog."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_numbers import (
    number_tag_sql,
    unwrap_numbers,
    wrap_numbers,
)
from auditlake.functions.times import as_utc, utc_day
from auditlake.schemas import AUDIT_EVENTS, STORED_TABLES, Table
from auditlake.session import run_concurrently
from auditlake.sources.tables import scan_table, table_path, verify_schema
from auditlake.vocabulary import PAYLOAD_FIELDS

EVENT_STATISTICS_VIEW = """
SELECT platform, event_type, event_date,
       sum(events) AS event_count, count(correlation_id) AS workflow_count
FROM (
    SELECT platform, event_type, correlation_id, count(*) AS events,
           date_from_unix_date(int(floor(unix_seconds(timestamp) / 86400))) AS event_date
    FROM {events}
    GROUP BY ALL
)
GROUP BY ALL
"""

# Compute the rank hierarchically by counting events on later days, in later seconds of the same
# day, at later timestamps in the same second, and at the same timestamp with a greater ID. This
# keeps window partitions small, and the unpartitioned window processes only one row per day.
RECENT_EVENTS_VIEW = """
WITH recent AS (
    SELECT *, left(event_id, 18) AS id_start FROM ({recent_days})
    WHERE timestamp >= timestamp_micros(unix_micros({now}) - 7L * 86400 * 1000000)
),
ids AS (
    SELECT timestamp, id_start,
           sum(count(*)) OVER (PARTITION BY timestamp ORDER BY id_start DESC) - count(*) AS later
    FROM recent GROUP BY timestamp, id_start
),
instants AS (
    SELECT tick, timestamp, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY tick ORDER BY timestamp DESC) - count(*) AS later
    FROM (SELECT unix_seconds(timestamp) AS tick, timestamp FROM recent) GROUP BY tick, timestamp
),
ticks AS (
    SELECT day, tick, sum(n) AS events,
           sum(sum(n)) OVER (PARTITION BY day ORDER BY tick DESC) - sum(n) AS later
    FROM (SELECT floor(tick / 86400) AS day, tick, n FROM instants) GROUP BY day, tick
),
days AS (
    SELECT day, sum(sum(events)) OVER (ORDER BY day DESC) - sum(events) AS later
    FROM ticks GROUP BY day
)
SELECT event_id, event_type, platform, timestamp, correlation_id, workspace_id, framework, severity,
       days.later + ticks.later + instants.later + ids.later
           + row_number() OVER (PARTITION BY timestamp, id_start ORDER BY event_id DESC)
           AS recency_rank
FROM days JOIN ticks USING (day) JOIN instants USING (tick) JOIN ids USING (timestamp)
JOIN recent USING (timestamp, id_start)
"""

FIRST_RECENT_DAY = "int(floor(unix_seconds({now}) / 86400)) - 7"

# Loaded events are partitioned by day, but the table does not expose the partition column.
# Filtering on the file path prunes older days; files inserted after the load are always scanned.
_RECENT_FILES = """
SELECT *, {fields} FROM (
    SELECT *, {tag} AS tag FROM {events}
    WHERE (try_cast(regexp_extract(_metadata.file_path, '/day=(-?[0-9]+)/[^/]*$') AS int)
           < {first_day}) IS NOT TRUE
) LATERAL VIEW explode(array(from_json({text},
    'workspace_id string, jurisdiction struct<framework: string>,
     risk_context struct<change_severity: string>'))) AS payload
"""

ACTIVE_WORKSPACES_SUMMARY_VIEW = """
WITH platforms AS (
    SELECT workspace_id, count(DISTINCT platform) AS n
    FROM {database}.platform_integrations WHERE enabled GROUP BY ALL
),
types AS (
    SELECT workspace_id, count(DISTINCT event_type) AS n
    FROM {database}.event_subscriptions WHERE enabled GROUP BY ALL
)
SELECT workspace_id, name, user_id, frameworks, jurisdiction, size(modules) AS module_count,
       github_repo, zeroifnull(platforms.n) AS active_integrations,
       zeroifnull(types.n) AS active_subscriptions
FROM {database}.workspaces
LEFT JOIN platforms USING (workspace_id)
LEFT JOIN types USING (workspace_id)
WHERE active
"""

VIEWS = {
    "event_statistics": EVENT_STATISTICS_VIEW,
    "recent_events": RECENT_EVENTS_VIEW,
    "active_workspaces_summary": ACTIVE_WORKSPACES_SUMMARY_VIEW,
}


def create_catalog(
    spark: SparkSession,
    data_dir: str,
    database: str,
    location: str,
    now: datetime | None = None,
) -> None:
    """Load the six stored tables from `data_dir` into `database` and create the report views.

    All input schemas are validated before anything is written. Each load writes to a new directory
    under `location` and points the table at it, so rerunning does not duplicate rows.
    """

    def verify_table(table: Table) -> None:
        verify_schema(spark, table_path(data_dir, table), table)

    def load_table(table: Table) -> None:
        output_path = f"{location}/{table.name}/load-{uuid.uuid4().hex}"
        df = scan_table(spark, data_dir, table)
        partition_cols = []
        if table is AUDIT_EVENTS:
            df = df.withColumn("day", F.unix_date(utc_day("timestamp")))
            partition_cols = ["day"]
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(output_path)
        _register_external_table(spark, database, table, output_path)

    run_concurrently(spark, *(partial(verify_table, table) for table in STORED_TABLES))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )
    run_concurrently(spark, *(partial(load_table, table) for table in STORED_TABLES))
    register_views(spark, database, now)


def register_views(
    spark: SparkSession, database: str, now: datetime | None = None
) -> None:
    """Create or replace the report views. Without `now`, `recent_events` uses the query time."""
    events_table = f"{_quote_identifier(database)}.{AUDIT_EVENTS.name}"
    now_sql = current_time_sql(now)
    field_exprs = (
        f"{unwrap_numbers(f'payload.{PAYLOAD_FIELDS[name]}', 'tag')} AS {name}"
        for name in ("workspace_id", "framework", "severity")
    )
    recent_days_sql = _RECENT_FILES.format(
        events=events_table,
        first_day=FIRST_RECENT_DAY.format(now=now_sql),
        tag=number_tag_sql("event_data"),
        text=wrap_numbers("event_data", "tag"),
        fields=", ".join(field_exprs),
    )
    params = {
        "database": _quote_identifier(database),
        "events": events_table,
        "recent_days": recent_days_sql,
    }
    for view, template in VIEWS.items():
        view_sql = template.format(now=now_sql, **params)
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{view} AS {view_sql}"
        )


def current_time_sql(now: datetime | None) -> str:
    """Return a SQL timestamp literal for `now`, or `current_timestamp()` if it is None."""
    return (
        f"TIMESTAMP_LTZ '{as_utc(now).isoformat()}'" if now else "current_timestamp()"
    )


def _register_external_table(
    spark: SparkSession, database: str, table: Table, location: str
) -> None:
    qualified_name = f"{_quote_identifier(database)}.{table.name}"
    if spark.catalog.tableExists(qualified_name):
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(location)}"
        )
        return
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.data_type.simpleString()}"
        + (f" COMMENT {_quote_literal(field.comment)}" if field.comment else "")
        for field in table.fields
    )
    spark.sql(
        f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet"
        " OPTIONS (recursiveFileLookup 'true')"
        f" COMMENT {_quote_literal(table.comment)} LOCATION {_quote_literal(location)}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
