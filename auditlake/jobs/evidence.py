"""Export workspace audit trails for an auditor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import fan_out_join, range_join, bloom_filter
from auditlake.operators.lookups import (
    EVENT_ORDER,
    REQUEST_BOUNDS,
    filter_requests_by_kind,
)
from auditlake.operators.ordering import with_running_aggregates, row_number
from auditlake.operators.routing import explode_workspace_addresses, with_address
from auditlake.schemas import AUDIT_EVENTS
from auditlake.session import SLICE_ROWS, materialize, stage_and_aggregate, task_count
from auditlake.sources.json_lines import read_json_lines, write_json_lines

_EVIDENCE_METADATA_COLUMNS = ("request_id", "workspace_id", "kind")


def export_workspace_evidence(
    requests: DataFrame, workspaces: DataFrame, events: DataFrame, output_dir: str
) -> DataFrame:
    """Export each requested workspace's own events and the notices that affect it.

    Full events are written to `<output_dir>/events` as JSON Lines. Read in file name order, they
    are sorted by request and then by time; a large request spans several files.
    `<output_dir>/manifest` is computed from those files, written last and returned.
    """
    spark = events.sparkSession
    workspace_requests = materialize(
        filter_requests_by_kind(requests, "workspace", "workspace_id").join(
            workspaces.select("workspace_id", "frameworks", "jurisdiction"),
            "workspace_id",
        )
    )
    matches = range_join(
        explode_workspace_addresses(workspace_requests, "request_id", *REQUEST_BOUNDS),
        with_address(events).select("address", "is_direct", *EVENT_ORDER),
        ["address"],
        REQUEST_BOUNDS,
        EVENT_ORDER,
    ).withColumn("kind", F.expr("if(is_direct, 'direct', 'notice')"))
    trail = _sort_and_join_payloads(
        matches.select(*_EVIDENCE_METADATA_COLUMNS, *EVENT_ORDER), events
    )
    write_json_lines(trail, f"{output_dir}/events")

    export_stats = (
        read_json_lines(spark, f"{output_dir}/events", trail.schema)
        .groupBy("request_id")
        .agg(
            F.expr("count_if(kind = 'direct')").alias("direct_events"),
            F.expr("count_if(kind = 'notice')").alias("notice_events"),
            F.sum(F.octet_length("event_data")).alias("payload_bytes"),
            F.min("timestamp").alias("first_event_at"),
            F.max("timestamp").alias("last_event_at"),
        )
    )
    manifest = (
        workspace_requests.select("request_id", "workspace_id")
        .join(export_stats, "request_id", "left")
        .fillna(0, ["direct_events", "notice_events", "payload_bytes"])
    )
    write_json_lines(manifest, f"{output_dir}/manifest")
    return read_json_lines(spark, f"{output_dir}/manifest", manifest.schema)


def _sort_and_join_payloads(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Rank the narrow `matches` before joining payloads, then partition them into sorted files."""
    matches, count = stage_and_aggregate(matches, "count(*)")
    num_files = min(
        task_count(matches.sparkSession),
        count // SLICE_ROWS.value(matches.sparkSession) + 1,
    )
    ranked = with_running_aggregates(
        matches, [], ["request_id", *EVENT_ORDER], row_count=count, _n=row_number()
    )
    return (
        fan_out_join(
            bloom_filter(events, matches, "id"),
            ranked.drop("timestamp"),
            ["id"],
            by="_n",
        )
        .repartitionById(
            num_files, F.expr(f"int((_n - 1) div {count // num_files + 1})")
        )
        .sortWithinPartitions("_n")
        .select(*_EVIDENCE_METADATA_COLUMNS, *AUDIT_EVENTS.columns)
    )
