"""Bulk merge of inserts, updates and deletes, equivalent to applying them sequentially.

Whether a request takes effect depends only on whether its key exists at that point, which is
determined by the last preceding insert or delete: the key exists after a valid insert, whether or
not it did before, and is absent after a delete. Once the applied requests are known, each column
takes its value from the last request that set it. Both steps are aggregations, so a hot key needs
no special handling, even if it receives a third of all requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.operators.change_requests import REQUEST_ORDER
from auditlake.operators.ordering import (
    assign_ids,
    preceding_max,
    running_max,
    preceding_min,
    with_running_aggregates,
    row_number,
)
from auditlake.schemas import Table
from auditlake.session import materialize, materialize_and_count

APPLIED = "outcome IN ('inserted', 'updated', 'deleted')"

_VALID_INSERT = "change_kind = 'insert' AND fault IS NULL"
_IMMUTABLE_COLUMNS = ("id", "workspace_id", "created_at")


def with_orphan_flag(requests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Add `is_orphan`, which is true if the request references a nonexistent workspace."""
    workspace_ids = workspaces.selectExpr("workspace_id", "true AS _exists")
    return (
        requests.join(workspace_ids, "workspace_id", "left")
        .withColumn("is_orphan", F.expr("workspace_id IS NOT NULL AND _exists IS NULL"))
        .drop("_exists")
    )


def with_row_ids(requests: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """Return the requests with an `id` column, along with the last id assigned.

    Valid inserts get a new id, and all other requests use their `rule_id`. As with a database
    sequence, an insert that is skipped later still consumes its id.
    """
    requests, insert_count = materialize_and_count(requests, _VALID_INSERT)
    with_ids = requests.filter(f"NOT ({_VALID_INSERT})").withColumn(
        "id", F.col("rule_id")
    )
    if insert_count:
        inserts = assign_ids(
            requests.filter(_VALID_INSERT), last_id, REQUEST_ORDER, insert_count
        )
        with_ids = with_ids.unionByName(inserts)
    return with_ids, last_id + insert_count


def resolve_requests(
    table: Table, requests: DataFrame, existing_rows: DataFrame
) -> DataFrame:
    """Determine the `outcome` of each request.

    Applied requests are 'inserted', 'updated' or 'deleted'. Skipped requests are 'invalid',
    'duplicate' (the key already exists), 'orphan' or 'absent' (the row does not exist).
    """
    if "is_orphan" not in requests.columns:
        requests = requests.withColumn("is_orphan", F.lit(False))
    determines_presence = """fault IS NULL
                 AND (change_kind = 'delete' OR change_kind = 'insert' AND NOT is_orphan)"""
    last_insert_or_delete = preceding_max(
        F.when(F.expr(determines_presence), F.struct(*REQUEST_ORDER, "change_kind"))
    )
    outcome = """CASE WHEN fault IS NOT NULL THEN 'invalid'
                      WHEN change_kind = 'insert' AND _present THEN 'duplicate'
                      WHEN change_kind = 'insert' THEN if(is_orphan, 'orphan', 'inserted')
                      WHEN NOT _present THEN 'absent'
                      WHEN change_kind = 'update' THEN 'updated'
                      ELSE 'deleted' END"""
    resolved = (
        with_running_aggregates(
            requests, table.key, REQUEST_ORDER, _last=last_insert_or_delete
        )
        .join(
            existing_rows.selectExpr(*table.key, "true AS _stored"),
            list(table.key),
            "left",
        )
        .withColumn(
            "_present", F.expr("coalesce(_last.change_kind = 'insert', _stored, false)")
        )
        .withColumn("outcome", F.expr(outcome))
        .drop("_last", "_stored", "_present")
    )
    return materialize(resolved)


def changed_rows(
    table: Table, existing_rows: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return the final state of every changed row, with `is_removed` flagging deleted rows."""
    sort_key = F.struct(*REQUEST_ORDER)
    latest_values = [
        F.max_by(name, F.when(_sets_column(name), sort_key)).alias(name)
        for name in table.columns
        if name not in table.key
    ]
    is_removed = (F.max_by("change_kind", sort_key) == "delete").alias("is_removed")
    return (
        _build_change_log(table, existing_rows, resolved)
        .groupBy(*table.key)
        .agg(*latest_values, is_removed)
    )


def row_versions(
    table: Table, existing_rows: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return every version of each row (SCD Type 2), valid from `valid_from` up to `valid_to`.

    A null `valid_from` marks the previously stored version, and a null `valid_to` the current one.
    `version` starts at 1, `inserted_by` is the request that inserted the row, if any, and
    `ended_by` is 'update', 'delete', or 'cascade' for a cascading delete.
    """
    value_columns = [name for name in table.columns if name not in table.key]
    change_log, change_count = materialize_and_count(
        _build_change_log(table, existing_rows, resolved)
    )
    end_reason = F.expr("if(target_table IS NULL, 'cascade', change_kind) AS ending")
    with_next_change = with_running_aggregates(
        change_log,
        table.key,
        REQUEST_ORDER,
        descending=True,
        row_count=change_count,
        _next=preceding_min(F.struct(*REQUEST_ORDER, end_reason)),
        _from_end=row_number(),
    )
    latest_values = {
        f"_{name}": running_max(
            F.when(_sets_column(name), F.struct(*REQUEST_ORDER, name))
        )
        for name in value_columns
    }
    latest_insert = running_max(
        F.when(_sets_column("id"), F.struct(*REQUEST_ORDER, "_from_end"))
    )
    changed_versions = (
        with_running_aggregates(
            with_next_change,
            table.key,
            REQUEST_ORDER,
            row_count=change_count,
            _birth=latest_insert,
            **latest_values,
        )
        .filter("change_kind != 'delete'")
        .selectExpr(
            *table.key,
            *(f"_{name}.{name}" for name in value_columns),
            "requested_at AS valid_from",
            "_next.requested_at AS valid_to",
            "_birth._from_end - _from_end + 1 AS version",
            "_birth.change_id AS inserted_by",
            "_next.ending AS ended_by",
        )
    )
    unchanged_rows = existing_rows.join(
        change_log.filter("change_id IS NULL"), list(table.key), "left_anti"
    )
    return unchanged_row_versions(table, unchanged_rows).unionByName(changed_versions)


def unchanged_row_versions(table: Table, existing_rows: DataFrame) -> DataFrame:
    """Return one open-ended version per unchanged row, in the `row_versions` schema."""
    return existing_rows.selectExpr(
        *table.columns,
        "CAST(NULL AS TIMESTAMP_LTZ) AS valid_from",
        "CAST(NULL AS TIMESTAMP_LTZ) AS valid_to",
        "1L AS version",
        "bigint(NULL) AS inserted_by",
        "string(NULL) AS ended_by",
    )


def _build_change_log(
    table: Table, existing_rows: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Union the applied requests with the existing rows they affect.

    Existing rows are represented as inserts with a null request time, so they sort first.
    """
    timestamps = {name: F.col("requested_at") for name in ("created_at", "updated_at")}
    applied = resolved.filter(APPLIED).withColumns(timestamps)
    affected_rows = existing_rows.join(
        applied.select(*table.key).distinct(), list(table.key), "left_semi"
    )
    request_columns = ("target_table", "change_kind", "named")
    return applied.select(*table.columns, *REQUEST_ORDER, *request_columns).unionByName(
        affected_rows.withColumn("change_kind", F.lit("insert")),
        allowMissingColumns=True,
    )


def _sets_column(column: str) -> Column:
    """Return whether a change sets `column`. Even a no-op update sets `updated_at`."""
    if column == "updated_at":
        return F.lit(True)
    if column in _IMMUTABLE_COLUMNS:
        return F.expr("change_kind = 'insert'")
    return F.expr(f"change_kind = 'insert' OR named.{column}")
