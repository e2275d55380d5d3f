"""Validate statements: groups of requests that succeed or fail atomically."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.errors import IMMUTABLE_MESSAGE, ImmutableEventError
from auditlake.functions.uuids import lower_hex
from auditlake.operators.change_requests import requests_on, with_requested_key
from auditlake.operators.components import connected_components
from auditlake.operators.joins import join_lookup
from auditlake.schemas import AUDIT_EVENTS, WORKSPACES
from auditlake.session import materialize, materialize_and_count, stage, task_count


def evaluate_mutations(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Evaluate update and delete statements on the log, rejecting any that match a stored event."""
    mutations = with_requested_key(
        requests_on(requests, AUDIT_EVENTS, "update", "delete"), "event_id"
    )
    return (
        mutations.groupBy("statement_id", lower_hex("event_id").alias("event_id"))
        .count()
        .join(events.selectExpr("event_id", "true AS is_stored"), "event_id", "left")
        .groupBy("statement_id")
        .agg(
            F.sum("count").alias("request_count"),
            F.count("is_stored").alias("events_hit"),
        )
        .withColumn("outcome", F.expr("if(events_hit > 0, 'rejected', 'no_effect')"))
        .withColumn("error_message", F.when(F.col("events_hit") > 0, IMMUTABLE_MESSAGE))
    )


def forbid_mutations(requests: DataFrame, events: DataFrame) -> None:
    """Raise `ImmutableEventError` if any statement would update or delete a stored event."""
    rejected = evaluate_mutations(requests, events).filter("events_hit > 0")
    first_rejected_id = rejected.agg(F.min("statement_id")).first()[0]
    if first_rejected_id is not None:
        raise ImmutableEventError(
            f"{IMMUTABLE_MESSAGE} (statement {first_rejected_id})"
        )


def workspace_delete_requests(requests: DataFrame) -> DataFrame:
    """Return workspace delete requests with their `workspace_id`, dropping those without one."""
    deletes = with_requested_key(
        requests_on(requests, WORKSPACES, "delete"), "workspace_id"
    )
    return deletes.filter("workspace_id IS NOT NULL")


def evaluate_deletes(deletes: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per delete statement and target workspace.

    `is_blocked` is set for the whole statement if any of its workspaces has run history.
    """
    run_stats = history.groupBy("workspace_id").agg(
        F.count("*").alias("history_rows"), F.max("started_at").alias("last_started_at")
    )
    targets = deletes.select("statement_id", "workspace_id").distinct()
    targets = materialize(
        join_lookup(targets, run_stats, ["workspace_id"], "left").fillna(
            0, ["history_rows"]
        )
    )
    statements = targets.groupBy("statement_id").agg(
        (F.max("history_rows") > 0).alias("is_blocked")
    )
    return join_lookup(targets, statements, ["statement_id"], "inner")


def failed_inserts(
    parsed: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = ("statement_id",),
) -> DataFrame:
    """Return the insert statements that fail, each with a `reason`.

    Statements are ordered by the `order_cols` of their first rows. A statement fails if any of its
    rows is invalid, or has a key that is duplicated within the statement, already exists, or was
    inserted by an earlier statement. A failed statement does not reserve any keys.
    """
    statement_keys = parsed.groupBy("statement_id", *key_cols).agg(
        F.min("fault").alias("fault"),
        F.count("*").alias("rows"),
        F.min(F.struct(*order_cols)).alias("turn"),
    )
    statement_keys = statement_keys.join(
        existing.selectExpr(*key_cols, "true AS is_stored"), list(key_cols), "left"
    )
    reason_sql = """coalesce(min(fault), if(max(rows) > 1, 'repeated key', NULL),
                         if(max(is_stored), 'taken key', NULL)) AS reason"""
    validated = statement_keys.groupBy("statement_id").agg(
        F.expr(reason_sql), F.min("turn").alias("turn")
    )
    validated = materialize(
        validated.withColumn("node", F.monotonically_increasing_id())
    )
    valid_keys = parsed.join(validated.filter("reason IS NULL"), "statement_id").select(
        "node", "turn", F.to_json(F.struct(*key_cols)).alias("key")
    )
    conflict_failures = [
        validated.join(failed_nodes, "node", "left_semi").withColumn(
            "reason", F.lit("taken key")
        )
        for failed_nodes in _find_conflicting_statements(valid_keys)
    ]
    failed = reduce(
        DataFrame.unionByName, conflict_failures, validated.filter("reason IS NOT NULL")
    )
    return failed.select("statement_id", "reason")


def _find_conflicting_statements(statement_keys: DataFrame) -> list[DataFrame]:
    """Find statements (by `node`) that have a key conflict with an earlier successful statement.

    In each iteration, a statement that is earliest for all its keys succeeds, and all statements
    that conflict with it fail. Iteration continues while each pass at least halves the conflicting
    rows. The remaining statements form dependency chains, which are resolved in parallel.
    """
    failures: list[DataFrame] = []
    previous_count = math.inf
    while True:
        key_stats = statement_keys.groupBy("key").agg(
            F.min(F.struct("turn", "node")).alias("first"), F.count("*").alias("rivals")
        )
        conflicts, conflict_count = materialize_and_count(
            join_lookup(
                statement_keys, key_stats.filter("rivals > 1"), ["key"], "inner"
            )
        )
        if not conflict_count:
            return failures
        if conflict_count > previous_count / 2:
            return [*failures, _resolve_conflict_chains(conflicts)]
        statement_keys = conflicts.select("node", "turn", "key")
        previous_count = conflict_count
        later_inserts = conflicts.filter("node != first.node")
        accepted = join_lookup(
            statement_keys,
            later_inserts.select("node").distinct(),
            ["node"],
            "left_anti",
        )
        failed_nodes = stage(
            later_inserts.join(accepted.select("key"), "key", "left_semi")
            .select("node")
            .distinct()
        )
        failures.append(failed_nodes)
        statement_keys = statement_keys.join(failed_nodes, "node", "left_anti")


def _resolve_conflict_chains(conflicts: DataFrame) -> DataFrame:
    """Replay the statements of each connected component in order and return those that fail."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_chain, inserted_keys = None, set()
        for batch in batches:
            failed_nodes = []
            for chain, node, keys in zip(*batch.to_pydict().values()):
                if chain != current_chain:
                    current_chain, inserted_keys = chain, set()
                if inserted_keys.isdisjoint(keys):
                    inserted_keys.update(keys)
                else:
                    failed_nodes.append(node)
            yield pa.record_batch({"node": pa.array(failed_nodes, pa.int64())})

    components = connected_components(
        conflicts.selectExpr("node", "first.node AS rival")
    )
    return stage(
        conflicts.groupBy("node", "turn")
        .agg(F.collect_list("key").alias("keys"))
        .join(components, "node", "left")
        .withColumn("chain", F.coalesce("component", "node"))
        .repartition(task_count(conflicts.sparkSession), "chain")
        .sortWithinPartitions("chain", "turn")
        .select("chain", "node", "keys")
        .mapInArrow(resolve_partition, "node long")
    )
