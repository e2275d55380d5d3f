"""Data integrity checks that detect violations file storage cannot prevent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import is_valid_json
from auditlake.functions.uuids import uuid_v7_millis
from auditlake.functions.values import parse_uuid
from auditlake.operators.constraints import find_orphans, names_matching
from auditlake.schemas import AUDIT_EVENTS, Kind, Table


def audit_immutability(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return events from an earlier export that have since been `removed` or `altered` in the log.

    Payloads are compared by SHA-256 digest, so that only envelopes are shuffled.
    """
    compare_cols = sorted(name for name in AUDIT_EVENTS.columns if name != "event_id")

    def prepare_snapshot(events: DataFrame, alias: str) -> DataFrame:
        hashed = events.withColumn("event_data", F.unhex(F.sha2("event_data", 256)))
        return hashed.select("event_id", F.struct(*compare_cols).alias(alias))

    change_flags = {
        c: F.expr(f"new IS NOT NULL AND NOT old.{c} <=> new.{c}") for c in compare_cols
    }
    return (
        prepare_snapshot(before, "old")
        .join(prepare_snapshot(after, "new"), "event_id", "left")
        .filter("NOT old <=> new")
        .select(
            "event_id",
            F.col("old.id").alias("snapshot_id"),
            F.expr("if(new IS NULL, 'removed', 'altered')").alias("finding"),
            names_matching(change_flags).alias("changed_columns"),
        )
    )


def check_constraints(
    rows: DataFrame, table: Table, workspaces: DataFrame
) -> DataFrame:
    """Return one row per declared constraint of `table`, with its violation count in `rows`.

    When rows share a unique key, all but one count as violations.
    """
    violations = {}
    for field in table.fields:
        value = F.col(field.name)
        if not field.nullable:
            violations[f"required {field.name}"] = value.isNull()
        if field.limit:
            violations[f"length {field.name}"] = F.char_length(value) > field.limit
        if field.kind is Kind.JSON:
            violations[f"json {field.name}"] = value.isNotNull() & ~is_valid_json(value)
        if field.kind is Kind.UUID:
            violations[f"uuid {field.name}"] = ~parse_uuid(value).eqNullSafe(value)
    counts = [
        rows.agg(
            *(
                F.count_if(predicate).alias(name)
                for name, predicate in violations.items()
            )
        )
    ]
    for key in dict.fromkeys([("id",), table.key]):
        duplicate_count = F.count("*") - F.count_distinct(*key)
        counts.append(
            rows.dropna(subset=key).agg(
                duplicate_count.alias(f"unique {', '.join(key)}")
            )
        )
    if table.has_parent:
        orphans = find_orphans(rows, workspaces)
        counts.append(orphans.agg(F.count("*").alias("parent workspace_id")))
    unpivoted = (
        count.unpivot([], None, "constraint_name", "violations") for count in counts
    )
    return reduce(DataFrame.union, unpivoted)


def check_vocabulary(rows: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Return the values of `column` that are not in `allowed`, with a row count for each."""
    return (
        rows.filter(~F.col(column).isin(*allowed))
        .groupBy(F.col(column).alias("unknown_value"))
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(column).alias("column_name"), "unknown_value", "row_count")
    )


def audit_event_ids(
    events: DataFrame, tolerance: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Count ids per platform that are not UUIDv7 or whose embedded time drifts beyond `tolerance`.

    UUIDv7 has millisecond precision, so `timestamp` is truncated to milliseconds for comparison.
    """
    drift = F.abs(uuid_v7_millis(F.col("event_id")) - F.unix_millis("timestamp"))
    tolerance_ms = tolerance // timedelta(milliseconds=1)
    return (
        events.select("platform", drift.alias("drift"))
        .groupBy("platform")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.isnull("drift")).alias("not_version_7"),
            F.count_if(F.col("drift") > tolerance_ms).alias("time_mismatches"),
            F.max("drift").alias("max_drift_ms"),
        )
    )


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a 64-bit checksum of `columns`, cast to decimal so that sums do not overflow."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")


def differing_groups(
    left: DataFrame, right: DataFrame, by: str, precomputed: DataFrame | None = None
) -> DataFrame:
    """Return the values of `by` whose rows differ between two tables.

    Each group is reduced to its row count and the sum of its rows' 64-bit checksums, so the
    comparison scans both tables once with minimal shuffle. It detects accidental differences; to
    detect tampering, use `audit_immutability`.

    To include additional `left` data without rescanning it, pass its `precomputed` aggregates per
    value of `by`: the row count as `rows` and the sum of `row_checksum` as `checksum`.
    """
    checksum = row_checksum(left.columns)
    expected = left.select(by, F.lit(1).alias("rows"), checksum.alias("checksum"))
    if precomputed is not None:
        expected = expected.union(precomputed.select(expected.columns))
    return (
        expected.union(right.select(by, F.lit(-1), -checksum))
        .groupBy(by)
        .agg(F.expr("sum(rows) != 0 OR sum(checksum) != 0").alias("differs"))
        .filter("differs")
        .select(by)
    )
