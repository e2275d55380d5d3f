"""Import unvalidated copies of the six stored tables into a store, enforcing their constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import is_valid_json
from auditlake.functions.values import trim_to_length, parse_uuid
from auditlake.operators.joins import join_lookup
from auditlake.operators.merging import with_orphan_flag
from auditlake.operators.ordering import get_max_id
from auditlake.schemas import (
    AUDIT_EVENTS,
    STORED_TABLES,
    WORKSPACES,
    Field,
    Kind,
    Table,
)
from auditlake.session import run_concurrently, stage
from auditlake.sources import audit_log
from auditlake.sources.store import LOG_TABLES, Snapshot, Store, Transaction

_DONE_MARKER = "adoption.done"


def import_tables(store: Store, sources: Mapping[str, DataFrame]) -> None:
    """Import valid rows from `sources`, preserving their ids, and quarantine the rest unchanged.

    `sources` maps each stored table's name to a DataFrame with a unique `source_row`. All tables
    are committed atomically. The import runs once per store, so a rerun is a no-op.
    """
    with store.transaction() as pending:
        if pending.marks.get(_DONE_MARKER):
            return
        if any(
            map(pending.has, [*LOG_TABLES, *(table.name for table in STORED_TABLES)])
        ):
            raise ValueError(
                f"{store.root} holds tables, and only an empty store can adopt"
            )
        for has_parent in (False, True):
            tables = [
                table for table in STORED_TABLES if table.has_parent == has_parent
            ]
            tasks = (
                partial(_import_table, pending, table, sources[table.name])
                for table in tables
            )
            run_concurrently(store.spark, *tasks)
        pending.marks[_DONE_MARKER] = True


def read_import_outcomes(snapshot: Snapshot) -> DataFrame:
    """Read the outcome of each source row from the imported and quarantine tables."""

    def read_table_outcomes(table: Table) -> DataFrame:
        table_df = (
            audit_log.read(snapshot)
            if table is AUDIT_EVENTS
            else snapshot.read(table.name)
        )
        key = F.array(*(name for name in table.key if name != "id")).cast(
            "array<string>"
        )
        imported_df = table_df.join(
            snapshot.read(_lineage_table_name(table)), "id"
        ).select(
            "source_row",
            "id",
            F.lit("adopted").alias("outcome"),
            key.alias("stored_key"),
        )
        rejected_df = snapshot.read(quarantine_table_name(table)).select(
            "source_row", "id", "outcome", F.array()
        )
        return imported_df.union(rejected_df).select(
            F.lit(table.name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(read_table_outcomes, STORED_TABLES))


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores the rejected rows of `table` and their `outcome`."""
    return f"refused_{table.name}"


def _lineage_table_name(table: Table) -> str:
    return f"origins_{table.name}"


def _import_table(pending: Transaction, table: Table, rows: DataFrame) -> None:
    rows = rows.select("source_row", *table.columns)
    workspaces_df = pending.read(WORKSPACES.name) if table.has_parent else None
    rejected_df = stage(_find_rejected_rows(table, rows, workspaces_df))
    pending.append(quarantine_table_name(table), rows.join(rejected_df, "source_row"))
    valid_df = rows.join(rejected_df, "source_row", "left_anti")
    lineage_df = pending.append(
        _lineage_table_name(table), valid_df.select("source_row", "id")
    )
    normalized_df = valid_df.select(*map(_normalize_field, table.fields))
    if table is AUDIT_EVENTS:
        audit_log.append(pending, normalized_df, get_max_id(lineage_df), in_bulk=True)
    else:
        pending.append(table.name, normalized_df)


def _find_rejected_rows(
    table: Table, rows: DataFrame, workspaces_df: DataFrame | None
) -> DataFrame:
    """Return each rejected row's `source_row` and first error. Only ids and keys are shuffled."""
    key_fields = [
        field
        for field in table.fields
        if field.name in ("id", "workspace_id", *table.key)
    ]
    checked_df = rows.select(
        "source_row",
        *map(_normalize_field, key_fields),
        _row_validation_error(table).alias("outcome"),
    )
    if workspaces_df is not None:
        outcome = F.expr("coalesce(outcome, if(is_orphan, 'orphan', NULL))")
        checked_df = with_orphan_flag(checked_df, workspaces_df).withColumn(
            "outcome", outcome
        )
    checked_df = stage(checked_df)
    valid_df = checked_df.filter("outcome IS NULL")

    def find_duplicates(key_cols: tuple[str, ...]) -> DataFrame:
        first_rows_df = valid_df.groupBy(*key_cols).agg(
            F.min("source_row").alias("first")
        )
        later_rows_df = join_lookup(valid_df, first_rows_df, key_cols, "inner").filter(
            "source_row > first"
        )
        return later_rows_df.select("source_row", F.lit("duplicate"))

    duplicates_df = reduce(
        DataFrame.union, map(find_duplicates, {("id",), table.key})
    ).distinct()
    return (
        checked_df.filter("outcome IS NOT NULL")
        .select("source_row", "outcome")
        .union(duplicates_df)
    )


def _row_validation_error(table: Table) -> Column:
    checks: dict[str, list[Column]] = {"required": [], "type": [], "length": []}
    for field in table.fields:
        value = F.col(field.name)
        normalization_failed = value.isNotNull() & _normalize_field(field).isNull()
        if not field.nullable:
            checks["required"].append(value.isNull())
        if field.kind is Kind.JSON:
            checks["type"].append(value.isNotNull() & ~is_valid_json(value))
        elif field.kind is Kind.UUID:
            checks["type"].append(normalization_failed)
        elif field.limit:
            checks["length"].append(normalization_failed)
    return F.coalesce(
        *(
            F.when(condition, error)
            for error, conditions in checks.items()
            for condition in conditions
        )
    )


def _normalize_field(field: Field) -> Column:
    """Lowercase a UUID or trim spaces beyond the length limit; return null for invalid values."""
    value = F.col(field.name)
    if field.kind is Kind.UUID:
        value = parse_uuid(value)
    elif field.limit:
        value = trim_to_length(value, field.limit)
    return value.alias(field.name)
