"""Bulk validation of column constraints, run before writes because files do not enforce them.

Each check keeps every row and adds an array with the names of the columns that violate it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.values import (
    trim_to_length,
    parse_instant,
    parse_int,
    parse_uuid,
)
from auditlake.schemas import NOW, Field, Kind

_PARSERS = {Kind.UUID: parse_uuid, Kind.INT: parse_int, Kind.INSTANT: parse_instant}


def names_matching(predicates: Mapping[str, Column]) -> Column:
    """Return an array of the names whose predicate is true, in input order; never null."""
    labels = (
        F.when(predicate, name).otherwise("") for name, predicate in predicates.items()
    )
    return F.array_remove(F.array(*labels), "")


def default_value(field: Field, now: Column) -> Column:
    """Return the default value used when an insert omits `field`."""
    return now if field.default is NOW else F.lit(field.default).cast(field.data_type)


def apply_defaults(rows: DataFrame, fields: Iterable[Field], now: Column) -> DataFrame:
    """Add missing optional columns with their default values. Explicit nulls are preserved."""
    missing_fields = [
        f for f in fields if f.name not in rows.columns and not f.must_be_given
    ]
    return rows.withColumns(
        {field.name: default_value(field, now) for field in missing_fields}
    )


def check_required(
    rows: DataFrame, fields: Iterable[Field], into: str = "violations"
) -> DataFrame:
    """Flag nulls in non-nullable columns that have no default."""
    required = [field.name for field in fields if field.must_be_given]
    return rows.withColumn(
        into, names_matching({name: F.isnull(name) for name in required})
    )


def check_types(
    rows: DataFrame, fields: Iterable[Field], into: str = "violations"
) -> DataFrame:
    """Parse strings as UUIDs, integers and timestamps. Flag and null out malformed values."""
    parsed = {
        f.name: _PARSERS[f.kind](F.col(f.name)) for f in fields if f.kind in _PARSERS
    }
    return _convert(rows, parsed, into)


def check_lengths(
    rows: DataFrame, fields: Iterable[Field], into: str = "violations"
) -> DataFrame:
    """Trim spaces beyond the length limit. Flag and null out strings that are still too long."""
    trimmed = {
        f.name: trim_to_length(F.col(f.name), f.limit) for f in fields if f.limit
    }
    return _convert(rows, trimmed, into)


def _convert(rows: DataFrame, converted: Mapping[str, Column], into: str) -> DataFrame:
    failures = {
        name: F.isnotnull(name) & F.isnull(value) for name, value in converted.items()
    }
    return rows.withColumns({**converted, into: names_matching(failures)})


def enforce_unique(
    rows: DataFrame, existing: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order_by`, and drop keys in `existing`.

    Spark keeps only each task's first row per key before the shuffle, so hot keys cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    deduplicated = (
        rows.withColumn("_turn", row_number).filter("_turn = 1").drop("_turn")
    )
    return deduplicated.join(existing.select(*key), list(key), "left_anti")


def find_orphans(children: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return rows that reference a nonexistent workspace, ignoring null foreign keys."""
    return children.filter("workspace_id IS NOT NULL").join(
        workspaces, "workspace_id", "left_anti"
    )
