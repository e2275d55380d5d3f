"""Parse change requests, extract their target keys and validate them against the table schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from auditlake.functions.json_numbers import (
    contains_wrapped_number,
    number_tag_sql,
    unwrap_numbers,
    wrap_numbers,
)
from auditlake.functions.json_values import (
    string_of,
    with_column_computed_once,
    parse_strict_object,
)
from auditlake.functions.values import trim_to_length, parse_instant
from auditlake.operators.constraints import default_value
from auditlake.operators.filters import filter_by_values
from auditlake.schemas import Field, Kind, Table

CHANGE_KINDS = ("insert", "update", "delete")
REQUEST_ORDER = ("requested_at", "change_id")

# Accepted variant types for field kinds that are not read from a JSON string.
_VARIANT_TYPES = {
    Kind.BOOLEAN: ["BOOLEAN"],
    Kind.INT: ["BIGINT"],
    Kind.TEXT_LIST: ["ARRAY<STRING>", "ARRAY<VOID>"],
}


def requests_on(requests: DataFrame, table: Table, *kinds: str) -> DataFrame:
    """Return deduplicated requests for `table` of the given `kinds` (all three by default)."""
    table_requests = filter_by_values(
        requests, target_table=table.name, change_kind=kinds or CHANGE_KINDS
    )
    return table_requests.distinct()


def with_requested_key(requests: DataFrame, key: str) -> DataFrame:
    """Extract `key` from `row_data` as a column; null if `row_data` is not a JSON object."""
    return parse_strict_object(requests, "row_data", [key]).drop("decoded", "row_data")


def parse_requests(requests: DataFrame, table: Table) -> DataFrame:
    """Parse `row_data` into the table's typed columns.

    `named` flags the columns present in the request, distinguishing an explicit null from an
    omitted column. Omitted columns take their defaults. `fault` is null for a valid request;
    otherwise it is 'unreadable' or the first validation error, such as 'overlong name'.
    """
    variant_schema = StructType(
        [StructField(f.name, VariantType()) for f in table.writable]
    )
    decoded = parse_strict_object(requests, "row_data", [])
    tagged = decoded.withColumn("tag", F.expr(number_tag_sql("row_data")))
    members = F.try_parse_json(F.expr(wrap_numbers("row_data", "tag"))).try_cast(
        variant_schema
    )
    parsed = with_column_computed_once(
        tagged, "members", F.when(F.col("decoded"), members)
    )
    typed_values = F.struct(
        *(_typed_value(field).alias(field.name) for field in table.writable)
    )
    presence_sql = ", ".join(
        f"members.{name} IS NOT NULL AS {name}" for name in variant_schema.names
    )
    errors_sql = ", ".join(
        _validation_error_sql(field, field.name in table.key)
        for field in table.writable
    )
    return (
        with_column_computed_once(parsed, "typed", typed_values)
        .selectExpr(
            "*",
            "typed.*",
            f"struct({presence_sql}) AS named",
            f"if(members IS NULL, 'unreadable', coalesce({errors_sql})) AS fault",
        )
        .drop("row_data", "decoded", "tag", "members", "typed")
    )


def _typed_value(field: Field) -> Column:
    """Cast a JSON member to the field's type, returning null for null or invalid values."""
    raw_value = F.col(f"members.{field.name}")
    if field.kind is Kind.JSON:
        json_sql = unwrap_numbers(f"to_json(members.{field.name})", "tag")
        value = F.when(~F.is_variant_null(raw_value), F.expr(json_sql))
    elif field.kind is Kind.INSTANT:
        value = parse_instant(string_of(raw_value))
    elif field.kind is Kind.TEXT:
        value = (
            trim_to_length(string_of(raw_value), field.limit)
            if field.limit
            else string_of(raw_value)
        )
    else:
        has_valid_type = F.schema_of_variant(raw_value).isin(_VARIANT_TYPES[field.kind])
        value = F.when(
            has_valid_type,
            F.try_variant_get(raw_value, "$", field.data_type.simpleString()),
        )
    if field.kind in (Kind.TEXT, Kind.TEXT_LIST):
        value = F.when(
            ~F.expr(contains_wrapped_number(f"members.{field.name}", "tag")), value
        )
    if field.default is None:
        return value
    return F.when(
        F.isnull(raw_value), default_value(field, F.col("requested_at"))
    ).otherwise(value)


def _validation_error_sql(field: Field, is_key: bool) -> str:
    name = field.name
    raw_value = f"members.{field.name}"
    is_required = (
        "true" if is_key else f"{field.must_be_given} AND change_kind = 'insert'"
    )
    may_exceed_limit = (
        f"{bool(field.limit)} AND schema_of_variant({raw_value}) = 'STRING'"
    )
    return f"""CASE WHEN {raw_value} IS NULL THEN if({is_required}, 'missing {name}', NULL)
                    WHEN is_variant_null({raw_value}) THEN if({field.nullable}, NULL, 'null {name}')
                    WHEN typed.{name} IS NOT NULL THEN NULL
                    WHEN {may_exceed_limit} THEN 'overlong {name}'
                    ELSE 'mistyped {name}' END"""
