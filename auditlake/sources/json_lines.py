"""Read and write JSON Lines files for archives and human-readable exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditlake.functions.times import RFC_3339_OPTIONS
from auditlake.session import configure


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory, preserving null fields and microsecond precision."""
    df.write.options(ignoreNullFields="false", **RFC_3339_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `path` recursively. A malformed record fails the job instead of producing nulls."""
    options = {"mode": "FAILFAST", "recursiveFileLookup": "true", **RFC_3339_OPTIONS}
    return configure(spark).read.schema(schema).options(**options).json(path)
