"""Read Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.schemas import Table
from auditlake.session import SMALL_TABLE_BYTES, configure
from auditlake.sources.files import Folder

SMALL_TABLE_FILE_THRESHOLD = 4


class SchemaMismatchError(ValueError):
    """A declared column is missing from the stored files or has a different type."""


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return (
        configure(spark).read.schema(table.schema).parquet(table_path(data_dir, table))
    )


def scan_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [scan_table(spark, data_dir, table) for table in tables]


def scan_repartitioned(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table and repartition it if small, for expensive per-row work such as tokenization."""
    return repartition_if_small(
        scan_table(spark, data_dir, table), table_path(data_dir, table)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` across all cores if its source `path` holds only a few small files.

    Spark might otherwise process it in a single task. Larger tables are returned unchanged.
    """
    spark = df.sparkSession
    sizes = Folder(spark, path).file_sizes(SMALL_TABLE_FILE_THRESHOLD + 1)
    if len(sizes) <= SMALL_TABLE_FILE_THRESHOLD and sum(
        sizes
    ) <= SMALL_TABLE_BYTES.value(spark):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_validated(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet data at `path` after validating its schema."""
    verify_schema(spark, path, table)
    return configure(spark).read.schema(table.schema).parquet(path)


def verify_schema(spark: SparkSession, path: str, table: Table) -> None:
    """Raise `SchemaMismatchError` if a declared column at `path` is missing or has the wrong type.

    Without this check, reading with a declared schema would fill missing columns with nulls.
    """
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.data_type.simpleString()}"
        for field in table.fields
        if actual_types.get(field.name) != field.data_type.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{path} does not hold {table.name}: {'; '.join(mismatches)}"
        )
