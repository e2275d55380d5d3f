"""An append-only directory of atomically published batches that can be read as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditlake.session import configure
from auditlake.sources.files import Folder


class Feed:
    """A Parquet dataset with a declared schema, read recursively from `path`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._folder = Folder(spark, self.path)
        self._folder.create()

    def add(self, df: DataFrame) -> None:
        """Append `df` atomically by writing to a staging directory and renaming it."""
        self.deliver(self.draft(df))

    def draft(self, df: DataFrame) -> str:
        """Write `df` to a hidden staging directory and return the name to pass to `deliver`."""
        staging_name = Folder.draft_name()
        df.select(self.schema.names).write.parquet(f"{self.path}/{staging_name}")
        return staging_name

    def deliver(self, staging_name: str) -> None:
        self._folder.publish(staging_name, f"delivery-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Read all published batches."""
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream the feed from the beginning. Each micro-batch reads all new files."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)
