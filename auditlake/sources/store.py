"""A Parquet table store with atomic multi-table commits.

Jobs never overwrite or delete files. They write new directories and then commit a small, versioned
manifest listing the directories of every table. Readers use the latest manifest, so they see all
of a job's writes or none, and a failed job leaves the last committed state intact. A store supports
one writer at a time; a concurrent writer fails when its manifest version already exists.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.errors import IMMUTABLE_MESSAGE, ImmutableEventError
from auditlake.session import configure
from auditlake.sources.files import Folder

LOG_TABLES = ("events", "imported_events")
"""The append-only audit log tables."""

MAX_PATCHES = 16
"""A table with more patches than this is compacted into one directory to keep reads cheap."""


@dataclass
class _Listing:
    """A table's manifest entry. Rows in `patches` override earlier rows with the same `key`."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    partition_root: str | None = None


class Store:
    """Versioned tables under `root`. `locations` overrides the paths of individual tables."""

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = configure(spark)
        self.root = Folder(spark, str(root)).path.rstrip("/")
        self._locations = {
            table: Folder(spark, path).path for table, path in (locations or {}).items()
        }
        self._manifests = Folder(spark, f"{self.root}/_manifests")

    def location(self, table: str) -> str:
        return self._locations.get(table, f"{self.root}/{table}")

    def read(self, table: str) -> DataFrame:
        """Read the latest version of `table`. Use `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(table)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of `version`, defaulting to the latest."""
        return Snapshot(
            self, self._manifest(self._newest() if version is None else version)
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them atomically if the block exits without an error."""
        base_manifest = self._manifest(self._newest())
        txn = Transaction(self, deepcopy(base_manifest))
        yield txn
        new_manifest = txn.manifest()
        if new_manifest != base_manifest:
            new_manifest["version"] += 1
            self._manifests.publish_text(
                f"{new_manifest['version']}.json", json.dumps(new_manifest)
            )

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"version": 0, "tables": {}, "marks": {}}
        return json.loads(self._manifests.read_text(f"{version}.json"))

    def _newest(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """
        version, step = 0, 1
        while step:
            if self._manifests.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Snapshot:
    """One version of a store: its tables and its job progress metadata (`marks`)."""

    def __init__(self, store: Store, manifest: dict):
        self.store = store
        self.spark = store.spark
        self.version: int = manifest["version"]
        self.marks: dict[str, Any] = manifest["marks"]
        self._tables = {
            name: _Listing(**entry) for name, entry in manifest["tables"].items()
        }
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def manifest(self) -> dict:
        tables = {name: asdict(entry) for name, entry in self._tables.items()}
        return {"version": self.version, "tables": tables, "marks": self.marks}

    def has(self, table: str) -> bool:
        return table in self._tables

    def folders(self) -> dict[str, list[str]]:
        """Return all data and patch directories referenced by this snapshot, keyed by table."""
        return {
            name: entry.folders + entry.patches for name, entry in self._tables.items()
        }

    def folders_of(self, table: str) -> list[str]:
        """Return the directories appended to `table`, oldest first."""
        return list(self._tables[table].folders)

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read a subset of the directories returned by `folders_of`."""
        entry = self._tables[table]
        return self._scan(
            StructType.fromJson(entry.schema), folders, entry.partition_root
        )

    def read(
        self, table: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read `table`. If it is missing, return an empty DataFrame with `fallback_schema`.

        Raises `KeyError` if the table is missing and no fallback schema is given.
        """
        if not self.has(table):
            if fallback_schema is None:
                raise KeyError(f"{self.store.root} has no table {table}")
            return self._no_rows(fallback_schema)
        entry = self._tables[table]
        schema = StructType.fromJson(entry.schema)
        # Committed directories are immutable, so their files only need to be listed once.
        cache_key = (table, *entry.folders)
        if cache_key not in self._scans:
            self._scans[cache_key] = self.read_folders(table, entry.folders)
        base_rows = self._scans[cache_key]
        if not entry.patches:
            return base_rows
        patch_schema = StructType.fromJson(entry.schema).add("_removed", "boolean")
        patches = self._scan(patch_schema.add("_patch", "integer"), entry.patches)
        unchanged_rows = base_rows.join(patches, entry.key, "left_anti").select(
            schema.names
        )
        if len(entry.patches) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(entry.key).orderBy(F.desc("_patch"))
            )
            patches = patches.withColumn("_age", recency_rank).filter("_age = 1")
        return unchanged_rows.union(patches.filter("NOT _removed").select(schema.names))

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        """Return a DataFrame the optimizer knows is empty, so it can eliminate joins with it."""
        null_struct = F.lit(None).cast(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return (
            self.spark.range(1)
            .select(null_struct.alias("row"))
            .select("row.*")
            .limit(0)
        )

    def _scan(
        self,
        schema: StructType,
        folders: Sequence[str],
        partition_root: str | None = None,
    ) -> DataFrame:
        if not folders:
            return self._no_rows(schema)
        reader = self.spark.read.schema(schema)
        if partition_root:
            reader = reader.option("basePath", partition_root)
        df = reader.parquet(*folders)
        # Partition discovery adds a column for every `key=value` directory level.
        return df if df.columns == schema.names else df.select(schema.names)


class Transaction(Snapshot):
    """An uncommitted version of a store. Its writes are visible only to itself until commit."""

    def __init__(self, store: Store, manifest: dict):
        super().__init__(store, manifest)
        self._unlocked: set[str] = set()

    @contextmanager
    def compacting(
        self, tables: Sequence[str], verify: Callable[[], None]
    ) -> Iterator[None]:
        """Suspend the append-only check on `tables` once `verify` confirms the rows were copied."""
        verify()
        self._unlocked.update(tables)
        try:
            yield
        finally:
            self._unlocked.difference_update(tables)

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Initialize `table` from the Parquet data at `path` without copying or modifying it."""
        folders = [Folder(self.spark, path).path]
        self._tables.setdefault(table, _Listing(schema.jsonValue(), folders))

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Append `rows` to `table` and return a DataFrame backed by the written files."""
        entry = self._tables.setdefault(table, _Listing(rows.schema.jsonValue()))
        entry.partition_by = list(partition_by)
        entry.partition_root = self.store.location(table) if partition_by else None
        schema = StructType.fromJson(entry.schema)
        output_path = self._new_folder(table)
        writer = rows.select(schema.names).write.options(**options)
        writer.partitionBy(*partition_by).parquet(output_path)
        entry.folders.append(output_path)
        return self._scan(schema, [output_path], entry.partition_root)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Replace the contents of `table` with `rows`, retaining old files for older snapshots."""
        self.drop(table)
        return self.append(table, rows, partition_by, **options)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        removed: str | None = None,
    ) -> None:
        """Upsert `rows` as a merge-on-read patch, at a cost proportional to the size of `rows`.

        Each row must have a unique, non-null `key`. `removed` names a boolean tombstone column
        that marks the keys to delete.
        """
        self._check_changeable(table)
        data_rows = rows.drop(removed) if removed else rows
        entry = self._tables.setdefault(table, _Listing(data_rows.schema.jsonValue()))
        if entry.patches and entry.key != list(key):
            raise ValueError(f"{table} is keyed by {entry.key}, not by {list(key)}")
        patch_path = self._new_folder(table)
        rows.select(
            *StructType.fromJson(entry.schema).names,
            (F.col(removed) if removed else F.lit(False)).alias("_removed"),
            F.lit(len(entry.patches)).alias("_patch"),
        ).write.parquet(patch_path)
        entry.key = list(key)
        entry.patches.append(patch_path)
        if len(entry.patches) > MAX_PATCHES:
            self.consolidate(table)

    def delete(self, table: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Delete `rows` from `table` by `key`. `rows` must have all of the table's columns."""
        self.upsert(table, rows.withColumn("_gone", F.lit(True)), key, removed="_gone")

    def consolidate(self, table: str, sort_by: Sequence[str] = ()) -> None:
        """Compact `table` into one directory of evenly sized files without changing its rows."""
        partition_by = self._tables[table].partition_by
        df = self.read(table).hint("rebalance", *partition_by)
        self.replace(
            table, df.sortWithinPartitions(*sort_by) if sort_by else df, partition_by
        )

    def keep_folders(self, table: str, folders: Sequence[str]) -> None:
        """Restrict `table` to the given data or partition directories without deleting files."""
        self._check_changeable(table)
        if self.has(table):
            self._tables[table].folders = list(folders)

    def drop(self, table: str) -> None:
        """Remove `table` from the manifest without deleting files."""
        self._check_changeable(table)
        self._tables.pop(table, None)

    def _check_changeable(self, table: str) -> None:
        if table in LOG_TABLES and table not in self._unlocked:
            raise ImmutableEventError(IMMUTABLE_MESSAGE)

    def _new_folder(self, table: str) -> str:
        # Use a Hive-style partition name so multiple partitioned writes can be read in one scan.
        return (
            f"{self.store.location(table)}/write=v{self.version + 1}-{uuid.uuid4().hex}"
        )
