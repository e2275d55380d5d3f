"""Compact the small files created by appends to the audit log."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.errors import CompactionMismatchError
from auditlake.jobs.derived import POSTINGS_TABLE, compact_search_index
from auditlake.operators.integrity import differing_groups, row_checksum
from auditlake.operators.ordering import get_max_id
from auditlake.schemas import AUDIT_EVENTS
from auditlake.session import materialize
from auditlake.sources import audit_log
from auditlake.sources.store import LOG_TABLES, Snapshot, Store

TARGET_FILE_BYTES = 256 * 2**20

_CHECKSUM_COLUMNS = [*AUDIT_EVENTS.columns, "event_date"]
_VERIFICATION_METRICS = ("rows", "checksum", "id")

# Compacted files are large enough for bloom filters to pay off in lookups by these ids.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#event_id": "true",
    "parquet.bloom.filter.enabled#correlation_id": "true",
    "parquet.bloom.filter.enabled#user_id": "true",
}


def get_daily_file_stats(snapshot: Snapshot, sum_imported: bool = False) -> DataFrame:
    """Return the `files` count, total `bytes` and `folder` (if only one) for each `event_date`.

    With `sum_imported`, the same scan aggregates imported events: `rows`, `checksum` and max `id`.
    """
    readers = {
        audit_log.IMPORTED: audit_log.imported,
        audit_log.APPENDED: audit_log.appended,
    }
    empty_df = snapshot.spark.sql(
        "SELECT date(NULL), '', 0L, false, NULL, NULL LIMIT 0"
    )
    metadata_dfs = (
        read(snapshot).select(
            "event_date",
            "_metadata.file_path",
            "_metadata.file_size",
            F.lit(name == audit_log.IMPORTED),
            *(
                [row_checksum(_CHECKSUM_COLUMNS), "id"]
                if name == audit_log.IMPORTED
                else [F.lit(None)] * 2
            ),
        )
        for name, read in readers.items()
        if snapshot.has(name)
    )
    is_unfragmented = F.expr("min(folder) = max(folder) AND NOT max(is_imported)")
    aggregates = (F.sum("checksum").alias("checksum"), F.max("id").alias("id"))
    stats_df = (
        reduce(DataFrame.union, metadata_dfs, empty_df)
        .toDF("event_date", "path", "size", "is_imported", "checksum", "id")
        .groupBy("event_date", "path", "size", "is_imported")
        .agg(F.count_if("is_imported").alias("rows"), *aggregates)
        .withColumn("folder", F.regexp_replace("path", "/[^/]*$", ""))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.when(is_unfragmented, F.min("folder")).alias("folder"),
            F.sum("rows").alias("rows"),
            *aggregates,
        )
    )
    return stats_df if sum_imported else stats_df.drop(*_VERIFICATION_METRICS)


def compact_log(store: Store, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact fragmented date partitions and return the pre-compaction `get_daily_file_stats`.

    Partitions produced by a single write are skipped. New files are committed only after they are
    read back and verified to contain exactly the original rows. Imported files are always
    rewritten, so the scan that counts them also computes their checksums.
    """
    with store.transaction() as pending:
        stats_df = materialize(get_daily_file_stats(pending, sum_imported=True))
        file_stats_df = stats_df.drop(*_VERIFICATION_METRICS)
        # One row per calendar day, which bounds the size of both the collect and the broadcast.
        folder_by_day = dict(
            file_stats_df.select(F.unix_date("event_date"), "folder").collect()
        )
        fragmented_days = [
            day for day, folder in folder_by_day.items() if folder is None
        ]
        if not fragmented_days:
            return file_stats_df
        is_fragmented = F.unix_date("event_date").isin(fragmented_days)
        appended_df = audit_log.read(pending).filter(
            is_fragmented & _is_appended(pending, stats_df)
        )
        stored_df = audit_log.with_stored_columns(audit_log.imported(pending))
        stored_df = stored_df.union(audit_log.appended(pending)).filter(is_fragmented)
        repartitioned_df = _repartition_by_file_size(
            stored_df, file_stats_df, target_file_bytes
        )

        compacted_df = pending.append(
            audit_log.APPENDED,
            repartitioned_df,
            ["event_date"],
            **_BLOOM_FILTER_OPTIONS,
        )
        # The few compacted files contain every imported id, unless an event has a null date.
        audit_log.register_imported_ids(
            pending, None if None in folder_by_day else compacted_df
        )
        retained_folders = [
            unquote(folder) for folder in folder_by_day.values() if folder
        ]
        retained_folders.append(pending.folders_of(audit_log.APPENDED)[-1])
        with pending.compacting(
            LOG_TABLES,
            lambda: _verify_compaction(
                appended_df, stats_df.filter(is_fragmented), compacted_df
            ),
        ):
            pending.drop(audit_log.IMPORTED)
            pending.keep_folders(audit_log.APPENDED, retained_folders)
        return file_stats_df


def _is_appended(snapshot: Snapshot, stats_df: DataFrame) -> Column:
    """Build a filter for events not checksummed in `stats_df`. Their ids exceed all imported ids."""
    if snapshot.has(audit_log.IMPORTED) and snapshot.has(audit_log.APPENDED):
        return F.col("id") > get_max_id(stats_df)
    return F.lit(snapshot.has(audit_log.APPENDED))


def _verify_compaction(
    appended_df: DataFrame, stats_df: DataFrame, compacted_df: DataFrame
) -> None:
    comparison_dfs = (
        df.select(_CHECKSUM_COLUMNS) for df in (appended_df, compacted_df)
    )
    mismatch = differing_groups(*comparison_dfs, "event_date", stats_df).first()
    if mismatch:
        raise CompactionMismatchError(
            f"The rewritten events of {mismatch.event_date} differ"
        )


def _repartition_by_file_size(
    events: DataFrame, days: DataFrame, target_file_bytes: int
) -> DataFrame:
    """Hash-partition each day's events to the target file size, never increasing its file count."""
    file_counts_df = days.selectExpr(
        "event_date", f"least(files, ceil(bytes / {target_file_bytes})) AS _files"
    )
    return (
        events.join(F.broadcast(file_counts_df), "event_date")
        .repartition("event_date", F.pmod(F.xxhash64("event_id"), F.col("_files")))
        .sortWithinPartitions("event_date", "platform", "event_type", "timestamp")
        .select(events.columns)
    )


def compact_tables(store: Store) -> None:
    """Compact each table that spans multiple writes into one folder, excluding the audit log."""
    with store.transaction() as pending:
        for table, folders in pending.folders().items():
            if len(folders) > 1 and table == POSTINGS_TABLE:
                compact_search_index(pending)
            elif len(folders) > 1 and table not in LOG_TABLES:
                pending.consolidate(table)
