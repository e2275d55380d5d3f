"""Spark session configuration and scratch storage in the shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from auditlake.sources.files import Folder

REQUIRED_SETTINGS = {
    # Keep the last value for duplicate JSON keys; by default such documents fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Python workers hold several copies of each Arrow batch outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

DEFAULT_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so they do not accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each micro-batch runs many small queries, so planning and codegen overhead is significant.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Each stream has its own session, so isolation would force it to recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


@dataclass(frozen=True)
class Threshold:
    """A size threshold that affects an operator's plan, not its result. Configurable per session."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SLICE_ROWS = Threshold("spark.auditlake.sliceRows", 20_000)
"""Minimum row count that justifies a separate partition when sorting."""

SALT_BUCKET_ROWS = Threshold("spark.auditlake.laneRows", 128)
"""Maximum rows per salt bucket of a join key in a fan-out or range join."""

BROADCAST_IDS = Threshold("spark.auditlake.broadcastIds", 500_000)
"""Maximum number of event IDs (36 characters each) to broadcast for an audit log lookup."""

BATCH_BROADCAST_BYTES = Threshold("spark.auditlake.batchBroadcastBytes", 2**20)
"""Maximum size of a table that Spark may auto-broadcast within `small_broadcasts`."""

SMALL_TABLE_BYTES = Threshold("spark.auditlake.smallTableBytes", 512 * 2**20)
"""Maximum size of a table with few files to repartition across all cores before expensive work."""

SEGMENT_EVENTS = Threshold("spark.auditlake.segmentEvents", 25_000)
"""Approximate maximum number of events per indexing task, and therefore per text index file."""

SEGMENT_BYTES = Threshold("spark.auditlake.segmentBytes", 16 * 2**20)
"""Upper bound on the average payload bytes covered by a text index file."""

REPLAY_BATCHES = Threshold("spark.auditlake.replayBatches", 2)
"""Number of micro-batches used to replay a stored table through a streaming job."""

_scratch_folder_lock = threading.Lock()
_staged_paths: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, `spark-submit` supplies it."""
    merged_settings = {**DEFAULT_SESSION_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("auditlake").config(map=merged_settings)
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the library relies on. Every source calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the auto-broadcast join thresholds at `BATCH_BROADCAST_BYTES`.

    A broadcast is collected on the driver for each action that uses it. This is costly when many
    actions join the same tables in every batch. Lower thresholds and join hints still apply.
    """

    def parse_bytes(size: str) -> int:
        number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
        return int(number) * 1024 ** "bkmgtp".index(unit or "b")

    max_bytes = BATCH_BROADCAST_BYTES.value(spark)
    keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    keys_to_cap = [
        key for key in keys if parse_bytes(spark.conf.get(key) or "-1") > max_bytes
    ]
    with overridden(spark, dict.fromkeys(keys_to_cap, max_bytes)):
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster can reach: `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    with _scratch_folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="auditlake-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/auditlake/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(df: DataFrame, *conditions: str) -> tuple:
    """Checkpoint `df` and return it with a row count per condition, computed in the same pass.

    If no conditions are given, the only count returned is the total row count.
    """
    count_exprs = [
        f"count_if({condition}) AS n{i}"
        for i, condition in enumerate(conditions or ["true"])
    ]
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, *map(F.expr, count_exprs)))
    return checkpointed_df, *(observation.get[f"n{i}"] for i in range(len(count_exprs)))


def stage(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, the result has accurate size statistics, so Spark broadcasts it exactly
    when it is small enough, and downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "stage")
    df.write.parquet(path)
    if (cleanup_paths := _staged_paths.get()) is not None:
        cleanup_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession, *, keep: bool) -> Iterator[None]:
    """On exit, delete the directories that `stage` created in this block, unless `keep` is set."""
    cleanup_paths: list[str] = []
    token = _staged_paths.set(None if keep else cleanup_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in cleanup_paths:
            Folder(spark, path).remove()


def stage_and_aggregate(df: DataFrame, *aggregates: str) -> tuple:
    """Stage `df` and return it with the values of SQL `aggregates`, computed in the same pass."""
    observation = Observation()
    agg_exprs = (
        F.expr(aggregate).alias(f"n{i}") for i, aggregate in enumerate(aggregates)
    )
    staged_df = stage(df.observe(observation, *agg_exprs))
    return staged_df, *(observation.get[f"n{i}"] for i in range(len(aggregates)))


def task_count(spark: SparkSession) -> int:
    """Return the partition count to use when Spark's size-based parallelism would be too low."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
