"""Skew-resistant joins whose cost scales with output size, however many rows share a key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import in_range
from auditlake.operators.ordering import (
    preceding_min,
    with_running_aggregates,
    running_sum,
)
from auditlake.session import (
    BROADCAST_IDS,
    SALT_BUCKET_ROWS,
    materialize,
    materialize_and_count,
    overridden,
    stage,
    stage_and_aggregate,
    task_count,
)

TILES_PER_TASK = 32
"""Tiles (pairs of salt buckets) are hash-partitioned, so each task needs many to balance load."""

SCREEN_WORDS = 2**20
"""Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size."""

_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_TIMELINE_ORDER = ("_time", "_is_row", "_tie")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `lookup` that was aggregated by `keys`.

    Adaptive query execution (AQE) splits a hot key only if both sides come straight from a shuffle,
    which Spark would skip for the aggregated side. Recomputing its join keys forces that shuffle.
    """
    return rows.join(
        lookup.withColumns({k: F.greatest(k, k) for k in keys}), list(keys), how
    )


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key occurs in `lookup`. Both sides may contain duplicate keys."""
    return join_lookup(rows, lookup.select(*keys).distinct(), keys, "left_semi")


def bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep `rows` whose `key` occurs in `lookup`, plus false positives, without shuffling them.

    Use this before expensive work on wide rows. An exact join would shuffle them all once the
    lookup keys are too many to broadcast; a bounded Bloom filter only yields more false positives.
    """
    return rows.join(*_build_bloom_filter(lookup, key), "left_semi")


def bloom_filter_any(rows: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `rows` that pass `bloom_filter` for any key column in `lookups`, in one scan.

    This is a filter, so Spark pushes it below expensive projections already applied to `rows`.
    """
    bloom_filters = (
        _build_bloom_filter(lookup, key) for key, lookup in lookups.items()
    )
    predicates = (
        words.filter(might_contain.outer()).exists()
        for words, might_contain in bloom_filters
    )
    return rows.filter(reduce(or_, predicates))


def with_bloom_flag(
    rows: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row would pass `bloom_filter`."""
    flagged = rows.join(*_build_bloom_filter(lookup, key), "left").withColumn(
        flag_col, F.isnotnull("_mask")
    )
    return flagged.drop("_word", "_mask")


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into known-unique rows and possible duplicates on `keys`, without shuffling them.

    Use this to avoid grouping wide rows just to find a few duplicates. Only key hashes are counted,
    and a Bloom filter of the repeated hashes sends all rows of a key to the same output. `rows` is
    read once for its keys and once per output, so materialize it if it is expensive to compute.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    # Hashes are so small that size-based partition coalescing would put too many in one task.
    with overridden(
        rows.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        duplicate_hashes = stage(
            hashed.groupBy("_hash").count().filter("count > 1").drop("count")
        )
    flagged = with_bloom_flag(hashed, duplicate_hashes, "_hash", "_may_repeat")
    unique_rows = flagged.filter("NOT _may_repeat")
    possible_duplicates = flagged.filter("_may_repeat")
    return unique_rows.select(rows.columns), possible_duplicates.select(rows.columns)


def _build_bloom_filter(lookup: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return the Bloom filter words for the `lookup` keys and a membership-test join condition."""
    word_index = F.pmod(F.xxhash64(key), F.lit(SCREEN_WORDS))
    bits = F.expr(" | ".join(f"shiftleft(1L, hash({key}, {n}) & 63)" for n in range(3)))
    words = lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bits).alias("_mask"))
    might_contain = (word_index == F.col("_word")) & (
        F.col("_mask").bitwiseAND(bits) == bits
    )
    return F.broadcast(words), might_contain


def prefilter_by_event_id(
    existing: DataFrame, incoming: DataFrame, incoming_count: int
) -> DataFrame:
    """Prefilter `existing` rows to those whose `event_id` is in `incoming`, without shuffling them.

    Uses an exact semi join if the incoming ids are few enough to broadcast, and otherwise a Bloom
    filter, which may return false positives.
    """
    if incoming_count > BROADCAST_IDS.value(existing.sparkSession):
        return bloom_filter(existing, incoming, "event_id")
    matched = existing.join(
        F.broadcast(incoming.select("event_id")), "event_id", "left_semi"
    )
    # Stored ids are unique, so at most `incoming_count` rows match and are safe to broadcast.
    return F.broadcast(matched)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys whose row count (`_crowd`) exceeds `SALT_BUCKET_ROWS`, or None if none do."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_crowd"))
    is_hot = F.col("_crowd") > SALT_BUCKET_ROWS.value(rows.sparkSession)
    hot_keys, count = stage_and_aggregate(key_counts.filter(is_hot), "count(*)")
    return hot_keys if count else None


def fan_out_join(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Inner join `probes` to `targets`, salting hot keys where a probe matches many targets.

    AQE sees only a join's input size, and here small inputs can produce a huge output. Hot keys are
    therefore salted on both sides: probes by a generated row id, and targets by their column `by`.
    The resulting tiles (pairs of salt buckets) go to an explicit number of partitions, which Spark
    neither coalesces nor skips for a broadcast. Other keys use a regular join.
    """
    keys, hot_keys = list(keys), find_hot_keys(targets, keys)
    if hot_keys is None:
        return probes.join(targets, keys)
    probes = materialize(probes.withColumn("_turn", F.monotonically_increasing_id()))
    unsalted = (
        probes.join(hot_keys, keys, "left_anti").join(targets, keys).drop("_turn")
    )
    salt_counts = stage(_compute_salt_counts(probes, hot_keys, keys))
    salted_keys = [*keys, "_probe_lane", "_target_lane"]

    def add_salt(
        rows: DataFrame, hash_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            rows.join(salt_counts, keys)
            .withColumn(salt_col, F.pmod(F.xxhash64(hash_col), F.col(f"{salt_col}s")))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
            )
            .repartition(task_count(rows.sparkSession), *salted_keys)
        )

    salted = add_salt(probes, "_turn", "_probe_lane", "_target_lane").join(
        add_salt(targets, by, "_target_lane", "_probe_lane"), salted_keys
    )
    return unsalted.union(salted.select(unsalted.columns))


def _compute_salt_counts(
    probes: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each side's salt bucket count per hot key, aiming for equal-sized buckets on both."""
    spark = probes.sparkSession
    num_tiles = task_count(spark) * TILES_PER_TASK
    bucket_size = f"""greatest({SALT_BUCKET_ROWS.value(spark)}, sqrt(double(_probes) * _crowd / {num_tiles}),
                        greatest(_probes, _crowd) / {num_tiles})"""
    return (
        probes.join(hot_keys, keys)
        .groupBy(*keys, "_crowd")
        .agg(F.count("*").alias("_probes"))
        .selectExpr(
            *keys,
            f"ceil(_probes / {bucket_size}) AS _probe_lanes",
            f"ceil(_crowd / {bucket_size}) AS _target_lanes",
        )
    )


def range_join(
    ranges: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    order_by: tuple[str, str],
) -> DataFrame:
    """Join each of the distinct `ranges` to the `rows` with the same key within its time range.

    `bounds` names the start (inclusive) and end (exclusive) columns; null means unbounded.
    `order_by` names a row's timestamp and a bigint tiebreaker. The result has both sides' columns.

    If no key has many ranges, this is an equi-join followed by a filter. Otherwise the comparisons
    would grow quadratically with a key's size, so `numbered_range_join` is used instead.
    """
    max_ranges_per_key = (
        ranges.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    )
    if max_ranges_per_key > SALT_BUCKET_ROWS.value(rows.sparkSession):
        return numbered_range_join(ranges, rows, keys, bounds, order_by).drop(
            "range_position"
        )
    return rows.join(ranges, list(keys)).filter(in_range(order_by[0], *bounds))


def numbered_range_join(
    ranges: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    order_by: tuple[str, str],
    descending: bool = False,
) -> DataFrame:
    """Like `range_join`, but add `range_position`, a 1-based row number per range by `order_by`.

    Rows and bounds are sorted together per key, which turns each time range into a range of row
    numbers. A range then joins only the blocks of rows that it covers, and the possibly much
    larger result needs no sorting. The tiebreaker may also be a string.
    """
    start = F.coalesce(F.unix_micros(bounds[0]), F.lit(_EARLIEST))
    end = F.coalesce(F.unix_micros(bounds[1]), F.lit(_LATEST))
    ranges = ranges.dropna(subset=list(keys)).filter(start < end)
    boundaries = ranges.withColumn("_edge", F.explode(F.array(start, end)))
    # Spark would push a semi join below the projection that narrows `rows`, and shuffle wide rows.
    candidates = join_lookup(rows, ranges.select(*keys).distinct(), keys, "inner")
    timeline, row_count = _build_timeline(
        boundaries, F.col("_edge"), candidates, keys, order_by
    )
    ranked_timeline = materialize(
        with_running_aggregates(
            timeline,
            keys,
            _TIMELINE_ORDER,
            row_count=row_count,
            _rank=running_sum(F.col("_is_row")),
        )
    )

    block_size = SALT_BUCKET_ROWS.value(rows.sparkSession)
    blocks_sql = f"sequence(_before div {block_size}, (_last - 1) div {block_size})"
    range_blocks = (
        ranked_timeline.filter("_is_row = 0")
        .groupBy(*keys, F.col("_probe").dropFields("_edge").alias("_range"))
        .agg(F.min("_rank").alias("_before"), F.max("_rank").alias("_last"))
        .filter("_last > _before")
        .withColumn("_block", F.explode(F.expr(blocks_sql)))
    )
    ranked_rows = ranked_timeline.filter("_is_row = 1").selectExpr(
        *keys, "_row", "_rank", f"(_rank - 1) div {block_size} AS _block"
    )
    position = "_last - _rank + 1" if descending else "_rank - _before"
    return (
        fan_out_join(ranked_rows, range_blocks, [*keys, "_block"], by="_range")
        .filter("_rank > _before AND _rank <= _last")
        .selectExpr(*keys, "_range.*", "_row.*", f"{position} AS range_position")
    )


def forward_asof_join(
    probes: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: tuple[str, str],
) -> DataFrame:
    """Add `next` to each probe: the first row with the same key at or after `time_col`, or null.

    `order_by` names a row's timestamp and a bigint tiebreaker; `next` is a struct of the row's
    columns. A single backward pass over the union of probes and rows avoids a pairwise join.
    """
    rows = rows.dropna(subset=list(keys))
    timeline, row_count = _build_timeline(
        probes, F.unix_micros(time_col), rows, keys, order_by
    )
    backfilled = with_running_aggregates(
        timeline,
        keys,
        _TIMELINE_ORDER,
        descending=True,
        row_count=row_count,
        next=preceding_min(F.col("_row")),
    )
    return backfilled.filter("_is_row = 0").select(*keys, "_probe.*", "next")


def _build_timeline(
    probes: DataFrame,
    probe_time: Column,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: tuple[str, str],
) -> tuple[DataFrame, int]:
    """Return the union of probes and rows, and its row count. Probes sort first at equal times."""
    probe = F.struct(*(name for name in probes.columns if name not in keys))
    row = F.struct(
        *order_by, *(name for name in rows.columns if name not in (*keys, *order_by))
    )
    probe_side = probes.select(
        *keys,
        probe_time.alias("_time"),
        F.lit(0).alias("_is_row"),
        F.xxhash64(probe).cast(rows.schema[order_by[1]].dataType).alias("_tie"),
        probe.alias("_probe"),
    )
    row_side = rows.select(
        *keys,
        F.unix_micros(order_by[0]).alias("_time"),
        F.lit(1).alias("_is_row"),
        F.col(order_by[1]).alias("_tie"),
        row.alias("_row"),
    )
    return materialize_and_count(
        probe_side.unionByName(row_side, allowMissingColumns=True)
    )
