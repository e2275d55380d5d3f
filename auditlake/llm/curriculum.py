"""Mix sources by weights that change during training, using only built-in Spark functions.

Training runs from position 0 to position 1. A source's *schedule* gives its weight at evenly spaced
positions, with linear interpolation between them. The schedule's integral is the source's
cumulative demand for words. Its documents are ordered by a seeded hash and repeated each epoch.
Each is placed where the demand reaches the word offset of its midpoint. Sorting by that position
interleaves the sources.

Documents are never split, so a source misses its target by at most half a document. A null source
is treated like any other. Documents with no words or from a zero-weight source are not sampled.
Rows with the same id, text and source all count and are sampled together. Empty input gives empty
results. Running sums are computed in slices to handle skewed sources, and the list of sources is
never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.documents import SPACES, document_identity, clean_text
from auditlake.operators.ordering import (
    with_running_aggregates,
    row_number,
    running_sum,
)
from auditlake.session import stage, task_count

_SLICE_ROWS = 50
"""Small enough to spread a skewed source over all tasks, even with many tasks and few rows."""

_REPEAT_BATCH_SIZE = 2**14
"""Maximum number of duplicates of one row to explode in a single batch."""


@dataclass(frozen=True)
class Mix:
    """A sampling plan: how often each document is sampled, and at which training positions."""

    docs: DataFrame
    placed: DataFrame

    def allotments(self) -> DataFrame:
        """Return one row per input row, with its sampled word count (`taken`) and `positions`.

        Rows are range-sorted by their first position, with unsampled rows last.
        """
        exploded = _explode_repeats(self.placed)
        return exploded.orderBy(
            F.get("positions", 0).asc_nulls_last(), "key", "repeat"
        ).selectExpr(
            "key.identity.doc_id",
            "size",
            "source_size",
            "target",
            "size * size(positions) AS taken",
            "key.source",
            "positions",
        )

    def in_training_order(self) -> DataFrame:
        """Return each input row once per time it is sampled, range-sorted by position."""
        # Break ties between duplicate rows by input partition id, which is stable across retries.
        partition_id = F.spark_partition_id().alias("split")
        keyed_docs = self.docs.select(
            _document_key(self.docs), F.struct("*").alias("row"), partition_id
        )
        sampled = self.placed.filter("size(positions) > 0").select("key", "positions")
        return (
            keyed_docs.join(sampled, "key")
            .withColumn("position", F.explode("positions"))
            .orderBy("position", "key", "split")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame, schedules: DataFrame, volume: float, max_epochs: int, seed: int = 0
) -> Mix:
    """Plan a training run with a budget of `volume` times the word count of `docs`.

    `schedules` has one row per `source`, with a non-empty array of non-negative `weights`.
    The budget is allocated in proportion to mean weight. Each source is capped at `max_epochs`
    times its size, and any shortfall is redistributed among the other sources by weight.
    """
    word_count = F.regexp_count(clean_text(), F.lit(f"[^{SPACES}]+")).cast("long")
    doc_sizes = stage(
        docs.select(_document_key(docs), word_count.alias("size"))
        .groupBy("key", "size")
        .agg(F.count("*").alias("rows"))
        .selectExpr(
            "*",
            "key.source",
            "size * rows AS words",
            f"xxhash64({seed:d}, key) AS draw",
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stage(_with_targets(_with_demand(sources, schedules), volume, max_epochs))
    cumulative_words = running_sum(F.col("words"))
    ordered = with_running_aggregates(
        doc_sizes,
        ["source"],
        ["draw", "key"],
        slice_rows=_SLICE_ROWS,
        queued=cumulative_words,
    )
    ordered = ordered.join(targets, ordered["source"].eqNullSafe(targets["source"]))

    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoint = F.col("queued") - F.col("words") / 2
    offsets = F.transform(epochs, lambda epoch: epoch * F.col("source_size") + midpoint)
    sampled_offsets = F.filter(
        offsets, lambda offset: (F.col("words") > 0) & (offset < F.col("target"))
    )
    positions = F.transform(
        sampled_offsets, lambda offset: _position(offset / F.col("target"))
    )
    columns = (
        "key",
        "size",
        "rows",
        "source_size",
        "target",
        positions.alias("positions"),
    )
    return Mix(docs, stage(ordered.select(*columns)))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, ordered by code point with null last."""
    sources = stage(
        docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    )
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "source"], rank=row_number()
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = ((F.col("rank") - 1) % len(schedules)).cast("int")
    return ranked.select(
        "source", F.get(schedule_array, schedule_index).alias("weights")
    )


def _document_key(docs: DataFrame) -> Column:
    return F.struct(document_identity(docs).alias("identity"), docs["source"]).alias(
        "key"
    )


def _explode_repeats(placements: DataFrame) -> DataFrame:
    """Explode each row into `rows` copies, numbered by `repeat`, spreading hot keys over tasks."""
    is_hot = F.col("rows") > _REPEAT_BATCH_SIZE
    batch_starts = F.sequence(F.lit(0), F.col("rows") - 1, F.lit(_REPEAT_BATCH_SIZE))
    hot_batches = placements.filter(is_hot).withColumn("start", F.explode(batch_starts))
    repartitioned = hot_batches.repartition(
        task_count(placements.sparkSession), "key", "start"
    )
    batches = repartitioned.union(
        placements.filter(~is_hot).withColumn("start", F.lit(0))
    )
    batch_end = F.least(F.col("start") + _REPEAT_BATCH_SIZE, "rows")
    return batches.withColumn("repeat", F.explode(F.sequence("start", batch_end - 1)))


def _with_demand(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add each source's `weights`, their cumulative integral (`demand`) and mean (`weight`)."""
    validated_weights_sql = """CASE
        WHEN weights IS NULL THEN array(0D, 0D)
        WHEN size(weights) = 0 OR exists(weights, w -> w IS NULL OR w < 0 OR w >= double('inf'))
            THEN raise_error('A schedule needs finite weights, none of them negative')
        WHEN size(weights) = 1 THEN concat(weights, weights)
        ELSE weights END"""
    trapezoid_integral_sql = """aggregate(sequence(1, size(weights) - 1), array(0D),
        (sums, n) -> array_append(sums, sums[n - 1] + (weights[n - 1] + weights[n]) / 2))"""
    schedules = schedules.selectExpr(
        "source AS scheduled", "CAST(weights AS array<double>)"
    )
    return (
        sources.join(schedules, F.expr("source <=> scheduled"), "left")
        .selectExpr("source", "source_size", f"{validated_weights_sql} AS weights")
        .withColumn("demand", F.expr(trapezoid_integral_sql))
        .withColumn("weight", F.expr("element_at(demand, -1) / (size(weights) - 1)"))
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count: its weight times a common scale, capped at its supply.

    The scale is found by water-filling. Sources are exhausted in order of supply per unit weight,
    and each gives a candidate scale by assuming that all earlier ones are exhausted. No candidate
    is too high, and that of the first unexhausted source is exact, so the maximum is used.
    """
    sources = stage(sources.withColumn("supply", F.col("source_size") * max_epochs))
    num_sources, total_words, total_weight = sources.agg(
        F.count("*"), F.sum("source_size"), F.sum("weight")
    ).first()
    ranked = with_running_aggregates(
        sources.filter("weight > 0").withColumn("dry_at", F.expr("supply / weight")),
        [],
        ["dry_at", "source"],
        row_count=num_sources,
        supplied=running_sum(F.col("supply")),
        weighed=running_sum(F.col("weight")),
    )
    remaining_words = volume * (total_words or 0) - F.expr("supplied - supply")
    remaining_weight = F.greatest(
        (total_weight or 0) - F.expr("weighed - weight"), "weight"
    )
    scale = ranked.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    target = F.least(F.col("supply").cast("double"), scale * F.col("weight"))
    return sources.select(
        "source", "source_size", "weights", "demand", target.alias("target")
    )


def _position(fraction: Column) -> Column:
    """Return the position at which a source's cumulative demand reaches `fraction` of its total."""
    weights = F.col("weights")
    demand = F.col("demand")
    target_demand = fraction * F.element_at(demand, -1)
    segment = (
        F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1
    )
    residual = target_demand - demand[segment]
    weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve weight * x + slope * x^2 / 2 = residual, in a form that also holds for zero slope.
    offset = (
        2
        * residual
        / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * residual, F.lit(0)))
        )
    )
    return (segment + offset) / (F.size(weights) - 1)
