"""Skew-resistant row numbers and running aggregates over groups of any size.

A plain window processes each group in one task, or the whole table if there are no partition keys.
This module range-partitions rows into similarly sized slices, using boundaries sampled from the
(group, order) sort key. The window runs within each slice, and results for a group that spans
several slices are combined using one partial aggregate per slice. An input with a small row count
uses a single slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from auditlake.session import SLICE_ROWS, task_count

MAX_SLICES = 16_384
SLICES_PER_SHUFFLE_PARTITION = 8
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding rows, with a function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = -1
    """The end of the window frame, as an offset from the current row."""


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum of a non-null `value` up to and including the current row."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: F.zeroifnull(acc) + x, last_row=0
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null `value` up to and including the current row."""
    return RunningAggregate(value, F.max, F.greatest, last_row=0)


def preceding_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null `value` over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def preceding_min(value: Column) -> RunningAggregate:
    """Return the minimum non-null `value` over the preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    row_count: int | None = None,
    slice_rows: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates` partitioned by `keys`, or over the whole table if `keys` is empty.

    `order_by` must be unique within a group; nulls sort first when ascending. `df` is scanned up
    to four times, three of them for only a few columns, so materialize it if it is expensive.
    Passing `row_count`, or an upper bound, saves one scan. `slice_rows` overrides `SLICE_ROWS`.
    """
    boundaries, boundary_count = _compute_slice_boundaries(
        df, [*keys, *order_by], row_count, slice_rows
    )
    sliced = _with_slice(df, [*keys, *order_by], boundaries, boundary_count)
    if boundary_count and not keys:
        # Hash partitioning so few values would put several slices in one task and leave others idle.
        sliced = sliced.repartitionById(boundary_count + 1, "_slice")
    direction = F.desc if descending else F.asc
    slice_window = Window.partitionBy("_slice", *keys).orderBy(
        *map(direction, order_by)
    )
    result = sliced.withColumns(
        {
            name: agg.aggregate(agg.value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
            )
            for name, agg in aggregates.items()
        }
    )
    if not boundary_count:
        return result.drop("_slice")

    spanning_groups = sliced.filter(_group_spans_slices(keys, boundaries)).groupBy(
        "_slice", *keys
    )
    partials = spanning_groups.agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_columns = [
        agg.aggregate(F.col(name)).over(prefix_window).alias(name)
        for name, agg in aggregates.items()
    ]
    join_key = F.struct("_slice", *keys)
    prefix_aggregates = partials.select(
        join_key.alias("_part"), F.struct(*prefix_columns).alias("_earlier")
    )
    combined_columns = {
        name: agg.combine(F.col("_earlier")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    # At most two groups cross a slice's boundaries, so MAX_SLICES bounds the broadcast size.
    return (
        result.join(F.broadcast(prefix_aggregates), join_key == F.col("_part"), "left")
        .withColumns(combined_columns)
        .drop("_slice", "_part", "_earlier")
    )


def collect_ordered_lists(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per `key`, with `value_column` collected into a list sorted by `order_by`.

    A large group is sorted per slice; only the final concatenation runs in a single task.
    """

    def collect_sorted(*sort_columns: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*sort_columns, value_column)))[
            value_column
        ]

    boundaries, boundary_count = _compute_slice_boundaries(
        df, [key, *order_by], row_count
    )
    if not boundary_count:
        return df.groupBy(key).agg(collect_sorted(*order_by).alias(value_column))
    sliced = _with_slice(df, [key, *order_by], boundaries, boundary_count)
    partial_lists = sliced.groupBy(key, "_slice").agg(
        collect_sorted(*order_by).alias(value_column)
    )
    return partial_lists.groupBy(key).agg(
        F.flatten(collect_sorted("_slice")).alias(value_column)
    )


def assign_ids(
    df: DataFrame, last_id: int, order_by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Assign consecutive `id` values ordered by `order_by`, starting at `last_id + 1`."""
    numbered = with_running_aggregates(
        df, [], order_by, row_count=row_count, _number=row_number()
    )
    return numbered.withColumn("id", F.col("_number") + last_id).drop("_number")


def requires_slicing(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` rows need multiple slices, and therefore multiple scans."""
    return row_count // SLICE_ROWS.value(spark) > 1


def get_max_id(df: DataFrame) -> int:
    """Return the maximum `id`, or 0 for an empty table."""
    return df.agg(F.max("id")).first()[0] or 0


def _sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build the row's sort key as a comparable struct that survives a JSON round trip."""
    dtypes = dict(df.dtypes)
    return F.struct(
        *(
            F.unix_micros(c).alias(c) if dtypes[c] == "timestamp" else F.col(c)
            for c in columns
        )
    )


def _compute_slice_boundaries(
    df: DataFrame,
    columns: Sequence[str],
    row_count: int | None,
    slice_rows: int | None = None,
) -> tuple[Column, int]:
    """Return the slice boundaries in ascending order, along with their count.

    The boundaries are embedded as a literal, so slicing is deterministic across task retries.
    """
    spark = df.sparkSession
    total_rows = df.count() if row_count is None else row_count
    slice_count = min(
        total_rows // (slice_rows or SLICE_ROWS.value(spark)),
        SLICES_PER_SHUFFLE_PARTITION * task_count(spark),
        MAX_SLICES,
    )
    sort_keys = df.select(_sort_key(df, columns).alias("position"))
    boundaries_json, boundary_count = "[]", 0
    if slice_count > 1:
        sample = sort_keys.sample(
            min(1.0, slice_count * SAMPLES_PER_SLICE / total_rows), seed=0
        )
        stride = min(SAMPLES_PER_SLICE, total_rows // slice_count)
        boundaries = F.filter(
            F.sort_array(F.collect_list("position")),
            lambda _, index: (index + 1) % stride == 0,
        )
        boundaries_json, boundary_count = sample.agg(
            F.to_json(boundaries), F.size(boundaries)
        ).first()
    schema = ArrayType(sort_keys.schema["position"].dataType)
    return F.from_json(F.lit(boundaries_json), schema), boundary_count


def _with_slice(
    df: DataFrame, columns: Sequence[str], boundaries: Column, boundary_count: int
) -> DataFrame:
    """Add `_slice`, the number of `boundaries` at or below the row's sort key, by binary search."""
    steps = ", ".join(
        str(2**power) for power in reversed(range(max(boundary_count.bit_length(), 1)))
    )
    step_sql = (
        "if(try_element_at(_points, found + step) <= _position, found + step, found)"
    )
    return (
        df.withColumns({"_points": boundaries, "_position": _sort_key(df, columns)})
        .withColumn(
            "_slice",
            F.expr(f"aggregate(array({steps}), 0, (found, step) -> {step_sql})"),
        )
        .drop("_points", "_position")
    )


def _group_spans_slices(keys: Sequence[str], boundaries: Column) -> Column:
    """Return whether either boundary of the row's slice falls within the row's group."""
    if not keys:
        return F.lit(True)
    spans_slices = F.lit(False)
    for boundary in (
        F.get(boundaries, F.col("_slice") - 1),
        F.get(boundaries, "_slice"),
    ):
        boundary_group = F.struct(*(boundary[key].alias(key) for key in keys))
        spans_slices |= boundary.isNotNull() & (boundary_group == F.struct(*keys))
    return spans_slices
