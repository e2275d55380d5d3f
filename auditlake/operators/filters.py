"""Filters for events and configuration rows, written to allow Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import as_utc, timestamp_literal
from auditlake.operators.constraints import names_matching
from auditlake.operators.payloads import with_payload_fields
from auditlake.vocabulary import HANDLED_TYPES, PAYLOAD_FIELDS


def _matches(criteria: Mapping[str, object]) -> Column:
    predicates = [
        F.col(name).isin(
            list(value) if isinstance(value, (list, tuple, set)) else [value]
        )
        for name, value in criteria.items()
        if value is not None
    ]
    return reduce(and_, predicates) if predicates else F.lit(True)


def filter_by_values(rows: DataFrame, **criteria: object) -> DataFrame:
    """Keep rows where each column matches its value or list of values. `None` matches anything."""
    return rows.filter(_matches(criteria))


def filter_by_selections(
    rows: DataFrame, **selections: Mapping[str, object]
) -> DataFrame:
    """Apply named `filter_by_values` criteria in one scan, with a row per matching `selection`."""
    predicates = {name: _matches(criteria) for name, criteria in selections.items()}
    matched = rows.filter(reduce(or_, predicates.values()))
    return matched.withColumn("selection", F.explode(names_matching(predicates)))


def filter_events(events: DataFrame, **criteria: object) -> DataFrame:
    """Add the four standard payload fields to events, then apply `filter_by_values`."""
    return filter_by_values(with_payload_fields(events, *PAYLOAD_FIELDS), **criteria)


def registered_events(
    events: DataFrame, types: Sequence[str] = HANDLED_TYPES
) -> DataFrame:
    """Return events whose type has a handler."""
    return filter_by_values(events, event_type=list(types))


def filter_time_range(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return events from `start` (inclusive) to `end` (exclusive). `None` means unbounded.

    Spark cannot prune date partitions from a timestamp, so `event_date` is filtered too if present.
    """
    has_event_date = "event_date" in events.columns
    if start is not None:
        events = events.filter(F.col("timestamp") >= timestamp_literal(start))
        events = (
            events.filter(F.col("event_date") >= as_utc(start).date())
            if has_event_date
            else events
        )
    if end is not None:
        events = events.filter(F.col("timestamp") < timestamp_literal(end))
        events = (
            events.filter(F.col("event_date") <= as_utc(end).date())
            if has_event_date
            else events
        )
    return events


def filter_last_days(events: DataFrame, now: datetime, days: int) -> DataFrame:
    """Return events from the last `days` days. With no upper bound, future events are included."""
    return filter_time_range(events, as_utc(now) - timedelta(days=days), None)


def active_workspaces(workspaces: DataFrame) -> DataFrame:
    return workspaces.filter("active")


def workspaces_with_frameworks(
    workspaces: DataFrame,
    frameworks: Sequence[str],
    mode: Literal["any", "all"] = "any",
) -> DataFrame:
    """Keep workspaces with any or all `frameworks`, adding `matched_frameworks` and `has_all`."""
    if mode not in ("any", "all"):
        raise ValueError(f"mode must be 'any' or 'all', not {mode!r}")
    requested = sorted(set(frameworks))
    matched = F.array_intersect(F.lit(requested).cast("array<string>"), "frameworks")
    return (
        workspaces.withColumn("matched_frameworks", matched)
        .withColumn("has_all", F.size("matched_frameworks") == len(requested))
        .filter("has_all" if mode == "all" else "size(matched_frameworks) > 0")
    )
