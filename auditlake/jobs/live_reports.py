"""Reports that query the audit log in place while a consumer is writing to it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.times import timestamp_literal, utc_now
from auditlake.jobs.derived import POSTINGS_TABLE, get_watermark
from auditlake.operators import lookups, reports, search
from auditlake.operators.filters import filter_by_values, filter_last_days
from auditlake.operators.joins import (
    fan_out_join,
    numbered_range_join,
    range_join,
    bloom_filter,
    bloom_filter_any,
)
from auditlake.operators.lookups import EVENT_ORDER, REQUEST_BOUNDS
from auditlake.operators.ordering import with_running_aggregates, row_number
from auditlake.schemas import AUDIT_EVENTS
from auditlake.session import materialize_and_count, stage, stage_and_aggregate
from auditlake.sources import audit_log, catalog
from auditlake.sources.store import Snapshot

RECENT_DAYS = 7

_LISTING_COLUMNS = ("event_type", "timestamp", "workspace_id", "framework", "severity")
_TRAIL_KEYS = {"correlation": "correlation_id", "user": "user_id"}
_NULL_TIMESTAMP_MICROS = -(2**62)

_HOT_KEY_MIN_REQUESTS = 3
"""Request count at which pre-ranking a trail shuffles less data. Does not affect results."""


@dataclass(frozen=True)
class LiveLog:
    """The audit log at the store snapshot `state`. Without `now`, reports use the current time.

    Appended events are partitioned by day and stored with their standard payload fields, so
    reports read only the partitions they need and do not parse those payloads.
    """

    state: Snapshot
    now: datetime | None = None

    def recent_events(self) -> DataFrame:
        return reports.recent_events(
            self._described(), self.now or utc_now(), RECENT_DAYS
        )

    def latest_events(self) -> DataFrame:
        return reports.latest_events(audit_log.read(self.state))

    def event_statistics(self) -> DataFrame:
        return reports.event_statistics(audit_log.read(self.state))

    def events_by_id(self, requests: DataFrame) -> DataFrame:
        return lookups.events_by_id(requests, audit_log.read(self.state))

    def correlation_trail(self, requests: DataFrame) -> DataFrame:
        return lookups.correlation_trail(requests, audit_log.read(self.state))

    def user_trail(self, requests: DataFrame) -> DataFrame:
        return lookups.user_trail(requests, self._described())

    def search(self, searches: DataFrame) -> DataFrame:
        """Run the word searches against the text index. Only unindexed events are scanned."""
        snapshot = self.state
        searches = filter_by_values(searches, search_mode="words")
        watermark = get_watermark(snapshot, POSTINGS_TABLE)
        results = (
            []
            if watermark is None
            else [search.search_index(searches, snapshot.read(POSTINGS_TABLE))]
        )
        if watermark is None or watermark < audit_log.last_id(snapshot):
            unindexed = audit_log.read(snapshot).filter(
                "true" if watermark is None else f"id > {watermark}"
            )
            results.append(
                search.search_events(searches, unindexed).drop(
                    "event_type", "timestamp"
                )
            )
        return reduce(DataFrame.unionByName, results)

    def listings(self, requests: DataFrame, searches: DataFrame) -> DataFrame:
        """List recent events, requested trails and word search hits, each ranked newest first."""
        now = self.now or utc_now()
        log = self._described()
        trail_requests, hot_request_count = stage_and_aggregate(
            _get_trail_requests(requests), "count_if(is_popular)"
        )
        cold_requests = trail_requests.filter("NOT is_popular")
        correlation_requests = lookups.filter_requests_by_kind(
            cold_requests, "correlation", "correlation_id"
        )
        user_requests = lookups.filter_requests_by_kind(
            cold_requests, "user", "user_id"
        )
        with search.term_pushdown_settings(self.state.spark):
            hits = stage(
                self.search(searches).selectExpr("search_id AS request_id", "event_id")
            )
        events = stage(_prefilter_report_events(log, trail_requests, hits))
        correlation_events = _prefilter_by_key(
            events,
            _get_requested_keys(cold_requests, "correlation_id"),
            "correlation_id",
        )
        user_events = _prefilter_by_key(
            events, _get_requested_keys(cold_requests, "user_id"), "user_id"
        )
        events_by_report = {
            "recent": filter_last_days(log, now, RECENT_DAYS).selectExpr(
                "*", "0L AS request_id"
            ),
            "correlation": fan_out_join(
                correlation_events,
                correlation_requests,
                ["correlation_id"],
                by="request_id",
            ),
            "user": range_join(
                user_requests, user_events, ["user_id"], REQUEST_BOUNDS, EVENT_ORDER
            ),
            "search": hits.join(
                _prefilter_by_key(events, hits, "event_id"), "event_id"
            ),
        }
        report_dfs = (
            df.select(
                F.lit(name).alias("report"), "request_id", "event_id", *_LISTING_COLUMNS
            )
            for name, df in events_by_report.items()
        )
        combined, count = materialize_and_count(reduce(DataFrame.union, report_dfs))
        partition_by = ["report", "request_id"]
        order_by = ["timestamp", "event_id"]
        ranked = with_running_aggregates(
            combined,
            partition_by,
            order_by,
            descending=True,
            row_count=count,
            recency_rank=row_number(),
        )
        if hot_request_count:
            hot_trails = _rank_trail_events(trail_requests.filter("is_popular"), events)
            ranked = ranked.union(hot_trails.select(ranked.columns))
        as_of = timestamp_literal(now).alias("as_of")
        return ranked.select(
            as_of, *partition_by, "event_id", "recency_rank", *_LISTING_COLUMNS
        )

    def register_views(self) -> None:
        """Register `audit_events`, `event_statistics` and `recent_events` as temporary views.

        This triggers no Spark job. Call it after each consumer batch to keep the views current.
        """
        spark = self.state.spark
        now_sql = catalog.current_time_sql(self.now)
        log = audit_log.read(self.state).select(AUDIT_EVENTS.columns)
        log.createOrReplaceTempView(AUDIT_EVENTS.name)
        self.event_statistics().createOrReplaceTempView("event_statistics")
        first_day = (
            f"date_from_unix_date({catalog.FIRST_RECENT_DAY.format(now=now_sql)})"
        )
        recent_days = self._described().filter(f"event_date >= {first_day}")
        query = catalog.RECENT_EVENTS_VIEW.format(
            now=now_sql, recent_days="TABLE {days}"
        )
        spark.sql(query, days=recent_days).createOrReplaceTempView("recent_events")

    def _described(self) -> DataFrame:
        return audit_log.read(self.state, payload_fields=True)


def _prefilter_report_events(
    log: DataFrame, requests: DataFrame, hits: DataFrame
) -> DataFrame:
    """Bloom-filter `log` to the requested trails and search `hits`. False positives may remain.

    A single scan serves all those listings, and only the remaining events' payloads are parsed.
    """
    keys_by_column = {
        key: _get_requested_keys(requests, key) for key in _TRAIL_KEYS.values()
    } | {"event_id": hits}
    return bloom_filter_any(log, keys_by_column).select(
        *keys_by_column, "id", *_LISTING_COLUMNS
    )


def _get_requested_keys(requests: DataFrame, key: str) -> DataFrame:
    """Return all lookup values as column `key`, so both trail kinds can share one Bloom filter."""
    return requests.select(F.col("lookup_value").alias(key))


def _prefilter_by_key(
    events: DataFrame, requested_keys: DataFrame, key: str
) -> DataFrame:
    """Bloom-filter `events` on `key` and select the listing columns. False positives may remain."""
    return bloom_filter(events, requested_keys, key).select(
        *dict.fromkeys([key, "id", "event_id", *_LISTING_COLUMNS])
    )


def _get_trail_requests(requests: DataFrame) -> DataFrame:
    """Return the trail requests, with `is_popular` flagging the hot keys to pre-rank.

    Requests that share an id are never flagged, since their trails form a single listing.
    """
    requests_per_trail, requests_per_id = (
        F.count("*").over(Window.partitionBy("lookup_kind", column))
        for column in ("lookup_value", "request_id")
    )
    trail_requests = requests.filter(
        F.col("lookup_kind").isin(*_TRAIL_KEYS) & F.isnotnull("lookup_value")
    )
    return trail_requests.withColumn(
        "is_popular",
        (requests_per_trail >= _HOT_KEY_MIN_REQUESTS) & (requests_per_id == 1),
    )


def _rank_trail_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events for each request, with their `recency_rank`.

    Each trail is sorted once, before it fans out to its requests. The resulting rows can far
    outnumber those in the log, and are neither materialized nor shuffled.
    """
    request_dfs, event_dfs = [], []
    for report, key in _TRAIL_KEYS.items():
        report_requests = lookups.filter_requests_by_kind(requests, report, key)
        trail_columns = (F.lit(report).alias("report"), F.col(key).alias("trail"))
        request_dfs.append(
            report_requests.select(*trail_columns, "request_id", *REQUEST_BOUNDS)
        )
        event_dfs.append(
            _prefilter_by_key(events, _get_requested_keys(requests, key), key).select(
                *trail_columns, "event_id", *_LISTING_COLUMNS
            )
        )
    # Events with a null timestamp sort as the oldest and match only unbounded requests.
    null_sentinel, min_timestamp = (
        F.timestamp_micros(F.lit(_NULL_TIMESTAMP_MICROS + offset)) for offset in (0, 1)
    )
    trail_events = reduce(DataFrame.union, event_dfs).withColumn(
        "listed_at", F.coalesce("timestamp", null_sentinel)
    )
    is_bounded = F.expr("report = 'user' AND coalesce(from_time, to_time) IS NOT NULL")
    bounds = {
        "since": F.when(is_bounded, F.coalesce("from_time", min_timestamp)),
        "until": F.when(is_bounded, F.col("to_time")),
    }
    ranges = reduce(DataFrame.union, request_dfs).withColumns(bounds)
    order_by = ("listed_at", "event_id")
    return numbered_range_join(
        ranges,
        trail_events,
        ["report", "trail"],
        tuple(bounds),
        order_by,
        descending=True,
    ).withColumnRenamed("range_position", "recency_rank")
