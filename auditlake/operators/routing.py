"""Route events to affected workspaces, matching subscriptions and the rules they trigger.

An event whose payload specifies a workspace affects only that workspace. Any other event is a
*notice*: it affects the workspaces in its region that list its framework. Both cases are encoded
in one join key, `address`. An event has one address, and a workspace has a direct address plus one
per framework, so matching is a single equi-join. Listeners (subscriptions and rules) are joined to
the addresses first, so a notice never fans out to a workspace that has no listener for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.json_values import extract_element_fields
from auditlake.functions.times import micros_between
from auditlake.operators.conditions import (
    ConditionPaths,
    with_parsed_payload,
    matches_predicates,
    build_event_profiles,
    with_predicates,
)
from auditlake.operators.filters import (
    active_workspaces,
    filter_time_range,
    filter_by_values,
)
from auditlake.operators.joins import (
    find_hot_keys,
    fan_out_join,
    forward_asof_join,
    range_join,
)
from auditlake.operators.lookups import EVENT_ORDER
from auditlake.operators.ordering import with_running_aggregates, row_number
from auditlake.operators.payloads import with_payload_fields
from auditlake.session import (
    run_concurrently,
    materialize,
    materialize_and_count,
    stage,
)
from auditlake.vocabulary import SPEC_TYPES

ADDRESS_FIELDS = ("workspace_id", "framework", "region")
ACTION_COLUMNS = ("action_position", "action_type", "action_platform")


def direct_address(workspace_id: Column) -> Column:
    return F.concat(F.lit("="), workspace_id)


def _notice_address(framework: Column, region: Column) -> Column:
    """Build a notice address, length-prefixed so ('AB', 'C') and ('A', 'BC') do not collide."""
    return F.concat(F.length(framework).cast("string"), F.lit(":"), framework, region)


def with_address(events: DataFrame) -> DataFrame:
    """Add `address` (null if the event cannot affect any workspace) and `is_direct`."""
    address = F.coalesce(
        direct_address(F.col("workspace_id")),
        _notice_address(F.col("framework"), F.col("region")),
    )
    return with_payload_fields(events, *ADDRESS_FIELDS).withColumns(
        {"address": address, "is_direct": F.isnotnull("workspace_id")}
    )


def with_routing_fields(
    events: DataFrame, paths: ConditionPaths, *extra_fields: str
) -> DataFrame:
    """Add the address columns, the fields at `paths` and standard `extra_fields` in one parse."""
    return paths.with_fields(
        with_address(with_parsed_payload(events, *ADDRESS_FIELDS, *extra_fields))
    )


def explode_workspace_addresses(workspaces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per workspace and `address` that routes to it."""
    notice_addresses = F.transform(
        "frameworks", lambda name: _notice_address(name, F.col("jurisdiction"))
    )
    addresses = F.array_union(
        F.array(direct_address(F.col("workspace_id"))), notice_addresses
    )
    return workspaces.select(
        F.explode(addresses).alias("address"), "workspace_id", *extra_cols
    ).filter("address IS NOT NULL")


def listeners_by_address(workspaces: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return the `listeners` of active workspaces, with one row per workspace address."""
    return listeners.join(
        explode_workspace_addresses(active_workspaces(workspaces)), "workspace_id"
    )


def match_workspaces(
    events: DataFrame, workspaces: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per event and affected active workspace, with the event's `extra_cols`."""
    match_kind_sql = "if(is_direct, 'direct', 'jurisdiction') AS match_kind"
    keyed_events = with_address(events).select(
        "address", "event_id", "is_direct", *extra_cols
    )
    targets = explode_workspace_addresses(active_workspaces(workspaces))
    matches = fan_out_join(keyed_events, targets, ["address"], by="workspace_id")
    return matches.selectExpr("event_id", "workspace_id", *extra_cols, match_kind_sql)


class _ListenerIndex:
    """Listeners keyed by address and staged once for joins against events."""

    def __init__(
        self,
        workspaces: DataFrame,
        listeners: DataFrame,
        keys: Sequence[str],
        listener_id_col: str,
    ):
        self._keys = ["address", *keys]
        self._listener_id = listener_id_col
        self._targets = stage(listeners_by_address(workspaces, listeners))
        self._paths, self._crowded = run_concurrently(
            listeners.sparkSession,
            lambda: ConditionPaths(self._targets, self._keys),
            lambda: find_hot_keys(self._targets, self._keys),
        )

    def hearing(self, events: DataFrame, *extra_cols: str) -> DataFrame:
        """Join events to the listeners whose keys and conditions they match."""
        keys, hot_keys = self._keys, self._crowded
        keyed_events = with_routing_fields(events, self._paths)
        keyed_events = keyed_events.select(
            "event_id", "paths", "fields", *keys, *extra_cols
        )
        columns = ["event_id", *extra_cols, *self._targets.columns]

        def match_per_event(df: DataFrame) -> DataFrame:
            return (
                df.join(with_predicates(self._targets), keys)
                .filter(matches_predicates())
                .select(columns)
            )

        if hot_keys is None:
            return match_per_event(keyed_events)
        keyed_events = materialize(keyed_events)
        hot_key_matches = self._by_profile(
            keyed_events.join(hot_keys, keys, "left_semi")
        ).select(columns)
        return match_per_event(keyed_events.join(hot_keys, keys, "left_anti")).union(
            hot_key_matches
        )

    def _by_profile(self, events: DataFrame) -> DataFrame:
        """Evaluate each distinct condition once per event profile, then join only the matches."""
        keys = self._keys
        condition_keys = [*self._keys, "conditions"]
        events, profiles = build_event_profiles(events, keys)
        targets = self._targets.join(self._crowded, keys, "left_semi")
        conditions = with_predicates(targets.select(condition_keys).distinct())
        matches = fan_out_join(profiles, conditions, keys, by="conditions").filter(
            matches_predicates()
        )
        matches = matches.select("profile", *condition_keys)
        matched_listeners = stage(
            fan_out_join(matches, targets, condition_keys, by=self._listener_id)
        )
        events = events.drop(*keys, "paths", "fields")
        return fan_out_join(
            events, matched_listeners, ["profile"], by=self._listener_id
        )


def enabled_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return enabled subscriptions with filters as `conditions`. A null filter matches all."""
    return subscriptions.filter("enabled").selectExpr(
        "id AS subscription_id",
        "workspace_id",
        "event_type",
        "platform",
        "coalesce(filters, '{}') AS conditions",
    )


class Router:
    """Enabled subscriptions of active workspaces, precomputed for reuse across micro-batches."""

    _KEYS = ("event_type", "platform")

    def __init__(self, workspaces: DataFrame, subscriptions: DataFrame):
        listeners = enabled_subscriptions(subscriptions)
        self._audience = _ListenerIndex(
            workspaces, listeners, self._KEYS, "subscription_id"
        )

    def route(self, events: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per event and affected workspace with a matching subscription."""
        routed = self._audience.hearing(events, *extra_cols)
        return routed.select(
            "event_id", "workspace_id", "subscription_id", *self._KEYS, *extra_cols
        )


def route_subscriptions(
    events: DataFrame, workspaces: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    return Router(workspaces, subscriptions).route(events)


def enabled_rules(rules: DataFrame, *extra_cols: str) -> DataFrame:
    return rules.filter("enabled").selectExpr(
        "id AS rule_id", "workspace_id", "event_type", "conditions", *extra_cols
    )


def rank_fired_rules(fired_rules: DataFrame) -> DataFrame:
    """Add `rule_rank` per event and workspace, by descending priority (nulls first), then id."""
    window = Window.partitionBy("event_id", "workspace_id").orderBy(
        F.desc_nulls_first("priority"), "rule_id"
    )
    return fired_rules.withColumn("rule_rank", F.row_number().over(window))


def evaluate_rules(
    events: DataFrame, workspaces: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per event and enabled rule it triggers, ranked in execution order."""
    listeners = enabled_rules(rules, "rule_name", "priority")
    fired_rules = _ListenerIndex(
        workspaces, listeners, ["event_type"], "rule_id"
    ).hearing(events)
    return rank_fired_rules(
        fired_rules.select(
            "event_id", "workspace_id", "rule_id", "rule_name", "priority"
        )
    )


def explode_actions(rules: DataFrame) -> DataFrame:
    """Explode `actions` into one row per element. Positions are 1-based and count every element."""
    elements = extract_element_fields("actions", ["type", "platform"])
    return (
        rules.select("*", F.posexplode(elements).alias("_index", "_action"))
        .selectExpr(
            "*",
            "_index + 1 AS action_position",
            "_action.type AS action_type",
            "_action.platform AS action_platform",
        )
        .drop("actions", "_index", "_action")
    )


def connected_platforms(integrations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the platforms on which each workspace can run actions."""
    return integrations.filter("enabled").selectExpr(
        "workspace_id", "platform AS action_platform", *extra_cols
    )


def _feasible_actions(rules: DataFrame, integrations: DataFrame) -> DataFrame:
    return explode_actions(enabled_rules(rules, "actions")).join(
        connected_platforms(integrations),
        ["workspace_id", "action_platform"],
        "left_semi",
    )


def plan_actions(
    events: DataFrame, workspaces: DataFrame, rules: DataFrame, integrations: DataFrame
) -> DataFrame:
    """Return one row per event, fired rule and action on a platform the workspace has connected."""
    listeners = _feasible_actions(rules, integrations)
    planned = _ListenerIndex(workspaces, listeners, ["event_type"], "rule_id").hearing(
        events
    )
    return planned.select("event_id", "workspace_id", "rule_id", *ACTION_COLUMNS)


class RuleEngine:
    """Enabled rules and their feasible actions, precomputed for reuse across micro-batches."""

    def __init__(
        self, workspaces: DataFrame, rules: DataFrame, integrations: DataFrame
    ):
        listeners = enabled_rules(rules, "priority")
        actions = _feasible_actions(rules, integrations).select(
            "rule_id", *ACTION_COLUMNS
        )
        self._audience, self._actions = run_concurrently(
            rules.sparkSession,
            lambda: _ListenerIndex(workspaces, listeners, ["event_type"], "rule_id"),
            lambda: stage(actions),
        )

    def ranked_actions(self, events: DataFrame) -> DataFrame:
        """Return `plan_actions` rows ranked among all fired rules, even those without actions."""
        return (
            rank_fired_rules(self._audience.hearing(events))
            .join(self._actions, "rule_id")
            .select("event_id", "workspace_id", "rule_id", "rule_rank", *ACTION_COLUMNS)
        )


def unsynced_events(
    events: DataFrame,
    workspaces: DataFrame,
    integrations: DataFrame,
    until: datetime | None = None,
) -> DataFrame:
    """Return one row per enabled integration and event on its platform after its `last_sync`.

    The event must affect the integration's workspace. `until` is an optional inclusive upper bound.
    """
    if until is not None:
        events = filter_time_range(events, None, until + timedelta(microseconds=1))
    watermarks = integrations.filter("enabled").selectExpr(
        "id AS integration_id",
        "workspace_id",
        "platform",
        "timestamp_micros(unix_micros(last_sync) + 1) AS due_from",
        "CAST(NULL AS TIMESTAMP_LTZ) AS due_to",
    )
    keys = ["address", "platform"]
    keyed_events = with_address(events).select(*keys, *EVENT_ORDER, "event_id")
    ranges = listeners_by_address(workspaces, watermarks)
    unsynced = range_join(
        ranges, keyed_events, keys, ("due_from", "due_to"), EVENT_ORDER
    )
    return unsynced.select(
        "integration_id", "event_id", "workspace_id", "platform", *EVENT_ORDER
    )


def pending_sync(
    events: DataFrame, workspaces: DataFrame, integrations: DataFrame
) -> DataFrame:
    """Return each enabled integration's queue of unsynced events, numbered oldest first."""
    unsynced, row_count = materialize_and_count(
        unsynced_events(events, workspaces, integrations)
    )
    queued = with_running_aggregates(
        unsynced,
        ["integration_id"],
        EVENT_ORDER,
        row_count=row_count,
        queue_position=row_number(),
    )
    return queued.drop("id")


def spec_regeneration_status(events: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Find the next spec event, if any, for each regulatory update and affected workspace."""
    updates = filter_by_values(events, event_type="RegulatoryUpdate")
    affected = match_workspaces(updates, workspaces, "timestamp").selectExpr(
        "event_id", "workspace_id", "timestamp AS announced_at"
    )
    specs = with_payload_fields(
        filter_by_values(events, event_type=SPEC_TYPES), "workspace_id"
    ).select("workspace_id", *EVENT_ORDER, "event_id")
    return forward_asof_join(
        affected, specs, ["workspace_id"], "announced_at", EVENT_ORDER
    ).select(
        "event_id",
        "workspace_id",
        "announced_at",
        F.col("next.event_id").alias("spec_event_id"),
        F.col("next.timestamp").alias("regenerated_at"),
        micros_between("announced_at", "next.timestamp").alias("delay_micros"),
        F.isnull("next").alias("is_stale"),
    )
