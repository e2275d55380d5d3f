"""Configuration coverage reports: unused rules, unrouted events and uncovered workspaces.

These reports return one row per rule or per event, so they must avoid an intermediate join of
every event with every listener. Events with identical condition inputs share a *profile*.
Conditions are evaluated once per profile, and the result is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.conditions import (
    ConditionPaths,
    matches_predicates,
    build_event_profiles,
    with_predicates,
)
from auditlake.operators.filters import active_workspaces, filter_by_values
from auditlake.operators.joins import fan_out_join, join_lookup
from auditlake.operators.routing import (
    explode_workspace_addresses,
    direct_address,
    enabled_rules,
    with_routing_fields,
    listeners_by_address,
    enabled_subscriptions,
)
from auditlake.session import materialize

_ROUTING_KEYS = ["address", "event_type", "platform"]


def rule_usage(events: DataFrame, workspaces: DataFrame, rules: DataFrame) -> DataFrame:
    """Backtest every rule, enabled or not, counting its candidate and matching events."""
    join_keys = ["address", "event_type"]
    listeners = materialize(
        listeners_by_address(
            workspaces, rules.select("id", "workspace_id", "event_type", "conditions")
        )
    )
    profiles = (
        with_routing_fields(events, ConditionPaths(listeners, join_keys))
        .groupBy(*join_keys, "paths", "fields")
        .agg(
            F.count("*").alias("events"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )
    condition_keys = [*join_keys, "conditions"]
    distinct_conditions = with_predicates(listeners.select(condition_keys).distinct())
    condition_stats = (
        fan_out_join(profiles, distinct_conditions, join_keys, by="conditions")
        .withColumn("passes", matches_predicates())
        .groupBy(condition_keys)
        .agg(
            F.sum("events").alias("candidates"),
            F.expr("sum(events) FILTER (WHERE passes)").alias("matches"),
            F.expr("min(first_at) FILTER (WHERE passes)").alias("first_at"),
            F.expr("max(last_at) FILTER (WHERE passes)").alias("last_at"),
        )
    )
    usage = (
        join_lookup(listeners, condition_stats, condition_keys, "inner")
        .groupBy("id")
        .agg(
            F.sum("candidates").alias("candidate_events"),
            F.sum("matches").alias("matching_events"),
            F.min("first_at").alias("first_match_at"),
            F.max("last_at").alias("last_match_at"),
        )
    )
    return (
        rules.select("id", "workspace_id", "enabled")
        .join(usage, "id", "left")
        .fillna(0, ["candidate_events", "matching_events"])
        .withColumnRenamed("id", "rule_id")
    )


def unrouted_events(
    events: DataFrame, workspaces: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return events that reach no subscriber, with the first routing step that dropped each.

    A direct event joins to at most one subscription, so only notices need profiles.
    """
    listeners = enabled_subscriptions(subscriptions)
    addressed_listeners = materialize(listeners_by_address(workspaces, listeners))
    columns = ["event_id", *_ROUTING_KEYS, "is_direct"]
    parsed = with_routing_fields(
        events, ConditionPaths(addressed_listeners, _ROUTING_KEYS)
    )
    parsed = materialize(parsed.select(*columns, "paths", "fields"))

    direct_listeners = with_predicates(listeners).withColumn(
        "address", direct_address(F.col("workspace_id"))
    )
    passes_filter = F.when(F.isnotnull("subscription_id"), matches_predicates()).alias(
        "passes"
    )
    direct = (
        parsed.filter("is_direct")
        .join(direct_listeners, _ROUTING_KEYS, "left")
        .select(*columns, passes_filter)
    )

    notices, profiles = build_event_profiles(
        parsed.filter("NOT is_direct"), _ROUTING_KEYS
    )
    filters = materialize(
        addressed_listeners.filter(
            F.col("address") != direct_address(F.col("workspace_id"))
        )
        .select(*_ROUTING_KEYS, "conditions")
        .distinct()
    )
    profile_matches = (
        fan_out_join(profiles, with_predicates(filters), _ROUTING_KEYS, by="conditions")
        .groupBy("profile")
        .agg(F.max(matches_predicates()).alias("passes"))
    )
    notices = join_lookup(notices, profile_matches, ["profile"], "left").select(
        *columns, "passes"
    )

    address_status = (
        explode_workspace_addresses(workspaces, "active")
        .groupBy("address")
        .agg(F.max("active").alias("active"))
    )
    reason = """CASE WHEN is_direct AND active IS NULL THEN 'unknown_workspace'
                     WHEN is_direct AND NOT active THEN 'inactive_workspace'
                     WHEN address IS NULL THEN 'no_scope'
                     WHEN active IS NOT TRUE THEN 'no_workspace'
                     WHEN passes IS NULL THEN 'no_subscription'
                     WHEN NOT passes THEN 'filtered' END AS reason"""
    return (
        join_lookup(direct.union(notices), address_status, ["address"], "left")
        .selectExpr("event_id", "event_type", "platform", reason)
        .filter("reason IS NOT NULL")
    )


def regulatory_impact(
    events: DataFrame, workspaces: DataFrame, subscriptions: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count the affected, notified, reacting and uncovered workspaces per regulatory update."""
    update_filter = {"event_type": "RegulatoryUpdate"}
    # Rules are listeners with a null platform, so they match updates from any platform.
    listeners = (
        enabled_subscriptions(filter_by_values(subscriptions, **update_filter))
        .unionByName(
            enabled_rules(filter_by_values(rules, **update_filter)),
            allowMissingColumns=True,
        )
        .selectExpr("workspace_id", "platform AS wanted_platform", "conditions")
    )
    targets = materialize(listeners_by_address(workspaces, with_predicates(listeners)))
    detail_cols = ("framework", "region", "severity")
    paths = ConditionPaths(targets, ["address"])
    parsed = with_routing_fields(
        filter_by_values(events, **update_filter), paths, "severity"
    )
    parsed = materialize(
        parsed.select("event_id", *_ROUTING_KEYS, "paths", "fields", *detail_cols)
    )
    updates, profiles = build_event_profiles(parsed, _ROUTING_KEYS)
    coverage_counts = (
        fan_out_join(profiles, targets, ["address"], by="workspace_id")
        .filter(
            F.expr("wanted_platform IS NULL OR wanted_platform = platform")
            & matches_predicates()
        )
        .groupBy("profile", "workspace_id")
        .agg(
            F.max(F.isnotnull("wanted_platform")).alias("is_notified"),
            F.max(F.isnull("wanted_platform")).alias("reacts"),
        )
        .groupBy("profile")
        .agg(
            F.count_if("is_notified").alias("notified_workspaces"),
            F.count_if("reacts").alias("reacting_workspaces"),
            F.count("*").alias("covered"),
        )
    )
    affected_counts = (
        explode_workspace_addresses(active_workspaces(workspaces), "user_id")
        .groupBy("address")
        .agg(
            F.count("*").alias("affected_workspaces"),
            F.count_distinct("user_id").alias("affected_owners"),
        )
    )
    count_cols = [
        "affected_workspaces",
        "affected_owners",
        "notified_workspaces",
        "reacting_workspaces",
    ]
    updates_with_counts = join_lookup(updates, affected_counts, ["address"], "left")
    return (
        join_lookup(updates_with_counts, coverage_counts, ["profile"], "left")
        .fillna(0, [*count_cols, "covered"])
        .selectExpr(
            "event_id",
            *detail_cols,
            *count_cols,
            "affected_workspaces - covered AS uncovered_workspaces",
        )
    )
