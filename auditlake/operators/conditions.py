"""Subscription filters and rule conditions.

Both are JSON objects that map dotted payload paths to allowed strings, such as
`{"risk_context.change_severity": ["HIGH", "CRITICAL"]}`. An event matches if every member is an
array containing that field's string value. `{}` always matches; any other shape never does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_values import (
    variant_to_array,
    field_at,
    variant_to_map,
    string_of,
    with_column_computed_once,
    with_json_members,
)
from auditlake.operators.joins import join_lookup
from auditlake.session import stage_and_aggregate
from auditlake.vocabulary import PAYLOAD_FIELDS

_KEY_BUCKETS = 2**16


def with_parsed_payload(events: DataFrame, *field_names: str) -> DataFrame:
    """Parse each payload once for `ConditionPaths`, and add the requested standard fields."""
    missing = [name for name in field_names if name not in events.columns]
    fields_sql = ", ".join(
        f"{field_at(repr(PAYLOAD_FIELDS[name]))} AS {name}" for name in missing
    )
    events = with_json_members(events, "event_data")
    return (
        events.selectExpr("*", f"inline(array(struct({fields_sql})))")
        if missing
        else events
    )


class ConditionPaths:
    """The payload paths referenced by the `conditions` of `listeners`, grouped by `keys`.

    Only the paths used by an event's own listeners are extracted, so one workspace's conditions
    cannot affect another workspace's results or the number of fields extracted for it.
    """

    def __init__(self, listeners: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        referenced_paths = listeners.select(
            *keys, F.explode(F.json_object_keys("conditions")).alias("path")
        )
        # Collect only the hash buckets of top-level keys, which are bounded by `_KEY_BUCKETS`.
        buckets_sql = "collect_set({})".format(_bucket("substring_index(path, '.', 1)"))
        self._named, self._buckets = stage_and_aggregate(
            referenced_paths.distinct(), buckets_sql
        )

    def with_fields(self, events: DataFrame) -> DataFrame:
        """Add the `paths` referenced by each event's listeners, and their values as `fields`.

        `events` must come from `with_parsed_payload`. Unreferenced payload members, such as long
        text values, are pruned before any shuffle.
        """
        buckets = ", ".join(map(str, sorted(self._buckets) or [-1]))
        referenced_members = F.expr(
            f"filter(members, member -> {_bucket('member.key')} IN ({buckets}))"
        )
        sorted_paths = F.sort_array(F.collect_list("path")).alias("paths")
        paths_by_key = self._named.groupBy(self._keys).agg(sorted_paths)
        joined = join_lookup(
            events.withColumn("members", referenced_members),
            paths_by_key,
            self._keys,
            "left",
        )
        fields = F.expr(f"transform(paths, path -> {field_at('path')})")
        return with_column_computed_once(joined, "fields", fields).drop(
            "members", "tag"
        )


def with_predicates(listeners: DataFrame) -> DataFrame:
    """Parse `conditions` into `tests`, an array of predicates with `path` and `allowed` fields."""

    def to_predicate(member: Column) -> Column:
        allowed = F.transform(variant_to_array(member["value"]), string_of)
        return F.struct(member["key"].alias("path"), allowed.alias("allowed"))

    members = F.map_entries(variant_to_map(F.try_parse_json("conditions")))
    return with_column_computed_once(
        listeners, "tests", F.transform(members, to_predicate)
    )


def matches_predicates() -> Column:
    """Return whether a joined row's `fields` satisfy every predicate in `tests`; never null."""
    field_sql = "get(fields, int(array_position(paths, test.path)) - 1)"
    return F.expr(
        f"forall(tests, test -> array_contains(test.allowed, {field_sql}) IS TRUE) IS TRUE"
    )


def build_event_profiles(
    events: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the events with a `profile` digest column, and the distinct profiles.

    Events with equal `keys` and `fields` share a profile and match exactly the same conditions.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*keys, "fields")), 256))
    events = events.withColumn("profile", digest)
    return events, events.select("profile", *keys, "paths", "fields").distinct()


def _bucket(key: str) -> str:
    return f"pmod(hash({key}), {_KEY_BUCKETS})"
