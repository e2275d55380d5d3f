"""Field extraction, profiling and normalization for JSON event payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.canonical_json import (
    canonicalize_json,
    canonicalize_via_variant,
    is_variant_safe,
)
from auditlake.functions.json_numbers import (
    number_tag_sql,
    unwrap_numbers,
    wrap_numbers,
)
from auditlake.functions.json_values import (
    json_type,
    variant_to_map,
    with_column_computed_once,
    with_fields,
)
from auditlake.operators.joins import join_lookup, split_possible_duplicates
from auditlake.session import materialize, materialize_and_count
from auditlake.vocabulary import PAYLOAD_FIELDS


def with_payload_fields(events: DataFrame, *names: str, **paths: str) -> DataFrame:
    """Add payload fields as columns, parsing each payload once.

    A name is `workspace_id`, `framework`, `region`, `severity` or a top-level key; other fields
    are given as `column="dotted.path"`. A managed log stores the first four as columns, which are
    reused so that filters on them are pushed down to the Parquet scan.
    """
    requested_fields = {name: PAYLOAD_FIELDS.get(name, name) for name in names} | paths
    missing_fields = {
        name: path
        for name, path in requested_fields.items()
        if name not in events.columns
    }
    return with_fields(events, "event_data", missing_fields)


def extract_payload_fields(events: DataFrame) -> DataFrame:
    """Extract each event's workspace, framework, region and severity."""
    return with_payload_fields(events, *PAYLOAD_FIELDS).select(
        "event_id", *PAYLOAD_FIELDS
    )


def extract_payload_object(events: DataFrame, key: str) -> DataFrame:
    """Extract a top-level `key` as a JSON string, with its JSON type and, for an object, its keys.

    A missing key yields SQL nulls, whereas a JSON null yields the string `null`.
    """
    value = F.col("value")
    json_text = F.col(f"{key}_json")
    members = variant_to_map(
        F.try_parse_json(F.expr(wrap_numbers("event_data", "tag")))
    )
    tagged = events.withColumn("tag", F.expr(number_tag_sql("event_data")))
    return with_column_computed_once(tagged, "value", members[key]).select(
        "event_id",
        F.expr(unwrap_numbers("to_json(value)", "tag")).alias(f"{key}_json"),
        F.when(json_text.rlike(r"^[-\d]"), "number")
        .otherwise(json_type(value))
        .alias("json_kind"),
        F.sort_array(F.map_keys(variant_to_map(value))).alias("member_names"),
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Count occurrences of each top-level key and JSON type per event type and version."""
    group_keys = ["event_type", "event_version"]
    members = events.select(
        *group_keys,
        "created_at",
        F.explode(variant_to_map(F.try_parse_json("event_data"))).alias(
            "member_name", "value"
        ),
    )
    key_stats = members.groupBy(
        *group_keys, "member_name", json_type(F.col("value")).alias("json_kind")
    ).agg(
        F.count("*").alias("event_count"),
        F.min("created_at").alias("first_seen_at"),
        F.max("created_at").alias("last_seen_at"),
    )
    return join_lookup(
        key_stats, events.groupBy(group_keys).count(), group_keys, "inner"
    ).selectExpr(
        *group_keys,
        "member_name",
        "json_kind",
        "event_count",
        "event_count / count AS event_share",
        "first_seen_at",
        "last_seen_at",
    )


def normalize_payloads(df: DataFrame, source_column: str) -> DataFrame:
    """Replace `source_column` with canonical JSON in `normalized_text`, and count equal payloads.

    Only possible duplicates are shuffled for counting.
    """
    json_text = F.col("normalized_text")
    normalized, fallback_count = materialize_and_count(
        df.withColumnRenamed(source_column, "normalized_text")
        .withColumn("_is_done", is_variant_safe(json_text))
        .withColumn(
            "normalized_text",
            F.when(F.col("_is_done"), canonicalize_via_variant(json_text)).otherwise(
                json_text
            ),
        ),
        "NOT _is_done",
    )
    if fallback_count:
        fallback_rows = normalized.filter("NOT _is_done").withColumn(
            "normalized_text", canonicalize_json(json_text)
        )
        normalized = normalized.filter("_is_done").union(materialize(fallback_rows))
    unique, possible_duplicates = split_possible_duplicates(
        normalized.drop("_is_done"), ["normalized_text"]
    )
    possible_duplicates = materialize(
        possible_duplicates.withColumn("_digest", F.sha2(json_text, 256))
    )
    duplicate_counts = (
        possible_duplicates.groupBy("_digest").count().filter("count > 1")
    )
    return (
        unique.unionByName(
            join_lookup(possible_duplicates, duplicate_counts, ["_digest"], "left"),
            allowMissingColumns=True,
        )
        .withColumn("member_count", F.size(F.json_object_keys(json_text)))
        .withColumn("equal_messages", F.coalesce("count", F.lit(1)))
        .drop("_digest", "count")
    )
