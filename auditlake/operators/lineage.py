"""Lineage of workflow runs that trigger one another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.joins import join_lookup
from auditlake.operators.workflows import with_trigger
from auditlake.session import materialize, materialize_and_count


def workflow_lineage(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's parent, root, depth and chain size.

    A run's parent is the other run to which its trigger event belongs. `in_loop` flags runs whose
    ancestry contains a cycle and therefore has no root.
    """
    runs = materialize(_with_parents(history, events))
    rooted_runs = _compute_roots_and_depths(runs)
    chains = (
        rooted_runs.groupBy("root_workflow_id")
        .agg(F.count("*").alias("chain_size"))
        .join(
            runs.filter("parent_workflow_id IS NULL").selectExpr(
                "workflow_id AS root_workflow_id", "trigger_type AS root_trigger_type"
            ),
            "root_workflow_id",
        )
    )
    lineage = join_lookup(rooted_runs, chains, ["root_workflow_id"], "inner")
    return runs.join(lineage, "workflow_id", "left").selectExpr(
        "workflow_id",
        "parent_workflow_id",
        "root_workflow_id",
        "int(depth) AS depth",
        "root_trigger_type",
        "chain_size",
        "root_workflow_id IS NULL AS in_loop",
    )


def _with_parents(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return each run's parent workflow id and trigger type.

    A run with no trigger correlation id joins on its own id to avoid skew from null join keys.
    """
    triggered_runs = with_trigger(
        history, events, "event_type", "correlation_id"
    ).selectExpr(
        "workflow_id",
        "trigger.event_type AS trigger_type",
        "coalesce(trigger.correlation_id, workflow_id) AS cause",
    )
    known_ids = history.selectExpr("workflow_id AS recorded")
    return triggered_runs.join(
        known_ids, F.expr("cause = recorded"), "left"
    ).selectExpr(
        "workflow_id",
        "nullif(recorded, workflow_id) AS parent_workflow_id",
        "trigger_type",
    )


def _compute_roots_and_depths(runs: DataFrame) -> DataFrame:
    """Compute the root and depth of every run that has a root, using pointer jumping.

    Each iteration moves a run's pointer to its ancestor's ancestor, so a chain of depth d takes
    about log2(d) iterations. Roots have no row in the pointer table, so an unmatched pointer has
    reached its root. Chains have a run at every depth, so once an iteration resolves no new runs,
    all remaining runs must lead into cycles.
    """
    roots = runs.filter("parent_workflow_id IS NULL").selectExpr(
        "workflow_id", "workflow_id AS ancestor", "0L AS depth"
    )
    unresolved = runs.filter("parent_workflow_id IS NOT NULL").selectExpr(
        "workflow_id", "parent_workflow_id AS ancestor", "1L AS depth"
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = reduce(DataFrame.union, resolved, unresolved).toDF(
            "ancestor", "next", "further"
        )
        advanced, newly_resolved_count = materialize_and_count(
            unresolved.join(pointers, "ancestor", "left").selectExpr(
                "workflow_id",
                "coalesce(next, ancestor) AS ancestor",
                "depth + coalesce(further, 0) AS depth",
                "next IS NULL AS is_home",
            ),
            "is_home",
        )
        if not newly_resolved_count:
            return reduce(DataFrame.union, resolved, roots).toDF(
                "workflow_id", "root_workflow_id", "depth"
            )
        resolved.append(advanced.filter("is_home").drop("is_home"))
        unresolved = advanced.filter("NOT is_home").drop("is_home")
