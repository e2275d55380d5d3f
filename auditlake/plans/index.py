"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from auditlake.plans import (
    bus,
    configuration,
    lookups,
    payloads,
    predictions,
    quality,
    reports,
    routing,
    storage,
    workflows,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    bus,
    quality,
    reports,
    lookups,
    payloads,
    routing,
    configuration,
    workflows,
    predictions,
    storage,
)

PLANS: dict[str, Plan] = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
