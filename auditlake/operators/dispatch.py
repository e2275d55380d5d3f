"""Dispatch events to user-defined handlers by event type."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.filters import registered_events

Handler = Callable[[DataFrame], DataFrame]


class Dispatcher:
    """Routes each event to the single handler registered for its type.

    A handler is a DataFrame transformation, so Spark can optimize it and it works on both batch
    and streaming input.
    """

    def __init__(self) -> None:
        self._handlers: dict[str, tuple[list[str], Handler]] = {}

    @property
    def handled_types(self) -> list[str]:
        return [
            event_type for types, _ in self._handlers.values() for event_type in types
        ]

    def register(
        self, name: str, event_types: Iterable[str], handler: Handler
    ) -> Dispatcher:
        """Register `handler` for `event_types`, none of which may already have a handler."""
        types = [event_types] if isinstance(event_types, str) else list(event_types)
        if name in self._handlers:
            raise ValueError(f"There is already a handler named {name!r}")
        if conflicts := sorted(set(types) & set(self.handled_types)):
            raise ValueError(
                f"These event types already have a handler: {', '.join(conflicts)}"
            )
        self._handlers[name] = (types, handler)
        return self

    def dispatch(self, events: DataFrame) -> DataFrame:
        """Union all handler outputs, tagged with `handler_name`. Unhandled events are dropped."""
        if not self._handlers:
            raise ValueError("No handler is registered")
        outputs = [
            handler(registered_events(events, types)).withColumn(
                "handler_name", F.lit(name)
            )
            for name, (types, handler) in self._handlers.items()
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outputs)
