"""Audit trail, routing and reporting for a compliance event bus, as Spark jobs."""

__version__ = "0.1.0"
