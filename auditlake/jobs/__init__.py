"""Batch write jobs. Each takes its inputs and an output location, and is safe to rerun."""
