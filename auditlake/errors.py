"""Exceptions shared across the library."""

# The error message that audit log clients expect for a rejected update or delete.
IMMUTABLE_MESSAGE = "Events are immutable and cannot be modified or deleted"


class ImmutableEventError(RuntimeError):
    """Raised when a statement or write would update or delete a stored event."""


class CompactionMismatchError(RuntimeError):
    """Raised when compacted rows differ from the originals. The table is left unchanged."""
