"""Strict parsers for untrusted strings. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.functions.uuids import lower_hex

# The patterns end in \z because $ would accept a trailing newline.
_UUID = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_INTEGER = r"^[+-]?\d+\z"
_TIMESTAMP = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def parse_uuid(text: Column) -> Column:
    """Validate a UUID of any version and normalize it to lowercase."""
    return F.when(text.rlike(_UUID), lower_hex(text))


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with `Z` or an offset, truncating to microseconds."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ltz"))


def trim_to_length(text: Column, max_length: int) -> Column:
    """Truncate `text` to `max_length` code points; null unless only trailing spaces are lost."""
    return F.when(
        F.char_length(F.rtrim(text)) <= max_length, F.substring(text, 1, max_length)
    )
