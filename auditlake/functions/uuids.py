"""Time-ordered version 7 UUIDs (RFC 9562)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PRODUCERS = 256


def lower_hex(text: Column | str) -> Column:
    """Lowercase the hexadecimal digits in `text` to match the audit log's id format.

    Equivalent to `lower` for matching ids, but avoids its Unicode tables, which take seconds to
    load in each JVM.
    """
    return F.translate(text, "ABCDEF", "abcdef")


def _to_padded_hex(number: Column, width: int) -> Column:
    return F.lpad(lower_hex(F.hex(number)), width, "0")


def uuid_v7(timestamp: Column, row_id: Column, producer: int = 0) -> Column:
    """Generate a version 7 UUID for a row; return null if `timestamp` is null or before 1970.

    The normally random bits encode all 64 bits of `row_id`, so ids are unique and deterministic
    across retries. Tables with overlapping row ids need different `producer` numbers.
    """
    if not 0 <= producer < MAX_PRODUCERS:
        raise ValueError(
            f"producer must be between 0 and {MAX_PRODUCERS - 1}, not {producer}"
        )
    millis = F.unix_millis(timestamp)
    digits = F.concat(_to_padded_hex(millis, 12), _to_padded_hex(row_id, 16))
    formatted = F.regexp_replace(
        digits, "(.{8})(.{4})(.{3})(.{3})(.{10})", "$1-$2-7$3-8$4-$5"
    )
    return F.when(millis >= 0, F.concat(formatted, F.lit(f"{producer:02x}")))


def uuid_v7_millis(uuid: Column) -> Column:
    """Extract the epoch milliseconds from a version 7 UUID; return null for other versions."""
    digits = F.concat(F.substring(uuid, 1, 8), F.substring(uuid, 10, 4))
    return F.when(F.substring(uuid, 15, 1) == "7", F.conv(digits, 16, 10).cast("long"))
