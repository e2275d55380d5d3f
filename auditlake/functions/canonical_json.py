"""JSON canonicalization, so that equal values serialize to identical strings.

The canonical form is a single line with sorted keys, minimal escaping and normalized numbers.
Spark's variant type handles most inputs. The rest fall back to a pandas UDF that produces the same
form without losing precision.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a variant may not represent exactly: numbers with an exponent or near the 38-digit limit,
# and surrogate escapes. False positives are slower but do not affect the result.
_VARIANT_UNSAFE_PATTERN = r"[:,\[]\s*+-?+(?:[\d.]{30}|[\d.]++[eE])|\\u[dD][89a-fA-F]"

_SAFE_VARIANT_BYTES = 2**20
_MAX_PLAIN_DIGITS = 38


def is_variant_safe(text: Column) -> Column:
    return (F.octet_length(text) <= _SAFE_VARIANT_BYTES) & ~text.rlike(
        _VARIANT_UNSAFE_PATTERN
    )


def canonicalize_via_variant(text: Column) -> Column:
    """Return the canonical form of valid JSON that passes `is_variant_safe`."""
    return F.to_json(F.try_parse_json(text))


def canonicalize_json(text: Column) -> Column:
    """Return the canonical form of any valid JSON.

    The helpers are nested so they are serialized with the UDF; executors need not import them.
    """

    def normalize_number(literal: str) -> bytes:
        mantissa, _, exponent = literal.lower().lstrip("-").partition("e")
        integer_part, _, fraction = mantissa.partition(".")
        padded = (integer_part + fraction).lstrip("0")
        digits = padded.rstrip("0")
        power = int(exponent or 0) - len(fraction) + len(padded) - len(digits)
        if not digits:
            return b"0"
        if abs(power) > _MAX_PLAIN_DIGITS:
            digits = f"{digits}e{power}"
        elif power >= 0:
            digits += "0" * power
        else:
            digits = f"{digits[:power] or 0}.{digits[power:].zfill(-power)}"
        return (f"-{digits}" if literal.startswith("-") else digits).encode()

    def escape_char(match: re.Match) -> str:
        escaped = json.dumps(match[0])[1:-1]
        return escaped if len(escaped) == 2 else f"\\u{ord(match[0]):04X}"

    def canonicalize(text: str) -> str:
        # Serialized tokens are pushed as bytes to distinguish them from parsed strings.
        chunks = []
        stack = [
            json.loads(text, parse_int=normalize_number, parse_float=normalize_number)
        ]
        while stack:
            value = stack.pop()
            if isinstance(value, dict):
                keys = sorted(
                    value, key=lambda key: key.encode("utf-16-be", "surrogatepass")
                )
                inner = [part for key in keys for part in (b",", key, b":", value[key])]
                stack += reversed([b"{", *inner[1:], b"}"])
            elif isinstance(value, list):
                inner = [part for item in value for part in (b",", item)]
                stack += reversed([b"[", *inner[1:], b"]"])
            elif isinstance(value, str):
                chunks += (
                    '"',
                    re.sub(r'["\\\x00-\x1f\ud800-\udfff]', escape_char, value),
                    '"',
                )
            else:
                chunks.append(
                    value.decode() if isinstance(value, bytes) else json.dumps(value)
                )
        return "".join(chunks)

    @F.pandas_udf("string")
    def canonicalize_udf(texts: pd.Series) -> pd.Series:
        return texts.map(canonicalize, na_action="ignore").astype(object)

    return canonicalize_udf(text)
