"""Preserve JSON number literals exactly through Spark's parsers.

Spark parses fractions and very long integers as doubles, so `0.0005` becomes `5.0E-4` and `1e400`
becomes infinity. To avoid this, such numbers are wrapped in strings marked with a *tag* before
parsing, and unwrapped after extraction. The tag is the input's own SHA-256, so it cannot occur in
the input. Inputs without such numbers have no tag and are left unchanged.

These functions accept and return SQL expressions, so they can also be used in views.
"""

from __future__ import annotations

_INEXACT_NUMBER = (
    r"(?!(?:0|-?[1-9]\d{0,17})[\s,\]}])-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
)
_INEXACT_VALUE = rf"(?<=[\s:,\[])({_INEXACT_NUMBER})(?=\s*+[,\]}}])"
_VALUE_PREFIX = r"(?>[^:,\[]*)[:,\[]"
# Skips whole strings and tokens, from the end of the previous match to the next inexact number.
_NEXT_INEXACT_VALUE = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_INEXACT_VALUE})[\d-]++)*+){_INEXACT_VALUE}'


def number_tag_sql(text: str, also_if: str | None = None) -> str:
    """Return the tag of a JSON object or array; null unless a value needs one or matches `also_if`.

    The pattern can also match inside a string, which is slower but does not affect the result.
    """
    value_pattern = "|".join(filter(None, [rf"(?=[-\d]){_INEXACT_VALUE}", also_if]))
    pattern = rf"^(?:{_VALUE_PREFIX}(?!\s*+(?:{value_pattern})))*+{_VALUE_PREFIX}"
    return f"if({text} RLIKE r'{pattern}', sha2({text}, 256), NULL)"


def wrap_numbers(text: str, tag: str) -> str:
    """Wrap the inexact numbers in `text` as tagged strings, without changing its JSON validity."""
    replacement = f"""concat('$1"<', {tag}, '$2>', {tag}, '>"')"""
    return f"if({tag} IS NULL, {text}, regexp_replace({text}, r'{_NEXT_INEXACT_VALUE}', {replacement}))"


def unwrap_numbers(value: str, tag: str) -> str:
    """Restore the original number literals in a string or fragment extracted from wrapped JSON."""
    marker_pattern = f"""concat('"?<', {tag}, '|>', {tag}, '>"?|', {tag})"""
    return f"if({tag} IS NULL, {value}, regexp_replace({value}, {marker_pattern}, ''))"


def contains_wrapped_number(value: str, tag: str) -> str:
    """Check whether a variant parsed from wrapped JSON is, or contains, a wrapped number."""
    return f"({tag} IS NOT NULL AND contains(to_json({value}), {tag}))"
