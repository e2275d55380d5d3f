"""JSON parsing and field extraction.

A *field* is the text at a dotted key path. Strings are unescaped and other values are returned as
compact JSON. A field is null if it is missing, is JSON null or is nested under a non-object. Keys
are case-sensitive, and the last occurrence of a duplicate key wins. Number literals are preserved.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from auditlake.functions.json_numbers import (
    number_tag_sql,
    unwrap_numbers,
    wrap_numbers,
)

# Internal fields. Their names contain a dot, so they cannot collide with a key in a dotted path.
_CORRUPT_RECORD_COLUMN = ".fault"
_SENTINEL_KEY = ".seal"

# Matches the start of a string that could be mistaken for an object once unescaped.
_OBJECT_LIKE_STRING = r'"(?=\{|\\u007[bB])'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Spark inlines a projected expression into every filter and join condition that uses it.
    Generators act as an optimizer barrier, so the value is passed through a one-element `explode`.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_fields(df: DataFrame, json_col: str, paths: Mapping[str, str]) -> DataFrame:
    """Add the fields at `paths` (column name to dotted path) from the valid JSON in `json_col`."""
    if not paths:
        return df
    df = df.withColumn("_tag", F.expr(number_tag_sql(json_col)))
    wrapped = F.expr(wrap_numbers(json_col, "_tag"))
    for path_group in _group_disjoint_paths(paths):
        tree = _build_key_tree(path_group.values())
        parsed = F.from_json(
            wrapped,
            _build_schema(tree).add(_CORRUPT_RECORD_COLUMN, "string"),
            _STRICT_JSON_OPTIONS,
        )
        # Struct field resolution is case-insensitive, so rename the fields by position.
        parsed = parsed.cast(
            _build_schema(tree, by_position=True).add("fault", "string")
        )
        fields = {
            name: _extract_field(json_col, tree, path.split("."))
            for name, path in path_group.items()
        }
        df = (
            with_column_computed_once(df, "_parsed", parsed)
            .withColumns(fields)
            .drop("_parsed")
        )
    return df.withColumns(
        {name: F.expr(unwrap_numbers(name, "_tag")) for name in paths}
    ).drop("_tag")


def with_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the valid JSON in `json_col` into the `members` and `tag` columns for `field_at`."""
    df = df.withColumn(
        "tag", F.expr(number_tag_sql(json_col, also_if=_OBJECT_LIKE_STRING))
    )
    wrapped = wrap_numbers(json_col, "tag")
    tagged = rf"regexp_replace({wrapped}, r'(:\s*+{_OBJECT_LIKE_STRING})', concat(r'$1\', tag))"
    return with_column_computed_once(
        df, "members", F.expr(_entries(f"if(tag IS NULL, {json_col}, {tagged})"))
    )


def field_at(path: str) -> str:
    """Build SQL to extract the field of `members` at `path`, a SQL expression evaluated per row."""
    root_value = _last_value("members", f"substring_index({path}, '.', 1)")
    child_value = _last_value(_entries("parent"), "step")
    return f"""aggregate(filter(split({path}, r'\\.'), (step, place) -> place > 0), {root_value},
        (parent, step) -> if(startswith(parent, '{{'), {child_value}, NULL),
        found -> {unwrap_numbers("found", "tag")})"""


def _entries(text: str) -> str:
    return f"map_entries(from_json({text}, 'map<string,string>'))"


def _last_value(entries: str, key: str) -> str:
    return f"try_element_at(filter({entries}, entry -> entry.key = {key}), -1).value"


def _group_disjoint_paths(paths: Mapping[str, str]) -> list[dict[str, str]]:
    """Group paths apart from their ancestors; one schema cannot read a key as string and struct."""
    groups = defaultdict(dict)
    for name, path in paths.items():
        ancestors = {other for other in paths.values() if path.startswith(f"{other}.")}
        groups[len(ancestors)][name] = path
    return list(groups.values())


def _build_key_tree(paths: Iterable[str]) -> dict:
    tree: dict = {}
    for path in paths:
        node = tree
        for key in path.split("."):
            node = node.setdefault(key, {})
    return tree


def _build_schema(tree: dict, by_position: bool = False) -> StructType:
    schema = StructType()
    for position, (key, subtree) in enumerate(tree.items()):
        data_type = _build_schema(subtree, by_position) if subtree else StringType()
        schema.add(f"_{position}" if by_position else key, data_type)
    return schema


def _extract_field(json_col: str, tree: dict, keys: Sequence[str]) -> Column:
    field_path = "_parsed"
    for key in keys:
        field_path += f"._{list(tree).index(key)}"
        tree = tree[key]
    if len(keys) == 1:
        return F.col(field_path)
    # If the last value of a duplicate key is not an object, `from_json` flags a corrupt record but
    # keeps the earlier object. Only flagged rows incur the cost of this second parse.
    members = variant_to_map(F.try_parse_json(json_col))
    for key in keys[:-1]:
        members = variant_to_map(members[key])
    value = F.col(field_path)
    is_unambiguous = F.expr(f"_parsed.fault IS NULL OR {field_path} IS NULL")
    return F.when(is_unambiguous, value).when(F.isnotnull(members), value)


def parse_strict_object(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Parse untrusted JSON, adding a `decoded` flag and a column per top-level field in `keys`.

    `decoded` is true if `json_col` is exactly one RFC 8259 object; otherwise the fields are null.
    Spark's parser stops after the first value and ignores trailing text, so the input is parsed in
    an array between two sentinels containing its SHA-256. The input cannot forge them, so closing
    the array, opening another or adding an element fails the sentinel check.
    """
    sentinel = f"""'{{"{_SENTINEL_KEY}":"', _seal, '"}}'"""
    wrapped = wrap_numbers(json_col, "_tag")
    envelope = (
        f"""concat('{{"items":[', {sentinel}, ',', {wrapped}, ',', {sentinel}, ']}}')"""
    )
    item_schema = _build_schema({key: {} for key in (*keys, _SENTINEL_KEY)})
    schema = (
        StructType()
        .add("items", ArrayType(item_schema))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    sentinels_match = " AND ".join(
        f"get(_parsed.items, {n}).`{_SENTINEL_KEY}` = _seal" for n in (0, 2)
    )
    is_valid = f"_parsed.`{_CORRUPT_RECORD_COLUMN}` IS NULL AND size(_parsed.items) = 3 AND {sentinels_match}"
    df = df.withColumns(
        {"_seal": F.sha2(json_col, 256), "_tag": F.expr(number_tag_sql(json_col))}
    )
    return (
        with_column_computed_once(
            df, "_parsed", F.from_json(F.expr(envelope), schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("_parsed", F.expr(f"if({is_valid}, get(_parsed.items, 1), NULL)"))
        .withColumns(
            {key: F.expr(unwrap_numbers(f"_parsed.`{key}`", "_tag")) for key in keys}
        )
        .withColumn("decoded", F.isnotnull("_parsed"))
        .drop("_parsed", "_seal", "_tag")
    )


def is_valid_json(text: Column) -> Column:
    """Check that `text` is exactly one JSON value, using a hash sentinel to catch trailing text."""
    sentinel = F.sha2(text, 256)
    items = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return text.isNotNull() & F.try_variant_get(items, "$[1]", "string").eqNullSafe(
        sentinel
    )


def extract_element_fields(json_col: str, keys: Sequence[str]) -> Column:
    """Parse a JSON array into structs with the fields `keys`; return null for non-arrays.

    Non-object elements become null, so positions are preserved.
    """
    element_type = _build_schema({key: {} for key in keys}).simpleString()
    wrapped = wrap_numbers(json_col, "tag")
    is_object = "try_variant_get(kind, '$', 'map<string,variant>') IS NOT NULL"
    elements = f"""coalesce(from_json({wrapped}, 'array<{element_type}>'), zip_with(
        from_json({wrapped}, 'array<string>'),
        try_variant_get(try_parse_json({json_col}), '$', 'array<variant>'),
        (item, kind) -> if({is_object}, from_json(item, '{element_type}'), NULL)))"""
    fields = ", ".join(
        f"{unwrap_numbers(f'item.{key}', 'tag')} AS {key}" for key in keys
    )
    unwrapped = (
        f"transform({elements}, item -> if(item IS NULL, NULL, struct({fields})))"
    )
    # Bind the tag to a lambda variable via a one-element array so it is computed only once.
    tagged = f"transform(array({number_tag_sql(json_col)}), tag -> {unwrapped})[0]"
    return F.when(F.col(json_col).rlike(r"^\s*\["), F.expr(tagged))


def variant_to_map(value: Column) -> Column:
    """Convert a variant object to a map of variants; return null for non-objects."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def variant_to_array(value: Column) -> Column:
    """Convert a variant array to an array of variants; return null for non-arrays."""
    return F.try_variant_get(value, "$", "array<variant>")


def string_of(value: Column) -> Column:
    """Return the value of a variant string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    return (
        F.when(F.is_variant_null(value), "null")
        .when(F.schema_of_variant(value) == "STRING", "string")
        .when(variant_to_map(value).isNotNull(), "object")
        .when(variant_to_array(value).isNotNull(), "array")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )
