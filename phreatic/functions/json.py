"""Helpers for reading and patching schemaless JSON.

``parse_json`` parses a string column into a variant once; the ``get_json_*`` accessors then take that
column's name and a path. Typing is strict: numbers are not read as strings, and strings are read as
numbers only in plain decimal notation. Null, malformed or non-object JSON behaves like ``{}``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from phreatic.functions.columns import ColumnOrName, column
from phreatic.functions.text import DECIMAL_PATTERN, drop_last_chars
from phreatic.schemas.model import to_camel_case

REMOVE = object()
"""Sentinel that tells ``patch_json`` to delete a key."""

_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
_NUMBER_MARKER = "number-6d1f0c52e9a74b38:"


def parse_json(text: ColumnOrName) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one JSON value."""
    # Spark's parser stops after the first value. Wrapping it in an array makes trailing content a parse error.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), column(text), F.lit(",0]"))
    ).try_cast("array<variant>")
    return F.get(
        F.filter(F.array(wrapped), lambda values: F.array_size(values) == 2), 0
    )[0]


# The ``*_sql`` functions take a variant SQL expression and return SQL that type-checks or casts it. They
# build strings so that an entire document schema can be passed to Spark as a single expression.


def is_string_sql(value: str) -> str:
    return f"schema_of_variant({value}) = 'STRING'"


def is_number_sql(value: str) -> str:
    is_numeric_type = (
        f"left(schema_of_variant({value}), 7) IN ('BIGINT', 'DOUBLE', 'DECIMAL')"
    )
    return f"({is_numeric_type} OR cast({value} AS string) RLIKE r'{DECIMAL_PATTERN}')"


def as_string_sql(value: str) -> str:
    return f"CASE WHEN {is_string_sql(value)} THEN cast({value} AS string) END"


def as_double_sql(value: str) -> str:
    return f"CASE WHEN {is_number_sql(value)} THEN try_cast({value} AS double) END"


def as_bigint_sql(value: str) -> str:
    decimal = f"try_cast({value} AS decimal(38, 19))"
    return f"CASE WHEN {as_double_sql(value)} % 1 = 0 AND {decimal} % 1 = 0 THEN try_cast({decimal} AS bigint) END"


def get_key_variants(name: str) -> list[str]:
    """Return the accepted JSON keys for a field. camelCase takes precedence, even if its value is null."""
    return list(dict.fromkeys([to_camel_case(name), name]))


def get_json_value(variant_col: str, *paths: str) -> Column:
    """Return the variant at the first existing path in ``variant_col``, or the column itself if no path is given."""
    return F.expr(_extract_value_sql(variant_col, paths))


def get_json_string(variant_col: str, *paths: str) -> Column:
    """Return the result of ``get_json_value`` if it is a JSON string, otherwise null."""
    return F.expr(as_string_sql(_extract_value_sql(variant_col, paths)))


def get_json_double(variant_col: str, *paths: str) -> Column:
    """Return the result of ``get_json_value`` as a double if it is a number or decimal string, otherwise null."""
    return F.expr(as_double_sql(_extract_value_sql(variant_col, paths)))


def get_json_bigint(variant_col: str, *paths: str) -> Column:
    """Like ``get_json_double``, but return a bigint, or null if the value has a fractional part."""
    return F.expr(as_bigint_sql(_extract_value_sql(variant_col, paths)))


def to_json(value: ColumnOrName) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return F.to_json(column(value), {"ignoreNullFields": "false"})


def to_json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal, or as JSON null if it is null."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_object_or_empty(text: ColumnOrName) -> Column:
    """Return ``text`` if it is a JSON object, otherwise ``{}``. The result is safe to embed in other JSON."""
    return F.when(_is_json_object(column(text)), column(text)).otherwise("{}")


def splice_json(fields: Column, **members: ColumnOrName) -> Column:
    """Serialize the ``fields`` struct to a JSON object and append the already serialized ``members``."""
    fragments = [
        part
        for key, text in members.items()
        for part in (F.lit(f',"{key}":'), column(text))
    ]
    return F.concat(drop_last_chars(to_json(fields), 1), *fragments, F.lit("}"))


def patch_json(text: ColumnOrName, changes: Mapping[str, object]) -> Column:
    """Apply ``changes`` to the JSON object in ``text``, preserving all other keys and values.

    Each change is a string column (null is written as JSON null), ``REMOVE``, or a mapping of changes to the
    nested object under that key, which is created if missing. Changed keys move to the end.
    """
    # Spark parses fractional numbers as doubles, so encode numbers as marked strings to preserve precision.
    escaped = F.regexp_replace(
        json_object_or_empty(text), _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    return F.regexp_replace(
        _apply_patch(escaped, changes), f'"{_NUMBER_MARKER}([^"]*+)"', "$1"
    )


def _apply_patch(text: Column, changes: Mapping[str, object]) -> Column:
    def patch_members(members: Column) -> Column:
        def serialize(key: str, change: Mapping | Column) -> Column:
            if not isinstance(change, Mapping):
                return to_json_string(change)
            current = F.try_element_at(
                F.filter(members, lambda member: member.key == key), F.lit(-1)
            )
            return _apply_patch(
                F.when(current.json.startswith("{"), current.json), change
            )

        unchanged = F.filter(members, lambda member: ~member.key.isin(*changes))
        existing = F.transform(
            unchanged,
            lambda member: F.concat(
                to_json_string(member.key), F.lit(":"), member.json
            ),
        )
        updated = [
            F.concat(F.lit(f'"{k}":'), serialize(k, v))
            for k, v in changes.items()
            if v is not REMOVE
        ]
        return F.concat(F.lit("{"), F.concat_ws(",", existing, *updated), F.lit("}"))

    # Transform a single-element array so the text and its members are evaluated once rather than per reference.
    return F.transform(F.transform(F.array(text), _parse_members), patch_members)[0]


def _extract_value_sql(variant_col: str, paths: tuple[str, ...]) -> str:
    lookups = [f"try_variant_get({variant_col}, '$.{path}')" for path in paths]
    return f"coalesce({', '.join(lookups)})" if lookups else variant_col


def _is_json_object(text: Column) -> Column:
    return text.rlike(r"\A\s*+\{") & parse_json(text).isNotNull()


def _parse_members(text: Column) -> Column:
    """Parse an object's top-level members into ``(key, json)`` structs, preserving their order.

    Parsing as variants would sort nested keys. Parsing as strings preserves structure but unquotes string
    values, so the variants are used only to detect which values were strings.
    """

    def build_member(entry: Column, variant: Column) -> Column:
        is_string = variant.try_cast("binary").isNotNull()
        json = F.when(
            is_string | entry.value.isNull(), to_json_string(entry.value)
        ).otherwise(entry.value)
        return F.struct(entry.key.alias("key"), json.alias("json"))

    string_map, variant_map = (
        F.from_json(text, f"map<string,{value_type}>")
        for value_type in ("string", "variant")
    )
    return F.zip_with(
        F.map_entries(string_map), F.map_values(variant_map), build_member
    )
