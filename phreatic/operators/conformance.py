"""Validate untyped JSON documents against a schema and cast them to typed structs.

Either spelling of a field name is accepted, unknown keys are ignored, defaults apply only to missing keys,
and decimal strings count as numbers. Both operators are single expressions over a parsed JSON column,
so neither requires a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.json import (
    get_key_variants,
    is_number_sql,
    is_string_sql,
    as_double_sql,
    as_string_sql,
    as_bigint_sql,
)
from phreatic.operators.assembly import dispatch_by_kind
from phreatic.operators.faults import (
    EMPTY_ERRORS_SQL,
    ValidationResult,
    prefix_error_paths_sql,
    array_errors_sql,
    field_errors_sql,
    value_error_sql,
    split_by_validity,
)
from phreatic.operators.relational import with_columns_evaluated_once
from phreatic.schemas.model import TaggedUnion, Field, ListOf, Record, Scalar

_SCALAR_PARSERS = {
    "text": as_string_sql,
    "number": as_double_sql,
    "whole": as_bigint_sql,
    "text_or_number": lambda v: f"if({is_string_sql(v)} OR {is_number_sql(v)}, cast({v} AS string), NULL)",
    "text_or_whole": lambda v: f"coalesce({as_string_sql(v)}, cast({as_bigint_sql(v)} AS string))",
}


def validate_json(schema: Record | TaggedUnion, variant_col: str) -> Column:
    """Validate ``variant_col`` against ``schema`` and return its ``faults`` array.

    The error codes are ``missing`` (required key is absent), ``null`` (not nullable), ``type`` and ``enum``
    (not an allowed value). Values nested inside an invalid value are not validated.
    """

    def build_errors_sql(record_schema: Record) -> str:
        return _let_binding_sql(
            "root",
            _unpack_variant_sql(record_schema, variant_col),
            _record_errors_sql(record_schema, "root", 0),
        )

    return dispatch_by_kind(schema, build_errors_sql)


def cast_to_schema(schema: Record, variant_col: str) -> Column:
    """Cast ``variant_col`` to a typed struct. Invalid values become null."""
    return F.expr(
        _let_binding_sql(
            "root",
            _unpack_variant_sql(schema, variant_col),
            _cast_record_sql(schema, "root", 0),
        )
    )


def conform_table(df: DataFrame, schema: Record) -> ValidationResult:
    """Conform a table with inconsistent column names and types to ``schema``.

    A field counts as missing only if the table has no column for it. Rejected rows keep their original values.
    """
    parsed_df = with_columns_evaluated_once(
        df, parsed=F.to_variant_object(F.struct("*"))
    )
    valid_df, rejected_df = split_by_validity(
        with_columns_evaluated_once(parsed_df, faults=validate_json(schema, "parsed"))
    )
    typed_df = with_columns_evaluated_once(
        valid_df.select("parsed"), document=cast_to_schema(schema, "parsed")
    )
    return ValidationResult(typed_df.select("document.*"), rejected_df.drop("parsed"))


def _let_binding_sql(variable: str, value: str, body: str) -> str:
    """Evaluate ``value`` once for all its uses in ``body``; Spark does not do so inside lambdas."""
    return f"transform(array({value}), {variable} -> {body})[0]"


def _variant_struct_type(schema: Record | Scalar) -> str:
    """Return the SQL type of a record unpacked one level: a variant per key, SQL null for missing keys."""
    if isinstance(schema, Scalar):
        return "variant"
    keys = [key for name in schema.fields for key in get_key_variants(name)]
    return "struct<" + ",".join(f"`{key}`:variant" for key in keys) + ">"


def _unpack_variant_sql(schema: Record | ListOf, value: str) -> str:
    """Build SQL that unpacks a JSON object or array, returning null on a type mismatch."""
    sql_type = (
        f"array<{_variant_struct_type(schema.item)}>"
        if isinstance(schema, ListOf)
        else _variant_struct_type(schema)
    )
    return f"try_cast({value} AS {sql_type})"


def _get_field_sql(parent: str, name: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"{parent}.`{key}`" for key in get_key_variants(name))
        + ")"
    )


def _record_errors_sql(schema: Record, parent: str, depth: int) -> str:
    error_codes, nested_errors = {}, []
    for name, field in schema.fields.items():
        value = _get_field_sql(parent, name)
        error_codes[name] = _error_code_sql(field, value)
        if not isinstance(field.shape, Scalar):
            nested_errors.append(
                prefix_error_paths_sql(
                    f"'{name}'", _nested_errors_sql(field.shape, value, depth)
                )
            )
    return f"concat({', '.join([field_errors_sql(error_codes), *nested_errors])})"


def _type_check_sql(schema: Record | ListOf | Scalar, value: str) -> str:
    """Build SQL that checks a variant's JSON type, avoiding conversion where possible."""
    if not isinstance(schema, Scalar):
        return f"try_cast({value} AS {'array<struct<>>' if isinstance(schema, ListOf) else 'struct<>'}) IS NOT NULL"
    fast_check = {"text": is_string_sql, "number": is_number_sql}.get(schema.name)
    return (
        fast_check(value)
        if fast_check
        else f"{_SCALAR_PARSERS[schema.name](value)} IS NOT NULL"
    )


def _error_code_sql(field: Field, value: str) -> str:
    schema = field.shape
    cases = [
        (f"{value} IS NULL", "NULL" if field.may_be_absent else "'missing'"),
        (f"is_variant_null({value})", "NULL" if field.may_be_null else "'null'"),
        (f"NOT ({_type_check_sql(schema, value)})", "'type'"),
    ]
    if isinstance(schema, Scalar) and schema.choices:
        cases.append(
            (
                f"cast({value} AS string) NOT IN ({', '.join(map(repr, schema.choices))})",
                "'enum'",
            )
        )
    return (
        "CASE "
        + " ".join(f"WHEN {condition} THEN {code}" for condition, code in cases)
        + " END"
    )


def _nested_errors_sql(schema: Record | ListOf, value: str, depth: int) -> str:
    lambda_var = f"inner{depth}"
    if isinstance(schema, Record):
        errors = f"if({lambda_var} IS NULL, {EMPTY_ERRORS_SQL}, {_record_errors_sql(schema, lambda_var, depth + 1)})"
        return _let_binding_sql(lambda_var, _unpack_variant_sql(schema, value), errors)
    if isinstance(schema.item, Record):
        type_check = f"{lambda_var} IS NOT NULL"
        item_errors = _record_errors_sql(schema.item, lambda_var, depth + 1)
    else:
        type_check = _type_check_sql(schema.item, lambda_var)
        item_errors = EMPTY_ERRORS_SQL
    return array_errors_sql(
        _unpack_variant_sql(schema, value),
        lambda_var,
        f"if({type_check}, {item_errors}, {value_error_sql('type')})",
    )


def _cast_record_sql(schema: Record, parent: str, depth: int) -> str:
    struct_fields = []
    for name, field in schema.fields.items():
        value = _get_field_sql(parent, name)
        cast_sql = _cast_value_sql(field.shape, value, depth)
        if field.default is not None:
            default = "array()" if field.default == [] else repr(field.default)
            cast_sql = f"if({value} IS NULL, {default}, {cast_sql})"
        struct_fields.append(f"'{name}', {cast_sql}")
    return f"named_struct({', '.join(struct_fields)})"


def _cast_value_sql(schema: Record | ListOf | Scalar, value: str, depth: int) -> str:
    if isinstance(schema, Scalar):
        return _SCALAR_PARSERS[schema.name](value)
    lambda_var = f"inner{depth}"
    inner_schema = schema.item if isinstance(schema, ListOf) else schema
    if isinstance(inner_schema, Scalar):
        cast_sql = _cast_value_sql(inner_schema, lambda_var, depth)
    else:
        cast_sql = f"if({lambda_var} IS NULL, NULL, {_cast_record_sql(inner_schema, lambda_var, depth + 1)})"
    if isinstance(schema, ListOf):
        return f"transform({_unpack_variant_sql(schema, value)}, {lambda_var} -> {cast_sql})"
    return _let_binding_sql(lambda_var, _unpack_variant_sql(schema, value), cast_sql)
