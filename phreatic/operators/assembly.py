"""Build documents from typed tables: select, validate and nest the fields, then serialize them to JSON."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.columns import (
    ColumnOrName,
    column,
    first_match,
    collect_sorted_list,
)
from phreatic.operators.faults import (
    EMPTY_ERRORS_SQL,
    ValidationResult,
    prefix_error_paths_sql,
    has_errors,
    array_errors_sql,
    field_errors_sql,
    value_error_sql,
)
from phreatic.operators.ordering import collect_ordered_lists
from phreatic.operators.relational import (
    with_columns_evaluated_once,
    join_lookup,
    union_all,
)
from phreatic.schemas.model import (
    TaggedUnion,
    Field,
    ListOf,
    Record,
    Scalar,
    to_camel_case,
)


def build_struct(
    doc_schema: Record | TaggedUnion, **sources: ColumnOrName | None
) -> Column:
    """Build a struct with the fields of ``doc_schema``, replacing nulls with defaults.

    Each field is read from the column of the same name unless ``sources`` overrides it; None leaves it
    empty. For a tagged union the struct has the fields of every kind, null where a row's kind lacks them.
    """

    def field_value(name: str, field: Field) -> Column:
        source = sources.get(name, name)
        source_col = (
            F.lit(None).cast(field.shape.ddl) if source is None else column(source)
        )
        return (
            source_col
            if field.default is None
            else F.coalesce(source_col, F.lit(field.default))
        )

    if isinstance(doc_schema, Record):
        return F.struct(
            *(
                field_value(name, field).alias(name)
                for name, field in doc_schema.fields.items()
            )
        )
    cases: dict[str, list] = {}
    for kind, record in doc_schema.records.items():
        is_kind = F.col(doc_schema.column) == kind
        for name, field in record.fields.items():
            cases.setdefault(name, []).append((is_kind, field_value(name, field)))
    return F.struct(
        *(first_match(branches).alias(name) for name, branches in cases.items())
    )


def with_document(
    df: DataFrame, doc_schema: Record | TaggedUnion, **sources: ColumnOrName | None
) -> DataFrame:
    """Add the assembled ``document`` and a ``faults`` column listing required fields that are null, at any depth."""
    assembled = with_columns_evaluated_once(
        df, document=build_struct(doc_schema, **sources)
    )
    return assembled.withColumn(
        "faults",
        dispatch_by_kind(
            doc_schema, lambda record: _missing_fields_sql(record, "document")
        ),
    )


def nest_documents(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    field_name: str,
    task_rows: int | None = None,
) -> ValidationResult:
    """Nest child documents in each parent's ``document`` as the array ``field_name``, sorted by ``order``.

    Both inputs come from ``with_document``; ``parents`` has one row per key. Any validation error rejects the
    whole document. Invalid rows are returned unnested, along with children that have a null join key. Arrays
    are collected only for documents known to be valid, so each one ends up in the result. If arrays grow
    with the data, set ``task_rows`` to distribute the sorting of the larger ones across tasks.
    """
    keys = list(keys)
    key_errors = field_errors_sql(
        {key: f"if({key} IS NULL, 'missing', NULL)" for key in keys}
    )
    children = children.withColumn("faults", F.concat(F.expr(key_errors), "faults"))
    parents = parents.dropna(subset=keys)

    invalid_keys = children.filter(has_errors()).select(*keys).distinct()
    valid_parents = (
        parents.filter(~has_errors())
        .drop("faults")
        .join(invalid_keys, keys, "left_anti")
    )
    valid_children = join_lookup(
        children, valid_parents.select(*keys), keys, "left_semi"
    )
    if task_rows is None:
        child_lists = valid_children.groupBy(*keys).agg(
            collect_sorted_list("document", *order).alias("members")
        )
    else:
        child_lists = collect_ordered_lists(
            valid_children.select(*keys, *order, "document"),
            keys,
            order,
            "document",
            task_rows,
        )
    document = F.col("document").withField(field_name, F.coalesce("members", F.array()))
    valid = (
        valid_parents.join(child_lists, keys, "left")
        .withColumn("document", document)
        .drop("members")
    )
    return ValidationResult(
        valid,
        union_all(
            df.filter(has_errors()).drop("document") for df in (parents, children)
        ),
    )


def document_to_json(
    doc_schema: Record | TaggedUnion, col_name: str = "document"
) -> Column:
    """Serialize the struct column ``col_name`` to JSON: only its kind's fields, in camelCase, with explicit nulls."""
    return dispatch_by_kind(
        doc_schema,
        lambda record: f"to_json({_camel_case_sql(record, col_name)}, map('ignoreNullFields', 'false'))",
    )


def to_camel_case_struct(record: Record, col_name: str) -> Column:
    """Rename the fields of the struct column ``col_name`` to the camelCase names that ``record`` uses in JSON."""
    return F.expr(_camel_case_sql(record, col_name))


def dispatch_by_kind(
    doc_schema: Record | TaggedUnion, build_sql: Callable[[Record], str]
) -> Column:
    """Return the expression from ``build_sql`` for each row's record type, or null for an unknown kind."""
    if isinstance(doc_schema, Record):
        return F.expr(build_sql(doc_schema))
    branches = " ".join(
        f"WHEN '{kind}' THEN {build_sql(record)}"
        for kind, record in doc_schema.records.items()
    )
    return F.expr(f"CASE {doc_schema.column} {branches} END")


def _missing_fields_sql(data_type: Record | ListOf, expr: str, depth: int = 0) -> str:
    """Build SQL for the missing-field errors within a non-null ``expr``. Lists of scalar codes are not validated."""
    if isinstance(data_type, ListOf) and isinstance(data_type.item, Scalar):
        return EMPTY_ERRORS_SQL
    if isinstance(data_type, ListOf):
        item = f"item{depth}"
        inner_errors = _missing_fields_sql(data_type.item, item, depth + 1)
        return array_errors_sql(
            expr,
            item,
            f"if({item} IS NULL, {value_error_sql('missing')}, {inner_errors})",
        )
    error_codes, nested_errors = {}, []
    for name, field in data_type.fields.items():
        field_expr = f"{expr}.`{name}`"
        if not field.may_be_null:
            error_codes[name] = f"if({field_expr} IS NULL, 'missing', NULL)"
        if not isinstance(field.shape, Scalar):
            inner_errors = prefix_error_paths_sql(
                f"'{name}'", _missing_fields_sql(field.shape, field_expr, depth)
            )
            nested_errors.append(
                f"if({field_expr} IS NULL, {EMPTY_ERRORS_SQL}, {inner_errors})"
            )
    return f"concat({', '.join([field_errors_sql(error_codes), *nested_errors])})"


def _camel_case_sql(
    data_type: Record | ListOf | Scalar, expr: str, depth: int = 0
) -> str:
    if isinstance(data_type, Scalar):
        return expr
    if isinstance(data_type, ListOf):
        item = f"item{depth}"
        return f"transform({expr}, {item} -> {_camel_case_sql(data_type.item, item, depth + 1)})"
    struct_args = ", ".join(
        f"'{to_camel_case(name)}', "
        + _camel_case_sql(field.shape, f"{expr}.`{name}`", depth)
        for name, field in data_type.fields.items()
    )
    return f"if({expr} IS NULL, NULL, named_struct({struct_args}))"
