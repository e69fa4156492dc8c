"""A small DSL for declaring document schemas.

A Spark ``StructType`` cannot express that a field is required but nullable, has a default or is
restricted to a set of codes. These types can, and the operators compile them into column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Scalar:
    """A scalar type, with its Spark DDL type and its allowed values, if restricted."""

    name: str
    ddl: str
    choices: tuple[str, ...] = ()


TEXT = Scalar("text", "string")
NUMBER = Scalar("number", "double")
INTEGER = Scalar("whole", "bigint")
TEXT_OR_NUMBER = Scalar("text_or_number", "string")
TEXT_OR_INTEGER = Scalar("text_or_whole", "string")


def one_of(*choices: str) -> Scalar:
    """Return a text type restricted to ``choices``."""
    return Scalar(TEXT.name, TEXT.ddl, choices)


@dataclass(frozen=True)
class ListOf:
    """An array type with non-nullable elements."""

    item: Scalar | Record

    @property
    def ddl(self) -> str:
        return f"array<{self.item.ddl}>"


@dataclass(frozen=True)
class Field:
    """A record field's type and constraints. Fields are required and non-nullable by default."""

    shape: Scalar | ListOf | Record
    may_be_absent: bool = False
    may_be_null: bool = False
    default: str | int | list | None = None


def optional(data_type: Scalar | ListOf | Record) -> Field:
    """Declare a field that may be absent or null."""
    return Field(data_type, may_be_absent=True, may_be_null=True)


def nullable(data_type: Scalar | ListOf | Record) -> Field:
    """Declare a field that must be present but may be null."""
    return Field(data_type, may_be_null=True)


def with_default(data_type: Scalar | ListOf, default: str | int | list) -> Field:
    """Declare a non-nullable field that falls back to ``default`` when absent."""
    return Field(data_type, may_be_absent=True, default=default)


class Record:
    """A struct type whose fields are declared in snake_case and in serialization order."""

    def __init__(self, **fields: Field | Scalar | ListOf | Record):
        self.fields = {
            name: field if isinstance(field, Field) else Field(field)
            for name, field in fields.items()
        }

    @property
    def ddl(self) -> str:
        return (
            "struct<"
            + ",".join(f"`{name}`:{f.shape.ddl}" for name, f in self.fields.items())
            + ">"
        )

    def without(self, *names: str) -> Record:
        return Record(
            **{name: field for name, field in self.fields.items() if name not in names}
        )

    def item_of(self, list_name: str) -> Record:
        return self.fields[list_name].shape.item


@dataclass(frozen=True)
class TaggedUnion:
    """A union of record schemas in one table; the discriminator ``column`` selects each row's schema."""

    column: str
    records: Mapping[str, Record]

    @property
    def kinds(self) -> list[str]:
        return list(self.records)

    def without(self, *names: str) -> TaggedUnion:
        return self._each(lambda record: record.without(*names))

    def item_of(self, list_name: str) -> TaggedUnion:
        return self._each(lambda record: record.item_of(list_name))

    def _each(self, transform: Callable[[Record], Record]) -> TaggedUnion:
        return TaggedUnion(
            self.column,
            {kind: transform(record) for kind, record in self.records.items()},
        )


def to_camel_case(name: str) -> str:
    """Convert a snake_case field name to the camelCase used in JSON documents."""
    return name[0] + name.title().replace("_", "")[1:]


def to_json_ddl(data_type: Scalar | ListOf | Record) -> str:
    """Return the Spark DDL for ``data_type`` using its camelCase JSON field names."""
    if isinstance(data_type, Record):
        field_ddls = (
            f"`{to_camel_case(name)}`:{to_json_ddl(field.shape)}"
            for name, field in data_type.fields.items()
        )
        return f"struct<{','.join(field_ddls)}>"
    return (
        f"array<{to_json_ddl(data_type.item)}>"
        if isinstance(data_type, ListOf)
        else data_type.ddl
    )
