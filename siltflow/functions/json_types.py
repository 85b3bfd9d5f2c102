"""Spark type inference and lossless type widening for JSON values."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

_VARIANT_SCHEMA_PATTERN = re.compile(
    r"(?P<name>`[^`]*`)|(?P<object>OBJECT<)|DECIMAL\(\d+,\d+\)"
)


def quoted(name: str) -> str:
    """Quote a SQL identifier with backticks."""
    return f"`{name.replace('`', '``')}`"


def string_literal_sql(text: str) -> str:
    """Format a string as a SQL literal, also escaping ``${`` to prevent Spark's variable substitution."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def type_sql(data_type: DataType) -> str:
    match data_type:
        case ArrayType():
            return f"ARRAY<{type_sql(data_type.elementType)}>"
        case StructType():
            return f"STRUCT<{', '.join(f'{quoted(field.name)}: {type_sql(field.dataType)}' for field in data_type)}>"
    return data_type.simpleString()


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, StructType | ArrayType)


def as_variant_sql(expression: str, data_type: DataType) -> str:
    return (
        f"to_variant_object({expression})"
        if is_nested(data_type)
        else f"CAST({expression} AS VARIANT)"
    )


def value_type(variant_schema: str) -> DataType:
    """Convert a ``schema_of_variant`` result to a Spark data type, mapping decimals to doubles."""

    def to_ddl(match: re.Match) -> str:
        return match["name"] or ("STRUCT<" if match["object"] else "DOUBLE")

    return DataType.fromDDL(_VARIANT_SCHEMA_PATTERN.sub(to_ddl, variant_schema))


def to_parquet_compatible_type(data_type: DataType) -> DataType:
    """Replace types that Parquet cannot store with variants.

    This covers null types, empty structs, and structs whose field names are empty or differ only by case.
    """
    match data_type:
        case ArrayType():
            return ArrayType(to_parquet_compatible_type(data_type.elementType))
        case StructType() if (
            0
            < len(data_type)
            == len({name.lower() for name in data_type.names if name})
        ):
            return StructType(
                [
                    StructField(field.name, to_parquet_compatible_type(field.dataType))
                    for field in data_type
                ]
            )
        case StructType() | NullType():
            return VariantType()
    return data_type


def widen_type(
    old_type: DataType, new_type: DataType, has_stored_data: bool = True
) -> DataType | None:
    """Widen ``old_type`` to fit ``new_type``, adding struct fields as needed. Return None if only a variant fits both.

    Integers can be promoted to doubles only when ``has_stored_data`` is false.
    """
    match old_type, new_type:
        case (VariantType(), _) | (_, NullType()) | (DoubleType(), LongType()):
            return old_type
        case NullType(), _:
            return new_type
        case (LongType(), DoubleType()) | (_, VariantType()) if not has_stored_data:
            return new_type
        case ArrayType(), ArrayType():
            element_type = widen_type(
                old_type.elementType, new_type.elementType, has_stored_data
            )
            return None if element_type is None else ArrayType(element_type)
        case StructType(), StructType():
            field_types = {field.name: field.dataType for field in old_type}
            for field in new_type:
                field_types[field.name] = widen_type(
                    field_types.get(field.name, field.dataType),
                    field.dataType,
                    has_stored_data,
                )
            if None in field_types.values() or len(
                {name.lower() for name in field_types}
            ) < len(field_types):
                return None
            return StructType([StructField(*field) for field in field_types.items()])
    return old_type if old_type == new_type else None
