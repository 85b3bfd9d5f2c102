"""Schema evolution for tables whose files were written with different schemas.

Columns missing from a file read as null. When a column widens to variant, new values go to a continuation column
that is coalesced with the original on read. No files are rewritten and no stored values change.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import StructField, StructType, VariantType

from siltflow.functions.json_types import as_variant_sql, widen_type, quoted

# Metadata key on a continuation column that holds the original column's name.
_CONTINUATION_METADATA_KEY = "continues"


def evolve_schema(stored: StructType, incoming: StructType) -> StructType:
    """Merge the ``incoming`` schema into the ``stored`` schema, adding or widening columns as needed."""
    if stored and set(stored.names).isdisjoint(incoming.names):
        raise ValueError(
            f"the table holds {stored.simpleString()}, not {incoming.simpleString()}"
        )
    columns = {column.name: column for column in stored}
    for column in incoming.toNullable():
        name, target_type = column.name, column.dataType
        if (
            name not in columns
            or widen_type(columns[name].dataType, target_type) == target_type
        ):
            columns[name] = StructField(name, target_type)
        elif target_type == VariantType():
            columns[f"_variant_{name}"] = StructField(
                f"_variant_{name}",
                target_type,
                metadata={_CONTINUATION_METADATA_KEY: name},
            )
        else:
            raise ValueError(
                f"column {name} is stored as {columns[name].dataType.simpleString()}; rebuild the table"
            )
    return StructType(list(columns.values()))


def get_column_renames(stored: StructType, incoming: StructType) -> dict[str, str]:
    """Map variant columns in ``incoming`` to the continuation columns they are written to."""
    variant_cols = {
        column.name for column in incoming if column.dataType == VariantType()
    }
    return {
        name: continuation
        for name, continuation in _get_continuation_columns(stored).items()
        if name in variant_cols
    }


def build_select_exprs(stored: StructType, exclude: Collection[str] = ()) -> list[str]:
    """Build the SQL select expressions for a read, coalescing each column with its continuation column, if any."""
    continuations = _get_continuation_columns(stored)

    def build_expr(column: StructField) -> str:
        name = quoted(column.name)
        if column.name not in continuations:
            return name
        return f"coalesce({quoted(continuations[column.name])}, {as_variant_sql(name, column.dataType)}) AS {name}"

    return [
        build_expr(column)
        for column in stored
        if column.name not in {*exclude, *continuations.values()}
    ]


def _get_continuation_columns(stored: StructType) -> dict[str, str]:
    return {
        column.metadata[_CONTINUATION_METADATA_KEY]: column.name
        for column in stored
        if _CONTINUATION_METADATA_KEY in column.metadata
    }
