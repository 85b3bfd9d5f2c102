"""Strict JSON Lines parsing: a line is accepted only if it is exactly one valid JSON object.

Spark's reader is more permissive: it ignores content after the first value, expands an array into multiple records,
and returns partial results for malformed records. Like Spark, these functions reject nesting 1,000 levels deep.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from siltflow.functions.json_types import quoted, string_literal_sql

RECORD_COLUMN = "_record"
FLAT_RECORD_COLUMN = "_plain_record"
PRIMITIVE_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
# A double represents every integer up to this value exactly.
MAX_EXACT_DOUBLE_INTEGER = 2**53

# Required wherever variants are parsed, because duplicate keys in a nested object are valid JSON.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# A random field name that upstream producers cannot predict.
_SENTINEL = f"seal_{secrets.token_hex(6)}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Captures everything before the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'

# Maps each variant type name to its kind of JSON value.
_KIND_BY_VARIANT_TYPE = {
    "STRING": "string",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "OBJECT": "struct",
    "ARRAY": "array",
}


def with_parsed_record(
    df: DataFrame, line_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Add ``RECORD_COLUMN``, a struct of the selected fields as strings, or null if the line is not one JSON object.

    ``aliases`` maps JSON keys to struct field names. Keys must match exactly; for duplicates, the last value is used.
    """
    types = [StringType()] * (len(aliases) + 1)
    parsed_df = _parse_single_object(
        df, line_col, _build_struct_type([*aliases, _SENTINEL], types)
    )
    return parsed_df.withColumn(
        RECORD_COLUMN,
        F.col(RECORD_COLUMN).cast(
            _build_struct_type([*aliases.values(), _SENTINEL], types)
        ),
    )


def with_flat_record(
    df: DataFrame,
    line_col: str,
    aliases: Mapping[str, str],
    types: Mapping[str, str],
    strict_strings: bool = False,
) -> DataFrame:
    """Add ``FLAT_RECORD_COLUMN``, a struct of typed fields, or null if the line does not qualify for this fast path.

    A line qualifies if it is flat and every value has the type from ``PRIMITIVE_TYPES`` that ``types`` specifies.
    Parsing it takes half as long as :func:`with_parsed_record` followed by conversion from strings.

    Spark coerces any JSON value to a string. With ``strict_strings``, string fields accept only JSON strings.
    """
    field_types = [PRIMITIVE_TYPES[types[field]] for field in aliases]
    parsed = from_json(
        line_col, _build_struct_type(aliases, field_types), _STRICT_JSON_OPTIONS
    ).cast(_build_struct_type(aliases.values(), field_types))
    check_templates = {"double": f"(abs({{}}) < {MAX_EXACT_DOUBLE_INTEGER}) IS TRUE"}
    checks = [
        check_templates.get(types[field], "{} IS NOT NULL").format(f"_parsed.`{alias}`")
        for field, alias in aliases.items()
    ]
    parsed_count = _balanced_sum_sql(["0", *(f"int({check})" for check in checks)])
    # Any extra field would add a comma, and the object must end at the line's only closing brace.
    all_fields_parsed = f"{parsed_count} = 1 + octet_length(`{line_col}`) - octet_length(replace(`{line_col}`, ','))"
    # ``contains`` is by far the fastest of Spark's string search functions.
    without_last_byte = (
        f"string(substr(binary(`{line_col}`), 1, octet_length(`{line_col}`) - 1))"
    )
    no_trailing_content = (
        f"endswith(`{line_col}`, '}}') AND NOT contains({without_last_byte}, '}}')"
    )
    is_flat_record = f"{all_fields_parsed} AND {no_trailing_content}"
    if strict_strings:
        string_cols = [
            f"_parsed.`{alias}`"
            for field, alias in aliases.items()
            if types[field] == "string"
        ]
        string_count = _balanced_sum_sql(
            ["0", *(f"int(startswith({col}, '[') IS FALSE)" for col in string_cols)]
        )
        no_arrays = f"{_balanced_sum_sql(['0', *(f'int({col} IS NOT NULL)' for col in string_cols)])} = {string_count}"
        # Without escaped quotes, each key and string value has exactly two quotes, and other values have none.
        quote_count = (
            f"""octet_length(`{line_col}`) - octet_length(replace(`{line_col}`, '"'))"""
        )
        no_escaped_quotes = rf"""NOT contains(`{line_col}`, r'\"')"""
        is_flat_record += f" AND {no_arrays} AND {no_escaped_quotes} AND {quote_count} = 2 * ({parsed_count} + {string_count})"
    record = expr(f"if({is_flat_record}, _parsed, NULL)")
    return (
        df.withColumn("_parsed", parsed)
        .withColumn(FLAT_RECORD_COLUMN, record)
        .drop("_parsed")
    )


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a sum as a balanced tree. Spark's recursive traversal overflows the stack on thousands of chained terms."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _build_struct_type(names: Iterable[str], types: Iterable[DataType]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in zip(names, types, strict=True)
        ]
    )


def with_field_map(df: DataFrame, line_col: str) -> DataFrame:
    """Add ``RECORD_COLUMN``, a map of all top-level fields to variants, or null if the line is not one JSON object.

    A duplicate key gets one entry per value, in input order.
    """
    return _parse_single_object(df, line_col, MapType(StringType(), VariantType()))


def _parse_single_object(
    df: DataFrame, line_col: str, record_type: DataType
) -> DataFrame:
    """Parse each line as the first element of an array that ends with a sentinel object.

    The sentinel is the second element only if the line contains exactly one complete value.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), line_col, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    wrapper_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(record_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    is_valid = f"_parsed.{_CORRUPT_RECORD_COLUMN} IS NULL AND get(_parsed.{_SENTINEL}, 1)['{_SENTINEL}'] IS NOT NULL"
    # A single-row generator blocks predicate pushdown, which would make downstream filters parse the JSON again.
    record = f"explode_outer(array(if({is_valid}, get(_parsed.{_SENTINEL}, 0), NULL))) AS {RECORD_COLUMN}"
    return (
        df.withColumn(
            "_parsed", from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
        )
        .selectExpr("*", record)
        .drop("_parsed")
    )


def raw_json_field_sql(line_expr: str, field: str) -> str:
    """Return SQL that extracts a field's JSON text from a valid line, preserving numeric literals exactly.

    Spark would round-trip decimals through a double, so numbers are first converted to sentinel-delimited strings.
    """
    marked_line = f"""regexp_replace({line_expr}, r'{_NEXT_NUMBER_PATTERN}', '$1"{_SENTINEL}$2{_SENTINEL}"')"""
    field_json = f"from_json({marked_line}, {string_literal_sql(f'{quoted(field)} STRING')})[{string_literal_sql(field)}]"
    return f"""regexp_replace({field_json}, '"?{_SENTINEL}(.*?){_SENTINEL}"?', '$1')"""


def is_blank(line_col: str) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return ~F.col(line_col).startswith("{") & F.col(line_col).rlike(r"^[ \t]*\z")


def kind_of(value: Column) -> Column:
    """Return a variant's kind: bigint, double, boolean, string, struct or array, or null for JSON null."""
    return kind_of_type(schema_of_variant(value))


def kind_of_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its kind, as defined by :func:`kind_of`."""
    type_name = substring_index(substring_index(variant_schema, "<", 1), "(", 1)
    map_entries = ", ".join(
        f"'{variant_type}', '{kind}'"
        for variant_type, kind in _KIND_BY_VARIANT_TYPE.items()
    )
    return try_element_at(expr(f"map({map_entries})"), type_name)
