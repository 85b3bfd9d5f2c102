"""Schema inference, persistence and evolution for JSON feeds."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    get,
    lit,
    map_keys,
    nullif,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StructField, VariantType

from siltflow.functions import json_lines
from siltflow.functions.json_lines import (
    MAX_EXACT_DOUBLE_INTEGER,
    PRIMITIVE_TYPES,
    RECORD_COLUMN,
)
from siltflow.functions.json_types import (
    as_variant_sql,
    widen_type,
    quoted,
    to_parquet_compatible_type,
    value_type,
)
from siltflow.functions.numbers import parse_as
from siltflow.runtime.files import Journal, Location

RESCUED_LINE_COL = "rescued_line"
# Reject feeds with more (field, type) pairs than this limit: it indicates the producer uses data as field names.
FIELD_TYPES_SETTING = "spark.siltflow.maxFieldTypes"
_FIELD_TYPES = 20_000

_RESERVED_COLUMNS = (
    "batch_no",
    "source_file",
    "processing_time",
    "line_text",
    RESCUED_LINE_COL,
)
# Type marker for integers that a double cannot represent exactly.
_LARGE_INTEGER = "BIGINT(large)"
# Sampling only determines which lines take the fast path. The schema is always inferred from all lines and fields.
_LINES_TO_GUESS_FROM, _FIELDS_TO_GUESS = 2_000, 64


def profile_fields(parsed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per top-level field and value type: field_name, value_type, line_count, first_batch_no.

    ``parsed_df`` comes from :func:`json_lines.with_field_map`. Lines are pre-aggregated by schema (field names and
    types), so only the few distinct schemas are exploded.
    """
    types = expr(f"""transform(map_values({RECORD_COLUMN}), value -> CASE
        WHEN schema_of_variant(value) != 'BIGINT' THEN schema_of_variant(value)
        WHEN bigint(value) BETWEEN -{MAX_EXACT_DOUBLE_INTEGER} AND {MAX_EXACT_DOUBLE_INTEGER} THEN 'BIGINT'
        ELSE '{_LARGE_INTEGER}' END)""")
    schema_counts = (
        parsed_df.filter(col(RECORD_COLUMN).isNotNull())
        .groupBy(*by, map_keys(RECORD_COLUMN).alias("_names"), types.alias("_types"))
        .agg(count("*").alias("_lines"), F.min("batch_no").alias("batch_no"))
    )
    last_index_of_name = size("_names") - array_position(
        reverse("_names"), col("field_name")
    )
    return (
        schema_counts.select(
            "*", posexplode_outer("_names").alias("_index", "field_name")
        )
        .filter(col("_index") == last_index_of_name)
        .groupBy(*by, "field_name", get("_types", col("_index")).alias("value_type"))
        .agg(
            F.sum("_lines").alias("line_count"),
            F.min("batch_no").alias("first_batch_no"),
        )
    )


def infer_types_from_sample(lines: DataFrame) -> dict[str, DataType]:
    """Infer types for the most frequent fields in the first lines, keeping only those in ``PRIMITIVE_TYPES``."""
    sample_df = json_lines.with_field_map(
        lines.coalesce(1).limit(_LINES_TO_GUESS_FROM), "line_text"
    )
    profile = profile_fields(sample_df).filter(col("value_type") != "VOID")
    kinds = sort_array(collect_set(json_lines.kind_of_type(col("value_type")))).alias(
        "kinds"
    )
    field_stats = profile.groupBy("field_name").agg(
        kinds, F.sum("line_count").alias("lines")
    )
    top_fields = field_stats.orderBy(desc("lines"), "field_name").take(_FIELDS_TO_GUESS)
    type_by_kinds = {
        (kind,): data_type for kind, data_type in PRIMITIVE_TYPES.items()
    } | {("bigint", "double"): DoubleType()}
    return {
        field: type_by_kinds[tuple(kinds)]
        for field, kinds, _ in top_fields
        if tuple(kinds) in type_by_kinds
    }


def column_value_type(column: FieldColumn) -> Column:
    """Build an aggregate expression for the profile ``value_type`` that covers all values of a primitive column."""
    type_name = lit(column.data_type.simpleString().upper())
    if column.data_type != LongType():
        return type_name
    is_large = ~col(quoted(column.name)).between(
        -MAX_EXACT_DOUBLE_INTEGER, MAX_EXACT_DOUBLE_INTEGER
    )
    return when(bool_or(is_large), _LARGE_INTEGER).otherwise(type_name)


def summarize_fields(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a profile to one row per field: field_name, inferred_type, value_count, first_batch_no."""
    kind = json_lines.kind_of_type(col("value_type"))
    return profile.groupBy(*by, "field_name").agg(
        _infer_type(sort_array(collect_set(kind))).alias("inferred_type"),
        F.sum(when(kind.isNotNull(), col("line_count")).otherwise(0)).alias(
            "value_count"
        ),
        F.min("first_batch_no").alias("first_batch_no"),
    )


def _infer_type(kinds: Column) -> Column:
    """Return the type that Spark's JSON reader would infer for a field with these value types."""
    is_mixed_numeric = kinds == array(lit("bigint"), lit("double"))
    return (
        when(size(kinds) == 1, kinds[0])
        .when(is_mixed_numeric, "double")
        .otherwise("string")
    )


def find_invalid_lines(
    lines: DataFrame, declared: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return lines that are 'malformed' or contain a 'bad_value' for a type declared by their ``feed``.

    Adds ``reason`` and lists the invalid field names in ``bad_fields``. Blank lines are ignored.
    """
    checks = [
        (feed, name, data_type)
        for feed, types in declared.items()
        for name, data_type in sorted(types.items())
        if data_type != "string"
    ]
    record = col(RECORD_COLUMN)

    def is_unparseable(name: str, data_type: str) -> Column:
        return (
            record[name].isNotNull()
            & parse_as(f"{RECORD_COLUMN}.{quoted(name)}", data_type).isNull()
        )

    bad_fields = [
        when((col("feed") == feed) & is_unparseable(name, type_), name)
        for feed, name, type_ in checks
    ]
    non_blank_lines = lines.filter(~json_lines.is_blank("line_text"))
    return (
        json_lines.with_parsed_record(
            non_blank_lines, "line_text", {name: name for _, name, _ in checks}
        )
        .withColumn("bad_fields", nullif(concat_ws(",", *bad_fields), lit("")))
        .filter(record.isNull() | col("bad_fields").isNotNull())
        .withColumn("reason", when(record.isNull(), "malformed").otherwise("bad_value"))
        .select(*lines.columns, "reason", "bad_fields")
    )


class FieldColumn(NamedTuple):
    """Mapping from a JSON field to its table column."""

    field: str
    name: str
    data_type: DataType
    declared: bool


class FeedSchema:
    """The persisted schema of a feed, with a column for every field that has had a non-null value.

    Types, including nested types, are inferred from all lines seen so far. ``declared`` pins the types that downstream
    tables rely on, so bad data cannot turn an ID into a string. Columns and struct fields are added but never removed.
    A column with conflicting types becomes a variant, so type widening is lossless.
    """

    def __init__(self, folder: Location, feed: str, declared: Mapping[str, str]):
        self._journal = Journal(folder)
        self._feed = feed
        self._declared = {
            field: PRIMITIVE_TYPES.get(ddl) or DataType.fromDDL(ddl)
            for field, ddl in declared.items()
        }

    def columns(self) -> list[FieldColumn]:
        """Return all columns in the order they were added."""
        stored = {
            field: StructField.fromJson(json)
            for field, json in self._journal.read().get("columns", {}).items()
        }
        return self._extended(
            [
                FieldColumn(field, c.name, c.dataType, False)
                for field, c in stored.items()
            ],
            {},
        )

    def learn(self, profile: DataFrame) -> None:
        """Merge a :func:`profile_fields` result into the stored schema. This operation is idempotent."""
        limit = int(
            profile.sparkSession.conf.get(FIELD_TYPES_SETTING, str(_FIELD_TYPES))
        )
        inferred = profile.filter(
            ~col("field_name").isin(*self._declared) & (col("value_type") != "VOID")
        )
        observed = (
            inferred.select("field_name", "value_type")
            .orderBy("field_name", "value_type")
            .take(limit + 1)
        )
        if len(observed) > limit:
            raise ValueError(
                f"feed {self._feed} has over {limit} field types; mend it or raise {FIELD_TYPES_SETTING}"
            )

        old_state, columns, parse_type = (
            self._journal.read(),
            self.columns(),
            cache(value_type),
        )
        large_int_fields = {
            *old_state.get("large_integers", ()),
            *(field for field, type_name in observed if type_name == _LARGE_INTEGER),
        }
        stored_types = {column.field: column.data_type for column in columns}
        types = dict(stored_types)
        for field, type_name in observed:
            new_type = parse_type(
                "BIGINT" if type_name == _LARGE_INTEGER else type_name
            )
            widened = widen_type(
                types.get(field, new_type), new_type, field in stored_types
            )
            types[field] = (
                VariantType()
                if widened is None
                or widened == DoubleType()
                and field in large_int_fields
                else widened
            )

        columns = self._extended(columns, types)
        columns_json = {
            field: StructField(name, to_parquet_compatible_type(type_)).jsonValue()
            for field, name, type_, _ in columns
        }
        if (
            new_state := {
                "columns": columns_json,
                "large_integers": sorted(large_int_fields),
            }
        ) != old_state:
            self._journal.write(new_state)

    def value_of(self, field: str) -> Column:
        """Return a JSON field's column as a variant, or null if the field is not in the schema."""
        exprs = [
            as_variant_sql(quoted(c.name), c.data_type)
            for c in self.columns()
            if c.field == field
        ]
        return expr(exprs[0] if exprs else "CAST(NULL AS VARIANT)")

    def _extended(
        self, columns: Sequence[FieldColumn], inferred: Mapping[str, DataType]
    ) -> list[FieldColumn]:
        """Apply the declared and ``inferred`` types to ``columns``, adding a column for each new field."""
        names = {column.field: column.name for column in columns}
        types = (
            {column.field: column.data_type for column in columns}
            | dict(inferred)
            | self._declared
        )
        used_names = {*_RESERVED_COLUMNS, *map(str.lower, names.values())}
        for field in types:
            if field not in names:
                names[field] = _make_unique_column_name(field, used_names)
                used_names.add(names[field].lower())
        return [
            FieldColumn(field, names[field], types[field], field in self._declared)
            for field in types
        ]


def _make_unique_column_name(field: str, used_names: Collection[str]) -> str:
    """Return a sanitized, unique column name. Unlike columns, JSON keys are case-sensitive and allow any character."""
    name = re.sub(r"\W", "_", field).lstrip("_") or "field"
    while name.lower() in used_names:
        name += "_"
    return name
