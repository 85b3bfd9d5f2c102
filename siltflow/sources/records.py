"""Parse JSON lines into typed records, reading and parsing each line once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    reverse,
    transform,
)
from pyspark.sql.types import DoubleType, VariantType

from siltflow.functions import json_lines
from siltflow.functions.json_lines import (
    MAX_EXACT_DOUBLE_INTEGER,
    FLAT_RECORD_COLUMN,
    PRIMITIVE_TYPES,
    RECORD_COLUMN,
)
from siltflow.functions.json_types import (
    is_nested,
    quoted,
    string_literal_sql,
    type_sql,
)
from siltflow.functions.numbers import parse_as_sql
from siltflow.sources.schemas import (
    RESCUED_LINE_COL,
    FieldColumn,
    column_value_type,
    infer_types_from_sample,
    profile_fields,
)

# Raw text of a line that the fast path cannot parse; null otherwise.
_IRREGULAR_LINE_COL = "_irregular_line"


class ParsedLines:
    """Context manager that parses and caches a batch of ``line_text``.

    Flat records that match the ``known`` primitive columns are parsed directly into them (the fast path). All others
    are parsed as variants, which can be profiled for schema evolution and then cast to the evolved schema.

    Variants are several times slower, so when no columns are known, ``guess`` uses provisional types from
    :func:`infer_types_from_sample`. In that case, merge :meth:`profile` into the schema before calling :meth:`records`.
    """

    def __init__(
        self, lines: DataFrame, known: Sequence[FieldColumn], guess: bool = False
    ):
        self._lines = lines
        self._carried = [name for name in lines.columns if name != "line_text"]
        sampled_types = infer_types_from_sample(lines) if guess and not known else {}
        self._guessed = [
            FieldColumn(field, f"_guess_{i}", sampled_types[field], False)
            for i, field in enumerate(sampled_types)
        ]
        self._parse(known or self._guessed)

    def _parse(self, columns: Sequence[FieldColumn]) -> None:
        self._plain = {
            column.field: column
            for column in columns
            if column.data_type in PRIMITIVE_TYPES.values()
        }
        names = {field: name for field, name, _, _ in self._plain.values()}
        types = {
            field: data_type.simpleString()
            for field, _, data_type, _ in self._plain.values()
        }
        df = json_lines.with_flat_record(
            self._lines, "line_text", names, types, bool(self._guessed)
        ).selectExpr(
            *map(quoted, self._carried),
            *(f"{FLAT_RECORD_COLUMN}.{quoted(name)}" for name in names.values()),
            f"if({FLAT_RECORD_COLUMN} IS NULL, line_text, NULL) AS {_IRREGULAR_LINE_COL}",
        )
        self._rows = json_lines.with_field_map(df, _IRREGULAR_LINE_COL)

    def __enter__(self) -> ParsedLines:
        self._rows.persist()
        try:
            summary = self._rows.agg(
                count(_IRREGULAR_LINE_COL),
                count(RECORD_COLUMN),
                *map(column_value_type, self._guessed),
            )
            irregular_count, object_count, *self._guessed_types = summary.collect()[0]
        except BaseException:
            self._rows.unpersist()
            raise
        self.any_irregular, self.any_malformed = (
            object_count > 0,
            irregular_count > object_count,
        )
        self.any_to_learn = self.any_irregular or bool(self._guessed)
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def profile(self) -> DataFrame:
        """Return field_name and value_type, as in :func:`profile_fields`, for data the known columns do not cover."""
        profile = profile_fields(self._rows.filter(lit(self.any_irregular))).select(
            "field_name", "value_type"
        )
        if not self._guessed:
            return profile
        types = map_from_arrays(
            lit([column.field for column in self._guessed]), lit(self._guessed_types)
        )
        return profile.union(
            profile.sparkSession.range(0, 1, numPartitions=1).select(explode(types))
        )

    def malformed(self) -> DataFrame:
        """Return the lines that are not a single JSON object, in ``RESCUED_LINE_COL``."""
        malformed_df = self._rows.filter(
            f"{_IRREGULAR_LINE_COL} IS NOT NULL AND {RECORD_COLUMN} IS NULL"
        )
        return malformed_df.select(
            col(_IRREGULAR_LINE_COL).alias(RESCUED_LINE_COL), *self._carried
        )

    def records(self, columns: Sequence[FieldColumn]) -> DataFrame:
        """Project well-formed lines onto ``columns``, which may add to or widen the known columns.

        ``RESCUED_LINE_COL`` preserves the raw line whenever the projection would lose data.
        """
        variant_fields = {
            column.field for column in columns if column.data_type == VariantType()
        }
        lossy_cols = [
            column
            for column in self._guessed
            if column.data_type == DoubleType() and column.field in variant_fields
        ]
        if lossy_cols:
            # Reparse fields wrongly inferred as double to recover the precision that a variant preserves.
            self._rows.unpersist()
            self._guessed, self.any_irregular = [
                column for column in self._guessed if column not in lossy_cols
            ], True
            self._parse(self._guessed)
        df = self._rows.filter(
            f"{_IRREGULAR_LINE_COL} IS NULL OR {RECORD_COLUMN} IS NOT NULL"
        )
        names = [quoted(column.name) for column in columns]
        passthrough_cols = list(map(quoted, self._carried))
        values, rescued_expr = (
            list(map(self._plain_value, columns)),
            "CAST(NULL AS STRING)",
        )
        if self.any_irregular:
            df = _with_raw_values(df, columns)
            parse_exprs = [
                _parse_column_sql(column, index) for index, column in enumerate(columns)
            ]
            df = df.selectExpr(
                "*",
                *(f"{expr} AS _read_{index}" for index, expr in enumerate(parse_exprs)),
            )
            values = [
                f"coalesce({value}, _read_{index})"
                for index, value in enumerate(values)
            ]
            loss_checks = [
                "_has_others",
                *(
                    _has_data_loss_sql(column, index)
                    for index, column in enumerate(columns)
                ),
            ]
            rescued_expr = f"if(_sent IS NOT NULL AND array_contains(array({', '.join(loss_checks)}), true), {_IRREGULAR_LINE_COL}, NULL)"
        return df.selectExpr(
            *map("{} AS {}".format, values, names),
            f"{rescued_expr} AS {RESCUED_LINE_COL}",
            *passthrough_cols,
        )

    def _plain_value(self, column: FieldColumn) -> str:
        if column.field not in self._plain:
            return f"CAST(NULL AS {type_sql(column.data_type)})"
        return f"CAST({quoted(self._plain[column.field].name)} AS {type_sql(column.data_type)})"


def _with_raw_values(df: DataFrame, columns: Sequence[FieldColumn]) -> DataFrame:
    """Add raw values (``_sent``) and types (``_kinds``) in column order, and flag extra fields in ``_has_others``.

    Duplicate keys resolve to their last value. All three columns are null for lines parsed on the fast path.
    """
    fields = f"CAST(array({', '.join(string_literal_sql(column.field) for column in columns)}) AS ARRAY<STRING>)"
    raw_values = f"transform(if(_names IS NULL, NULL, {fields}), name -> get(_values, int(array_position(_names, name)) - 1))"
    return (
        df.withColumns(
            {
                "_names": reverse(map_keys(RECORD_COLUMN)),
                "_values": reverse(map_values(RECORD_COLUMN)),
            }
        )
        .selectExpr(
            "*",
            f"{raw_values} AS _sent",
            f"size(array_except(_names, {fields})) > 0 AS _has_others",
        )
        .withColumn("_kinds", transform("_sent", json_lines.kind_of))
    )


def _parse_column_sql(column: FieldColumn, index: int) -> str:
    """Build SQL to parse a column. Declared types coerce values, quoted or not; inferred types require a match."""
    raw_value = f"_sent[{index}]"
    kind = f"_kinds[{index}]"
    type_name = column.data_type.simpleString()
    cast = f"try_cast({raw_value} AS {type_sql(column.data_type)})"
    if type_name == "variant" or is_nested(column.data_type):
        return f"if({kind} IS NULL, NULL, {cast})"
    if column.declared and type_name == "string":
        cast_preserves_text = (
            f"{kind} IN ('string', 'boolean') OR {kind} = 'bigint' AND {cast} != '0'"
        )
        raw_json = json_lines.raw_json_field_sql(_IRREGULAR_LINE_COL, column.field)
        return f"CASE WHEN {cast_preserves_text} THEN {cast} WHEN {kind} IS NOT NULL THEN {raw_json} END"
    if column.declared:
        is_fraction_for_integer = (
            f"{kind} = 'double'" if type_name == "bigint" else "false"
        )
        return f"if({is_fraction_for_integer}, NULL, {parse_as_sql(f'string({raw_value})', type_name)})"
    is_exact = f"{kind} = 'bigint' AND try_cast({raw_value} AS BIGINT) BETWEEN -{MAX_EXACT_DOUBLE_INTEGER} AND {MAX_EXACT_DOUBLE_INTEGER}"
    return f"if({kind} = '{type_name}' OR {is_exact if type_name == 'double' else 'false'}, {cast}, NULL)"


def _has_data_loss_sql(column: FieldColumn, index: int) -> str:
    """Build a SQL predicate that detects data lost in parsing. Nested values are checked with a JSON round trip."""
    mismatch = f"NOT to_json(try_parse_json(to_json(_read_{index}))) <=> to_json(_sent[{index}])"
    return f"_kinds[{index}] IS NOT NULL AND {mismatch if is_nested(column.data_type) else f'_read_{index} IS NULL'}"
