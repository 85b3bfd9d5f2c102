"""Test the strict JSON parser against Python's ``json`` module. All malformed lines are synthetic."""

import json
import random

from pyspark.sql.functions import col, parse_json

from siltflow.functions import json_lines
from siltflow.functions.json_lines import FLAT_RECORD_COLUMN, RECORD_COLUMN
from tests.support import create_df, get_executed_plan, session_settings, collect_tuples

NAMES = {"id": "id", "note": "note"}
TYPES = {"id": "bigint", "note": "string"}
VALID_LINES = [
    '{"id":1,"note":"a"}',
    '{"note":"a,b}","id":2}',
    ' { "id" : 3 } ',
    '{"note":"\\u00e9\\n","more":{"x":[1,2]},"id":4}',
    '{"id":null}',
    "{}",
]
MALFORMED_LINES = [
    *(
        "null",
        "7",
        '"text"',
        "[]",
        '[{"id":1}]',
        "{'id':1}",
        '{"id":NaN}',
        '{"id":1,}',
        '{"id":1 "note":"a"}',
    ),
    *(
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}],"x":[{}',
        '{"id":1}]}',
        '{"note":"\\q,"id":1}',
    ),
]


def parse_with_python(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def mutated_lines(spark):
    """Return the sample lines plus fuzzed variants with one character inserted, deleted or replaced."""
    rng = random.Random(0)
    lines = [*VALID_LINES, *MALFORMED_LINES]
    for _ in range(3000):
        line = rng.choice(VALID_LINES)
        pos = rng.randrange(len(line))
        lines.append(
            line[:pos]
            + rng.choice(["", *'{}[]",:\\ 0x'])
            + line[pos + rng.randrange(2) :]
        )
    return create_df(spark, "line string", [(line,) for line in set(lines)])


def test_line_is_parsed_iff_it_is_a_single_json_object(spark):
    lines_df = mutated_lines(spark)
    with session_settings(spark, json_lines.VARIANT_SETTINGS):
        for parsed_df in (
            json_lines.with_parsed_record(lines_df, "line", NAMES),
            json_lines.with_field_map(lines_df, "line"),
        ):
            results = collect_tuples(
                parsed_df.select("line", col(RECORD_COLUMN).isNotNull())
            )
            assert [
                line
                for line, accepted in results
                if accepted != (parse_with_python(line) is not None)
            ] == []


def test_flat_record_preserves_all_fields(spark):
    parsed_df = json_lines.with_flat_record(mutated_lines(spark), "line", NAMES, TYPES)
    flat_records = dict(
        collect_tuples(parsed_df.filter(col(FLAT_RECORD_COLUMN).isNotNull()))
    )
    assert VALID_LINES[0] in flat_records
    for line, record in flat_records.items():
        assert {
            name: value for name, value in record.items() if value is not None
        } == parse_with_python(line)


def test_flat_record_end_check_handles_multibyte_text_without_substring_index(spark):
    expected = {
        '{"note":"é😀"}': True,
        '{"note":"é"}}': False,
        '{"note":"é"}é': False,
        "}": False,
        "": False,
    }
    lines_df = create_df(spark, "line string", [(line,) for line in expected]).coalesce(
        1
    )
    parsed_df = json_lines.with_flat_record(lines_df, "line", NAMES, TYPES)
    assert (
        dict(
            collect_tuples(
                parsed_df.select("line", col(FLAT_RECORD_COLUMN).isNotNull())
            )
        )
        == expected
    )
    assert "substring_index" not in get_executed_plan(parsed_df)


def test_field_names_match_exactly_and_duplicate_keys_keep_last_value(spark):
    lines_df = create_df(
        spark, "line string", [('{"a":"first","A":[1, 2],"a":"last","a.b":true}',)]
    )
    parsed_df = json_lines.with_parsed_record(
        lines_df, "line", {"a": "lower", "A": "upper", "a.b": "dotted"}
    )
    assert collect_tuples(
        parsed_df.select(f"{RECORD_COLUMN}.*").select("lower", "upper", "dotted")
    ) == [("last", "[1,2]", "true")]


def test_kind_of_infers_type_from_json_literal(spark):
    expected = {
        "1": "bigint",
        "1.0": "double",
        "1e2": "double",
        str(2**63): "double",
        '"1"': "string",
    }
    expected |= {"true": "boolean", "{}": "struct", "[]": "array", "null": None}
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_tuples(df.select("text", json_lines.kind_of(parse_json("text")))))
        == expected
    )
