"""All malformed lines and invalid values in this module are synthetic test data."""

import os

import pytest
from pyspark.sql.functions import collect_set, to_json, variant_get

from siltflow.operators.expectations import FAIL, Expectation, ExpectationFailed
from siltflow.sources.records import ParsedLines
from siltflow.sources.schemas import FIELD_TYPES_SETTING, RESCUED_LINE_COL, FeedSchema
from siltflow.storage.tables import REJECTED_TABLE
from siltflow.streaming.flows import run_append_flow, get_checkpoint_location
from siltflow.streaming.ingest import ingest_json
from tests.support import (
    assert_same_rows,
    delete_last_checkpoint_commit,
    write_landing_file,
    session_settings,
)

POSITIVE_ID_RULES = [Expectation("positive", "id > 0", FAIL)]


@pytest.fixture
def bronze(warehouse):
    return warehouse.table("bronze")


def test_ingests_each_file_exactly_once_regardless_of_age_or_deleted_files(
    landing, bronze
):
    first_file = write_landing_file(landing, "feed", 1, {"id": 1}, name="first.json")
    assert ingest_json(landing, "feed", bronze).rows_written == 1
    delete_last_checkpoint_commit(get_checkpoint_location(bronze, "feed"))
    assert ingest_json(landing, "feed", bronze).rows_written == 0

    first_file.unlink()
    os.utime(
        write_landing_file(landing, "feed", 1, {"id": 1}, name="sent again+5%.json"),
        (1e9, 1e9),
    )
    write_landing_file(landing, "feed", 2, {"id": 2}, name="second.json")
    assert ingest_json(landing, "feed", bronze).rows_written == 2
    actual_df = (
        bronze.read()
        .filter("processing_time IS NOT NULL")
        .select("id", "batch_no", "source_file")
    )
    assert_same_rows(
        actual_df,
        [(1, 1, "first.json"), (1, 1, "sent again+5%.json"), (2, 2, "second.json")],
    )


@pytest.fixture
def refused(landing, bronze):
    """Return a file that was discovered but not ingested because it failed an expectation."""
    path = write_landing_file(landing, "feed", 1, {"id": -1}, name="bad file.json")
    with pytest.raises(ExpectationFailed):
        ingest_json(landing, "feed", bronze, rules=POSITIVE_ID_RULES)
    return path


def test_missing_file_fails_ingestion_unless_skipped_and_reported(
    landing, bronze, refused
):
    refused.unlink()
    write_landing_file(landing, "feed", 1, {"id": 1})
    with pytest.raises(FileNotFoundError, match="bad file.json"):
        ingest_json(landing, "feed", bronze, rules=POSITIVE_ID_RULES)
    result = ingest_json(
        landing, "feed", bronze, rules=POSITIVE_ID_RULES, skip_missing=True
    )
    assert result.missing_files == (f"file://{refused}",)
    assert_same_rows(bronze.read().select("id"), [(1,)])


def test_retracting_rejected_file_unblocks_ingestion(landing, bronze, refused):
    landing.take_back([landing.batch_folder("feed", 1)])
    write_landing_file(landing, "feed", 1, {"id": 1})
    ingest_json(landing, "feed", bronze, rules=POSITIVE_ID_RULES)
    assert refused.exists()
    assert_same_rows(bronze.read().select("id"), [(1,)])


def test_types_are_inferred_from_all_lines(landing, bronze):
    lines = [
        {"id": 1, "price": 2, "gift": True, "note": "5"},
        {"price": 2.5, "tags": ["a"], "unset": None},
    ]
    write_landing_file(landing, "feed", 1, *lines)
    ingest_json(landing, "feed", bronze)
    expected_types = {
        "gift": "boolean",
        "id": "bigint",
        "note": "string",
        "price": "double",
        "tags": "array<string>",
    }
    assert bronze.read().dtypes[:5] == list(expected_types.items())


def test_regular_feed_without_declared_fields_skips_variant_parsing(
    landing, bronze, monkeypatch
):
    original_records = ParsedLines.records
    irregular_flags = []

    def records_spy(parsed, columns):
        irregular_flags.append(parsed.any_irregular)
        return original_records(parsed, columns)

    monkeypatch.setattr(ParsedLines, "records", records_spy)
    write_landing_file(
        landing,
        "feed",
        1,
        {"id": 1, "price": 2, "note": "5"},
        {"id": 2, "price": 2.5, "gift": True},
    )
    ingest_json(landing, "feed", bronze)
    assert irregular_flags == [False]
    assert_same_rows(
        bronze.read().select("id", "price", "note", "gift"),
        [(1, 2.0, "5", None), (2, 2.5, None, True)],
    )


def test_infers_types_beyond_initial_sample_without_data_loss(landing, bronze):
    typical_record = {
        "count": 1,
        "exact": 0.5,
        "large": 1,
        "list": "x",
        "note": "x",
        "text": "x",
    }
    outliers = [
        {"count": 1.5},
        '{"exact":0.1234567890123456789012}',
        {"exact": "x"},
        {"large": 2**53 + 1},
    ]
    outliers += [
        {"large": 0.5},
        {"list": ["x"]},
        {"note": 5},
        {"note": 6, "text": '"x"'},
        {"unseen": True},
    ]
    write_landing_file(landing, "feed", 1, *[typical_record] * 2500, *outliers)
    assert ingest_json(landing, "feed", bronze).rows_written == 2509
    variant_cols = dict.fromkeys(("exact", "large", "list", "note"), "variant")
    assert dict(bronze.read().dtypes[:7]) == {
        "count": "double",
        **variant_cols,
        "text": "string",
        "unseen": "boolean",
    }
    distinct_values = (
        bronze.read()
        .agg(
            collect_set("count"), *(collect_set(to_json(name)) for name in variant_cols)
        )
        .first()
    )
    assert list(map(set, distinct_values)) == [
        {1.0, 1.5},
        {"0.5", "0.1234567890123456789012", '"x"'},
        {"1", "9007199254740993", "0.5"},
        {'"x"', '["x"]'},
        {'"x"', "5", "6"},
    ]


def test_schema_evolution_preserves_values_in_bronze_and_downstream(
    landing, bronze, warehouse
):
    downstream_table = warehouse.table("copy")

    def ingest_and_propagate(line):
        write_landing_file(landing, "feed", 1, line)
        assert ingest_json(landing, "feed", bronze).rows_written == 1
        run_append_flow(bronze.read_stream(), downstream_table, "everything")

    ingest_and_propagate({"size": 2**53 + 1, "box": {"width": 1}})
    ingest_and_propagate({"size": 0.5, "colour": "red", "box": {"depth": [2]}})
    for table in (bronze, downstream_table):
        actual_df = table.read().select(
            to_json("size"), "colour", "box.width", "box.depth"
        )
        assert_same_rows(
            actual_df, [("9007199254740993", None, 1, None), ("0.5", "red", None, [2])]
        )
    ingest_and_propagate({"size": "XL", "box": "none"})
    for table in (bronze, downstream_table):
        expected = [("9007199254740993", "1"), ("0.5", None), ('"XL"', None)]
        assert_same_rows(
            table.read().select(
                to_json("size"), variant_get("box", "$.width", "string")
            ),
            expected,
        )


def test_double_column_does_not_round_large_integer(landing, bronze):
    for size in (0.5, 2**53 + 1):
        write_landing_file(landing, "feed", 1, {"size": size})
        ingest_json(landing, "feed", bronze)
    assert_same_rows(
        bronze.read().select(to_json("size")), [("0.5",), ("9007199254740993",)]
    )


def test_declared_string_column_preserves_numeric_literals(landing, bronze):
    tokens = [
        "1.50",
        "1741400000.123",
        "1e999",
        "-0",
        "0.1234567890123456789012",
        "9" * 50,
        '{"a":[1.0,"2.50"]}',
    ]
    write_landing_file(
        landing,
        "feed",
        1,
        *[f'{{"other":"\\"7.0", "note": {token}}}' for token in tokens],
    )
    ingest_json(landing, "feed", bronze, declared={"note": "string"})
    assert_same_rows(bronze.read().select("note"), [(token,) for token in tokens])


def test_column_from_file_arriving_mid_run_is_added_on_next_run(
    landing, bronze, monkeypatch
):
    original_learn = FeedSchema.learn

    def learn_then_write_file(schema, profile):
        original_learn(schema, profile)
        write_landing_file(landing, "feed", 1, {"id": 2, "colour": "red"})

    write_landing_file(landing, "feed", 1, {"id": 1})
    with monkeypatch.context() as patcher:
        patcher.setattr(FeedSchema, "learn", learn_then_write_file)
        ingest_json(landing, "feed", bronze)
    ingest_json(landing, "feed", bronze)
    assert_same_rows(bronze.read().select("id", "colour"), [(1, None), (2, "red")])


def test_nulls_invalid_values_and_quarantines_malformed_lines(landing, bronze):
    invalid_id_line = '{"id":"n/a","price":2}'
    overflow_line = '{"id":3,"price":1e999}'
    write_landing_file(
        landing,
        "feed",
        1,
        '{"id":"1","price":null}',
        invalid_id_line,
        overflow_line,
        "",
        " \t",
        '{"id":4',
        '{"id":5} x',
    )
    ingest_json(landing, "feed", bronze, declared={"id": "bigint", "price": "double"})
    expected = [(1, None, None), (None, 2.0, invalid_id_line), (3, None, overflow_line)]
    assert_same_rows(bronze.read().select("id", "price", RESCUED_LINE_COL), expected)
    assert_same_rows(
        bronze.side_table(REJECTED_TABLE).read().select(RESCUED_LINE_COL),
        [('{"id":4',), ('{"id":5} x',)],
    )


def test_sanitizes_field_names_and_protects_metadata_columns(landing, bronze):
    line = {
        "source_file": "forged",
        "ID": 1,
        "id": 2,
        "a.b`c": 3,
        "": 4,
        "7": 5,
        "_record": 6,
        "größe": 7,
    }
    write_landing_file(landing, "feed", 1, line, name="true.json")
    ingest_json(landing, "feed", bronze)
    columns = [
        "source_file",
        "source_file_",
        "ID",
        "id_",
        "a_b_c",
        "field",
        "7",
        "record",
        "größe",
        RESCUED_LINE_COL,
    ]
    assert_same_rows(
        bronze.read().select(columns),
        [("true.json", "forged", 1, 2, 3, 4, 5, 6, 7, None)],
    )


def test_adds_new_column_after_hundreds_of_junk_fields(landing, bronze):
    for line in ({f"junk{i}": i for i in range(520)}, {"channel": "web"}):
        write_landing_file(landing, "feed", 1, line)
        ingest_json(landing, "feed", bronze)
    assert_same_rows(
        bronze.read().select("junk519", "channel", RESCUED_LINE_COL),
        [(519, None, None), (None, "web", None)],
    )


def test_exceeding_field_limit_raises_error_with_feed_name(spark, landing, bronze):
    write_landing_file(landing, "sensors", 1, {"a": 1, "b": 1, "c": 1})
    with session_settings(spark, {FIELD_TYPES_SETTING: "2"}), pytest.raises(
        ValueError, match="feed sensors"
    ):
        ingest_json(landing, "sensors", bronze)
    assert ingest_json(landing, "sensors", bronze).rows_written == 1
