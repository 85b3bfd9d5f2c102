import gzip
from pathlib import Path

import pytest

from siltflow.sources.landing import LandingZone
from tests.support import assert_same_rows, create_df, write_landing_file

FIELDS = "id bigint, text string"
SCHEMA = f"{FIELDS}, batch_no int"


def test_records_round_trip_unchanged(spark, landing):
    rows = [
        (2**62, ' two\nlines\r"é" 😀 ', 1),
        (None, "", 1),
        (None, None, 1),
        (None, None, 1),
        (1, "x", 1234),
    ]
    landing.land_records("notes", create_df(spark, SCHEMA, rows))
    assert (landing.root / "notes").names() == ["batch_001", "batch_1234"]
    assert_same_rows(landing.read_records("notes", FIELDS), rows)


def test_large_batch_is_split_into_compressed_files(spark, landing):
    records_df = spark.range(0, 250_000, numPartitions=1).selectExpr(
        "id", "string(id % 7) AS text", "1 AS batch_no"
    )
    landing.land_records("notes", records_df)
    compressed_parts = [
        path.read_bytes()
        for path in Path(landing.batch_folder("notes", 1).path).glob("part-*")
    ]
    decompressed_bytes = b"".join(map(gzip.decompress, compressed_parts))
    assert (len(compressed_parts), decompressed_bytes.count(b"\n")) == (2, 250_000)
    assert sum(map(len, compressed_parts)) < len(decompressed_bytes) / 4
    assert landing.read_records("notes", FIELDS).distinct().count() == 250_000


def test_append_and_overwrite_affect_only_target_batch(spark, landing):
    landing.land_records(
        "notes", create_df(spark, SCHEMA, [(1, "a", 1), (2, "a", 2), (3, "a", 3)])
    )
    landing.land_records("notes", create_df(spark, SCHEMA, [(1, "appended", 1)]))
    landing.land_records(
        "notes", create_df(spark, SCHEMA, [(2, "overwritten", 2)]), overwrite=True
    )
    expected = [(1, "a", 1), (1, "appended", 1), (2, "overwritten", 2), (3, "a", 3)]
    assert_same_rows(landing.read_records("notes", FIELDS), expected)


def test_overwrite_supersedes_external_file_without_deleting_it(spark, landing):
    external_file = write_landing_file(
        landing, "notes", 1, {"id": 1, "text": "theirs"}, name="their 100%.json"
    )
    LandingZone(spark, landing.root.path).land_records(
        "notes", create_df(spark, SCHEMA, [(2, "ours", 1)]), overwrite=True
    )
    assert_same_rows(landing.read_records("notes", FIELDS), [(2, "ours", 1)])
    assert_same_rows(landing.inventory().select("file_count", "line_count"), [(1, 1)])
    assert external_file.exists()


def test_inventory_counts_files_newlines_and_bytes(landing):
    write_landing_file(landing, "notes", 1, "é", "", "a\rb")
    write_landing_file(landing, "notes", 1, "x")
    write_landing_file(landing, "notes", 1, "a marker, not data", name="_SUCCESS")
    write_landing_file(landing, "other", 12, "yz")
    Path(landing.root.path, "other", "outside any batch.json").write_text("{}\n")
    assert_same_rows(
        landing.inventory(),
        [("notes", 1, 2, 4, 10), ("other", 12, 1, 1, 3), ("other", None, 1, 1, 3)],
    )


def test_feed_names_are_escaped_or_rejected_to_prevent_path_traversal(spark, landing):
    schema = "feed string, batch_no int, line_text string"
    landing.land_lines(
        create_df(
            spark, schema, [("Rücknahme #1 (50%)", -1, "x"), ("a/../../b", 0, "x")]
        )
    )
    assert_same_rows(
        landing.inventory(),
        [("Rücknahme #1 (50%)", -1, 1, 1, 2), ("a%2F..%2F..%2Fb", 0, 1, 1, 2)],
    )
    with pytest.raises(ValueError, match="would not read"):
        landing.land_lines(create_df(spark, schema, [("..", 1, "x")]))
