import pytest

from siltflow.sources.base import CatalogTable
from siltflow.storage.warehouse import Warehouse
from siltflow.streaming.flows import run_append_flow
from tests.support import FakeUpstreamTable, assert_same_rows


def test_reopened_warehouse_finds_tables_by_name(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(2))
    reopened = Warehouse(spark, warehouse.root.path)
    assert reopened.names() == ["numbers"]
    assert_same_rows(reopened.read("numbers"), [(0,), (1,)])
    with pytest.raises(LookupError, match="letters"):
        reopened.read("letters")


def test_read_stream_rejects_non_append_only_table(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(2))
    with pytest.raises(TypeError, match="cannot be read as a stream"):
        warehouse.read_stream("numbers")


def test_reset_clears_rows_and_checkpoints_without_deleting_files(folder, warehouse):
    stream = FakeUpstreamTable(folder / "inbox", "id int").send((1,))
    run_append_flow(stream, warehouse.table("copy"), "numbers")
    original_table = warehouse.table("copy")
    original_revision = warehouse.revision("copy")

    warehouse.reset(["copy"])
    assert warehouse.find("copy") is None
    assert run_append_flow(stream, warehouse.table("copy"), "numbers").rows_written == 1
    assert warehouse.revision("copy") != original_revision
    assert warehouse.unused_folders() == [original_table.folder.path]
    assert_same_rows(original_table.read(), [(1,)])


def test_catalog_table_supports_batch_and_streaming_reads(spark, warehouse):
    table_name = "spark_catalog.default.attached_numbers"
    warehouse.attach("numbers", CatalogTable(spark, table_name))
    for i in range(2):
        spark.range(i, i + 1).write.mode("append").saveAsTable(table_name)
        result = run_append_flow(
            warehouse.read_stream("numbers"), warehouse.table("copy"), "numbers"
        )
        assert result.rows_written == 1
    assert_same_rows(warehouse.read("copy"), warehouse.read("numbers"))
