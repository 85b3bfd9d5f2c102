"""Tests for the storage side effects of jobs and for results that have no SQL equivalent."""

import json
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq

from siltflow.jobs import ingestion, maintenance, refreshes
from siltflow.jobs.archive import WAVES, Archive, in_wave
from siltflow.shop.countries import apply_capital_updates, repair_capitals
from siltflow.shop.customers import erase_deleted_customer_ids
from siltflow.shop.incremental import merge_order_info
from siltflow.shop.orders import enriched_orders, full_order_info
from siltflow.storage.tables import FlowStep
from siltflow.storage.warehouse import Warehouse
from tests.archives import generate_edge_case_tables, write_archive
from tests.support import assert_same_rows, get_compression_codecs


def test_inventory_matches_landed_line_and_byte_counts(spark, awkward_archive):
    line_counts, byte_counts = Counter(), Counter()
    for _, _, feed, batch_no, text in generate_edge_case_tables(seed=1)["landed_lines"]:
        line_counts[feed, batch_no] += 1
        byte_counts[feed, batch_no] += len(text.encode()) + 1
    inventory = (
        ingestion.landed_file_inventory(spark, awkward_archive)
        .filter("file_count >= 1")
        .drop("file_count")
    )
    assert_same_rows(
        inventory, [(*key, line_counts[key], byte_counts[key]) for key in line_counts]
    )


def test_new_fields_are_resolved_despite_name_collisions(spark, tmp_path):
    lines = [
        (1, '{"Channel":"other"}'),
        (7, '{"channel":"web"}'),
        (7, '{"channel":"app","tags":[1,2]}'),
    ]
    archive = write_archive(
        tmp_path,
        landed_lines=[("file", n, "orders", *line) for n, line in enumerate(lines)],
    )
    new_fields = ingestion.orders_bronze_new_fields(spark, archive)
    assert_same_rows(
        new_fields.select("channel", "tag_count"),
        [(None, None), ("web", None), ("app", 2)],
    )


def test_event_log_lists_failed_run_and_recovery_newest_first(spark, awkward_archive):
    events = refreshes.refresh_event_log(spark, awkward_archive).collect()
    assert [event.row_no for event in events] == list(range(1, len(events) + 1))
    runs = [
        (event.run_id, event.event_type) for event in events if event.dataset is None
    ]
    assert runs == [
        (2, "run_completed"),
        (2, "run_started"),
        (1, "run_failed"),
        (1, "run_started"),
    ]

    events_by_key = {(event.dataset, event.event_type): event for event in events}
    assert (
        "notifications_must_be_valid"
        in events_by_key["orders_strict_validation", "flow_failed"].message
    )
    silver = events_by_key["orders_silver", "flow_completed"]
    bronze = events_by_key["orders_bronze", "flow_completed"]
    dropped_count = bronze.rows_written - silver.rows_written
    expected_metrics = {
        "expectation": "valid_customer_id",
        "passed": silver.rows_written,
        "failed": dropped_count,
    }
    assert bronze.rows_written == len(generate_edge_case_tables(seed=1)["raw_orders"])
    assert expected_metrics in json.loads(silver.expectations)


def test_logged_tables_use_zstd_after_failed_run_and_recovery(spark, awkward_archive):
    events = refreshes.refresh_event_log(spark, awkward_archive)
    warehouse = Warehouse(spark, events.inputFiles()[0].rpartition("/events/")[0])
    datasets = [
        event.dataset
        for event in events.filter("dataset IS NOT NULL AND rows_written > 0").collect()
    ]
    assert [
        get_compression_codecs(warehouse.read(dataset)) for dataset in datasets
    ] == [{"ZSTD"}] * 14


def test_export_is_globally_sorted_in_file_name_order(spark, awkward_archive):
    files = sorted(
        maintenance.sorted_status_export(spark, awkward_archive).inputFiles()
    )
    row_numbers = [
        row_no
        for file in files
        for row_no in pq.read_table(urlparse(file).path)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_merge_order_info_matches_full_recompute_after_replay(spark, awkward_archive):
    archive = Archive(spark, awkward_archive)
    orders = archive.orders()
    statuses = archive.statuses()
    countries = archive.countries()
    table = archive.warehouse.table("order_info")
    for wave in (*WAVES, *WAVES):
        increments = orders.filter(in_wave(wave)), statuses.filter(in_wave(wave))
        merge_order_info(table, *increments, countries, FlowStep("silver", wave))
    assert_same_rows(table.read(), full_order_info(orders, statuses, countries))


def test_repair_capitals_matches_fresh_enrichment_and_is_idempotent(
    spark, awkward_archive
):
    archive = Archive(spark, awkward_archive)
    countries = archive.store_countries()
    enriched = archive.warehouse.table("enriched")
    enriched.replace(enriched_orders(archive.orders(), countries.read()))
    apply_capital_updates(countries, archive.read("country_updates"))
    assert repair_capitals(enriched, countries.read()).count() > 0
    assert repair_capitals(enriched, countries.read()).count() == 0
    assert_same_rows(
        enriched.read(), enriched_orders(archive.orders(), countries.read())
    )


def test_customer_id_erasure_is_idempotent(spark, awkward_archive):
    archive = Archive(spark, awkward_archive)
    orders = archive.warehouse.table("orders")
    orders.replace(archive.orders())
    erase_deleted_customer_ids(orders, archive.changes())
    erased_once = orders.read()
    erase_deleted_customer_ids(orders, archive.changes())
    assert erased_once.filter("erased").count() > 0
    assert_same_rows(orders.read(), erased_once)
