import pytest

from siltflow.cli import JOBS, main
from siltflow.jobs import audits_sql, gold_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    write_landing_file,
)


@pytest.fixture
def places(landing, warehouse):
    return ["--landing", landing.root.path, "--warehouse", warehouse.root.path]


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    return run_cli


def test_seeds_refreshes_and_queries_archive(
    spark, run, places, awkward_archive, tmp_path
):
    landing_args = places[:2]
    warehouse_args = places[2:]
    run("seed", "--archive", awkward_archive, *places)
    assert "batch_012" in run("files", *landing_args)

    report = run(
        "refresh",
        *places,
        "--only",
        "orders_bronze",
        "orders_silver",
        "gold_orders_by_date"
    )
    assert "broke valid_customer_id" in report

    run(
        "sql",
        *places,
        "--output",
        str(tmp_path / "result"),
        "SELECT * FROM orders_gold_input"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        awkward_archive,
        gold_sql.REPORTABLE_ORDERS_SQL,
    )
    assert "processing_time" in run("sql", *places, "DESCRIBE TABLE orders_bronze")
    assert "run_started" in run(
        "sql", *places, "SELECT * FROM event_log ORDER BY logged_at LIMIT 1"
    )
    assert "run_completed" in run("log", *warehouse_args, "--rows", "1")
    assert "materialized_view" in run("datasets", *warehouse_args)

    assert run("unused", *warehouse_args) == ""
    run("refresh", *places, "--only", "orders_silver", "--rebuild", "orders_silver")
    assert run("unused", *warehouse_args).strip().endswith("orders_silver/generation_1")


def test_failed_refresh_reports_rule_and_exits_with_error(
    run, places, awkward_archive, capsys
):
    run("seed", "--archive", awkward_archive, "--wave", "1", *places)
    assert (
        main(
            [
                "refresh",
                *places,
                "--strict",
                "--only",
                "orders_bronze",
                "orders_strict_validation",
            ]
        )
        == 1
    )
    assert "notifications_must_be_valid" in capsys.readouterr().err


def test_fixed_schemas_rescue_new_field_instead_of_adding_column(
    run, places, landing, warehouse
):
    line = '{"order_id":1,"carrier":"bicycle"}'
    write_landing_file(landing, "status", 1, line)
    run("refresh", *places, "--fixed-schemas", "--only", "status_bronze")
    assert "carrier" not in warehouse.read("status_bronze").columns
    assert_same_rows(
        warehouse.read("status_bronze").select("order_id", "rescued_line"), [(1, line)]
    )


def test_compaction_between_refreshes_creates_no_downstream_duplicates(
    run, places, landing, warehouse
):
    for order_id in (1, 2, 3):
        write_landing_file(landing, "orders", 1, {"order_id": order_id})
        run("refresh", *places, "--only", "orders_bronze", "orders_strict_validation")
        run("compact", "orders_bronze", *places[2:])
    assert len(warehouse.read("orders_bronze").inputFiles()) == 1
    assert_same_rows(
        warehouse.read("orders_strict_validation").select("order_id"),
        [(1,), (2,), (3,)],
    )


@pytest.fixture
def place_orders(spark, run, places, landing, warehouse):
    """Mark customer 1 as deleted and return a function that lands (order_id, customer_id) rows and runs a refresh."""
    countries_df = create_df(
        spark,
        "country_code string, country_name string, capital string",
        [("XA", "Aland", "Old Town")],
    )
    warehouse.table("ref_countries").replace(countries_df)
    write_landing_file(
        landing,
        "customers_cdc",
        1,
        {"customer_id": 1, "operation": "DELETE", "sequence": 2},
        {"customer_id": 1},
    )

    def write_orders_and_refresh(orders, *refresh_args):
        common_fields = {
            "order_timestamp": "2025-03-08",
            "country_code": "XA",
            "amount": 5.0,
            "notifications": "Y",
        }
        write_landing_file(
            landing,
            "orders",
            1,
            *[
                {"order_id": order_id, "customer_id": customer_id, **common_fields}
                for order_id, customer_id in orders
            ]
        )
        run("refresh", *places, *refresh_args)

    return write_orders_and_refresh


def test_repair_and_erasure_persist_after_next_refresh(
    run, places, warehouse, place_orders
):
    refresh_args = [
        "--only",
        "orders_bronze",
        "customers_cdc_bronze",
        "orders_silver",
        "orders_enriched_silver",
    ]
    place_orders([(10, 1), (20, 2)], *refresh_args)
    run(
        "update",
        "ref_countries",
        *places[2:],
        "--set",
        "capital = 'New Town'",
        "--where",
        "true"
    )
    assert "2 rows repaired" in run("repair", *places[2:])
    run("erase", "orders_silver", *places[2:])
    place_orders([(30, 2)], *refresh_args)
    assert_same_rows(
        warehouse.read("orders_silver").select("order_id", "customer_id"),
        [(10, None), (20, 2), (30, 2)],
    )
    capitals_df = warehouse.read("orders_enriched_silver").select("order_id", "capital")
    assert_same_rows(capitals_df, [(order_id, "New Town") for order_id in (10, 20, 30)])


def test_purged_customer_remains_excluded_from_all_tables(
    spark, run, places, landing, warehouse, place_orders
):
    place_orders([(10, 1), (20, 2)], "--publish", "spark_catalog.purged_shop")
    run("purge", *places)
    assert_same_rows(
        spark.sql("SELECT order_id FROM spark_catalog.purged_shop.orders_bronze"),
        [(20,)],
    )
    assert_same_rows(
        spark.sql("SELECT total_orders FROM purged_shop.gold_orders_by_date"), [(1,)]
    )
    assert warehouse.table("customers_scd1").side_table("set_aside").read().count() == 0

    write_landing_file(
        landing,
        "status",
        1,
        *[
            {"order_id": order_id, "status_timestamp": "2025-03-08"}
            for order_id in (10, 20)
        ]
    )
    place_orders([(30, 1)])
    assert_same_rows(
        spark.sql("SELECT order_id FROM purged_shop.order_status_events_streaming"),
        [(20,)],
    )
    place_orders([(40, 2)], "--rebuild", "orders_bronze", "--only", "orders_bronze")
    assert_same_rows(
        spark.sql("SELECT order_id FROM purged_shop.orders_bronze"), [(20,), (40,)]
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [("cancellation_model", "risk"), ("delivery_model", "predicted_hours")],
)
def test_saved_model_scores_new_orders(
    spark, run, places, place_orders, tmp_path, model, column
):
    refresh_args = [
        "--only",
        "orders_bronze",
        "orders_silver",
        "status_bronze",
        "status_silver",
    ]
    place_orders([(10, 1)], *refresh_args)
    assert model in run("train", model, *places[2:])
    place_orders([(20, 2)], *refresh_args)
    run(
        "score",
        model,
        *places[2:],
        "--where",
        "order_id > 10",
        "--output",
        str(tmp_path / "scores")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scores"))
        .dropna(subset=column)
        .select("order_id"),
        [(20,)],
    )


def test_attaches_catalog_table_under_alias(spark, run, places):
    spark.sql("SELECT 'Aville' AS capital").write.saveAsTable("attached_countries")
    attach_args = ["--attach", "ref_countries=spark_catalog.default.attached_countries"]
    assert "Aville" in run("sql", *places, *attach_args, "SELECT * FROM ref_countries")


def test_unknown_dataset_is_reported_without_traceback(spark, places, capsys):
    assert main(["refresh", *places, "--only", "orders_platinum"]) == 1
    assert capsys.readouterr().err == "siltflow: there is no dataset orders_platinum\n"


def test_job_writes_full_result_regardless_of_row_limit(
    spark, run, awkward_archive, tmp_path
):
    output_path = str(tmp_path / "result")
    run(
        "job",
        "layer_reconciliation",
        "--archive",
        awkward_archive,
        "--output",
        output_path,
        "--rows",
        "1",
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        awkward_archive,
        audits_sql.DROPPED_ROWS_BY_LAYER_SQL,
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__.splitlines()[0] in help_text
        for name, job in JOBS.items()
    )
