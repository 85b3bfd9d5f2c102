"""End-to-end CLI test of the medallion pipeline on a week of shop data, with hand-computed expected results.

The records follow the scenario in FIXTURES.md; all customers and email addresses are fictional.
"""

from datetime import date, datetime, timedelta

import pytest

from siltflow.cli import main
from siltflow.shop.feeds import CUSTOMERS, FEED_FIELDS, ORDERS, STATUS
from tests.support import (
    assert_same_rows,
    create_df,
    write_landing_file,
    collect_tuples,
)

# Input records keyed by (feed, batch number). Order 1004 has an invalid flag; order 1005 has a null customer ID.
BATCHES = {
    (ORDERS, 1): [
        (1001, "2026-09-01T10:15:00", 1, "FR", 120.50, "Y"),
        (1002, "2026-09-01T11:30:00", 2, "DE", 89.90, "N"),
        (1003, "2026-09-02T09:00:00", 1, "FR", 250.00, "Y"),
        (1004, "2026-09-02T14:20:00", 3, "ES", 45.00, "INVALID"),
        (1005, "2026-09-03T16:45:00", None, "IT", 75.25, "Y"),
    ],
    (ORDERS, 2): [(2001, "2026-09-04T10:00:00", 2, "DE", 149.99, "Y")],
    (ORDERS, 3): [(3001, "2026-09-06T10:00:00", 4, "IT", 199.99, "Y")],
    (ORDERS, 4): [(3002, "2026-09-07T10:00:00", 1, "FR", 80.00, "Y")],
    (STATUS, 1): [
        (1001, "SHIPPED", "2026-08-01T14:00:00"),
        (1001, "DELIVERED", "2026-09-01T14:00:00"),
        (1002, "CANCELLED", "2026-09-01T12:15:00"),
        (1003, "DELIVERED", "2026-10-02T13:30:00"),
        (1004, "CREATED", "2026-08-15T09:20:00"),
    ],
    (STATUS, 3): [(2001, "DELIVERED", "2026-09-05T12:30:00")],
    (STATUS, 4): [(3001, "DELIVERED", "2026-09-06T15:30:00")],
    (CUSTOMERS, 1): [
        (1, "Alice", "FR", "alice@example.com", "INSERT", 1),
        (2, "Bob", "DE", "bob@example.com", "INSERT", 1),
        (3, "Carlos", "ES", "carlos@example.com", "INSERT", 1),
    ],
    (CUSTOMERS, 2): [
        (1, "Alice", "BE", "alice@example.com", "UPDATE", 3),
        (2, "Bob", "DE", "bob.new@example.com", "UPDATE", 2),
        (3, "Carlos", "ES", "carlos@example.com", "DELETE", 2),
        (4, "Diana", "IT", "diana@example.com", "INSERT", 1),
    ],
    (CUSTOMERS, 3): [(1, "Alice", "DE", "alice@example.com", "UPDATE", 2)],
}
COUNTRIES = [
    ("FR", "France", "Paris"),
    ("DE", "Germany", "Berlin"),
    ("ES", "Spain", "Madrid"),
    ("IT", "Italy", "Rome"),
]

CLI_ARGS_BY_VARIANT = {
    "python": [],
    "sql": ["--definitions"],
    "state_store": ["--state-store-join", "--skip-unchanged"],
}


@pytest.mark.parametrize("flavour", CLI_ARGS_BY_VARIANT)
def test_incremental_refresh_with_late_changes_and_updated_lookup(
    spark, landing, warehouse, flavour
):
    warehouse_args = ["--warehouse", warehouse.root.path]

    def land_and_refresh(*batches):
        for feed, batch_no in batches:
            write_landing_file(
                landing,
                feed,
                batch_no,
                *[dict(zip(FEED_FIELDS[feed], row)) for row in BATCHES[feed, batch_no]]
            )
        assert (
            main(
                [
                    "refresh",
                    "--landing",
                    landing.root.path,
                    *warehouse_args,
                    *CLI_ARGS_BY_VARIANT[flavour],
                ]
            )
            == 0
        )

    def assert_dataset_rows(dataset, columns, expected):
        assert_same_rows(warehouse.read(dataset).select(columns.split()), expected)

    countries_df = create_df(
        spark, "country_code string, country_name string, capital string", COUNTRIES
    )
    warehouse.table("ref_countries").replace(countries_df)

    land_and_refresh(
        (ORDERS, 1),
        (ORDERS, 2),
        (STATUS, 1),
        (STATUS, 3),
        (CUSTOMERS, 1),
        (CUSTOMERS, 2),
    )
    row_counts = dict(
        collect_tuples(warehouse.overview().select("dataset", "row_count"))
    )
    assert (
        row_counts["orders_bronze"],
        row_counts["orders_silver"],
        row_counts["customers_scd2"],
        len(row_counts),
    ) == (6, 5, 6, 14)

    land_and_refresh((ORDERS, 3), (CUSTOMERS, 3))
    main(
        [
            "update",
            "ref_countries",
            *warehouse_args,
            "--set",
            "capital = 'PARIS_V2'",
            "--where",
            "country_code = 'FR'",
        ]
    )
    land_and_refresh((ORDERS, 4), (STATUS, 4))

    assert_dataset_rows(
        "gold_orders_by_date",
        "*",
        [
            (date(2026, 9, 1), 2, 210.40, 105.20, 120.50),
            (date(2026, 9, 2), 1, 250.00, 250.00, 250.00),
            (date(2026, 9, 4), 1, 149.99, 149.99, 149.99),
            (date(2026, 9, 6), 1, 199.99, 199.99, 199.99),
            (date(2026, 9, 7), 1, 80.00, 80.00, 80.00),
        ],
    )
    assert_dataset_rows(
        "full_order_info_gold",
        "order_id capital status",
        [
            (1001, "PARIS_V2", "DELIVERED"),
            (1002, "Berlin", "CANCELLED"),
            (1003, "PARIS_V2", "DELIVERED"),
            (1004, "Madrid", "CREATED"),
            (2001, "Berlin", "DELIVERED"),
            (3001, "Rome", "DELIVERED"),
            (3002, "PARIS_V2", None),
        ],
    )
    assert_dataset_rows(
        "delivered_orders_gold", "order_id", [(1001,), (1003,), (2001,), (3001,)]
    )
    assert_dataset_rows("cancelled_orders_gold", "order_id", [(1002,)])

    french_orders_df = (
        warehouse.read("orders_enriched_silver")
        .filter("country_code = 'FR'")
        .select("order_id", "capital")
    )
    assert_same_rows(
        french_orders_df, [(1001, "Paris"), (1003, "Paris"), (3002, "PARIS_V2")]
    )

    initial_events = [
        (1001, datetime(2026, 9, 1, 14)),
        (1002, datetime(2026, 9, 1, 12, 15)),
    ]
    assert_dataset_rows(
        "order_status_events_streaming",
        "order_id status_timestamp",
        [*initial_events, (3001, datetime(2026, 9, 6, 15, 30))],
    )
    if flavour != "sql":
        expected_delays = [(timedelta(hours=hours),) for hours in (3.75, 0.75, 5.5)]
        assert_dataset_rows(
            "order_status_events_streaming", "status_delay", expected_delays
        )

    assert_dataset_rows(
        "customers_scd1",
        "customer_id name country",
        [(1, "Alice", "BE"), (2, "Bob", "DE"), (4, "Diana", "IT")],
    )
    assert_dataset_rows(
        "customers_scd2",
        "customer_id country email start_at end_at",
        [
            (1, "FR", "alice@example.com", 1, 2),
            (1, "DE", "alice@example.com", 2, 3),
            (1, "BE", "alice@example.com", 3, None),
            (2, "DE", "bob@example.com", 1, 2),
            (2, "DE", "bob.new@example.com", 2, None),
            (3, "ES", "carlos@example.com", 1, 2),
            (4, "IT", "diana@example.com", 1, None),
        ],
    )
