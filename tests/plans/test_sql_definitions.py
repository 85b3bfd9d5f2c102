import re

import pytest

from siltflow.operators.latest import latest_per_key
from siltflow.plans.medallion import medallion
from siltflow.plans.sql_definitions import read_definitions, sql_pipeline
from tests.support import (
    assert_same_rows,
    utc_time,
    write_landing_file,
    get_executed_plan,
    session_settings,
)

# AQE skew join thresholds, scaled down to trigger on a few thousand rows.
AGGRESSIVE_SPLIT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

TIMESTAMPED_FEED_SQL = """
-- kind: streaming_table
-- feed: {feed}
-- drop has_id: id IS NOT NULL
SELECT id, read_time(time) AS {feed}_at FROM STREAM landed;
"""

WATERMARKED_JOIN_SQL = """
-- kind: streaming_table
-- streams: asked, answered
SELECT a.id, answered_at, '{braces}' AS literal
FROM STREAM(asked) WATERMARK asked_at DELAY OF INTERVAL 1 HOUR AS a
JOIN STREAM(answered) WATERMARK answered_at DELAY OF INTERVAL 1 HOUR AS b
  ON a.id = b.id AND answered_at BETWEEN asked_at AND asked_at + INTERVAL 2 HOURS
"""


def test_shop_sql_and_python_pipelines_define_same_datasets(landing):
    def get_dataset_metadata(pipeline):
        return {
            name: (
                type(dataset),
                dataset.quality,
                getattr(dataset, "rules", None),
                getattr(dataset, "interval", None),
            )
            for name, dataset in pipeline.datasets.items()
        }

    assert get_dataset_metadata(
        sql_pipeline(read_definitions(), landing)
    ) == get_dataset_metadata(medallion(landing))


@pytest.mark.parametrize(
    "name", ["full_order_info_gold", "order_status_events_streaming"]
)
def test_aqe_splits_skewed_order_id_partition_in_shop_sql_joins(spark, landing, name):
    def create_input_df(order_id_expr, *columns):
        return spark.range(6000, numPartitions=16).selectExpr(
            f"{order_id_expr} AS order_id", *columns
        )

    order_columns = [
        f"id AS {field}"
        for field in (
            "order_date",
            "customer_id",
            "country_code",
            "amount",
            "notifications",
        )
    ]
    status_df = create_input_df(
        "id", "id AS status", "timestamp_seconds(id) AS status_timestamp"
    )
    inputs = {
        "orders_silver": create_input_df(
            "if(id % 2 = 0, 0, id)",
            "timestamp_seconds(id) AS order_timestamp",
            *order_columns,
        ),
        "status_silver": status_df,
        "latest_status": latest_per_key(status_df, ["order_id"], ["status_timestamp"]),
        "ref_countries": spark.sql(
            "SELECT 0L AS country_code, 'Aland' AS country_name, 'Aville' AS capital"
        ),
    }
    dataset = sql_pipeline(read_definitions(), landing).datasets[name]
    with session_settings(spark, AGGRESSIVE_SPLIT_SETTINGS):
        joined_df = dataset.query(*[inputs[source] for source in dataset.inputs])
        joined_df.collect()
        assert re.search(
            r"SortMergeJoin\(skew=true\) \[\S*order_id", get_executed_plan(joined_df)
        )


def test_custom_definitions_support_feeds_expectations_and_watermarks(
    landing, warehouse
):
    write_landing_file(
        landing, "asked", 1, {"id": 1, "time": "2025-03-08"}, {"time": "2025-03-08"}
    )
    write_landing_file(
        landing,
        "answered",
        1,
        {"id": 1, "time": "2025-03-08T02:00"},
        {"id": 1, "time": "2025-03-08T03:00"},
    )
    definitions = {
        feed: TIMESTAMPED_FEED_SQL.format(feed=feed) for feed in ("asked", "answered")
    } | {"pairs": WATERMARKED_JOIN_SQL}
    results = sql_pipeline(definitions, landing).refresh(warehouse)
    assert results["asked"].expectations == (("has_id", 1, 1),)
    assert_same_rows(warehouse.read("pairs"), [(1, utc_time(2), "{braces}")])


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["tables: t"], "needs the option kind"),
        (["kind: table", "tables: t"], "kind of faulty must be one of"),
        (
            ["kind: view", "tables: t", "coment: misspelt"],
            "cannot take the options coment",
        ),
        (["kind: view"], "needs the option feed, streams or tables"),
        (
            ["kind: streaming_table", "streams: t", "scd_type: 1", "keys: id"],
            "needs the option sequence_by",
        ),
    ],
)
def test_invalid_options_raise_descriptive_errors(landing, options, complaint):
    sql_text = "".join(f"-- {option}\n" for option in options) + "SELECT * FROM t"
    with pytest.raises(ValueError, match=complaint):
        sql_pipeline({"faulty": sql_text}, landing)
