"""The append-only event log for pipeline refreshes, and the reports built from it."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from siltflow.functions.times import micros_between, utc_date
from siltflow.runtime.files import Journal, Location
from siltflow.storage.warehouse import Warehouse
from siltflow.streaming.flows import FlowResult

EVENT_SCHEMA = (
    "event_id bigint, run_id bigint, logged_at timestamp, severity string, event_type string, dataset string, "
    "message string, rows_written bigint, "
    "expectations array<struct<expectation: string, passed: bigint, failed: bigint>>"
)

_EVENT_IDS_PER_RUN = 1_000_000


class RunLog:
    """Event log for a single refresh. Events are persisted immediately, so they survive if the run is killed."""

    def __init__(self, warehouse: Warehouse):
        self._folder = _get_events_folder(warehouse)
        self.run_id = Journal(warehouse.root / "runs").write({})
        self._event_ids = count(self.run_id * _EVENT_IDS_PER_RUN)

    def add(
        self,
        event_type: str,
        message: str,
        dataset: str | None = None,
        result: FlowResult | None = None,
    ) -> None:
        event = {
            "event_id": next(self._event_ids),
            "run_id": self.run_id,
            "logged_at": datetime.now(UTC).isoformat(),
            "severity": "ERROR" if event_type.endswith("_failed") else "INFO",
            "event_type": event_type,
            "dataset": dataset,
            "message": message,
        }
        if result:
            event["rows_written"] = result.rows_written
            event["expectations"] = [
                rule._asdict() for rule in result.expectations
            ] or None
            if result.missing_files or any(rule.failed for rule in result.expectations):
                event["severity"] = "WARN"
        (self._folder / f"{event['event_id']}.json").write_new(json.dumps(event))


def _get_events_folder(warehouse: Warehouse) -> Location:
    return warehouse.root / "events"


def read_events(warehouse: Warehouse) -> DataFrame:
    """Read the events logged by all refreshes of a warehouse."""
    spark = warehouse.spark
    folder = _get_events_folder(warehouse)
    return (
        spark.read.json(folder.path, EVENT_SCHEMA)
        if folder.exists()
        else spark.createDataFrame([], EVENT_SCHEMA)
    )


def get_latest_events(events_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest events, newest first, numbered by ``row_no``. Each task outputs at most ``limit`` rows."""
    newest_first = [desc("logged_at"), desc("event_id")]
    row_number = F.row_number().over(Window.orderBy(*newest_first)).alias("row_no")
    return events_df.orderBy(*newest_first).limit(limit).select(row_number, "*")


def compute_quality_trend(events_df: DataFrame) -> DataFrame:
    """Compute the run, pass and fail counts and the failure rate per UTC day, dataset and expectation."""
    counts_df = events_df.select(
        utc_date("logged_at").alias("log_date"),
        "dataset",
        "run_id",
        explode("expectations"),
    )
    return (
        counts_df.filter(col("col").isNotNull())
        .groupBy("log_date", "dataset", "col.expectation")
        .agg(
            count_distinct("run_id").alias("runs"),
            F.sum(coalesce("col.passed", lit(0))).alias("passed"),
            F.sum(coalesce("col.failed", lit(0))).alias("failed"),
        )
        .withColumn("failure_rate", try_divide("failed", col("passed") + col("failed")))
    )


def summarize_runs(events_df: DataFrame) -> DataFrame:
    """Return one row per refresh with its outcome, duration, rows written and first failed dataset."""
    event_type = col("event_type")
    outcome = (
        when(bool_or(event_type == "run_failed"), "failed")
        .when(bool_or(event_type == "run_completed"), "completed")
        .otherwise("unfinished")
    )
    rows_written = F.sum(when(event_type == "flow_completed", col("rows_written")))
    first_failure = F.min(
        when(event_type == "flow_failed", struct("logged_at", "event_id", "dataset"))
    )
    return events_df.groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"),
        micros_between(F.min("logged_at"), F.max("logged_at")).alias("duration_us"),
        outcome.alias("outcome"),
        count_if(event_type == "flow_completed").alias("flows_completed"),
        coalesce(rows_written, lit(0)).alias("rows_written"),
        first_failure["dataset"].alias("failed_dataset"),
    )
