"""Incremental ingestion of JSON files from the landing zone into a bronze table."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from siltflow.functions.json_lines import is_blank
from siltflow.operators.expectations import Expectation
from siltflow.operators.sizes import rebalance_for_write
from siltflow.runtime.session import run_concurrently
from siltflow.sources.landing import LandingZone
from siltflow.sources.records import ParsedLines
from siltflow.sources.schemas import FeedSchema
from siltflow.storage.tables import REJECTED_TABLE, FlowStep, Table
from siltflow.streaming.flows import (
    FlowResult,
    append_with_expectations,
    get_checkpoint_location,
    run_merge_flow,
    report_appends,
)


def get_feed_schema(table: Table, feed: str, declared: Mapping[str, str]) -> FeedSchema:
    """Return the stored schema of a bronze table's source feed."""
    return FeedSchema(table.folder / "feed_schema", feed, declared)


def with_processing_time(records: DataFrame) -> DataFrame:
    """Add a ``processing_time`` column with the timestamp of the current micro-batch."""
    return records.withColumn("processing_time", current_timestamp())


def ingest_json(
    landing: LandingZone,
    feed: str,
    table: Table,
    declared: Mapping[str, str] | None = None,
    *,
    query: Callable[[DataFrame], DataFrame] = with_processing_time,
    rules: Sequence[Expectation] = (),
    widen: bool = True,
    skip_missing: bool = False,
) -> FlowResult:
    """Append records from the feed's new files to ``table``, and malformed lines to its ``REJECTED_TABLE``.

    Files are tracked by path: a file redelivered under another name is ingested again, and deleting a file does not
    remove its rows. Each line is read once. Schema evolution uses the same lines that are then written, so every
    field in them gets a column. A backlog is committed in micro-batches of up to 1 TiB.

    If the feed has no columns yet, its first lines are sampled up front; see :class:`ParsedLines`.

    Args:
        declared: fields with fixed types. All other types are inferred.
        query: transforms the typed records, which include ``batch_no`` and ``source_file``, into the table's rows.
        rules: data quality rules applied to the transformed rows.
        widen: whether to evolve the schema for new fields and types. If False, such lines are kept in ``rescued_line``.
        skip_missing: skip files that go missing after being listed, and report their paths.

    Raises:
        FileNotFoundError: a listed file is missing and ``skip_missing`` is False.
    """
    schema = get_feed_schema(table, feed, declared or {})
    rejected_table = table.side_table(REJECTED_TABLE)

    def check_missing_files(step: FlowStep | None) -> dict:
        missing = landing.missing(_list_micro_batch_files(table, step)) if step else []
        if missing and not skip_missing:
            raise FileNotFoundError(
                f"feed {feed} has lost files that it had not stored yet: {', '.join(missing)}"
            )
        return {"missing_files": missing}

    def ingest_batch(lines_df: DataFrame, step: FlowStep | None) -> int:
        if table.has_applied(step):
            return 0
        check_missing_files(step)
        with ParsedLines(lines_df, schema.columns(), guess=widen) as parsed:
            malformed_df = with_processing_time(parsed.malformed())
            rejected_table.create(malformed_df.schema)
            run_concurrently(
                lines_df.sparkSession,
                lambda: parsed.any_malformed
                and rejected_table.append(rebalance_for_write(malformed_df), step),
                lambda: parsed.any_to_learn
                and widen
                and schema.learn(parsed.profile()),
            )
            output_df = query(parsed.records(schema.columns()))
            return append_with_expectations(
                table,
                output_df,
                step,
                rules,
                partial(check_missing_files, step) if skip_missing else dict,
            )

    run_merge_flow(
        landing.line_stream(feed, skip_missing).filter(~is_blank("line_text")),
        table,
        feed,
        ingest_batch,
    )
    return report_appends(table, feed, rules)


def _list_micro_batch_files(table: Table, step: FlowStep) -> list[str]:
    """List a micro-batch's input files from Spark's file source log in the checkpoint."""
    log_dir = get_checkpoint_location(table, step.flow) / "sources" / "0"
    log_file = next(
        file
        for file in (log_dir / f"{step.number}", log_dir / f"{step.number}.compact")
        if file.exists()
    )
    entries = map(json.loads, log_file.read_text().split("\n")[1:])
    return [
        unquote(entry["path"]) for entry in entries if entry["batchId"] == step.number
    ]
