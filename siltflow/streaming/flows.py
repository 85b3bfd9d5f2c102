"""Flow execution: resume from the checkpoint, process all new data, and stop."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from siltflow.functions.json_lines import VARIANT_SETTINGS
from siltflow.operators.expectations import (
    FAIL,
    RULE_COUNTS_SCHEMA,
    Expectation,
    ExpectationFailed,
    RuleMetricsCollector,
    enforce,
)
from siltflow.operators.sizes import create_empty_df
from siltflow.runtime.files import Journal, Location
from siltflow.runtime.session import WRITE_SETTINGS, default_settings, is_local
from siltflow.storage.tables import FlowStep, Table

# On a local disk, Spark's default checkpoint file manager spawns several processes for each file it commits.
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

Merge = Callable[[DataFrame, FlowStep | None], int]


class RuleCount(NamedTuple):
    """The number of rows that passed and failed a rule."""

    expectation: str
    passed: int
    failed: int


@dataclass(frozen=True)
class FlowResult:
    """The result of one flow run. ``rows_written`` counts inserted and updated rows."""

    rows_written: int
    expectations: tuple[RuleCount, ...] = ()
    missing_files: tuple[str, ...] = ()


def get_checkpoint_location(table: Table, flow_name: str) -> Location:
    """Return the checkpoint location of a flow that writes to ``table``."""
    return table.folder / "checkpoints" / flow_name


def run_merge_flow(
    stream_df: DataFrame,
    table: Table,
    flow_name: str,
    merge_fn: Merge,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> FlowResult:
    """Pass each new micro-batch to ``merge_fn``, which writes to ``table`` and returns the number of rows written.

    After a crash, Spark replays the micro-batch with the same :class:`FlowStep`, which the table skips if it is
    already committed. A stream with no rows yet still creates an empty table. Exceptions from
    ``merge_fn`` are re-raised unwrapped.
    """
    spark, row_counts, errors = table.spark, [], []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            row_counts.append(merge_fn(batch_df, FlowStep(flow_name, batch_id)))
        except Exception as error:
            errors.append(error)
            raise

    settings = {**WRITE_SETTINGS, **VARIANT_SETTINGS, **(settings or {})}
    if is_local(spark):
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with default_settings(spark, settings):
        query = writer.option(
            "checkpointLocation", get_checkpoint_location(table, flow_name).path
        ).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not errors:
                raise
        finally:
            query.stop()
    if errors:
        raise errors[0]
    if not table.exists():
        merge_fn(create_empty_df(spark, stream_df.schema), None)
    return FlowResult(sum(row_counts))


def run_append_flow(
    stream_df: DataFrame,
    table: Table,
    flow_name: str,
    rules: Sequence[Expectation] = (),
    settings: Mapping[str, str] | None = None,
) -> FlowResult:
    """Append a stream's new rows to a table exactly once, enforcing data quality rules.

    Raises:
        ExpectationFailed: a row violated a fail rule. Its micro-batch is not committed and is retried on the
            next run. A run has a single micro-batch unless the source limits the batch size.
    """

    def append_batch(batch_df: DataFrame, step: FlowStep | None) -> int:
        if table.has_applied(step):
            # Spark's streaming state only advances if the micro-batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        return append_with_expectations(table, batch_df, step, rules)

    table.create(stream_df.schema)
    run_merge_flow(stream_df, table, flow_name, append_batch, settings=settings)
    return report_appends(table, flow_name, rules)


def append_with_expectations(
    table: Table,
    df: DataFrame,
    step: FlowStep | None,
    rules: Sequence[Expectation],
    get_metadata: Callable[[], dict] = dict,
) -> int:
    """Append ``df``, enforcing ``rules``. Rule metrics are collected by the write job and committed with the data."""
    collector = RuleMetricsCollector([rule for rule in rules if rule.action != FAIL])
    validated_df = enforce(collector.watching(df), rules) if rules else df
    try:
        return table.append(
            validated_df,
            step,
            lambda: {
                "flow": step and step.flow,
                "outcomes": collector.outcomes(),
                **get_metadata(),
            },
        )
    except (PySparkException, Py4JJavaError) as error:
        for rule in rules:
            if rule.action == FAIL and f"] {rule.failure_message}" in str(error):
                raise ExpectationFailed(rule) from error
        raise


def report_appends(
    table: Table, flow_name: str, rules: Sequence[Expectation]
) -> FlowResult:
    """Aggregate a flow's append metrics since its last report, including commits from runs that later failed."""
    report_journal = Journal(get_checkpoint_location(table, flow_name) / "reported")
    latest_version = table.version()
    versions = range(report_journal.read().get("version", 0) + 1, latest_version + 1)
    commits = [
        commit
        for commit in map(table.notes, versions)
        if commit.get("flow") == flow_name
    ]
    if commits:
        report_journal.write({"version": latest_version})

    def sum_rule_counts(rule: Expectation) -> RuleCount:
        outcomes = [
            outcome
            for commit in commits
            for outcome in commit["outcomes"]
            if outcome["expectation"] == rule.name
        ]
        return RuleCount(
            rule.name,
            *(
                sum(outcome[status] for outcome in outcomes)
                for status in ("passed", "failed")
            ),
        )

    return FlowResult(
        sum(commit["rows_written"] for commit in commits),
        tuple(sum_rule_counts(rule) for rule in rules if rule.action != FAIL),
        tuple(path for commit in commits for path in commit.get("missing_files", ())),
    )


def read_rule_counts(table: Table) -> DataFrame:
    """Return the stored counts for warn and drop rules: one row per rule, append and ``batch_no`` (if present)."""
    return table.all_notes(f"outcomes array<{RULE_COUNTS_SCHEMA}>").select(
        inline("outcomes")
    )
