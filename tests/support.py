"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltflow.jobs.archive import SCHEMAS
from siltflow.operators.sizes import SMALL_TABLE_SETTING
from siltflow.runtime.files import Location
from siltflow.sources.base import ParquetSource
from siltflow.sources.landing import LandingZone

# Treat every table as large so that small inputs exercise the sampling, salting and slicing code paths.
LARGE_TABLE_SETTINGS = {
    SMALL_TABLE_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Daylight saving time starts on 2025-03-09 in this time zone.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/Los_Angeles"}


def utc_time(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a naive UTC datetime at the given offset from 2025-03-08 00:00."""
    return datetime(2025, 3, 8) + timedelta(hours=hours, **timedelta_kwargs)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, treating naive datetimes as UTC."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, converting timestamps to naive UTC datetimes."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> list:
    cells_floats_last = sorted(
        enumerate(row), key=lambda cell: isinstance(cell[1], float)
    )
    return [(index, value is not None, value) for index, value in cells_floats_last]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for rounding errors in floating-point sums."""
    expected_rows = (
        collect_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else expected
    )
    actual_rows, expected_rows = sorted(collect_tuples(actual), key=_sort_key), sorted(
        expected_rows, key=_sort_key
    )
    if actual_rows != expected_rows:
        assert actual_rows == [
            tuple(map(_approx_if_float, row)) for row in expected_rows
        ]


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def run_sql(archive: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an archive."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{archive}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(actual: DataFrame, archive: str, query: str) -> None:
    expected = run_sql(archive, query)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffle_write_records(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the number of shuffle records its jobs write, based on Spark's stage metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark evicts skipped stages first. They wrote nothing, but every stage that ran must be retained.
    retained_stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    num_completed = sum(
        stage.status().name() == "COMPLETE" for stage in retained_stages
    )
    assert num_completed == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return sum(stage.shuffleWriteRecords() for stage in retained_stages)


def get_compression_codecs(df: DataFrame) -> set[str]:
    """Return the compression codecs used by the Parquet input files of ``df``."""
    footers = [pq.read_metadata(urlparse(file).path) for file in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class FakeUpstreamTable(ParquetSource):
    """An upstream table that tests append to one batch at a time."""

    def send(self, *rows: tuple) -> DataFrame:
        create_df(self.location.spark, self.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.location.path)
        return self.read_stream()


def write_landing_file(
    landing: LandingZone,
    feed: str,
    batch_no: int,
    *lines: str | dict,
    name: str | None = None,
) -> Path:
    """Write a JSON Lines file to a batch folder, simulating an upstream producer."""
    path = Path(
        landing.batch_folder(feed, batch_no).path, name or f"{uuid.uuid4().hex}.json"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ).encode()
    )
    return path


def delete_last_checkpoint_commit(checkpoint: Location) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(checkpoint.path, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
