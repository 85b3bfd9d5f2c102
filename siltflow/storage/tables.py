"""Parquet tables with atomic appends and overwrites.

Spark cannot modify a Parquet directory atomically, so every write goes to a new directory and a small snapshot file
then lists the directories that make up the table. Rows are merged on write, so a read is a plain scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from siltflow.functions.json_types import quoted
from siltflow.operators.changes import DELETED_COL
from siltflow.operators.sizes import (
    SORT_BYTES,
    estimate_bytes,
    create_empty_df,
    cache_row_count,
)
from siltflow.operators.updates import update_where
from siltflow.runtime.files import Journal, Location
from siltflow.runtime.session import WRITE_SETTINGS, default_settings
from siltflow.sources.base import create_file_stream_reader
from siltflow.storage.buckets import Buckets, choose_bucket_count, register_files
from siltflow.storage.columns import (
    evolve_schema,
    build_select_exprs,
    get_column_renames,
)

# Side table for rows rejected by a flow: malformed lines, late rows and changes without a key.
REJECTED_TABLE = "set_aside"

# Empty placeholder directory used as the data path of a table with no rows.
_NO_PART = "none"

_FILE_SETTINGS = {
    **WRITE_SETTINGS,
    # Each row is stored once per layer, and Spark's default codec, Snappy, barely compresses IDs and timestamps.
    "spark.sql.parquet.compression.codec": "zstd",
    # A row group is read by a single task, so cap it at the amount one task should sort.
    "parquet.block.size": str(SORT_BYTES),
}


class FlowStep(NamedTuple):
    """Idempotency key for one write of a flow. A table applies each step only once, even if it is retried."""

    flow: str
    number: int


class TableLayout(NamedTuple):
    """Bucketing and the internal columns ``hidden`` from readers. Hiding ``DELETED_COL`` also hides tombstones."""

    hidden: Collection[str] = ()
    buckets: Buckets | None = None


@dataclass(frozen=True)
class _TableSnapshot:
    """Metadata for one version of a table.

    Attributes:
        schema: the stored schema, in Spark's JSON format.
        parts: the data directories in this version.
        sizes: the row count of each data directory.
        appended: every directory ever appended, in order; None once the table has been overwritten.
        hidden, buckets: the :class:`TableLayout` fields.
        steps: the last step applied by each flow.
        notes: commit metadata supplied by the writer, plus the ``rows_written`` count.
    """

    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    parts: Sequence[str] = ()
    sizes: Mapping[str, int] = field(default_factory=dict)
    appended: Sequence[str] | None = ()
    hidden: Sequence[str] = ()
    buckets: dict | None = None
    steps: Mapping[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def row_count(self) -> int | None:
        return sum(self.sizes.values()) if len(self.sizes) == len(self.parts) else None

    def has_applied(self, step: FlowStep | None) -> bool:
        return step is not None and step.number <= self.steps.get(step.flow, -1)


class Table:
    """A versioned table with atomic commits, so readers never see a partial write.

    A job can read the table it overwrites, and a failed write leaves the table unchanged. Only one writer
    at a time is supported. Files are never deleted; see :meth:`unused_folders`.

    Write methods return the number of rows written. ``after_commit`` is called for every new version.
    """

    def __init__(
        self, folder: Location, after_commit: Callable[[Table], None] | None = None
    ):
        self.folder = folder
        self.spark = folder.spark
        self._after_commit = after_commit
        self._versions = Journal(folder / "versions")
        self._data = folder / "data"

    def side_table(self, name: str) -> Table:
        """Return an auxiliary table that is stored under this one and reset with it."""
        return Table(self.folder / name)

    def side_tables(self) -> list[Table]:
        return [
            table
            for table in map(self.side_table, self.folder.names())
            if table.exists()
        ]

    def version(self) -> int:
        """Return the current version number, or 0 if the table does not exist yet."""
        return self._versions.edition()

    def exists(self) -> bool:
        return self.version() > 0

    def is_empty(self) -> bool:
        return not self._pointer().parts

    def stored_count(self) -> int | None:
        """Return the :meth:`stored` row count without running a job, or None if any directory's count is unknown."""
        return self._pointer().row_count

    def has_applied(self, step: FlowStep | None) -> bool:
        return self._pointer().has_applied(step)

    def layout(self) -> TableLayout:
        snapshot = self._pointer()
        return TableLayout(
            snapshot.hidden, snapshot.buckets and Buckets(**snapshot.buckets)
        )

    def notes(self, version: int | None = None) -> dict:
        """Return the commit metadata of a version."""
        return self._pointer(version).notes

    def last_note(self, name: str, default: object = None) -> object:
        """Return the latest commit metadata value for ``name``, skipping versions without it, such as rewrites."""
        newest_first = map(self.notes, range(self.version(), 0, -1))
        return next(
            (metadata[name] for metadata in newest_first if name in metadata), default
        )

    def all_notes(self, schema: str) -> DataFrame:
        """Return the :meth:`notes` of every version, limited to the fields in ``schema``."""
        metadata_schema = StructType().add("notes", StructType.fromDDL(schema))
        return self.spark.read.json(
            (self.folder / "versions").path, metadata_schema
        ).select("notes.*")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table, excluding the columns and rows hidden by its :class:`TableLayout`."""
        snapshot = self._pointer(version)
        visible_df = _select_visible(self._scan(snapshot), snapshot)
        return (
            visible_df
            if DELETED_COL in snapshot.hidden
            else cache_row_count(visible_df, snapshot.row_count)
        )

    def stored(self) -> DataFrame:
        """Read the table, including tombstones and internal columns."""
        snapshot = self._pointer()
        return self._scan(snapshot).selectExpr(*build_select_exprs(snapshot.columns))

    def stored_in_buckets(self) -> DataFrame:
        """Read the :meth:`stored` rows of a non-empty bucketed table, exposing their partitioning to Spark."""
        snapshot = self._pointer()
        return Buckets(**snapshot.buckets).read(
            self.spark, snapshot.columns, self._pattern(snapshot.parts)
        )

    def read_stream(self, state_dir: Location | None = None) -> DataFrame:
        """Stream the rows committed so far. Successive runs that share a checkpoint read each row once.

        ``state_dir`` is a directory kept and reset with that checkpoint. If given, the first run reads the current
        snapshot, including rewrites. Otherwise it reads all rows as originally appended. Later runs never see
        changes made by :meth:`rewrite`.
        """
        snapshot = self._pointer()
        start_snapshot = self._pointer(self._start_of(state_dir) if state_dir else 0)
        if snapshot.appended is None:
            raise TypeError(
                f"{self.folder.path} changes its rows, so it cannot be read as a stream"
            )
        parts = [
            *start_snapshot.parts,
            *snapshot.appended[len(start_snapshot.appended) :],
        ]
        return _select_visible(
            create_file_stream_reader(self.spark)
            .schema(snapshot.columns)
            .parquet(self._pattern(parts)),
            snapshot,
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table. If it already exists, only validate that ``schema`` is compatible."""
        merged_schema = evolve_schema(self._pointer().columns, schema)
        if not self.exists():
            self._commit(_TableSnapshot(merged_schema.jsonValue()), after=0)

    def append(
        self,
        rows: DataFrame,
        step: FlowStep | None = None,
        notes: Callable[[], dict] = dict,
        layout: TableLayout = TableLayout(),
    ) -> int:
        """Append ``rows``, with :mod:`schema evolution <siltflow.storage.columns>` for new or missing columns.

        ``notes`` is called after the rows are written, so it can return metrics observed during the write.
        """

        def update_snapshot(
            snapshot: _TableSnapshot, new_parts: list[str]
        ) -> _TableSnapshot:
            appended = (
                None if snapshot.appended is None else [*snapshot.appended, *new_parts]
            )
            return replace(
                snapshot, parts=[*snapshot.parts, *new_parts], appended=appended
            )

        snapshot = self._pointer()
        layout = layout._replace(hidden={*snapshot.hidden, *layout.hidden})
        return self._write(rows, snapshot.columns, layout, update_snapshot, step, notes)

    def replace(
        self,
        rows: DataFrame,
        step: FlowStep | None = None,
        notes: Callable[[], dict] = dict,
        layout: TableLayout = TableLayout(),
        counted: str = "true",
    ) -> int:
        """Overwrite the table with ``rows``. Only rows matching the ``counted`` predicate are reported as written."""

        def update_snapshot(
            snapshot: _TableSnapshot, new_parts: list[str]
        ) -> _TableSnapshot:
            return replace(snapshot, parts=new_parts, appended=None)

        return self._write(
            rows, StructType(), layout, update_snapshot, step, notes, counted
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        hidden: Collection[str] = (),
        room_for: int = 0,
    ) -> int:
        """Rewrite the :meth:`stored` rows with ``transform`` without breaking flows that read or write the table.

        A bucketed table is rebucketed for its current size plus ``room_for`` bytes of headroom.
        """
        stored_df, (existing_hidden, buckets) = self.stored(), self.layout()
        rewritten_df = transform(stored_df)
        if buckets:
            buckets = replace(
                buckets,
                count=choose_bucket_count(
                    self.spark, estimate_bytes(stored_df) + room_for
                ),
            )
            rewritten_df = buckets.placed(rewritten_df)
        layout = TableLayout({*existing_hidden, *hidden}, buckets)
        return self._write(
            rewritten_df,
            StructType(),
            layout,
            lambda snapshot, new_parts: replace(snapshot, parts=new_parts),
        )

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> int:
        """Apply ``assignments`` to the rows matching ``condition``."""
        return self.rewrite(lambda rows: update_where(rows, condition, assignments))

    def compact(self, room_for: int = 0) -> int:
        """Compact the table into one directory of full-size files, or rebucket it for its size if bucketed."""
        return self.rewrite(
            lambda rows: rows if self.layout().buckets else rows.hint("rebalance"),
            room_for=room_for,
        )

    def publish(self, schema: str, name: str) -> None:
        """Publish the current version as a view in Spark's catalog, creating ``schema`` if needed."""
        snapshot = self._pointer()
        prefix = f"_files_of_{name.lower()}__"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        stale_tables = [
            table.tableName
            for table in self.spark.sql(
                f"SHOW TABLES IN {schema} LIKE '{prefix}*'"
            ).collect()
        ]
        backing_table = f"{schema}.{prefix}{uuid.uuid4().hex}"
        register_files(
            self.spark, backing_table, snapshot.columns, self._pattern(snapshot.parts)
        )
        columns = ", ".join(build_select_exprs(snapshot.columns, snapshot.hidden))
        view_sql = (
            f"SELECT {columns} FROM {backing_table} WHERE {_not_deleted_sql(snapshot)}"
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {schema}.{quoted(name)} AS {view_sql}"
        )
        if stale_tables:
            self.spark.sql(f"ALTER VIEW {schema}.{quoted(name)} AS {view_sql}")
        for table in stale_tables:
            self.spark.sql(f"DROP TABLE {schema}.{table}")

    def unused_folders(self) -> list[str]:
        """List directories of old versions and failed writes, including in side tables, for a retention job to delete."""
        active_parts = self._pointer().parts
        unused = [
            (self._data / name).path
            for name in self._data.names()
            if name not in (*active_parts, _NO_PART)
        ]
        return unused + [
            path for table in self.side_tables() for path in table.unused_folders()
        ]

    def _pointer(self, version: int | None = None) -> _TableSnapshot:
        return _TableSnapshot(**self._versions.read(version))

    def _scan(self, snapshot: _TableSnapshot) -> DataFrame:
        if snapshot.parts:
            paths = [(self._data / name).path for name in snapshot.parts]
            return self.spark.read.schema(snapshot.columns).parquet(*paths)
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return create_empty_df(self.spark, snapshot.columns)

    def _pattern(self, parts: Sequence[str]) -> str:
        """Return a glob matching ``parts``, since streams and the catalog require a single path."""
        if not parts:
            (self._data / _NO_PART).make_folder()
        return f"{self._data.path}/{{{','.join(parts or [_NO_PART])}}}"

    def _start_of(self, state_dir: Location) -> int:
        start_versions = Journal(state_dir)
        if self.folder.path not in start_versions.read():
            start_versions.write(
                start_versions.read() | {self.folder.path: self.version()}
            )
        return start_versions.read()[self.folder.path]

    def _write(
        self,
        rows: DataFrame,
        base_schema: StructType,
        layout: TableLayout,
        update_snapshot: Callable[[_TableSnapshot, list[str]], _TableSnapshot],
        step: FlowStep | None = None,
        notes: Callable[[], dict] = dict,
        counted: str = "true",
    ) -> int:
        version = self.version()
        snapshot = self._pointer(version)
        if snapshot.has_applied(step):
            return 0
        merged_schema = evolve_schema(base_schema, rows.schema)
        part_name = uuid.uuid4().hex
        observation = Observation()
        rows = rows.withColumnsRenamed(get_column_renames(merged_schema, rows.schema))
        rows = rows.observe(
            observation,
            expr("count(*) AS rows"),
            expr(f"count_if({counted}) AS counted"),
        )
        with default_settings(rows.sparkSession, _FILE_SETTINGS):
            if layout.buckets:
                layout.buckets.write(rows, (self._data / part_name).path)
            else:
                rows.write.parquet((self._data / part_name).path)
        counts = observation.get
        staged = update_snapshot(snapshot, [part_name] if counts["rows"] else [])
        row_counts = {**snapshot.sizes, part_name: counts["rows"]}
        new_snapshot = replace(
            staged,
            schema=merged_schema.jsonValue(),
            sizes={
                part: row_counts[part] for part in staged.parts if part in row_counts
            },
            hidden=sorted(layout.hidden),
            buckets=layout.buckets and asdict(layout.buckets),
            steps=(
                {**snapshot.steps, step.flow: step.number} if step else snapshot.steps
            ),
            notes=notes() | {"rows_written": counts["counted"]},
        )
        self._commit(new_snapshot, after=version)
        return counts["counted"]

    def _commit(self, snapshot: _TableSnapshot, after: int) -> None:
        self._versions.write(asdict(snapshot), after)
        if self._after_commit:
            self._after_commit(self)


def _not_deleted_sql(snapshot: _TableSnapshot) -> str:
    return f"NOT {DELETED_COL}" if DELETED_COL in snapshot.hidden else "true"


def _select_visible(df: DataFrame, snapshot: _TableSnapshot) -> DataFrame:
    return df.filter(_not_deleted_sql(snapshot)).selectExpr(
        *build_select_exprs(snapshot.columns, snapshot.hidden)
    )
