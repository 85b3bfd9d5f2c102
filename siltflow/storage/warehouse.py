"""A catalog of named tables under one root directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from siltflow.operators.joins import join_lookup
from siltflow.operators.profiles import union_with_source_tag
from siltflow.runtime.files import Journal, Location
from siltflow.sources.base import Source
from siltflow.storage.tables import Table

_OVERVIEW_SCHEMA = (
    "dataset string, quality string, kind string, comment string, row_count bigint"
)


class UnknownDataset(LookupError):
    """Raised when a dataset is not found in the pipeline or the warehouse."""


class Query(NamedTuple):
    """A transformation and its inputs: the ``streams``, the ``tables``, and any ``optional`` tables that exist."""

    function: Callable[..., DataFrame]
    streams: Sequence[str] = ()
    tables: Sequence[str] = ()
    optional: Sequence[str] = ()


class Warehouse:
    """Resolves tables by name and tracks their metadata and lineage.

    A dataset's data, side tables and flow checkpoints share the directory of its current generation, so
    starting a new generation resets them all at once without deleting anything.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._catalog = Journal(self.root / "catalog")
        self._generations = Journal(self.root / "generations")
        self._publication = Journal(self.root / "publication")
        self._attached: dict[str, Source | Query] = {}

    def _folder(self, name: str) -> Location:
        return (
            self.root
            / "datasets"
            / name
            / f"generation_{self._generations.read().get(name, 1)}"
        )

    def table(self, name: str) -> Table:
        return Table(self._folder(name), after_commit=partial(self._publish, name))

    def attach(self, name: str, source: Source | Query) -> None:
        """Register a query or external source as ``name``. A stored table with the same name takes precedence."""
        self._attached[name] = source

    def find(self, name: str) -> Source | Query | None:
        """Resolve ``name`` to a table, source or query, or return None if it is unknown."""
        table = self.table(name)
        return table if table.exists() else self._attached.get(name)

    def source(self, name: str) -> Source | Query:
        resolved = self.find(name)
        if resolved is None:
            raise UnknownDataset(
                f"the warehouse at {self.root.path} has no table {name}"
            )
        return resolved

    def read(self, name: str) -> DataFrame:
        source = self.source(name)
        if isinstance(source, Query):
            return source.function(
                *map(self.read, source.streams), *self._whole_inputs(source)
            )
        return source.read()

    def read_stream(self, name: str, state_dir: Location | None = None) -> DataFrame:
        """Read a dataset as a stream, excluding purged rows. See :meth:`Table.read_stream` for ``state_dir``."""
        source = self.source(name)
        if isinstance(source, Query):
            return source.function(*self.inputs_of(source, state_dir))
        return self.without_purged(
            source.read_stream(state_dir)
            if isinstance(source, Table)
            else source.read_stream()
        )

    def inputs_of(
        self, query: Query, state_dir: Location | None = None
    ) -> list[DataFrame]:
        return [
            *(self.read_stream(name, state_dir) for name in query.streams),
            *self._whole_inputs(query),
        ]

    def _whole_inputs(self, query: Query) -> list[DataFrame]:
        return [
            self.read(name)
            for name in (*query.tables, *filter(self.find, query.optional))
        ]

    def purged(self, column: str) -> Table:
        """Return the table of purged ``column`` values, such as customer IDs, whose rows must never be stored again."""
        return Table(self.root / "purged" / column)

    def without_purged(self, df: DataFrame) -> DataFrame:
        for column in (self.root / "purged").names():
            if column in df.columns and not self.purged(column).is_empty():
                df = join_lookup(df, self.purged(column).read(), [column], "left_anti")
        return df

    def publish_to(self, schema: str) -> None:
        """Publish every stored dataset as ``<schema>.<name>`` in Spark's catalog, now and after each commit."""
        if self._publication.read() != {"schema": schema}:
            self._publication.write({"schema": schema})
        for name, table in self.tables().items():
            self._publish(name, table)

    def _publish(self, name: str, table: Table) -> None:
        if schema := self._publication.read().get("schema"):
            table.publish(schema, name)

    def revision(self, name: str) -> str | None:
        """Return a token that changes with every write to the table, or None for an attached dataset."""
        table = self.table(name)
        return (
            None
            if name in self._attached and not table.exists()
            else f"{table.folder.path}@{table.version()}"
        )

    def tables(self) -> dict[str, Table]:
        """Return all stored tables, keyed by name."""
        return {
            name: table
            for name in (self.root / "datasets").names()
            if (table := self.table(name)).exists()
        }

    def names(self) -> list[str]:
        """Return the sorted names of all stored and attached datasets."""
        return sorted({*self.tables(), *self._attached})

    def register_views(self) -> None:
        """Register each dataset's current state as a temp view, skipping queries whose inputs do not exist yet."""
        for name in self.names():
            with suppress(UnknownDataset):
                self.read(name).createOrReplaceTempView(name)

    def record(self, entries: Mapping[str, dict]) -> None:
        """Upsert dataset metadata (kind, quality, comment and inputs) into the catalog."""
        existing = self._catalog.read()
        if existing | dict(entries) != existing:
            self._catalog.write(existing | dict(entries))

    def entries(self) -> dict[str, dict]:
        """Return the metadata saved by :meth:`record`, keyed by dataset."""
        return self._catalog.read()

    def reset(self, names: Iterable[str]) -> None:
        """Atomically reset the given datasets by starting a new generation of each."""
        generations = self._generations.read()
        self._generations.write(
            generations | {name: generations.get(name, 1) + 1 for name in names}
        )

    def unused_folders(self) -> list[str]:
        """List directories of old generations, old versions and failed writes. Call only after a successful refresh."""
        unused = []
        for name in (self.root / "datasets").names():
            current = self._folder(name)
            generations = [
                current.parent / generation for generation in current.parent.names()
            ]
            unused += [
                generation.path
                for generation in generations
                if generation.path != current.path
            ]
            unused += Table(current).unused_folders()
        return unused

    def overview(self) -> DataFrame:
        """Summarize each stored dataset in the catalog: dataset, quality, kind, comment, row_count."""
        summaries = {
            name: self.read(name).agg(
                *[
                    lit(entry[field]).cast("string").alias(field)
                    for field in ("quality", "kind", "comment")
                ],
                count("*").alias("row_count"),
            )
            for name, entry in self.entries().items()
            if self.table(name).exists()
        }
        return (
            union_with_source_tag(summaries, "dataset")
            if summaries
            else self.spark.createDataFrame([], _OVERVIEW_SCHEMA)
        )
