"""Dataset types used to define a pipeline."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from siltflow.operators.changes import ChangeFeed
from siltflow.operators.expectations import Expectation
from siltflow.operators.intervals import Interval
from siltflow.operators.sizes import small_sorts
from siltflow.runtime.files import Location
from siltflow.sources.landing import LandingZone
from siltflow.storage.warehouse import Query, Warehouse
from siltflow.streaming.changes import ChangeMerge, run_cdc_flow
from siltflow.streaming.flows import (
    FlowResult,
    run_append_flow,
    get_checkpoint_location,
)
from siltflow.streaming.ingest import ingest_json, with_processing_time
from siltflow.streaming.stateful import (
    RIGHT_SALTS,
    ROCKSDB_STATE_SETTINGS,
    run_state_store_join_flow,
)
from siltflow.streaming.waiting import PENDING_TABLE, StreamPair, run_join_flow

STREAMING_TABLE = "streaming_table"
MATERIALIZED_VIEW = "materialized_view"
VIEW = "view"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, kw_only=True)
class Dataset(ABC):
    """Base class for pipeline datasets. ``quality`` is the medallion layer, such as bronze, silver or gold."""

    kind: ClassVar[str]

    name: str
    comment: str = ""
    quality: str | None = None

    @property
    @abstractmethod
    def inputs(self) -> tuple[str, ...]:
        """The names of the upstream datasets that this dataset reads."""

    @abstractmethod
    def update(self, warehouse: Warehouse) -> FlowResult:
        """Bring the dataset up to date with its inputs."""

    def _reader(self, warehouse: Warehouse, flow: str) -> Location:
        """Return the location where ``flow`` records the starting versions of its streaming inputs."""
        return get_checkpoint_location(warehouse.table(self.name), flow) / "starts"


@dataclass(frozen=True, kw_only=True)
class _QueryDataset(Dataset):
    """A dataset defined by ``query``, which receives the following inputs as DataFrames, in order.

    Attributes:
        streams: Inputs that are read incrementally.
        tables: Inputs that are read in full on every refresh.
        optional: Additional tables, omitted if they do not exist yet.
    """

    query: Callable[..., DataFrame] = _identity
    streams: tuple[str, ...] = ()
    tables: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.streams, *self.tables, *self.optional)

    @property
    def flow_name(self) -> str:
        return self.name

    @property
    def _definition(self) -> Query:
        return Query(self.query, self.streams, self.tables, self.optional)

    def read_inputs(self, warehouse: Warehouse) -> list[DataFrame]:
        return warehouse.inputs_of(
            self._definition, self._reader(warehouse, self.flow_name)
        )

    def rows(self, warehouse: Warehouse) -> DataFrame:
        return self.query(*self.read_inputs(warehouse))


@dataclass(frozen=True, kw_only=True)
class View(_QueryDataset):
    """A named query that is not materialized."""

    kind = VIEW

    def update(self, warehouse: Warehouse) -> FlowResult:
        warehouse.attach(self.name, self._definition)
        return FlowResult(0)


@dataclass(frozen=True, kw_only=True)
class MaterializedView(_QueryDataset):
    """A table that is recomputed from its current inputs and overwritten on every refresh."""

    kind = MATERIALIZED_VIEW

    def update(self, warehouse: Warehouse) -> FlowResult:
        df = self.rows(warehouse)
        with small_sorts(df):
            return FlowResult(warehouse.table(self.name).replace(df))


@dataclass(frozen=True, kw_only=True)
class _FlowTarget(_QueryDataset):
    """A table that processes each input row once. ``flow`` names its checkpoint and defaults to the table name."""

    kind = STREAMING_TABLE

    flow: str | None = None

    @property
    def flow_name(self) -> str:
        return self.flow or self.name


@dataclass(frozen=True, kw_only=True)
class AppendedTable(_FlowTarget):
    """An append-only streaming table whose new rows are checked against the expectations in ``rules``."""

    rules: tuple[Expectation, ...] = ()

    def update(self, warehouse: Warehouse) -> FlowResult:
        settings = ROCKSDB_STATE_SETTINGS if len(self.streams) > 1 else {}
        return run_append_flow(
            self.rows(warehouse),
            warehouse.table(self.name),
            self.flow_name,
            self.rules,
            settings,
        )


@dataclass(frozen=True, kw_only=True)
class IngestedTable(AppendedTable):
    """A table that ingests a feed's JSON records from the landing zone. See :func:`ingest_json` for the attributes."""

    landing: LandingZone
    feed: str
    declared: Mapping[str, str] = field(default_factory=dict)
    widen: bool = True
    skip_missing: bool = False
    query: Callable[..., DataFrame] = with_processing_time

    def update(self, warehouse: Warehouse) -> FlowResult:
        def query(records_df: DataFrame) -> DataFrame:
            return warehouse.without_purged(self.query(records_df))

        options = {
            "query": query,
            "rules": self.rules,
            "widen": self.widen,
            "skip_missing": self.skip_missing,
        }
        return ingest_json(
            self.landing,
            self.feed,
            warehouse.table(self.name),
            self.declared,
            **options,
        )


class AppendFlow(NamedTuple):
    """A named flow that applies ``query`` to the dataset ``stream`` and appends to a :class:`FanInTable`."""

    name: str
    stream: str
    query: Callable[[DataFrame], DataFrame] = _identity


@dataclass(frozen=True, kw_only=True)
class FanInTable(Dataset):
    """A table that is created empty from ``schema`` and populated by multiple append ``flows``.

    Each flow has its own checkpoint, so adding or restarting one does not replay the others. Columns that a flow
    omits are filled with nulls.
    """

    kind = STREAMING_TABLE

    schema: str
    flows: tuple[AppendFlow, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        return tuple(flow.stream for flow in self.flows)

    def update(self, warehouse: Warehouse) -> FlowResult:
        table = warehouse.table(self.name)
        table.create(StructType.fromDDL(self.schema))

        def run_flow(flow: AppendFlow) -> FlowResult:
            stream_df = warehouse.read_stream(
                flow.stream, self._reader(warehouse, flow.name)
            )
            return run_append_flow(flow.query(stream_df), table, flow.name)

        return FlowResult(
            sum(result.rows_written for result in map(run_flow, self.flows))
        )


@dataclass(frozen=True, kw_only=True)
class ChangeTable(_FlowTarget):
    """An SCD type 1 or type 2 table, maintained by applying the query's CDC records with ``merge``."""

    feed: ChangeFeed
    merge: ChangeMerge

    def update(self, warehouse: Warehouse) -> FlowResult:
        return run_cdc_flow(
            self.rows(warehouse),
            warehouse.table(self.name),
            self.flow_name,
            self.feed,
            self.merge,
        )


@dataclass(frozen=True, kw_only=True)
class CorrelatedTable(_FlowTarget):
    """A stream-stream inner join defined by ``query``. Each matched pair is written once.

    Attributes:
        interval: Maximum event-time gap between matching rows, which determines how long rows are buffered.
        lateness: Watermark delay, i.e. how far a row may lag behind the latest row in its stream.
        columns: Columns retained in buffered rows. Each side selects those present in its schema.
        in_state_store: Buffer rows in Spark's state store instead of a side table. Changing this requires a rebuild.
    """

    interval: Interval
    lateness: timedelta
    columns: tuple[str, ...]
    in_state_store: bool = False

    def update(self, warehouse: Warehouse) -> FlowResult:
        input_dfs = self.read_inputs(warehouse)
        left_df, right_df = (
            df.select(*[name for name in self.columns if name in df.columns])
            for df in input_dfs
        )
        streams = StreamPair(left_df, right_df, self.interval, self.lateness)
        table = warehouse.table(self.name)
        if table.side_table(
            PENDING_TABLE if self.in_state_store else RIGHT_SALTS
        ).exists():
            raise ValueError(
                f"the waiting rows of {self.name} are kept elsewhere; rebuild the table"
            )
        if self.in_state_store:
            # A purge cannot delete rows buffered in Spark's state store, so filter the join output instead.
            backlog = tuple(map(warehouse.read, self.streams))
            purge_filter = warehouse.without_purged
            return run_state_store_join_flow(
                streams, table, self.flow_name, self.query, backlog, sift=purge_filter
            )
        return run_join_flow(streams, table, self.flow_name, self.query)


@dataclass(frozen=True, kw_only=True)
class CustomTable(_QueryDataset):
    """A table updated by a custom flow. ``maintain`` receives the input DataFrames followed by the target table."""

    kind = STREAMING_TABLE

    maintain: Callable[..., FlowResult]

    def update(self, warehouse: Warehouse) -> FlowResult:
        return self.maintain(*self.read_inputs(warehouse), warehouse.table(self.name))
