"""The input archive for jobs: a directory of Parquet tables containing the data received from the shop."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from siltflow.plans.addons import LIVE_TABLES, REPAIRED_ORDERS, QUARANTINE_TABLES
from siltflow.plans.medallion import medallion
from siltflow.plans.refresh import Pipeline
from siltflow.plans.run_log import EVENT_SCHEMA
from siltflow.runtime.files import Location
from siltflow.runtime.scratch import new_scratch_path
from siltflow.runtime.session import run_concurrently
from siltflow.shop.countries import COUNTRIES_TABLE
from siltflow.shop.feeds import CUSTOMERS, FEED_FIELDS, ORDERS, STATUS
from siltflow.shop.orders import silver_orders
from siltflow.shop.statuses import silver_statuses
from siltflow.sources.base import DerivedSource, ParquetSource
from siltflow.sources.landing import LandingZone
from siltflow.sources.replay import ReplaySource
from siltflow.storage.tables import Table
from siltflow.storage.warehouse import Warehouse

_INGESTION_METADATA_SCHEMA = (
    "batch_no int, source_file string, processing_time timestamp"
)

SCHEMAS = {
    **{
        f"raw_{feed}": ", ".join(
            [
                *(f"{name} {data_type}" for name, data_type in fields.items()),
                _INGESTION_METADATA_SCHEMA,
            ]
        )
        for feed, fields in FEED_FIELDS.items()
    },
    "landed_lines": "file_name string, line_no bigint, feed string, batch_no int, line_text string",
    COUNTRIES_TABLE: "country_code string, country_name string, capital string",
    "country_updates": "update_id bigint, country_code string, capital string, batch_no int",
    "refresh_events": EVENT_SCHEMA,
}

# Incremental jobs use the batches up to this one for the initial load, then process the rest incrementally.
LAST_HISTORICAL_BATCH = 6
HISTORY, NEW_ARRIVALS = WAVES = (1, 2)


def is_history() -> Column:
    return col("batch_no") <= LAST_HISTORICAL_BATCH


def in_wave(wave: int | None) -> Column:
    """Return a predicate matching the archived rows in one of the ``WAVES``, or all rows if ``wave`` is None."""
    return {HISTORY: is_history(), NEW_ARRIVALS: ~is_history(), None: lit(True)}[wave]


class Archive:
    """Provides the archived tables, plus a landing zone and a warehouse to replay them into.

    A new warehouse is created in the shared scratch directory and retained so that results remain readable. Unless
    a landing zone is provided, one is created there too, and is deleted on exit from a ``with`` block.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, landing: LandingZone | None = None
    ):
        self.spark = spark
        self._folder = Location(spark, data_dir)
        self._landing = landing

    def __enter__(self) -> Archive:
        return self

    def __exit__(self, *_) -> None:
        self._copies.discard()

    def source(self, table: str) -> ParquetSource:
        return ParquetSource(self._folder / f"{table}.parquet", SCHEMAS[table])

    def read(self, table: str) -> DataFrame:
        return self.source(table).read()

    def bronze(self, feed: str) -> DataFrame:
        """Return a feed's records in the bronze table schema."""
        return self.read(f"raw_{feed}")

    def orders(self) -> DataFrame:
        """Return the silver orders."""
        return silver_orders(self.bronze(ORDERS))

    def statuses(self) -> DataFrame:
        """Return the silver status events."""
        return silver_statuses(self.bronze(STATUS))

    def changes(self) -> DataFrame:
        """Return the customer CDC events."""
        return self.bronze(CUSTOMERS)

    def countries(self) -> DataFrame:
        return self.read(COUNTRIES_TABLE)

    @cached_property
    def workspace(self) -> Location:
        return new_scratch_path(self.spark)

    @property
    def _copies(self) -> Location:
        """Staging directory for the copies of archived rows being replayed."""
        return self.workspace / "copies"

    @cached_property
    def landing(self) -> LandingZone:
        return self._landing or LandingZone(self.spark, (self._copies / "landing").path)

    @cached_property
    def pipeline(self) -> Pipeline:
        return medallion(self.landing)

    @cached_property
    def warehouse(self) -> Warehouse:
        """A warehouse that falls back to the archive for upstream tables that a job does not build."""
        warehouse = Warehouse(self.spark, (self.workspace / "warehouse").path)
        for feed in FEED_FIELDS:
            warehouse.attach(f"{feed}_bronze", self.source(f"raw_{feed}"))
        warehouse.attach(
            "orders_silver", DerivedSource(self.source("raw_orders"), silver_orders)
        )
        warehouse.attach(
            "status_silver", DerivedSource(self.source("raw_status"), silver_statuses)
        )
        warehouse.attach(COUNTRIES_TABLE, self.source(COUNTRIES_TABLE))
        return warehouse

    def alter(self, dataset: str, **overrides) -> None:
        """Change the definition of one of the pipeline's datasets."""
        self.pipeline = self.pipeline.altered(dataset, **overrides)

    def refreshed(self, *datasets: str) -> DataFrame:
        """Refresh the given pipeline or add-on datasets, and read the last one back from storage."""
        self.pipeline.extended(*LIVE_TABLES, *QUARANTINE_TABLES, REPAIRED_ORDERS).only(
            *datasets
        ).refresh(self.warehouse)
        return self.warehouse.read(datasets[-1])

    def refreshed_in_waves(self, dataset: str, **upstream_dfs: DataFrame) -> DataFrame:
        """Replay the named upstream tables in ``WAVES``, refreshing ``dataset`` after each wave."""
        with self:
            replay_sources = [
                self.replay(name, df) for name, df in upstream_dfs.items()
            ]
            for wave in WAVES:
                for replay_source in replay_sources:
                    replay_source.release(wave)
                result_df = self.refreshed(dataset)
        return result_df

    def store_countries(self) -> Table:
        """Write the country lookup table to the warehouse, overwriting any existing version."""
        table = self.warehouse.table(COUNTRIES_TABLE)
        table.replace(self.countries())
        return table

    def land_records(
        self,
        feeds: Iterable[str] = FEED_FIELDS,
        wave: int | None = None,
        overwrite: bool = False,
    ) -> None:
        """Write the record fields of archived feeds to the landing zone as JSON files."""
        wave_filter = in_wave(wave)
        feed_dfs = {
            feed: self.bronze(feed)
            .filter(wave_filter)
            .select(*FEED_FIELDS[feed], "batch_no")
            for feed in feeds
        }
        write_feed = partial(self.landing.land_records, overwrite=overwrite)
        run_concurrently(
            self.spark,
            *[partial(write_feed, *feed_and_df) for feed_and_df in feed_dfs.items()],
        )

    def land_lines(self, feed: str, wave: int | None = None) -> None:
        """Write a feed's archived raw lines to the landing zone exactly as they were received."""
        self.landing.land_lines(
            self.read("landed_lines").filter((col("feed") == feed) & in_wave(wave))
        )

    def replay(
        self, name: str, df: DataFrame, delivery: Column | None = None
    ) -> ReplaySource:
        """Attach ``df`` as a replay source for the upstream table ``name``, releasing rows in ``WAVES`` by default."""
        if delivery is None:
            delivery = when(is_history(), HISTORY).otherwise(NEW_ARRIVALS)
        replay_source = ReplaySource(self._copies / name, df, delivery)
        self.warehouse.attach(name, replay_source)
        return replay_source
