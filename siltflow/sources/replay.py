"""Replay archived rows, one delivery at a time, into a folder that streaming queries can read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from siltflow.runtime.files import Location
from siltflow.runtime.session import WRITE_SETTINGS, default_settings
from siltflow.sources.base import create_file_stream_reader


class ReplaySource:
    """A source that starts empty and exposes one delivery per call to :meth:`release`.

    ``rows`` is partitioned by the integer ``delivery`` in a single write, so each release only moves a folder.
    """

    def __init__(self, folder: Location, rows: DataFrame, delivery: Column):
        self._spark = folder.spark
        self._schema = rows.schema
        self._pending = folder / "pending"
        self._released = folder / "released"
        with default_settings(self._spark, WRITE_SETTINGS):
            rows.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
                self._pending.path
            )
        self._released.make_folder()

    def pending(self) -> list[int]:
        """Return the non-empty deliveries that have not been released, in ascending order."""
        return sorted(
            int(name.removeprefix("delivery=")) for name in self._pending.names()
        )

    def release(self, delivery: int) -> None:
        """Make a delivery visible to readers. No-op if it has no rows."""
        folder = self._pending / f"delivery={delivery}"
        if folder.exists():
            folder.move_to(self._released / f"delivery_{delivery}")

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._released.path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        return (
            create_file_stream_reader(self._spark)
            .schema(self._schema)
            .parquet(self._released.path, recursiveFileLookup=True)
        )
