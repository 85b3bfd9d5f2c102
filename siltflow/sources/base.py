"""Common interface and basic implementations for sources that support batch and streaming reads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from siltflow.runtime.files import Location


class Source(Protocol):
    def read(self) -> DataFrame:
        """Read all current rows as a batch DataFrame."""

    def read_stream(self) -> DataFrame:
        """Read the source as a stream that emits each row once."""


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up new files of any age. Spark's default skips files over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


@dataclass(frozen=True)
class ParquetSource:
    """A source backed by a Parquet file or folder."""

    location: Location
    schema: StructType | str

    def read(self) -> DataFrame:
        return self.location.spark.read.schema(self.schema).parquet(self.location.path)

    def read_stream(self) -> DataFrame:
        path = self.location.path
        if self.location.is_file():
            # File streams require a folder or a glob, so express a single file as a glob pattern.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        return (
            create_file_stream_reader(self.location.spark)
            .schema(self.schema)
            .parquet(path)
        )


@dataclass(frozen=True)
class CatalogTable:
    """A Spark catalog table, identified by a one-, two- or three-part name."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        # Refresh Spark's cached file listing to pick up writes from other applications.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.read.table(self.name)

    def read_stream(self) -> DataFrame:
        return create_file_stream_reader(self.spark).table(self.name)


@dataclass(frozen=True)
class DerivedSource:
    """A source that applies a row-level transformation to another source without materializing the result."""

    source: Source
    transform: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.transform(self.source.read())

    def read_stream(self) -> DataFrame:
        return self.transform(self.source.read_stream())
