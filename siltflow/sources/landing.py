"""Landing zone for JSON Lines files under ``<root>/<feed>/batch_NNN``."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from siltflow.runtime.files import Journal, Location
from siltflow.runtime.session import WRITE_SETTINGS, default_settings
from siltflow.sources.base import create_file_stream_reader

_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
# Set the separator explicitly so that an embedded carriage return does not split a line.
_LINE_SEP_OPTIONS = {"lineSep": "\n"}
_ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Split a large backlog across several commits so that a failure does not lose all progress.
_BYTES_PER_COMMIT = 2**40
# Gzip files are not splittable (one task per file), so keep them small.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "200000",
}


def _extract_folder_name(path: Column, levels_up: int) -> Column:
    """Extract an ancestor folder's name. Avoids a regex because Spark evaluates this for every line."""
    return substring_index(substring_index(path, "/", -1 - levels_up), "/", 1)


def _extract_feed(path: Column) -> Column:
    """Extract the feed name: the batch folder's parent, or the file's own folder if it is not in a batch."""
    return (
        when(_extract_batch_no(path).isNull(), _extract_folder_name(path, 1))
        .otherwise(_extract_folder_name(path, 2))
        .alias("feed")
    )


def _extract_batch_no(path: Column) -> Column:
    folder = _extract_folder_name(path, 1)
    return (
        when(folder.startswith("batch_"), substring_index(folder, "_", -1))
        .try_cast("int")
        .alias("batch_no")
    )


def _decode_uri(name: Column) -> Column:
    """Decode a file name or path. Spark reports these URI-encoded, e.g. a space as ``%20``."""
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)


def _parse_partition_value(folder: str) -> str:
    """Parse the value from a partition folder such as ``batch_no=7``. Slashes stay escaped to prevent traversal."""
    return unquote(folder.partition("=")[2]).replace("/", "%2F")


def _get_file_key(path: str) -> str:
    """Return the ``feed/batch/file`` suffix, which uniquely identifies a file independently of the root path."""
    return "/".join(path.split("/")[-3:])


class LandingZone:
    """Reads files landed by producers and writes landing files on their behalf.

    Files from other runs are never physically deleted. They are soft-deleted by marking their paths as *superseded*,
    which excludes them from all reads through this class.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._superseded = Journal(self.root / "_superseded")
        self._own_files: set[str] = set()

    def batch_folder(self, feed: str, batch_no: int) -> Location:
        if feed.startswith((".", "_")):
            raise ValueError(f"Spark would not read a feed named {feed!r}")
        return self.root / feed / f"batch_{batch_no:03d}"

    def land_records(
        self, feed: str, records: DataFrame, overwrite: bool = False
    ) -> None:
        """Write each row as one JSON line, like :meth:`land_lines`. Nulls and non-finite doubles are omitted.

        Files are gzip-compressed because every line repeats the field names.
        """
        double_cols = [
            name for name, data_type in records.dtypes if data_type == "double"
        ]
        finite_exprs = {
            name: when(F.abs(name) < math.inf, col(name)) for name in double_cols
        }
        writer = (
            records.withColumns({**finite_exprs, "feed": lit(feed)})
            .write.format("json")
            .options(**_COMPRESSION_OPTIONS)
        )
        self._land(
            writer.options(
                ignoreNullFields=True,
                timeZone="UTC",
                timestampFormat=_ISO_TIMESTAMP_FORMAT,
            ),
            overwrite,
        )

    def land_lines(self, lines: DataFrame, overwrite: bool = False) -> None:
        """Write ``line_text`` to new files, partitioned by ``feed`` and ``batch_no``.

        Only folders that receive rows are modified. ``overwrite`` first clears them with :meth:`take_back`.
        """
        self._land(
            lines.select("feed", "batch_no", "line_text").write.format("text"),
            overwrite,
        )

    def _land(self, writer: DataFrameWriter, overwrite: bool) -> None:
        """Write all partitions to a hidden staging folder in one pass, then move the finished files into place."""
        staging = self.root / f"_incoming-{uuid.uuid4().hex}"
        try:
            with default_settings(self.spark, WRITE_SETTINGS):
                writer.partitionBy("feed", "batch_no").options(
                    **_LINE_SEP_OPTIONS
                ).save(staging.path)
            moves = [
                (
                    staging / feed / batch,
                    self.batch_folder(
                        _parse_partition_value(feed), int(_parse_partition_value(batch))
                    ),
                )
                for feed in staging.names()
                for batch in (staging / feed).names()
            ]
            if overwrite:
                self.take_back(target for _, target in moves)
            for staged, target in moves:
                self._move_in(staged, target)
        finally:
            staging.discard()

    def take_back(self, folders: Iterable[Location]) -> None:
        """Atomically mark all files in these batch folders as superseded. Rows already in bronze are unaffected."""
        files = [folder / name for folder in folders for name in folder.names()]
        if files:
            paths = {
                *self._superseded_paths(),
                *(_get_file_key(file.path) for file in files),
            }
            self._superseded.write({"paths": sorted(paths)})
        for file in files:
            if file.path in self._own_files:
                file.discard()

    def missing(self, paths: Iterable[str]) -> list[str]:
        """Return the paths that no longer exist and are not marked as superseded."""
        list_names = cache(lambda folder: set(Location(self.spark, folder).names()))
        superseded = set(self._superseded_paths())
        missing_paths = [
            path
            for path in paths
            if path.rpartition("/")[2] not in list_names(path.rpartition("/")[0])
        ]
        return [path for path in missing_paths if _get_file_key(path) not in superseded]

    def _superseded_paths(self) -> list[str]:
        return self._superseded.read().get("paths", [])

    def _current(self, df: DataFrame) -> DataFrame:
        """Filter out superseded files. Spark pushes down file metadata filters, so these files are never opened."""
        superseded = self._superseded_paths()
        if not superseded:
            return df
        return df.filter(
            ~_decode_uri(substring_index("_metadata.file_path", "/", -3)).isin(
                superseded
            )
        )

    def _move_in(self, staged: Location, target: Location) -> None:
        names = staged.names()
        if target.exists():
            for name in names:
                (staged / name).move_to(target / name)
        else:
            target.parent.make_folder()
            staged.move_to(target)
        self._own_files.update((target / name).path for name in names)

    def _feed_folder(self, feed: str) -> str:
        """Return the feed's folder path, creating the folder if needed so that a feed without files reads as empty."""
        folder = self.root / feed
        if not folder.exists():
            folder.make_folder()
        return folder.path

    def line_stream(self, feed: str, skip_missing: bool = False) -> DataFrame:
        """Stream the feed's raw lines, reading each file once: line_text, batch_no, source_file."""
        reader = create_file_stream_reader(self.spark).options(
            maxBytesPerTrigger=_BYTES_PER_COMMIT, ignoreMissingFiles=skip_missing
        )
        return self._current(
            reader.options(**_RECURSIVE_LOOKUP_OPTIONS, **_LINE_SEP_OPTIONS).text(
                self._feed_folder(feed)
            )
        ).select(
            col("value").alias("line_text"),
            _extract_batch_no(col("_metadata.file_path")),
            _decode_uri(col("_metadata.file_name")).alias("source_file"),
        )

    def read_records(
        self, feed: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the feed's current records with Spark's JSON reader and add ``batch_no``."""
        records = self.spark.read.options(
            **_RECURSIVE_LOOKUP_OPTIONS, **_LINE_SEP_OPTIONS
        ).json(self._feed_folder(feed), schema)
        return self._current(records).select(
            "*", _extract_batch_no(col("_metadata.file_path"))
        )

    def files(self) -> DataFrame:
        """List non-empty data files without opening them: feed, batch_no, path, byte_count, modified_at."""
        self.root.make_folder()
        listing = (
            self.spark.read.format("binaryFile")
            .options(**_RECURSIVE_LOOKUP_OPTIONS)
            .load(self.root.path)
        )
        return self._current(listing).select(
            _extract_feed(col("path")),
            _extract_batch_no(col("path")),
            "path",
            col("length").alias("byte_count"),
            col("modificationTime").alias("modified_at"),
        )

    def inventory(self) -> DataFrame:
        """Return file, line and byte counts per feed and batch."""
        files = self.files()
        line_counts = (
            self._current(
                self.spark.read.options(
                    **_RECURSIVE_LOOKUP_OPTIONS, **_LINE_SEP_OPTIONS
                ).text(self.root.path)
            )
            .groupBy(col("_metadata.file_path").alias("file"))
            .agg(count("*").alias("line_count"))
            .select(
                _extract_feed(_decode_uri(col("file"))),
                _extract_batch_no(col("file")),
                "line_count",
            )
        )
        return (
            files.unionByName(line_counts, allowMissingColumns=True)
            .groupBy("feed", "batch_no")
            .agg(
                count("path").alias("file_count"),
                F.sum("line_count").alias("line_count"),
                F.sum("byte_count").alias("byte_count"),
            )
        )
