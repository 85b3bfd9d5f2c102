"""Helpers for running this package's Python functions on Spark executors."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from siltflow.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application.

    Does nothing if the library was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = new_scratch_path(spark, "library") / "siltflow-modules.zip"
    archive_path.write_new(buffer.getvalue())
    sc.addPyFile(archive_path.path)
    _contexts_with_library.add(sc)


def decoded(text: pa.Scalar) -> str:
    """Decode a binary scalar as UTF-8. Null becomes an empty string, and invalid bytes become U+FFFD."""
    return (text.as_py() or b"").decode(errors="replace")


def map_batches(
    spark: SparkSession,
    func: Callable[[pa.Array], Iterator[pa.Array]],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` to each Arrow batch of a column. It may yield several arrays of the Spark type ``return_type``."""
    ship_library(spark)

    @arrow_udf(return_type)
    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)

    # The UDF is deterministic, but is marked otherwise so Catalyst does not re-evaluate it for a filter on its result.
    return apply_to_batches.asNondeterministic()(column)


def map_texts(
    spark: SparkSession, func: Callable[[str], object], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to each :func:`decoded` value of a text column, using :func:`map_batches`."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> Iterator[pa.Array]:
        yield pa.array([func(decoded(text)) for text in texts], arrow_type)

    return map_batches(spark, process_batch, return_type, text.cast("binary"))
