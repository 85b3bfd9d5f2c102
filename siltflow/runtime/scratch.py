"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from siltflow.runtime.files import Location
from siltflow.runtime.session import WRITE_SETTINGS, default_settings, is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that is removed when the process ends.
    On a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_folder = tempfile.mkdtemp(prefix="siltflow-")
        atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
        sc.setCheckpointDir(temp_folder)
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_scratch_path(spark: SparkSession, prefix: str = "job") -> Location:
    """Return a unique path in the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` to Parquet, by default in the shared folder, and reading it back.

    This also gives Spark accurate size statistics for the result.
    """
    spark = df.sparkSession
    path = (folder or new_scratch_path(spark, "step")).path
    with default_settings(spark, WRITE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``df`` with :func:`checkpoint_to_parquet` and delete the files when the context exits."""
    folder = new_scratch_path(df.sparkSession, "step")
    try:
        yield checkpoint_to_parquet(df, folder)
    finally:
        folder.discard()


class IterationCheckpointer:
    """Truncates lineage on each iteration of a loop, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: Location | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete the previous checkpoint, whose DataFrame can then no longer be read."""
        previous_checkpoint, self._latest = self._latest, new_scratch_path(
            df.sparkSession, "step"
        )
        checkpointed_df = checkpoint_to_parquet(df, self._latest)
        if previous_checkpoint:
            previous_checkpoint.discard()
        return checkpointed_df
