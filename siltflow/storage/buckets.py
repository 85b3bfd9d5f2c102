"""Native Spark bucketing for merge targets, so that only the incoming batch is shuffled."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from siltflow.functions.json_types import string_literal_sql
from siltflow.operators.sizes import is_small, cache_row_count
from siltflow.operators.skew import HotKeys
from siltflow.runtime.session import get_shuffle_partitions

KEY_HASH_COL = "_key_hash"

_BUCKET_BYTES = 64 * 1024 * 1024


def choose_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Choose a bucket count from the core count and table size, capped at the number of shuffle partitions."""
    return min(
        max(spark.sparkContext.defaultParallelism, table_bytes // _BUCKET_BYTES),
        get_shuffle_partitions(spark),
    )


@dataclass(frozen=True)
class Buckets:
    """A table layout that buckets rows by ``KEY_HASH_COL``, a hash of ``keys``, and sorts them by ``keys``.

    A null-safe join on the keys themselves would not use the bucketing. Hot keys are salted across several
    hashes: ``salts`` maps each hot key's unsalted hash, as a string, to its salt count.
    """

    keys: Sequence[str]
    count: int
    salts: Mapping[str, int] = field(default_factory=dict)

    def with_hot_keys_of(self, df: DataFrame, row_count: int | None = None) -> Buckets:
        """Return a copy that salts the hot keys in ``df``. Salt counts only grow, so stored rows still match."""
        hot_keys_df = HotKeys(
            cache_row_count(
                df.select(xxhash64(*self.keys).alias(KEY_HASH_COL)), row_count
            ),
            [KEY_HASH_COL],
        ).salts
        detected_salts = (
            {}
            if hot_keys_df is None
            else {str(key): count for key, count in hot_keys_df.collect()}
        )
        increased_salts = {
            key: count
            for key, count in detected_salts.items()
            if count > self.salts.get(key, 1)
        }
        return replace(self, salts={**self.salts, **increased_salts})

    def placed(self, df: DataFrame) -> DataFrame:
        """Add ``KEY_HASH_COL`` and repartition to one partition per bucket."""
        salt = (
            pmod(spark_partition_id(), self._salts_of_key()) if self.salts else lit(0)
        )
        return self._with_hash(df, salt).repartition(self.count, KEY_HASH_COL)

    def sought(self, lookup_df: DataFrame) -> DataFrame:
        """Replace the keys in ``lookup_df`` with one row per salted ``KEY_HASH_COL``, for joining to stored rows."""
        salted_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self._salts_of_key() - 1))
        )
        hashed_df = self._with_hash(salted_df, col("_salt")).drop("_salt", *self.keys)
        if is_small(hashed_df):
            return broadcast(hashed_df)
        # A shuffle hash join preserves the stored row order, but each bucket's hashes must fit in memory.
        bucketed_df = hashed_df.repartition(self.count, KEY_HASH_COL)
        return (
            bucketed_df.hint("shuffle_hash")
            if is_small(hashed_df, share=self.count)
            else bucketed_df
        )

    def write(self, bucketed_df: DataFrame, path: str) -> None:
        with _temporary_table_name(bucketed_df.sparkSession) as name:
            bucketed_df.write.bucketBy(self.count, KEY_HASH_COL).sortBy(
                *self.keys
            ).saveAsTable(name, "parquet", path=path)

    def read(self, spark: SparkSession, schema: StructType, pattern: str) -> DataFrame:
        with _temporary_table_name(spark) as name:
            register_files(
                spark,
                name,
                schema,
                pattern,
                f"CLUSTERED BY ({KEY_HASH_COL}) INTO {self.count} BUCKETS",
            )
            return spark.table(name)

    def _with_hash(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn(
            KEY_HASH_COL, xxhash64(*self.keys).bitwiseXOR(salt.cast("long"))
        )

    def _salts_of_key(self) -> Column:
        key_hash = xxhash64(*self.keys)
        hot_hashes = [int(hash_str) for hash_str in self.salts]
        salt_counts = map_from_arrays(
            lit(hot_hashes).cast("array<long>"),
            lit(list(self.salts.values())).cast("array<int>"),
        )
        return when(key_hash.isin(hot_hashes), salt_counts[key_hash]).otherwise(1)


def register_files(
    spark: SparkSession, name: str, schema: StructType, pattern: str, layout: str = ""
) -> None:
    """Register Parquet folders as an external table in the Spark catalog. Dropping the table keeps the files."""
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {layout} LOCATION {string_literal_sql(pattern)}"
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads and writes buckets through its catalog. The entry must exist until the plan is resolved.
    """
    name = f"siltflow_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
