"""Incremental merges into stored tables, without reprocessing earlier input.

Tables are :mod:`bucketed <siltflow.storage.buckets>` by key. A merge shuffles new rows into their buckets, while
unaffected stored rows are copied from the old file to the new one without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, expr, lit, max_by

from siltflow.operators.latest import aggregate_by
from siltflow.operators.sizes import get_row_count, estimate_bytes, is_small, reused
from siltflow.storage.buckets import KEY_HASH_COL, Buckets, choose_bucket_count
from siltflow.storage.tables import TableLayout, FlowStep, Table

# Flags rows inserted or updated by the last merge.
MODIFIED_COL = "_touched"

# Rebucket a table once its ideal bucket count reaches this multiple of the current count.
_REBUCKET_GROWTH_FACTOR = 4


class KeyedTable:
    """A table with null-safe merges on ``keys``. ``hidden`` columns are not exposed to readers.

    Merge methods return the number of rows flagged by ``MODIFIED_COL``.
    """

    def __init__(self, table: Table, keys: Sequence[str], hidden: Collection[str] = ()):
        self.table = table
        self._keys = list(keys)
        self._hidden = {*hidden, KEY_HASH_COL, MODIFIED_COL}

    def touched(self) -> DataFrame:
        """Return the rows modified by the last merge, including their hidden columns."""
        return (
            self.table.stored()
            .filter(col(MODIFIED_COL))
            .drop(KEY_HASH_COL, MODIFIED_COL)
        )

    def stored_around(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``, plus any whose key hashes collide with them."""
        if self.table.is_empty():
            return self.table.stored().drop(KEY_HASH_COL, MODIFIED_COL)
        stored_df = self.table.stored_in_buckets()
        keys_df = df.select(
            [col(key).try_cast(stored_df.schema[key].dataType) for key in self._keys]
        )
        lookup_df = self.table.layout().buckets.sought(keys_df.distinct())
        return stored_df.join(lookup_df, KEY_HASH_COL, "left_semi").drop(
            KEY_HASH_COL, MODIFIED_COL
        )

    def fold(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        step: FlowStep | None = None,
    ) -> int:
        """Aggregate new rows into the stored ones, grouping by the keys and all other non-aggregated columns.

        The ``aggregates`` must support re-aggregating their own output, as sum and max do.
        """
        if self.table.has_applied(step):
            return 0
        buckets = self._buckets(df)
        group_cols = [name for name in df.columns if name not in aggregates]
        aggregates = {**aggregates, MODIFIED_COL: bool_or(MODIFIED_COL)}
        merged_df = buckets.placed(
            aggregate_by(df.withColumn(MODIFIED_COL, lit(True)), group_cols, aggregates)
        )
        if not self.table.is_empty():
            merged_df = self._aggregated_with_stored(merged_df, group_cols, aggregates)
        return self._replace(merged_df, buckets, step)

    def upsert(self, df: DataFrame, step: FlowStep | None = None) -> int:
        """Upsert ``df``, which must have one row per key."""
        return self.fold(
            df,
            {name: upsert_value(name) for name in df.columns if name not in self._keys},
            step,
        )

    def revise(
        self,
        new_df: DataFrame,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame | None], DataFrame],
        step: FlowStep | None = None,
        where: str = "true",
    ) -> int:
        """Merge into a table that allows multiple rows per key.

        Args:
            new_df: the incoming rows. Used only to detect hot keys and size the buckets.
            keys_df: one row per affected key.
            merge_fn: takes the affected stored rows (None if the table is empty) and returns their replacements.
                Rows included only by a hash collision must be returned unchanged. It may set ``MODIFIED_COL``.
            where: SQL predicate selecting a key's affected rows. May reference stored and ``keys_df`` columns.
        """
        if self.table.has_applied(step):
            return 0

        def flag_and_bucket(df: DataFrame) -> DataFrame:
            return buckets.placed(
                df
                if MODIFIED_COL in df.columns
                else df.withColumn(MODIFIED_COL, lit(True))
            )

        buckets = self._buckets(new_df)
        if self.table.is_empty():
            buckets = buckets.with_hot_keys_of(new_df)
            return self._replace(flag_and_bucket(merge_fn(None)), buckets, step)

        stored_df = self.table.stored_in_buckets()
        lookup_df = buckets.sought(keys_df).withColumnRenamed(KEY_HASH_COL, "_sought")
        all_keys_df = stored_df.select(self._keys).union(new_df.select(self._keys))
        stored_count = None if is_small(stored_df) else self.table.stored_count()
        buckets = buckets.with_hot_keys_of(
            all_keys_df, stored_count and stored_count + get_row_count(new_df)
        )
        is_affected = expr(f"{KEY_HASH_COL} = _sought AND ({where})")
        unaffected_df = stored_df.join(lookup_df, is_affected, "left_anti").withColumn(
            MODIFIED_COL, lit(False)
        )
        with reused(
            stored_df.join(lookup_df, is_affected, "left_semi").drop(
                KEY_HASH_COL, MODIFIED_COL
            )
        ) as affected_df:
            return self._replace(
                unaffected_df.unionByName(
                    flag_and_bucket(merge_fn(affected_df)), allowMissingColumns=True
                ),
                buckets,
                step,
            )

    def append_unseen(self, df: DataFrame, step: FlowStep | None = None) -> int:
        """Append the distinct rows that are not already in the table, using null-safe equality.

        Deduplicating against the table catches duplicates however late they arrive, and heavily repeated rows are
        collapsed before the shuffle. Streaming ``dropDuplicates`` would send every copy to a single task.
        """
        if self.table.has_applied(step):
            return 0
        buckets = self._buckets(df)
        deduplicated_df = buckets.placed(df.distinct())
        if not self.table.is_empty():
            flagged_df = deduplicated_df.withColumn(MODIFIED_COL, lit(True))
            is_new_agg = {MODIFIED_COL: bool_and(MODIFIED_COL)}
            deduplicated_df = (
                self._aggregated_with_stored(flagged_df, df.columns, is_new_agg)
                .filter(MODIFIED_COL)
                .drop(MODIFIED_COL)
            )
        return self.table.append(
            deduplicated_df, step, layout=TableLayout(self._hidden, buckets)
        )

    def _aggregated_with_stored(
        self,
        new_df: DataFrame,
        group_cols: Sequence[str],
        aggregates: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate new and stored rows without a shuffle, since a union preserves its inputs' shared partitioning.

        Spark misses this while the hash column has a table qualifier, so it is renamed to drop the qualifier. The hash
        is the last grouping column, so stored rows are already in order for the aggregate and write sorts.
        """
        stored_df = self.table.stored_in_buckets().withColumn(MODIFIED_COL, lit(False))
        combined_df = stored_df.withColumnRenamed(KEY_HASH_COL, "_hash").unionByName(
            new_df.withColumnRenamed(KEY_HASH_COL, "_hash"), True
        )
        return aggregate_by(
            combined_df, [*group_cols, "_hash"], aggregates
        ).withColumnRenamed("_hash", KEY_HASH_COL)

    def _buckets(self, new_df: DataFrame) -> Buckets:
        spark = self.table.spark
        buckets = self.table.layout().buckets
        new_bytes = estimate_bytes(new_df)
        if self.table.is_empty():
            return Buckets(self._keys, choose_bucket_count(spark, new_bytes))
        stored_df = self.table.stored()
        key_dtypes = new_df.select(self._keys).dtypes
        if buckets is None or stored_df.select(buckets.keys).dtypes != key_dtypes:
            raise ValueError(
                f"{self.table.folder.path} is not kept by {key_dtypes}; rebuild it"
            )
        if (
            choose_bucket_count(spark, estimate_bytes(stored_df) + new_bytes)
            >= _REBUCKET_GROWTH_FACTOR * buckets.count
        ):
            self.table.compact(room_for=new_bytes)
        return self.table.layout().buckets

    def _replace(
        self, bucketed_df: DataFrame, buckets: Buckets, step: FlowStep | None
    ) -> int:
        return self.table.replace(
            bucketed_df,
            step,
            layout=TableLayout(self._hidden, buckets),
            counted=MODIFIED_COL,
        )


def upsert_value(column: str) -> Column:
    """Return a :meth:`KeyedTable.fold` aggregate that takes the value from a key's new row, else its stored row."""
    return max_by(column, MODIFIED_COL)
