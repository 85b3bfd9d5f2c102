"""Purge a data subject's records from every warehouse table and prevent their re-ingestion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from siltflow.plans.datasets import MATERIALIZED_VIEW
from siltflow.plans.refresh import Pipeline
from siltflow.runtime.session import run_concurrently
from siltflow.storage.warehouse import Warehouse


def purge(pipeline: Pipeline, warehouse: Warehouse, ids: DataFrame) -> None:
    """Delete all stored rows matching ``ids``, whose single column must be named after the tables' ID column.

    The IDs are persisted first, so later refreshes and rebuilds exclude their rows and a failed purge can safely be
    rerun. Each table and side table is then rewritten atomically, preserving the progress of its flows, and the
    pipeline's materialized views are recomputed.

    Landing files and malformed records with no parseable ID are not purged. Deleted rows remain on disk until the
    :meth:`Warehouse.unused_folders` are removed.
    """
    (id_column,) = ids.columns
    purged_ids = warehouse.purged(id_column)
    purged_ids.replace(
        (ids.union(purged_ids.read()) if purged_ids.exists() else ids)
        .dropna()
        .distinct()
    )

    tables = warehouse.tables()
    view_names = [
        name
        for name in tables
        if getattr(pipeline.datasets.get(name), "kind", None) == MATERIALIZED_VIEW
    ]
    candidates = [
        t
        for name, table in tables.items()
        if name not in view_names
        for t in (table, *table.side_tables())
    ]
    targets = [
        table
        for table in candidates
        if not table.is_empty() and id_column in table.stored().columns
    ]
    run_concurrently(
        warehouse.spark,
        *(partial(table.rewrite, warehouse.without_purged) for table in targets),
    )
    pipeline.only(*view_names).refresh(warehouse)
