"""Incremental bronze, silver and gold tables on plain PySpark."""

from siltflow.operators.changes import ChangeFeed, scd1, scd2
from siltflow.operators.expectations import Expectation, ExpectationFailed, enforce
from siltflow.operators.intervals import Interval, interval_join
from siltflow.operators.joins import join_lookup
from siltflow.operators.latest import latest_per_key
from siltflow.operators.updates import update_where
from siltflow.plans.datasets import (
    AppendedTable,
    AppendFlow,
    ChangeTable,
    CorrelatedTable,
    CustomTable,
    FanInTable,
    IngestedTable,
    MaterializedView,
    View,
)
from siltflow.plans.medallion import medallion
from siltflow.plans.purging import purge
from siltflow.plans.refresh import Pipeline, RefreshFailed
from siltflow.plans.sql_definitions import read_definitions, sql_pipeline
from siltflow.sources.base import CatalogTable
from siltflow.sources.landing import LandingZone
from siltflow.storage.warehouse import Warehouse
from siltflow.streaming.changes import (
    merge_current,
    merge_history,
    merge_partial_updates,
)

__version__ = "0.2.0"

__all__ = [
    "AppendFlow",
    "AppendedTable",
    "CatalogTable",
    "ChangeFeed",
    "ChangeTable",
    "CorrelatedTable",
    "CustomTable",
    "Expectation",
    "ExpectationFailed",
    "FanInTable",
    "IngestedTable",
    "Interval",
    "LandingZone",
    "MaterializedView",
    "Pipeline",
    "RefreshFailed",
    "View",
    "Warehouse",
    "enforce",
    "interval_join",
    "join_lookup",
    "latest_per_key",
    "medallion",
    "merge_current",
    "merge_history",
    "merge_partial_updates",
    "purge",
    "read_definitions",
    "scd1",
    "scd2",
    "sql_pipeline",
    "update_where",
]
