"""Train models and persist them in the warehouse, so that any later process can use them for scoring."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from siltflow.models.cancellations import (
    fit_cancellation_model,
    labelled_orders,
    with_risk,
)
from siltflow.models.delivery import (
    fit_delivery_model,
    timed_deliveries,
    with_predicted_hours,
)
from siltflow.models.segments import customer_features, fit_segments, with_segment
from siltflow.storage.tables import Table
from siltflow.storage.warehouse import Query, Warehouse

_SILVER_TABLES = ("orders_silver", "status_silver")


class Model(NamedTuple):
    """A model persisted in the warehouse table ``name``. ``features`` produces the rows for training or scoring."""

    name: str
    features: Query
    fit: Callable[[DataFrame, Table], None]
    apply: Callable[[DataFrame, Table], DataFrame]

    def examples(self, warehouse: Warehouse) -> DataFrame:
        return self.features.function(*warehouse.inputs_of(self.features))

    def train(self, warehouse: Warehouse, examples: DataFrame) -> str:
        """Fit and store a new version of the model, and return its directory path."""
        self.fit(examples, warehouse.table(self.name))
        return warehouse.table(self.name).folder.path

    def score(self, warehouse: Warehouse, examples: DataFrame) -> DataFrame:
        return self.apply(examples, warehouse.table(self.name))


CANCELLATION_MODEL = Model(
    "cancellation_model",
    Query(labelled_orders, (), _SILVER_TABLES),
    fit_cancellation_model,
    with_risk,
)
DELIVERY_MODEL = Model(
    "delivery_model",
    Query(timed_deliveries, (), _SILVER_TABLES),
    fit_delivery_model,
    with_predicted_hours,
)
SEGMENT_MODEL = Model(
    "segment_model",
    Query(customer_features, (), ("orders_silver",)),
    fit_segments,
    with_segment,
)

MODELS = {
    model.name: model for model in (CANCELLATION_MODEL, DELIVERY_MODEL, SEGMENT_MODEL)
}
