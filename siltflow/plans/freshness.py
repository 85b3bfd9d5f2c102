"""Freshness tracking, used to skip datasets whose inputs have not changed."""

from __future__ import annotations

from collections.abc import Mapping

from siltflow.plans.datasets import VIEW, Dataset
from siltflow.runtime.files import Journal
from siltflow.storage.warehouse import Warehouse
from siltflow.streaming.flows import FlowResult


class FreshnessTracker:
    """Tracks the input revisions used in each dataset's last update."""

    def __init__(self, warehouse: Warehouse, datasets: Mapping[str, Dataset]):
        self._warehouse = warehouse
        self._views = {
            name: dataset for name, dataset in datasets.items() if dataset.kind == VIEW
        }

    def update_if_stale(self, dataset: Dataset) -> FlowResult:
        """Update a dataset if it or any of its inputs has been written to since its last update.

        Landing files and attached tables have no revision, so datasets that read them are always updated.
        """
        input_revisions = self._input_revisions(dataset)
        if not input_revisions or None in input_revisions:
            return dataset.update(self._warehouse)
        journal = Journal(self._warehouse.root / "freshness" / dataset.name)
        if journal.read() == {
            "inputs": input_revisions,
            "own": self._warehouse.revision(dataset.name),
        }:
            return FlowResult(0)
        result = dataset.update(self._warehouse)
        journal.write(
            {"inputs": input_revisions, "own": self._warehouse.revision(dataset.name)}
        )
        return result

    def _input_revisions(self, dataset: Dataset) -> list[str | None]:
        revisions = []
        for name in dataset.inputs:
            view = self._views.get(name)
            revisions += (
                self._input_revisions(view)
                if view
                else [self._warehouse.revision(name)]
            )
        return revisions
