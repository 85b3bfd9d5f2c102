"""Refresh a pipeline's datasets in dependency order."""

from __future__ import annotations

import traceback
from collections.abc import Collection, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target

from siltflow.plans.datasets import STREAMING_TABLE, VIEW, Dataset
from siltflow.plans.freshness import FreshnessTracker
from siltflow.plans.run_log import RunLog
from siltflow.storage.warehouse import UnknownDataset, Warehouse
from siltflow.streaming.flows import FlowResult


class RefreshFailed(Exception):
    """Raised when one or more datasets fail to update. ``errors`` maps each dataset name to its exception."""

    def __init__(self, errors: dict[str, Exception]):
        super().__init__(
            "; ".join(
                f"{name}: {error}".splitlines()[0] for name, error in errors.items()
            )
        )
        self.errors = errors


class Pipeline:
    """A DAG of datasets that are refreshed together. External inputs must already exist in the warehouse."""

    def __init__(self, datasets: Iterable[Dataset]):
        by_name: dict[str, Dataset] = {}
        for dataset in datasets:
            if by_name.setdefault(dataset.name, dataset) is not dataset:
                raise ValueError(f"dataset {dataset.name} is defined twice")
        sorted_names = TopologicalSorter(
            {name: dataset.inputs for name, dataset in by_name.items()}
        ).static_order()
        self.datasets = {
            name: by_name[name] for name in sorted_names if name in by_name
        }

    def only(self, *names: str) -> Pipeline:
        """Return a pipeline with only the named datasets and all non-materialized views, which are free to refresh."""
        _validate_dataset_names(names, self.datasets)
        return Pipeline(
            dataset
            for name, dataset in self.datasets.items()
            if name in names or dataset.kind == VIEW
        )

    def extended(self, *datasets: Dataset) -> Pipeline:
        """Return a copy of the pipeline with additional datasets."""
        return Pipeline([*self.datasets.values(), *datasets])

    def altered(self, name: str, **overrides) -> Pipeline:
        """Return a copy of the pipeline with the given attributes of one dataset overridden."""
        _validate_dataset_names([name], self.datasets)
        return Pipeline(
            (self.datasets | {name: replace(self.datasets[name], **overrides)}).values()
        )

    def attach_views(self, warehouse: Warehouse) -> None:
        """Register the non-materialized views with the warehouse so they can be read by name."""
        for dataset in self.datasets.values():
            if dataset.kind == VIEW:
                dataset.update(warehouse)

    def refresh(
        self,
        warehouse: Warehouse,
        rebuild: Collection[str] = (),
        skip_unchanged: bool = False,
    ) -> dict[str, FlowResult]:
        """Update all stored datasets, running independent ones concurrently, and record events in the run log.

        Streaming tables resume from their checkpoints, and materialized views are recomputed.

        Args:
            rebuild: Datasets to rebuild from scratch, along with all downstream datasets. For an
                external input, such as a lookup table, only the downstream datasets are rebuilt.
            skip_unchanged: Skip datasets whose inputs have not been written to since their last update.
                Definition changes are not detected, so refresh once without this option after making one.

        Raises:
            RefreshFailed: If any update fails. Raised after all datasets that do not depend on a failed one
                have been updated. Rerunning the refresh resumes from that point.
        """
        self.attach_views(warehouse)
        warehouse.record(
            {
                name: _build_catalog_entry(dataset)
                for name, dataset in self.datasets.items()
            }
        )
        if rebuild:
            warehouse.reset(
                _find_downstream_streaming_tables(rebuild, warehouse.entries())
            )

        log = RunLog(warehouse)
        log.add(
            "run_started",
            (
                f"Rebuild of {', '.join(rebuild)} started"
                if rebuild
                else "Refresh started"
            ),
        )
        freshness = (
            FreshnessTracker(warehouse, self.datasets)
            if skip_unchanged and not rebuild
            else None
        )
        futures: dict[str, Future] = {}
        with ThreadPoolExecutor(max(len(self.datasets), 1)) as pool:
            for name, dataset in self.datasets.items():
                upstream = [
                    futures[source] for source in dataset.inputs if source in futures
                ]
                update_fn = inheritable_thread_target(warehouse.spark)(_update_dataset)
                futures[name] = pool.submit(
                    update_fn, dataset, upstream, warehouse, log, freshness
                )

        if errors := {
            name: future.exception()
            for name, future in futures.items()
            if future.exception()
        }:
            log.add("run_failed", f"Refresh failed in {', '.join(errors)}")
            raise RefreshFailed(errors) from next(iter(errors.values()))
        log.add("run_completed", "Refresh completed")
        return {
            name: future.result()
            for name, future in futures.items()
            if self.datasets[name].kind != VIEW
        }


def _update_dataset(
    dataset: Dataset,
    upstream: list[Future],
    warehouse: Warehouse,
    log: RunLog,
    freshness: FreshnessTracker | None,
) -> FlowResult | None:
    """Wait for upstream updates, then update the dataset. Return None if any of them failed or returned None."""
    if any(future.exception() or future.result() is None for future in upstream):
        return None
    if dataset.kind == VIEW:
        return dataset.update(warehouse)
    log.add("flow_started", f"Flow {dataset.name} started", dataset.name)
    try:
        result = (
            freshness.update_if_stale(dataset)
            if freshness
            else dataset.update(warehouse)
        )
    except Exception:
        log.add("flow_failed", traceback.format_exc(), dataset.name)
        raise
    skipped_message = "".join(
        f"\nSkipped the missing file {path}" for path in result.missing_files
    )
    log.add(
        "flow_completed",
        f"Flow {dataset.name} completed{skipped_message}",
        dataset.name,
        result,
    )
    return result


def _validate_dataset_names(names: Iterable[str], known_names: Collection[str]) -> None:
    if unknown_names := sorted(set(names) - set(known_names)):
        raise UnknownDataset(f"there is no dataset {', '.join(unknown_names)}")


def _build_catalog_entry(dataset: Dataset) -> dict:
    return {
        "kind": dataset.kind,
        "quality": dataset.quality,
        "comment": dataset.comment,
        "inputs": [*dataset.inputs],
    }


def _find_downstream_streaming_tables(
    names: Collection[str], catalog: dict[str, dict]
) -> list[str]:
    """Return the streaming tables in or downstream of ``names``. Other dataset types are recomputed anyway."""
    _validate_dataset_names(
        names,
        {
            *catalog,
            *(source for entry in catalog.values() for source in entry["inputs"]),
        },
    )
    affected = set(names)
    while (
        downstream := {
            name for name, entry in catalog.items() if affected & set(entry["inputs"])
        }
        - affected
    ):
        affected |= downstream
    return [
        name
        for name, entry in catalog.items()
        if name in affected and entry["kind"] == STREAMING_TABLE
    ]
