"""Build pipelines from SQL dataset definitions.

A definition is a single Spark SQL query preceded by ``-- option: value`` lines. Spark parses the query;
this module only binds its inputs by name. Queries can call the SQL function ``read_time(text)``. The options are:

``kind``
    streaming_table, materialized_view or view.
``quality``, ``comment``
    Catalog metadata for the dataset.
``streams``, ``tables``
    Inputs that are read incrementally (``FROM STREAM name``) and in full, respectively.
``warn NAME``, ``drop NAME``, ``fail NAME``
    A data quality expectation for a streaming table, written as a condition on the query's columns.
``feed``, ``declared``
    Expose the feed's records as the stream ``landed``, with ``source_file`` and ``batch_no``. Types are
    inferred, except for the declared fields, such as ``order_id bigint, amount double``.
``scd_type``, ``keys``, ``sequence_by``, ``delete_when``, ``except_columns``
    Apply the query's rows as CDC records to an SCD type 1 or type 2 table.
``join_key``, ``event_times``, ``within_hours``, ``lateness_hours``, ``waiting_columns``
    Run the query as a stream-stream inner join that buffers rows in a side table. Without these options, a
    stream-stream join requires ``WATERMARK`` clauses and buffers rows in Spark's state store.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from siltflow.functions.times import parse_timestamp_sql
from siltflow.operators.changes import ChangeFeed
from siltflow.operators.expectations import Expectation
from siltflow.operators.intervals import Interval
from siltflow.plans import datasets
from siltflow.plans.refresh import Pipeline
from siltflow.sources.landing import LandingZone
from siltflow.streaming.changes import merge_current, merge_history

SHOP_DEFINITIONS = files("siltflow.plans") / "definitions"

_OPTION_PATTERN = re.compile(r"^-- ((?:(?:warn|drop|fail) )?\w+): (.+)$", re.MULTILINE)
_MERGES_BY_SCD_TYPE = {"1": merge_current, "2": merge_history}
_VIEW_CLASSES = {
    datasets.MATERIALIZED_VIEW: datasets.MaterializedView,
    datasets.VIEW: datasets.View,
}


def read_definitions(folder: Traversable = SHOP_DEFINITIONS) -> dict[str, str]:
    """Read the ``.sql`` files in a folder and return their contents keyed by dataset name."""
    paths = sorted(
        (path for path in folder.iterdir() if path.name.endswith(".sql")),
        key=lambda path: path.name,
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def sql_pipeline(definitions: Mapping[str, str], landing: LandingZone) -> Pipeline:
    """Build a pipeline from a mapping of dataset names to SQL definitions."""
    landing.spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION read_time(text STRING) RETURNS TIMESTAMP RETURN {parse_timestamp_sql('text')}"
    )
    return Pipeline(
        [_dataset(name, text, landing) for name, text in definitions.items()]
    )


class _Options:
    """Options parsed from one definition. Reading an option consumes it, so misspelled ones can be detected."""

    def __init__(self, dataset: str, text: str):
        self._dataset = dataset
        self._values = {
            option: value.strip() for option, value in _OPTION_PATTERN.findall(text)
        }

    def __contains__(self, option: str) -> bool:
        return option in self._values

    def take(
        self, option: str, default: str | None = None, choices: Sequence[str] = ()
    ) -> str:
        value = self._values.pop(option, default)
        if value is None:
            raise ValueError(f"{self._dataset} needs the option {option}")
        if choices and value not in choices:
            raise ValueError(
                f"the {option} of {self._dataset} must be one of {', '.join(choices)}"
            )
        return value

    def take_list(self, option: str, default: str | None = None) -> tuple[str, ...]:
        return tuple(
            item.strip()
            for item in self.take(option, default).split(",")
            if item.strip()
        )

    def take_hours(self, option: str) -> timedelta:
        return timedelta(hours=float(self.take(option)))

    def take_rules(self) -> tuple[Expectation, ...]:
        rule_keys = [option.split() for option in self._values if " " in option]
        return tuple(
            Expectation(name, self.take(f"{action} {name}"), action)
            for action, name in rule_keys
        )

    def check_all_taken(self) -> None:
        if self._values:
            raise ValueError(
                f"{self._dataset} cannot take the options {', '.join(self._values)}"
            )


def _dataset(name: str, text: str, landing: LandingZone) -> datasets.Dataset:
    options = _Options(name, text)
    kind = options.take("kind", choices=(datasets.STREAMING_TABLE, *_VIEW_CLASSES))
    streams = options.take_list("streams", "")
    tables = options.take_list("tables", "")
    input_names = ["landed"] if "feed" in options else [*streams, *tables]
    if not input_names:
        raise ValueError(f"{name} needs the option feed, streams or tables")
    kwargs = {
        "name": name,
        "quality": options.take("quality", "") or None,
        "comment": options.take("comment", ""),
        "streams": streams,
        "tables": tables,
        "query": _bind_query(text, input_names),
    }
    dataset = (
        _VIEW_CLASSES[kind](**kwargs)
        if kind in _VIEW_CLASSES
        else _build_streaming_table(options, landing, kwargs)
    )
    options.check_all_taken()
    return dataset


def _build_streaming_table(
    options: _Options, landing: LandingZone, kwargs: dict
) -> datasets.Dataset:
    if "feed" in options:
        declared_types = dict(
            field.split() for field in options.take_list("declared", "")
        )
        feed = options.take("feed")
        rules = options.take_rules()
        return datasets.IngestedTable(
            landing=landing, feed=feed, declared=declared_types, rules=rules, **kwargs
        )
    if "scd_type" in options:
        change_feed = ChangeFeed(
            keys=options.take_list("keys"),
            sequence_by=options.take("sequence_by"),
            delete_when=options.take("delete_when", "false"),
            except_columns=options.take_list("except_columns", ""),
        )
        return datasets.ChangeTable(
            feed=change_feed,
            merge=_MERGES_BY_SCD_TYPE[
                options.take("scd_type", choices=[*_MERGES_BY_SCD_TYPE])
            ],
            **kwargs,
        )
    if "join_key" in options:
        left_time, right_time = options.take_list("event_times")
        return datasets.CorrelatedTable(
            interval=Interval(
                options.take("join_key"),
                left_time,
                right_time,
                options.take_hours("within_hours"),
            ),
            lateness=options.take_hours("lateness_hours"),
            columns=options.take_list("waiting_columns"),
            **kwargs,
        )
    return datasets.AppendedTable(rules=options.take_rules(), **kwargs)


def _bind_query(text: str, input_names: Sequence[str]) -> Callable[..., DataFrame]:
    """Return a function that runs the query on its input DataFrames, bound as CTEs rather than session-wide names."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in input_names)
    body = text.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    statement = f"WITH {ctes} SELECT * FROM (\n{body}\n)"
    return lambda *dfs: dfs[0].sparkSession.sql(
        statement, **dict(zip(input_names, dfs, strict=True))
    )
