"""The command line: seed a landing zone, refresh a warehouse, look into it, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltflow.jobs import (
    audits,
    changes,
    gold,
    ingestion,
    maintenance,
    predictions,
    refreshes,
    reports,
    silver,
    streams,
)
from siltflow.jobs.archive import WAVES, Archive
from siltflow.models.stored import MODELS
from siltflow.plans.addons import ADDONS
from siltflow.plans.datasets import IngestedTable
from siltflow.plans.medallion import CORRELATION_TABLE, medallion
from siltflow.plans.purging import purge as purge_ids
from siltflow.plans.refresh import Pipeline, RefreshFailed
from siltflow.plans.run_log import get_latest_events, read_events
from siltflow.plans.sql_definitions import (
    SHOP_DEFINITIONS,
    read_definitions,
    sql_pipeline,
)
from siltflow.runtime.session import build_session
from siltflow.shop.countries import COUNTRIES_TABLE, repair_capitals
from siltflow.shop.customers import get_deleted_customers, erase_deleted_customer_ids
from siltflow.sources.base import CatalogTable
from siltflow.sources.landing import LandingZone
from siltflow.storage.warehouse import UnknownDataset, Warehouse

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        refreshes,
        ingestion,
        silver,
        gold,
        changes,
        streams,
        maintenance,
        audits,
        reports,
        predictions,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Gives the exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (RefreshFailed, UnknownDataset, FileNotFoundError) as failure:
        print(f"siltflow: {failure}", file=sys.stderr)
        return 1
    return 0


def seed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land an archive's feeds as JSON files, and store its country lookup unless there is one."""
    archive = Archive(
        spark, options.archive, landing=LandingZone(spark, options.landing)
    )
    archive.land_records(wave=options.wave, overwrite=options.overwrite)
    countries = Warehouse(spark, options.warehouse).table(COUNTRIES_TABLE)
    if not countries.exists():
        countries.replace(archive.countries())


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the warehouse up to date with the landed files."""
    pipeline = _build_pipeline(spark, options)
    if options.state_store_join:
        pipeline = pipeline.altered(CORRELATION_TABLE, in_state_store=True)
    for name in [
        name
        for name, dataset in pipeline.datasets.items()
        if isinstance(dataset, IngestedTable)
    ]:
        pipeline = pipeline.altered(
            name,
            widen=not options.fixed_schemas,
            skip_missing=options.skip_missing_files,
        )
    if options.only:
        pipeline = pipeline.only(*options.only)
    warehouse = _warehouse(spark, options)
    if options.publish:
        warehouse.publish_to(options.publish)
    for name, result in pipeline.refresh(
        warehouse, options.rebuild, options.skip_unchanged
    ).items():
        violations = [
            f"{count.failed} broke {count.expectation}"
            for count in result.expectations
            if count.failed
        ]
        skipped = [f"skipped the missing {path}" for path in result.missing_files]
        print(
            ", ".join(
                [f"{name}: {result.rows_written} rows written", *violations, *skipped]
            )
        )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query. Every dataset answers to its name, and the log of all refreshes to event_log."""
    warehouse = _warehouse(spark, options)
    _build_pipeline(spark, options).attach_views(warehouse)
    warehouse.register_views()
    read_events(warehouse).createOrReplaceTempView("event_log")
    _write_or_show(spark.sql(options.query), options)


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set columns in the rows of a stored table that meet a condition."""
    assignments = {column: expr(value) for column, value in options.set}
    Warehouse(spark, options.warehouse).table(options.table).update(
        expr(options.where), assignments
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a table that many small appends have built, so that it is quicker to read."""
    Warehouse(spark, options.warehouse).table(options.table).compact()


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give the stored orders of orders_enriched_silver the capitals that the lookup has now."""
    warehouse = _warehouse(spark, options)
    repaired = repair_capitals(
        warehouse.table("orders_enriched_silver"), warehouse.read(COUNTRIES_TABLE)
    )
    print(f"orders_enriched_silver: {repaired.count()} rows repaired")


def erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Blank the customer id in one table's rows of customers who stand deleted."""
    warehouse = Warehouse(spark, options.warehouse)
    erase_deleted_customer_ids(
        warehouse.table(options.table), warehouse.read("customers_cdc_bronze")
    )


def purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove the customers who stand deleted from every table, and keep them out of all later refreshes."""
    warehouse = _warehouse(spark, options)
    purge_ids(
        _build_pipeline(spark, options),
        warehouse,
        get_deleted_customers(warehouse.read("customers_cdc_bronze")),
    )


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model on the silver tables, and store it in the warehouse under its name."""
    warehouse = Warehouse(spark, options.warehouse)
    model = MODELS[options.model]
    print(model.train(warehouse, model.examples(warehouse).filter(options.where)))


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score orders or customers with a stored model."""
    warehouse = Warehouse(spark, options.warehouse)
    model = MODELS[options.model]
    _write_or_show(
        model.score(warehouse, model.examples(warehouse).filter(options.where)), options
    )


def datasets(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the stored datasets with their layer, kind, comment and row count."""
    _write_or_show(Warehouse(spark, options.warehouse).overview(), options)


def log(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the newest events of all refreshes."""
    _write_or_show(
        get_latest_events(
            read_events(Warehouse(spark, options.warehouse)), options.rows
        ),
        options,
    )


def files(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the landed files with their size and modification time."""
    _write_or_show(
        LandingZone(spark, options.landing).files().orderBy("feed", "batch_no", "path"),
        options,
    )


def unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that no current table needs, for a retention job to remove."""
    for path in Warehouse(spark, options.warehouse).unused_folders():
        print(path)


def job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job over an archive."""
    _write_or_show(JOBS[options.name](spark, options.archive), options)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    for name, table in options.attach:
        warehouse.attach(name, CatalogTable(spark, table))
    return warehouse


def _build_pipeline(spark: SparkSession, options: argparse.Namespace) -> Pipeline:
    landing = LandingZone(spark, options.landing)
    if options.definitions:
        pipeline = sql_pipeline(read_definitions(options.definitions), landing)
    else:
        pipeline = medallion(landing, options.strict)
    return pipeline.extended(
        *(dataset for group in options.add for dataset in ADDONS[group])
    )


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=100)


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks the '='")
    return name.strip(), value.strip()


def _build_parser() -> argparse.ArgumentParser:
    parents = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    archive, landing, warehouse, inputs, pipeline, model, result = parents
    archive.add_argument(
        "--archive", required=True, help="the folder of archived Parquet tables"
    )
    landing.add_argument(
        "--landing", required=True, help="the folder that holds <feed>/batch_NNN"
    )
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="the folder of the stored tables and their progress",
    )
    result.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    result.add_argument(
        "--rows", type=int, default=100, help="how many rows to show (default: 100)"
    )
    model.add_argument("model", choices=MODELS)
    model.add_argument(
        "--where",
        default="true",
        metavar="CONDITION",
        help="take only these rows: 'batch_no > 6'",
    )
    inputs.add_argument(
        "--attach",
        action="append",
        default=[],
        type=_name_and_value,
        metavar="NAME=TABLE",
        help="read the input NAME from a table of Spark's catalog, such as ref_countries=main.lookups.countries",
    )
    pipeline.add_argument(
        "--add",
        action="append",
        default=[],
        choices=ADDONS,
        help="include these optional datasets",
    )
    flavour = pipeline.add_mutually_exclusive_group()
    flavour.add_argument(
        "--strict",
        action="store_true",
        help="turn on the fail rule of orders_strict_validation",
    )
    flavour.add_argument(
        "--definitions",
        nargs="?",
        type=Path,
        const=SHOP_DEFINITIONS,
        metavar="FOLDER",
        help="take the datasets from .sql files, by default those of the shop",
    )

    parser = argparse.ArgumentParser(prog="siltflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser, **more
    ) -> argparse.ArgumentParser:
        about = command.__doc__
        own = commands.add_parser(
            command.__name__, parents=parents, help=about, description=about, **more
        )
        own.set_defaults(command=command)
        return own

    seeding = add(seed, archive, landing, warehouse)
    seeding.add_argument(
        "--wave",
        type=int,
        choices=WAVES,
        help="land only the history (1) or what followed it (2)",
    )
    seeding.add_argument(
        "--overwrite",
        action="store_true",
        help="supersede the files that the batch folders hold",
    )

    refreshing = add(refresh, landing, warehouse, inputs, pipeline)
    refreshing.add_argument(
        "--only", nargs="+", metavar="DATASET", help="update these datasets alone"
    )
    refreshing.add_argument(
        "--rebuild",
        nargs="+",
        default=(),
        metavar="DATASET",
        help="start these, and all that derive from them, afresh",
    )
    refreshing.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="leave out the datasets whose inputs have not changed",
    )
    refreshing.add_argument(
        "--fixed-schemas",
        action="store_true",
        help="give new fields no columns in bronze",
    )
    refreshing.add_argument(
        "--skip-missing-files",
        action="store_true",
        help="log listed files that have vanished, instead of failing",
    )
    refreshing.add_argument(
        "--publish",
        metavar="SCHEMA",
        help="show all tables in this schema of Spark's catalog",
    )
    refreshing.add_argument(
        "--state-store-join",
        action="store_true",
        help="keep the join's waiting rows in Spark's state store",
    )

    add(sql, landing, warehouse, inputs, pipeline, result).add_argument("query")

    updating = add(update, warehouse)
    updating.add_argument("table")
    updating.add_argument(
        "--set",
        action="append",
        required=True,
        type=_name_and_value,
        metavar="COLUMN=EXPRESSION",
    )
    updating.add_argument("--where", required=True, metavar="CONDITION")

    add(compact, warehouse).add_argument("table")
    add(repair, warehouse, inputs)
    add(erase, warehouse).add_argument("table")
    add(purge, landing, warehouse, inputs, pipeline)
    add(train, warehouse, model)
    add(score, warehouse, model, result)
    add(datasets, warehouse, result)
    add(log, warehouse, result)
    add(files, landing, result)
    add(unused, warehouse)

    summaries = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    running = add(
        job,
        archive,
        result,
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    running.add_argument("name", choices=JOBS, metavar="NAME")
    return parser
