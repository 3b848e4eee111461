"""Run the jobs from a shell or a scheduler: ``python -m lakeprep COMMAND --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeprep import plans
from lakeprep.plans import shop, trail_maps
from lakeprep.plans.enrichment import write_enriched_logs
from lakeprep.plans.landing import (
    LANDING_LOADS,
    LOOKUP_LOADS,
    inventory,
    load_and_audit,
)
from lakeprep.plans.log_files import TYPED_LOGS, load_and_merge, reconcile_counts
from lakeprep.session import get_session
from lakeprep.sources.datasets import read_dataset, read_parquet
from lakeprep.sources.folders import Folder
from lakeprep.sources.loads import rejected_files
from lakeprep.streaming.ingest import FileIngest
from lakeprep.streaming.logs import LogEnrichmentPipeline
from lakeprep.tables.warehouse import Warehouse

LOADS_BY_TABLE = {
    load.table_name: load for load in (*LANDING_LOADS, *LOOKUP_LOADS, TYPED_LOGS)
}


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find public ``lakeprep.plans`` functions that require only ``spark`` and ``data_dir``."""
    reports = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                reports[name] = function
    return reports


def _report(spark: SparkSession, report: str, data: str) -> DataFrame:
    """Compute a report over the source tables."""
    return discover_reports()[report](spark, data)


def _inventory(spark: SparkSession, landing: str) -> DataFrame:
    """List the files of a landing area."""
    return inventory(Folder(spark, landing))


def _load(
    spark: SparkSession, target: str, landing: str, warehouse: str, abort_on_error: bool
) -> DataFrame:
    """Load the new files of one table, and list the files rejected so far."""
    locations = Folder(spark, landing), Warehouse(spark, warehouse)
    return rejected_files(
        LOADS_BY_TABLE[target].run(*locations, abort_on_error=abort_on_error).table
    )


def _audit(
    spark: SparkSession, landing: str, lookups: str, warehouse: str
) -> DataFrame:
    """Run the delimited loads and check the tables' row counts."""
    folders = Folder(spark, landing), Folder(spark, lookups)
    return load_and_audit(*folders, Warehouse(spark, warehouse))


def _enrich(spark: SparkSession, logs: str, ranges: str, into: str) -> DataFrame:
    """Enrich a table of logs, creating or replacing the result."""
    return write_enriched_logs(spark, logs, ranges, into).read()


def _load_and_merge(
    spark: SparkSession, landing: str, ranges: str, warehouse: str
) -> DataFrame:
    """Load new log files, merge them into the enriched table, and count each step."""
    folder = Folder(spark, landing)
    tables = Warehouse(spark, warehouse)
    load_and_merge(folder, read_parquet(spark, ranges, "ip_ranges"), tables)
    return reconcile_counts(folder, tables)


def _ingest(
    spark: SparkSession, landing: str, ranges: str, warehouse: str, every: str | None
) -> DataFrame:
    """Stream log files into the typed and the enriched table."""
    ip_ranges = read_parquet(spark, ranges, "ip_ranges")
    pipeline = LogEnrichmentPipeline(
        Folder(spark, landing), ip_ranges, Warehouse(spark, warehouse)
    )
    pipeline.catch_up()
    if every:
        pipeline.run(every)
    return pipeline.ingest.health()


def _backlog(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Show which log files are loaded, rejected or waiting."""
    return FileIngest(
        TYPED_LOGS, Folder(spark, landing), Warehouse(spark, warehouse)
    ).backlog()


def _catalog(spark: SparkSession, data: str, landing: str, lookups: str) -> DataFrame:
    """Build the clothing shop's website catalog."""
    products = read_dataset(spark, data, "sweatsuits")
    return shop.website_listing(
        products, Folder(spark, landing), Folder(spark, lookups)
    )


def _trails(spark: SparkSession, data: str, landing: str) -> DataFrame:
    """List the mapped and the recorded trails with their lengths and bounds."""
    return trail_maps.build_trail_boundaries(
        Folder(spark, landing), read_dataset(spark, data, "trail_points")
    )


def _sql(
    spark: SparkSession, statement: str, warehouse: str, bind: list[list[str]]
) -> DataFrame:
    """Query the stored tables with Spark SQL, in which they are named namespace_table."""
    Warehouse(spark, warehouse).publish_views()
    return spark.sql(statement, args=dict(bind))


def _compact(spark: SparkSession, table: str, warehouse: str) -> None:
    """Merge the small files of a stored table."""
    Warehouse(spark, warehouse).table(table).compact()


COMMANDS = {
    "report": _report,
    "inventory": _inventory,
    "load": _load,
    "audit": _audit,
    "enrich": _enrich,
    "load-and-merge": _load_and_merge,
    "ingest": _ingest,
    "backlog": _backlog,
    "catalog": _catalog,
    "trails": _trails,
    "sql": _sql,
    "compact": _compact,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, deriving each subcommand's arguments from its handler's signature."""
    argument_specs = {
        "report": {
            "choices": sorted(discover_reports()),
            "metavar": "REPORT",
            "help": "%(choices)s",
        },
        "target": {
            "choices": sorted(LOADS_BY_TABLE),
            "metavar": "TABLE",
            "help": "%(choices)s",
        },
        "table": {"help": "namespace.table"},
        "statement": {"help": "a query, which may have parameters such as :name"},
        "--bind": {
            "nargs": 2,
            "metavar": ("NAME", "VALUE"),
            "action": "append",
            "default": [],
        },
        "--data": {"required": True, "help": "folder of the source tables"},
        "--landing": {"required": True, "help": "folder that files arrive in"},
        "--lookups": {"required": True, "help": "folder of the lookup files"},
        "--warehouse": {"required": True, "help": "folder of the stored tables"},
        "--logs": {"required": True, "help": "Parquet table of logs"},
        "--ranges": {"required": True, "help": "Parquet table of address ranges"},
        "--into": {"required": True, "help": "location of the enriched table"},
        "--every": {"help": "keep running, at an interval such as '5 minutes'"},
        "--abort-on-error": {
            "action": "store_true",
            "help": "load nothing if any file is bad",
        },
    }
    parser = argparse.ArgumentParser(prog="lakeprep")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, spec in argument_specs.items():
            if (
                flag.lstrip("-").replace("-", "_")
                in inspect.signature(handler).parameters
            ):
                subparser.add_argument(flag, **spec)
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Print the first rows of the result unless ``--output`` is set."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeprep").setLevel(logging.INFO)

    result = COMMANDS[command](spark or get_session(f"lakeprep {command}"), **options)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=80)
