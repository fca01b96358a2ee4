"""Run a bronze, silver and gold sales warehouse on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from smeltery.incremental.batches import LateDelivery
from smeltery.jobs.registry import JOBS
from smeltery.jobs.stored import accepts_warehouse
from smeltery.plans.conformed import conformed_star
from smeltery.plans.gold import star_schema
from smeltery.quality.checks import Layers
from smeltery.quality.suite import SILVER_CHECKS, get_failing_rows, run_silver_checks
from smeltery.session import build_session
from smeltery.sources.delivery import read_delivery_stream
from smeltery.sources.scratch import materialize
from smeltery.streaming.landing import ingest_lines
from smeltery.warehouse import Warehouse, loads, publishing
from smeltery.warehouse.run_log import LoadFailed, Run
from smeltery.warehouse.tables import NotLoaded

logger = logging.getLogger(__name__)

Command = Callable[[argparse.Namespace], int]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    try:
        return options.command(options)
    except (
        AnalysisException,
        LateDelivery,
        NotLoaded,
        publishing.AlreadyReleased,
    ) as mistake:
        logger.error("%s", str(mistake).split(";\n")[0])
        return 2


def init(options: argparse.Namespace) -> int:
    """Create the layers and their empty tables."""
    warehouse = _open_warehouse(options)
    if options.drop_existing:
        warehouse.rebuild(confirm=True)
    else:
        warehouse.create()
    return 0


def load(options: argparse.Namespace) -> int:
    """Take a folder of CSV files through all three layers, and record the checks."""
    return _run_load(options, options.delivery, options.max_rejects)


def refresh(options: argparse.Namespace) -> int:
    """Rebuild silver and gold from the stored bronze layer, and record the checks."""
    return _run_load(options, delivery=None, max_rejects=None)


def watch(options: argparse.Namespace) -> int:
    """Append the CSV files that have arrived in a folder since the last time to bronze."""
    warehouse = _open_warehouse(options)
    lines = read_delivery_stream(warehouse.spark, options.delivery)
    ingest_lines(warehouse, lines, options.every).awaitTermination()
    return 0


def check(options: argparse.Namespace) -> int:
    """Run the silver checks and exit with 1 if any fails, or fetch the failing rows of one."""
    warehouse = _open_warehouse(options)
    layers = Layers(warehouse.bronze(), warehouse.silver(), options.as_of)
    if options.rows_of:
        _write_or_show(get_failing_rows(layers, options.rows_of), options)
        return 0
    results = materialize(run_silver_checks(layers))
    _write_or_show(results.orderBy("check_name", "subject"), options)
    return 0 if results.filter("NOT passed").isEmpty() else 1


def release(options: argparse.Namespace) -> int:
    """Store the star schema as the gold tables if it passes its checks, and exit with 1 if not."""
    warehouse = _open_warehouse(options)
    build = conformed_star if options.conformed else star_schema
    results = publishing.release(warehouse, build(warehouse.silver()))
    _write_or_show(results, options)
    return 0 if results.first().released else 1


def sql(options: argparse.Namespace) -> int:
    """Answer a SQL query. Gold tables go by their plain names, others as in silver.erp_loc_a101."""
    _write_or_show(
        publishing.query_gold(_open_warehouse(options), options.statement), options
    )
    return 0


def compact(options: argparse.Namespace) -> int:
    """Fold each table's loads into one, and print the folders that are no longer needed."""
    warehouse = _open_warehouse(options)
    for table in warehouse.stored_tables():
        if len(table.version.folders) > 1:
            table.compact()
    for folder in warehouse.unused_folders():
        print(folder)
    return 0


def jobs(options: argparse.Namespace) -> int:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def run(options: argparse.Namespace) -> int:
    """Run a ready-made job on a folder of Parquet extracts, or on a warehouse as it is stored."""
    job = JOBS[options.job]
    takes = inspect.signature(job).parameters.keys()
    chosen = {
        name: value
        for name in ("warehouse", "as_of")
        if (value := getattr(options, name))
    }
    if not options.source and not (
        options.warehouse and accepts_warehouse(options.job)
    ):
        alternative = " or --warehouse" if accepts_warehouse(options.job) else ""
        logger.error(
            "The job %s needs a folder of extracts%s", options.job, alternative
        )
        return 2
    if not options.source and "warehouse" not in takes:
        del chosen["warehouse"]
    if unknown := chosen.keys() - takes:
        logger.error(
            "The job %s takes no %s here", options.job, " and no ".join(sorted(unknown))
        )
        return 2
    warehouse = _open_warehouse(options) if options.warehouse else None
    if "warehouse" in chosen:
        chosen["warehouse"] = warehouse
    _write_or_show(job(build_session(), options.source or warehouse, **chosen), options)
    return 0


def _run_load(
    options: argparse.Namespace, delivery: str | None, max_rejects: int | None
) -> int:
    attempt = Run(_open_warehouse(options), options.resume)
    as_of = options.as_of
    try:
        loads.load_all(
            attempt, delivery, as_of, strict=options.strict, max_rejects=max_rejects
        )
    except LoadFailed as failure:
        logger.error("%s", failure)
        logger.error(
            "Remove the cause, then repeat the command with --resume %d", attempt.number
        )
        return 1
    return 0


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(build_session(), options.warehouse, options.prefix)
    publishing.attach(warehouse)
    return warehouse


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    named = argparse.ArgumentParser(add_help=False)
    named.add_argument(
        "--prefix", default="", help="put before the name of each namespace"
    )
    stored = argparse.ArgumentParser(add_help=False, parents=[named])
    stored.add_argument("warehouse", help="the folder of the warehouse")
    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day to take for today",
    )
    cleansing = argparse.ArgumentParser(add_help=False, parents=[dated])
    cleansing.add_argument(
        "--strict", action="store_true", help="fail on an unreadable id or date"
    )
    cleansing.add_argument(
        "--resume", type=int, metavar="RUN", help="finish a run that failed"
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    shown.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=parents,
        )
        added.set_defaults(command=command)
        return added

    add(init, stored).add_argument(
        "--drop-existing",
        action="store_true",
        help="drop all tables, views and logs first",
    )

    loading = add(load, stored, cleansing)
    loading.add_argument("delivery", help="the folder of CSV files")
    loading.add_argument(
        "--max-rejects", type=int, help="skip files with more, or a wrong header"
    )
    add(refresh, stored, cleansing)

    watching = add(watch, stored)
    watching.add_argument("delivery", help="the folder in which CSV files arrive")
    watching.add_argument(
        "--every", help="keep running, and look this often, such as '1 minute'"
    )

    add(check, stored, dated, shown).add_argument(
        "--rows-of", choices=SILVER_CHECKS, metavar="CHECK", help="one of: %(choices)s"
    )
    add(release, stored, shown).add_argument(
        "--conformed",
        action="store_true",
        help="resolve repeated and missing dimension rows",
    )
    add(sql, stored, shown).add_argument("statement")
    add(compact, stored)
    add(jobs)

    running = add(run, named, shown)
    running.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the command jobs"
    )
    running.add_argument("source", nargs="?", help="the folder of Parquet extracts")
    running.add_argument(
        "--warehouse", help="store tables here, and read it if no source is given"
    )
    running.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to take for today"
    )
    return parser
