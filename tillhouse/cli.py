"""Run the warehouse's jobs from a shell or a scheduler. A failed check gives exit status 1."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tillhouse.ingest import csv_load, lake
from tillhouse.ingest.load import load_typed
from tillhouse.model import history, marts, staging
from tillhouse.model.calendar import CALENDAR, Calendar
from tillhouse.model.warehouse import Warehouse
from tillhouse.plans import daily as daily_plan
from tillhouse.plans.backfill import run_backfill
from tillhouse.plans.journal import Journal
from tillhouse.plans.refresh import SOURCE_ENTITIES, SalesFact
from tillhouse.quality.dashboard import failure_trends
from tillhouse.quality.suite import SuiteReport
from tillhouse.queries import all_queries
from tillhouse.runtime.session import build_session
from tillhouse.sources.csv import read_lines
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.feed import ENVELOPE_SCHEMA, SCHEMAS, Feed, FranchiseFeed
from tillhouse.sources.layouts import LAYOUTS
from tillhouse.streaming.landing import Landing
from tillhouse.streaming.pages import ingest_pages
from tillhouse.streaming.upserts import get_live_tables

MAX_DISPLAY_ROWS = 100


def daily(args: Namespace) -> int:
    """take landed pages through to published, checked marts"""
    result = daily_plan.run_daily(
        _open_feed(args), _warehouse(args), args.date, **_get_run_options(args)
    )
    marts.control_totals(result.marts, result.totals).show(truncate=False)
    return _get_exit_code(result.checks)


def backfill(args: Namespace) -> int:
    """catch up on a range of run dates, one after another"""
    done = run_backfill(
        _open_feed(args),
        _warehouse(args),
        args.first,
        args.last,
        **_get_run_options(args),
    )
    done.runs.orderBy("run_date").show(MAX_DISPLAY_ROWS, truncate=False)
    return 1 if done.failed_dates else 0


def franchise(args: Namespace) -> int:
    """take the franchise chain's log through to published, checked marts of its own"""
    feed = FranchiseFeed(_get_or_create_session(args), args.feed, LAYOUTS[args.layout])
    result = daily_plan.run_from_logs(feed, _warehouse(args), Calendar(*args.calendar))
    marts.control_totals(result.marts).show(truncate=False)
    return _get_exit_code(result.checks)


def refresh_sales(args: Namespace) -> int:
    """bring the stored sales fact up to date from the raw logs, without rebuilding it"""
    fact = SalesFact(_warehouse(args))
    fact.refresh(
        {entity: _open_feed(args).deliveries(entity) for entity in SOURCE_ENTITIES}
    )
    fact.last_changes().groupBy("action").count().show()
    return 0


def dashboard(args: Namespace) -> int:
    """show the failing checks of each run date, from the stored results"""
    journal = Journal(_warehouse(args))
    failing = failure_trends(journal.results(), journal.runs()).where("failures > 0")
    failing.orderBy("run_date", "failures", ascending=False).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return 0


def extract(args: Namespace) -> int:
    """upsert landed pages into the lake, for some entities or for all"""
    feed = _open_feed(args)
    warehouse = _warehouse(args)
    landed = daily_plan.pages_of(feed, args.date)
    run = lake.run_name(landed)
    with daily_plan.only_run(warehouse):
        lake.refuse_if_overtaken(warehouse, run)
        daily_plan.seed(feed, warehouse)
        lake.extract(warehouse, landed, run, args.entity, args.hold_incomplete)
    return 0


def load(args: Namespace) -> int:
    """move what the lake has gained into the warehouse's typed tables"""
    warehouse = _warehouse(args)
    with daily_plan.only_run(warehouse):
        load_typed(warehouse, args.refresh)
    return 0


def load_csv(args: Namespace) -> int:
    """load the tills' payment exports, setting bad lines aside"""
    warehouse = _warehouse(args)
    vetted = csv_load.load_till_payments(
        warehouse, read_lines(warehouse.spark, args.files)
    )
    vetted.groupBy("outcome").count().show()
    return 0


def publish(args: Namespace) -> int:
    """rebuild the marts from what is loaded, as after a change of calendar or of a model"""
    warehouse = _warehouse(args)
    with daily_plan.only_run(warehouse):
        history.catch_up(warehouse)
        published = marts.publish_marts(
            warehouse, warehouse, calendar=Calendar(*args.calendar)
        )
    marts.control_totals(published).show(truncate=False)
    return 0


def check(args: Namespace) -> int:
    """run the declared checks on the warehouse as it stands"""
    warehouse = _warehouse(args)
    run = f"check_{datetime.now(UTC):%Y%m%dT%H%M%S}"
    with daily_plan.only_run(warehouse):
        report = daily_plan.check(warehouse, marts.open_marts(warehouse), run)
        Journal(warehouse).finish(run, report.passed)
    return _get_exit_code(report)


def stream(args: Namespace) -> int:
    """update a live table from the raw deliveries that have landed since its last update"""
    warehouse = _warehouse(args)
    tables = get_live_tables(warehouse)
    if args.table not in tables:
        raise SystemExit(f"the live tables are {', '.join(tables)}")
    landing = Landing(args.landing, ENVELOPE_SCHEMA, args.files_per_batch)
    tables[args.table].update(landing.stream(warehouse.spark))
    return 0


def stream_pages(args: Namespace) -> int:
    """append the records of the API pages that have landed since the last call"""
    warehouse = _warehouse(args)
    landing = Landing(args.landing, SCHEMAS["api_pages"], args.files_per_batch)
    ingest_pages(warehouse, landing.stream(warehouse.spark))
    return 0


def sql(args: Namespace) -> int:
    """run a SQL statement over the marts, the stg_ views and the live_ tables that exist"""
    warehouse = _warehouse(args)
    for name in marts.MARTS:
        if warehouse.mart(name).exists():
            warehouse.open_mart(name)
    for entity in warehouse.entities:
        if warehouse.loaded(entity).exists():
            staging.publish_view(warehouse, entity)
    for name, live in get_live_tables(warehouse).items():
        if live.table.exists():
            live.read().createOrReplaceTempView(f"live_{name}")
    warehouse.spark.sql(args.statement).show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def query(args: Namespace) -> int:
    """run one ready-made query on a feed folder"""
    result = all_queries()[args.name](_get_or_create_session(args), args.feed)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def list_queries(_args: Namespace) -> int:
    """list the ready-made queries"""
    for name, function in all_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
    return 0


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.command(args)


def _build_parser() -> ArgumentParser:
    day = date.fromisoformat
    feed, one_date, calendar, landing, hold = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse = _build_warehouse_parser("camel_case")
    feed.add_argument("--feed", required=True, help="folder of landed Parquet tables")
    hold.add_argument(
        "--hold-incomplete",
        action="store_true",
        help="keep an entity's watermark if one of its pulls did not reach its last page",
    )
    one_date.add_argument(
        "--date", type=day, help="run date; by default, all landed pages"
    )
    landing.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    landing.add_argument("--files-per-batch", type=int, default=Landing.files_per_batch)
    calendar.add_argument(
        "--calendar",
        type=day,
        nargs=2,
        metavar=("FIRST", "LAST"),
        default=(CALENDAR.first, CALENDAR.last),
        help="the days that the marts cover",
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(name, help=command.__doc__, parents=shared)
        added.set_defaults(command=command)
        return added

    add(daily, feed, warehouse, one_date, calendar, hold)
    dates = add(backfill, feed, warehouse, calendar, hold)
    dates.add_argument("--first", type=day, default=date.min)
    dates.add_argument("--last", type=day, default=date.max)
    add(franchise, feed, _build_warehouse_parser("snake_case"), calendar)
    add(refresh_sales, feed, warehouse)
    add(dashboard, warehouse)
    some = add(extract, feed, warehouse, one_date, hold)
    some.add_argument("--entity", choices=ENTITIES, nargs="+")
    add(load, warehouse).add_argument(
        "--refresh", action="store_true", help="type all rows anew"
    )
    add(load_csv, warehouse).add_argument("files", help="a CSV file, folder or glob")
    add(publish, warehouse, calendar)
    add(check, warehouse)
    add(stream, warehouse, landing).add_argument(
        "table", help="a live table, like stock_balance"
    )
    add(stream_pages, warehouse, landing)
    add(sql, warehouse).add_argument("statement")
    queries = add(query, feed)
    queries.add_argument("name", choices=all_queries(), metavar="NAME")
    queries.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    add(list_queries)
    return parser


def _build_warehouse_parser(layout: str) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--warehouse", required=True, help="folder for all stored tables"
    )
    options.add_argument(
        "--layout", choices=LAYOUTS, default=layout, help="payload style"
    )
    options.add_argument(
        "--schema", help="catalog schema for the marts and staging views"
    )
    options.add_argument(
        "--buckets", type=int, help="per keyed table; by default, one per core"
    )
    return options


def _get_run_options(args: Namespace) -> dict:
    return {
        "calendar": Calendar(*args.calendar),
        "hold_incomplete": args.hold_incomplete,
    }


def _get_or_create_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _open_feed(args: Namespace) -> Feed:
    return Feed(_get_or_create_session(args), args.feed, LAYOUTS[args.layout])


def _warehouse(args: Namespace) -> Warehouse:
    entities = LAYOUTS[args.layout]
    return Warehouse(
        _get_or_create_session(args),
        args.warehouse,
        entities,
        args.schema,
        args.buckets,
    )


def _get_exit_code(report: SuiteReport) -> int:
    report.results.where("should_warn OR should_error").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return 0 if report.passed else 1
