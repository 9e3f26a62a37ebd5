"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from typing import get_args
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from stridelake.catalogue import discover_queries
from stridelake.plans.benefits import cycles, snapshot
from stridelake.plans.benefits.first_start import run_first_start
from stridelake.plans.changes.state import merge_changes
from stridelake.plans.commute.distances import locate_office, update_distances
from stridelake.plans.commute.queries import recorded_distances
from stridelake.plans.feed import ingest, landing, novelty
from stridelake.plans.hr import erasure, load, schedule, sheets, upsert
from stridelake.plans.lake import activity_log, dashboards, database_copy
from stridelake.policy import IDLE_SECONDS, ZONE, Policy
from stridelake.schemas import OPERATIONAL_TABLES
from stridelake.session import build_session
from stridelake.sinks.objects import FORMATS, ObjectStore
from stridelake.sinks.store import Store
from stridelake.sources.change_log import read_change_stream
from stridelake.sources.database import Database
from stridelake.sources.dataset import INPUT_TABLES, Dataset
from stridelake.sources.maps import PAUSE_SECONDS
from stridelake.sources.services import Service
from stridelake.sources.waiting import Loader
from stridelake.sources.workbooks import read_workbook_folder
from stridelake.streaming import ingested, lake, notifications, refresh, runner

logger = logging.getLogger(__name__)

OptionGroup = Callable[[ArgumentParser], None]

_COMMANDS_WITHOUT_INPUT_TABLES = {
    "import",
    "bootstrap",
    "first-start",
    "lake",
    "application",
    "notify",
    "compact",
    "superseded",
}


class CommandContext:
    """Builds job inputs from the parsed command-line options."""

    def __init__(self, options: Namespace):
        self.options = options
        self.spark = build_session(f"stridelake {options.command}")

    @property
    def store(self) -> Store:
        """The table store. Exits if it is uninitialized (e.g. a mistyped path) and the command needs input tables."""
        store = Store(self.spark, self.options.store)
        if (
            self.options.command not in _COMMANDS_WITHOUT_INPUT_TABLES
            and not store.table("employees").exists()
        ):
            raise SystemExit(
                f"{store.root} holds no staff table; check --store, or run bootstrap or import first"
            )
        return store

    @property
    def lake_store(self) -> Store:
        """The store for the lake and benefits tables."""
        if getattr(self.options, "object_store", None):
            return ObjectStore(
                self.spark, self.options.object_store, self.options.format
            )
        return self.store

    @property
    def database(self) -> Database | None:
        url = getattr(self.options, "jdbc_url", None)
        return Database(url, dict(self.options.jdbc_option)) if url else None

    @property
    def data(self) -> Dataset:
        if self.options.data is None:
            raise SystemExit(
                f"{self.options.command}: give --data, or the options of a live source"
            )
        return Dataset(self.spark, self.options.data)

    @property
    def policy(self) -> Policy:
        return Policy(
            **{
                field.name: getattr(self.options, field.name)
                for field in fields(Policy)
            }
        )

    @property
    def as_of(self) -> datetime:
        return self.options.as_of or datetime.now(ZoneInfo(ZONE)).replace(tzinfo=None)

    def loader(self, table: str) -> Loader:
        """Return a lookup table loader that reads from the database if configured, otherwise from the store."""
        if self.database:
            return database_copy.database_loader(self.spark, self.database, table)
        return self.store.table(table).read_existing

    def distances(self) -> DataFrame:
        options = self.options
        map_options = (options.office, options.geocoder, options.router)
        if not any(map_options):
            return recorded_distances(self.data)
        if not all(map_options):
            raise SystemExit("--office, --geocoder and --router go together")
        office = locate_office(options.office, options.geocoder, self.store)
        employees = self.loader("employees")()
        return update_distances(
            employees,
            office,
            options.geocoder,
            options.router,
            self.store,
            options.pause_seconds,
        )

    def sheets(self) -> tuple[DataFrame, DataFrame]:
        if self.options.workbooks is None:
            return (
                sheets.parse_hr_sheet(self.data["hr_sheet"]),
                self.data["sport_sheet"],
            )
        files = read_workbook_folder(self.spark, self.options.workbooks)
        return sheets.split_workbook_rows(sheets.scan_workbooks(files, self.store))

    def responses(self) -> DataFrame:
        if self.options.feed is None:
            return self.data.for_parsing("feed_responses")
        raw_responses = landing.land_raw_responses(
            self.store.read("employees"),
            [self.as_of.date()],
            self.options.feed,
            self.store,
        )
        return landing.to_feed_responses(raw_responses)

    def change_stream(self) -> DataFrame:
        if self.options.source is None:
            return self.data.stream("activity_changes")
        return read_change_stream(
            self.spark, self.options.source, dict(self.options.source_option)
        )

    def checkpoint_and_trigger(self) -> tuple[str, runner.Trigger]:
        checkpoint = self.options.checkpoint or self.store.checkpoint(
            self.options.command
        )
        return checkpoint, (
            runner.AVAILABLE_NOW_TRIGGER
            if self.options.until_drained
            else runner.DEFAULT_TRIGGER
        )

    def benefits_of(self, activities: DataFrame) -> DataFrame:
        employees = self.loader("employees")()
        commute_modes = self.loader("movement_means")()
        return snapshot.compute_benefits(
            employees,
            commute_modes,
            activities,
            self.distances(),
            self.policy,
            self.as_of,
        )


def _load_service(name: str) -> Service:
    try:
        service = pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(f"cannot load {name}: {error}") from error
    if not isinstance(service, Service):
        raise ArgumentTypeError(f"{name} is not a Service")
    return service


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _ids(text: str) -> tuple[int, ...]:
    return tuple(int(part) for part in text.split(","))


def _add_store_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the folder in which the jobs keep their tables"
    )


def _add_data_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", help="a folder of exported input tables, each named <table>.parquet"
    )


def _add_policy_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help=f"the moment to report on; default: now in {ZONE}",
    )
    for field in fields(Policy):
        arg_type = _ids if isinstance(field.default, tuple) else field.type
        flag = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=arg_type, default=field.default, help="default: %(default)s"
        )


def _add_map_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--office",
        help="the address of the office; without it, recorded calls in --data are used",
    )
    parser.add_argument("--geocoder", type=_load_service, metavar="MODULE:SERVICE")
    parser.add_argument("--router", type=_load_service, metavar="MODULE:SERVICE")
    parser.add_argument(
        "--pause-seconds",
        type=float,
        default=PAUSE_SECONDS,
        help="between two route requests",
    )


def _add_feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        type=_load_service,
        metavar="MODULE:SERVICE",
        help="default: the responses in --data",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        choices=["kafka", "parquet"],
        help="default: the change log in --data",
    )
    parser.add_argument(
        "--source-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    _add_checkpoint_options(parser)


def _add_checkpoint_options(parser: ArgumentParser) -> None:
    parser.add_argument("--checkpoint", help="default: a folder in the store")
    parser.add_argument(
        "--until-drained",
        action="store_true",
        help="stop when the waiting messages are handled",
    )


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="read the operational tables from this database"
    )
    parser.add_argument(
        "--jdbc-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _add_object_store_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--object-store",
        help="keep the lake and the benefits here, without renaming any folder",
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="of the files on the object store",
    )


def _add_chat_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sender", type=_load_service, required=True, metavar="MODULE:SERVICE"
    )
    parser.add_argument("--channel", default=notifications.CHANNEL)
    parser.add_argument("--username")


def _add_workbook_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--workbooks",
        help="read the xlsx files under <folder>/hr and <folder>/sport, not --data",
    )


def _option(*flags: str, **kwargs: object) -> OptionGroup:
    return lambda parser: parser.add_argument(*flags, **kwargs)


_COMMANDS: dict[str, tuple[Callable[[CommandContext], None], Sequence[OptionGroup]]] = (
    {}
)


def _command(
    name: str, *groups: OptionGroup
) -> Callable[[Callable[[CommandContext], None]], Callable[[CommandContext], None]]:
    def register(
        handler: Callable[[CommandContext], None],
    ) -> Callable[[CommandContext], None]:
        _COMMANDS[name] = handler, groups
        return handler

    return register


@_command(
    "query",
    _option("name", choices=sorted(discover_queries()), metavar="NAME"),
    _add_data_options,
    _option("--output", help="a new Parquet folder; default: print the first rows"),
)
def _query(run: CommandContext) -> None:
    """Run a built-in query on exported tables."""
    result = discover_queries()[run.options.name](run.spark, run.data.folder)
    if run.options.output:
        result.write.parquet(run.options.output)
    else:
        result.show()


@_command(
    "import",
    _add_store_options,
    _add_data_options,
    _add_database_options,
    _option("--slices", type=int, default=8, help="connections per table"),
)
def _run_import(run: CommandContext) -> None:
    """Overwrite the store's operational tables from an export or a database."""
    for name in OPERATIONAL_TABLES:
        if run.database:
            run.store.table(name).replace(
                database_copy.import_table(
                    run.spark, run.database, name, run.options.slices
                )
            )
        elif name in INPUT_TABLES:
            run.store.table(name).replace(run.data[name])


@_command(
    "bootstrap",
    _add_store_options,
    _add_data_options,
    _add_workbook_options,
    _add_policy_options,
)
def _run_bootstrap(run: CommandContext) -> None:
    """Create the tables, load the employees, and schedule a year of activities."""
    load.bootstrap(*run.sheets(), run.store, run.as_of.date(), run.policy)


@_command(
    "first-start",
    _add_store_options,
    _add_data_options,
    _add_workbook_options,
    _add_map_options,
    _option("--database"),
    _add_policy_options,
)
def _run_first_start(run: CommandContext) -> None:
    """Bootstrap the store, populate the lake, compute commute distances, and publish the initial benefits."""
    options = run.options
    if not (options.office and options.geocoder and options.router):
        raise SystemExit("first-start needs --office, --geocoder and --router")
    map_args = (
        locate_office(options.office, options.geocoder, run.store),
        options.geocoder,
        options.router,
    )
    run_first_start(
        *run.sheets(),
        *map_args,
        run.store,
        run.policy,
        run.as_of,
        options.database,
        options.pause_seconds,
    )


@_command(
    "update-hr",
    _add_store_options,
    _add_data_options,
    _add_map_options,
    _add_policy_options,
)
def _run_update_hr(run: CommandContext) -> None:
    """Upsert a newer HR export into the employees table, and republish the benefits."""
    upsert.upsert_employees(run.data["hr_sheet"], run.data["sport_sheet"], run.store)
    _run_benefits(run)


@_command("top-up", _add_store_options, _add_policy_options)
def _run_top_up(run: CommandContext) -> None:
    """Add any missing scheduled Sunday sessions."""
    schedule.top_up_schedule(run.store, run.as_of.date(), run.policy)


@_command("erase-leavers", _add_store_options, _add_data_options)
def _run_erase_leavers(run: CommandContext) -> None:
    """Delete employees who are no longer in the HR export."""
    erasure.erase_leavers(run.data["hr_sheet"], run.store)


@_command(
    "ingest",
    _add_store_options,
    _add_data_options,
    _add_feed_options,
    _option(
        "--mode",
        choices=get_args(novelty.DedupMode),
        default="first_row",
        help="which rows are checked for novelty",
    ),
    _add_policy_options,
)
def _run_ingest(run: CommandContext) -> None:
    """Validate the activity feed and append new activities."""
    employees = run.store.read("employees")
    sports = run.store.read("sports")
    ingest.ingest_activities(
        run.responses(), employees, sports, run.store, run.options.mode, run.policy
    )


@_command(
    "benefits",
    _add_store_options,
    _add_object_store_options,
    _add_data_options,
    _add_map_options,
    _add_policy_options,
)
def _run_benefits(run: CommandContext) -> None:
    """Recompute and overwrite the benefits table."""
    snapshot.benefits_table(run.lake_store).replace(
        run.benefits_of(run.store.read("activities"))
    )


@_command(
    "daily",
    _add_store_options,
    _add_data_options,
    _add_feed_options,
    _add_map_options,
    _add_policy_options,
)
def _run_daily(run: CommandContext) -> None:
    """Ingest the activity feed, then overwrite the benefits table."""
    employees, sports, commute_modes = map(
        run.store.read, ("employees", "sports", "movement_means")
    )
    cycles.run_daily_cycle(
        run.responses(),
        employees,
        sports,
        commute_modes,
        run.distances(),
        run.store,
        run.policy,
        run.as_of,
    )


@_command("merge-changes", _add_store_options, _add_data_options)
def _run_merge_changes(run: CommandContext) -> None:
    """Merge an exported change log into the stored activities."""
    merge_changes(run.data.for_parsing("activity_changes"), run.store)


@_command(
    "lake",
    _add_store_options,
    _add_object_store_options,
    _add_database_options,
    _add_data_options,
    _add_stream_options,
)
def _run_lake(run: CommandContext) -> None:
    """Append the change stream to the lake."""
    change_stream = run.change_stream()
    sports_loader = run.loader("sports")
    lake.stream_to_lake(
        change_stream, sports_loader, run.lake_store, *run.checkpoint_and_trigger()
    ).awaitTermination()


@_command(
    "application",
    _add_store_options,
    _add_database_options,
    _add_data_options,
    _add_stream_options,
    _option("--idle-seconds", type=float, default=IDLE_SECONDS),
    _add_map_options,
    _add_policy_options,
)
def _run_application(run: CommandContext) -> None:
    """Append the change stream to the lake, and refresh the benefits whenever the stream goes idle."""
    refresh.run_application(
        run.change_stream(),
        run.loader("sports"),
        run.loader("activities"),
        run.benefits_of,
        run.store,
        *run.checkpoint_and_trigger(),
        run.options.idle_seconds,
    )


@_command(
    "notify",
    _add_store_options,
    _add_database_options,
    _add_data_options,
    _add_stream_options,
    _add_chat_options,
)
def _run_notify(run: CommandContext) -> None:
    """Post a congratulatory message for every activity in the change stream."""
    notifications.notify(
        run.change_stream(),
        run.loader("employees"),
        run.loader("sports"),
        run.options.sender,
        run.store,
        *run.checkpoint_and_trigger(),
        run.options.channel,
        run.options.username,
    ).awaitTermination()


@_command(
    "follow",
    _add_store_options,
    _add_database_options,
    _add_checkpoint_options,
    _add_chat_options,
)
def _run_follow(run: CommandContext) -> None:
    """Append every ingested activity to the lake, and post a congratulatory message for it."""
    inputs = (
        run.loader("employees"),
        run.loader("sports"),
        run.options.sender,
        run.store,
    )
    query = ingested.stream_ingested_activities(
        *inputs,
        *run.checkpoint_and_trigger(),
        run.options.channel,
        run.options.username,
    )
    query.awaitTermination()


@_command("compact", _add_store_options)
def _run_compact(run: CommandContext) -> None:
    """Compact the lake's small appends and refresh its month-partitioned copy."""
    activity_log.compact(run.store)


@_command(
    "publish",
    _add_store_options,
    _add_object_store_options,
    _option("--database", required=True),
)
def _run_publish(run: CommandContext) -> None:
    """Register the lake's activity log and the benefits table in the SQL catalog."""
    if run.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logger.warning(
            "this session's catalog ends with the process; configure a shared metastore to keep the names"
        )
    dashboards.publish_lake(run.lake_store, run.options.database)


@_command("superseded", _add_store_options)
def _run_superseded(run: CommandContext) -> None:
    """List the directories of superseded table versions, which jobs no longer read."""
    for name in run.store.table_names():
        for folder in run.store.open(name).superseded():
            print(folder)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stridelake",
        description="Employee sport activity and the benefits it earns.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, (handler, groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_options in groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if options.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        handler, _ = _COMMANDS[options.command]
        handler(CommandContext(options))
