"""Command-line interface. Run ``python -m ticketloom --help`` to list the commands."""

import argparse
import logging
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketloom.functions.times import to_utc
from ticketloom.jobs.archive import REPORTS, ReportArchive
from ticketloom.jobs.history import HistoryCheck, HistoryTable
from ticketloom.jobs.imports import (
    Imported,
    extract_table,
    import_timesheets,
    merge_updates,
)
from ticketloom.jobs.refresh import STEPS, Warehouse, refresh_warehouse
from ticketloom.jobs.report_exports import export_sheet, export_xml
from ticketloom.jobs.snapshots import look_up_snapshots, snapshot_table, take_snapshot
from ticketloom.jobs.take_over import export_history, import_history
from ticketloom.jobs.trials import TrialDesk
from ticketloom.jobs.views import publish_view
from ticketloom.plans import cubes
from ticketloom.plans.changes import changes_arriving_after_day_end
from ticketloom.plans.current import VIEW_NAME, current_view, update_view
from ticketloom.plans.fields import TRACKED_FIELDS, FieldSpec, configured_fields
from ticketloom.plans.history import HistoryLayout
from ticketloom.plans.progress import burndown
from ticketloom.plans.report import REPORT_STATUSES, Project
from ticketloom.plans.trials import BANDS, Band
from ticketloom.queries.catalog import named_queries
from ticketloom.session import build_session
from ticketloom.sources.database import Database
from ticketloom.sources.delimited import read_lines
from ticketloom.sources.exports import Export, write_json_blocks, write_sheet
from ticketloom.sources.parameters import StoredQuery
from ticketloom.sources.published import PublishedTable
from ticketloom.sources.stored import StoredTable
from ticketloom.sources.tracker import SCHEMAS, Tracker
from ticketloom.streaming.activity import ActivityStream
from ticketloom.streaming.board import BoardStream
from ticketloom.streaming.current_fields import CurrentFieldsStream
from ticketloom.streaming.deadlines import DeadlineStream
from ticketloom.streaming.feeds import Feed
from ticketloom.streaming.history import HistoryStream
from ticketloom.streaming.overspend import OverspendStream
from ticketloom.streaming.status_hours import StatusHoursStream

PASSWORD_ENV_VAR = "TICKETLOOM_DATABASE_PASSWORD"

_HIERARCHIES = {
    "members": cubes.members,
    "versions": cubes.versions,
    "monthly": cubes.monthly,
    "weekly": cubes.weekly,
}

_Option = tuple[str, dict]
_Handler = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[_Handler, Sequence[_Option]]] = {}


def _option(name: str, help: str, **kwargs: object) -> _Option:
    return name, {"help": help, **kwargs}


def _command(name: str, *options: _Option) -> Callable[[_Handler], _Handler]:
    """Register a command. Its docstring is the help text, and any DataFrame it returns is displayed or written."""

    def register(handler: _Handler) -> _Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _parse_parameter(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_band(text: str) -> Band:
    min_days, max_days, template, *flags = text.split(":")
    if flags not in ([], ["expires"]):
        raise ValueError(text)
    return Band(int(min_days), int(max_days), template, bool(flags))


def _parse_hierarchy(text: str) -> tuple[str, str]:
    column, _, kind = text.partition(":")
    if kind and kind not in _HIERARCHIES:
        raise ValueError(text)
    return column, kind or "members"


SOURCE = _option("--source", "folder with the tracker's tables", required=True)
OUTPUT = _option("--output", "folder that holds this job's tables", required=True)
WAREHOUSE = _option("--warehouse", "the --output of refresh", required=True)
AS_OF = _option(
    "--as-of",
    "time of the run, UTC unless it has a zone (default: now)",
    type=datetime.fromisoformat,
)
UNTIL = _option(
    "--until",
    "last day to store (default: the day before --as-of)",
    type=date.fromisoformat,
)
FORCE = _option("--force", "really empty the table", action="store_true")
FIELDS = _option(
    "--custom-fields", "add a column for each field in field_specs", action="store_true"
)
PARAMETERS = _option(
    "--set",
    "a parameter",
    metavar="NAME=VALUE",
    type=_parse_parameter,
    action="append",
    default=[],
)
BAND = _option(
    "--band",
    "an age band in days",
    metavar="MIN:MAX:TEMPLATE[:expires]",
    type=_parse_band,
    action="append",
)
PROJECT = (
    _option("--project", "the project's short name", required=True),
    _option("--url", "the address of the project's tracker", required=True),
)
LAYOUT = (
    _option(
        "--track",
        "further fields to keep a history of (default: as stored)",
        metavar="FIELD",
        nargs="+",
    ),
    _option(
        "--estimate-before",
        "first day on which hours were logged (default: as stored)",
        type=date.fromisoformat,
    ),
)
FEED = (
    _option("--feed", "folder in which the files arrive", required=True),
    _option(
        "--interval",
        "keep running and look this often, as '1 minute' (default: catch up and end)",
    ),
)
RESULT = (
    _option("--output", "store all rows in this folder instead of showing the first"),
    _option(
        "--format",
        "format of the stored rows",
        choices=["parquet", "csv", "json"],
        default="parquet",
    ),
    _option("--show", "number of rows to show", type=int, default=50),
)


def _fields(spark: SparkSession, args: Namespace) -> list[FieldSpec]:
    return configured_fields(Tracker(spark, args.source)) if args.custom_fields else []


def _open_history_table(spark: SparkSession, args: Namespace) -> HistoryTable:
    layout = HistoryTable(spark, args.output).layout
    fields = (
        tuple(dict.fromkeys([*TRACKED_FIELDS, *args.track]))
        if args.track
        else layout.fields
    )
    cutover = args.estimate_before or layout.estimate_before
    return HistoryTable(
        spark, args.output, HistoryLayout(fields, layout.numbers, cutover)
    )


def _open_stored_table(spark: SparkSession, path: str) -> StoredTable:
    table = PublishedTable(spark, path)
    return HistoryTable(spark, path).stored if "layout" in table.notes else table


def _print_check_result(result: HistoryCheck) -> None:
    outcome = "the table was emptied" if result.emptied else "nothing was changed"
    print(f"{result.rows} rows, {result.null_dates} without a snapshot date; {outcome}")


def _print_import_summary(result: Imported) -> None:
    print(f"{result.rows.count()} rows stored, {result.rejected.count()} rejected")


@_command(
    "refresh",
    *(SOURCE, OUTPUT, AS_OF, *PROJECT, FIELDS),
    _option("--steps", "run only these steps", nargs="+", choices=STEPS, default=STEPS),
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run all nightly jobs; rerun with the same --as-of to resume an interrupted run."""
    project = Project(args.project, args.url)
    fields = _fields(spark, args)
    refresh_warehouse(
        spark, args.source, args.output, args.as_of, project, fields, args.steps
    ).inventory().show()


@_command(
    "view-update",
    *(SOURCE, OUTPUT, FIELDS),
    _option("--name", "name of the view in the catalog", default=VIEW_NAME),
    _option("--drop", "drop the view first", action="store_true"),
)
def _view_update(spark: SparkSession, args: Namespace) -> None:
    """Materialize the current view and publish it in the catalog."""
    publish_view(
        Tracker(spark, args.source),
        args.output,
        args.name,
        _fields(spark, args),
        args.drop,
    )


@_command(
    "sql",
    _option("text", "SQL over ticket_current and {table}"),
    SOURCE,
    FIELDS,
    PARAMETERS,
    *RESULT,
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the current view and the source tables, using :name for string parameters."""
    tracker = Tracker(spark, args.source)
    update_view(tracker, fields=_fields(spark, args))
    return StoredQuery(args.text, dict(args.set)).run(tracker)


@_command(
    "warehouse-sql",
    _option(
        "text",
        "SQL over ticket_current, ticket_history, ticket_snapshot, ticket_report and trial_outbox",
    ),
    *(WAREHOUSE, PARAMETERS, *RESULT),
)
def _warehouse_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the tables written by the nightly refresh, using :name for string parameters."""
    if not Warehouse(spark, args.warehouse).register_views():
        raise FileNotFoundError(f"nothing has been stored in {args.warehouse}")
    return spark.sql(args.text, args=dict(args.set))


@_command(
    "warehouse-publish",
    _option("database", "a database of the catalog, as [CATALOG.]NAME"),
    WAREHOUSE,
)
def _warehouse_publish(spark: SparkSession, args: Namespace) -> None:
    """Register the current view, history and snapshots in the catalog; later runs keep them up to date."""
    print(*Warehouse(spark, args.warehouse).publish(args.database), sep="\n")


@_command(
    "history-rebuild",
    SOURCE,
    OUTPUT,
    AS_OF,
    UNTIL,
    *LAYOUT,
    _option("--ticket", "only this ticket", type=int),
)
def _history_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily history by replaying the full change log."""
    _open_history_table(spark, args).rebuild(
        Tracker(spark, args.source), args.as_of, args.until, args.ticket
    )


@_command(
    "history-import",
    _option("export", "tab-separated files without a header, or their folder"),
    OUTPUT,
    *LAYOUT,
)
def _history_import(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the daily history from a previous warehouse's export."""
    added = import_history(
        spark, args.export, args.output, _open_history_table(spark, args).layout
    )
    print(f"the export {'is now' if added else 'was already'} imported")


@_command(
    "history-export",
    _option("history", "folder of the stored history"),
    _option("export", "a new folder"),
)
def _history_export(spark: SparkSession, args: Namespace) -> None:
    """Write the daily history as tab-separated text, as history-import and PostgreSQL's COPY read it."""
    export_history(HistoryTable(spark, args.history).read(), args.export)


@_command("history-capture", SOURCE, OUTPUT, AS_OF, UNTIL, *LAYOUT)
def _history_capture(spark: SparkSession, args: Namespace) -> None:
    """Append the missing days to the daily history."""
    table = _open_history_table(spark, args)
    added = table.capture(Tracker(spark, args.source), args.as_of, args.until)
    print(f"history {'now' if added else 'already'} runs through {table.last_day()}")


@_command(
    "history-repair",
    *(SOURCE, OUTPUT, AS_OF),
    _option(
        "--arrived-from",
        "look only at changes that arrived from this time on",
        type=datetime.fromisoformat,
    ),
)
def _history_repair(spark: SparkSession, args: Namespace) -> None:
    """Correct the history of tickets with late-arriving changes (received after their event date)."""
    tracker = Tracker(spark, args.source)
    corrections_df = HistoryTable(spark, args.output).repair(
        tracker, args.as_of, changes_arriving_after_day_end(tracker, args.arrived_from)
    )
    print(f"{corrections_df.count()} rows corrected")


@_command(
    "history-rename",
    _option(
        "renames", "milestones", metavar="OLD=NEW", nargs="+", type=_parse_parameter
    ),
    OUTPUT,
)
def _history_rename(spark: SparkSession, args: Namespace) -> None:
    """Apply milestone renames to the stored history and all days added later."""
    HistoryTable(spark, args.output).rename_milestones(dict(args.renames))


@_command(
    "history-rows",
    _option("history", "folder of the stored history"),
    _option("--milestone", "only this milestone"),
    _option("--ticket", "only this ticket", type=int),
    _option("--day", "only this day", type=date.fromisoformat),
    _option(
        "--isclosed", "only open (0) or closed (1) tickets", type=int, choices=[0, 1]
    ),
    *RESULT,
)
def _history_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drill through from a chart or cube cell to the stored history rows."""
    return HistoryTable(spark, args.history).look_up(
        args.milestone, args.ticket, args.day, args.isclosed
    )


@_command("history-clean", OUTPUT, FORCE)
def _history_clean(spark: SparkSession, args: Namespace) -> None:
    """Check the history for null snapshot dates; with --force, truncate the table if any are found."""
    _print_check_result(HistoryTable(spark, args.output).clean(args.force))


@_command("history-clear", OUTPUT, FORCE)
def _history_clear(spark: SparkSession, args: Namespace) -> None:
    """Truncate the daily history (requires --force)."""
    _print_check_result(HistoryTable(spark, args.output).clear(args.force))


@_command("snapshot", SOURCE, OUTPUT, AS_OF)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of the current view, using --as-of as the snapshot date."""
    take_snapshot(
        current_view(Tracker(spark, args.source)),
        snapshot_table(spark, args.output),
        args.as_of.date(),
    )


@_command(
    "snapshot-rows",
    _option("snapshots", "folder of the stored snapshots"),
    _option("--milestone", "only this milestone"),
    _option("--prefix", "only milestones that start like this"),
    _option("--status", "only this status"),
    _option("--type", "only this type of ticket"),
    _option("--day", "only this snapshot", type=date.fromisoformat),
    _option("--unresolved", "only tickets without a resolution", action="store_true"),
    *RESULT,
)
def _snapshot_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drill through from a cube slice or release chart to the stored snapshot rows."""
    return look_up_snapshots(
        snapshot_table(spark, args.snapshots),
        milestone=args.milestone,
        milestone_prefix=args.prefix,
        status=args.status,
        ticket_type=args.type,
        day=args.day,
        unresolved=args.unresolved,
    )


@_command(
    "burndown",
    _option("prefix", "start of the milestones' names"),
    SOURCE,
    AS_OF,
    *RESULT,
)
def _burndown(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the remaining hours per day for a release."""
    return burndown(Tracker(spark, args.source), args.as_of, args.prefix)


@_command(
    "cube",
    _option(
        "by", f"COLUMN[:{'|'.join(_HIERARCHIES)}]", nargs="+", type=_parse_hierarchy
    ),
    _option(
        "--slice",
        "only this member",
        metavar="COLUMN=VALUE",
        type=_parse_parameter,
        action="append",
        default=[],
    ),
    _option("--history", "cross with the snapshot calendar", action="store_true"),
    *(SOURCE, AS_OF, *RESULT),
)
def _cube(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate counts and hours over the given hierarchies, including all subtotals."""
    tracker = Tracker(spark, args.source)
    hierarchies = [_HIERARCHIES[kind](column) for column, kind in args.by]
    slice_filters = dict(args.slice)
    if args.history:
        return cubes.replayed_cube(tracker, args.as_of, hierarchies, slice_filters)
    return cubes.current_cube(tracker, hierarchies, slice_filters)


@_command(
    "report",
    _option("format", "kind of export", choices=["sheet", "xml"]),
    _option(
        "--statuses",
        "the statuses after 'new' that get columns",
        nargs="+",
        default=REPORT_STATUSES,
    ),
    *(SOURCE, OUTPUT, AS_OF, *PROJECT),
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Export the ticket report and print the output folder."""
    exporter = export_sheet if args.format == "sheet" else export_xml
    project = Project(args.project, args.url)
    print(
        exporter(
            Tracker(spark, args.source), args.output, args.as_of, project, args.statuses
        ).folder
    )


@_command(
    "archive",
    _option("report", "name of the report", choices=list(REPORTS)),
    _option("run_id", "name of this run"),
    *(SOURCE, OUTPUT, PARAMETERS),
)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Run a named report and archive its results and parameters."""
    ReportArchive(spark, args.output).run(
        Tracker(spark, args.source), args.report, args.run_id, dict(args.set)
    )


@_command("trials-notify", SOURCE, OUTPUT, AS_OF, BAND)
def _trials_notify(spark: SparkSession, args: Namespace) -> None:
    """Write due trial notifications to the outbox."""
    TrialDesk(spark, args.output, args.band or BANDS).notify(
        Tracker(spark, args.source), args.as_of
    )


@_command(
    "trials-expire",
    *(SOURCE, OUTPUT, AS_OF, BAND),
    _option(
        "--from-stored",
        "go on from the tickets that the last run stored",
        action="store_true",
    ),
)
def _trials_expire(spark: SparkSession, args: Namespace) -> None:
    """Write due trial notifications to the outbox, then close expired trials."""
    TrialDesk(spark, args.output, args.band or BANDS).run(
        Tracker(spark, args.source), args.as_of, args.from_stored
    )


@_command(
    "extract",
    _option(
        "table", "the tracker table whose schema the result has", choices=list(SCHEMAS)
    ),
    _option(
        "--jdbc",
        f"address of the database; the password is read from ${PASSWORD_ENV_VAR}",
        required=True,
    ),
    _option("--user", "database user"),
    _option("--query", "a SELECT to read instead of the table of the same name"),
    _option("--key", "integer column by which to divide the reading", required=True),
    _option("--pieces", "number of connections", type=int, default=8),
    OUTPUT,
)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a tracker table over JDBC into --output, which can then be used as a --source."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        args.jdbc, {name: value for name, value in credentials.items() if value}
    )
    path = f"{args.output}/{args.table}"
    extract_table(
        spark,
        database,
        args.query or args.table,
        SCHEMAS[args.table],
        path,
        args.key,
        args.pieces,
    )


@_command("import-timesheets", _option("files", "text files or their folder"), OUTPUT)
def _import_timesheets(spark: SparkSession, args: Namespace) -> None:
    """Load valid timesheet lines into a typed table and store rejected lines separately."""
    _print_import_summary(import_timesheets(read_lines(spark, args.files), args.output))


@_command(
    "merge",
    *(SOURCE, OUTPUT),
    _option(
        "--columns",
        "the columns to update",
        nargs="+",
        default=["status", "owner", "milestone"],
    ),
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the bulk edits from ticket_updates into the tickets and write the result."""
    tracker = Tracker(spark, args.source)
    _print_import_summary(
        merge_updates(
            tracker.tickets,
            tracker.table("ticket_updates"),
            ["id"],
            args.columns,
            args.output,
        )
    )


_STREAMS = {
    "history": HistoryStream,
    "current-fields": CurrentFieldsStream,
    "activity": ActivityStream,
    "status-hours": StatusHoursStream,
    "overspend": OverspendStream,
    "deadlines": DeadlineStream,
}


@_command(
    "stream",
    _option("job", "what to keep up to date", choices=list(_STREAMS)),
    *(*FEED, SOURCE, OUTPUT),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over incoming change files, or work-log files for 'overspend'."""
    _STREAMS[args.job](Tracker(spark, args.source), args.output).follow(
        Feed(args.feed, interval=args.interval)
    )


@_command(
    "stream-board",
    _option("tickets", "folder in which new tickets arrive"),
    *FEED,
    SOURCE,
    OUTPUT,
)
def _stream_board(spark: SparkSession, args: Namespace) -> None:
    """Stream new tickets and their changes, maintaining totals by milestone and status."""
    feeds = (Feed(path, interval=args.interval) for path in (args.tickets, args.feed))
    BoardStream(Tracker(spark, args.source), args.output).follow(*feeds)


@_command(
    "stream-compact",
    _option("job", "the stream, stopped", choices=[*_STREAMS, "board"]),
    OUTPUT,
)
def _stream_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the folders appended by a stream's micro-batches."""
    _STREAMS.get(args.job, BoardStream)(Tracker(spark), args.output).compact()


@_command("queries")
def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in named_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


@_command(
    "query",
    _option("name", "as 'queries' lists it", metavar="NAME", choices=named_queries()),
    SOURCE,
    *RESULT,
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query with the demo project's settings."""
    return named_queries()[args.name](spark, args.source)


@_command("compact", _option("table", "folder of a stored table"))
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table's small folders and merge in any history corrections. Stop the table's job first."""
    table = _open_stored_table(spark, args.table)
    initial_folder_count = len(table.folders())
    table.compact()
    print(f"{initial_folder_count} folders before, {len(table.folders())} now")


@_command("unused", _option("table", "folder of a stored table or of an export"))
def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a stored table or an export no longer needs."""
    for folder in (
        _open_stored_table(spark, args.table).unused_folders()
        + Export(spark, args.table).unused_folders()
    ):
        print(folder)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output is None:
        df.show(args.show, truncate=60)
    elif args.format == "parquet":
        table = StoredTable(df.sparkSession, args.output)
        table.replace(df)
        print(*table.folders())
    else:
        print(
            (write_sheet if args.format == "csv" else write_json_blocks)(
                df, args.output
            ).folder
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticketloom", description="A data warehouse for issue trackers."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every table that is published"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, as_of=None)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. For an invalid request, print a one-line error and return exit status 2."""
    args = _build_parser().parse_args(argv)
    args.as_of = to_utc(args.as_of or datetime.now(UTC))
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("ticketloom").setLevel(logging.INFO)
    try:
        result_df = args.handler(
            SparkSession.getActiveSession() or build_session(), args
        )
        if result_df is not None:
            _output_result(result_df, args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"ticketloom: {error}", file=sys.stderr)
        return 2
    return 0
