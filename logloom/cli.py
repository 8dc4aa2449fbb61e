"""Turn raw server logs into telemetry tables, and report on them."""

from __future__ import annotations

import inspect
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.analytics.search import search_logs
from logloom.jobs import ingest, store
from logloom.jobs.erasure import erase_clients
from logloom.jobs.handlers import AccessHandler, LineHandler, TraceHandler
from logloom.jobs.replay import replay_rejects
from logloom.jobs.rotation import (
    RotatedLogs,
    ingest_rotated_requests,
    ingest_rotated_traces,
)
from logloom.operators import templates
from logloom.operators.context import Context
from logloom.operators.requests import FLAT_COLUMNS, flatten_requests
from logloom.operators.rows import LINE_KEY
from logloom.operators.settings import ACCESS, TRACE
from logloom.operators.traces import DEFAULT_SEVERITY, SEVERITIES
from logloom.plans import audience, loading, monitoring, parsing, service, tracing
from logloom.session import get_session
from logloom.sinks.forward import Forwarder, HttpSender
from logloom.sinks.output import Output
from logloom.sinks.tables import DailyTable
from logloom.sources.files import ERROR_LOG_TIME, LineTime, LogFolder
from logloom.sources.tables import (
    LINE_SCHEMA,
    SCHEMAS,
    read_line_table,
    stream_line_table,
)
from logloom.streaming.batches import (
    start_event_time_batches,
    start_fleet_traces,
    start_web_servers,
)
from logloom.streaming.ingest import (
    with_initial_since,
    ingest_checkpoint,
    start_fleet_ingest,
    start_ingest,
)
from logloom.streaming.runner import FLUSH_SECONDS, stop_after_flush
from logloom.streaming.timers import WallClockBatches

_NAMED_FORMATS = {
    "combined": templates.COMBINED,
    "recommended": templates.RECOMMENDED,
    "example": templates.EXAMPLE,
    "proxy": templates.PROXY_FORMAT,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Invalid settings exit with a usage error before any data is read."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(spark or get_session(), args)
    except ValueError as error:
        parser.error(str(error))


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries in ``logloom.plans``, keyed by names such as ``service.route_health``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": query
        for module in (audience, loading, monitoring, parsing, service, tracing)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _access(spark: SparkSession, args: Namespace) -> None:
    """Load access logs as requests."""
    _run_handler(spark, args, _build_access_handler(args, args.format))


def _trace(spark: SparkSession, args: Namespace) -> None:
    """Load free-text logs as traces."""
    _run_handler(
        spark, args, TraceHandler(args.include, args.exclude, args.severity, args.batch)
    )


def _web_servers(spark: SparkSession, args: Namespace) -> None:
    """Load the web servers' access logs and batched error logs into one telemetry table."""
    job_args = (_context(args), _output(spark, args))
    tables = (args.access, args.errors)
    options = {
        "template": _NAMED_FORMATS.get(args.format, args.format),
        "batch_seconds": args.batch,
    }
    if args.follow or args.drain:
        logs = [stream_line_table(spark, table) for table in tables]
        _run_stream(
            args,
            partial(
                start_web_servers,
                *logs,
                partial(_sources, spark, args),
                *job_args,
                **options,
            ),
        )
    else:
        logs = [read_line_table(spark, table) for table in tables]
        ingest.ingest_web_servers(
            *logs, _sources(spark, args), *job_args, load_id=args.load_id, **options
        )


def _fleet(spark: SparkSession, args: Namespace) -> None:
    """Load the logs of many sources, each by its own row in a table of settings."""
    output = _output(spark, args)
    read_sources = partial(_sources, spark, args)
    if args.follow or args.drain:
        start_query = start_fleet_ingest if args.kind == ACCESS else start_fleet_traces
        _run_stream(
            args,
            partial(
                start_query, stream_line_table(spark, args.lines), read_sources, output
            ),
        )
    else:
        job = (
            ingest.ingest_fleet_requests
            if args.kind == ACCESS
            else ingest.ingest_fleet_traces
        )
        job(
            read_line_table(spark, args.lines),
            read_sources(),
            output,
            load_id=args.load_id,
        )


def _rotated(spark: SparkSession, args: Namespace) -> None:
    """Load the files that are new in a fleet's log folders, however rotation has renamed them."""
    folder = LogFolder(args.files, args.pattern, line_time=_line_time(args))
    logs = RotatedLogs(
        folder,
        partial(_source_in_path, args.source_pattern),
        skip_uploads=args.skip_uploads,
    )
    job = ingest_rotated_requests if args.kind == ACCESS else ingest_rotated_traces
    job(logs, _sources(spark, args), _output(spark, args))


def _search(spark: SparkSession, args: Namespace) -> None:
    """Search line tables, and show the hits with the lines around them."""
    logs = {table: read_line_table(spark, table) for table in args.lines}
    _write_or_show(
        search_logs(logs, args.patterns, args.around).orderBy("log", "source", "seq"),
        args,
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Retry the quarantined access lines with other formats, in the order given."""
    handlers = {name: _build_access_handler(args, name) for name in args.formats}
    outcomes = replay_rejects(_output(spark, args), handlers, _context(args))
    outcomes.groupBy("outcome").count().show(truncate=False)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load or reload a range of days of a request table, leaving its other days as they are."""
    handler = _build_access_handler(args, args.format)
    table = DailyTable(spark, args.table, store.LOADED_SCHEMA)
    store.backfill(
        read_line_table(spark, args.lines),
        table,
        handler,
        args.first_day,
        args.last_day,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the requests of an output folder into a store with one record per line."""
    requests = flatten_requests(Output(spark, args.output).requests())
    target = DailyTable(spark, args.store, SCHEMAS["stored_requests"])
    store.merge_requests(
        target, requests.select(*LINE_KEY, *FLAT_COLUMNS), datetime.now(UTC)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a request store without repeats, outdated versions and expired days."""
    schema = SCHEMAS["stored_requests"]
    target = DailyTable(spark, args.store, schema)
    stored_requests = (
        spark.read.schema(schema).parquet(args.rows) if args.rows else target.read()
    )
    store.compact(stored_requests, target, args.keep_from)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase clients from a request store and a raw copy by day, and list the folders left to remove."""
    tables = DailyTable(spark, args.store, SCHEMAS["stored_requests"]), DailyTable(
        spark, args.raw, LINE_SCHEMA
    )
    for name, result in erase_clients(
        *tables, spark.read.text(args.addresses).toDF("client_ip")
    ).items():
        print(
            f"{name}: {result.rows} rows erased", *result.to_remove, sep="\n  remove "
        )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of the standard tables."""
    _write_or_show(get_builtin_queries()[args.name](spark, args.data), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)


def _run_handler(spark: SparkSession, args: Namespace, handler: LineHandler) -> None:
    job_args = handler, _context(args), _output(spark, args)
    since = datetime.now(UTC) if args.skip_backlog else None
    folder = (
        None
        if args.lines
        else LogFolder(args.files, args.pattern, since, line_time=_line_time(args))
    )
    if args.follow or args.drain:
        _run_handler_streaming(args, folder, *job_args)
    elif since:
        raise ValueError("--skip-backlog needs --follow or --drain")
    elif folder:
        ingest.ingest_folder(folder, *job_args, load_id=args.load_id)
    else:
        ingest.ingest(
            read_line_table(spark, args.lines), *job_args, load_id=args.load_id
        )


def _run_handler_streaming(
    args: Namespace,
    folder: LogFolder | None,
    handler: LineHandler,
    context: Context,
    output: Output,
) -> None:
    if folder:
        stream = with_initial_since(
            folder, ingest_checkpoint(output, handler.kind)
        ).stream_splits(output.spark)
        read_options = {"to_lines": folder.lines_of}
    else:
        stream = stream_line_table(output.spark, args.lines)
        read_options = {}

    if not handler.joins_lines or args.event_time:
        if handler.joins_lines and folder and not folder.line_time:
            raise ValueError("--event-time on files needs --time-pattern")
        start_query = start_event_time_batches if handler.joins_lines else start_ingest
        _run_stream(
            args, partial(start_query, stream, handler, context, output, **read_options)
        )
        return
    batcher = WallClockBatches(handler, context, output)
    query = batcher.start(stream, **read_options)
    if args.drain:
        batcher.stop_after_timers(query)
    else:
        _run_until_stopped(query, args)


def _run_stream(args: Namespace, start_query: Callable[..., StreamingQuery]) -> None:
    query = start_query(until_drained=args.drain)
    if args.drain:
        query.awaitTermination()
    else:
        _run_until_stopped(query, args)


def _run_until_stopped(query: StreamingQuery, args: Namespace) -> None:
    _wait_for_stop_request(query)
    stop_after_flush(query, args.flush)


def _wait_for_stop_request(query: StreamingQuery) -> None:
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    while query.isActive and not stop_requested.is_set():
        stop_requested.wait(0.5)
    for signum, handler in previous_handlers.items():
        signal.signal(signum, handler)


def _build_access_handler(args: Namespace, log_format: str | None) -> AccessHandler:
    template = _NAMED_FORMATS.get(log_format, log_format)
    return AccessHandler(template, lenient=args.lenient, drop_query=args.no_query)


def _line_time(args: Namespace) -> LineTime | None:
    return (
        LineTime(args.time_pattern, args.time_format, args.time_zone or None)
        if args.time_pattern
        else None
    )


def _source_in_path(pattern: str, path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, pattern, 1), F.lit(""))


def _context(args: Namespace) -> Context:
    return Context(args.key, args.role, args.role_instance, args.custom)


def _output(spark: SparkSession, args: Namespace) -> Output:
    forwarder = Forwarder(HttpSender(args.endpoint)) if args.endpoint else None
    return Output(spark, args.out, forwarder=forwarder, text_archive=args.text_archive)


def _sources(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["log_sources"]).parquet(args.sources)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, run: Callable, *option_sets: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, text_archive=None)
        for add_options in option_sets:
            add_options(subparser)
        return subparser.add_argument

    format_help = (
        f"a template, or one of {', '.join(_NAMED_FORMATS)} (default: combined)"
    )
    handler_options = (
        _input_options,
        _time_options,
        _live_options,
        _output_options,
        _context_options,
    )

    add_arg = add_command("access", _access, *handler_options, _request_options)
    add_arg("--format", help=format_help)

    add_arg = add_command("trace", _trace, *handler_options)
    add_arg(
        "--include",
        action="append",
        default=[],
        metavar="REGEX",
        help="keep matching lines",
    )
    add_arg(
        "--exclude",
        action="append",
        default=[],
        metavar="REGEX",
        help="drop matching lines",
    )
    add_arg(
        "--severity", default=DEFAULT_SEVERITY, help=f"one of {', '.join(SEVERITIES)}"
    )
    add_arg(
        "--batch",
        type=int,
        default=0,
        metavar="SECONDS",
        help="join lines into timed batches",
    )
    add_arg(
        "--event-time",
        action="store_true",
        help="batch a live log by its own times, not the clock",
    )

    add_arg = add_command(
        "web-servers", _web_servers, _live_options, _output_options, _context_options
    )
    add_arg("--access", required=True, help="line table of the access logs")
    add_arg("--errors", required=True, help="line table of the error logs")
    add_arg(
        "--format",
        default="example",
        help="the access logs' template (default: %(default)s)",
    )
    add_arg(
        "--batch",
        type=int,
        default=10,
        metavar="SECONDS",
        help="batch length (default: %(default)s)",
    )
    add_arg("--sources", required=True, help="table of the sources' settings")

    add_arg = add_command("fleet", _fleet, _live_options, _output_options)
    add_arg("kind", choices=[ACCESS, TRACE])
    add_arg("--lines", required=True, help="line table")
    add_arg("--sources", required=True, help="table of the sources' settings")

    add_arg = add_command("rotated", _rotated, _time_options, _output_options)
    add_arg("kind", choices=[ACCESS, TRACE])
    add_arg(
        "--files",
        required=True,
        metavar="FOLDER",
        help="the log folders; may be a glob",
    )
    add_arg(
        "--pattern",
        default="*.log*",
        help="glob for the file names (default: %(default)s)",
    )
    add_arg(
        "--source-pattern",
        required=True,
        metavar="REGEX",
        help="its group is the source in a path",
    )
    add_arg("--sources", required=True, help="table of the sources' settings")
    add_arg(
        "--skip-uploads",
        action="store_true",
        help="leave out copies and unfinished copies of files",
    )

    add_arg = add_command("search", _search)
    add_arg("patterns", nargs="+", metavar="REGEX")
    add_arg(
        "--lines", required=True, action="append", help="line table; may be repeated"
    )
    add_arg(
        "--around",
        type=int,
        default=0,
        metavar="LINES",
        help="lines to show before and after a hit",
    )
    add_arg("--out", help="write the result here instead of showing its first rows")

    add_arg = add_command(
        "replay", _replay, _output_options, _context_options, _request_options
    )
    add_arg("formats", nargs="+", metavar="FORMAT", help="templates or their names")

    add_arg = add_command("backfill", _backfill, _request_options)
    add_arg("--lines", required=True, help="line table")
    add_arg("--table", required=True, help="request table")
    add_arg("--first-day", required=True, type=date.fromisoformat)
    add_arg("--last-day", required=True, type=date.fromisoformat)
    add_arg("--format", help=format_help)

    add_arg = add_command("merge", _merge)
    add_arg("--output", required=True, help="output folder of an access load")
    add_arg("--store", required=True, help="request store")

    add_arg = add_command("compact", _compact)
    add_arg("--store", required=True, help="request store")
    add_arg(
        "--rows", help="fill the store from this plain table instead of from itself"
    )
    add_arg("--keep-from", type=date.fromisoformat, help="earlier days expire")

    add_arg = add_command("erase", _erase)
    add_arg("--store", required=True, help="request store")
    add_arg("--raw", required=True, help="table of raw lines by day")
    add_arg("--addresses", required=True, help="text file with one address per line")

    add_arg = add_command("query", _query)
    add_arg(
        "name", choices=get_builtin_queries(), metavar="NAME", help="one of %(choices)s"
    )
    add_arg("--data", required=True, help="folder of the standard tables")
    add_arg("--out", help="write the result here instead of showing its first rows")
    return parser


def _input_options(parser: ArgumentParser) -> None:
    add_source_arg = parser.add_mutually_exclusive_group(required=True).add_argument
    add_source_arg("--files", metavar="FOLDER", help="read log files")
    add_source_arg(
        "--lines",
        metavar="TABLE",
        help="read a Parquet table of source, seq, ts and line",
    )
    add_arg = parser.add_argument
    add_arg(
        "--pattern",
        default="*.log",
        help="glob for the file names (default: %(default)s)",
    )
    add_arg(
        "--skip-backlog",
        action="store_true",
        help="ignore files from before the first start",
    )
    add_arg(
        "--text-archive",
        metavar="FOLDER",
        help="also copy the raw lines here as plain text",
    )


def _time_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--time-pattern", metavar="REGEX", help="its group is the time in a file's line"
    )
    add_arg(
        "--time-format",
        default=ERROR_LOG_TIME.format,
        help="that time's form (default: %(default)s)",
    )
    add_arg(
        "--time-zone",
        default="UTC",
        help="its zone; empty if it has an offset (default: %(default)s)",
    )


def _live_options(parser: ArgumentParser) -> None:
    add_mode_arg = parser.add_mutually_exclusive_group().add_argument
    add_mode_arg(
        "--follow", action="store_true", help="keep taking new files until interrupted"
    )
    add_mode_arg(
        "--drain",
        action="store_true",
        help="take the files that are new since last time",
    )
    parser.add_argument(
        "--flush",
        type=float,
        default=FLUSH_SECONDS,
        help="seconds to finish when interrupted",
    )


def _output_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg("--out", required=True, metavar="FOLDER", help="where the tables go")
    add_arg(
        "--endpoint", metavar="URL", help="also post the records here as JSON lines"
    )
    add_arg(
        "--load-id", help="name the load, so that running it again adds nothing twice"
    )


def _context_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg("--key", required=True, help="destination key")
    add_arg("--role", help="role name (default: the host name)")
    add_arg("--role-instance", help="role instance (default: the host name)")
    add_arg(
        "--custom",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="add a property",
    )


def _request_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg("--lenient", action="store_true", help="keep lines whose fields are bad")
    add_arg("--no-query", action="store_true", help="drop the queries from URLs")
