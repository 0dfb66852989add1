"""Build and refresh the fetch dashboard, or run a named query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from fetchlens.jobs import dashboard, erasure, ingest, rate_table
from fetchlens.plans.catalog import get_named_queries
from fetchlens.session import build_session
from fetchlens.sources import schemas
from fetchlens.sources.readers import read_table
from fetchlens.sources.store import Store
from fetchlens.streaming import failure_alerts, live_report, prompt_resolution
from fetchlens.streaming.inbox import run_available_now, read_file_stream

_SOURCE_HELP = "a Parquet path, or table:NAME for a catalog table"
_OPTIONS = {
    "events": {"help": f"the event log: {_SOURCE_HELP}"},
    "feed": {"help": f"the raw event lines: {_SOURCE_HELP}"},
    "rules": {"help": f"the segment rules: {_SOURCE_HELP}"},
    "log": {"help": "the folder of the stored event log"},
    "output": {"help": "the folder of the stored output"},
    "inbox": {"help": "the folder in which Parquet files of events arrive"},
    "first": {"help": "the first day, as YYYY-MM-DD", "type": date.fromisoformat},
    "last": {"help": "the last day, as YYYY-MM-DD", "type": date.fromisoformat},
    "cutoff": {
        "help": "the start of the retention period, in UTC",
        "type": datetime.fromisoformat,
    },
}
_SCHEMAS = {
    "events": schemas.EVENT_LOG,
    "feed": schemas.EVENT_FEED,
    "rules": schemas.SEGMENT_RULES,
}
_STREAMS = {
    "threads": live_report.maintain_threads,
    "outcomes": live_report.maintain_daily_outcomes,
    "sessions": live_report.maintain_sessions,
    "alerts": failure_alerts.raise_failure_alerts,
    "prompts": prompt_resolution.resolve_prompts,
}


def _read_input(args: argparse.Namespace, option: str) -> DataFrame:
    return read_table(build_session(), getattr(args, option), _SCHEMAS[option])


def _resolve_as_of(args: argparse.Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def build(args: argparse.Namespace) -> None:
    """Publish both dashboard payloads from an event log."""
    rules = _read_input(args, "rules")
    dashboard.build_dashboard(
        build_session(), args.events, rules, _resolve_as_of(args), args.output
    ).show()


def seed(args: argparse.Namespace) -> None:
    """Start the stored event log from existing events."""
    ingest.initialize_log(_read_input(args, "events"), args.log)


def refresh(args: argparse.Namespace) -> None:
    """Load the feed into the stored event log, and republish the payloads."""
    feed = _read_input(args, "feed")
    rules = _read_input(args, "rules")
    dashboard.refresh_dashboard(
        feed, rules, _resolve_as_of(args), args.log, args.output
    ).show()


def backfill(args: argparse.Namespace) -> None:
    """Recompute a range of days in the stored daily rates."""
    rate_table.backfill_rates(
        _read_input(args, "events"), args.output, args.first, args.last
    )


def erase(args: argparse.Namespace) -> None:
    """Erase inactive users from the stored event log and from the session payload."""
    erasure.erase_dormant_users(
        _read_input(args, "rules"), args.cutoff, args.log, args.output
    ).show()


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the event files that arrive in a folder."""
    events = read_file_stream(build_session(), args.inbox, schemas.EVENT_LOG)
    job = _STREAMS[args.job](events, args.output)
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(job)


def payloads(args: argparse.Namespace) -> None:
    """Print the folders of the payloads that are currently published."""
    store = Store(build_session(), args.output)
    print(
        *store.folders(dashboard.DAILY_PAYLOAD_TABLE),
        *store.folders(dashboard.SESSION_PAYLOAD_TABLE),
        sep="\n",
    )


def superseded(args: argparse.Namespace) -> None:
    """Print the folders of a stored output that are no longer current."""
    for folder in Store(build_session(), args.output).superseded_folders():
        print(folder)


def queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    function = get_named_queries()[args.name]
    options = {
        name: value for name in ("as_of", "output") if (value := getattr(args, name))
    }
    if unused := options.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(
            f"{args.name} does not depend on {' or '.join(sorted(unused))}"
        )
    result = function(build_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fetchlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run, *options: str, clocked: bool = False) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        if clocked:
            command.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                help="when active sessions end, in UTC",
            )
        return command

    add(build, "events", "rules", "output", clocked=True)
    add(seed, "events", "log")
    add(refresh, "feed", "rules", "log", "output", clocked=True)
    add(backfill, "events", "output", "first", "last")
    add(erase, "rules", "log", "output", "cutoff")
    live = add(stream, "inbox", "output")
    live.add_argument("job", choices=_STREAMS)
    live.add_argument("--every", help="keep running at an interval such as '5 minutes'")
    add(payloads, "output")
    add(superseded, "output")
    add(queries)
    named = add(query, clocked=True)
    named.add_argument("name", choices=get_named_queries(), metavar="NAME")
    named.add_argument("--data", required=True, help="the folder of the input tables")
    named.add_argument(
        "--output", help="the folder for the tables that the query keeps"
    )
    named.add_argument(
        "--save", help="a new folder for all rows; otherwise the first are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fetchlens").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)
