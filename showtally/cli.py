"""Command-line interface for running batch jobs, streams and queries."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import SparkSession

from showtally.dates import ALL_DATES, DateRange
from showtally.errors import ConflictError, InputError
from showtally.jobs import (
    coverage,
    cycle,
    feed_files,
    forecasts,
    history,
    presale,
    prices,
    replica,
    routines,
    upkeep,
)
from showtally.jobs.database import refresh_database
from showtally.jobs.restatement import restate_history
from showtally.operators.coverage import TOP_FILMS
from showtally.plans.catalog import discover_queries
from showtally.schemas import DATE
from showtally.session import build_session
from showtally.sources.database import Database, DateSlice
from showtally.sources.inputs import Inputs
from showtally.sources.store import REPORTS, ReportStore
from showtally.streaming import ingest, monitors, snapshots
from showtally.streaming.day_close import CLOSE_DEADLINE, follow_day_close
from showtally.streaming.prices import follow_price_board
from showtally.streaming.runner import Stream

STREAMS = {
    "shares": snapshots.follow_shares,
    "presale": snapshots.follow_presale,
    "status": snapshots.follow_status,
    "reports": snapshots.follow_reports,
    "day-totals": monitors.follow_day_totals,
    "watchlist-alerts": monitors.follow_watchlist_alerts,
    "feed-coverage": monitors.follow_feed_coverage,
    "price-board": follow_price_board,
}


class Arguments(argparse.Namespace):
    """Parsed command arguments, with a lazily initialized SparkSession and input tables."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def inputs(self) -> Inputs:
        lists_url = getattr(self, "lists_url", None)
        return Inputs(
            self.spark, self.source, lists_url and Database(self.spark, lists_url)
        )


def _cmd_cycle(args: Arguments) -> None:
    """Build all reports from the raw tables, resuming an interrupted run."""
    cycle.run_cycle(args.spark, args.source, args.target, args.run_id).orderBy(
        "report"
    ).show(truncate=False)


def _cmd_refresh(args: Arguments) -> None:
    """Refresh shares, presales, statuses, watchlist, feature audit and title index from the latest export."""
    routines.refresh_reports(args.inputs, args.target, args.force)
    if args.replica:
        replica.refresh_replica(
            args.spark, args.target, args.replica, args.inputs.feed.today
        )


def _cmd_close_day(args: Arguments) -> None:
    """Restate a day (default: yesterday) from its final export."""
    day = args.day or args.inputs.feed.yesterday
    routines.close_day(day, args.inputs, args.target)
    if args.replica:
        replica.close_replica_day(args.spark, args.target, args.replica, day)


def _cmd_prices(args: Arguments) -> None:
    """Reload the price comparison, stamped with the given date (default: the date of the latest fetch)."""
    prices.refresh_prices(
        args.inputs.check("price_pages")["price_pages"],
        args.inputs,
        args.target,
        args.day,
    )


def _cmd_load_prices(args: Arguments) -> None:
    """Load landed JSON responses from the ticket feed, quarantine malformed ones, and reload the price comparison."""
    prices.refresh_landed_prices(args.files, args.inputs, args.target, args.day)


def _cmd_bucket_prices(args: Arguments) -> None:
    """Write shows and comparison sets as co-bucketed tables, or only the sets after a reference table change."""
    if args.lists_only:
        prices.bucket_edges(args.inputs, args.target)
    else:
        prices.bucket_shows(
            args.inputs.check("price_pages")["price_pages"],
            args.inputs,
            args.target,
            args.buckets,
        )


def _cmd_restate(args: Arguments) -> None:
    """Restate the stored shares using corrected reference tables, and show change counts per level."""
    restate_history(args.inputs, args.target, args.name).groupBy(
        "level", "change"
    ).count().orderBy("level").show()


def _cmd_repair_replica(args: Arguments) -> None:
    """Reconcile a replica with the full report history, and recopy the dates that differ."""
    reconciliation_df = replica.repair_replica(args.spark, args.target, args.replica)
    reconciliation_df.filter("repaired").orderBy("report", "slice_date").show(
        reconciliation_df.count()
    )


def _cmd_sync_replica(args: Arguments) -> None:
    """Incrementally sync a replica by copying the dates changed since the last sync."""
    replica.sync_replica(args.spark, args.target, args.replica)


def _cmd_changes(args: Arguments) -> None:
    """List the latest commits, with the reports and partitions each one changed."""
    store = ReportStore(args.spark, args.target)
    commit_ids = store.commits.numbers() or [0]
    oldest = commit_ids[0] if commit_ids[0] > 1 else 0
    for commit, report, partitions in upkeep.list_changes(
        store, max(oldest, commit_ids[-1] - args.latest), commit_ids[-1]
    ):
        names = sorted(filter(None, partitions))
        print(
            f"{commit} {report}"
            + (f": {len(partitions)} from {names[0]} to {names[-1]}" if names else "")
        )


def _cmd_revert(args: Arguments) -> None:
    """Revert a commit, unless a later commit changed the same dates."""
    upkeep.revert_commit(ReportStore(args.spark, args.target), args.commit)


def _cmd_compact(args: Arguments) -> None:
    """Compact the directories created by appends to the audit, quarantine and other published logs."""
    upkeep.compact_reports(ReportStore(args.spark, args.target))


def _cmd_unused(args: Arguments) -> None:
    """List the directories of superseded versions that the latest commits no longer reference."""
    print(*ReportStore(args.spark, args.target).unused_folders(args.keep), sep="\n")


def _cmd_gaps(args: Arguments) -> None:
    """Write and export the cinemas missing a top film on the next two days."""
    day = args.day or args.inputs.feed.today
    coverage.report_top_film_gaps(
        day, args.inputs, args.target, args.top, args.extra_dates
    )


def _calendar(args: Arguments) -> None:
    """Add a week (default: starting today) to the stored presale calendar."""
    presale.extend_calendar(
        args.day or args.inputs.feed.today, args.inputs, args.target
    )


def _cmd_history(args: Arguments) -> None:
    """Merge the latest export into the screening state history."""
    history.merge_into_history(
        args.inputs.check("screenings").feed.newest_export(), args.target
    )


def _cmd_forecast(args: Arguments) -> None:
    """Write the next-day box-office forecasts as of the given date (default: today)."""
    forecasts.publish_forecasts(
        [args.day or args.inputs.feed.today], args.inputs, args.target
    )


def _cmd_backfill(args: Arguments) -> None:
    """Backfill film shares and screening detail for a date range from daily CSV files."""
    feed_files.backfill_shares(
        args.files, DateRange(args.first, args.last), args.inputs, args.target
    )


def _cmd_load_files(args: Arguments) -> None:
    """Load daily CSV files into a typed table and quarantine invalid lines."""
    feed_files.load_feed_files(args.spark, args.files, args.target)


def _cmd_publish(args: Arguments) -> None:
    """Copy a stored report, optionally limited to a date range, to the database table of the same name."""
    report = ReportStore(args.spark, args.target)[args.report]
    dates = DateRange(args.first, args.last)
    if dates == ALL_DATES:
        Database(args.spark, args.url).overwrite(report.read(), args.report)
    elif report.partition and report.schema[report.partition].dataType == DATE:
        slice_df = report.read_slice(dates.contains(report.partition))
        Database(args.spark, args.url).replace_slices(
            DateSlice(args.report, slice_df, report.partition, dates)
        )
    else:
        raise InputError(f"{args.report} is not kept by date.")


def _cmd_refresh_database(args: Arguments) -> None:
    """Refresh cinema shares and presales in the serving database from its reference tables and the latest export."""
    refresh_database(
        args.inputs.check("screenings").feed.newest_export(),
        Database(args.spark, args.url),
        args.force,
    )


def _open_stream(args: Arguments) -> Stream:
    trigger_kwargs = {"trigger": {"processingTime": args.every}} if args.every else {}
    options = {"maxFilesPerTrigger": args.max_files} if args.max_files else {}
    return Stream(
        args.spark,
        args.source,
        args.target,
        args.checkpoint,
        options=options,
        **trigger_kwargs,
    )


def _stream(args: Arguments) -> None:
    """Run a streaming query that updates a report as files land in a raw table."""
    STREAMS[args.stream](_open_stream(args)).awaitTermination()


def _cmd_close_days(args: Arguments) -> None:
    """Close each day from incoming exports once its deadline has passed, and store late rows separately."""
    follow_day_close(
        _open_stream(args), args.deadline, args.disorder
    ).awaitTermination()


def _cmd_ingest(args: Arguments) -> None:
    """Append incoming CSV exports to the raw screenings table."""
    ingest.start_feed_ingestion(_open_stream(args), args.files).awaitTermination()


def _cmd_query(args: Arguments) -> None:
    """Run a predefined query and show its first rows, or write the full result as Parquet."""
    result_df = discover_queries()[args.query](args.spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_ARGUMENTS = {
    "--source": {"required": True, "help": "the folder of raw tables"},
    "--target": {"required": True, "help": "the folder of stored reports"},
    "--lists-url": {
        "help": "the JDBC URL of a database that holds the hand-kept lists, if the folder does not"
    },
    "--force": {
        "action": "store_true",
        "help": "load the export even if a newer one was loaded before",
    },
    "--run-id": {"help": "a new name, to build again from the same export"},
    "--replica": {
        "help": "a second store, as a folder or a JDBC URL, that gets the cinema-level tables"
    },
    "--name": {"help": "what to call this restatement in the list of changes"},
    "--buckets": {
        "type": int,
        "help": "by default as many as a shuffle has partitions",
    },
    "--lists-only": {"action": "store_true", "help": "keep the stored shows"},
    "--keep": {
        "type": int,
        "required": True,
        "help": "how many of the latest commits readers may still be using",
    },
    "--latest": {"type": int, "default": 20, "help": "how many commits to show"},
    "--deadline": {
        "type": _parse_hours,
        "default": CLOSE_DEADLINE,
        "metavar": "HOURS",
        "help": "after the day's end; 8 if unset",
    },
    "--disorder": {
        "type": _parse_hours,
        "default": timedelta(0),
        "metavar": "HOURS",
        "help": "how long each close waits",
    },
    "--day": _DATE_ARG_OPTIONS,
    "--first": _DATE_ARG_OPTIONS,
    "--last": _DATE_ARG_OPTIONS,
    "--top": {
        "type": int,
        "default": TOP_FILMS,
        "help": "how many films count as top films",
    },
    "--extra-dates": {**_DATE_ARG_OPTIONS, "nargs": "*", "default": []},
    "--files": {"required": True, "help": "where the feed's files have landed"},
    "--url": {"required": True, "help": "the JDBC URL of the database"},
    "--checkpoint": {
        "required": True,
        "help": "a shared folder for this stream's progress",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--max-files": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--output": {"help": "a folder that does not exist yet"},
    "replica": {"help": "a folder or a JDBC URL"},
    "commit": {"type": int, "help": "a number that the changes command shows"},
    "report": {
        "choices": sorted(REPORTS),
        "metavar": "REPORT",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(STREAMS)},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}

_BATCH_ARGS = ["--source", "--target", "--lists-url"]
_STREAMING_ARGS = ["--source", "--target", "--checkpoint", "--every", "--max-files"]

# Maps each command name to its handler and argument names.
_COMMANDS = {
    "cycle": (_cmd_cycle, [*_BATCH_ARGS, "--run-id"]),
    "refresh": (_cmd_refresh, [*_BATCH_ARGS, "--replica", "--force"]),
    "refresh-database": (_cmd_refresh_database, ["--source", "--url", "--force"]),
    "close-day": (_cmd_close_day, [*_BATCH_ARGS, "--day", "--replica"]),
    "prices": (_cmd_prices, [*_BATCH_ARGS, "--day"]),
    "load-prices": (_cmd_load_prices, [*_BATCH_ARGS, "--files", "--day"]),
    "bucket-prices": (_cmd_bucket_prices, [*_BATCH_ARGS, "--buckets", "--lists-only"]),
    "restate": (_cmd_restate, [*_BATCH_ARGS, "--name"]),
    "repair-replica": (_cmd_repair_replica, ["replica", "--target"]),
    "sync-replica": (_cmd_sync_replica, ["replica", "--target"]),
    "changes": (_cmd_changes, ["--target", "--latest"]),
    "revert": (_cmd_revert, ["commit", "--target"]),
    "compact": (_cmd_compact, ["--target"]),
    "unused": (_cmd_unused, ["--target", "--keep"]),
    "gaps": (_cmd_gaps, [*_BATCH_ARGS, "--day", "--top", "--extra-dates"]),
    "forecast": (_cmd_forecast, [*_BATCH_ARGS, "--day"]),
    "history": (_cmd_history, _BATCH_ARGS),
    "calendar": (_calendar, [*_BATCH_ARGS, "--day"]),
    "backfill": (_cmd_backfill, [*_BATCH_ARGS, "--files", "--first", "--last"]),
    "load-files": (_cmd_load_files, ["--target", "--files"]),
    "publish": (_cmd_publish, ["report", "--target", "--url", "--first", "--last"]),
    "ingest": (_cmd_ingest, ["--files", *_STREAMING_ARGS]),
    "stream": (_stream, ["stream", *_STREAMING_ARGS]),
    "close-days": (_cmd_close_days, [*_STREAMING_ARGS, "--deadline", "--disorder"]),
    "query": (_cmd_query, ["query", "--source", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="showtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input or a write conflict, print the error and exit with status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv, Arguments())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(args)
    except (InputError, ConflictError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
