"""CLI commands that run batch jobs on stored data."""

from argparse import Namespace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamguard.batch import bans, ingest, rates
from streamguard.cli.arguments import (
    DENYLIST_ARG,
    RATE_LIMIT_ARGS,
    Argument,
    duration_argument,
)
from streamguard.cli.places import Places
from streamguard.models import abuse
from streamguard.models.logistic import Logistic
from streamguard.operators.screening import drop_denylisted
from streamguard.plans.catalog import QUERIES, takes_work_dir
from streamguard.settings import DELIVERY_INTERVAL, VISITOR_KEYS, RateLimit
from streamguard.sinks.tables import SnapshotTable
from streamguard.sources.archive import Archive


def _run_query(args: Namespace, at: Places) -> None:
    """Run a predefined query on an archive."""
    if args.work and not takes_work_dir(args.name):
        raise ValueError(
            f"{args.name} keeps no tables or checkpoints, so it takes no --work folder"
        )
    query_kwargs = {"work_dir": args.work} if args.work else {}
    _write_output(
        QUERIES[args.name](at.spark, args.archive, **query_kwargs), args.table, at
    )


def _run_load(args: Namespace, at: Places) -> None:
    """Parse a stored feed, or one delivery of it, into a typed table."""
    raw_df = Archive(at.spark, args.archive).table(args.feed)
    if args.delivery:
        raw_df = raw_df.filter(
            (col("arrived_at") >= args.delivery)
            & (col("arrived_at") < args.delivery + DELIVERY_INTERVAL)
        )
    load = ingest.load_strictly if args.strict else ingest.load_with_quarantine
    load(ingest.PARSERS[args.feed](raw_df), SnapshotTable(at.spark, args.table))


def _run_filter(args: Namespace, at: Places) -> None:
    """Filter the stored accesses against an external denylist."""
    accesses = Archive(at.spark, args.archive).accesses().select(*VISITOR_KEYS, "ts")
    _write_output(
        drop_denylisted(accesses, at.denylist(args.denylist)()), args.table, at
    )


def _run_list_offenders(args: Namespace, at: Places) -> None:
    """Add rate limit offenders from the stored accesses to a denylist, without duplicates."""
    accesses = Archive(at.spark, args.archive).accesses()
    rate_limit = RateLimit(args.limit, args.window)
    bans.add_offenders_to_denylist(
        accesses, at.denylist_table(args.denylist), args.journal, rate_limit
    )


def _run_sliding_offenders(args: Namespace, at: Places) -> None:
    """Find visitors who reach the rate limit in sliding windows over the stored accesses."""
    accesses = Archive(at.spark, args.archive).accesses()
    rate_limit = RateLimit(args.limit, args.window)
    _write_output(
        rates.find_sliding_window_offenders(
            accesses, rate_limit, args.slide, args.offset
        ),
        args.table,
        at,
    )


def _run_risk_scoring(args: Namespace, at: Places) -> None:
    """Predict a risk score for each visitor in an archive using a saved model, without retraining."""
    model = Logistic.from_table(SnapshotTable(at.spark, args.model).read())
    _write_output(
        abuse.predict_risk(Archive(at.spark, args.archive).accesses(), model),
        args.table,
        at,
    )


def _write_output(df: DataFrame, table_path: str | None, at: Places) -> None:
    if table_path:
        SnapshotTable(df.sparkSession, table_path).replace(df)
    else:
        at.sink("console")(df, 0)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_ARCHIVE_ARG = Argument(
    "--archive", "the folder with the stored feeds and denylists", required=True
)
_TABLE_ARG = Argument(
    "--table", "the table that the result replaces; without it, the rows are printed"
)

COMMANDS = {
    "query": (
        _run_query,
        Argument("name", "one of %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
        _ARCHIVE_ARG,
        Argument(
            "--work",
            "a shared folder for the query's tables and checkpoints; reuse it to go on",
        ),
        _TABLE_ARG,
    ),
    "load": (
        _run_load,
        Argument("feed", "the feed to load", choices=sorted(ingest.PARSERS)),
        _ARCHIVE_ARG,
        Argument("--table", "the table to replace", required=True),
        Argument(
            "--delivery",
            "the start of the only delivery to load, in UTC by default",
            type=_parse_timestamp,
        ),
        Argument(
            "--strict",
            "fail on an invalid row, and leave the table as it was",
            action="store_true",
        ),
    ),
    "filter": (_run_filter, _ARCHIVE_ARG, DENYLIST_ARG, _TABLE_ARG),
    "list-offenders": (
        _run_list_offenders,
        _ARCHIVE_ARG,
        DENYLIST_ARG,
        Argument(
            "--journal",
            "a shared folder, the same for every run, to finish an interrupted one",
            required=True,
        ),
        *RATE_LIMIT_ARGS,
    ),
    "sliding-offenders": (
        _run_sliding_offenders,
        _ARCHIVE_ARG,
        *RATE_LIMIT_ARGS,
        duration_argument("--slide", "the time between window starts", rates.SLIDE),
        duration_argument(
            "--offset", "how long after the epoch a window starts", rates.SLIDE_OFFSET
        ),
        _TABLE_ARG,
    ),
    "risks": (
        _run_risk_scoring,
        _ARCHIVE_ARG,
        Argument("--model", "the table that abuse_risk_model saved", required=True),
        _TABLE_ARG,
    ),
}
