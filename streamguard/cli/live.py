"""CLI commands that start streaming jobs."""

from argparse import Namespace

from streamguard.cli.arguments import (
    DENYLIST_ARG,
    RATE_LIMIT_ARGS,
    Argument,
    duration_argument,
)
from streamguard.cli.places import Places
from streamguard.models.logistic import Logistic
from streamguard.models.purchases import as_score_weights
from streamguard.settings import (
    CURVE_WINDOW,
    SESSION_GAP,
    TICK_INTERVAL,
    TREND_WINDOW,
    WORD_WINDOW,
    ExpiryPolicy,
    RateLimit,
    ScoreWeights,
)
from streamguard.sinks.tables import SnapshotTable
from streamguard.sources import schemas
from streamguard.sources.denylists import FolderDenylist
from streamguard.streaming import (
    attention,
    attention_windows,
    bursts,
    feedback,
    gate,
    rates,
    topics,
    wall_clock,
    words,
)
from streamguard.streaming.runtime import Job, StreamOptions


def _build_denylist_filter_job(args: Namespace, at: Places) -> Job:
    """Filter out accesses whose name is on the denylist."""
    lines = at.lines(args.source)
    denylist = at.denylist(args.denylist)
    sink = at.sink(args.sink)
    if args.edits:
        load_edits = FolderDenylist(
            at.spark, args.edits, schemas.DENYLIST_CHANGE_SCHEMA
        ).read
        return gate.start_edited_filter(
            lines, denylist, load_edits, sink, _options(args, at)
        )
    return gate.start_filter(lines, denylist, sink, _options(args, at))


def _build_denylist_feedback_job(args: Namespace, at: Places) -> Job:
    """Add rate limit offenders to the denylist that filters the stream, and write them to the sink."""
    lines = at.lines(args.source)
    denylist = at.denylist_table(args.denylist)
    dashboard_sink = at.sink(args.board, replace=True) if args.board else None
    return feedback.start_feedback(
        lines,
        denylist,
        at.sink(args.sink),
        _options(args, at),
        _build_rate_limit(args),
        dashboard_sink,
    )


def _build_window_counts_job(args: Namespace, at: Places) -> Job:
    """Write each visitor's count per window once, when the window closes."""
    return rates.start_final_counts(
        at.lines(args.source),
        at.sink(args.sink),
        _options(args, at),
        _build_rate_limit(args),
    )


def _build_alerts_job(args: Namespace, at: Places) -> Job:
    """Alert as soon as a visitor reaches the rate limit."""
    return rates.start_alerts(
        at.lines(args.source),
        at.sink(args.sink),
        _options(args, at),
        _build_rate_limit(args),
    )


def _build_offender_dashboard_job(args: Namespace, at: Places) -> Job:
    """Maintain a dashboard of all visitors who reach the rate limit and are not denylisted."""
    denylist = at.denylist(args.denylist)
    dashboard_sink = at.sink(args.sink, replace=True)
    rate_limit = RateLimit(args.limit, args.window)
    return rates.start_board(
        at.lines(args.source), denylist, dashboard_sink, _options(args, at), rate_limit
    )


def _build_heavy_hitters_job(args: Namespace, at: Places) -> Job:
    """Track the names with the most traffic (heavy hitters)."""
    return rates.start_heavy_names(
        at.lines(args.source), at.sink(args.sink, replace=True), _options(args, at)
    )


def _build_attention_job(args: Namespace, at: Places) -> Job:
    """Write each product's current and running attention scores."""
    start_job = wall_clock.start_wall_clock if args.wall_clock else attention.start_live
    expiry = ExpiryPolicy(args.timeout, args.renew)
    return start_job(
        at.messages(args.source),
        at.sink(args.sink),
        _options(args, at),
        expiry,
        _weights(args, at),
    )


def _build_publish_job(args: Namespace, at: Places) -> Job:
    """Publish each product's current and running attention scores as keyed JSON messages."""
    messages = at.messages(args.source)
    expiry = ExpiryPolicy(args.timeout, args.renew)
    return attention.start_publisher(
        messages, at.sink(args.sink), _options(args, at), expiry, _weights(args, at)
    )


def _build_session_timeout_job(args: Namespace, at: Places) -> Job:
    """Write a summary of a product's attention when its session times out."""
    messages = at.messages(args.source)
    sink = at.sink(args.sink)
    return attention.start_idle_expiry(
        messages, sink, _options(args, at), args.timeout, _weights(args, at)
    )


def _build_publish_windows_job(args: Namespace, at: Places) -> Job:
    """Publish each product's mean and total attention score per window as keyed JSON messages."""
    return attention_windows.start_window_publisher(
        at.messages(args.source),
        at.sink(args.sink),
        _options(args, at),
        args.window,
        _weights(args, at),
        args.lateness,
    )


def _build_sliding_averages_job(args: Namespace, at: Places) -> Job:
    """Compute each product's average attention score over sliding windows."""
    messages = at.messages(args.source)
    sink = at.sink(args.sink)
    return attention_windows.start_sliding_average(
        messages,
        sink,
        _options(args, at),
        args.window,
        args.slide,
        _weights(args, at),
        args.lateness,
    )


def _build_active_products_job(args: Namespace, at: Places) -> Job:
    """Emit each product once per window in which it is active."""
    messages = at.messages(args.source)
    sink = at.sink(args.sink)
    return attention_windows.start_active_products(
        messages, sink, _options(args, at), args.window, args.lateness
    )


def _build_sessions_job(args: Namespace, at: Places) -> Job:
    """Aggregate each product's attention into session windows."""
    messages = at.messages(args.source)
    sink = at.sink(args.sink, replace=args.lateness is None)
    return attention_windows.start_sessions(
        messages, sink, _options(args, at), args.gap, _weights(args, at), args.lateness
    )


def _build_clean_attention_job(args: Namespace, at: Places) -> Job:
    """Maintain each product's running attention score, reporting denylisted senders separately."""
    messages = at.messages(args.source)
    denylist = at.denylist(args.denylist)
    return attention_windows.start_without_denied(
        messages, denylist, at.sink(args.sink), _options(args, at), _weights(args, at)
    )


def _build_bursts_job(args: Namespace, at: Places) -> Job:
    """Report the products a visitor interacts with during and shortly after a burst of accesses."""
    lines = at.lines(args.source)
    messages = at.messages(args.messages)
    rate_limit = RateLimit(args.limit, args.window)
    return bursts.start_burst_matching(
        lines,
        messages,
        at.sink(args.sink),
        _options(args, at),
        rate_limit,
        args.horizon,
    )


def _build_mirror_job(args: Namespace, at: Places) -> Job:
    """Copy a topic's message values to the main sink and a display sink."""
    return topics.start_mirror(
        at.messages(args.source),
        at.sink(args.sink),
        at.sink(args.display),
        _build_stream_options(args),
    )


def _build_dedup_job(args: Namespace, at: Places) -> Job:
    """Deduplicate valid behaviour messages."""
    messages = at.messages(args.source)
    sink = at.sink(args.sink)
    return topics.start_dedup(
        messages, sink, _options(args, at), _weights(args, at), args.lateness
    )


def _words(args: Namespace, at: Places) -> Job:
    """Count comma-separated words per window."""
    sink = at.sink(args.sink, replace=args.mode == "complete")
    return words.start_window_counts(
        at.lines(args.source),
        sink,
        _build_stream_options(args),
        args.window,
        args.mode,
        args.lateness,
    )


def _build_word_count_job(args: Namespace, at: Places) -> Job:
    """Count comma-separated words over the whole stream."""
    sink = at.sink(args.sink, replace=args.mode == "complete")
    return words.start_running_counts(
        at.lines(args.source), sink, _build_stream_options(args), args.mode
    )


def _build_stream_options(args: Namespace, **error_options: object) -> StreamOptions:
    return StreamOptions(
        args.checkpoint, None if args.once else args.trigger, **error_options
    )


def _options(args: Namespace, at: Places) -> StreamOptions:
    if (
        args.quarantine
        and args.source.startswith("socket://")
        and args.action
        not in (_build_denylist_filter_job, _build_denylist_feedback_job)
    ):
        raise ValueError(
            f"{args.command} reads its source a second time for the quarantine, which a socket forbids"
        )
    return _build_stream_options(
        args,
        quarantine=at.sink(args.quarantine) if args.quarantine else None,
        strict=args.strict,
    )


def _build_rate_limit(args: Namespace) -> RateLimit:
    return RateLimit(args.limit, args.window, args.delay)


def _weights(args: Namespace, at: Places) -> ScoreWeights:
    if not args.weights:
        return ScoreWeights()
    return as_score_weights(
        Logistic.from_table(SnapshotTable(at.spark, args.weights).read())
    )


_STREAM_ARGS = (
    Argument("--source", "where the feed comes from", required=True),
    Argument("--sink", "where the results go (default console)", default="console"),
    Argument(
        "--checkpoint",
        "a shared folder for read position and state; reuse it to resume",
        required=True,
    ),
    duration_argument("--trigger", "the time between micro-batches", TICK_INTERVAL),
    Argument("--once", "handle what is there now, and end", action="store_true"),
)
_PARSING_ARGS = (
    *_STREAM_ARGS,
    Argument("--quarantine", "a sink for invalid rows, which are otherwise skipped"),
    Argument("--strict", "fail on the first invalid row", action="store_true"),
)
_SCORING_ARGS = (
    *_PARSING_ARGS,
    Argument("--weights", "a table of learned weights, to score by those"),
)
_RULE_ARGS = (
    *RATE_LIMIT_ARGS,
    duration_argument(
        "--delay", "how long a window waits for late accesses", RateLimit.delay
    ),
)
_LATENESS_ARG = duration_argument(
    "--lateness", "drop rows that are later than this, which bounds the state"
)
_RENEW_ARG = Argument(
    "--renew", "restart the timeout with every record", action="store_true"
)
_OUTPUT_MODE_ARG = Argument(
    "--mode",
    "write all counts, or the changed ones",
    choices=("complete", "update"),
    default="complete",
)
_TIMEOUT = ("--timeout", "the silence that ends a state")
_WINDOW = ("--window", "the length of a window")

COMMANDS = {
    "gate": (
        _build_denylist_filter_job,
        *_PARSING_ARGS,
        DENYLIST_ARG,
        Argument("--edits", "a Parquet folder with operators' edits to the list"),
    ),
    "feedback": (
        _build_denylist_feedback_job,
        *_PARSING_ARGS,
        DENYLIST_ARG,
        *_RULE_ARGS,
        Argument("--board", "a sink for the counts at the limit now"),
    ),
    "counts": (_build_window_counts_job, *_PARSING_ARGS, *_RULE_ARGS),
    "alerts": (_build_alerts_job, *_PARSING_ARGS, *_RULE_ARGS),
    "board": (
        _build_offender_dashboard_job,
        *_PARSING_ARGS,
        DENYLIST_ARG,
        *RATE_LIMIT_ARGS,
    ),
    "heavy-names": (_build_heavy_hitters_job, *_PARSING_ARGS),
    "attention": (
        _build_attention_job,
        *_SCORING_ARGS,
        duration_argument(*_TIMEOUT, attention.LIVE_EXPIRY.timeout),
        _RENEW_ARG,
        Argument(
            "--wall-clock",
            "go by real micro-batches and the wall clock, not by ticks",
            action="store_true",
        ),
    ),
    "publish": (
        _build_publish_job,
        *_SCORING_ARGS,
        duration_argument(*_TIMEOUT, attention.PUBLISH_EXPIRY.timeout),
        _RENEW_ARG,
    ),
    "endings": (
        _build_session_timeout_job,
        *_SCORING_ARGS,
        duration_argument(*_TIMEOUT, SESSION_GAP),
    ),
    "publish-windows": (
        _build_publish_windows_job,
        *_SCORING_ARGS,
        duration_argument(*_WINDOW, CURVE_WINDOW),
        _LATENESS_ARG,
    ),
    "averages": (
        _build_sliding_averages_job,
        *_SCORING_ARGS,
        duration_argument(*_WINDOW, TREND_WINDOW),
        duration_argument(
            "--slide", "the time between points", attention_windows.AVERAGE_SLIDE
        ),
        _LATENESS_ARG,
    ),
    "active": (
        _build_active_products_job,
        *_PARSING_ARGS,
        duration_argument(*_WINDOW, CURVE_WINDOW),
        _LATENESS_ARG,
    ),
    "sessions": (
        _build_sessions_job,
        *_SCORING_ARGS,
        duration_argument("--gap", "the silence that ends a spell", SESSION_GAP),
        _LATENESS_ARG,
    ),
    "clean-attention": (_build_clean_attention_job, *_SCORING_ARGS, DENYLIST_ARG),
    "bursts": (
        _build_bursts_job,
        *_PARSING_ARGS,
        Argument("--messages", "where the behaviour messages come from", required=True),
        *RATE_LIMIT_ARGS,
        duration_argument(
            "--horizon",
            "how long after its start a burst claims records",
            bursts.JOIN_HORIZON,
        ),
    ),
    "mirror": (
        _build_mirror_job,
        *_STREAM_ARGS,
        Argument("--display", "the second sink (default console)", default="console"),
    ),
    "dedup": (_build_dedup_job, *_SCORING_ARGS, _LATENESS_ARG),
    "words": (
        _words,
        *_STREAM_ARGS,
        duration_argument(*_WINDOW, WORD_WINDOW),
        _OUTPUT_MODE_ARG,
        _LATENESS_ARG,
    ),
    "word-totals": (_build_word_count_job, *_STREAM_ARGS, _OUTPUT_MODE_ARG),
}
