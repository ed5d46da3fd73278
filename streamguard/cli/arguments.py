"""Helpers for declaring command-line arguments."""

from datetime import timedelta

from streamguard.settings import RateLimit


class Argument:
    """A command-line argument and its keyword arguments for `ArgumentParser.add_argument`."""

    def __init__(self, flag: str, help_text: str, **kwargs: object) -> None:
        self.flag = flag
        self.details = {"help": help_text, **kwargs}


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def duration_argument(
    flag: str, help_text: str, default: timedelta | None = None
) -> Argument:
    """Create an argument that takes a duration in seconds."""
    default_suffix = (
        "" if default is None else f" (default {default.total_seconds():g})"
    )
    return Argument(
        flag,
        help_text + default_suffix,
        type=seconds,
        default=default,
        metavar="SECONDS",
    )


def key_and_value(text: str) -> tuple[str, str]:
    """Parse `KEY=VALUE` into a (key, value) tuple."""
    key, value = text.split("=", 1)
    return key, value


def key_value_argument(flag: str, help_text: str) -> Argument:
    """Create a repeatable `KEY=VALUE` argument."""
    return Argument(
        flag,
        help_text,
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )


DENYLIST_ARG = Argument("--denylist", "where the denylist is kept", required=True)
RATE_LIMIT_ARGS = (
    Argument(
        "--limit",
        "the accesses per window that offend (default %(default)s)",
        type=int,
        default=RateLimit.limit,
    ),
    duration_argument("--window", "the window of the rate limit", RateLimit.window),
)
