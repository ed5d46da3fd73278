"""Business rule settings for the jobs, with their defaults."""

from dataclasses import dataclass
from datetime import timedelta

# Arrival time is bucketed into short ticks for streaming jobs and longer deliveries for batch loads.
TICK_INTERVAL = timedelta(seconds=5)
DELIVERY_INTERVAL = timedelta(minutes=10)

# A visitor session or product attention session ends after an inactivity gap longer than this.
SESSION_GAP = timedelta(minutes=5)

# Attention curves have a point per short window; rankings and averages use the long one.
CURVE_WINDOW = timedelta(seconds=30)
TREND_WINDOW = timedelta(minutes=5)

WORD_WINDOW = timedelta(seconds=5)

# The key columns that uniquely identify a visitor.
VISITOR_KEYS = ("user_id", "name")


@dataclass(frozen=True)
class RateLimit:
    """Per-visitor rate limit, violated by `limit` or more accesses in one event-time `window`.

    `delay` is the allowed lateness for accesses before a window's count is final.
    """

    limit: int = 10
    window: timedelta = timedelta(seconds=30)
    delay: timedelta = timedelta(seconds=30)

    def __post_init__(self) -> None:
        if self.limit < 1 or self.window <= timedelta(0) or self.delay < timedelta(0):
            raise ValueError(
                f"limit and window must be positive, and delay not negative: {self}"
            )


@dataclass(frozen=True)
class ScoreWeights:
    """Weights for scoring a record: per page view, second of dwell time, bookmark and unit purchased."""

    views: float = 0.8
    stay: float = 0.6
    collected: float = 1.0
    bought: float = 1.0


@dataclass(frozen=True)
class ExpiryPolicy:
    """State timeout policy for a product's running attention.

    With `renew`, every record resets the `timeout`, so the state expires after that much inactivity. Otherwise the
    timeout is set only when the state is created: a product seen again before it fires is retained indefinitely.
    """

    timeout: timedelta
    renew: bool = False

    def __post_init__(self) -> None:
        if self.timeout < timedelta(milliseconds=1):
            raise ValueError(f"timeout must be at least a millisecond: {self}")
