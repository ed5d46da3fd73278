"""Labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain.

Each candidate has a `kind`, the matched `value`, and a short context `before` and `after` the match.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    length,
    lit,
    lower,
    split,
    when,
)

from streamguard.llm.pii.kinds import COMMON_WORDS, NEGATIVE_CUES, KINDS, PiiKind


def passes_validation() -> Column:
    """Return whether the value passes its kind's checksum or range check, or null if the kind has none."""
    return _dispatch_by_kind(lambda kind: kind.check and kind.check(col("value")))


def build_labeler_votes() -> dict[str, Column]:
    """Build a vote column for each labeler. Requires the `valid` column from `passes_validation`."""
    value = col("value")
    before = col("before")
    after = col("after")
    matches_format = _dispatch_by_kind(
        lambda kind: kind.shape and value.rlike(f"^(?:{kind.shape})$")
    )
    is_repetitive = value.rlike(r"^(\p{L}++)\x20\1\b|^\W?(\w)(?:\W{0,2}\2)++$")
    in_gazetteer = _dispatch_by_kind(
        lambda kind: kind.listed and value.rlike(kind.listed)
    )
    has_common_word = arrays_overlap(
        split(lower(value), r"[\x20_-]"), lit(COMMON_WORDS)
    )
    has_cue = _dispatch_by_kind(
        lambda kind: before.rlike(_trailing_cue_pattern(kind.cues))
    )
    is_embedded = before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"^[\p{L}\p{N}]")
    return {
        "regex_shape": _to_vote(matches_format, 1, -1),
        "regex_check": _to_vote(col("valid"), 1, -1),
        "regex_monotonous": _to_vote(is_repetitive, -1, 0),
        "gazetteer_listed": _to_vote(in_gazetteer, 1, 0),
        "gazetteer_common": _to_vote(has_common_word, -1, 0),
        "context_cue": _to_vote(has_cue, 1, 0),
        "context_counter_cue": _to_vote(
            before.rlike(_trailing_cue_pattern("|".join(NEGATIVE_CUES))), -1, 0
        ),
        "context_embedded": _to_vote(is_embedded, -1, 0),
    }


def build_features() -> dict[str, Column]:
    """Build the binary (0/1) features that the classifier uses in addition to a candidate's kind and votes."""
    before = col("before")
    features = {
        "quoted": before.rlike("[\"']\\z"),
        "assigned": before.rlike(r"[:=]\W{0,2}\z"),
        "opens_sentence": before.rlike(r"(?:^|[.!?\n])\s*\z"),
        "long": length("value") > 24,
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _trailing_cue_pattern(cues: str) -> str:
    """Build a regex for a cue at the end of a text, allowing trailing punctuation and filler such as "number is"."""
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W{{1,3}}(?:at|is|me|no|number|us)){{0,2}}\W{{1,5}}\z"


def _dispatch_by_kind(rule: Callable[[PiiKind], Column | None]) -> Column:
    branches = ((kind.name, rule(kind)) for kind in KINDS)
    return coalesce(
        *(
            when(col("kind") == name, result)
            for name, result in branches
            if result is not None
        )
    )


def _to_vote(condition: Column, if_true: int, if_false: int) -> Column:
    return coalesce(condition.cast("int") * (if_true - if_false) + if_false, lit(0))
