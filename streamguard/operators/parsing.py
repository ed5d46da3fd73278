"""Parsers that convert the raw feeds into typed rows, for both batch and streaming DataFrames.

`parse_accesses` and `parse_messages` keep every row and add a `status`: `ok`, or the first error found. Follow them
with `filter_valid` to drop malformed rows, `filter_invalid` to quarantine them or `strict` to fail on them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    lit,
    make_valid_utf8,
    raise_error,
    rtrim,
    split,
    struct,
    to_json,
    when,
)

from streamguard.functions.text import decode_utf8, split_fields, to_integer, to_number
from streamguard.settings import VISITOR_KEYS, ScoreWeights

STATUS_OK = "ok"
STRUCTURE_ERRORS = ("missing", "not_utf8", "field_count")
VALUE_ERRORS = ("bad_id", "bad_number", "bad_time")

MEASURES = ("views", "stay", "collected", "bought")
RECORD_FIELDS = ("product_id", *MEASURES, "event_time", "score")

# The last millisecond of the year 9999.
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def parse_accesses(lines: DataFrame, require_ts: bool = True) -> DataFrame:
    """Parse lines of the form `id name`, adding `status`, `user_id` and `name`.

    Lines are split on single spaces, and trailing empty fields are dropped. The ID may be padded; the name
    is kept as is. The error statuses are `missing` (null line or `ts`), `field_count` and `bad_id`.
    """
    split_df = lines.withColumn("body", rtrim("line")).selectExpr(
        "*",
        "substring_index(body, ' ', 1) AS head",
        "substring_index(body, ' ', -1) AS tail",
    )
    missing_expr = "line IS NULL OR ts IS NULL" if require_ts else "line IS NULL"
    status_expr = f"""CASE
        WHEN {missing_expr} THEN 'missing'
        WHEN octet_length(head) + 1 + octet_length(tail) <> octet_length(body) THEN 'field_count'
        WHEN parsed_id IS NULL THEN 'bad_id'
        ELSE '{STATUS_OK}'
    END"""
    typed_df = split_df.withColumn("parsed_id", to_integer(col("head")))
    return _with_status(
        typed_df, lines.columns, status_expr, {"user_id": "parsed_id", "name": "tail"}
    )


def parse_messages(
    messages: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Parse `product::views::stay::collected::bought::millis`, adding `status`, the `RECORD_FIELDS` and `sender`.

    The value is split from the left, and trailing empty fields are dropped. Numbers may be padded; the
    product ID is kept as is. The sender is the message key, if it is valid UTF-8. The error statuses are `missing`,
    `not_utf8`, `field_count`, `bad_number` and `bad_time`.
    """
    # The seventh field holds the remainder, which may only contain trailing separators.
    split_df = messages.withColumn("fields", split(decode_utf8("msg_value"), "::", 7))
    measures = {
        name: to_number(get("fields", index)) for index, name in enumerate(MEASURES, 1)
    }
    typed_df = split_df.withColumns(
        measures
        | {"millis": to_integer(get("fields", 5)), "sender": decode_utf8("msg_key")}
    )
    all_finite = " AND ".join(f"abs({name}) < double('Infinity')" for name in MEASURES)
    status_expr = f"""CASE
        WHEN msg_value IS NULL THEN 'missing'
        WHEN fields IS NULL THEN 'not_utf8'
        WHEN size(fields) < 6 OR get(fields, 5) = '' OR replace(get(fields, 6), '::') <> '' THEN 'field_count'
        WHEN ({all_finite}) IS NOT TRUE THEN 'bad_number'
        WHEN millis BETWEEN 0 AND {_MAX_EPOCH_MILLIS} THEN '{STATUS_OK}'
        ELSE 'bad_time'
    END"""
    field_exprs = {
        "product_id": "get(fields, 0)",
        **{name: name for name in MEASURES},
        "event_time": "timestamp_millis(millis)",
        "score": " + ".join(
            f"{name} * double('{getattr(weights, name)}')" for name in MEASURES
        ),
        "sender": "sender",
    }
    return _with_status(typed_df, messages.columns, status_expr, field_exprs)


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed_df.filter(f"status = '{STATUS_OK}'").drop("status")


def filter_invalid(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows with their raw columns and `status`."""
    return parsed_df.filter(f"status <> '{STATUS_OK}'").drop(
        *VISITOR_KEYS, *RECORD_FIELDS, "sender"
    )


def strict(parsed_df: DataFrame) -> DataFrame:
    """Return all rows; if any is malformed, evaluation fails with an error that includes the row."""
    raw_cols = [
        make_valid_utf8(col(name).cast("string")).alias(name)
        for name in filter_invalid(parsed_df).columns
    ]
    error_expr = raise_error(concat(lit("malformed row: "), to_json(struct(*raw_cols))))
    return parsed_df.filter(
        when(col("status") == STATUS_OK, True).otherwise(error_expr)
    ).drop("status")


def parse_valid_accesses(lines: DataFrame) -> DataFrame:
    """Return the `user_id`, `name`, `ts` and `arrived_at` of the valid lines."""
    return filter_valid(parse_accesses(lines)).select(*VISITOR_KEYS, "ts", "arrived_at")


def parse_valid_records(
    messages: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Return the valid messages as typed, scored records."""
    return filter_valid(parse_messages(messages, weights))


def split_words(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Explode each line into one row per `word`, keeping the other columns. Words are not trimmed."""
    return lines.withColumn("word", explode(split_fields(col("line"), separator))).drop(
        "line"
    )


def _with_status(
    df: DataFrame, input_cols: list[str], status_expr: str, field_exprs: dict[str, str]
) -> DataFrame:
    """Select `input_cols`, the `status` and the parsed fields, which are null unless the status is ok.

    The status is wrapped in `explode` to block predicate pushdown: Spark would inline a plain expression, and all
    the parsing it depends on, into every downstream filter.
    """
    parsed_cols = (
        f"if(status = '{STATUS_OK}', {expr}, NULL) AS {name}"
        for name, expr in field_exprs.items()
    )
    return df.selectExpr("*", f"explode(array({status_expr})) AS status").selectExpr(
        *input_cols, "status", *parsed_cols
    )
