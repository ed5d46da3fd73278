"""Splitting, decoding and strict number parsing for the text feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, rtrim, split, try_validate_utf8, when

# Characters removed by trimming: the control characters and the space, U+0000 to U+0020.
PADDING_CHARS = "".join(map(chr, range(0x21)))


def split_fields(text: Column, separator: str) -> Column:
    """Split on a single-character `separator` and drop trailing empty fields.

    Other empty fields are preserved. An empty string yields one empty field; a string of only separators yields none.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    trimmed = rtrim(text, lit(separator))
    fields = split(
        trimmed, f"\\{separator}" if separator in r"\.$|()[{^?*+" else separator
    )
    return when(
        (trimmed == "") & (text != ""), array().cast("array<string>")
    ).otherwise(fields)


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a bigint. Return null for invalid input or 64-bit overflow.

    A cast is twice as fast as a regular expression and differs only in treating U+007F as padding.
    """
    return when(~text.contains("\x7f"), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse an optionally padded decimal number as a double. Return null for invalid input and infinity on overflow.

    A cast alone would also accept `NaN`, `Infinity`, the suffixes in `1d` and `1f`, and hexadecimal numbers.
    """
    return when(~text.rlike("[dfnxDFNX]"), text.try_cast("double"))


def decode_utf8(column: str) -> Column:
    """Decode the binary `column` as a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(column).cast("string"))
