"""The sensor wire format: comma-separated fields without quoting or escaping.

These expressions never raise on malformed input; unparseable values become null.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding allowed around numbers and timestamps: any character up to U+0020.
_PADDING = r"[\x00-\x20]*+"
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}++\.?+\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"
_NUMBER_PATTERN = rf"\A{_PADDING}[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity){_PADDING}\z"
_TIMESTAMP_PATTERN = rf"\A{_PADDING}((?!0000)\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?:\.\d{{1,9}})?){_PADDING}\z"
_TRAILING_COMMAS = r"(?<!,),++\z"

# Characters that gateways leave around an id: the padding above, plus the byte order mark.
_ID_PADDING = "".join(map(chr, range(0x21))) + "\N{BYTE ORDER MARK}"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def decode(payload: Column) -> Column:
    """Decode payload bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def sent_id(text: Column) -> Column:
    """Extract the raw sensor id: the text before the first comma, or an empty string for a null payload."""
    return F.coalesce(F.substring_index(text, ",", 1), F.lit(""))


def normalize_id(raw_id: Column) -> Column:
    """Trim padding from an id and lowercase its ASCII letters. Unicode homoglyphs are left unchanged."""
    return F.translate(
        F.btrim(raw_id, F.lit(_ID_PADDING)), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def fields(text: Column) -> Column:
    """Split a payload into fields, dropping trailing empty ones. Returns null if no fields remain."""
    trimmed = F.nullif(F.regexp_replace(text, _TRAILING_COMMAS, ""), F.lit(""))
    return F.split(
        F.when(text.endswith(",") | (text == ""), trimmed).otherwise(text), ","
    )


def is_number(text: Column) -> Column:
    """Check for a decimal or hexadecimal float. Accepts ``NaN`` and ``Infinity``, but not ``nan`` or ``inf``."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid.

    The cast also accepts a few invalid spellings, such as ``nan`` and ``inf``. All of
    them contain an N, so ordinary values skip the cost of the regex check.
    """
    needs_regex_check = text.contains("n") | text.contains("N")
    return F.when(~needs_regex_check | is_number(text), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-m-d h:m:s[.f]`` as a UTC timestamp truncated to microseconds, returning null if it is invalid."""
    return F.try_to_timestamp(
        F.concat(F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("Z"))
    )


def format_number(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip.

    Before Java 19, a cast prints 2e23 as 1.9999999999999998E23. However, decimals of up to
    15 digits map to distinct normal doubles, so a result that short is already minimal.
    Other values fall back to Jackson, which ships with Spark and has the exact algorithm.
    """
    text = value.cast("string")
    jackson_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    needs_fallback = (F.length(text) > 16) | (
        (value != 0) & (F.abs(value) < sys.float_info.min)
    )
    return F.when(
        needs_fallback,
        F.java_method(jackson_class, F.lit("toString"), value, F.lit(True)),
    ).otherwise(text)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp in UTC, trimming trailing zeros from the fraction but keeping at least one digit."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    text = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
