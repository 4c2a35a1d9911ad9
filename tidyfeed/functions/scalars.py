"""Scalar cleaning functions applied column-wide while loading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\x00"

# Short JSON escapes a standard encoder writes for these control characters.
SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def utc_day(instant: Column) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Start of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def strip_nul(text: Column) -> Column:
    """Remove every U+0000, which relational text columns cannot hold."""
    return F.replace(text, F.lit(NUL), F.lit(""))


def _escape_controls(text: Column) -> Column:
    out = text
    for code in range(0x20):
        ch = chr(code)
        esc = SHORT_ESCAPES.get(ch, f"\\u{code:04x}")
        out = F.replace(out, F.lit(ch), F.lit(esc))
    return out


def json_quote(text: Column) -> Column:
    """JSON string literal of ``text`` as a standard encoder writes it, non-ASCII kept.

    Backslash and quote are escaped first, then the 32 control characters:
    five with their short forms and the rest as ``\\u00xx`` in lower-case hex.
    The control pass only runs on values that hold a control character.
    """
    base = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    escaped = F.when(base.rlike("[\\x00-\\x1f]"), _escape_controls(base)).otherwise(base)
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def json_encode_variant(value: Column, value_json_text: Column, is_string: Column) -> Column:
    """JSON text of a JSON value: strings re-encoded by :func:`json_quote`, others as written.

    ``value`` is the unquoted string, ``value_json_text`` the compact JSON text
    of the value and ``is_string`` whether it is a JSON string.
    """
    return F.when(is_string, json_quote(value)).otherwise(value_json_text)
