"""Column expressions that read typed values out of one JSON object per line.

Every line is parsed once into a VARIANT.  The helpers below then look up a
path inside it and tell apart the three states the feed distinguishes:
the key is absent (SQL NULL), the key holds JSON ``null``, or it holds a
value of some JSON kind.  Everything stays inside the JVM as built-in
expressions, so the parse runs vectorised inside whole-stage code generation
and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows exactly these four white-space characters around a value.
JSON_SPACE = "[ \\t\\r\\n]"

# An ISO-8601 instant that carries its own zone: 'Z' or a numeric offset.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$"
)


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only JSON white space."""
    return line.rlike(f"^{JSON_SPACE}*$")


def wrap_line(line: Column) -> Column:
    """Parse of an array of the line and the line's own hash (see :func:`parse_object`)."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line).cast("string"), F.lit("]")))


def parse_object(line: Column, wrapped: Column | None = None) -> Column:
    """VARIANT of the line's JSON object, or NULL unless the line is exactly one object.

    The line is wrapped as the first element of a two-element array before
    parsing.  A plain parse stops after the first complete value and would
    accept trailing text; inside the array, trailing text breaks the syntax or
    moves the line's hash away from the second place, where it is looked for.  Duplicate keys at any depth make the parse return NULL.  Pass the
    result of :func:`wrap_line` as ``wrapped`` when it is already a column.
    """
    if wrapped is None:
        wrapped = wrap_line(line)
    single = (
        wrapped.isNotNull()
        & F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(line), F.lit(False))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
        & line.rlike(f"^{JSON_SPACE}*\\{{")
        & line.rlike(f"\\}}{JSON_SPACE}*$")
    )
    return F.when(single, F.variant_get(wrapped, "$[0]", "variant"))


def node(v: Column, path: str) -> Column:
    """Sub-value at ``path``; NULL when absent, a VARIANT null when JSON null."""
    return F.variant_get(v, path, "variant")


def present(v: Column, path: str) -> Column:
    return node(v, path).isNotNull()


def json_null(v: Column, path: str) -> Column:
    """True when the key exists and holds JSON null (NULL when absent)."""
    return F.is_variant_null(node(v, path))


def filled(v: Column, path: str) -> Column:
    """True when the key exists and holds something other than JSON null."""
    return present(v, path) & ~json_null(v, path)


def json_text(v: Column, path: str) -> Column:
    """The JSON text of the value at ``path`` (strings keep their quotes)."""
    return F.to_json(node(v, path))


def text_value(v: Column, path: str) -> Column:
    """The value as text: a JSON string unquoted, other scalars as written."""
    return F.try_variant_get(v, path, "string")


def _integer_text(t: Column) -> Column:
    """Digits of a JSON integer or of a string of decimal digits, else NULL."""
    unquoted = F.regexp_replace(t, r'^"([0-9]+)"$', "$1")
    return F.when(unquoted.rlike("^-?[0-9]+$"), unquoted)


def integer_value(v: Column, path: str, sql_type: str) -> Column:
    """Integer from a JSON integer or digit string, NULL if absent, null or out of range.

    A number written with a fraction, such as ``7.0``, is a decimal and not an integer.
    """
    whole = F.schema_of_variant(node(v, path)).isin("BIGINT", "STRING")
    return F.when(whole, _integer_text(json_text(v, path))).try_cast(sql_type)


def checked_integer(v: Column, path: str, sql_type: str) -> Column:
    """Integer of a value already known to be a JSON integer or digit string (no re-check)."""
    return F.try_variant_get(v, path, sql_type)


def integer_ok(v: Column, path: str, sql_type: str, nullable: bool) -> Column:
    """The key is present and converts; ``nullable`` also admits JSON null."""
    converts = integer_value(v, path, sql_type).isNotNull()
    if nullable:
        return present(v, path) & (json_null(v, path) | converts)
    return converts


def is_boolean(v: Column, path: str) -> Column:
    return json_text(v, path).isin("true", "false")


def is_number(v: Column, path: str) -> Column:
    return json_text(v, path).rlike("^-?[0-9]")


def is_string(v: Column, path: str) -> Column:
    return json_text(v, path).startswith('"')


def array_of(v: Column, path: str) -> Column:
    """The JSON array at ``path`` as ARRAY<VARIANT>; NULL if absent, null or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def is_array(v: Column, path: str) -> Column:
    """True for a JSON array (checked by a typed read, without serializing the value)."""
    return array_of(v, path).isNotNull()


def is_object(v: Column, path: str) -> Column:
    """True for a JSON object: a read as a struct of one VARIANT field only checks the kind."""
    return F.try_variant_get(v, path, "struct<k: variant>").isNotNull()


def instant(v: Column, path: str) -> Column:
    """Timestamp of an ISO-8601 string that carries a zone, else NULL."""
    s = text_value(v, path)
    return F.when(is_string(v, path) & s.rlike(ISO_INSTANT), s.try_cast("timestamp"))


def fits(text: Column, limit: int) -> Column:
    """A varchar(limit) accepts the text: only trailing spaces may exceed the limit."""
    return F.length(F.rtrim(text)) <= limit


def cut(text: Column, limit: int) -> Column:
    """Stored form in a varchar(limit): excess trailing spaces are dropped."""
    return F.substring(text, 1, limit)


def rounded_decimal(v: Column, path: str, scale: int, precision: int) -> Column:
    """JSON number rounded half away from zero to ``scale`` places, NULL if it does not fit.

    The number is read at scale 30 from its exact decimal text, so no binary
    rounding happens before the final half-up rounding.
    """
    exact = F.try_variant_get(v, path, "decimal(38,30)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
