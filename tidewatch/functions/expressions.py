"""Column expressions shared by the jobs. All are native Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fahrenheit to Celsius factor, a double (5.0 / 9.0), not a rounded decimal literal.
FIVE_NINTHS = 5.0 / 9.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_celsius(fahrenheit: Column | str) -> Column:
    """(t - 32) * (5.0 / 9.0) in double precision; NULL stays NULL and NaN stays NaN."""
    return (_col(fahrenheit) - F.lit(32.0)) * F.lit(FIVE_NINTHS)


def split_tokens(text: Column | str, sep: str = "_") -> Column:
    """Split at every separator, keeping inner and leading empty tokens and removing trailing
    empty ones: 'a__b' -> [a, '', b], '_a' -> ['', a], 'a__' -> [a], '__' -> [], '' -> [''].

    The separator is matched literally. Trailing separators are stripped first; a text made only
    of separators has no tokens at all, while the empty text is one empty token.
    """
    t = _col(text)
    quoted = "\\Q" + sep + "\\E"
    only_separators = (F.length(t) > 0) & t.rlike("^(" + quoted + ")+\\z")
    stripped = F.regexp_replace(t, "(" + quoted + ")+\\z", "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1)
    )


def shortest_decimal(value: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, in plain (not scientific)
    notation, with at least one digit after the point: 101.0, 100.5, 12345678.0, 0.0005.

    Spark's own cast already gives the shortest digits; it switches to scientific notation
    below 1e-3 and from 1e7 on, which is rewritten here with string functions.
    """
    v = _col(value)
    s = v.cast("string")
    sign = F.when(F.substring(s, 1, 1) == "-", F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    digits = F.regexp_replace(mantissa, "\\.", "")
    # Significant digits without trailing zeros ("5.0" -> "5"), at least one digit.
    sig = F.regexp_replace(digits, "0+$", "")
    sig = F.when(sig == "", F.lit("0")).otherwise(sig)
    int_len = exponent + 1
    big = F.when(
        F.length(sig) <= int_len,
        F.concat(F.rpad(sig, int_len, "0"), F.lit(".0")),
    ).otherwise(
        F.concat(
            F.substring(sig, F.lit(1), int_len),
            F.lit("."),
            F.substring(sig, int_len + 1, F.lit(400)),
        )
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), sig)
    plain = F.concat(sign, F.when(exponent >= 0, big).otherwise(small))
    return F.when(s.contains("E"), plain).otherwise(s)


# The first and the last second that a timestamp can name: years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def time_of_seconds(seconds: Column | str) -> Column:
    """Epoch seconds as a UTC timestamp; NULL outside the years 1 to 9999."""
    s = _col(seconds)
    return F.when(s.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(s))


def time_of_millis(millis: Column | str) -> Column:
    """Epoch milliseconds as a UTC timestamp; NULL outside the years 1 to 9999."""
    ms = _col(millis)
    return F.when(ms.between(_FIRST_SECOND * 1000, _LAST_SECOND * 1000 + 999), F.timestamp_millis(ms))


def window_start(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window [k*size, (k+1)*size) holding the epoch-ms time."""
    t = _col(ts_ms)
    return t - F.pmod(t, F.lit(size_ms))


def bucket_of(ts: Column | str, width: int) -> Column:
    """Index of the epoch-aligned bucket of the given width holding ``ts`` (rounds down)."""
    return F.floor(_col(ts) / F.lit(width)).cast("long")


def fire_message(id_col: Column | str, ts_col: Column | str, temp_col: Column | str) -> Column:
    """'Risk of fire! (id, timestamp, temperature)', the reading rendered field by field."""
    return F.concat(
        F.lit("Risk of fire! ("),
        _col(id_col),
        F.lit(", "),
        _col(ts_col).cast("string"),
        F.lit(", "),
        shortest_decimal(temp_col),
        F.lit(")"),
    )
