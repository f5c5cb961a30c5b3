"""Record expressions for whitespace/comma separated lines.

A line holds records separated by runs of the token delimiters; a record's fields are
separated by ','.  Trailing empty fields are dropped and inner ones kept (the rule of
``String.split``), quotes are ordinary characters and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.text import TOKEN_PATTERN, _col

# \z is the very end; $ would also match before a final line separator such as U+2028.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DMY_SHAPE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"


def split_pieces(c: Column | str) -> Column:
    """Array of the whitespace-separated pieces (candidate records) of a line."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def record_fields(c: Column | str) -> Column:
    """Comma-separated fields of one piece, trailing empty fields removed."""
    trimmed = F.regexp_replace(_col(c), r",+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) or NULL when the record is shorter."""
    return F.get(fields, i)


def int32_or_null(c: Column | str) -> Column:
    """An optional sign and ASCII digits within the signed 32-bit range, else NULL."""
    text = _col(c)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def int64_or_null(c: Column | str) -> Column:
    """An optional sign and ASCII digits within the signed 64-bit range, else NULL."""
    text = _col(c)
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def dmy_date(c: Column | str) -> Column:
    """A ``dd.MM.yyyy`` text that names a real calendar day, as a DATE; else NULL."""
    text = _col(c)
    return F.when(text.rlike(DMY_SHAPE), F.try_to_date(text, "dd.MM.yyyy"))


def dmy_date_class(c: Column | str) -> Column:
    """'valid', 'impossible' (right shape, no such day), 'empty' or 'other'."""
    text = _col(c)
    return (F.when(text == "", F.lit("empty"))
            .when(~text.rlike(DMY_SHAPE), F.lit("other"))
            .when(F.try_to_date(text, "dd.MM.yyyy").isNull(), F.lit("impossible"))
            .otherwise(F.lit("valid")))
