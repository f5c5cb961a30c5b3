"""Token and word expressions.

A token is a maximal run of characters other than the five delimiters below, exactly
what ``java.util.StringTokenizer`` uses by default.  Vertical tab, no-break space,
zero-width space and a byte order mark are ordinary token characters.  Case,
punctuation and Unicode form are kept, and words compare by code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, line feed, carriage return, form feed.
DELIMITERS = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# ASCII whitespace as Python's str.split() sees it: the delimiters plus vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\v"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Array of the tokens of a text column, in order; NULL or blank text gives []."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def normalize_word(c: Column | str) -> Column:
    """Upper-case with full Unicode case mapping (no locale), then delete '.' and ','.

    ``upper`` maps 'ß' to 'SS' and the 'ﬁ' ligature to 'FI'; composed and decomposed
    letters stay apart.  A token made only of dots and commas becomes ''.
    """
    return F.translate(F.upper(_col(c)), ".,", "")


def ends_with_comma(c: Column | str) -> Column:
    return _col(c).endswith(",")


def ends_with_dot(c: Column | str) -> Column:
    return _col(c).endswith(".")


def utf8_bytes(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(c)).cast("bigint")


def code_points(c: Column | str) -> Column:
    """Length of a string in Unicode code points."""
    return F.char_length(_col(c)).cast("bigint")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace (``trim`` only strips spaces)."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))
