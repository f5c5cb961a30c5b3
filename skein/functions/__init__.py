"""Column expressions shared by the jobs; all run inside the JVM except the Unicode
fold, which is a vectorised pandas UDF."""

from skein.functions.paths import folder_of, production_day
from skein.functions.records import (
    dmy_date,
    dmy_date_class,
    int32_or_null,
    int64_or_null,
    record_fields,
    split_pieces,
)
from skein.functions.text import (
    code_points,
    ends_with_comma,
    ends_with_dot,
    normalize_word,
    strip_whitespace,
    tokens,
    utf8_bytes,
)

__all__ = [
    "code_points",
    "dmy_date",
    "dmy_date_class",
    "ends_with_comma",
    "ends_with_dot",
    "folder_of",
    "int32_or_null",
    "int64_or_null",
    "normalize_word",
    "production_day",
    "record_fields",
    "split_pieces",
    "strip_whitespace",
    "tokens",
    "utf8_bytes",
]
