"""Record parsing for whitespace/comma separated lines, and latest-record selection.

Parsing never drops a piece silently: every piece becomes either a typed record or a
quarantine row with ``file_path``, ``line_offset``, ``position`` and a ``reason``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from skein.functions.records import (
    SIGNED_DIGITS,
    dmy_date,
    field,
    int32_or_null,
    int64_or_null,
    record_fields,
    split_pieces,
)
from skein.functions.text import ASCII_WHITESPACE, tokens

# Arrival order of a record: later file time, then path, offset and position win.
ARRIVAL = ["file_mtime", "file_path", "line_offset", "position"]


def explode_records(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per whitespace-separated piece: position, the piece and its fields."""
    return (lines.select("file_path", "file_mtime", "line_offset",
                         F.posexplode(split_pieces(col)).alias("position", "record"))
            .withColumn("position", F.col("position").cast("int"))
            .withColumn("fields", record_fields("record")))


def fail_on(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Stop the job at the first row with a non-NULL ``reason`` (strict parsing).

    The check sits in a filter so it runs even when no output column needs it.
    """
    msg = F.concat(F.lit("invalid record at "), F.col("file_path"), F.lit(":"),
                   F.col("line_offset").cast("string"), F.lit(": "), F.col(reason))
    return df.where(F.when(F.col(reason).isNotNull(), F.raise_error(msg))
                    .otherwise(F.lit(True)))


def parse_records(lines: DataFrame, schema: StructType | str, col: str = "line") -> DataFrame:
    """Whitespace-separated records of comma-separated fields, typed by a declared schema.

    Field ``i`` of the schema takes the record's field ``i``; extra fields are ignored.
    Integer fields accept an optional sign and ASCII digits within the type's range;
    other fields stay text as written.  Every piece gives one row with the origin
    columns, ``position``, the raw ``record``, the typed fields and ``reason``: NULL
    when valid, ``too_few_fields`` or ``bad_<field>`` for the first integer field that
    does not parse.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    rec = explode_records(lines, col)
    fields = F.col("fields")
    typed, reasons = [], [F.when(F.size(fields) < len(st.fields), F.lit("too_few_fields"))]
    for i, f in enumerate(st.fields):
        raw = field(fields, i)
        if isinstance(f.dataType, IntegerType):
            value = int32_or_null(raw)
        elif isinstance(f.dataType, LongType):
            value = int64_or_null(raw)
        elif isinstance(f.dataType, StringType):
            value = raw
        else:
            raise ValueError(f"unsupported field type {f.dataType} for {f.name}")
        typed.append(value.alias(f.name))
        if not isinstance(f.dataType, StringType):
            reasons.append(F.when(value.isNull(), F.lit(f"bad_{f.name}")))
    return rec.select("file_path", "file_mtime", "line_offset", "position", "record",
                      *typed, F.coalesce(*reasons).alias("reason"))


ROSTER_SCHEMA = "id INT, first_name STRING, last_name STRING"
MEMBER_SCHEMA = ("person_id STRING, first_name STRING, last_name STRING, age_text STRING, "
                 "major STRING")
LOAN_SCHEMA = "loan_id STRING, loan_date_text STRING, person_id STRING, title STRING"


def roster_parse(lines: DataFrame) -> DataFrame:
    """Roster pieces with ``id`` and a ``reason`` ('too_few_fields', 'bad_id' or NULL)."""
    return parse_records(lines, ROSTER_SCHEMA)


def member_parse(lines: DataFrame) -> DataFrame:
    """Member pieces (all text as written) plus ``age`` when it is 1 to 3 digits."""
    age = F.col("age_text")
    return parse_records(lines, MEMBER_SCHEMA).withColumn(
        "age", F.when(age.rlike(r"^[0-9]{1,3}\z"), age.try_cast("int")))


def loan_parse(lines: DataFrame) -> DataFrame:
    """Loan pieces (all text as written) plus ``loan_date`` when it names a real day."""
    return parse_records(lines, LOAN_SCHEMA).withColumn("loan_date", dmy_date("loan_date_text"))


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rows set aside: where they came from, the raw piece and why."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_path", "line_offset", "position", "record", "reason"))


def latest_by(df: DataFrame, key: str | list[str], values: list[str],
              order: list[str] | None = None) -> DataFrame:
    """Per key, the ``values`` of the last-arrived row (greatest ``order`` tuple).

    ``max_by`` is an ordinary aggregate, so it is computed partially before the
    shuffle; a key with millions of rows still sends one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = order or ARRIVAL
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("__latest")
    return df.groupBy(*keys).agg(best).select(*keys, "__latest.*")


def count_pair_parse(lines: DataFrame, col: str = "line") -> DataFrame:
    """Consecutive ``(word, count)`` token pairs of each line with a ``reason``.

    A pair is valid when its count is an optional sign and ASCII digits within the
    signed 32-bit range; a bad count is 'bad_count' and a last token without a partner
    'missing_count'.  Other pairs of the same line are unaffected.
    """
    t = F.col("__t")
    pairs = F.transform(
        F.filter(t, lambda x, i: i % 2 == 0),
        lambda x, i: F.struct(i.alias("pair_index"), x.alias("word"),
                              F.get(t, i * 2 + 1).alias("count_text")))
    exploded = (lines.select("file_path", "line_offset", tokens(col).alias("__t"))
                .select("file_path", "line_offset", F.inline(pairs)))
    cnt = int32_or_null("count_text")
    return exploded.select(
        "file_path", "line_offset", F.col("pair_index").cast("int").alias("pair_index"),
        "word", "count_text", cnt.alias("cnt"),
        F.when(F.col("count_text").isNull(), F.lit("missing_count"))
         .when(cnt.isNull(), F.lit("bad_count")).alias("reason"),
    )


def tab_split(lines: DataFrame, col: str = "line") -> DataFrame:
    """Lines trimmed of ASCII whitespace and split at the first tab.

    ``word`` and ``count_text`` are NULL for a line left without a tab; ``count`` is the
    count as a 38-digit decimal when it is an optional sign and ASCII digits (ignoring
    surrounding whitespace), else NULL.  A longer integer stops the job.
    """
    trimmed = F.btrim(F.col(col), F.lit(ASCII_WHITESPACE))
    pos = F.instr(trimmed, "\t")
    word = F.when(pos > 0, F.substring_index(trimmed, "\t", 1))
    rest = F.when(pos > 0, F.substr(trimmed, pos + 1))
    count_text = F.btrim(rest, F.lit(ASCII_WHITESPACE))
    digits = F.regexp_replace(count_text, r"^([+-]?)0+(?=[0-9])", "$1")
    count = F.when(count_text.rlike(SIGNED_DIGITS), F.coalesce(
        digits.try_cast("decimal(38,0)"),
        F.raise_error(F.concat(F.lit("count of more than 38 digits: "), digits))
        .cast("decimal(38,0)")))
    return lines.select("file_path", "line_offset", word.alias("word"),
                        rest.alias("count_text"), count.alias("count"))

