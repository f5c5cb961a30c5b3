"""Clean copies of the line tables once, for many jobs to share.

Every job removes copied lines itself, which at scale costs a key-only shuffle (or a
full one for small inputs) per job.  ``prepare_tables`` does that once and writes the
tables to a new folder under the same names; jobs pointed at that folder find no file
with copies and read the lines without any de-duplication exchange.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from skein.sources.tables import LINE_TABLES, distinct_lines, read_table, table_path
from skein.sources.textfiles import ensure_absent

OTHER_TABLES = ("stop_lines", "file_catalog")


def prepare_tables(spark: SparkSession, tables_dir: str, out_dir: str,
                   tables: tuple[str, ...] = LINE_TABLES + OTHER_TABLES) -> list[str]:
    """Write ``tables`` of ``tables_dir`` to ``out_dir``, line tables without copied
    rows; returns the tables written.  Each table is rebalanced before the write so
    the output has few, evenly sized files."""
    ensure_absent(spark, out_dir)
    written = []
    for name in tables:
        df = read_table(spark, tables_dir, name)
        if name in LINE_TABLES:
            df = distinct_lines(df)
        df.hint("rebalance").write.parquet(table_path(out_dir, name))
        written.append(name)
    return written
