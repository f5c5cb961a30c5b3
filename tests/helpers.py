"""Comparison of Spark results with expected rows."""

import datetime as dt
import math
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def _plain(v):
    if v is None:
        return None
    if v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(
            dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_pandas(df: pd.DataFrame, date_cols=()) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        row = []
        for name, v in zip(df.columns, rec):
            v = _plain(v)
            if name in date_cols and isinstance(v, dt.datetime):
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False,
              rel: float = 1e-9) -> None:
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    for i, (a, b) in enumerate(zip(got, expected)):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (i, a, b)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (i, a, b)
            else:
                assert x == y, (i, a, b)


LINE_COLUMNS = ("file_path", "file_mtime", "line_offset", "line")


def write_line_table(folder: str, name: str, rows: list[tuple]) -> None:
    """Write a line table from ``(file_path, mtime, offset, line)`` rows; the first
    column is named ``list_path`` and the last ``entry`` for ``stop_lines``."""
    cols = list(LINE_COLUMNS)
    if name == "stop_lines":
        cols = ["list_path", "file_mtime", "line_offset", "entry"]
    table = pa.table({
        cols[0]: pa.array([r[0] for r in rows], pa.string()),
        cols[1]: pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
        cols[2]: pa.array([r[2] for r in rows], pa.int64()),
        cols[3]: pa.array([r[3] for r in rows], pa.string()),
    })
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def lines_of(path: str, texts: list[str], mtime: dt.datetime | None = None) -> list[tuple]:
    """Rows of one file: byte offsets follow the UTF-8 lengths plus one LF each."""
    mtime = mtime or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows, offset = [], 0
    for t in texts:
        rows.append((path, mtime, offset, t))
        offset += len(t.encode("utf-8")) + 1
    return rows
