"""Running user code across the cluster: row functions, group reducers, side data and
external programs.

User functions see plain Python values.  Rows travel to them in Arrow batches
(``mapInArrow``), so NULL is None and integers stay exact; a group reducer walks key-sorted runs of its task's rows, so no
group has to fit in memory at once, and an optional combiner shrinks every group
inside each task before the shuffle.
"""

import itertools
import uuid
from typing import Any, Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Most rows of side data that are shipped to every task.
MAX_SIDE_ROWS = 1_000_000

RowFn = Callable[[dict, Any], Iterable[tuple]]


def _schema_of(df: DataFrame, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return df.sparkSession.createDataFrame([], schema).schema


def flat_map(df: DataFrame, fn: RowFn, schema: StructType | str,
             setup: Callable[[], Any] | None = None) -> DataFrame:
    """Apply ``fn(row, side)`` to every row; each call yields zero or more tuples of
    ``schema``.

    ``setup()`` runs once per task before its first row (load a lookup list, open a
    model); its result is passed to every call as ``side``.
    """
    out_schema = _schema_of(df, schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = setup() if setup is not None else None
        for batch in batches:
            yield _batch([t for rec in batch.to_pylist() for t in fn(rec, side)], arrow_schema)

    return df.mapInArrow(run, out_schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _sorted_runs(keys: list[str], fn, schema: StructType, flush_rows: int = 10000):
    """Per task: feed each run of equal keys (rows arrive sorted by key) to ``fn``."""
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for b in batches for r in b.to_pylist())
        out: list[tuple] = []
        for key, rows in itertools.groupby(records, key=lambda r: tuple(r[k] for k in keys)):
            out.extend(fn(key, rows))
            if len(out) >= flush_rows:
                yield _batch(out, arrow_schema)
                out = []
        if out:
            yield _batch(out, arrow_schema)
    return run


def reduce_groups(df: DataFrame, key: str | list[str],
                  fn: Callable[[tuple, Iterator[dict]], Iterable[tuple]],
                  schema: StructType | str,
                  combine: Callable[[tuple, Iterator[dict]], Iterable[tuple]] | None = None,
                  combine_schema: StructType | str | None = None,
                  order: list[str] | None = None) -> DataFrame:
    """Apply ``fn(key, rows)`` to every key group; it yields zero or more output tuples.

    Rows are hash-partitioned by key and sorted within each task, and one Python call
    per task walks the sorted runs: ``rows`` is a lazy iterator, so a group is streamed,
    never held in memory.  ``combine`` (same signature, output in ``combine_schema``,
    which must keep the key columns) first runs on each task's sorted input before the
    shuffle, like a combiner, so a key holding a large share of all rows arrives as
    one pre-reduced row per task.  With ``order`` the rows of a group come in ascending
    order of those columns (NULL first), also by the shuffle's sort, not in memory.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if combine is not None:
        cschema = _schema_of(df, combine_schema or df.schema)
        df = df.sortWithinPartitions(*keys).mapInArrow(
            _sorted_runs(keys, combine, cschema), cschema)
    out_schema = _schema_of(df, schema)
    # By a hash of the keys: a plain repartition by keys is dropped after a join on them,
    # whose partitions adaptive execution may then split.
    return (df.repartition(F.xxhash64(*keys)).sortWithinPartitions(*keys, *(order or []))
            .mapInArrow(_sorted_runs(keys, fn, out_schema), out_schema))


def broadcast_side(spark: SparkSession, df: DataFrame, column: str,
                   max_rows: int = MAX_SIDE_ROWS):
    """Ship one column of a small table to every executor as a frozenset.

    The size is checked first: more than ``max_rows`` rows raises instead of pulling
    an unbounded table through the driver.
    """
    rows = df.select(column).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"side data has more than {max_rows} rows; join it instead")
    return spark.sparkContext.broadcast(frozenset(r[0] for r in rows))


def flat_map_with_side(df: DataFrame, side: DataFrame, key: str, fn: RowFn,
                       schema: StructType | str) -> DataFrame:
    """Apply ``fn(row, entries)`` to every row of ``df``, with the rows of ``side`` that
    share its ``key`` as a list of dicts (empty without a match, or where the key is NULL).

    Rows and side data are brought together by a join, so the side data may be of any
    size; only the entries of one key have to fit into memory.
    """
    entries = side.groupBy(key).agg(F.collect_list(F.struct(*side.columns)).alias("__entries"))

    def call(row: dict, _) -> Iterable[tuple]:
        return fn(row, row.pop("__entries") or [])

    return flat_map(df.join(entries, key, "left"), call, schema)


def pipe_rows(df: DataFrame, command: str, schema: str,
              key: str | None = None, distribute: bool = True,
              files: Iterable[str] = (), null: str = "\u0001") -> DataFrame:
    """Stream rows through an external program as tab-separated lines.

    Each task starts ``command``, writes its rows to the program's stdin (fields
    joined by tabs) and reads tab-separated output rows of ``schema`` from stdout.
    With ``key``, rows are first hash-distributed by that column and sorted by it
    within each task, so a reducer program sees all lines of a key together and in
    order.  ``distribute=False`` only sorts each task's rows by ``key``: running a
    reducer that way is a combiner, which shrinks every key to one line per task before
    the shuffle.  A non-zero exit status fails the task.

    NULL is written as the single character ``null`` and read back from it, so every
    other text, ``\\N`` included, passes unchanged; choose one that no field consists of.  ``files`` are shipped to all workers;
    ``command`` calls them by their bare names.
    """
    for path in files:
        df.sparkSession.sparkContext.addFile(path)
    view = f"pipe_input_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    if key is None:
        source = view
    elif distribute:
        source = f"(SELECT * FROM {view} DISTRIBUTE BY xxhash64(`{key}`) SORT BY `{key}`)"
    else:
        source = f"(SELECT * FROM {view} SORT BY `{key}`)"
    cols = ", ".join(f"`{c}`" for c in df.columns)
    quoted = command.replace("'", "\\'")
    row_format = (r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\t' NULL DEFINED AS "
                  rf"'\u{ord(null):04x}'")
    return df.sparkSession.sql(
        f"SELECT TRANSFORM({cols}) {row_format} USING '{quoted}' AS ({schema}) {row_format} "
        f"FROM {source} AS piped")
