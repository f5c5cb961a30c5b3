"""SequenceFile sink and source for ``(Text, LongWritable)`` pairs.

Values are written as true 64-bit ``LongWritable`` whatever their size.  The pairs are
serialised inside the JVM with Spark SQL expressions (``Text`` is a variable-length
byte count followed by UTF-8 bytes, ``LongWritable`` eight big-endian bytes) and
handed to Hadoop's ``SequenceFileAsBinaryOutputFormat``, which writes raw records
under the declared key and value classes.  Any Hadoop reader sees ordinary
``Text``/``LongWritable`` files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "org.apache.hadoop.io.Text"
LONG = "org.apache.hadoop.io.LongWritable"
BYTES = "org.apache.hadoop.io.BytesWritable"
BINARY_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"


def _vint(n: Column) -> Column:
    """Hadoop ``WritableUtils.writeVInt`` encoding of a non-negative int, as binary."""
    nbytes = (F.when(n < 256, 1).when(n < 65536, 2).when(n < 16777216, 3).otherwise(4))
    long_form = F.concat(F.hex(F.lit(144) - nbytes), F.lpad(F.hex(n), nbytes * 2, "0"))
    return F.unhex(F.when(n <= 127, F.lpad(F.hex(n), 2, "0")).otherwise(long_form))


def text_bytes(c: Column) -> Column:
    """Serialised ``Text`` of a string column."""
    utf8 = F.encode(c, "UTF-8")
    return F.concat(_vint(F.octet_length(utf8)), utf8)


def long_bytes(c: Column) -> Column:
    """Serialised ``LongWritable`` (8 bytes, big-endian, two's complement)."""
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def write_sequence(df: DataFrame, path: str, key: str = "word", value: str = "cnt") -> None:
    """Write ``(key, value)`` rows as a SequenceFile folder (fails if it exists)."""
    raw = df.select(text_bytes(F.col(key)).alias("k"), long_bytes(F.col(value)).alias("v"))
    conf = {
        "mapreduce.output.seqbinaryoutputformat.key.class": TEXT,
        "mapreduce.output.seqbinaryoutputformat.value.class": LONG,
    }
    (raw.rdd.map(lambda r: (r[0], r[1]))
     .saveAsNewAPIHadoopFile(path, BINARY_OUTPUT, keyClass=BYTES, valueClass=BYTES, conf=conf))


def read_sequence(spark: SparkSession, path: str, key: str = "word",
                  value: str = "cnt") -> DataFrame:
    """Read ``(Text, LongWritable)`` SequenceFiles into ``(key STRING, value BIGINT)``."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, LONG)
    # The Hadoop reader already yields (str, int) pairs of the declared types.
    return spark.createDataFrame(rdd, f"`{key}` STRING, `{value}` BIGINT", verifySchema=False)
