"""Committed output folders on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as its object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = file_system(spark, path)
    return bool(fs.exists(target))


def committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the ``<prefix>=<number>`` subfolders whose write job committed (they hold
    the writer's ``_SUCCESS`` marker), in order."""
    fs, root = file_system(spark, folder)
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix + "=")
                  and path_exists(spark, f"{folder}/{n}/_SUCCESS"))
