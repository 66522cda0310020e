"""File-system calls through the session's Hadoop configuration.

Used for what needs no Spark job: existence checks, folders, the small marker
files of the chunk protocol, and removing staging folders a job made itself.
Works the same on local disk, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, replacing one that exists."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty if it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def delete(spark: SparkSession, path: str, recursive: bool = False) -> None:
    """Remove a path this library created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, recursive)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    q = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    return bool(fs.rename(p, q))
