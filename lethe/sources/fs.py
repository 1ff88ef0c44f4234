"""File-system calls on the cluster's storage (HDFS, object stores, local), through the Hadoop
FileSystem that Spark already holds: listing, existence checks, empty marker files and deletion
of folders that this package wrote."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def first_line(spark: SparkSession, path: str, most_bytes: int = 1 << 20) -> str:
    """The first line of a text file, without reading on."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        line = jvm.org.apache.hadoop.io.Text()
        jvm.org.apache.hadoop.util.LineReader(stream).readLine(line, most_bytes, most_bytes)
        return line.toString()
    finally:
        stream.close()


def mark(spark: SparkSession, path: str) -> None:
    """Make an empty file, with the folders above it; one that exists stays."""
    fs, p = _fs_and_path(spark, path)
    fs.createNewFile(p)


def delete_tree(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
