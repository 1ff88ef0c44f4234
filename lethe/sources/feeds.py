"""Reading landing feeds.

Feeds arrive either as Parquet tables (one folder or file per feed) or as CSV folders as the
upstream export writes them. Historical feeds are bound to a fixed schema by position; daily
feeds stay all-text, named by their header, and are parsed later by the daily operators.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.timeparse import parse_event_time
from lethe.specs import FeedSpec


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """A landing feed stored as Parquet under ``feed_dir``."""
    return spark.read.parquet(feed_path(feed_dir, name))


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Take the first ``len(schema)`` columns of ``df`` by position, renamed and cast to the schema.

    Header names are ignored, as a fixed-schema CSV read ignores them; missing trailing columns
    become NULL.
    """
    cols = []
    for i, f in enumerate(schema.fields):
        if i < len(df.columns):
            cols.append(F.col(f"`{df.columns[i]}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


def read_historical(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """A historical Parquet feed bound to the spec's fixed schema."""
    return bind_by_position(read_feed(spark, feed_dir, spec.feed), spec.schema)


def _csv(spark: SparkSession, columns: list[str], paths: str | list[str], escape: str) -> DataFrame:
    """CSV files with a header and quoted line breaks, read as text by position. Short rows are
    padded with NULL and surplus fields dropped. A file with quoted line breaks is read by one
    task, so a folder of many files gives the parallelism."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(
        header=True, multiLine=True, escape=escape, recursiveFileLookup=True).csv(paths)


def csv_typed_scan(spark: SparkSession, path: str, schema: T.StructType, escape: str = "\\") -> DataFrame:
    """A folder of CSV files bound to a fixed schema by position, whatever their headers say.

    Empty fields, quoted or not, become NULL, and so do times that do not parse. ``escape`` is the
    character before a quote inside a quoted value; ``'"'`` reads doubled quotes."""
    values = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema.fields}
    return _csv(spark, schema.names, path, escape).select([
        (parse_event_time(values[f.name]) if isinstance(f.dataType, T.TimestampNTZType)
         else values[f.name].cast(f.dataType)).alias(f.name) for f in schema.fields])


def file_name(root: str) -> Column:
    """The path of a row's file below the folder ``root``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring_index(path, urlsplit(root).path.rstrip("/") + "/", -1)


def csv_header_scan(
    spark: SparkSession, root: str, files: list[str], header: list[str], columns: list[str], escape: str = "\\"
) -> DataFrame:
    """CSV files below ``root`` that share one header: the wanted ``columns`` as text, found by
    name, with empty fields as NULL. ``source_file`` and ``landed_at`` name each row's file and
    its modification time."""
    positions = [f"_{i}" for i in range(len(header))]
    rows = _csv(spark, positions, [f"{root.rstrip('/')}/{f}" for f in files], escape)
    return rows.select(
        *[F.nullif(F.col(positions[header.index(c)]), F.lit("")).alias(c) for c in columns],
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        file_name(root).alias("source_file"))


# Writer options that make a CSV round trip exact: keep surrounding spaces and microseconds.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "escape": '"',
}


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write a feed as a CSV folder that ``csv_typed_scan(..., escape='"')`` reads back exactly."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
