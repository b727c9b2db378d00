"""Tables written in ranges of a column, with the least and greatest value of each file.

Parquet keeps such values inside every file, so a reader must open all files to use them.
Here they lie in one small table beside the data: a lookup names the few files that can
hold its rows, and no other file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.session import shuffle_partitions
from tableforge.sources import tables

ROWS, FILES = "rows", "files"


def write_ranged(df: DataFrame, root: str, table: str, by: str, spread: str, files: int | None = None) -> str:
    """Write ``df`` as a new version of about ``files`` files, each a range of (``by``, ``spread``); return its path.

    A value of ``by`` that many rows share is spread over several files by ``spread``.
    """
    path = tables.new_version_path(root, table)
    files = files or shuffle_partitions(df.sparkSession)
    df.repartitionByRange(files, by, spread).sortWithinPartitions(by, spread).write.parquet(f"{path}/{ROWS}")
    written = df.sparkSession.read.schema(df.schema).parquet(f"{path}/{ROWS}").select(by, F.col("_metadata.file_path").alias("file"))
    bounds = written.groupBy("file").agg(F.min(by).alias("least"), F.max(by).alias("greatest"), F.count(F.lit(1)).alias("n"))
    bounds.coalesce(1).write.parquet(f"{path}/{FILES}")
    return path


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{ROWS}")


def read_matching(spark: SparkSession, path: str, by: str, value) -> DataFrame:
    """The rows whose column ``by``, the one the table was written by, equals ``value``; only files that can hold them are read."""
    held = F.lit(value).between(F.col("least"), F.col("greatest"))
    files = [r["file"] for r in spark.read.parquet(f"{path}/{FILES}").where(held).select("file").collect()]
    schema = read_rows(spark, path).schema
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return rows.where(F.col(by) == F.lit(value))
