"""Scans of landed data with declared schemas.

A landed table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files). The schema is always given, so Spark reads only the columns a plan
uses and pushes filters, nested ones included, into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.schemas import LANDED, PLAYER_STATS


def landed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(landed_path(data_dir, name))


def read_as_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with the schema its files have, for checks and conversions."""
    return spark.read.parquet(landed_path(data_dir, name))


def season_stats_scan(spark: SparkSession, path: str, league: str, season: str) -> DataFrame:
    """Landed nested season statistics of one league and one season.

    League and season are compared exactly as text (``0910`` keeps its zero).
    Every row is kept, repeats included; nothing is cast or cleaned. A league or
    season that does not occur gives no rows. The equality filters reach the
    Parquet reader as nested pushed filters, and a layout partitioned by league
    and season is pruned by them.
    """
    stats = spark.read.schema(PLAYER_STATS).parquet(path)
    return stats.where((F.col("key.league") == F.lit(league)) & (F.col("key.season") == F.lit(season)))


def read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file stream over a landed table that is a folder of files or a single file.

    Spark's file stream source watches folders; a single landed file is watched
    through its folder with a file-name filter. Only the file listing reaches
    the driver.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    reader = spark.readStream.schema(schema)
    if single:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
