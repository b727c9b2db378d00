"""Writing and publishing tables safely.

Parquet folders cannot be replaced atomically: an ``overwrite`` deletes the old
files before the new ones exist. Published tables are therefore versioned:

* every build writes a new version folder ``<root>/<table>/v-<time>-<id>``;
* publishing appends one row to the pointer log ``<root>/_published`` (one
  small file, so the append is all-or-nothing);
* readers resolve the newest pointer, and a catalog view follows it.

A failed write or a failed check never moves the pointer, so readers keep the
previous version and never see a mix of two. Old versions are kept; removing
them is a retention decision outside these jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTERS = "_published"
POINTER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version_path", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def new_version_path(root: str, table: str) -> str:
    stamp = _now().strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def clustered_by(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with its rows grouped by output folder, ready for a write partitioned by ``partition_by``.

    Written as it comes, every task would open a file in every folder it has
    rows for: tasks times folders small files. The rebalance hint shuffles rows
    by their folder columns, and adaptive execution merges small partitions and
    splits a large one, so each folder gets a few files and a folder holding a
    third of all rows is still written by many tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_version(df: DataFrame, root: str, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new, never-before-used version folder of ``table``; return its path."""
    path = new_version_path(root, table)
    writer = clustered_by(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_log(rows: DataFrame, path: str) -> None:
    """Append a small log frame as one file, so a reader sees all of it or none of it."""
    rows.coalesce(1).write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A log folder's rows, or None when nothing was ever logged there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except Exception as error:  # a folder that does not exist yet
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def _point(spark: SparkSession, root: str, paths: dict[str, str], note: str) -> None:
    at = _now()
    rows = spark.createDataFrame([(name, path, at, note) for name, path in paths.items()], POINTER_SCHEMA)
    append_log(rows, f"{root.rstrip('/')}/{POINTERS}")


def publish(spark: SparkSession, root: str, table: str, version_path: str, note: str = "") -> None:
    """Point readers of ``table`` at ``version_path``."""
    _point(spark, root, {table: version_path}, note)


def publish_parts(spark: SparkSession, root: str, table: str, parts: dict[str, str], note: str = "") -> None:
    """Point readers of the named ``parts`` of ``table`` at new paths, all at once; other parts stay."""
    _point(spark, root, {f"{table}/{part}": path for part, path in parts.items()}, note)


def current_parts(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The path that readers see of each published part of ``table``."""
    log = read_log(spark, f"{root.rstrip('/')}/{POINTERS}", POINTER_SCHEMA)
    if log is None:
        return {}
    own = log.where(F.col("table_name").startswith(f"{table}/"))
    newest = own.groupBy("table_name").agg(F.max(F.struct("published_at", "version_path")).alias("p"))
    return {r["table_name"].removeprefix(f"{table}/"): r["p"]["version_path"] for r in newest.collect()}


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """The version path readers of ``table`` see, or None when it was never published."""
    log = read_log(spark, f"{root.rstrip('/')}/{POINTERS}", POINTER_SCHEMA)
    if log is None:
        return None
    newest = (
        log.where(F.col("table_name") == table)
        .agg(F.max(F.struct("published_at", "version_path")).alias("p"))
        .first()["p"]
    )
    return None if newest is None else newest["version_path"]


def read_current(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame | None:
    path = current_version(spark, root, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` when absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def point_view(spark: SparkSession, qualified_name: str, version_path: str) -> None:
    """Make the catalog name ``db.table`` read ``version_path``; the switch is one catalog update."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS SELECT * FROM parquet.`{version_path}`")


def replace_load(spark: SparkSession, df: DataFrame, root: str, database: str, table: str) -> str:
    """Replace every row of ``database.table`` with ``df``, creating the database when absent.

    The rows go to a new version; only after the write succeeds do the pointer
    and the catalog view move to it.
    """
    ensure_database(spark, database, f"{root.rstrip('/')}/{database}.db")
    path = write_version(df, root, f"{database}.{table}")
    publish(spark, root, f"{database}.{table}", path, note="replace")
    point_view(spark, f"`{database}`.`{table}`", path)
    return path


def table_scan(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A stored table by qualified name, whole or projected to ``columns`` in that order.

    Unknown tables and columns raise an analysis error.
    """
    df = spark.table(name)
    return df.select(*columns) if columns else df


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` under ``path``; leave all others untouched."""
    (
        clustered_by(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# The subfolder that holds the files of a chunked write.
CHUNKS = "chunks"


def write_chunked(df: DataFrame, path: str, chunk_size: int) -> bool:
    """Write ``df`` as Parquet files of 1..``chunk_size`` rows each; no rows, no files.

    ``maxRecordsPerFile`` rolls a task's output to a new file after
    ``chunk_size`` rows, so each task leaves at most one short file. Small
    chunks make writing files the bulk of the work, so the rows are first dealt
    evenly over at least as many tasks as the cluster has cores. The files lie in
    one subfolder: a partitioned write opens a file only for a row, where a plain
    one leaves an empty file for an empty first task. Returns whether anything
    was written.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    if df.isEmpty():
        return False
    cores = df.sparkSession.sparkContext.defaultParallelism
    dealt = df.repartition(max(cores, df.rdd.getNumPartitions())).withColumn(CHUNKS, F.lit("all"))
    dealt.write.mode("errorifexists").option("maxRecordsPerFile", chunk_size).partitionBy(CHUNKS).parquet(path)
    return True


def read_back(spark: SparkSession, path: str, schema: T.StructType, written: bool) -> DataFrame:
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{CHUNKS}=all")


def typed_load(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Force ``declared`` columns to their types; other columns keep theirs.

    A value that cannot be converted raises an error (whatever the session's
    ANSI setting) instead of silently becoming NULL; NULL stays NULL.
    """
    out = {}
    for name, dtype in declared.items():
        col = F.col(name)
        bad = col.isNotNull() & col.try_cast(dtype).isNull()
        message = F.concat(F.lit(f"cannot convert {name} to {dtype}: "), col.cast("string"))
        out[name] = F.when(bad, F.raise_error(message).cast(dtype)).otherwise(col.cast(dtype))
    return df.withColumns(out)
