"""Streaming intake that releases each landed load once, whole, when its chunks stop coming.

Chunks of a load land over minutes, some much later and some twice. A load is released
when no new chunk has come for a quiet time: its chunks up to that pause go to the raw
table together, and what comes after is a straggler, kept in a table of its own. Time is
that of the deliveries, so a restart or another batch size changes nothing, as long as
files are read in about the order in which they landed.

The state is one small row per chunk, stored batch by batch. A batch writes its rows and
what it releases to a folder of its own and counts once one row is appended to the batch
log, so a batch that failed is simply run again, and one that finished is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge import constants as C
from tableforge.operators.joins import measured_side
from tableforge.schemas import TRANSFER_LISTINGS
from tableforge.sources import tables
from tableforge.sources.landed import read_stream

QUIET = dt.timedelta(hours=1)
BATCHES = "load_batches"
LOG = "_release_log"
LOAD = ("league", "season", "load_id")
LOG_TYPES = T.StructType([T.StructField(c, T.StringType()) for c in ("batch", "path")])
# The tables that each batch adds to.
LANDED, CHUNKS, RELEASES, RAW, STRAGGLERS = "landed", "chunks", "releases", "raw", "stragglers"
TYPES = {
    LANDED: TRANSFER_LISTINGS,
    RAW: TRANSFER_LISTINGS,
    STRAGGLERS: TRANSFER_LISTINGS,
    CHUNKS: "league string, season string, load_id string, chunk_no int, arrived timestamp, path string",
    RELEASES: "league string, season string, load_id string, last timestamp, chunks long, missing long",
}


def _table(spark: SparkSession, store: str, name: str, also: str | None = None) -> DataFrame:
    """The rows that finished batches, and the one in the folder ``also``, added to a table."""
    log = tables.read_log(spark, f"{store}/{LOG}", LOG_TYPES)
    paths = ([] if log is None else [r["path"] for r in log.collect()]) + ([also] if also else [])
    return spark.read.schema(TYPES[name]).parquet(*[f"{p}/{name}" for p in paths]) if paths else spark.createDataFrame([], TYPES[name])


def first_bursts(chunks: DataFrame, quiet: dt.timedelta) -> DataFrame:
    """Per load of ``chunks`` the last arrival before the first pause longer than ``quiet``, the chunks up to it, and ``paused``."""
    pause = int(quiet / dt.timedelta(microseconds=1))
    # One row per chunk of up to a hundred records.
    order = Window.partitionBy(*LOAD).orderBy("arrived", "chunk_no")
    waited = F.unix_micros("arrived") - F.unix_micros(F.lag("arrived").over(order)) > pause
    late = F.max(F.coalesce(waited, F.lit(False))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    early = F.when(~F.col("late"), F.col("chunk_no"))
    return chunks.withColumn("late", late).groupBy(*LOAD).agg(
        F.max(F.when(~F.col("late"), F.col("arrived"))).alias("last"),
        F.count(early).alias("chunks"),
        (F.max(early) + 1 - F.count(F.when(early >= 0, 1))).cast("long").alias("missing"),
        F.max("late").alias("paused"),
    )


def _arrivals(chunks: DataFrame) -> DataFrame:
    """One row per chunk, with its first arrival; a delivery tried again changes nothing."""
    return chunks.groupBy(*LOAD, "chunk_no").agg(F.min("arrived").alias("arrived"))


def _of(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    return rows.join(measured_side(chosen.select(*LOAD, "chunk_no")), [*LOAD, "chunk_no"], "left_semi").select(*TRANSFER_LISTINGS.names)


def take_batch(spark: SparkSession, rows: DataFrame, store: str, batch: str, quiet: dt.timedelta = QUIET, finished: bool = False) -> None:
    """Land ``rows`` and release the loads whose chunks have stopped coming; with ``finished``, all that are left."""
    log = tables.read_log(spark, f"{store}/{LOG}", LOG_TYPES)
    if log is not None and not log.where(F.col("batch") == batch).isEmpty():
        return
    path = tables.new_version_path(store, BATCHES)
    rows.select(*TRANSFER_LISTINGS.names).write.parquet(f"{path}/{LANDED}")
    landed = spark.read.schema(TRANSFER_LISTINGS).parquet(f"{path}/{LANDED}")
    landed.groupBy(*LOAD, "chunk_no").agg(F.min("loaded_at").alias("arrived")).withColumn("path", F.lit(path)).write.parquet(f"{path}/{CHUNKS}")

    deliveries = _table(spark, store, CHUNKS, path)
    released = _table(spark, store, RELEASES)
    waiting = _arrivals(deliveries.join(measured_side(released.select(*LOAD)), list(LOAD), "left_anti"))
    newest = deliveries.agg(F.max("arrived")).first()[0]
    bursts = first_bursts(waiting, quiet)
    over = F.lit(finished) | F.col("paused") | (F.col("last") + F.lit(quiet) < F.lit(newest))
    bursts.where(over).select(*LOAD, "last", "chunks", "missing").write.parquet(f"{path}/{RELEASES}")

    now = measured_side(spark.read.schema(TYPES[RELEASES]).parquet(f"{path}/{RELEASES}"))
    chosen = waiting.join(now, list(LOAD))
    # Only the batches that hold a chunk of a released load are read again.
    held = [r["path"] for r in deliveries.join(now, list(LOAD), "left_semi").select("path").distinct().collect()]
    whole = spark.read.schema(TRANSFER_LISTINGS).parquet(*[f"{p}/{LANDED}" for p in held or [path]])
    records = _of(whole, chosen.where(F.col("arrived") <= F.col("last"))).dropDuplicates([*LOAD, "chunk_no", *C.LISTING_COLUMNS])
    records.write.parquet(f"{path}/{RAW}")
    # Late chunks of loads released now, and chunks new to loads released earlier.
    new = _arrivals(deliveries).join(released, list(LOAD)).where(F.col("arrived") > F.col("last"))
    known = _table(spark, store, CHUNKS).select(*LOAD, "chunk_no").distinct()
    late = _of(whole, chosen.where(F.col("arrived") > F.col("last"))).unionByName(_of(landed, new.join(known, [*LOAD, "chunk_no"], "left_anti")))
    late.write.parquet(f"{path}/{STRAGGLERS}")
    tables.append_log(spark.createDataFrame([(batch, path)], LOG_TYPES), f"{store}/{LOG}")


def start_release_stream(spark: SparkSession, landed_path: str, store: str, quiet: dt.timedelta = QUIET, once: bool = False, interval: str = "1 minute"):
    """Start taking landed listings in; returns the ``StreamingQuery``."""
    stream = read_stream(spark, landed_path, TRANSFER_LISTINGS)
    writer = stream.writeStream.foreachBatch(lambda rows, n: take_batch(spark, rows, store, str(n), quiet))
    writer = writer.option("checkpointLocation", f"{store}/_checkpoints/release")
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start()


def finish(spark: SparkSession, store: str, quiet: dt.timedelta = QUIET) -> None:
    """Release what is still waiting, once nothing more will land."""
    log = tables.read_log(spark, f"{store}/{LOG}", LOG_TYPES)
    batches = 0 if log is None else log.count()
    take_batch(spark, spark.createDataFrame([], TRANSFER_LISTINGS), store, f"after {batches}", quiet, finished=True)


def read_raw(spark: SparkSession, store: str) -> DataFrame:
    """The records of all released loads, each once."""
    return _table(spark, store, RAW)


def read_stragglers(spark: SparkSession, store: str) -> DataFrame:
    """Records that came after their load was released."""
    return _table(spark, store, STRAGGLERS)


def release_report(spark: SparkSession, store: str, quiet: dt.timedelta = QUIET) -> DataFrame:
    """One row per released load: when it was released, its chunks and records, and what was missing or late."""
    releases = _table(spark, store, RELEASES)
    late = _arrivals(_table(spark, store, CHUNKS)).join(releases.select(*LOAD, "last"), list(LOAD))
    late = late.groupBy(*LOAD).agg(F.count_if(F.col("arrived") > F.col("last")).alias("stragglers"))
    records = read_raw(spark, store).groupBy(*LOAD).agg(F.count(F.lit(1)).alias("records"))
    found = releases.join(late, list(LOAD)).join(records, list(LOAD))
    return found.select(*LOAD, (F.col("last") + F.lit(quiet)).alias("released_at"), "chunks", "records", "missing", "stragglers")


def load_release_stream(spark: SparkSession, landed_path: str, store: str, quiet: dt.timedelta = QUIET) -> DataFrame:
    """Drain the landed listings once through the stream and report on every load."""
    start_release_stream(spark, landed_path, store, quiet, once=True).awaitTermination()
    finish(spark, store, quiet)
    return release_report(spark, store, quiet)
