"""Streaming upsert of the current listing state from the change log.

Each micro-batch is reduced to the newest change per player (a partial
aggregate), then merged with the stored state: for every player the change
with the greater (lsn, change_id) wins, so late or repeated changes never
overwrite newer state and replaying a batch changes nothing. Deletes stay in
the stored state as tombstones carrying their lsn, so an older change arriving
later cannot revive the listing; readers see only live rows.

Parquet has no MERGE, so the state is split into parts by a hash of the player,
and each batch writes new versions of the parts it has changes for and publishes
them together (see :mod:`tableforge.sources.tables`); the other parts stay as they
are. The file-stream checkpoint records which files are done. A batch that fails
before publishing is simply replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.sources.landed import read_stream
from tableforge.schemas import AFTER_IMAGE_COLUMNS, LISTING_CHANGES
from tableforge.sources import tables

STATE_TABLE = "listing_state"
# Parts of the stored state. A store keeps the number it began with.
STATE_PARTS = 64
STATE_FIELDS = ("lsn", "change_id", "op", "changed_at", *AFTER_IMAGE_COLUMNS)


def newest_per_player(changes: DataFrame) -> DataFrame:
    """``(player_id, s)`` with ``s`` the struct of the player's greatest (lsn, change_id) change."""
    return changes.groupBy("player_id").agg(F.max(F.struct(*STATE_FIELDS)).alias("s"))


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The state after applying ``changes``; ties and replays resolve to the same row."""
    incoming = newest_per_player(changes)
    if state is None:
        return incoming
    both = state.unionByName(incoming)
    return both.groupBy("player_id").agg(F.max("s").alias("s"))


def live_rows(state: DataFrame) -> DataFrame:
    """Readable current-state rows: tombstones removed, after-image, changed_at and lsn."""
    return state.where(F.col("s.op") != "d").select(
        "player_id", *[F.col(f"s.{c}").alias(c) for c in (*AFTER_IMAGE_COLUMNS, "changed_at", "lsn")]
    )


def _part() -> Column:
    return F.pmod(F.xxhash64("player_id"), F.lit(STATE_PARTS)).cast("int")


def start_state_stream(spark: SparkSession, changes_path: str, store: str, once: bool = False, interval: str = "1 minute"):
    """Start merging change files into the stored state; returns the ``StreamingQuery``."""

    def merge(batch: DataFrame, _batch_id: int) -> None:
        touched = {r["part"] for r in batch.select(_part().alias("part")).distinct().collect()}
        if not touched:
            return
        stored = tables.current_parts(spark, store, STATE_TABLE)
        paths = [path for part, path in stored.items() if int(part) in touched]
        merged = merge_changes(spark.read.parquet(*paths) if paths else None, batch)
        version = tables.write_version(merged.withColumn("part", _part()), store, STATE_TABLE, ["part"])
        tables.publish_parts(spark, store, STATE_TABLE, {str(p): f"{version}/part={p}" for p in touched}, note="merge")

    stream = read_stream(spark, changes_path, LISTING_CHANGES)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{store}/_checkpoints/state")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def read_state(spark: SparkSession, store: str) -> DataFrame:
    paths = tables.current_parts(spark, store, STATE_TABLE).values()
    if not paths:
        empty = spark.createDataFrame([], LISTING_CHANGES)
        return live_rows(newest_per_player(empty))
    return live_rows(spark.read.parquet(*paths))


def listing_current_state_stream(spark: SparkSession, changes_path: str, store: str) -> DataFrame:
    """Drain the change log once through the stream and return the live current state."""
    query = start_state_stream(spark, changes_path, store, once=True)
    query.awaitTermination()
    return read_state(spark, store)
