"""Lasting player ids: a stored registry that numbers each player once.

A player is a cleaned name and a year of birth. Exports are handled in the order in which
they finished landing; those not handled yet are all numbered in one pass, since a
player's place depends only on the first export that names them and the first row there.
The registry and the log of handled exports only grow: ids once given never change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.text import clean_name
from tableforge.operators.exports import EXPORT_KEYS
from tableforge.operators.joins import measured_side
from tableforge.session import shuffle_partitions
from tableforge.sources import tables

PLAYERS = "player_registry"
SIGHTINGS = "player_sightings"
HANDLED = "_registered_exports"
PLAYER = ("player_name", "born")


def _same_player(a: str, b: str) -> Column:
    return F.col(f"{a}.player_name").eqNullSafe(F.col(f"{b}.player_name")) & F.col(f"{a}.born").eqNullSafe(F.col(f"{b}.born"))


def _counted(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """The rows of ``table`` that finished runs wrote, or None before the first one."""
    done = tables.read_log(spark, f"{store}/{HANDLED}")
    return None if done is None else spark.read.parquet(f"{store}/{table}").join(F.broadcast(done.select("run").distinct()), "run", "left_semi")


def _numbered(new: DataFrame, after: int) -> DataFrame:
    """``new`` players with ``number`` from ``after`` + 1 on, by the place of their export, then by row.

    Rows of one export are numbered in ranges of row_id, so the first export, which brings
    in most players, is not sorted by one task.
    """
    ranges = 4 * shuffle_partitions(new.sparkSession)
    low, high = new.agg(F.min("row_id"), F.max("row_id")).first()
    width = max(1, ((high or 0) - (low or 0)) // ranges + 1)
    parted = new.withColumn("part", F.expr(f"(row_id - ({low or 0})) div {width}"))
    sizes = parted.groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
    # One row per export and range.
    earlier = Window.orderBy("place", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("place", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("place", "part").orderBy("row_id", "player_name", "born"))
    placed = parted.withColumn("within", within).join(measured_side(offsets), ["place", "part"])
    return placed.withColumn("number", F.lit(after) + F.col("offset") + F.col("within"))


def register(spark: SparkSession, exports: DataFrame, store: str) -> None:
    """Add the players of all exports that the registry in ``store`` has not handled yet.

    Pass complete exports: each is handled once. The registry, the sightings (which
    export names which player) and the log of handled exports are appended in this order,
    and rows of the first two count only once the run is in the log.
    """
    done = tables.read_log(spark, f"{store}/{HANDLED}")
    landed = exports.groupBy(*EXPORT_KEYS).agg(F.min("export_started_at").alias("started_at"), F.max("landed_at").alias("completed_at"))
    if done is not None:
        landed = landed.join(done, list(EXPORT_KEYS), "left_anti")
    # One row per export.
    order = Window.orderBy("completed_at", "started_at", "export_id", "league", "season")
    landed = landed.withColumn("place", F.row_number().over(order)).checkpoint(eager=True)
    if landed.isEmpty():
        return
    run = uuid.uuid4().hex
    keys = [*EXPORT_KEYS, "place"]
    # Names are cleaned once per spelling, export and year of birth.
    spelled = exports.join(measured_side(landed.select(*keys)), list(EXPORT_KEYS)).groupBy(*keys, "player", "born").agg(F.min("row_id").alias("row_id"))
    named = spelled.withColumn("player_name", clean_name("player")).groupBy(*keys, *PLAYER).agg(F.min("row_id").alias("row_id")).checkpoint(eager=True)
    first = named.groupBy(*PLAYER).agg(F.min(F.struct("place", "row_id", "export_id")).alias("f")).select(*PLAYER, "f.*")
    known, last = _counted(spark, store, PLAYERS), 0
    if known is not None:
        last = known.agg(F.max("number")).first()[0] or 0
        first = first.alias("a").join(known.alias("b"), _same_player("a", "b"), "left_anti")
    new = _numbered(first.checkpoint(eager=True), last)
    new.select("number", *PLAYER, F.col("export_id").alias("first_export_id"), F.lit(run).alias("run")).write.mode("append").parquet(f"{store}/{PLAYERS}")
    named.groupBy(*PLAYER).agg(F.count(F.lit(1)).alias("exports")).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{store}/{SIGHTINGS}")
    tables.append_log(landed.select(*EXPORT_KEYS, F.lit(run).alias("run")), f"{store}/{HANDLED}")


def read_registry(spark: SparkSession, store: str) -> DataFrame:
    """Every registered player with the id, the export that brought the player in, and how many exports name the player."""
    players = _counted(spark, store, PLAYERS)
    if players is None:
        return spark.createDataFrame([], "player_id string, player_name string, born long, first_export_id string, exports long")
    named = _counted(spark, store, SIGHTINGS).groupBy(*PLAYER).agg(F.sum("exports").alias("exports"))
    # Numbers beyond the usual digits keep all of theirs.
    digits = F.col("number").cast("string")
    padded = F.when(F.length(digits) < C.ID_DIGITS, F.lpad(digits, C.ID_DIGITS, "0")).otherwise(digits)
    met = players.alias("a").join(named.alias("b"), _same_player("a", "b"))
    return met.select(F.concat(F.lit(C.ID_PREFIX), padded).alias("player_id"), "a.player_name", "a.born", "first_export_id", "exports")
