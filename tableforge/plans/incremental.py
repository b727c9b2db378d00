"""The classified analysis table, kept current from daily batches of captured changes.

A batch is all changes captured on one UTC date. Batches apply in date order, and after
each the table holds, for every player, the change with the greatest (lsn, change_id)
captured so far. Only the stored state and the changes of unfinished dates are read, so
the work of a run follows the new changes and the number of players, not the whole log.

Each run writes one folder. Its rows marked ``latest`` are the state after its last batch,
deletes included, since an older change may still arrive; the others are what its batches
replaced. One file appended to the batch log then makes the run count. A run that fails
earlier leaves the table as it was and is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.dates import as_date, date_literal, utc_date, utc_timestamp_literal
from tableforge.operators.changelog import ORDER
from tableforge.plans.analysis import classify
from tableforge.schemas import AFTER_IMAGE_COLUMNS
from tableforge.sources import tables

TABLE = "incremental_analysis"
BATCH_LOG = "_batch_log"
COUNTS = ("inserted", "updated", "deleted", "unchanged")
REPORT_COLUMNS = ("batch_date", "changes", *COUNTS, "listings")


def _log(spark: SparkSession, store: str) -> DataFrame | None:
    return tables.read_log(spark, f"{store}/{BATCH_LOG}")


def _newest(log: DataFrame | None):
    """The log row of the last finished batch, or None."""
    return None if log is None else log.agg(F.max(F.struct("batch_date", "listings", "version_path", "as_of")).alias("b")).first()["b"]


def _effect(before: Column, wins: Column) -> Column:
    """What a player's newest change of a batch does to the table."""
    was, now = F.coalesce(before["op"] != "d", F.lit(False)), F.col("op") != "d"
    named = F.when(wins & now & ~was, "inserted").when(wins & now, "updated").when(wins & was, "deleted")
    return named.otherwise("unchanged")


def applied(daily: DataFrame, state: DataFrame | None) -> DataFrame:
    """The newest change per player and batch beside the stored state, with each one's ``effect`` and whether it is ``latest``.

    Rows of the stored state have no effect. A player has at most one row per date, so the
    windows stay small even where one player has a large share of all changes.
    """
    rows = daily.withColumn("_stored", F.lit(False))
    if state is not None:
        rows = state.select(daily.columns).withColumn("_stored", F.lit(True)).unionByName(rows)
    key = F.struct(*ORDER, "op")
    player = Window.partitionBy("player_id")
    earlier = player.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("_before", F.max(key).over(earlier)).withColumn("_newest", F.max(key).over(player))
    wins = F.col("_before").isNull() | (key > F.col("_before"))
    effect = F.when(~F.col("_stored"), _effect(F.col("_before"), wins))
    # A change delivered again on a later date equals the newest one, but does not win.
    latest = (key == F.col("_newest")) & wins
    return seen.select(*daily.columns, effect.alias("effect"), latest.alias("latest"))


def apply_batches(
    spark: SparkSession,
    changes: DataFrame,
    store: str,
    as_of: dt.date | str = C.DEFAULT_AS_OF,
    before: dt.date | str | None = None,
) -> DataFrame:
    """Apply all unfinished batches of ``changes`` to the table in ``store``; return one row per finished batch.

    A date counts as finished once its batch ran, so all its changes must have landed:
    pass today's date as ``before`` to leave out the day still being captured. Finished
    dates are not read again. The table keeps the evaluation date it began with; another
    ``as_of`` raises an error, since it would call for a full rebuild.
    """
    log = _log(spark, store)
    last = _newest(log)
    if last is not None:
        if last["as_of"] != as_date(as_of):
            raise ValueError(f"the table is classified at {last['as_of']}, not {as_of}")
        changes = changes.where(F.col("captured_at") >= utc_timestamp_literal(str(last["batch_date"] + dt.timedelta(days=1))))
    if before is not None:
        changes = changes.where(F.col("captured_at") < utc_timestamp_literal(str(before)))
    if not changes.isEmpty():
        dated = changes.withColumn("batch_date", utc_date(F.col("captured_at")))
        newest = dated.groupBy("player_id", "batch_date").agg(F.max(F.struct(*ORDER, "op", *AFTER_IMAGE_COLUMNS)).alias("c"))
        daily = newest.select("player_id", "batch_date", "c.*")
        state = None if last is None else _state(spark, last["version_path"])
        version = tables.write_version(classify(applied(daily, state), as_of), store, TABLE)
        report = _report(dated, spark.read.parquet(version), last["listings"] if last is not None else 0)
        logged = report.withColumns({"version_path": F.lit(version), "as_of": date_literal(as_of)})
        tables.append_log(logged, f"{store}/{BATCH_LOG}")
    return read_report(spark, store)


def _report(dated: DataFrame, run: DataFrame, listings: int) -> DataFrame:
    """One row per batch of a run that began with ``listings`` listings."""
    distinct = dated.select("batch_date", "change_id").distinct().groupBy("batch_date").agg(F.count(F.lit(1)).alias("changes"))
    effects = run.where(F.col("effect").isNotNull()).groupBy("batch_date").agg(*[F.count_if(F.col("effect") == c).alias(c) for c in COUNTS])
    # One row per date: the running total needs no more than one small task.
    total = F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("batch_date"))
    return effects.join(distinct, "batch_date").withColumn("listings", F.lit(listings) + total).select(*REPORT_COLUMNS)


def _state(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.parquet(version).where("latest")


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """What each finished batch did."""
    log = _log(spark, store)
    if log is None:
        types = ["date"] + ["long"] * (len(REPORT_COLUMNS) - 1)
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(REPORT_COLUMNS, types, strict=True)))
    return log.select(*REPORT_COLUMNS)


def read_analysis(spark: SparkSession, store: str, after: dt.date | str | None = None) -> DataFrame:
    """The classified listings after the last finished batch, or as they were after the batches up to the date ``after``."""
    log = _log(spark, store)
    last = _newest(log)
    if last is None:
        raise ValueError(f"no batch has been applied in {store}")
    if after is None:
        rows = _state(spark, last["version_path"])
    else:
        runs = log.select("version_path").distinct().collect()
        new = spark.read.parquet(*[r["version_path"] for r in runs]).where(F.col("effect").isNotNull() & (F.col("batch_date") <= date_literal(after)))
        rows = new.groupBy("player_id").agg(F.max(F.struct(*ORDER, "op", *C.ANALYSIS_COLUMNS)).alias("c")).select("player_id", "c.*")
    return rows.where(F.col("op") != "d").select("player_id", *C.ANALYSIS_COLUMNS)
