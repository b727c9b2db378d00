"""Operators over landed season statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_season_stats(stats: DataFrame) -> DataFrame:
    """One row per (league, season, team, player) key: its most recent fetch.

    ``max(struct(fetched_at, ...))`` per key is a partial aggregate, so re-fetches
    are reduced on the map side. Equal fetch times are broken by the remaining
    values, which keeps the choice deterministic.
    """
    rest = [c for c in stats.columns if c not in ("key", "fetched_at")]
    latest = stats.groupBy("key").agg(F.max(F.struct("fetched_at", *rest)).alias("_latest"))
    return latest.select(*[F.col("key") if c == "key" else F.col(f"_latest.{c}").alias(c) for c in stats.columns])


def season_stats_rollup(stats: DataFrame) -> DataFrame:
    """Per (league, season, team): players and season totals from the latest fetch per player.

    Equal fetch times are broken as in :func:`latest_season_stats`, whose leading
    differences lie in ``playing_time``; only the groups that are summed are read.
    """
    latest = latest_season_stats(stats.select("key", "playing_time", "performance", "expected", "fetched_at"))
    return latest.groupBy(
        F.col("key.league").alias("league"), F.col("key.season").alias("season"), F.col("key.team").alias("team")
    ).agg(
        # The latest fetches hold each player of a team once.
        F.count("key.player").alias("players"),
        F.sum("playing_time.mp").cast("long").alias("matches"),
        F.sum("playing_time.mins").cast("long").alias("minutes"),
        F.sum("performance.gls").cast("long").alias("goals"),
        F.sum("performance.ast").cast("long").alias("assists"),
        F.sum("performance.crdy").cast("long").alias("yellow_cards"),
        F.sum("performance.crdr").cast("long").alias("red_cards"),
        F.sum("expected.xg").alias("xg"),
    )
