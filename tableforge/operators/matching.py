"""Current listings beside what other sources say of the same player.

The sources share no key, so players are matched by club and name in their comparison
form (see :func:`tableforge.functions.text.clean_name`). A NULL club or name matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableforge.functions.classify import is_available
from tableforge.functions.text import clean_name
from tableforge.operators.listings import current_listings

COMPARED = ("position", "age", "nation", "market_value_euro", "contract_end_date", "transfer_status")


def listing_performance(listings: DataFrame, stats: DataFrame) -> DataFrame:
    """Each current listing with the player's latest statistics for that club and season.

    Listings without statistics stay, with NULLs. ``euro_per_involvement`` is the asking
    price per goal or assist, NULL without any.
    """
    names = {"_club": clean_name("current_club"), "_player": clean_name("player_name")}
    fetched = stats.select(
        F.col("key.league").alias("league"),
        F.col("key.season").alias("season"),
        clean_name(F.col("key.team")).alias("_club"),
        clean_name(F.col("key.player")).alias("_player"),
        F.struct("fetched_at", "playing_time.mins", "playing_time.mp", "performance.gls", "performance.ast").alias("fetch"),
    )
    keys = ["league", "season", "_club", "_player"]
    latest = fetched.groupBy(*keys).agg(F.max("fetch").alias("latest"))
    involved = F.col("latest.gls") + F.col("latest.ast")
    return current_listings(listings).withColumns(names).join(latest, keys, "left").select(
        "record_id", "player_name", "current_club", "position", "market_value_euro",
        is_available("transfer_status").alias("is_available"),
        F.col("latest.mp").alias("matches"),
        F.col("latest.mins").alias("minutes"),
        F.col("latest.gls").alias("goals"),
        F.col("latest.ast").alias("assists"),
        F.when(involved != 0, F.col("market_value_euro") / involved).alias("euro_per_involvement"),
    )


def state_intervals(changes: DataFrame) -> DataFrame:
    """Each change with ``_until``, the commit time from which a later change by lsn replaces it.

    A change is a player's state at an instant from ``changed_at`` up to, not including,
    ``_until`` (NULL: for good), even where commit times do not follow the log order.
    Of repeated deliveries only one gets an interval that is not empty.
    """
    later = Window.partitionBy("player_id").orderBy(F.col("lsn").desc(), F.col("change_id").desc())
    until = F.min("changed_at").over(later.rowsBetween(Window.unboundedPreceding, -1))
    return changes.withColumn("_until", until).where(F.col("_until").isNull() | (F.col("_until") > F.col("changed_at")))


def listing_log_reconciliation(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each current listing against the change log's state when its load started.

    ``candidates`` counts the logged players with the listing's club and name at that
    moment. Where there is just one, ``player_id`` names it and ``differences`` the
    columns that disagree, in the order of ``COMPARED``.
    """
    log = state_intervals(changes).where(F.col("op") != "d").select(
        clean_name("current_club").alias("_club"), clean_name("player_name").alias("_player"),
        "player_id", "changed_at", "_until", F.struct(*COMPARED).alias("_logged"),
    )
    listed = current_listings(listings).select(
        "record_id", "load_started_at", *COMPARED,
        clean_name("current_club").alias("_at_club"), clean_name("player_name").alias("_named"),
    )
    then = (F.col("changed_at") <= F.col("load_started_at")) & (F.col("_until").isNull() | (F.col("load_started_at") < F.col("_until")))
    met = listed.join(log, (F.col("_at_club") == F.col("_club")) & (F.col("_named") == F.col("_player")) & then, "left")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_logged.{c}")), F.lit(c)) for c in COMPARED]
    compared = met.select("record_id", "player_id", F.array_compact(F.array(*differs)).alias("differences"))
    only = lambda c: F.when(F.col("candidates") == 1, F.col(f"_match.{c}")).alias(c)
    return (
        compared.groupBy("record_id")
        .agg(F.count("player_id").alias("candidates"), F.min(F.struct("player_id", "differences")).alias("_match"))
        .select("record_id", "candidates", only("player_id"), only("differences"))
    )
