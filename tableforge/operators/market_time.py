"""How long players are on the market, from the listing change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.text import clean_name

MICROS_PER_DAY = 86_400_000_000


def time_on_market(changes: DataFrame) -> DataFrame:
    """One row per spell, an unbroken run of a player's changes with status available.

    A move to another club always starts a new spell. The change after the last one of a
    spell ends it and gives its ``outcome``: delisted, moved or withdrawn; without such
    a change the spell is open. The log is shuffled once, by player, for removing
    repeated deliveries, ordering and grouping alike.
    """
    image = ["player_id", "lsn", "change_id", "op", "changed_at", "market_value_euro", "transfer_status"]
    rows = changes.select(*image, clean_name("current_club").alias("club")).repartition("player_id").dropDuplicates(["player_id", "change_id"])
    order = Window.partitionBy("player_id").orderBy("lsn", "change_id")
    available = F.col("op").isin("c", "u") & (F.col("transfer_status") == C.AVAILABLE)
    rows = rows.withColumn("on", F.coalesce(available, F.lit(False))).withColumn(
        "move", F.coalesce(F.col("club") != F.lag("club").over(order), F.lit(False))
    )
    starts = F.col("on") & (F.col("move") | ~F.coalesce(F.lag("on").over(order), F.lit(False)))
    rows = rows.withColumn("starts", starts).withColumn("next", F.lead(F.struct("changed_at", "op", "move")).over(order))
    numbered = rows.withColumn("spell", F.sum(F.col("starts").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    at = ("lsn", "change_id", "changed_at", F.col("market_value_euro").alias("value"))
    spells = numbered.where("on").groupBy("player_id", "spell").agg(
        F.min(F.struct(*at)).alias("first"), F.max(F.struct(*at, "next")).alias("last")
    )
    after = F.col("last.next")
    outcome = F.when(after.isNull(), "open").when(after["op"] == "d", "delisted").when(after["move"], "moved").otherwise("withdrawn")
    micros = F.unix_micros(after["changed_at"]) - F.unix_micros("first.changed_at")
    return spells.select(
        "player_id",
        F.col("first.lsn").alias("lsn"),
        F.col("first.changed_at").alias("listed_at"),
        after["changed_at"].alias("ended_at"),
        F.floor(micros / MICROS_PER_DAY).alias("days"),
        outcome.alias("outcome"),
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("last_value"),
    )
