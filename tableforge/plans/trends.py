"""Market trends from profiles that are stored once per load.

A profile holds what no later question should have to count again: the load's rows, a
distinct-count sketch of its player names and a quantile sketch of its asking prices.
Sketches of several loads merge into the sketch of all their rows, so any window of
loads is profiled by reading a few kilobytes per load and none of its listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.functions.dates import utc_date
from tableforge.operators.joins import measured_side
from tableforge.sources import tables

PROFILES = "load_profiles"
LOAD_KEYS = ("league", "season", "load_id")
# Distinct counts are within 1 percent at one standard error, quantiles within half a percent of the ranks.
DISTINCT_BITS = 14
QUANTILE_SIZE = 800
WINDOW_MONTHS = 3


def load_profiles(listings: DataFrame) -> DataFrame:
    """One row per load: started_on, its rows, and sketches of its player names and market values.

    A load with no player names, or no values, has an empty sketch there.
    """
    return listings.groupBy(*LOAD_KEYS).agg(
        utc_date(F.min("load_started_at")).alias("started_on"),
        F.count(F.lit(1)).alias("listings"),
        F.hll_sketch_agg("player_name", DISTINCT_BITS).alias("players"),
        F.kll_sketch_agg_bigint("market_value_euro", QUANTILE_SIZE).alias("values"),
    )


def store_profiles(spark: SparkSession, listings: DataFrame, store: str) -> DataFrame:
    """Profile the loads of ``listings`` that have no stored profile yet; return all stored profiles.

    A load is profiled once, so pass loads that are complete. Earlier profiles are neither
    read in full nor written again.
    """
    path = f"{store}/{PROFILES}"
    known = tables.read_log(spark, path)
    if known is not None:
        listings = listings.join(measured_side(known.select(*LOAD_KEYS)), list(LOAD_KEYS), "left_anti")
    new = load_profiles(listings).checkpoint(eager=True)
    if known is None or not new.isEmpty():
        tables.append_log(new, path)
    return tables.read_log(spark, path)


def market_trend(profiles: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Per league and month with a load: the loads, listings, players and prices of that month and those before it.

    A window has ``months`` months and all seasons of the league. Each profile is counted
    in the months whose window it falls in; it is the only row read for its load.
    """
    month = F.trunc("started_on", "month")
    profiles = profiles.withColumn("own", month)
    reached = F.explode(F.sequence(F.col("own"), F.add_months("own", months - 1), F.expr("interval 1 month")))
    merged = profiles.withColumn("month", reached).groupBy("league", "month").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("listings").alias("listings"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"),
        F.kll_merge_agg_bigint("values", QUANTILE_SIZE).alias("values"),
        F.max(F.col("own") == F.col("month")).alias("started"),
    )
    # An empty sketch has no quantiles.
    some = F.kll_sketch_get_n_bigint("values") > 0
    price = lambda rank: F.when(some, F.kll_sketch_get_quantile_bigint("values", F.lit(rank)))
    return merged.where("started").select(
        "league", "month", "loads", "listings", "players", price(0.5).alias("median_value"), price(0.9).alias("p90_value")
    )
