"""Operators over landed listing loads.

A load is a snapshot of the listed players of one league and season, delivered
in chunks of up to 100 records. Loads repeat over the year; the newest one of a
league and season replaces the older ones. Deliveries can be retried (a chunk
lands twice) and can be late (a chunk lands after a newer load started).

Load-level facts (one row per load) are computed by aggregation with map-side
partial aggregation, so a load holding a large share of all rows never lands
whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.dates import date_literal, utc_date
from tableforge.functions.rules import id_pattern_regex
from tableforge.operators.joins import measured_side

LOAD_ATTRIBUTES = ("league", "season", "load_started_at")


def loads(listings: DataFrame) -> DataFrame:
    """One row per load: load_id, league, season, load_started_at.

    The attributes are the same for all rows of a load, so they serve as grouping
    keys: a hash aggregate, where picking one value of a text column would sort.
    """
    return listings.select("load_id", *LOAD_ATTRIBUTES).distinct()


def newest_loads(listings: DataFrame) -> DataFrame:
    """The newest load of each (league, season): greatest load_started_at, ties by greatest load_id.

    The result has one row per league and season, built from the per-load
    aggregate, never from whole rows.
    """
    newest = (
        loads(listings)
        .groupBy("league", "season")
        .agg(F.max(F.struct("load_started_at", "load_id")).alias("_newest"))
    )
    return newest.select("league", "season", F.col("_newest.load_id").alias("load_id"))


def current_listings(listings: DataFrame) -> DataFrame:
    """Every row of each newest load, retried and late deliveries included.

    A semi-join on load_id against the newest-load table (one row per league
    and season), measured once and broadcast under a row bound, so the listings
    are filtered where they are read rather than shuffled by load.
    """
    newest = measured_side(newest_loads(listings).select("load_id"))
    return listings.join(newest, on="load_id", how="left_semi")


def dedup_listing_records(listings: DataFrame) -> DataFrame:
    """Drop retried deliveries: one row per (load_id, chunk_no, nine listing columns).

    From each group the row with the earliest loaded_at is kept, ties by smallest
    record_id. NULLs group together. ``min`` over a struct led by the tie-break
    columns is a partial aggregate, so a large group of copies is collapsed on
    the map side.
    """
    keys = ["load_id", "chunk_no", *C.LISTING_COLUMNS]
    rest = [c for c in listings.columns if c not in keys and c not in ("loaded_at", "record_id")]
    kept = listings.groupBy(*keys).agg(F.min(F.struct("loaded_at", "record_id", *rest)).alias("_kept"))
    return kept.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c) for c in listings.columns])


def load_report(listings: DataFrame) -> DataFrame:
    """One row per load: its records, chunks, largest chunk and landing times.

    Two-level aggregation: per (load, chunk) first, then per load.
    """
    per_chunk = listings.groupBy("load_id", "chunk_no", *LOAD_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_chunk.groupBy("load_id", *LOAD_ATTRIBUTES).agg(
        F.sum("rows").alias("records"),
        F.count(F.lit(1)).alias("chunks"),
        F.max("rows").alias("largest_chunk"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    ).select(
        "load_id",
        "league",
        "season",
        "load_started_at",
        F.col("records").cast("long"),
        "chunks",
        F.col("largest_chunk").cast("long"),
        "first_loaded_at",
        "last_loaded_at",
    )


def late_chunk_report(listings: DataFrame) -> DataFrame:
    """Chunks that landed after a newer load of the same league and season had started.

    A chunk's landed time is its greatest loaded_at. The earliest newer load of a
    load is its successor in start order (strictly later start; ties by smallest
    load_id), found on the small per-load table; a chunk is late when that
    successor started before the chunk landed. No chunk is paired with every load.
    """
    load_table = loads(listings)
    starts = load_table.groupBy("league", "season", "load_started_at").agg(F.min("load_id").alias("first_load_id"))
    by_start = Window.partitionBy("league", "season").orderBy("load_started_at")
    successors = starts.select(
        "league",
        "season",
        "load_started_at",
        F.lead("load_started_at").over(by_start).alias("next_started_at"),
        F.lead("first_load_id").over(by_start).alias("superseded_by"),
    )
    load_succ = load_table.join(successors, ["league", "season", "load_started_at"], "inner").select(
        "load_id", "next_started_at", "superseded_by"
    )
    chunks = listings.groupBy("load_id", "chunk_no", *LOAD_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("landed_at")
    )
    return (
        chunks.join(measured_side(load_succ), "load_id", "inner")
        .where(F.col("next_started_at") < F.col("landed_at"))
        .select("load_id", "chunk_no", "rows", "landed_at", "superseded_by")
    )


def id_number(id_col: str = "id") -> tuple:
    """(is well formed, number) of a listing id."""
    well_formed = F.coalesce(F.col(id_col).rlike(id_pattern_regex()), F.lit(False))
    number = F.when(well_formed, F.substring(F.col(id_col), len(C.ID_PREFIX) + 1, C.ID_DIGITS).cast("long"))
    return well_formed, number


def id_continuity_check(listings: DataFrame) -> DataFrame:
    """Per load, whether its ids are the gap-free sequence PLY00000001..PLY<N>.

    Counts per (load, id) first, so repeated ids collapse before the per-load
    aggregate. ``missing`` counts numbers in 1..max_number without a well-formed id.
    """
    well_formed, number = id_number()
    per_id = (
        listings.select("load_id", F.when(well_formed, F.col("id")).alias("wf_id"), number.alias("number"))
        .groupBy("load_id", "wf_id", "number")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    report = per_id.groupBy("load_id").agg(
        F.sum("n").cast("long").alias("records"),
        F.sum(F.when(F.col("wf_id").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("well_formed"),
        F.count("wf_id").alias("distinct_ids"),
        F.max("number").alias("max_number"),
        F.count_if(F.col("number") >= 1).alias("_in_range"),
        F.count_if(F.col("wf_id").isNotNull() & (F.col("n") > 1)).alias("repeated"),
    )
    missing = F.coalesce(F.col("max_number") - F.col("_in_range"), F.lit(0)).cast("long")
    return report.select(
        "load_id",
        "records",
        "well_formed",
        "distinct_ids",
        "max_number",
        missing.alias("missing"),
        "repeated",
        F.coalesce((missing == 0) & (F.col("distinct_ids") == F.col("max_number")), F.lit(False)).alias("gap_free"),
    )


def listing_value_drift(listings: DataFrame) -> DataFrame:
    """Each player's value at the newest load against the previous load of its league and season.

    A player is (league, season, current_club, player_name), compared exactly;
    only players with exactly one distinct non-NULL value in each of the two loads
    count, so a retried delivery changes nothing.
    The two loads are ranked on the small per-load table; rows are then counted
    per player and load with partial aggregation.
    """
    order = Window.partitionBy("league", "season").orderBy(F.desc("load_started_at"), F.desc("load_id"))
    ranked = loads(listings).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 2)
    rows = listings.where(F.col("current_club").isNotNull() & F.col("player_name").isNotNull()).join(
        measured_side(ranked.select("load_id", "_rank")), "load_id", "inner"
    )
    per_load = rows.groupBy("league", "season", "current_club", "player_name", "_rank").agg(
        F.min("market_value_euro").alias("_low"), F.max("market_value_euro").alias("_value")
    )
    single = F.when(F.col("_low") == F.col("_value"), F.col("_value"))
    both = per_load.groupBy("league", "season", "current_club", "player_name").agg(
        F.max(F.when(F.col("_rank") == 2, single)).alias("previous_value"),
        F.max(F.when(F.col("_rank") == 1, single)).alias("current_value"),
    )
    return both.where(F.col("previous_value").isNotNull() & F.col("current_value").isNotNull()).select(
        "league",
        "season",
        "current_club",
        "player_name",
        "previous_value",
        "current_value",
        (F.col("current_value") - F.col("previous_value")).alias("change"),
    )


def first_league_oldest_and_newest(listings: DataFrame) -> tuple[str, str]:
    """The oldest and the newest load_id of the first league in code-point order.

    Only two ids reach the driver, computed from the per-load aggregate.
    """
    load_table = loads(listings)
    first_league = load_table.agg(F.min("league")).first()[0]
    ends = (
        load_table.where(F.col("league") == first_league)
        .agg(
            F.min(F.struct("load_started_at", "load_id")).alias("oldest"),
            F.max(F.struct("load_started_at", "load_id")).alias("newest"),
        )
        .first()
    )
    return ends["oldest"]["load_id"], ends["newest"]["load_id"]


def load_freshness(listings: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per league and season: how many loads it has, its newest load and that load's age at ``as_of``.

    The newest load is the greatest (load_started_at, load_id), as for
    :func:`current_listings`; ``days_since_newest`` counts calendar days from the
    UTC day the newest load started to ``as_of``. Two partial aggregates: rows to
    one row per load, loads to one row per league and season.
    """
    per_load = listings.groupBy("load_id", *LOAD_ATTRIBUTES).agg(F.count(F.lit(1)).alias("records"))
    per_batch = per_load.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("loads"),
        F.max(F.struct("load_started_at", "load_id", "records")).alias("_newest"),
    )
    return per_batch.select(
        "league",
        "season",
        F.col("loads").cast("long"),
        F.col("_newest.load_id").alias("newest_load_id"),
        F.col("_newest.load_started_at").alias("newest_started_at"),
        F.col("_newest.records").cast("long").alias("newest_records"),
        F.datediff(date_literal(as_of), utc_date(F.col("_newest.load_started_at"))).alias("days_since_newest"),
    )


def nation_value_summary(listings: DataFrame) -> DataFrame:
    """Per nation of the current listings: listings, available listings and listed value.

    Nations are compared exactly as delivered; NULL is a group of its own. The value
    is NULL where no listing of a nation has one.
    """
    return current_listings(listings).groupBy("nation").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("transfer_status") == "available", 1)).alias("available"),
        F.sum("market_value_euro").cast("long").alias("total_value"),
    )


def player_value_history(listings: DataFrame) -> DataFrame:
    """Each player's listed value at every load of its league and season where it appears.

    A player is (league, season, current_club, player_name), compared exactly;
    rows with a NULL club or name are skipped. Retried deliveries count once:
    rows are made distinct per load, chunk and listing values first. ``value``
    is the player's market value in the load when it has exactly one distinct
    non-NULL value there, else NULL; ``previous_value`` is ``value`` at the
    player's previous appearance in (load_started_at, load_id) order, and
    ``change`` their difference. Rows are reduced to one per player and load
    (partial aggregates) before the window, so a player's window holds at most
    one row per load of its league and season.
    """
    player = ["league", "season", "current_club", "player_name"]
    named = listings.where(F.col("current_club").isNotNull() & F.col("player_name").isNotNull())
    distinct = named.select("league", "season", "load_id", "load_started_at", "chunk_no", *C.LISTING_COLUMNS).distinct()
    per_load = distinct.groupBy(*player, "load_id", "load_started_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("market_value_euro").alias("_lo"),
        F.max("market_value_euro").alias("_hi"),
    )
    value = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi"))
    order = Window.partitionBy(*player).orderBy("load_started_at", "load_id")
    with_value = per_load.withColumn("value", value)
    return with_value.select(
        *player,
        "load_id",
        "load_started_at",
        F.col("records").cast("long"),
        "value",
        F.lag("value").over(order).alias("previous_value"),
        (F.col("value") - F.lag("value").over(order)).alias("change"),
    )


def listing_churn_by_load(listings: DataFrame) -> DataFrame:
    """Per league, season and pair of consecutive loads: players added, removed and kept.

    Loads of a league and season follow (load_started_at, load_id) order; the
    first load has no pair. A player is (current_club, player_name), compared
    exactly; rows with a NULL club or name are skipped and repeats count once.
    Each player of a load is sent to two pairs, as the newer side of the pair
    ending at its load and as the older side of the pair starting there; one
    aggregate per (pair, player) then tells added, removed or kept, so no two
    loads are ever joined row by row.
    """
    order = Window.partitionBy("league", "season").orderBy("load_started_at", "load_id")
    pairs = loads(listings).select(
        "league",
        "season",
        F.lag("load_id").over(order).alias("from_load_id"),
        F.col("load_id").alias("to_load_id"),
    ).where(F.col("from_load_id").isNotNull())
    pairs = measured_side(pairs)
    players = (
        listings.where(F.col("current_club").isNotNull() & F.col("player_name").isNotNull())
        .select("load_id", "current_club", "player_name")
        .distinct()
    )
    as_newer = players.join(pairs.select(F.col("to_load_id").alias("load_id"), "to_load_id"), "load_id").select(
        "to_load_id", "current_club", "player_name", F.lit(False).alias("_older")
    )
    as_older = players.join(pairs.select(F.col("from_load_id").alias("load_id"), "to_load_id"), "load_id").select(
        "to_load_id", "current_club", "player_name", F.lit(True).alias("_older")
    )
    per_player = as_newer.unionByName(as_older).groupBy("to_load_id", "current_club", "player_name").agg(
        F.bool_or("_older").alias("_in_older"), F.bool_or(~F.col("_older")).alias("_in_newer")
    )
    counts = per_player.groupBy("to_load_id").agg(
        F.count_if(F.col("_in_newer") & ~F.col("_in_older")).alias("added"),
        F.count_if(F.col("_in_older") & ~F.col("_in_newer")).alias("removed"),
        F.count_if(F.col("_in_older") & F.col("_in_newer")).alias("kept"),
    )
    return pairs.join(counts, "to_load_id", "left").select(
        "league",
        "season",
        "from_load_id",
        "to_load_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "kept")],
    )
