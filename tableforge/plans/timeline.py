"""One timeline of everything the sources say about each player, stored for lookups by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.functions.text import clean_name
from tableforge.operators.changelog import ORDER
from tableforge.operators.sequence import with_last_known
from tableforge.sources import skipping

TABLE = "player_timeline"
COLUMNS = {
    "player": "string", "at": "timestamp", "event": "string", "season": "string", "club": "string",
    "market_value_euro": "bigint", "transfer_status": "string", "minutes": "bigint", "goals": "bigint", "assists": "bigint",
}
OPS = {"c": "create", "u": "update", "d": "delete"}


def _events(rows: DataFrame, **given) -> DataFrame:
    """``rows`` as events; columns that are not given are NULL."""
    return rows.select(*[F.lit(given.get(name)).cast(kind).alias(name) for name, kind in COLUMNS.items()])


def player_timeline(listings: DataFrame, changes: DataFrame, exports: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per event of a player, from all four sources; namesakes share a timeline.

    Names and clubs are in their comparison form. A change without a name, such as a
    delete, takes the one that its listing had before. Rows that stay without a name are
    left out, and rows that agree in everything appear once.
    """
    c = F.col
    named = with_last_known(changes, "player_id", ORDER, "player_name", "_name")
    op = F.coalesce(*[F.when(c("op") == code, event) for code, event in OPS.items()])
    asking = {"market_value_euro": c("market_value_euro"), "transfer_status": c("transfer_status")}
    events = [
        _events(listings, player=c("player_name"), at=c("load_started_at"), event="listing", season=c("season"), club=c("current_club"), **asking),
        _events(named, player=c("_name"), at=c("changed_at"), event=op, club=c("current_club"), **asking),
        _events(
            exports, player=c("player"), at=c("export_started_at"), event="export", season=c("season"), club=c("team"),
            minutes=c("playing_time_mins"), goals=c("performance_gls"), assists=c("performance_ast"),
        ),
        _events(
            stats, player=c("key.player"), at=c("fetched_at"), event="statistics", season=c("key.season"), club=c("key.team"),
            minutes=c("playing_time.mins"), goals=c("performance.gls"), assists=c("performance.ast"),
        ),
    ]
    every = events[0]
    for more in events[1:]:
        every = every.unionByName(more)
    return every.where(c("player").isNotNull()).withColumns({"player": clean_name("player"), "club": clean_name("club")}).distinct()


def store_timeline(timeline: DataFrame, root: str) -> str:
    """Store a timeline so that one player's rows lie in few files; return its path."""
    return skipping.write_ranged(timeline, root, TABLE, "player", "at")


def look_up(spark: SparkSession, path: str, player: str) -> DataFrame:
    """One player's events from a stored timeline."""
    return skipping.read_matching(spark, path, "player", player)
