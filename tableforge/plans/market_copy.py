"""A downstream copy of the market, brought up to date with the listings that changed.

The difference between two moments comes from one pass over the change log: per player,
the newest change of each moment. Applying it rewrites only those parts of the stored
copy that hold a changed player. Checksums of the parts then show whether the copy equals
the market at the second moment, and which parts do not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge.functions.dates import utc_timestamp_literal
from tableforge.operators.changelog import ORDER, listing_state_as_of
from tableforge.schemas import AFTER_IMAGE_COLUMNS, LISTING_CHANGES
from tableforge.sources import tables
from tableforge.sources.digests import differing_parts, part_digests, part_of

COPY = "market_copy"
COLUMNS = ("player_id", *AFTER_IMAGE_COLUMNS)
SCHEMA = T.StructType([LISTING_CHANGES[c] for c in COLUMNS])
Moment = dt.datetime | str


def market_state_delta(changes: DataFrame, from_at: Moment, to_at: Moment) -> DataFrame:
    """The listings to insert, update or delete to turn the market at ``from_at`` into that at ``to_at``.

    ``changed`` names the columns that an update changes. A listing that was deleted and
    created again with equal values needs nothing.
    """
    first, second = utc_timestamp_literal(from_at), utc_timestamp_literal(to_at)
    newest = lambda at: F.max(F.when(F.col("changed_at") <= at, F.struct(*ORDER, "op", *AFTER_IMAGE_COLUMNS)))
    both = changes.where(F.col("changed_at") <= F.greatest(first, second)).groupBy("player_id").agg(newest(first).alias("old"), newest(second).alias("new"))
    listed = lambda side: F.coalesce(F.col(f"{side}.op") != "d", F.lit(False))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in AFTER_IMAGE_COLUMNS]))
    action = F.when(listed("new") & ~listed("old"), "insert").when(listed("old") & ~listed("new"), "delete")
    action = action.when(listed("old") & listed("new") & (F.size("differing") > 0), "update")
    acted = both.withColumn("differing", differing).withColumn("action", action).where(F.col("action").isNotNull())
    return acted.select(
        "player_id", "action", F.when(F.col("action") == "update", F.col("differing")).alias("changed"),
        *[F.when(F.col("action") != "delete", F.col(f"new.{c}")).alias(c) for c in AFTER_IMAGE_COLUMNS],
    )


def _write_parts(spark: SparkSession, rows: DataFrame, store: str, parts: list[int]) -> None:
    """Write ``rows``, which hold all of the given ``parts``, and move readers to them at once."""
    rows = rows.select(*COLUMNS, "part")
    version = tables.write_version(rows, store, COPY, ["part"])
    written = {r["part"] for r in spark.read.schema(rows.schema).parquet(version).select("part").distinct().collect()}
    tables.publish_parts(spark, store, COPY, {str(p): f"{version}/part={p}" if p in written else "" for p in parts}, note="delta")


def read_copy(spark: SparkSession, store: str, parts: list[int] | None = None) -> DataFrame:
    """The stored copy with the ``part`` of each listing, or only some of its parts."""
    paths = [path for part, path in tables.current_parts(spark, store, COPY).items() if path and (parts is None or int(part) in parts)]
    rows = spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)
    return rows.select(*COLUMNS).withColumn("part", part_of("player_id"))


def begin_copy(spark: SparkSession, changes: DataFrame, store: str, at: Moment) -> None:
    """Store the market as it stood at ``at``."""
    state = listing_state_as_of(changes, at).select(*COLUMNS).withColumn("part", part_of("player_id")).checkpoint(eager=True)
    _write_parts(spark, state, store, [r["part"] for r in state.select("part").distinct().collect()])


def apply_delta(spark: SparkSession, delta: DataFrame, store: str) -> list[int]:
    """Apply ``delta`` to the stored copy; return the parts that were written. The same delta applied again changes no listing."""
    delta = delta.withColumn("part", part_of("player_id")).checkpoint(eager=True)
    parts = sorted(r["part"] for r in delta.select("part").distinct().collect())
    if parts:
        kept = read_copy(spark, store, parts).join(delta.select("player_id"), "player_id", "left_anti")
        _write_parts(spark, kept.unionByName(delta.where("action != 'delete'").select(*COLUMNS, "part")), store, parts)
    return parts


def parts_out_of_date(spark: SparkSession, changes: DataFrame, store: str, at: Moment) -> list[int]:
    """The parts of the copy that differ from the market at ``at``, by their checksums."""
    wanted = listing_state_as_of(changes, at).select(*COLUMNS).withColumn("part", part_of("player_id"))
    return differing_parts(part_digests(wanted, COLUMNS), part_digests(read_copy(spark, store), COLUMNS))


def synchronised(spark: SparkSession, changes: DataFrame, store: str, from_at: Moment, to_at: Moment) -> DataFrame:
    """Store the market at ``from_at``, apply the difference up to ``to_at``, check the result and return the difference."""
    begin_copy(spark, changes, store, from_at)
    delta = market_state_delta(changes, from_at, to_at).checkpoint(eager=True)
    apply_delta(spark, delta, store)
    if wrong := parts_out_of_date(spark, changes, store, to_at):
        raise RuntimeError(f"the copy in {store} differs from the market at {to_at} in parts {wrong}")
    return delta
