"""Operators over the listing change log.

Each change carries the full after-image of a listing (all NULL for a delete).
Changes can be delivered more than once (same change_id, identical rows) and
captured late, so file order is not change order: a player's changes are
ordered by ``lsn`` (ties by change_id), never by capture time.

"Latest change per player" is an aggregate of ``max(struct(lsn, change_id, ...))``,
which Spark computes with map-side partial aggregation: repeated deliveries
and very active players are reduced before the shuffle, and no sort is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.dates import MICROS_PER_SECOND, utc_date, utc_timestamp_literal, whole_seconds_between
from tableforge.functions.text import clean_name, strip_white_space
from tableforge.operators.sequence import with_neighbour
from tableforge.plans.analysis import classify
from tableforge.schemas import AFTER_IMAGE_COLUMNS

STATE_COLUMNS = ("player_id", *AFTER_IMAGE_COLUMNS, "changed_at", "lsn")
LIVE_OPS = ("c", "u")
ORDER = ("lsn", "change_id")


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id, all columns unchanged (deliveries of one change are identical)."""
    return changes.dropDuplicates(["change_id"])


def _latest_per_player(changes: DataFrame) -> DataFrame:
    latest = changes.groupBy("player_id").agg(
        F.max(F.struct(*ORDER, "op", "changed_at", *AFTER_IMAGE_COLUMNS)).alias("_last")
    )
    return latest.where(F.col("_last.op") != "d").select(
        "player_id", *[F.col(f"_last.{c}").alias(c) for c in (*AFTER_IMAGE_COLUMNS, "changed_at", "lsn")]
    )


def listing_current_state(changes: DataFrame) -> DataFrame:
    """One row per listing that exists after applying every change in lsn order.

    The after-image of the greatest-lsn change, exactly as given; a delete as the
    last change removes the listing.
    """
    return _latest_per_player(changes)


def listing_state_as_of(changes: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The state of every listing at instant ``at``: changes committed by then, late captures included.

    The time filter is pushed into the Parquet scan.
    """
    return _latest_per_player(changes.where(F.col("changed_at") <= utc_timestamp_literal(at)))


def listing_history(changes: DataFrame) -> DataFrame:
    """Every create or update as a version with its validity interval.

    valid_to is the commit time of the player's next change by lsn (any op); a
    delete closes the version before it and gives no row of its own.
    """
    distinct = dedup_changes(changes)
    linked = with_neighbour(distinct, "player_id", ORDER, ["changed_at"], "_next", "next", bounds=changes)
    return linked.where(F.col("op").isin(*LIVE_OPS)).select(
        "player_id",
        "lsn",
        "op",
        *AFTER_IMAGE_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def late_change_report(changes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Changes captured more than ``threshold_seconds`` after their commit, each once.

    The delay filter runs before de-duplication, so only late rows are shuffled.
    """
    delay_micros = F.unix_micros("captured_at") - F.unix_micros("changed_at")
    late = changes.where(delay_micros > F.lit(threshold_seconds * MICROS_PER_SECOND))
    return dedup_changes(late.select("change_id", "player_id", "changed_at", "captured_at")).select(
        "change_id",
        "player_id",
        "changed_at",
        "captured_at",
        whole_seconds_between(F.col("changed_at"), F.col("captured_at")).alias("delay_seconds"),
    )


def change_volume_by_club_day(changes: DataFrame) -> DataFrame:
    """Distinct changes and players per UTC commit day, stripped club and operation.

    Repeated deliveries are identical, so counting distinct change_ids needs no
    separate de-duplication pass.
    """
    club = F.when(F.col("op") != "d", strip_white_space("current_club"))
    keyed = changes.select(
        utc_date(F.col("changed_at")).alias("day"), club.alias("club"), "op", "change_id", "player_id"
    )
    return keyed.groupBy("day", "club", "op").agg(
        F.countDistinct("change_id").alias("changes"), F.countDistinct("player_id").alias("players")
    )


def club_transfers(changes: DataFrame) -> DataFrame:
    """Player moves: a create or update whose club differs from the previous version's club.

    Clubs are compared stripped and NFC-composed, both not NULL; a delete breaks
    the chain. The cheap stripped comparison runs first, so the Unicode step
    only sees versions whose clubs differ as text.
    """
    distinct = dedup_changes(changes)
    linked = with_neighbour(distinct, "player_id", ORDER, ["op", "current_club"], "_prev", "previous", bounds=changes)
    candidates = linked.where(
        F.col("op").isin(*LIVE_OPS)
        & F.col("_prev.op").isin(*LIVE_OPS)
        & F.col("current_club").isNotNull()
        & F.col("_prev.current_club").isNotNull()
        & (strip_white_space("current_club") != strip_white_space(F.col("_prev.current_club")))
    ).select(
        "player_id",
        "lsn",
        F.col("changed_at").alias("moved_at"),
        clean_name(F.col("_prev.current_club")).alias("from_club"),
        clean_name("current_club").alias("to_club"),
        "market_value_euro",
    )
    return candidates.where(F.col("from_club") != F.col("to_club"))



def availability_changes(changes: DataFrame) -> DataFrame:
    """Transfer status flips: a create or update whose status differs from the previous version's.

    Statuses are compared exactly, both not NULL; a delete breaks the chain, so
    a listing re-created after a delete starts afresh. ``now_available`` tells
    whether the listing became available. Versions are linked by the bucketed
    previous-row lookup, so a listing with a very long history is still split
    over many tasks.
    """
    distinct = dedup_changes(changes)
    linked = with_neighbour(distinct, "player_id", ORDER, ["op", "transfer_status"], "_prev", "previous", bounds=changes)
    return linked.where(
        F.col("op").isin(*LIVE_OPS)
        & F.col("_prev.op").isin(*LIVE_OPS)
        & F.col("transfer_status").isNotNull()
        & F.col("_prev.transfer_status").isNotNull()
        & (F.col("transfer_status") != F.col("_prev.transfer_status"))
    ).select(
        "player_id",
        "lsn",
        "changed_at",
        F.col("_prev.transfer_status").alias("from_status"),
        F.col("transfer_status").alias("to_status"),
        (F.col("transfer_status") == C.AVAILABLE).alias("now_available"),
        "market_value_euro",
    )

def current_state_analysis(changes: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF) -> DataFrame:
    """The current listing state classified by value tier, contract status and availability."""
    state = listing_current_state(changes)
    return classify(state, as_of).select(
        "player_id",
        "player_name",
        "current_club",
        "position",
        "market_value_euro",
        "contract_end_date",
        "age",
        "transfer_status",
        "value_tier",
        "contract_status",
        "is_available",
    )
