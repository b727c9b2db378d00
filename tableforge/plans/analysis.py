"""The staging transfer analysis model and the reports built on it.

``transfer_analysis`` is one projection over the raw listings: no filter, no
ordering, no shuffle. The evaluation date is always passed in and folded into
literals, never read from the clock, so a rebuild is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.classify import contract_status, is_available, value_tier
from tableforge.functions.dates import date_literal
from tableforge.functions.text import clean_name, strip_white_space
from tableforge.operators.listings import current_listings


def normalize_date(listings: DataFrame) -> DataFrame:
    """The seven carried listing columns with the contract end coerced to a calendar date."""
    return listings.select(
        *[
            F.to_date(F.col(c)).alias(c) if c == "contract_end_date" else F.col(c)
            for c in C.ANALYSIS_CARRIED
        ]
    )


def classify(df: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF) -> DataFrame:
    """Append value_tier, contract_status and is_available to a frame of listing columns."""
    return df.withColumns(
        {
            "value_tier": value_tier("market_value_euro"),
            "contract_status": contract_status("contract_end_date", as_of),
            "is_available": is_available("transfer_status"),
        }
    )


def transfer_analysis(listings: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF) -> DataFrame:
    """Classify every listing by value tier, contract status and availability at ``as_of``.

    One row per input row, repeats and invalid values kept; ten columns.
    """
    return classify(normalize_date(listings), as_of).select(*C.ANALYSIS_COLUMNS)


def value_tier_report(listings: DataFrame) -> DataFrame:
    return listings.select("record_id", "market_value_euro", value_tier("market_value_euro").alias("value_tier"))


def contract_status_report(listings: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF) -> DataFrame:
    return listings.select(
        "record_id",
        F.to_date("contract_end_date").alias("contract_end_date"),
        contract_status("contract_end_date", as_of).alias("contract_status"),
    )


def availability_report(listings: DataFrame) -> DataFrame:
    return listings.select("record_id", "transfer_status", is_available("transfer_status").alias("is_available"))


def tier_status_counts(listings: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF) -> DataFrame:
    """Current listings counted by value tier, contract status and availability."""
    classified = transfer_analysis(current_listings(listings), as_of)
    return classified.groupBy("value_tier", "contract_status", "is_available").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("market_value_euro").cast("long").alias("total_value")
    )


def club_squad_value(listings: DataFrame) -> DataFrame:
    """Listed value and listing counts per league, season and club of the current listings.

    The club is compared stripped and NFC-composed. Rows are first aggregated per
    raw club text, so the normalisation runs once per distinct club spelling,
    then the partial results are merged per normalised club.
    """
    current = current_listings(listings).withColumn("_club", strip_white_space("current_club"))
    per_spelling = current.groupBy("league", "season", "_club").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(is_available("transfer_status")).alias("available"),
        F.sum("market_value_euro").alias("total_value"),
        F.max("market_value_euro").alias("max_value"),
    )
    return (
        per_spelling.withColumn("club", clean_name("_club"))
        .groupBy("league", "season", "club")
        .agg(
            F.sum("listings").cast("long").alias("listings"),
            F.sum("available").cast("long").alias("available"),
            F.sum("total_value").cast("long").alias("total_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def top_valued_available(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most valuable available players per position among the current listings.

    Ranked by value descending, ties by record_id. A ``row_number() <= k`` filter
    lets Spark insert a partial per-partition group limit before the shuffle, so
    a position holding most rows sends only ``k`` rows per partition.
    """
    candidates = current_listings(listings).where(
        is_available("transfer_status") & F.col("market_value_euro").isNotNull() & F.col("position").isNotNull()
    )
    order = Window.partitionBy("position").orderBy(F.desc("market_value_euro"), F.asc("record_id"))
    return (
        candidates.select("position", "record_id", "player_name", "current_club", "market_value_euro")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("position", "rank", "record_id", "player_name", "current_club", "market_value_euro")
    )


def expiring_contracts_by_club(listings: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF) -> DataFrame:
    """Per club, the current listings by contract status, and the urgent ones that are available."""
    status = contract_status("contract_end_date", as_of)
    current = current_listings(listings).select(
        strip_white_space("current_club").alias("_club"),
        status.alias("_status"),
        is_available("transfer_status").alias("_available"),
    )
    per_spelling = current.groupBy("_club").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("_status") == "Urgent").alias("urgent"),
        F.count_if(F.col("_status") == "Watch List").alias("watch_list"),
        F.count_if(F.col("_status") == "Long Term").alias("long_term"),
        F.count_if((F.col("_status") == "Urgent") & F.col("_available")).alias("urgent_available"),
    )
    counts = ["listings", "urgent", "watch_list", "long_term", "urgent_available"]
    return (
        per_spelling.withColumn("club", clean_name("_club"))
        .groupBy("club")
        .agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    )


# Rank accuracy of the approximate quantiles: the returned value's rank is within n / QUANTILE_ACCURACY of the target.
QUANTILE_ACCURACY = 10_000


def position_value_bands(listings: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF) -> DataFrame:
    """Per position and value tier of the current listings: count, median and 90th percentile value.

    The quantiles are approximate (Greenwald-Khanna summaries merged map-side by
    ``percentile_approx``), so a position holding most listings never sorts its
    values in one task; they ignore NULL values, NULL when a group has none.
    """
    classified = transfer_analysis(current_listings(listings), as_of)
    bands = classified.groupBy("position", "value_tier").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("market_value_euro").alias("valued"),
        F.percentile_approx("market_value_euro", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return bands.select(
        "position",
        "value_tier",
        F.col("listings").cast("long"),
        F.col("valued").cast("long"),
        F.col("_q")[0].alias("median_value"),
        F.col("_q")[1].alias("p90_value"),
    )


def contract_expiry_calendar(
    listings: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF, months: int = 24
) -> DataFrame:
    """Current listings whose contract ends within ``months`` of ``as_of``, per club and month of expiry.

    A contract counts when ``as_of <= contract_end_date <= as_of + months``
    (month ends clamped). The club is compared stripped and NFC-composed, the
    normalisation running once per distinct club spelling after a first
    aggregation per spelling and month.
    """
    end = F.to_date("contract_end_date")
    start = date_literal(as_of)
    current = current_listings(listings).where(end.between(start, F.add_months(start, months)))
    per_spelling = current.groupBy(
        strip_white_space("current_club").alias("_club"), F.trunc(end, "month").alias("expiry_month")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(is_available("transfer_status")).alias("available"),
        F.sum("market_value_euro").alias("total_value"),
    )
    return (
        per_spelling.withColumn("club", clean_name("_club"))
        .groupBy("club", "expiry_month")
        .agg(
            F.sum("listings").cast("long").alias("listings"),
            F.sum("available").cast("long").alias("available"),
            F.sum("total_value").cast("long").alias("total_value"),
        )
    )


def club_value_trend(listings: DataFrame) -> DataFrame:
    """Per league, season, club and load: listings, available listings and listed value.

    Shows how a squad's listed value moves from load to load through a season.
    Retried deliveries are counted once: rows are first made distinct per load,
    chunk and listing values (a partial aggregate, so copies collapse map-side).
    The club is compared stripped and NFC-composed, the normalisation running
    once per distinct spelling after a first aggregation per spelling and load.
    """
    load_keys = ["league", "season", "load_id", "load_started_at"]
    distinct = listings.select(*load_keys, "chunk_no", *C.LISTING_COLUMNS).distinct()
    per_spelling = distinct.groupBy(*load_keys, strip_white_space("current_club").alias("_club")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(is_available("transfer_status")).alias("available"),
        F.sum("market_value_euro").alias("total_value"),
    )
    return (
        per_spelling.withColumn("club", clean_name("_club"))
        .groupBy("league", "season", "club", "load_id", "load_started_at")
        .agg(
            F.sum("listings").cast("long").alias("listings"),
            F.sum("available").cast("long").alias("available"),
            F.sum("total_value").cast("long").alias("total_value"),
        )
    )


# Age bands of the squad profile: (label, lowest age, highest age), both inclusive.
AGE_BANDS = (("under_21", None, 20), ("age_21_25", 21, 25), ("age_26_29", 26, 29), ("age_30_plus", 30, None))


def squad_age_profile(listings: DataFrame) -> DataFrame:
    """Per club of the current listings: listings, counts per age band, unknown ages and the median age.

    The median is exact: the lower median (the age at rank ceil(n / 2) among
    known ages). It is read from a per-club histogram of ages, built with
    partial aggregation, so no club's rows are ever sorted in one task; a
    club's histogram has one row per distinct age. The club is compared
    stripped and NFC-composed, the normalisation running once per spelling.
    """
    current = current_listings(listings).select(strip_white_space("current_club").alias("_club"), "age")
    per_spelling = current.groupBy("_club", "age").agg(F.count(F.lit(1)).alias("n"))
    histogram = (
        per_spelling.withColumn("club", clean_name("_club")).groupBy("club", "age").agg(F.sum("n").alias("n"))
    )
    known = F.col("age").isNotNull()
    by_age = Window.partitionBy("club").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("club")
    ranked = histogram.select(
        "club",
        "age",
        "n",
        F.sum(F.when(known, F.col("n"))).over(by_age).alias("_upto"),
        F.sum(F.when(known, F.col("n"))).over(whole).alias("_known"),
    )

    def band(lo, hi):
        cond = known
        if lo is not None:
            cond = cond & (F.col("age") >= lo)
        if hi is not None:
            cond = cond & (F.col("age") <= hi)
        return cond

    at_median = known & (F.col("_upto") >= F.ceil(F.col("_known") / 2))
    return ranked.groupBy("club").agg(
        F.sum("n").cast("long").alias("listings"),
        *[F.sum(F.when(band(lo, hi), F.col("n")).otherwise(0)).cast("long").alias(label) for label, lo, hi in AGE_BANDS],
        F.sum(F.when(~known, F.col("n")).otherwise(0)).cast("long").alias("unknown_age"),
        F.min(F.when(at_median, F.col("age"))).alias("median_age"),
    )
