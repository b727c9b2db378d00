"""The classified analysis, right on every day, as loads replace each other and contracts run down.

A row's contract status depends only on its contract end and the day, so the day on which
it changes next is known when the row is written. The stored table keeps one version of a
row for each status that it takes while its load is current: ``since`` is the day the
version begins, ``turns_on`` the day the next one does. Moving the date on writes the rows
of new loads and the rows whose ``turns_on`` has come, and nothing else.

A run covers all days up to a date. It writes one folder of versions and counts per load
and day; one file appended to the day log then makes the run count, so a run that fails
earlier is simply repeated, and finished days are never touched again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.dates import date_literal, utc_date
from tableforge.operators.joins import measured_side
from tableforge.plans.analysis import classify
from tableforge.sources import tables

TABLE = "daily_analysis"
COUNTS = "_load_days"
DAY_LOG = "_day_log"
LOAD_KEYS = ("league", "season", "load_id")
STATUS_COUNTS = {"urgent": C.CONTRACT_BANDS[0][1], "watch_list": C.CONTRACT_BANDS[1][1], "long_term": C.DEFAULT_CONTRACT_STATUS}
REPORT_COLUMNS = ("day", "listings", "loaded", *STATUS_COUNTS, "moved")


def first_day_within(end: Column, months: int) -> Column:
    """The first day from which ``end`` is at most ``months`` calendar months away."""
    day = F.add_months(end, -months)
    # Where the month is too short for the day, that month's last day is still too early.
    return F.when(F.add_months(day, months) >= end, day).otherwise(F.date_add(day, 1))


def _statuses() -> Column:
    """All statuses that a row takes over time, in order: status, the one before, and the days it begins and ends."""
    steps = [(C.DEFAULT_CONTRACT_STATUS, None)]
    steps += [(label, first_day_within(F.col("contract_end_date"), months)) for months, label in reversed(C.CONTRACT_BANDS)]
    never = F.lit(None).cast("date")
    ends = [begins for _, begins in steps[1:]] + [never]
    before = [None, *[label for label, _ in steps]]
    return F.array(*[
        F.struct(F.lit(label).alias("contract_status"), F.lit(was).cast("string").alias("was"), (never if begins is None else begins).alias("begins"), end.alias("turns_on"))
        for (label, begins), was, end in zip(steps, before[:-1], ends, strict=True)
    ])


def _calendar(loads: DataFrame) -> DataFrame:
    """Append ``replaced_on``, the day a newer load takes over, to loads with ``started_at`` and ``from_day``."""
    newer = Window.partitionBy("league", "season").orderBy("started_at", "load_id").rowsBetween(1, Window.unboundedFollowing)
    return loads.withColumn("replaced_on", F.min("from_day").over(newer))


def _versions(rows: DataFrame, upto: Column) -> DataFrame:
    """One row per status that ``rows`` take while current, from ``from_day`` on: contract_status, was, since, turns_on."""
    current = rows.drop("contract_status", "was", "since", "turns_on").withColumn("_s", F.explode(_statuses()))
    since = F.greatest(F.col("_s.begins"), F.col("from_day"))
    ended = (F.col("_s.turns_on") <= since) | (F.col("replaced_on") <= since)
    # A row without a contract end keeps its first status.
    real = F.col("contract_end_date").isNotNull() | F.col("_s.was").isNull()
    kept = current.withColumn("since", since).where(real & (F.col("since") <= upto) & ~F.coalesce(ended, F.lit(False)))
    was = F.when(F.col("since") > F.col("from_day"), F.col("_s.was"))
    return kept.withColumns({"contract_status": F.col("_s.contract_status"), "was": was, "turns_on": F.col("_s.turns_on")}).drop("_s")


def _finished(spark: SparkSession, store: str) -> tuple[dt.date | None, list[str]]:
    """The last finished day and the folders of all runs that count."""
    log = tables.read_log(spark, f"{store}/{DAY_LOG}")
    if log is None:
        return None, []
    runs = log.groupBy("version_path").agg(F.max("day").alias("day")).collect()
    return max(r["day"] for r in runs), [r["version_path"] for r in runs]


def _counts(spark: SparkSession, store: str, runs: list[str]) -> DataFrame:
    return tables.read_log(spark, f"{store}/{COUNTS}").where(F.col("version_path").isin(runs))


def _per_day(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """The report's columns for each day on which something changed, statuses and listings as differences."""
    sizes = [*STATUS_COUNTS]
    whole = counts.groupBy(*LOAD_KEYS).agg(*[(-F.sum(c)).alias(c) for c in sizes])
    left = whole.join(calendar.select(*LOAD_KEYS, F.col("replaced_on").alias("day")), list(LOAD_KEYS)).where(F.col("day").isNotNull())
    left = left.withColumns({"loaded": F.lit(0), "moved": F.lit(0)})
    columns = ["day", "loaded", "moved", *sizes]
    return counts.select(*columns).unionByName(left.select(*columns)).groupBy("day").agg(*[F.sum(c).alias(c) for c in columns[1:]])


def advance(spark: SparkSession, listings: DataFrame, store: str, upto: dt.date | str | None = None) -> DataFrame:
    """Bring the table in ``store`` to the day ``upto`` and return one row per finished day.

    Without ``upto``, the last day on which a load started. The first run begins with the
    first load's day. A load that lands after its day has finished counts from the next
    open day on.
    """
    done, runs = _finished(spark, store)
    loads = listings.groupBy(*LOAD_KEYS).agg(F.min("load_started_at").alias("started_at"))
    loads = loads.withColumn("from_day", utc_date(F.col("started_at"))).checkpoint(eager=True)
    first, last = loads.agg(F.min("from_day"), F.max("from_day")).first()
    last = last if upto is None else dt.date.fromisoformat(str(upto))
    start = first if done is None else done + dt.timedelta(days=1)
    if start is None or start > last:
        return read_report(spark, store)
    if runs:
        known = _counts(spark, store, runs).select(*LOAD_KEYS, "started_at", "from_day").distinct()
        new = loads.join(known, list(LOAD_KEYS), "left_anti").withColumn("from_day", F.greatest("from_day", date_literal(start)))
        loads = known.withColumn("known", F.lit(True)).unionByName(new.withColumn("known", F.lit(False)))
    else:
        loads = loads.withColumn("known", F.lit(False))
    calendar = measured_side(_calendar(loads.where(F.col("from_day") <= date_literal(last))))

    days = ["started_at", "from_day", "replaced_on"]
    chosen = calendar.where(~F.col("known")).select(*LOAD_KEYS, *days)
    rows = classify(listings.join(chosen, list(LOAD_KEYS)), last).select("record_id", *LOAD_KEYS, *days, *C.ANALYSIS_COLUMNS)
    versions = _versions(rows, date_literal(last))
    if runs:
        due = F.col("turns_on").between(date_literal(start), date_literal(last))
        turning = spark.read.parquet(*runs).where(due).drop(*days).join(calendar.select(*LOAD_KEYS, *days), list(LOAD_KEYS))
        later = _versions(turning, date_literal(last)).where(F.col("since") >= date_literal(start))
        versions = versions.unionByName(later.select(versions.columns))
    path = tables.write_version(versions.drop("replaced_on"), store, TABLE)

    status = {c: F.count_if(F.col("contract_status") == label) - F.count_if(F.col("was") == label) for c, label in STATUS_COUNTS.items()}
    counts = spark.read.parquet(path).groupBy(*LOAD_KEYS, "started_at", "from_day", F.col("since").alias("day")).agg(
        F.count_if(F.col("was").isNull()).alias("loaded"), F.count_if(F.col("was").isNotNull()).alias("moved"), *[c.alias(name) for name, c in status.items()]
    )
    tables.append_log(counts.withColumn("version_path", F.lit(path)), f"{store}/{COUNTS}")

    changed = _per_day(_counts(spark, store, [*runs, path]), calendar)
    every = spark.range(1).select(F.explode(F.sequence(date_literal(min(first, start)), date_literal(last))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per day: the running totals need no more than one small task.
    report = every.join(changed, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "moved")], *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in STATUS_COUNTS]
    )
    report = report.withColumn("listings", sum(F.col(c) for c in STATUS_COUNTS)).where(F.col("day") >= date_literal(start))
    tables.append_log(report.select(*REPORT_COLUMNS, F.lit(path).alias("version_path")), f"{store}/{DAY_LOG}")
    return read_report(spark, store)


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """Per finished day its listings, by contract status, and how many were loaded or moved to another status that day."""
    log = tables.read_log(spark, f"{store}/{DAY_LOG}")
    if log is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'date' if c == 'day' else 'long'}" for c in REPORT_COLUMNS))
    return log.select(*REPORT_COLUMNS)


def read_day(spark: SparkSession, store: str, day: dt.date | str) -> DataFrame:
    """The classified listings as they stood on a finished day: load_id, record_id and the analysis columns."""
    done, runs = _finished(spark, store)
    at = date_literal(day)
    if done is None or done < dt.date.fromisoformat(str(day)):
        raise ValueError(f"{day} is not finished in {store}")
    loads = _counts(spark, store, runs).where(F.col("from_day") <= at)
    current = loads.groupBy("league", "season").agg(F.max(F.struct("started_at", "load_id")).alias("c")).select("league", "season", "c.load_id")
    on = spark.read.parquet(*runs).where((F.col("since") <= at) & (F.col("turns_on").isNull() | (F.col("turns_on") > at)))
    return on.join(measured_side(current), list(LOAD_KEYS), "left_semi").select("load_id", "record_id", *C.ANALYSIS_COLUMNS)
