"""The analysis carried from day to day equals a full rebuild for that day, however many days a run covers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.dates import date_literal, utc_date
from tableforge.operators.listings import current_listings
from tableforge.plans import daily
from tableforge.plans.analysis import classify
from tableforge.sources.landed import read_landed


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("months", [m for m, _ in C.CONTRACT_BANDS])
def test_first_day_within_is_the_first(spark, months):
    """Tried with every end of two years, leap day included."""
    ends = spark.range(800).select(F.date_add(F.lit("2023-06-01").cast("date"), F.col("id").cast("int")).alias("end"))
    day = daily.first_day_within(F.col("end"), months)
    wrong = (F.add_months(day, months) < F.col("end")) | (F.add_months(F.date_sub(day, 1), months) >= F.col("end"))
    assert ends.where(wrong).isEmpty()


def test_days_equal_full_rebuilds(spark, odd_dir, tmp_path):
    rows = read_landed(spark, odd_dir, "transfer_listings")
    first, last = rows.select(F.min(utc_date(F.col("load_started_at"))), F.max(utc_date(F.col("load_started_at")))).first()
    steps, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    stops = [first + (last - first) * k / 3 for k in (1, 2)]
    for stop in [*stops, stops[-1] + dt.timedelta(days=1)]:
        # Only what had started by then has landed.
        daily.advance(spark, rows.where(utc_date(F.col("load_started_at")) <= date_literal(stop)), steps, stop)
    report = daily.advance(spark, rows, steps)
    assert same(report, daily.advance(spark, rows, whole))
    for day in (first, stops[0], stops[1], stops[1] + dt.timedelta(days=20), last):
        then = classify(current_listings(rows.where(utc_date(F.col("load_started_at")) <= date_literal(day))), day).select("load_id", "record_id", *C.ANALYSIS_COLUMNS)
        assert same(daily.read_day(spark, steps, day), then) and same(daily.read_day(spark, whole, day), then)
    versions = len(list((tmp_path / "steps" / daily.TABLE).iterdir()))
    daily.advance(spark, rows, steps)
    assert len(list((tmp_path / "steps" / daily.TABLE).iterdir())) == versions == 4


def test_a_quiet_day_writes_only_what_moved(spark, sf_small, tmp_path):
    """A year after the last load, rows are written only as their contracts run down."""
    rows, store = read_landed(spark, sf_small, "transfer_listings"), str(tmp_path)
    last = daily.advance(spark, rows, store).agg(F.max("day")).first()[0]
    report = daily.advance(spark, rows, store, last + dt.timedelta(days=300)).where(F.col("day") > date_literal(last))
    _, runs = daily._finished(spark, store)
    newest = max(runs)
    assert report.agg(F.sum("moved"), F.sum("loaded")).first() == (spark.read.parquet(newest).count(), 0)
    with pytest.raises(ValueError, match="not finished"):
        daily.read_day(spark, store, last + dt.timedelta(days=301))


def test_no_listings_have_no_days(spark, sf_small, tmp_path):
    assert daily.advance(spark, read_landed(spark, sf_small, "transfer_listings").limit(0), str(tmp_path)).isEmpty()
