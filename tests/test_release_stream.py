"""Loads are released once, whole, however their chunks are batched."""

import datetime as dt

from pyspark.sql import functions as F

from tableforge.schemas import TRANSFER_LISTINGS
from tableforge.sources.landed import read_landed
from tableforge.streaming import release_stream as stream


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_restarts_release_each_load_once(spark, odd_dir, tmp_path):
    """The landed rows come in three files in order of delivery, with a restart after each."""
    rows = read_landed(spark, odd_dir, "transfer_listings")
    whole, steps, landing = str(tmp_path / "whole"), str(tmp_path / "steps"), tmp_path / "landing"
    stream.take_batch(spark, rows, whole, "0", finished=True)
    times = [r[0] for r in rows.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    cuts = [times[0], times[len(times) // 3], times[len(times) // 2], times[-1] + dt.timedelta(seconds=1)]
    for low, high in zip(cuts, cuts[1:]):
        rows.where(F.col("loaded_at").between(F.lit(low), F.lit(high - dt.timedelta(microseconds=1)))).coalesce(1).write.mode("append").parquet(str(landing))
        stream.start_release_stream(spark, str(landing), steps, once=True).awaitTermination()
    stream.finish(spark, steps)
    assert same(stream.release_report(spark, steps), stream.release_report(spark, whole))
    columns = [c for c in TRANSFER_LISTINGS.names if c not in ("record_id", "loaded_at")]
    assert same(stream.read_raw(spark, steps).select(columns), stream.read_raw(spark, whole).select(columns))
    late = lambda store: stream.read_stragglers(spark, store).select(columns).distinct()
    assert same(late(steps), late(whole))
    raw = stream.read_raw(spark, steps).count()
    stream.take_batch(spark, rows, steps, "0")
    assert stream.read_raw(spark, steps).count() == raw


def test_missing_late_and_repeated_chunks(spark, tmp_path):
    """A made-up load: chunks 0 and 2 in time, 1 much later, 0 delivered again in between."""
    at = lambda minutes: dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    row = lambda i, chunk, minutes: (i, "x", at(0), at(minutes), chunk, "A", "2425", "Club", f"P{chunk}", "MF", "ENG", 20, "PLY00000001", 5, None, None)
    columns = "record_id load_id load_started_at loaded_at chunk_no league season current_club player_name position nation age id market_value_euro contract_end_date transfer_status".split()
    batch = lambda *rows: spark.createDataFrame([dict(zip(columns, r, strict=True)) for r in rows], TRANSFER_LISTINGS)
    store = str(tmp_path)
    stream.take_batch(spark, batch(row(1, 0, 1), row(2, 2, 61)), store, "0")
    assert stream.release_report(spark, store).isEmpty()
    stream.take_batch(spark, batch(row(3, 0, 90)), store, "1")
    assert stream.read_raw(spark, store).isEmpty()
    stream.take_batch(spark, batch(row(4, 1, 300)), store, "2")
    assert tuple(stream.release_report(spark, store).first())[3:] == (at(121).replace(tzinfo=None), 2, 2, 1, 1)
    stream.take_batch(spark, batch(row(5, 1, 400), row(6, 3, 400)), store, "3")
    assert stream.release_report(spark, store).first()["stragglers"] == 2
    assert sorted(r["chunk_no"] for r in stream.read_stragglers(spark, store).collect()) == [1, 3]
