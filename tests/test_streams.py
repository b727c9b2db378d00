"""Streaming jobs: restarts neither lose nor double-apply work."""

from pyspark.sql import functions as F

from tableforge.operators.changelog import listing_current_state
from tableforge.plans import refresh
from tableforge.sources import tables
from tableforge.sources.landed import read_landed
from tableforge.streaming import refresh_stream, state_stream


def test_state_stream_survives_restart_and_replays(spark, odd_dir, tmp_path):
    changes = read_landed(spark, odd_dir, "listing_changes")
    landing = tmp_path / "landing"
    landing.mkdir()
    # Land the log in two random halves, with a restart in between and one idle rerun.
    first, second = changes.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(str(landing / "part1"))
    store = str(tmp_path / "store")
    source = str(landing / "*")
    state_stream.start_state_stream(spark, source, store, once=True).awaitTermination()
    second.write.parquet(str(landing / "part2"))
    state_stream.start_state_stream(spark, source, store, once=True).awaitTermination()
    state_stream.start_state_stream(spark, source, store, once=True).awaitTermination()
    got = state_stream.read_state(spark, store)
    want = listing_current_state(changes)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_change_of_one_player_rewrites_one_part(spark, sf_small, tmp_path):
    changes = read_landed(spark, sf_small, "listing_changes")
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    changes.write.parquet(str(landing / "part1"))
    run = lambda: state_stream.start_state_stream(spark, str(landing / "*"), store, once=True).awaitTermination()
    run()
    before = tables.current_parts(spark, store, state_stream.STATE_TABLE)
    player = changes.first()["player_id"]
    newer = changes.where(F.col("player_id") == player).withColumn("lsn", F.col("lsn") + 10**9)
    newer.write.parquet(str(landing / "part2"))
    run()
    after = tables.current_parts(spark, store, state_stream.STATE_TABLE)
    assert before.keys() == after.keys() and sum(before[p] != after[p] for p in before) == 1
    want = listing_current_state(changes.unionByName(newer))
    got = state_stream.read_state(spark, store)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refresh_stream_replays_without_rebuilding(spark, sf_mid, tmp_path):
    landed = tmp_path / "listings"
    read_landed(spark, sf_mid, "transfer_listings").write.parquet(str(landed))
    store = str(tmp_path / "store")
    report = refresh_stream.periodic_refresh_stream(spark, str(landed), store)
    assert report.count() == 6
    runs = tables.read_log(spark, f"{store}/{refresh.RUN_LOG}", refresh.RUN_SCHEMA).count()
    refresh_stream.periodic_refresh_stream(spark, str(landed), store)
    assert tables.read_log(spark, f"{store}/{refresh.RUN_LOG}", refresh.RUN_SCHEMA).count() == runs
