"""The copy of the market and the comparison of stored versions by checksums."""

from pyspark.sql import functions as F

from tableforge.operators.changelog import listing_state_as_of
from tableforge.plans import market_copy
from tableforge.sources import digests
from tableforge.sources.landed import read_landed

EARLY, LATE = "2024-10-01", "2024-10-03"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_copy_follows_the_market_both_ways(spark, odd_dir, tmp_path):
    changes, store = read_landed(spark, odd_dir, "listing_changes"), str(tmp_path)
    state = lambda at: listing_state_as_of(changes, at).select(*market_copy.COLUMNS)
    forth = market_copy.synchronised(spark, changes, store, EARLY, LATE)
    assert same(market_copy.read_copy(spark, store).drop("part"), state(LATE))
    assert market_copy.parts_out_of_date(spark, changes, store, EARLY)
    back = market_copy.market_state_delta(changes, LATE, EARLY)
    turned = {"insert": "delete", "delete": "insert", "update": "update"}
    assert {(r[0], turned[r[1]]) for r in forth.collect()} == {(r[0], r[1]) for r in back.collect()}
    market_copy.apply_delta(spark, back, store)
    market_copy.apply_delta(spark, back, store)
    assert same(market_copy.read_copy(spark, store).drop("part"), state(EARLY))
    assert market_copy.market_state_delta(changes, LATE, LATE).isEmpty()
    assert market_copy.apply_delta(spark, back.limit(0), store) == []


def test_one_changed_listing_rewrites_one_part(spark, sf_small, tmp_path):
    changes, store = read_landed(spark, sf_small, "listing_changes"), str(tmp_path)
    market_copy.begin_copy(spark, changes, store, LATE)
    gone = market_copy.market_state_delta(changes, LATE, "2000-01-01").limit(1)
    assert len(market_copy.apply_delta(spark, gone, store)) == 1
    assert market_copy.parts_out_of_date(spark, changes, store, LATE) == market_copy.apply_delta(spark, gone, store)


def test_emptied_parts_stay_empty(spark, sf_small, tmp_path):
    changes, store = read_landed(spark, sf_small, "listing_changes"), str(tmp_path)
    market_copy.synchronised(spark, changes, store, LATE, "2000-01-01")
    assert market_copy.read_copy(spark, store).isEmpty()


def test_only_differing_parts_are_read(spark, tmp_path):
    """Ten of ten thousand made-up rows differ, one of them only by NULL against empty text, one by a repeat."""
    rows = spark.range(10_000).select("id", F.when(F.col("id") % 7 > 0, F.lit("")).alias("a"), (F.col("id") * 2).alias("b"))
    changed = rows.withColumn("b", F.when(F.col("id") < 8, 1).otherwise(F.col("b"))).withColumn("a", F.when(F.col("id") == 14, "").otherwise(F.col("a")))
    changed = changed.unionByName(rows.where("id = 99"))
    left, right = [digests.write_digested(df, str(tmp_path), "t", "id") for df in (rows, changed)]
    found = digests.versions_diff(spark, left, right)
    assert {r["id"] for r in found.collect()} == {*range(8), 14, 99}
    parts = digests.differing_parts(*[spark.read.parquet(f"{p}/{digests.DIGESTS}") for p in (left, right)])
    assert 1 <= len(parts) <= 10
    read = spark.read.parquet(f"{left}/{digests.ROWS}").where(F.col("part").isin(parts))
    assert "PartitionFilters: [" in read._jdf.queryExecution().toString() and read.count() < 2_500
    assert digests.versions_diff(spark, left, left).isEmpty()
