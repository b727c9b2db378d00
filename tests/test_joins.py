"""Measured join sides: broadcast under the row bound, joined by shuffle above it, same rows either way."""

from tableforge.operators.joins import measured_side


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_shuffled(spark):
    big = spark.range(0, 2000).selectExpr("id % 50 AS k", "id AS v")
    keys = spark.range(0, 10).selectExpr("id * 3 AS k")
    want = sorted(big.join(keys, "k", "left_semi").collect())

    small = big.join(measured_side(keys), "k", "left_semi")
    assert "BroadcastExchange" in _plan(small)
    assert sorted(small.collect()) == want

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = big.join(measured_side(keys, max_rows=5), "k", "left_semi")
        assert "BroadcastExchange" not in _plan(large)
        assert sorted(large.collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
