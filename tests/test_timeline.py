"""The stored timeline and lookups that skip files."""

import pytest
from pyspark.sql import functions as F

from tableforge import jobs
from tableforge.operators.sequence import with_last_known
from tableforge.plans import timeline
from tableforge.sources import skipping


@pytest.mark.parametrize("segments", [1, 4, 50])
def test_gaps_take_the_last_known_value(spark, segments):
    rows = [("a", 1, None), ("a", 2, "x"), ("a", 30, None), ("a", 31, "y"), ("a", 99, None), ("b", 5, None), ("b", 60, "z"), ("b", 61, None)]
    found = with_last_known(spark.createDataFrame(rows, "k string, n long, v string"), "k", ["n"], "v", "w", segments)
    assert {r["n"]: r["w"] for r in found.collect()} == {1: None, 2: "x", 30: "x", 31: "y", 99: "y", 5: None, 60: "z", 61: "z"}


def test_a_lookup_opens_few_files_and_finds_all_rows(spark, sf_small, tmp_path):
    whole = jobs.player_timeline(spark, sf_small)
    path = skipping.write_ranged(whole, str(tmp_path), timeline.TABLE, "player", "at", files=20)
    names = [r["player"] for r in whole.groupBy("player").count().orderBy(F.desc("count"), "player").limit(3).collect()]
    for name in [*names, "nobody", "O'Neil \\"]:
        found, wanted = timeline.look_up(spark, path, name), whole.where(F.col("player") == F.lit(name))
        assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
        assert len(found.inputFiles()) <= 3 < len(skipping.read_rows(spark, path).inputFiles())


def test_a_value_that_fills_several_files(spark, tmp_path):
    rows = spark.range(2_000).select(F.when(F.col("id") < 1_500, "same").otherwise(F.col("id").cast("string")).alias("player"), "id")
    path = skipping.write_ranged(rows, str(tmp_path), "t", "player", "id", files=10)
    found = skipping.read_matching(spark, path, "player", "same")
    assert found.count() == 1_500 and 3 < len(found.inputFiles()) < 10
