"""Loading season exports: rejected exports, kept rows, superseded exports and the published analysis."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableforge.plans import exports
from tableforge.schemas import SEASON_EXPORTS
from tableforge.sources import tables


def made_export(spark, export_id, day, ages, season="2425"):
    """A made-up export of one league with one row per age text."""
    at = dt.datetime(2024, 9, day, tzinfo=dt.timezone.utc)
    rows = [
        (day * 100 + i, export_id, at, at, 0, "A", season, "Club", f"Player {i}", "ENG", "MF", age, 2000, 1, 90, 0, 0)
        for i, age in enumerate(ages)
    ]
    return spark.createDataFrame(rows, SEASON_EXPORTS)


def seen(df):
    return {(r["season"], r["export_id"], r["n"]) for r in df.groupBy("season", "export_id").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_stopped_and_older_exports_leave_earlier_rows(spark, tmp_path):
    store = str(tmp_path)
    run = lambda *frames: seen(exports.season_exports_to_analysis(spark, spark.createDataFrame([], SEASON_EXPORTS) if not frames else frames[0], store))
    both = made_export(spark, "e1", 5, ["27-1", "30"]).unionByName(made_export(spark, "f1", 5, ["20-3"], season="2324"))
    assert run(both) == {("2425", "e1", 2), ("2324", "f1", 1)}
    # A broken newer export and an intact older one both change nothing.
    assert run(made_export(spark, "e2", 6, ["27-1", "n/a", "12-3"])) == {("2425", "e1", 2), ("2324", "f1", 1)}
    assert run(made_export(spark, "e0", 4, ["27-1"])) == {("2425", "e1", 2), ("2324", "f1", 1)}
    assert run(made_export(spark, "e3", 7, ["21-1", "22-2", "23-3"])) == {("2425", "e3", 3), ("2324", "f1", 1)}
    log = tables.read_log(spark, f"{store}/{exports.LOAD_LOG}")
    assert [tuple(b) for b in log.where("export_id = 'e2'").first()["broken"]] == [("not_null", 1), ("age_range", 1)]


def test_too_few_rows_publish_nothing(spark, tmp_path):
    assert exports.season_exports_to_analysis(spark, made_export(spark, "e1", 5, ["27-1"]), str(tmp_path)).count() == 0


def test_missing_and_mistyped_columns_are_named(spark, tmp_path):
    broken = made_export(spark, "e1", 5, ["27-1"]).drop("nation").withColumn("born", F.lit("x"))
    with pytest.raises(ValueError, match="nation is missing, born is mistyped"):
        exports.season_exports_to_analysis(spark, broken, str(tmp_path))


def test_landed_exports_match_the_publication_log(spark, sf_mid):
    from tableforge import jobs

    live = jobs.export_publication_log(spark, sf_mid).where("outcome = 'published'").groupBy("league", "season").agg(F.max(F.struct("started_at", "export_id", "rows")).alias("x"))
    expected = {(r["league"], r["season"], r["export_id"], r["rows"]) for r in live.select("league", "season", "x.*").collect()}
    got = jobs.season_exports_to_analysis(spark, sf_mid).groupBy("league", "season", "export_id").count()
    assert {tuple(r) for r in got.collect()} == expected
