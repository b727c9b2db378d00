"""Latest statistics, season rollups, column and stage profiles."""

import duckdb
from pyspark.sql import functions as F

from tableforge import jobs
from tableforge.operators import profile, stats
from tableforge.sources.landed import landed_path, read_landed


def test_latest_keeps_one_newest_row_per_key(spark, odd_dir):
    raw = read_landed(spark, odd_dir, "player_stats")
    latest = stats.latest_season_stats(raw)
    assert latest.columns == raw.columns
    assert latest.count() == raw.select("key").distinct().count()
    newest = raw.groupBy("key").agg(F.max("fetched_at").alias("fetched_at"))
    assert latest.select("key", "fetched_at").exceptAll(newest).count() == 0
    assert latest.exceptAll(raw).count() == 0


def test_rollup_matches_an_independent_count(spark, sf_mid):
    got = {(r["league"], r["season"], r["team"]): r for r in jobs.season_stats_rollup(spark, sf_mid).collect()}
    con = duckdb.connect()
    want = con.execute(
        f"""
        WITH l AS (SELECT key, arg_max(playing_time, fetched_at) AS pt, arg_max(performance, fetched_at) AS pf
                   FROM read_parquet('{landed_path(sf_mid, "player_stats")}') GROUP BY key)
        SELECT key.league, key.season, key.team, count(*), sum(pt.mins), sum(pf.gls)
        FROM l GROUP BY ALL
        """
    ).fetchall()
    assert len(got) == len(want)
    for league, season, team, players, minutes, goals in want:
        row = got[(league, season, team)]
        assert row["players"] == players
        # Re-fetches at the same instant may differ, so totals are compared within the few such rows.
        assert abs(row["minutes"] - minutes) <= 400 and abs(row["goals"] - goals) <= 5


def test_column_profile_counts(spark, odd_dir):
    df = read_landed(spark, odd_dir, "transfer_listings")
    got = {r["column_name"]: r for r in profile.column_profile_approx(df).collect()}
    total = df.count()
    for name in df.columns:
        exact_nulls = df.where(F.col(name).isNull()).count()
        exact_distinct = df.select(name).where(F.col(name).isNotNull()).distinct().count()
        row = got[name]
        assert row["rows"] == total and row["nulls"] == exact_nulls
        assert abs(row["distinct_approx"] - exact_distinct) <= max(1, 0.05 * exact_distinct), name
    assert got["record_id"]["data_type"] == "bigint" and got["chunk_no"]["data_type"] == "int"


def test_column_profile_of_an_empty_table_lists_every_column(spark, odd_dir):
    df = read_landed(spark, odd_dir, "transfer_listings").limit(0)
    got = profile.column_profile_approx(df).collect()
    assert sorted(r["column_name"] for r in got) == sorted(df.columns)
    assert {(r["rows"], r["nulls"], r["distinct_approx"]) for r in got} == {(0, 0, 0)}


def test_stage_profile_samples_come_from_two_rows(spark, sf_small):
    out = jobs.stage_profile(spark, sf_small)
    by_stage = {}
    for r in out.collect():
        by_stage.setdefault(r["stage"], []).append(r)
    assert set(by_stage) == {"raw", "flat", "final"}
    assert [r["column_name"] for r in sorted(by_stage["final"], key=lambda r: r["position"])] == [
        "current_club", "player_name", "position", "age", "nation", "id", "market_value_euro",
        "contract_end_date", "transfer_status"]
    flat = sorted(by_stage["flat"], key=lambda r: r["position"])
    assert [r["column_name"] for r in flat][:4] == ["league", "season", "team", "player"]
    assert by_stage["raw"][0]["data_type"].startswith("struct<league:string")
    rows = read_landed(spark, sf_small, "player_stats_flat")
    assert len(flat) == len(rows.columns) + 1
