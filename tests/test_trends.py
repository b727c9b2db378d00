"""Market trends from stored profiles against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableforge.plans import trends
from tableforge.schemas import TRANSFER_LISTINGS
from tableforge.sources.landed import read_landed


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_trend_is_close_to_exact_counts(spark, request, tmp_path, which):
    rows = read_landed(spark, request.getfixturevalue(which), "transfer_listings")
    plain, starts = rows.select("league", "season", "load_id", "load_started_at", "player_name", "market_value_euro").collect(), {}
    for r in plain:
        load = (r["league"], r["season"], r["load_id"])
        starts[load] = min(starts.get(load, r["load_started_at"]), r["load_started_at"])
    number = lambda at: at.year * 12 + at.month - 1
    found = {(r["league"], number(r["month"])): r for r in trends.market_trend(trends.store_profiles(spark, rows, str(tmp_path))).collect()}
    assert set(found) == {(load[0], number(at)) for load, at in starts.items()}
    for (league, month), row in found.items():
        within = {load for load, at in starts.items() if load[0] == league and month - 2 <= number(at) <= month}
        own = [r for r in plain if (r["league"], r["season"], r["load_id"]) in within]
        assert (row["loads"], row["listings"], row["month"].day) == (len(within), len(own), 1)
        players = len({r["player_name"] for r in own} - {None})
        assert abs(row["players"] - players) <= max(1, 0.05 * players)
        values = [r["market_value_euro"] for r in own if r["market_value_euro"] is not None]
        for value, share in ((row["median_value"], 0.5), (row["p90_value"], 0.9)):
            assert value in values
            assert sum(v < value for v in values) <= (share + 0.02) * len(values)
            assert sum(v <= value for v in values) >= (share - 0.02) * len(values)


def test_a_further_load_adds_one_profile(spark, tmp_path):
    """The loads are made up for the test; one has neither names nor values."""
    at = lambda month: dt.datetime(2024, month, 3, tzinfo=dt.timezone.utc)
    load = lambda load_id, month, players, value: [
        (i, load_id, at(month), at(month), 0, "A", "2425", None, p, None, None, None, None, value, None, None) for i, p in enumerate(players)
    ]
    made = lambda rows: spark.createDataFrame([dict(zip(columns, r, strict=True)) for r in rows], TRANSFER_LISTINGS)
    columns = ["record_id", "load_id", "load_started_at", "loaded_at", "chunk_no", "league", "season", "current_club", "player_name", "position", "nation", "age", "id", "market_value_euro", "contract_end_date", "transfer_status"]
    first = load("x", 1, [None], None)
    assert tuple(trends.market_trend(trends.store_profiles(spark, made(first), str(tmp_path))).first())[2:] == (1, 1, 0, None, None)
    files = set((tmp_path / trends.PROFILES).glob("*.parquet"))
    # The rows of a load that has a profile are not looked at again.
    later = load("x", 1, ["new"] * 5, 7) + load("y", 3, ["p", "q", "q"], 5) + load("z", 6, ["r"], 9)
    profiles = trends.store_profiles(spark, made(later), str(tmp_path))
    assert files < set((tmp_path / trends.PROFILES).glob("*.parquet")) and profiles.count() == 3
    found = {r["month"].month: tuple(r)[2:] for r in trends.market_trend(profiles).collect()}
    assert found == {1: (1, 1, 0, None, None), 3: (2, 4, 2, 5, 5), 6: (1, 1, 1, 9, 9)}
    assert trends.store_profiles(spark, made(later), str(tmp_path)).count() == 3
    assert trends.market_trend(trends.load_profiles(made([]).where(F.lit(False)))).isEmpty()
