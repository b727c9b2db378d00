"""Reports on the current listings: approximate value bands against exact ranks."""

import math
from collections import defaultdict

from tableforge import jobs
from tableforge.operators.listings import current_listings
from tableforge.plans.analysis import QUANTILE_ACCURACY, position_value_bands, transfer_analysis
from tableforge.sources.landed import read_landed


def _rank_window(values, q):
    """The inclusive range of 1-based ranks a q-quantile may take, allowing the summary's rank error."""
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(n / QUANTILE_ACCURACY) + 1
    return max(1, target - slack), min(n, target + slack)


def _check_bands(spark, data_dir):
    raw = read_landed(spark, data_dir, "transfer_listings")
    got = {(r["position"], r["value_tier"]): r for r in position_value_bands(raw).collect()}
    groups = defaultdict(list)
    counts = defaultdict(int)
    for r in transfer_analysis(current_listings(raw)).select("position", "value_tier", "market_value_euro").collect():
        counts[(r[0], r[1])] += 1
        if r[2] is not None:
            groups[(r[0], r[1])].append(r[2])
    assert set(got) == set(counts)
    for key, n in counts.items():
        row = got[key]
        values = sorted(groups[key])
        assert row["listings"] == n and row["valued"] == len(values)
        if not values:
            assert row["median_value"] is None and row["p90_value"] is None
            continue
        for q, name in ((0.5, "median_value"), (0.9, "p90_value")):
            lo, hi = _rank_window(values, q)
            assert values[lo - 1] <= row[name] <= values[hi - 1], (key, name)


def test_value_bands_match_exact_ranks(spark, sf_mid):
    _check_bands(spark, sf_mid)


def test_value_bands_on_odd_rows(spark, odd_dir):
    _check_bands(spark, odd_dir)


def test_freshness_names_the_newest_load(spark, sf_small):
    out = jobs.load_freshness(spark, sf_small).collect()
    raw = read_landed(spark, sf_small, "transfer_listings")
    newest = {(r["league"], r["season"]): r["load_id"] for r in current_listings(raw).select("league", "season", "load_id").distinct().collect()}
    assert {(r["league"], r["season"]): r["newest_load_id"] for r in out} == newest
    assert all(r["days_since_newest"] is not None for r in out if r["newest_started_at"] is not None)
