"""Physical plans: the model needs no shuffle, checks scan once, filters reach the scan, no row-at-a-time Python."""

import pytest

from tableforge import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_is_one_scan_with_no_shuffle_and_pruned_columns(spark, sf_small):
    plan = _plan(jobs.transfer_analysis(spark, sf_small))
    assert plan.count("Scan parquet") == 1
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert "record_id" not in plan and "load_id" not in plan


@pytest.mark.parametrize("name", ["validate_contract", "audit_suite", "column_profile_approx", "check_required"])
def test_checks_read_the_table_once(spark, sf_small, name):
    assert _plan(getattr(jobs, name)(spark, sf_small)).count("Scan parquet") == 1


def test_current_listings_are_filtered_where_they_are_read(spark, sf_small):
    plan = _plan(jobs.current_listings(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_season_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.season_stats_scan(spark, sf_small))
    assert "PushedFilters: [IsNotNull(key.league), IsNotNull(key.season), EqualTo(key.league" in plan


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf_small):
    assert "WindowGroupLimit" in _plan(jobs.top_valued_available(spark, sf_small))


@pytest.mark.parametrize("name", ["club_squad_value", "club_transfers", "normalize_strings", "synthetic_columns"])
def test_no_row_at_a_time_python(spark, sf_small, name):
    assert "BatchEvalPython" not in _plan(getattr(jobs, name)(spark, sf_small))
