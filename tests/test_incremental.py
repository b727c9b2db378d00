"""The incremental analysis: equal to a full rebuild after every batch, however the batches are run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableforge.operators.changelog import current_state_analysis
from tableforge.plans import incremental
from tableforge.sources import tables
from tableforge.sources.landed import read_landed


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_runs_in_steps_equal_one_run_and_a_full_rebuild(spark, request, tmp_path, which):
    changes = read_landed(spark, request.getfixturevalue(which), "listing_changes")
    first, last = changes.agg(F.min("captured_at"), F.max("captured_at")).first()
    middle = (first + (last - first) / 2).date()
    steps, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    incremental.apply_batches(spark, changes, steps, before=middle)
    captured = changes.where(F.col("captured_at") < F.lit(str(middle)).cast("timestamp"))
    assert same(incremental.read_analysis(spark, steps), current_state_analysis(captured))
    report = incremental.apply_batches(spark, changes, steps)
    assert same(report, incremental.apply_batches(spark, changes, whole))
    for store in (steps, whole):
        assert same(incremental.read_analysis(spark, store), current_state_analysis(changes))
        assert same(incremental.read_analysis(spark, store, after=middle - dt.timedelta(days=1)), current_state_analysis(captured))
    # Running finished batches again writes nothing.
    versions = len(list((tmp_path / "steps" / incremental.TABLE).iterdir()))
    assert same(incremental.apply_batches(spark, changes, steps), report)
    assert len(list((tmp_path / "steps" / incremental.TABLE).iterdir())) == versions == 2


def test_no_changes_and_another_date(spark, sf_small, tmp_path):
    changes = read_landed(spark, sf_small, "listing_changes")
    store = str(tmp_path)
    assert incremental.apply_batches(spark, changes.limit(0), store).isEmpty()
    with pytest.raises(ValueError, match="no batch"):
        incremental.read_analysis(spark, store)
    incremental.apply_batches(spark, changes, store)
    with pytest.raises(ValueError, match="classified at"):
        incremental.apply_batches(spark, changes, store, as_of="2025-03-01")
    assert tables.read_log(spark, f"{store}/{incremental.BATCH_LOG}").select("as_of").distinct().count() == 1
