"""Audited publication: failing audits keep the old version, reruns are skipped, restatements rebuild."""

import datetime as dt

from pyspark.sql import functions as F

from tableforge.operators.listings import current_listings
from tableforge.plans import refresh
from tableforge.schemas import TRANSFER_LISTINGS
from tableforge.sources import tables
from tableforge.sources.landed import read_landed
from tableforge.streaming.refresh_stream import periodic_refresh_stream
from tableforge.functions.rules import landed_listing_contract
from tableforge.functions.rules import breaks_none


def _clean_raw(spark, sf_dir, tmp_path):
    # Only rows that pass every rule, so every audit passes at an early evaluation date.
    raw = read_landed(spark, sf_dir, "transfer_listings")
    clean = current_listings(raw).where(breaks_none(landed_listing_contract()))
    path = str(tmp_path / "clean_raw")
    clean.write.parquet(path)
    return spark.read.schema(TRANSFER_LISTINGS).parquet(path)


def _runs(spark, store):
    return tables.read_log(spark, f"{store}/{refresh.RUN_LOG}", refresh.RUN_SCHEMA).count()


def test_publish_skip_and_restate(spark, sf_mid, tmp_path):
    raw = _clean_raw(spark, sf_mid, tmp_path)
    store = str(tmp_path / "store")
    as_of = dt.date(2023, 1, 1)
    report = refresh.refresh_transfer_analysis(spark, raw, store, as_of).collect()
    assert all(r["published"] and r["passed"] for r in report)
    version = tables.current_version(spark, store, refresh.ANALYSIS_TABLE)
    assert spark.table(refresh.ANALYSIS_TABLE).count() == raw.count()
    again = refresh.refresh_transfer_analysis(spark, raw, store, as_of).collect()
    assert sorted(again) == sorted(report) and _runs(spark, store) == 1
    refresh.restate_transfer_analysis(spark, raw, store, as_of)
    assert _runs(spark, store) == 2
    assert tables.current_version(spark, store, refresh.ANALYSIS_TABLE) != version


def test_failed_audit_keeps_previous_version(spark, sf_mid, tmp_path):
    raw = _clean_raw(spark, sf_mid, tmp_path)
    store = str(tmp_path / "store2")
    refresh.refresh_transfer_analysis(spark, raw, store, dt.date(2023, 1, 1))
    good = tables.current_version(spark, store, refresh.ANALYSIS_TABLE)
    dirty = read_landed(spark, sf_mid, "transfer_listings")
    report = refresh.refresh_transfer_analysis(spark, dirty, store, dt.date(2025, 1, 1)).collect()
    assert not any(r["published"] for r in report)
    assert tables.current_version(spark, store, refresh.ANALYSIS_TABLE) == good
    expired = {r["audit"]: r["violations"] for r in report}["assert_valid_contract_dates"]
    assert expired > 0
    assert spark.read.parquet(good).where(F.col("contract_end_date") < F.lit(dt.date(2023, 1, 1))).count() == 0


def test_new_data_under_an_old_file_name_is_rebuilt(spark, sf_mid, tmp_path):
    raw = _clean_raw(spark, sf_mid, tmp_path)
    half, whole = raw.where(F.col("record_id") % 2 == 0).coalesce(1), raw.coalesce(1)
    half.write.parquet(str(tmp_path / "half"))
    whole.write.parquet(str(tmp_path / "whole"))
    landed = tmp_path / "landed" / "part-0.parquet"
    landed.parent.mkdir()
    store, as_of = str(tmp_path / "store4"), dt.date(2023, 1, 1)
    for source in ("half", "whole"):
        landed.write_bytes(next((tmp_path / source).glob("*.parquet")).read_bytes())
        periodic_refresh_stream(spark, str(landed.parent), store, as_of)
        assert spark.table(refresh.ANALYSIS_TABLE).count() == spark.read.parquet(str(tmp_path / source)).count()
    assert _runs(spark, store) == 2


def test_refresh_after_a_restatement_publishes_again(spark, sf_mid, tmp_path):
    raw = _clean_raw(spark, sf_mid, tmp_path)
    store = str(tmp_path / "store3")
    first, other = dt.date(2023, 1, 1), dt.date(2022, 1, 1)
    refresh.refresh_transfer_analysis(spark, raw, store, first)
    refresh.restate_transfer_analysis(spark, raw, store, other)
    restated = tables.current_version(spark, store, refresh.ANALYSIS_TABLE)
    refresh.refresh_transfer_analysis(spark, raw, store, first)
    assert tables.current_version(spark, store, refresh.ANALYSIS_TABLE) != restated
