"""The analysis model's classifiers and audits on small made-up listings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableforge.functions.classify import contract_status, is_available, value_tier
from tableforge.operators import audits
from tableforge.plans.analysis import transfer_analysis

MODEL_SCHEMA = (
    "player_name string, current_club string, position string, market_value_euro bigint, "
    "contract_end_date date, age bigint, transfer_status string"
)


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x"))).first()[0]


@pytest.mark.parametrize(
    "value,tier",
    [(20_000_000, "Premium"), (19_999_999, "High Value"), (10_000_000, "High Value"), (5_000_000, "Mid Range"),
     (4_999_999, "Development"), (-1, "Development"), (None, "Development")],
)
def test_value_tier(spark, value, tier):
    assert _one(spark, value_tier, value, "bigint") == tier


@pytest.mark.parametrize(
    "as_of,end,status",
    [("2024-01-01", "2024-06-30", "Urgent"), ("2024-01-01", "2024-12-31", "Watch List"),
     ("2024-01-01", "2025-01-01", "Watch List"), ("2023-12-31", "2025-01-01", "Long Term"),
     ("2024-01-01", "2023-01-01", "Urgent"), ("2024-01-01", "2024-07-01", "Urgent"),
     ("2024-01-01", "2024-07-02", "Watch List"), ("2024-01-01", "2025-01-02", "Long Term"),
     ("2024-08-31", "2025-02-28", "Urgent"), ("2024-08-31", "2025-03-01", "Watch List"),
     ("2024-01-01", None, "Long Term")],
)
def test_contract_status(spark, as_of, end, status):
    value = dt.date.fromisoformat(end) if end else None
    assert _one(spark, lambda c: contract_status(c, as_of), value, "date") == status


@pytest.mark.parametrize(
    "value,flag", [("available", True), ("not available", False), ("Available", False), (" available ", False), (None, False)]
)
def test_availability(spark, value, flag):
    assert _one(spark, is_available, value, "string") is flag


def test_model_keeps_every_row_and_needs_no_id(spark):
    rows = [
        ("Made-up A", "Club", "FW", 20_000_000, dt.date(2024, 6, 30), 25, "available"),
        ("Made-up A", "Club", "FW", 20_000_000, dt.date(2024, 6, 30), 25, "available"),
        (None, None, None, None, None, None, None),
    ]
    out = transfer_analysis(spark.createDataFrame(rows, MODEL_SCHEMA), "2024-01-01").collect()
    assert len(out) == 3
    assert [r["value_tier"] for r in out] == ["Premium", "Premium", "Development"]
    assert out[2]["contract_status"] == "Long Term" and out[2]["is_available"] is False


def test_all_null_row_fails_only_not_null(spark):
    rows = [(None, None, None, None, None, None, None), ("P", "C", "MF", 2_000_000, dt.date(2025, 6, 1), 20, "available")]
    analysis = transfer_analysis(spark.createDataFrame(rows, MODEL_SCHEMA), "2024-01-01")
    report = {r["audit"]: (r["violations"], r["passed"]) for r in audits.audit_suite(analysis, "2024-01-01").collect()}
    assert report["not_null"] == (1, False)
    assert report["number_of_rows"] == (2, True)
    for name in ("assert_valid_market_values", "assert_valid_age_range", "assert_valid_contract_dates", "assert_valid_transfer_status"):
        assert report[name] == (0, True), name


@pytest.mark.parametrize("rows,passed", [(0, False), (1, False), (2, True)])
def test_row_count_threshold_is_strict(spark, rows, passed):
    df = spark.createDataFrame([("P", "C", "MF", 2_000_000, dt.date(2025, 6, 1), 20, "available")] * rows, MODEL_SCHEMA)
    assert audits.audit_row_count(df, threshold=1).first()["passed"] is passed
    assert audits.audit_row_count(df, threshold=1, inclusive=True).first()["passed"] is (rows >= 1)


def test_audit_bounds(spark):
    rows = [
        ("a", "c", "p", 999_999, dt.date(2023, 12, 31), 14, "x"),
        ("b", "c", "p", 1_000_000, dt.date(2024, 1, 1), 15, "available"),
        ("c", "c", "p", 100_000_000, dt.date(2030, 1, 1), 100, "unavailable"),
        ("d", "c", "p", 100_000_001, dt.date(2024, 1, 2), 101, "UNAVAILABLE"),
    ]
    analysis = transfer_analysis(spark.createDataFrame(rows, MODEL_SCHEMA), "2024-01-01")
    assert {r["player_name"] for r in audits.audit_market_values(analysis).collect()} == {"a", "d"}
    assert {r["player_name"] for r in audits.audit_age_range(analysis).collect()} == {"a", "d"}
    assert {r["player_name"] for r in audits.audit_contract_dates(analysis, "2024-01-01").collect()} == {"a"}
    assert {r["player_name"] for r in audits.audit_transfer_status(analysis).collect()} == {"a", "d"}
