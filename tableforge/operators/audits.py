"""Audits of the staging analysis table.

Each audit returns the offending rows; any returned row fails it. ``audit_suite``
evaluates all of them in one aggregate over one scan and reports
``(audit, violations, passed)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.dates import date_literal
from tableforge.functions.rules import Rule, any_null, not_in, outside


def analysis_audit_rules(as_of: dt.date | str = C.DEFAULT_AS_OF) -> list[Rule]:
    """The row audits of the analysis table, in report order (the row count audit is separate)."""
    return [
        Rule("not_null", F.coalesce(any_null(C.ANALYSIS_CARRIED), F.lit(False))),
        Rule("assert_valid_market_values", outside("market_value_euro", C.MARKET_VALUE_MIN, C.MARKET_VALUE_MAX)),
        Rule("assert_valid_age_range", outside("age", C.AGE_MIN, C.AGE_MAX)),
        Rule(
            "assert_valid_contract_dates",
            F.coalesce(F.col("contract_end_date") < date_literal(as_of), F.lit(False)),
        ),
        Rule("assert_valid_transfer_status", not_in("transfer_status", C.TRANSFER_STATUSES)),
    ]


def _rule(name: str, as_of) -> Rule:
    return next(r for r in analysis_audit_rules(as_of) if r.name == name)


def audit_not_null(analysis: DataFrame) -> DataFrame:
    return analysis.where(_rule("not_null", C.DEFAULT_AS_OF).violated)


def audit_market_values(analysis: DataFrame) -> DataFrame:
    return analysis.where(_rule("assert_valid_market_values", C.DEFAULT_AS_OF).violated)


def audit_age_range(analysis: DataFrame) -> DataFrame:
    return analysis.where(_rule("assert_valid_age_range", C.DEFAULT_AS_OF).violated)


def audit_contract_dates(analysis: DataFrame, as_of: dt.date | str = C.DEFAULT_AS_OF) -> DataFrame:
    return analysis.where(_rule("assert_valid_contract_dates", as_of).violated)


def audit_transfer_status(analysis: DataFrame) -> DataFrame:
    return analysis.where(_rule("assert_valid_transfer_status", C.DEFAULT_AS_OF).violated)


def audit_row_count(analysis: DataFrame, threshold: int = 1, inclusive: bool = False) -> DataFrame:
    """One row: the table's row count, the threshold and whether the count passes it."""
    count = F.count(F.lit(1))
    passed = count >= F.lit(threshold) if inclusive else count > F.lit(threshold)
    return analysis.agg(count.alias("row_count"), F.lit(threshold).cast("long").alias("threshold"), passed.alias("passed"))


def audit_suite(
    analysis: DataFrame,
    as_of: dt.date | str = C.DEFAULT_AS_OF,
    row_threshold: int = 1,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """All audits of the analysis table in one pass: ``(audit, violations, passed)``.

    The row audits are ``count_if`` aggregates and the row count is ``count``, so
    one scan with a partial and a final aggregate answers all six. The one-row
    result is unpivoted with ``stack``.
    """
    rules = list(rules) if rules is not None else analysis_audit_rules(as_of)
    totals = analysis.agg(
        F.count(F.lit(1)).alias("number_of_rows"), *[F.count_if(r.violated).alias(r.name) for r in rules]
    )
    names = ["not_null", "number_of_rows"] + [r.name for r in rules if r.name != "not_null"]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    long = totals.selectExpr(f"stack({len(names)}, {pairs}) as (audit, violations)")
    passed = F.when(F.col("audit") == "number_of_rows", F.col("violations") > row_threshold).otherwise(
        F.col("violations") == 0
    )
    return long.select("audit", F.col("violations").cast("long"), passed.alias("passed"))
