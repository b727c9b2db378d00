"""Named row rules shared by the listing contract and the analysis audits.

A rule is a name and a boolean ``Column`` that is true when a row breaks it. Rule
columns are never NULL, so they can be counted with ``count_if``, filtered on
and collected into arrays alike.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.dates import date_literal, utc_date


@dataclass(frozen=True)
class Rule:
    name: str
    violated: Column


def _strict(expr: Column) -> Column:
    return F.coalesce(expr, F.lit(False))


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in columns])


def id_pattern_regex(prefix: str = C.ID_PREFIX, digits: int = C.ID_DIGITS) -> str:
    # \A and \z anchor the whole value; Java's $ would accept a trailing newline.
    return rf"\A{prefix}[0-9]{{{digits}}}\z"


def breaks_pattern(col: str, regex: str) -> Column:
    return _strict(F.col(col).isNotNull() & ~F.col(col).rlike(regex))


def outside(col: str, lo, hi) -> Column:
    """Outside the inclusive range; NULL is not outside."""
    return _strict(~F.col(col).between(lo, hi))


def not_in(col: str, allowed: Sequence[str]) -> Column:
    """Not NULL and not one of ``allowed``, compared exactly."""
    return _strict(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))


def load_day(load_started_at: str = "load_started_at") -> Column:
    """The day a listing's contract window counts from: the UTC date its load started."""
    return utc_date(F.col(load_started_at))


def listing_contract(window_base: Column) -> list[Rule]:
    """The six rules of the listing contract, in report order.

    ``window_base`` is the day the contract window counts from: the load day for
    landed listings, the evaluation date for freshly generated ones.
    """
    return [
        Rule("not_null", _strict(any_null(C.LISTING_COLUMNS))),
        Rule("id_pattern", breaks_pattern("id", id_pattern_regex())),
        Rule("age_range", outside("age", C.AGE_MIN, C.AGE_MAX)),
        Rule("market_value_range", outside("market_value_euro", C.MARKET_VALUE_MIN, C.MARKET_VALUE_MAX)),
        Rule(
            "contract_window",
            outside(
                "contract_end_date",
                F.date_add(window_base, C.CONTRACT_MIN_DAYS),
                F.date_add(window_base, C.CONTRACT_MAX_DAYS),
            ),
        ),
        Rule("transfer_status", not_in("transfer_status", C.TRANSFER_STATUSES)),
    ]


def landed_listing_contract() -> list[Rule]:
    return listing_contract(load_day())


def generated_listing_contract(as_of: dt.date | str) -> list[Rule]:
    return listing_contract(date_literal(as_of))


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules a row breaks, in rule order (an empty array when none)."""
    return F.array_compact(F.array(*[F.when(r.violated, F.lit(r.name)) for r in rules]))


def breaks_none(rules: Sequence[Rule]) -> Column:
    return ~reduce(or_, [r.violated for r in rules])
