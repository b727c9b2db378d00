"""Classification expressions of the transfer analysis model.

Every classifier sends NULL to its last branch, as a searched CASE does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.dates import date_literal


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_tier(
    value: Column | str = "market_value_euro",
    tiers: Sequence[tuple[int, str]] = C.VALUE_TIERS,
    default: str = C.DEFAULT_VALUE_TIER,
) -> Column:
    """First tier whose inclusive lower threshold the value reaches; else ``default`` (NULL included)."""
    value = _col(value)
    expr = None
    for threshold, label in tiers:
        expr = F.when(value >= threshold, label) if expr is None else expr.when(value >= threshold, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def contract_status(
    end_date: Column | str = "contract_end_date",
    as_of: dt.date | str = C.DEFAULT_AS_OF,
    bands: Sequence[tuple[int, str]] = C.CONTRACT_BANDS,
    default: str = C.DEFAULT_CONTRACT_STATUS,
) -> Column:
    """First band whose end (``as_of`` plus whole calendar months) the date does not pass.

    ``add_months`` keeps the day and clamps to the month's end, so Aug 31 plus six
    months is Feb 28 (29 in a leap year). Past dates fall in the first band and
    NULL in ``default``.
    """
    end_date = _col(end_date)
    base = date_literal(as_of)
    expr = None
    for months, label in bands:
        bound = F.add_months(base, months)
        expr = F.when(end_date <= bound, label) if expr is None else expr.when(end_date <= bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def is_available(status: Column | str = "transfer_status", value: str = C.AVAILABLE) -> Column:
    """True only for exactly ``value``; other text and NULL give false (never NULL)."""
    return _col(status).eqNullSafe(F.lit(value))
