"""Join sides that are small in practice but not bounded by the data.

A table of one row per load, or per league and season, is tiny next to the
listings it filters, yet nothing in the data caps its size. Left to the
optimizer, such a side is broadcast only when its estimated size is small;
on a large input the estimate (derived from the scan) is large, so the plan
shuffles every listing row by the join key before adaptive execution can see
how small the side really is. Here the side is written once to the shared
checkpoint folder, which also cuts its lineage, counted, and broadcast only
when it holds at most ``max_rows`` rows; otherwise it is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.session import checkpoint_base

# Largest join side broadcast to every executor: a million narrow rows is tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def measured_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` materialized once; marked for broadcast when it has at most ``max_rows`` rows."""
    checkpoint_base(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
