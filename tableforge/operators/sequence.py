"""The next or previous row of each row within a key, in a total order, at scale.

A plain ``lead``/``lag`` over ``Window.partitionBy(key).orderBy(...)`` sorts every
key in one task, so a key holding a third of all rows would run in one task.
Here each key is cut into segments by ranges of its leading numeric order
column (for a change log, the log position). Neighbours are found inside a
segment with a window over ``(key, segment)``; the rows at a segment's edge
take the first (or last) row of the adjacent non-empty segment of the same key,
found on the one-row-per-segment table. A hot key is therefore spread over as
many tasks as it has segments, and no pairs of rows are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableforge.session import shuffle_partitions


def with_neighbour(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    out: str,
    direction: str = "next",
    segments: int | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Append ``out``: a struct of ``order`` and ``carry`` columns of the neighbouring row.

    ``order`` must be a total order within ``key`` whose first column is an
    integer (ties broken by the remaining columns). ``direction`` is ``"next"``
    or ``"previous"``; rows without a neighbour get NULL. ``key`` must not be NULL.
    ``segments`` is the number of log-position ranges (default four per shuffle
    partition); it changes only how work is split, never the result.
    ``bounds`` is a frame with the same range of the first order column that is cheaper
    to scan than ``df``, such as the raw log that ``df`` was cleaned from.
    """
    if direction not in ("next", "previous"):
        raise ValueError(f"direction must be 'next' or 'previous', not {direction!r}")
    lead_col = order[0]
    segments = segments or 4 * shuffle_partitions(df.sparkSession)
    lo, hi = (df if bounds is None else bounds).agg(F.min(lead_col), F.max(lead_col)).first()
    fields = [*order, *[c for c in carry if c not in order]]
    row = F.struct(*fields)
    if lo is None:
        return df.withColumn(out, F.lit(None).cast(df.select(row.alias("r")).schema["r"].dataType))
    width = max(1, (int(hi) - int(lo)) // segments + 1)
    seg = F.expr(f"(`{lead_col}` - ({int(lo)})) div {width}")

    x = df.withColumn("_seg", seg)
    in_segment = Window.partitionBy(key, "_seg").orderBy(*order)
    by_segment = Window.partitionBy(key).orderBy("_seg")
    if direction == "next":
        x = x.withColumn("_inner", F.lead(row).over(in_segment))
        edge = x.groupBy(key, "_seg").agg(F.min(row).alias("_edge"))
        adjacent = edge.select(key, "_seg", F.lead("_edge").over(by_segment).alias("_adjacent"))
    else:
        x = x.withColumn("_inner", F.lag(row).over(in_segment))
        edge = x.groupBy(key, "_seg").agg(F.max(row).alias("_edge"))
        adjacent = edge.select(key, "_seg", F.lag("_edge").over(by_segment).alias("_adjacent"))
    return (
        x.join(adjacent, [key, "_seg"], "left")
        .withColumn(out, F.coalesce("_inner", "_adjacent"))
        .drop("_seg", "_inner", "_adjacent")
    )


def with_last_known(df: DataFrame, key: str, order: Sequence[str], column: str, out: str, segments: int | None = None) -> DataFrame:
    """Append ``out``: ``column``, or where it is NULL, that of the nearest earlier row of ``key`` that has one.

    ``order`` is as for :func:`with_neighbour`, and keys are cut into segments in the same
    way, so the longest history is still filled in by many tasks.
    """
    segments = segments or 4 * shuffle_partitions(df.sparkSession)
    low, high = df.agg(F.min(order[0]), F.max(order[0])).first()
    width = max(1, ((high or 0) - (low or 0)) // segments + 1)
    parted = df.withColumn("_seg", F.expr(f"(`{order[0]}` - ({low or 0})) div {width}"))
    inside = Window.partitionBy(key, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parted = parted.withColumn("_inner", F.last(column, ignorenulls=True).over(inside))
    known = F.max(F.when(F.col(column).isNotNull(), F.struct(*order, column)))
    ends = parted.groupBy(key, "_seg").agg(known.alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(key, "_seg", F.last("_end", ignorenulls=True).over(earlier)[column].alias("_before"))
    return parted.join(before, [key, "_seg"]).withColumn(out, F.coalesce("_inner", "_before")).drop("_seg", "_inner", "_before")
