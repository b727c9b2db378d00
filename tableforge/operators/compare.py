"""Reconciliation of two versions of a table as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.operators.reshape import quoted


def table_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``expected`` and ``actual``.

    ``side`` is ``missing`` when expected has more copies and ``unexpected`` when
    actual has more; ``copies`` is the difference. Rows compare on all columns,
    NULL equal to NULL. One union and one aggregate with map-side partial
    counting, instead of two ``exceptAll`` passes.
    """
    cols = expected.columns
    tagged = expected.select(*[quoted(c) for c in cols], F.lit(1).alias("_w")).unionByName(
        actual.select(*[quoted(c) for c in cols], F.lit(-1).alias("_w"))
    )
    net = tagged.groupBy(*[quoted(c) for c in cols]).agg(F.sum("_w").alias("_net")).where(F.col("_net") != 0)
    side = F.when(F.col("_net") > 0, F.lit("missing")).otherwise(F.lit("unexpected"))
    return net.select(side.alias("side"), *[quoted(c) for c in cols], F.abs("_net").cast("long").alias("copies"))
