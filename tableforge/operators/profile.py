"""Profiles of tables and ingest stages, as tables rather than printed output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableforge.operators.reshape import quoted

# Relative standard deviation for HyperLogLog++: 5% relative error at 95% confidence needs about 2.5%.
DISTINCT_RSD = 0.02


def column_profile_approx(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row per column: name, lower-case SQL type, rows, exact NULLs, approximate distinct values.

    Each row is unpivoted into one cell per column, ``(position, 64-bit hash of
    the value)`` with NULL kept as NULL, and the cells are grouped by position.
    Every column thus gets its own HyperLogLog++ sketch in a grouped aggregate
    with map-side partial aggregation: a task sends one small row per column to
    the shuffle, and no single aggregation buffer holds the sketches of all
    columns at once. Hash collisions between distinct values are negligible
    next to the sketch's own error. The list of columns comes from the schema,
    so an empty table still has one row per column, with zero counts.
    """
    fields = df.schema.fields
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.when(quoted(f.name).isNotNull(), F.xxhash64(quoted(f.name))).alias("h"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counts = (
        df.select(F.inline(cells))
        .groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("h").isNull()).alias("nulls"),
            F.approx_count_distinct("h", rsd).alias("distinct_approx"),
        )
    )
    columns = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position INT, column_name STRING, data_type STRING",
    )
    return (
        columns.join(F.broadcast(counts), "position", "left")
        .select(
            "column_name",
            "data_type",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.col("distinct_approx"), F.lit(0)).cast("long").alias("distinct_approx"),
        )
    )


def stage_profile(stages: Sequence[tuple[str, DataFrame]], sample_order: str | None = None) -> DataFrame:
    """One row per stage and column: position, name, lower-case SQL type and two sample values.

    The two samples of a stage come from the same two rows: the two with the
    smallest hash of the whole row, a bounded top-k (``orderBy().limit(2)``),
    so the choice is stable and no stage is collected.
    """
    out = None
    for stage, df in stages:
        fields = df.schema.fields
        cells = [f"c{i}" for i in range(len(fields))]
        order = F.xxhash64(*[quoted(f.name) for f in fields])
        sample = (
            df.select(*[quoted(f.name).cast("string").alias(c) for c, f in zip(cells, fields)], order.alias("_h"))
            .orderBy("_h", *cells)
            .limit(2)
        )
        ranked = sample.withColumn("_i", F.row_number().over(Window.orderBy("_h", *cells)))
        wide = ranked.agg(
            *[F.max(F.when(F.col("_i") == k, F.col(c))).alias(f"{c}_{k}") for c in cells for k in (1, 2)]
        )
        entries = ", ".join(
            f"{i + 1}, '{f.name.replace(chr(39), chr(39) * 2)}', '{f.dataType.simpleString()}', c{i}_1, c{i}_2"
            for i, f in enumerate(fields)
        )
        rows = wide.selectExpr(
            f"stack({len(fields)}, {entries}) AS (position, column_name, data_type, sample_1, sample_2)"
        ).select(
            F.lit(stage).alias("stage"),
            F.col("position").cast("int"),
            "column_name",
            "data_type",
            "sample_1",
            "sample_2",
        )
        out = rows if out is None else out.unionByName(rows)
    return out
