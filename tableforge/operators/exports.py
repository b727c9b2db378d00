"""Season exports: which of the repeated exports of a league and season readers see.

An export is one snapshot of a league and season, named by ``EXPORT_KEYS``. It lands in
chunks, so it is complete only when its last chunk has landed, which may be after a
newer export has started. An export with any row that breaks a rule is rejected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.functions.rules import any_null, outside
from tableforge.operators.reshape import parse_years

EXPORT_KEYS = ("league", "season", "export_id")


def export_report(exports: DataFrame, required: Sequence[str] = ("team", "player", "pos", "nation", "age")) -> DataFrame:
    """One row per export: its start, completion, rows, and rows that break each rule.

    ``not_null`` counts rows without one of the ``required`` columns or a readable age,
    ``age_range`` rows whose age is outside the contract's bounds.
    """
    rows = exports.withColumn("age", parse_years(F.col("age")))
    return rows.groupBy(*EXPORT_KEYS).agg(
        F.min("export_started_at").alias("started_at"),
        F.max("landed_at").alias("completed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null(required)).alias("not_null"),
        F.count_if(outside("age", C.AGE_MIN, C.AGE_MAX)).alias("age_range"),
    )


def passes() -> Column:
    """Whether an export of :func:`export_report` breaks no rule."""
    return (F.col("not_null") == 0) & (F.col("age_range") == 0)


def export_publication_log(exports: DataFrame) -> DataFrame:
    """The exports in the order they were completed: what became of each, and what readers saw after it.

    A passing export is published unless a later-started one already was; then it is
    superseded, so late chunks never bring old rows back. The windows run over one row
    per export, not over the exported rows.
    """
    landed = Window.partitionBy("league", "season").orderBy("completed_at", "started_at", "export_id")
    age = F.struct("started_at", "export_id")
    live = F.max(F.when(passes(), age)).over(landed.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    outcome = F.when(~passes(), "rejected").when(F.col("_live") > age, "superseded").otherwise("published")
    return export_report(exports, ("pos", "nation", "age")).withColumn("_live", live).select(
        *EXPORT_KEYS, "started_at", "completed_at", "rows", "not_null", "age_range",
        outcome.alias("outcome"),
        F.col("_live.export_id").alias("live_export_id"),
    )
