"""Projections and reshaping of season statistics.

All of these are single projections: no shuffle, and only the columns a later
step uses are read from Parquet (nested schema pruning included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge import constants as C
from tableforge.functions.text import strip_white_space


def quoted(name: str) -> Column:
    """A top-level column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def _check_unique(names: Sequence[str]) -> None:
    seen, dupes = set(), []
    for n in names:
        if n in seen:
            dupes.append(n)
        seen.add(n)
    if dupes:
        raise ValueError(f"flattening would produce duplicate column names: {sorted(set(dupes))}")


def _flatten_field(expr: Column, name: str, dtype: T.DataType, sep: str) -> list[tuple[str, Column]]:
    if not isinstance(dtype, T.StructType):
        return [(name, expr)]
    out: list[tuple[str, Column]] = []
    for field in dtype.fields:
        child = f"{name}{sep}{field.name}" if field.name != "" else name
        out.extend(_flatten_field(expr.getField(field.name), child, field.dataType, sep))
    return out


def flatten_columns(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column, in place, by one column per leaf field named ``parent_child``.

    Nested structs recurse (``a_b_c``); a field with an empty name gives just the
    parent's name; flat columns keep their names. Names keep case, spaces and
    symbols. A NULL struct gives NULL fields. Two equal resulting names raise
    ``ValueError`` instead of one silently replacing the other.
    """
    pairs = [p for f in df.schema.fields for p in _flatten_field(quoted(f.name), f.name, f.dataType, sep)]
    _check_unique([n for n, _ in pairs])
    return df.select(*[expr.alias(name) for name, expr in pairs])


def promote_index(df: DataFrame, index: str = "key") -> DataFrame:
    """Promote the fields of the ``index`` struct to leading columns under their own names.

    Every other column follows in table order, unchanged. A key field whose name
    equals another column raises ``ValueError``.
    """
    index_type = df.schema[index].dataType
    if not isinstance(index_type, T.StructType):
        raise ValueError(f"column {index!r} is not a struct")
    key_names = [f.name for f in index_type.fields]
    others = [f.name for f in df.schema.fields if f.name != index]
    _check_unique(key_names + others)
    return df.select(
        *[quoted(index).getField(n).alias(n) for n in key_names],
        *[quoted(n) for n in others],
    )


def flatten_stats(stats: DataFrame) -> DataFrame:
    """Nested season statistics as one flat row: key fields first, then group_field columns."""
    return flatten_columns(promote_index(stats, "key"))


def rename_select(flat: DataFrame) -> DataFrame:
    """The five listing attributes of flat statistics, renamed; every statistics column dropped."""
    renames = dict(C.STATS_TO_LISTING)
    return flat.select(
        *[quoted(src).alias(renames[src]) for src, _ in C.STATS_TO_LISTING],
        quoted("age").alias("age"),
        quoted("nation").alias("nation"),
    )


def parse_years(age_text: Column) -> Column:
    """The years part of ``years-days`` text as a long, or NULL when it cannot be read.

    The text before the first hyphen (all of it when there is none), stripped of
    white space, must be one or more ASCII digits; ``27-137`` and ``27`` give 27,
    while NULL, empty text, ``n/a`` and ``-5`` give NULL. Range checks are a
    separate rule.
    """
    years = strip_white_space(F.substring_index(age_text, "-", 1))
    return F.when(years.rlike(r"\A[0-9]+\z"), years.try_cast("bigint"))


def parse_age(flat: DataFrame, keep: Sequence[str] = ("league", "season", "team", "player")) -> DataFrame:
    """``keep`` columns, then age_text as given, age parsed leniently, and parse_failed."""
    age = parse_years(F.col("age"))
    return flat.select(
        *[quoted(c) for c in keep],
        F.col("age").alias("age_text"),
        age.alias("age"),
        (F.col("age").isNotNull() & age.isNull()).alias("parse_failed"),
    )
