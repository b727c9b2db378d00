"""Mixing sources to target weights.

Each source has a weight, and the mix is as large as the corpus. A source gives its
share by weight, but no more than a few epochs of what it holds; what it cannot give
is shared again among the others, by weight, until no source is over its cap. Whole
epochs repeat every document. The rest of a target is drawn document by document in
a seeded order until it is reached, so a source misses its target by at most half a
document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableforge.llm.common import stored
from tableforge.session import shuffle_partitions

MAX_EPOCHS = 3
# The seeded order of a source is cut into this many runs, each summed on its own.
RUNS = 4096


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Append ``weight`` to distinct ``source`` names: the given weights in turn, in code point order, NULL last."""
    parts = shuffle_partitions(sources.sparkSession)
    ranged = sources.repartitionByRange(parts, F.col("source").asc_nulls_last())
    placed = stored(ranged.withColumn("_part", F.spark_partition_id()), "mix-sources")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the range.
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.col("_offset") + F.row_number().over(Window.partitionBy("_part").orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = placed.join(F.broadcast(offsets), "_part").withColumn("weight", F.get(cycle, F.pmod(rank - 1, F.lit(len(weights))).cast("int")))
    return ranked.drop("_part", "_offset")


def with_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Append ``target`` to sources with ``source_size`` and ``weight``: capped water-filling of the total size.

    Every round recomputes the level, the words per unit of weight, with the sources
    over their cap held at it. The level only rises, so the rounds end once no
    further source reaches its cap. Sources without a positive weight get nothing.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0.0)), F.lit(0.0))
    level, capped = 0.0, -1
    while True:
        full = (weight > 0) & (weight * level >= cap)
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, cap)).alias("held"),
            F.sum(F.when(~full, weight)).alias("free"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if row["capped"] == capped or not row["free"] or not row["total"]:
            break
        capped = row["capped"]
        level = max(level, (row["total"] - (row["held"] or 0.0)) / row["free"])
    return sources.withColumn("target", F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0))


def mixed(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Append ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    ``docs`` has doc_id, source and ``size``; ``targets`` has one row per source, NULL
    included. Documents of size 0 are taken in whole epochs only. Repeated rows are
    separate documents. Columns of ``docs`` with the appended names are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    placed = docs.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_order", order)
    placed = placed.withColumn("_run", F.pmod(F.xxhash64("_order"), F.lit(RUNS)))
    runs = placed.groupBy("_source", "_run").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_source").alias("_of"), F.col("_run").alias("_at"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset")
    )
    placed = placed.join(runs, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_run") == F.col("_at")))
    within = Window.partitionBy("_source", "_run").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    # A document counts as reached when more than half of it lies before the end of the rest.
    drawn = (F.col("size") > 0) & (before + F.col("size") / 2 < rest)
    copies = (epochs + drawn.cast("int")).cast("int")
    return placed.withColumn("copies", copies).drop("_source", "_order", "_run", "_of", "_at", "_offset")


def source_targets(docs: DataFrame, weights: Sequence[float], max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source of ``docs`` (source, size) with its size, weight and target."""
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return with_targets(with_cycled_weights(sources, weights), max_epochs)
