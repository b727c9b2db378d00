"""Documents whose sets of word n-grams overlap almost entirely, found exactly.

Two documents link when their sets have a Jaccard similarity of at least a threshold.
A set may then lack only a few n-grams of the other, so among any few more than that
at least one is shared. The search narrows in three steps, none of which loses a link:

1. Equal sets count once. A quarter of all n-grams, by hash, is counted over the
   corpus; a document with enough of them that no other document has is alone.
2. The rest are few. Each takes its rarest n-grams, just more than it may lack;
   documents that share one of these belong to one candidate group.
3. Each group's sets are stored in a prefix tree, the most common n-grams first, so
   near copies share long paths. Every set walks the tree, sharing the overlap
   counted so far, and leaves a branch once what remains cannot reach the threshold.
   Large groups are cut into blocks, and each pair of blocks is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableforge.llm.clusters import components
from tableforge.llm.common import per_text, small_batches, stored
from tableforge.operators.joins import measured_side

WORDS = 5
PERCENT = 80
SAMPLED = 4
BLOCK = 64
FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 33)], np.uint64)


def ngram_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text, lower-cased in A to Z; fewer words than ``words`` count as one n-gram."""
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.int64)
    h = np.array(list(map(xxhash.xxh3_64_intdigest, found)), np.uint64)
    size = min(words, len(h))
    starts = len(h) - size + 1
    grams = np.full(starts, size, np.uint64)
    for k in range(size):
        grams += h[k : k + starts] * FACTORS[k]
    return np.unique(grams).view(np.int64)


def _may_lack(size: Column, percent: int) -> Column:
    """How many of its n-grams a set of this size may have that a linked set lacks."""
    return size - F.ceil(size * percent / 100)


@dataclass
class Branch:
    """A stretch of a prefix tree: n-grams that all sets below share, after ``depth`` earlier ones."""

    grams: np.ndarray
    depth: int
    sizes: tuple[int, int]
    ends: list[int] = field(default_factory=list)
    below: list[Branch] = field(default_factory=list)


def prefix_tree(sets: list[np.ndarray], members: list[int], depth: int = 0) -> list[Branch]:
    """The branches that hold ``members``, indices into ``sets`` in lexicographic order, from ``depth`` on."""
    tree: list[Branch] = []
    waiting = [(tree, members, depth)]
    while waiting:
        into, group, at = waiting.pop()
        start = 0
        while start < len(group):
            first, end = sets[group[start]], start + 1
            while end < len(group) and sets[group[end]][at] == first[at]:
                end += 1
            # In sorted order the first and last set of a group share what all of it shares.
            last = sets[group[end - 1]]
            length = min(len(first), len(last))
            differ = np.flatnonzero(first[at:length] != last[at:length])
            upto = at + int(differ[0]) if len(differ) else length
            inside = group[start:end]
            sizes = [len(sets[m]) for m in inside]
            ends = [m for m, size in zip(inside, sizes, strict=True) if size == upto]
            branch = Branch(first[at:upto], at, (min(sizes), max(sizes)), ends)
            into.append(branch)
            if rest := [m for m, size in zip(inside, sizes, strict=True) if size > upto]:
                waiting.append((branch.below, rest, upto))
            start = end
    return tree


def similar_sets(tree: list[Branch], own: np.ndarray, has: np.ndarray, percent: int) -> Iterator[int]:
    """Members of the tree whose similarity to the set ``own`` is at least ``percent``. ``has`` marks its n-grams."""
    size = len(own)
    waiting = [(branch, 0) for branch in tree]
    while waiting:
        branch, shared = waiting.pop()
        shared += int(np.count_nonzero(has[branch.grams]))
        upto = branch.depth + len(branch.grams)
        left = min(size - int(np.searchsorted(own, branch.grams[-1], "right")), branch.sizes[1] - upto)
        # The similarity is at least the threshold t when the overlap is at least t / (1 + t) of both sizes together.
        if (shared + left) * (100 + percent) < percent * (size + branch.sizes[0]):
            continue
        for m in branch.ends:
            if 100 * shared >= percent * (size + upto - shared):
                yield m
        waiting += [(b, shared) for b in branch.below]


def links_within(ids: list[int], grams: list[np.ndarray], sides: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets; with two sides only links between them. Links that close a circle are left out."""
    _, codes, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    sets = [np.sort(part) for part in np.split(rank[codes], np.cumsum([len(g) for g in grams])[:-1])]
    two = len(set(sides)) > 1
    stored_side = [i for i in range(len(ids)) if not two or sides[i] == min(sides)]
    asking = [i for i in range(len(ids)) if not two or sides[i] != min(sides)]
    tree = prefix_tree(sets, sorted(stored_side, key=lambda i: sets[i].astype(">i8").tobytes()))
    root = list(range(len(ids)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found, has = [], np.zeros(len(counts), bool)
    for i in asking:
        has[sets[i]] = True
        for j in similar_sets(tree, sets[i], has, percent):
            if (a := top(i)) != (b := top(j)):
                root[a] = b
                found.append((ids[i], ids[j]))
        has[sets[i]] = False
    return found


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of sets (id, grams) that share one of their rarest n-grams."""
    size = F.size("grams")
    each = sets.select("id", size.alias("n"), F.explode("grams").alias("gram"))
    counted = each.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("gram"))).where(F.col("df") > 1)
    rarest = Window.partitionBy("id").orderBy("df", "gram")
    many = Window.partitionBy("id")
    # N-grams that no other set has come first, and lead nowhere; only the places left after them count.
    places = _may_lack(F.col("n"), percent) + 1 - (F.col("n") - F.count(F.lit(1)).over(many))
    placed = counted.withColumn("_place", F.row_number().over(rarest)).withColumn("_places", places)
    chosen = placed.where(F.col("_place") <= F.col("_places"))
    chosen = stored(chosen.select("id", "gram"), "rare-ngrams")
    centres = chosen.groupBy("gram").agg(F.min("id").alias("centre"), F.max("id").alias("_last")).where(F.col("centre") != F.col("_last"))
    return components(chosen.join(centres, "gram").select(F.col("id").alias("a"), F.col("centre").alias("b")))


def _units(groups: DataFrame) -> DataFrame:
    """Deal groups (node, component) into units of work: columns id, unit, side.

    Small groups are bundled. A group of more than ``BLOCK`` sets is cut into blocks of
    at least that size, growing with the square root of the group, and each pair of
    blocks is a unit.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("m"))
    sized = groups.join(sizes, "component")
    bundles = max(1, groups.count() // BLOCK)
    blocks = F.ceil(F.col("m") / F.greatest(F.lit(BLOCK), F.ceil(2 * F.sqrt("m")))).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(5)), blocks).cast("int")
    small = sized.where(F.col("m") <= BLOCK).select(
        F.col("node").alias("id"), F.concat(F.lit("bundle "), F.pmod(F.xxhash64("component"), F.lit(bundles))).alias("unit"), F.lit(0).alias("side")
    )
    large = sized.where(F.col("m") > BLOCK).select("node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pair = F.concat_ws(" ", "component", F.least("own", "other"), F.greatest("own", "other"))
    return small.unionByName(large.select(F.col("node").alias("id"), pair.alias("unit"), F.col("own").alias("side")))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of ``sets`` (id, grams)."""
    units = _units(stored(_candidates(sets, percent), "candidate-groups"))

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        return pd.DataFrame(links_within(rows["id"].tolist(), rows["grams"].tolist(), rows["side"].tolist(), percent), columns=["a", "b"]).astype("int64")

    return units.join(sets, "id").groupBy("unit").applyInPandas(found, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document n_shingles, the size of its n-gram set, and component_id, the smallest doc_id reachable by links.

    A document without words has an empty set and links with nothing, not even with
    another such document. NULL counts as empty. Repeated rows are kept and agree; of
    different texts under one doc_id, one is compared.
    """
    small_batches(docs.sparkSession)

    def summary(texts: list[str]) -> list[tuple]:
        sets = [ngram_set(t, words) for t in texts]
        return [(len(s), xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63), s[s % SAMPLED == 0]) for s in sets]

    summarised = per_text(F.col("text"), "n_shingles long, kind long, sample array<long>", summary)
    whole = stored(docs.select("doc_id", summarised.alias("s")).select("doc_id", "s.*"), "ngram-samples")
    kinds = whole.where(F.col("n_shingles") > 0).groupBy("kind").agg(F.min("doc_id").alias("id"), F.min("n_shingles").alias("n"))
    owners = whole.select("kind", F.explode("sample").alias("gram")).groupBy("gram").agg(F.min("kind").alias("kind"), F.max("kind").alias("_last"))
    own = owners.where(F.col("kind") == F.col("_last")).groupBy("kind").agg(F.count(F.lit(1)).alias("own"))
    left = kinds.join(own, "kind", "left").where(F.coalesce("own", F.lit(0)) <= _may_lack(F.col("n"), percent))
    sets = per_text(F.col("text"), "grams array<long>", lambda texts: [(ngram_set(t, words),) for t in texts])["grams"]
    chosen = docs.select("doc_id", "text").join(measured_side(left.select(F.col("id").alias("doc_id")).distinct()), "doc_id")
    chosen = chosen.select(F.col("doc_id").alias("id"), sets.alias("grams"))
    if not whole.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        chosen = chosen.dropDuplicates(["id"])
    links = _links(stored(chosen, "ngram-sets"), percent)
    same = whole.where(F.col("n_shingles") > 0).select("doc_id", "kind").join(kinds.select("kind", "id"), "kind")
    joined = components(links).select(F.col("node").alias("id"), "component")
    found = measured_side(same.where(F.col("doc_id") != F.col("id")).select("doc_id", "id").unionByName(joined.select(F.col("id").alias("doc_id"), "id")).distinct())
    placed = found.join(joined, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component_id"))
    placed = placed.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return whole.select("doc_id", "n_shingles").join(placed, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
