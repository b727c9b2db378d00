"""Stretches of a text that repeat with a period, found with an enhanced suffix array.

A run is a stretch of words with a smallest period p that no neighbouring word extends.
Texts that hold one are often broken templates or generated loops, and keeping one
period of each is enough.

The last two periods of a run form a square: two equal halves, followed by a word that
breaks the period. The halves start two suffixes that agree on exactly p words, so they
lie in different children of one interval of suffixes whose common prefix has p words.
For each interval, each suffix outside its largest child therefore looks p words ahead
and p words back for a partner in the interval; a suffix is outside the largest child of
at most log2(n) intervals. Each square found is rotated to the left as long as it stays a
square, which gives the whole run; squares of multiples of a run's period add nothing.

All texts of a batch are searched at once. A text where no sequence of words as long as a
run must repeat occurs twice holds no run and is left out before its suffixes are sorted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.llm.common import per_text, small_batches

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Suffixes compared at once with those at a distance, which bounds a worker's memory.
AT_ONCE = 1 << 20

Run = tuple[int, int, int]


def _with_repeats(codes: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """The owners of texts in which some sequence of ``size`` words occurs twice, and hardly any others."""
    if len(codes) <= size:
        return np.zeros(0, owner.dtype)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    factor = 0xD1342543DE82EF95
    powers = np.cumprod(np.full(len(codes), factor, np.uint64))
    undo = np.cumprod(np.full(len(codes), pow(factor, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers)])
    grams = (sums[size:] - sums[:-size]) * undo[: len(codes) - size + 1]
    inside = owner[: len(grams)] == owner[size - 1 :]
    grams, of = grams[inside], owner[: len(grams)][inside]
    grams = (grams ^ (grams >> np.uint64(32))) + of.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    ordered = np.sort(grams)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, owner.dtype)
    at = np.minimum(np.searchsorted(twice, grams), len(twice) - 1)
    return np.unique(of[twice[at] == grams])


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, each suffix's place in it, and the words it shares with the suffix before it."""
    n = len(codes)
    rank = np.zeros(n + 1, np.int64)
    rank[:n] = np.unique(codes, return_inverse=True)[1] + 1
    ranks, width = [rank], 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: max(0, n - width)] = rank[width:n]
        key = rank[:n] * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.zeros(n + 1, np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]]))
        width *= 2
        if rank.max() == n:
            break
        ranks.append(rank)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        shared[1:] += step
        a += step
        b += step
    return order, rank[:n] - 1, shared


def _intervals(shared: np.ndarray) -> np.ndarray:
    """Per interval of suffixes with a common prefix: its length, the first and last place, and those of the largest child."""
    depths, lefts, largest = [0], [0], [(0, 0)]
    found = []
    for right, depth in enumerate([*shared[1:].tolist(), 0]):
        left, child = right, None
        while depths[-1] > depth:
            left, big = lefts.pop(), largest.pop()
            found.append((depths.pop(), left, right, *big))
            child = (left, right)
            if depths[-1] >= depth:
                if right - left > largest[-1][1] - largest[-1][0]:
                    largest[-1] = child
                child = None
        if depths[-1] < depth:
            depths.append(depth)
            lefts.append(left)
            largest.append(child or (left, left))
    return np.array(found, np.int64).reshape(-1, 5)


def _last_squares(codes: np.ndarray) -> list[tuple[int, int]]:
    """End and period of all squares that the next word does not continue, in this order."""
    n = len(codes)
    order, place, shared = suffix_array(codes)
    depth, left, right, big_left, big_right = _intervals(shared).T
    # The suffixes outside the largest child lie before and after it.
    depth, low, high = np.tile(depth, 2), np.tile(left, 2), np.tile(right, 2)
    start, end = np.concatenate([left, big_right + 1]), np.concatenate([big_left, right + 1])
    some = end > start
    depth, low, high, start, size = depth[some], low[some], high[some], start[some], (end - start)[some]
    after = np.concatenate([codes, [-1]])
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // AT_ONCE)) + 1
    squares = []
    for part in np.split(np.arange(len(size)), cuts):
        if not len(part):
            continue
        each = np.repeat(part, size[part])
        within = np.arange(len(each)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix, period = order[start[each] + within], depth[each]
        for first in (suffix, suffix - period):
            second = first + period
            fits = (first >= 0) & (second < n)
            f, s, p, own = first[fits], second[fits], period[fits], each[fits]
            partner = place[s] if first is suffix else place[f]
            fits = (partner >= low[own]) & (partner <= high[own])
            f, s, p = f[fits], s[fits], p[fits]
            broken = after[s] != after[np.minimum(s + p, n)]
            squares.append(np.stack([(s + p)[broken], p[broken]], axis=1))
    if not squares:
        return []
    return list(map(tuple, np.unique(np.concatenate(squares), axis=0).tolist()))


def runs_of(codes: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[Run]:
    """Start, length and smallest period of each run of at least ``least_words`` words and ``least_periods`` periods."""
    if len(codes) < 2:
        return []
    words, found = codes.tolist(), []
    last_end, known = -1, []
    for end, period in _last_squares(codes):
        if end != last_end:
            last_end, known = end, []
        start = end - 2 * period
        if any(first <= start for first in known):
            continue
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        known.append(start)
        if end - start >= max(least_words, least_periods * period):
            found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed_words(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that lie in a run after its first period."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [word for word, gone in zip(words, dropped.tolist(), strict=True) if not gone] if runs else words


def search(texts: list[str], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[list[Run], str]]:
    """Per text its runs and its words, without the repeated periods, joined by one space."""
    split = [text.encode(errors="replace").split() for text in texts]
    owner = np.repeat(np.arange(len(split)), [len(words) for words in split])
    runs: list[list[Run]] = [[] for _ in split]
    if len(owner):
        codes = pd.factorize(np.array([word for words in split for word in words], object))[0].astype(np.int64)
        # A run repeats at least this many words one period later.
        size = max(1, least_words - least_words // least_periods)
        starts = np.searchsorted(owner, np.arange(len(split) + 1))
        for i in _with_repeats(codes, owner, size).tolist():
            runs[i] = runs_of(codes[starts[i] : starts[i + 1]], least_words, least_periods)
    return [(r, b" ".join(collapsed_words(words, r)).decode()) for words, r in zip(split, runs, strict=True)]


def periodic_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Append ``runs``, an array of structs (start, length, period) in words, and ``collapsed``.

    ``collapsed`` is the text's words, each run cut to its first period, joined by one
    space. Words are separated by ASCII white space. A NULL or empty text has no runs and
    an empty ``collapsed``. Repeated rows are kept; existing columns with the appended
    names are replaced.
    """
    small_batches(docs.sparkSession)

    def rows(texts: list[str]) -> list[tuple]:
        found = search(texts, least_words, least_periods)
        return [(*([run[k] for run in runs] for k in range(3)), collapsed) for runs, collapsed in found]

    found = per_text(docs[text], "start array<long>, length array<long>, period array<long>, collapsed string", rows)
    held = docs.drop("runs", "collapsed", "_found").withColumn("_found", found)
    runs = F.arrays_zip(*[F.col(f"_found.{c}").alias(c) for c in ("start", "length", "period")])
    return held.withColumns({"runs": runs, "collapsed": F.col("_found.collapsed")}).drop("_found")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with the most periods, and digests of all runs and the collapsed text.

    Takes doc_id, ``runs`` and ``collapsed`` of ``periodic_runs``. Of runs with equally
    many periods, the first, then the shortest period counts; without runs, its four
    columns are NULL.
    """
    # Quotients of word counts below 2**26 are equal as doubles only if they are equal.
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    most = F.array_max(ranked)["run"]
    return docs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most["start"].alias("start"),
        most["length"].alias("length"),
        most["period"].alias("period"),
        F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
