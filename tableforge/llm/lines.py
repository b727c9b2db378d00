"""Near-duplicate lines across documents, found by exact segments.

Two lines are alike when a few edits, characters changed, added or left out, turn one
into the other: one edit for every ten characters of the shorter line, seven at most, so
a changed word, date or number counts as alike. A line is cut into one segment more than
it may have edits, half of them counted from each end. One end then has fewer edits than
segments, and there some segment is intact and has moved by no more places than there are
segments before it. Each line is therefore indexed under its segments, and the longer line
of a pair is looked up under all texts that such moves can bring to their places. Segments
are as long as the shorter line allows; lines are grouped by length for that. The key of a
long segment begins at its first space, so most moves lead to the same key, which counts once.

Hardly any of these keys leads from one line to another, so keys travel packed, with a hash
of their line only. Lines under keys that do lead further are compared by counts of their
characters, without their texts, then by edit distance: first with the earliest line under
each key, which settles most, then with the other earlier ones. Where many lines meet under one
key, the comparisons are dealt out in blocks. Keys and distances are computed on arrays of
whole batches, which takes a fraction of the time of the same steps row by row.

The first occurrence of a line in the corpus stays. Later copies go, however short, and
so do lines that are alike to a line that occurs earlier. Lines without a word stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableforge.llm import edits
from tableforge.llm.common import small_batches, stored
from tableforge.operators.joins import measured_side

# Shorter lines go only as exact copies: they are alike by chance.
LEAST_CHARS = 20
CHARS_PER_EDIT = 10
MOST_EDITS = 7
# More lines than this under one key are compared in blocks.
FEW = 64
# A segment's key begins at its first space, if that is at most MOST_SLACK characters in, and covers LEAST_KEY or more
# characters where the segment has them.
LEAST_KEY, MOST_SLACK = 16, 12
# The keys of about this many lines, 10 to 35 a line, are brought together in one task.
LINES_PER_PART = 25_000
# A key under which a batch has more lines than this never brings them all to one part.
MANY = 64
# The keys of a part are sorted in this many ranges, a power of two.
RANGES = 16


def corpus_lines(docs: DataFrame) -> DataFrame:
    """Lines that have a word: doc_id, pos, line, ``at`` (its place in the corpus) and 128 bits of hash."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.col("line").rlike(r"[^ \t-\r]"))
    return lines.select(
        "doc_id", "pos", "line", F.struct("doc_id", "pos").alias("at"),
        F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("h2"),
    )


def _length_groups(chars_per_edit: int, most_edits: int) -> list[tuple[int, int, int, int]]:
    """Groups of line lengths: the least length, the segments from the left and from the right, and their size.

    Lines with fewer than the most edits are grouped by their edits, longer ones so that
    four groups double the length.
    """
    widest = chars_per_edit * most_edits
    steps = range(_step(widest), _step(1 << 31))
    bounds = [(chars_per_edit * n, n) for n in range(1, most_edits)] + [(max(widest, (step % 4 + 4) << (step // 4)), most_edits) for step in steps]
    return [(least, edits // 2 + 1, (edits + 1) // 2, max(1, least // (edits + 1))) for least, edits in bounds]


def _step(length: int) -> int:
    """Four times the doublings of a length from 4 on, and the quarter between them."""
    doublings = max(length, 4).bit_length() - 3
    return 4 * doublings + (max(length, 4) >> doublings) - 4


def _batch_keys(lines: pd.Series, chars_per_edit: int, most_edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a batch of lines, whether each is of a line's own segment or only looked up, and its line's row."""
    codes, sizes = edits.code_points(lines)
    starts = np.cumsum(sizes) - sizes
    spans = edits.Spans(codes)
    least, left, right, size_of = np.array(_length_groups(chars_per_edit, most_edits), np.int64).T
    place = lambda length: np.maximum(np.searchsorted(least, length, side="right") - 1, 0)
    own_group, lowest = place(sizes), place(sizes - np.minimum(sizes // chars_per_edit, most_edits))
    anchor = edits.next_places(codes == ord(" "))
    found = []
    for below in range(int((own_group - lowest).max(initial=-1)) + 1):
        group = own_group - below
        size = size_of[group]
        slack = np.clip(size - LEAST_KEY, 0, MOST_SLACK)
        for back, n in ((back, n) for back in (0, 1) for n in range(most_edits // 2 + 1)):
            used = (group >= lowest) & (n < (right if back else left)[group])
            at = sizes - size * (n + 1) if back else size * n
            salt = edits.mixed((group * 64 + 2 * n + back + 1).astype(np.uint64))
            for way in (1, -1):
                last = np.full(len(sizes), -1)
                for move in range(0, way * (n + 1), way):
                    rows = np.flatnonzero(used & (at + move >= 0) & (at + move + size <= sizes))
                    begin = starts[rows] + at[rows] + move
                    begin = np.where(anchor[begin] - begin <= slack[rows], anchor[begin], begin)
                    # Moves that end at the same space have the same key.
                    new = begin != last[rows]
                    last[rows] = begin
                    if way < 0 and not move:
                        continue
                    rows, begin = rows[new], begin[new]
                    keys = edits.mixed(spans(begin, (size - slack)[rows]) ^ salt[rows])
                    found.append((keys, np.full(len(rows), move == 0 and below == 0), rows))
    if not found:
        return np.array([], np.uint64), np.array([], bool), np.array([], np.int64)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _runs(keys: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: where each run of equal ones begins, and whether it leads from one line to a segment of another."""
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], np.int64)
    if not len(keys):
        return begins, np.array([], bool)
    return begins, (np.diff(np.append(begins, len(keys))) > 1) & np.logical_or.reduceat(own, begins)


def _packed(batches: Iterator[pd.DataFrame], parts: int, chars_per_edit: int, most_edits: int) -> Iterator[pd.DataFrame]:
    """The keys of each batch by part, 5 bytes each, with the hashes of their lines.

    A key that leads from one line to another within the batch, or has many lines there, is settled
    at once: its lines go to parts of their own (``spread``, from 1), and only one of them to the
    key's part. So a frequent key brings no more than ``MANY`` lines a batch to its part.
    """
    for batch in edits.gathered(batches, "line"):
        keys, own, rows = _batch_keys(batch["line"], chars_per_edit, most_edits)
        if not len(keys):
            continue
        part = (keys >> np.uint64(40)) % np.uint64(parts)
        keys = (part << np.uint64(40)) | (keys & np.uint64((1 << 40) - 2)) | own.astype(np.uint64)
        # Own keys first among equal ones.
        order = np.argsort(keys ^ np.uint64(1))
        keys, lines = keys[order], batch["h"].to_numpy(np.int64)[rows[order]]
        begins, leads = _runs(keys >> np.uint64(1), (keys & np.uint64(1)).astype(bool))
        counts = np.diff(np.append(begins, len(keys)))
        settled = np.repeat(leads | (counts > MANY), counts)
        home = ~settled
        home[begins] = True
        spread = 1 + int(edits.mixed(lines[:1].astype(np.uint64))[0] % np.uint64(parts))
        out = []
        for chosen, where in ((home, 0), (settled, spread)):
            some, of = keys[chosen], lines[chosen]
            cuts = np.searchsorted(some >> np.uint64(40), np.arange(parts + 1))
            narrow = some.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
            out += [(p, where, narrow[a:b].tobytes(), of[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        yield pd.DataFrame(out, columns=["part", "spread", "keys", "lines"])


def _led(part: pd.DataFrame) -> pd.DataFrame:
    """The lines of one part under keys that lead from one line to another.

    The keys are sorted a range at a time, by their highest bits, which takes less memory than all at once.
    """
    narrow = np.frombuffer(b"".join(part["keys"]), np.uint8).reshape(-1, 5)
    lines = np.frombuffer(b"".join(part["lines"]), np.int64)
    met = not part["spread"].iloc[0]
    ranges = narrow[:, 4] // (256 // RANGES)
    found = []
    for chosen in (np.flatnonzero(ranges == n) for n in range(RANGES)):
        wide = np.zeros((len(chosen), 8), np.uint8)
        wide[:, :5] = narrow[chosen]
        keys = wide.view("<u8")[:, 0]
        if met:
            order = np.argsort(keys)
            keys, chosen = keys[order], chosen[order]
            begins, leads = _runs(keys >> np.uint64(1), (keys & np.uint64(1)).astype(bool))
            leading = np.repeat(leads, np.diff(np.append(begins, len(keys))))
            keys, chosen = keys[leading], chosen[leading]
        found.append((keys, lines[chosen]))
    keys, lines = (np.concatenate(side) for side in zip(*found, strict=True))
    key = (keys >> np.uint64(1)).astype(np.int64) + (int(part["part"].iloc[0]) << 39)
    return pd.DataFrame({"key": key, "own": (keys & np.uint64(1)).astype(bool), "h": lines})


def _meeting(lines: DataFrame, n_lines: int, chars_per_edit: int, most_edits: int) -> DataFrame:
    """Lines (h) under the keys that lead from one line to a segment of another: key, own, h."""
    parts = max(1, n_lines // LINES_PER_PART)
    packed = lines.select("h", "line").mapInPandas(
        lambda batches: _packed(batches, parts, chars_per_edit, most_edits), "part int, spread int, keys binary, lines binary"
    )
    return packed.groupBy("part", "spread").applyInPandas(_led, "key long, own boolean, h long")


def _possible() -> Column:
    """Whether line ``b`` comes before line ``a``, one of their keys is an own one, and their sizes and letters allow few enough edits."""
    of = lambda side, part, n: F.shiftright(F.col(f"{side}.letters.{part}"), 7 * n).bitwiseAND(F.lit(127))
    apart = sum(F.abs(of("a", part, n) - of("b", part, n)) for part in edits.PARTS for n in range(edits.PER_PART))
    most = F.least("a.edits", "b.edits")
    # The longer line of a pair is looked up, whichever comes first.
    led = (F.col("a.own") | F.col("b.own")) & (F.col("b.at") < F.col("a.at"))
    return led & (F.abs(F.col("a.size") - F.col("b.size")) <= most) & (apart <= 2 * most)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines (h, h2) of ``pairs`` (h, other) whose distance to the other, earlier line is small enough.

    Only texts that occur in a pair are shuffled.
    """
    pairs = measured_side(pairs)
    one = texts.select("h", "h2", "at", "line", "edits")
    other = texts.join(pairs.select(F.col("other").alias("h")), "h", "left_semi").select(F.col("h").alias("other"), F.col("at").alias("other_at"), F.col("line").alias("other_line"), F.col("edits").alias("other_edits"))
    both = pairs.join(one, "h").join(other, "other").where(F.col("other_at") < F.col("at"))
    both = both.select("h", "h2", "line", "other_line", F.least("edits", "other_edits").alias("most"))

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in edits.gathered(batches, "line"):
            if len(batch):
                yield batch.loc[edits.within(batch["line"], batch["other_line"], batch["most"].to_numpy()), ["h", "h2"]]

    return both.mapInPandas(close, "h long, h2 long").distinct()


def alike_to_earlier(lines: DataFrame, n_lines: int, chars_per_edit: int = CHARS_PER_EDIT, most_edits: int = MOST_EDITS) -> DataFrame:
    """Those of the distinct ``lines`` (h, h2, at, line) that are alike to one with an earlier place ``at``.

    Alike are lines with at most one edit for every ``chars_per_edit`` characters of the
    shorter one, and at most ``most_edits``, which is under 32. The keys of a line grow with
    the square of ``most_edits``. ``n_lines``, about the number of lines, sets how far the keys are dealt out.
    """
    members = stored(_meeting(lines, n_lines, chars_per_edit, most_edits), "line-keys")
    texts = lines.join(measured_side(members.select("h").distinct()), "h").withColumn("size", F.length("line"))
    most = F.least(F.floor(F.col("size") / chars_per_edit), F.lit(most_edits)).cast("int")
    letters = F.pandas_udf(edits.character_counts, edits.COUNTS)
    texts = stored(texts.select("h", "h2", "at", "size", most.alias("edits"), letters("line").alias("letters"), "line"), "line-texts")
    met = members.join(texts.drop("h2", "line"), "h")
    # Most lines are settled by the earliest line under one of their keys. A line may be there twice; its own segment counts.
    first = F.struct("at", "h", "size", "edits", "letters", (~F.col("own")).alias("sought"))
    earliest = met.groupBy("key").agg(F.min(first).alias("b"), F.count(F.lit(1)).alias("n"), F.max("own").alias("led")).where("led")
    blocks = F.ceil(F.sqrt(F.col("n") / FEW)).cast("int").alias("blocks")
    earliest = stored(earliest.select("key", "b.*", (~F.col("b.sought")).alias("own"), "n", blocks), "first-lines")
    pairs = met.alias("a").join(earliest.alias("b"), (F.col("a.key") == F.col("b.key")) & _possible())
    settled = measured_side(_verified(pairs.select("a.h", F.col("b.h").alias("other")).distinct(), texts))
    # The others are compared with each other where a key has more than one besides the earliest, in blocks where these are many.
    crowded = earliest.where(F.col("n") > 2).select("key", F.col("h").alias("first"), "blocks")
    others = members.join(crowded, "key").where(F.col("h") != F.col("first")).drop("first").join(texts.drop("h2", "line"), "h")
    a = others.join(settled.select("h"), "h", "left_anti").withColumn("block", F.pmod("h", "blocks").cast("int")).alias("a")
    b = others.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.block") == F.col("b.block")) & _possible())
    return settled.unionByName(_verified(pairs.select("a.h", F.col("b.h").alias("other")).distinct(), texts)).distinct()


def without_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, chars_per_edit: int = CHARS_PER_EDIT, most_edits: int = MOST_EDITS) -> DataFrame:
    """``docs`` with later copies of lines removed from ``text``, and ``n_removed``, the number of lines removed.

    The order of the corpus is that of doc_id and line number. Lines of fewer than
    ``least_chars`` characters go only as exact copies; for the others, see
    ``alike_to_earlier``. A NULL text stays NULL. Repeated rows of one document lose the
    same lines. A text that loses all its lines is empty. An existing column
    ``n_removed`` is replaced.
    """
    small_batches(docs.sparkSession)
    lines = corpus_lines(docs)
    copies = lines.groupBy("h", "h2").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    copies = measured_side(copies.select("h", "h2", "first"))
    firsts = lines.where(F.length("line") >= least_chars).join(copies, ["h", "h2"], "left").where(F.col("first").isNull() | (F.col("at") == F.col("first")))
    n_lines = docs.agg(F.sum(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0]
    alike = alike_to_earlier(firsts.select("h", "h2", "at", "line"), n_lines or 0, chars_per_edit, most_edits)
    none = F.lit(None).cast(copies.schema["first"].dataType)
    dropped = copies.unionByName(alike.withColumn("first", none))
    gone = lines.select("h", "h2", "at", "doc_id", "pos").join(measured_side(dropped), ["h", "h2"]).where(F.col("first").isNull() | (F.col("at") != F.col("first")))
    places = measured_side(gone.groupBy("doc_id").agg(F.collect_set("pos").alias("gone")))
    joined = docs.drop("n_removed").select("doc_id", F.struct([c for c in docs.columns if c != "n_removed"]).alias("row")).join(places, "doc_id", "left")
    parts = F.split("row.text", "\n")
    # Every position in order, with whether its line stays, so that long texts take no longer per line than short ones.
    stays = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone")
    marked = lambda positions, keep: F.transform(positions, lambda pos: F.struct(pos.alias("pos"), F.lit(keep).alias("keep")))
    marks = F.array_sort(F.concat(marked(stays, True), marked(F.col("gone"), False)))
    kept = F.filter(F.arrays_zip(parts.alias("line"), marks.alias("mark")), lambda part: part["mark"]["keep"])
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda part: part["line"]), "\n"))
    columns = [text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
