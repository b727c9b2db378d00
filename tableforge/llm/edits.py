"""Batches of lines as arrays: keys of their segments, and edit distances of pairs.

Both work on many lines at once with numpy, so that a task spends its time in a few
array operations rather than per character or per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# An odd base, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
ROW = 1 << 12
MIX = np.uint64(0xD6E8FEB86659FD93)
# Lines are gathered until they hold this many characters; pairs are compared in tables of as many.
BATCH_CHARS = 1_000_000
# Characters are counted in this many classes, seven bits each, PER_PART of them in each of PARTS.
PER_PART, PARTS = 9, ("first", "second", "third", "fourth")
CLASSES = PER_PART * len(PARTS)
COUNTS = ", ".join(f"{part} long" for part in PARTS)
# Different from every code point and from each other.
NO_LEFT, NO_RIGHT = 0xFFFFFFFF, 0xFFFFFFFE


def gathered(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """The same rows in batches of about ``BATCH_CHARS`` characters of a column."""
    held, chars = [], 0
    for batch in batches:
        held.append(batch)
        chars += int(batch[column].str.len().sum())
        if chars >= BATCH_CHARS:
            yield pd.concat(held, ignore_index=True)
            held, chars = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def code_points(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and the length of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, texts.str.len().to_numpy(np.int64)


def character_counts(texts: pd.Series) -> pd.DataFrame:
    """How often characters of each of 36 classes occur in each text, up to 127, as seven bits each of four numbers.

    An edit changes the counts of two classes by one at most.
    """
    codes, sizes = code_points(texts)
    rows = np.repeat(np.arange(len(sizes)) * CLASSES, sizes)
    counts = np.minimum(np.bincount(rows + codes % CLASSES, minlength=len(sizes) * CLASSES), 127).reshape(-1, len(PARTS), PER_PART)
    return pd.DataFrame((counts << (7 * np.arange(PER_PART))).sum(axis=2), columns=list(PARTS))


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number with its bits spread over all 64."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


IN_ROW, BACK_IN_ROW = _powers(BASE, ROW), _powers(INVERSE, ROW)


class Spans:
    """Hashes of any stretch of a batch of texts, each from two prefix sums.

    The power for a place is that of its row of ``ROW`` places times that of its place in the
    row. So only two short tables of powers are kept, however long the batch.
    """

    def __init__(self, codes: np.ndarray):
        rows = len(codes) // ROW + 1
        self.total = np.zeros(rows * ROW + 1, np.uint64)
        self.total[1 : len(codes) + 1] = codes
        self.total[1 : len(codes) + 1] += np.uint64(1)
        table = self.total[1:].reshape(rows, ROW)
        table *= IN_ROW
        table *= _powers(pow(BASE, ROW, 1 << 64), rows)[:, None]
        np.cumsum(self.total, out=self.total)
        self.rows_back = _powers(pow(INVERSE, ROW, 1 << 64), rows)

    def __call__(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.total[start + size] - self.total[start]) * BACK_IN_ROW[start % ROW] * self.rows_back[start // ROW]


def next_places(marked: np.ndarray) -> np.ndarray:
    """For each place, the first marked one from there on; far beyond the end where there is none."""
    places = np.where(marked, np.arange(len(marked), dtype=np.int32), np.int32(2**31 - 1))
    return np.minimum.accumulate(places[::-1])[::-1]


def within(left: pd.Series, right: pd.Series, most: np.ndarray) -> np.ndarray:
    """Whether each pair of texts is at most ``most`` edits apart; ``most`` is under 32 and no text shorter than it."""
    found = np.zeros(len(most), bool)
    sizes = np.maximum(left.str.len().to_numpy(np.int64), right.str.len().to_numpy(np.int64))
    order = np.argsort(sizes, kind="stable")
    at = 0
    while at < len(order):
        # Pairs of like length share a table.
        room = np.arange(1, len(order) - at + 1) * sizes[order[at:]]
        end = at + max(1, int(np.searchsorted(room, BATCH_CHARS, side="right")))
        part = order[at:end]
        found[part] = _table_within(left.iloc[part], right.iloc[part], most[part].astype(np.int64))
        at = end
    return found


def _padded(texts: pd.Series, before: int, after: int, none: int) -> tuple[np.ndarray, np.ndarray]:
    codes, sizes = code_points(texts)
    table = np.full((len(sizes), before + int(sizes.max()) + after), none, np.uint32)
    table[:, before:][np.arange(table.shape[1] - before) < sizes[:, None]] = codes
    return table, sizes


def _table_within(left: pd.Series, right: pd.Series, most: np.ndarray) -> np.ndarray:
    """``within`` for texts of like length, by Myers' bit vectors over a band around the diagonal.

    Bit ``d`` of a vector stands for the left text's character ``i - reach + d`` while the
    right text's character ``i`` is read, so the band moves down by one each step. The
    distance is followed down the band's lowest diagonal, then along the last row.
    """
    reach = int(most.max())
    b, b_size = _padded(right, 0, 0, NO_RIGHT)
    a, a_size = _padded(left, reach, max(0, b.shape[1] - int(left.str.len().max())) + reach + 1, NO_LEFT)
    one, width = np.uint64(1), 2 * reach + 1
    band = np.uint64((1 << width) - 1)
    more = np.full(len(most), ((1 << (reach + 1)) - 1) << reach, np.uint64)
    less = np.zeros(len(most), np.uint64)
    apart = np.full(len(most), reach, np.int64)
    rows = np.arange(len(most))
    result = np.zeros(len(most), bool)
    bytes_wide = np.zeros((len(most), 8), np.uint8)
    for i in range(b.shape[1]):
        if i % 16 == 0:
            # From the lowest diagonal, a distance can only sink along the last row.
            alive = apart <= most + np.maximum(b_size - np.maximum(a_size - reach, i), 0)
            if alive.sum() < 0.8 * len(alive):
                a, b, a_size, b_size, most, more, less, apart, rows = (x[alive] for x in (a, b, a_size, b_size, most, more, less, apart, rows))
                bytes_wide = np.zeros((len(most), 8), np.uint8)
            if not len(rows):
                return result
        same = np.packbits(a[:, i : i + width] == b[:, i, None], axis=1, bitorder="little")
        bytes_wide[:, : same.shape[1]] = same
        equal = bytes_wide.view(np.uint64)[:, 0]
        diagonal = ((((equal & more) + more) ^ more) | equal | less) & band
        right_more = (less | ~(diagonal | more)) & band
        right_less = diagonal & more
        along = i >= a_size - reach
        step = 1 - ((diagonal >> np.uint64(width - 1)) & one).astype(np.int64)
        if along.any():
            bit = np.clip(a_size - 1 - i + reach, 0, width - 1).astype(np.uint64)
            level = ((right_more >> bit) & one).astype(np.int64) - ((right_less >> bit) & one).astype(np.int64)
            step = np.where(along, np.where(i < b_size, level, 0), step)
        apart += step
        below = diagonal >> one
        more = (right_less | ~(below | right_more)) & band
        less = below & right_more
    result[rows] = apart <= most
    return result

