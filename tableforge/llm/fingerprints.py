"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a dictionary compressor would: the shortest run of words not
yet in the dictionary becomes the next phrase. Texts that would compress well
against each other share many phrases. The phrases' hashes are dealt over fixed
slots by their value, and the smallest hash of each slot is kept. The share of
equal slots between two fingerprints estimates the Jaccard similarity of the two
phrase sets.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tableforge.llm.common import per_text

SLOTS = 64
# Each slot keeps the last 16 bits of its smallest hash: two different ones agree once in 65,536.
DIGITS = 4
EMPTY = "-" * DIGITS
# Words, long ones cut, so that text without spaces has phrases too.
WORD = re.compile(rb"[^ \t-\r]{1,24}")


def phrases(text: str) -> set[int]:
    """Hashes of the phrases of ``text``; a last run that repeats a known phrase adds nothing."""
    seen: set[int] = set()
    add, run = seen.add, 0
    for word in WORD.findall(text.encode()):
        run = crc32(word, run + 1)
        if run not in seen:
            add(run)
            run = 0
    return seen


def fingerprint_of(text: str) -> str:
    """The smallest phrase hash of each slot, four hex digits each; slots without a phrase hold dashes."""
    found = phrases(text)
    h = np.fromiter(found, np.uint64, len(found))
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    slots = np.full(SLOTS, 1 << 32, np.uint64)
    np.minimum.at(slots, (h >> np.uint64(58)).astype(np.int64), (h >> np.uint64(20)) & np.uint64(0xFFFFFFFF))
    return "".join([EMPTY if s == 1 << 32 else f"{s & 0xFFFF:04x}" for s in slots.tolist()])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, a string of 256 characters. NULL counts as the empty text."""
    return per_text(text, "print string", lambda texts: [(fingerprint_of(t),) for t in texts])["print"]


def likeness(left: Column, right: Column) -> Column:
    """Estimated similarity of two fingerprints, 0 to 1; two empty texts are alike. NULL where either is NULL."""
    part = lambda c, i: F.substring(c, DIGITS * i + 1, DIGITS)
    same = sum(((part(left, i) == part(right, i)) & (part(left, i) != EMPTY)).cast("int") for i in range(SLOTS))
    used = sum(((part(left, i) != EMPTY) | (part(right, i) != EMPTY)).cast("int") for i in range(SLOTS))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)
