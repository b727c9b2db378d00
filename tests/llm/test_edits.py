"""Edit distances of batches of pairs against a plain table of distances."""

import random
import tracemalloc

import numpy as np
import pandas as pd

from tableforge.llm import edits, lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, times):
    for _ in range(times):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", rng.choice("abc😀é"), text[at] + rng.choice("abc")]) + text[at + 1 :]
    return text


def test_pairs_within_a_distance():
    rng = random.Random(5)
    left = ["".join(rng.choices("abc é😀", k=rng.randint(20, 150))) for _ in range(1500)]
    right = [edited(rng, t, rng.randint(0, 12)) for t in left]
    most = np.array([rng.randint(0, 7) for _ in left])
    expected = [distance(a, b) <= m for a, b, m in zip(left, right, most)]
    assert edits.within(pd.Series(left), pd.Series(right), most).tolist() == expected
    assert 0.2 < np.mean(expected) < 0.8


def test_no_pairs():
    assert len(edits.within(pd.Series([], dtype=object), pd.Series([], dtype=object), np.array([], int))) == 0


def test_equal_stretches_hash_alike():
    codes, _ = edits.code_points(pd.Series(["xabcabd", "abc"]))
    spans = edits.Spans(codes)
    found = spans(np.array([1, 7, 4]), np.array([3, 3, 3]))
    assert found[0] == found[1] != found[2]


def test_hashes_leave_little_in_memory():
    """A worker serves many tasks, so what one batch leaves behind takes room from all later ones."""
    codes = np.random.default_rng(7).integers(32, 127, 1_100_000).astype(np.uint32)
    tracemalloc.start()
    spans = edits.Spans(codes)
    assert spans(np.array([1_099_990]), np.array([10])) == edits.Spans(codes[-10:])(np.array([0]), np.array([10]))
    peak = tracemalloc.get_traced_memory()[1]
    del spans
    left = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert left < 1_000_000
    assert peak < 25_000_000


def test_lines_a_few_edits_apart_share_a_key():
    """Texts with many, few and no spaces, with edits that also add and remove spaces."""
    rng = random.Random(9)
    left, right = [], []
    for _ in range(1500):
        first = "".join(rng.choices("abcdefgh" + " " * rng.choice([0, 1, 4]), k=rng.choice([rng.randint(20, 150), rng.randint(150, 700)])))
        second = first
        for _ in range(rng.randint(0, min(len(first) // 10, lines.MOST_EDITS))):
            at = rng.randrange(len(second))
            second = second[:at] + rng.choice(["", " ", "x", second[at] + " ", second[at] + "y"]) + second[at + 1 :]
        left.append(first)
        right.append(second)
    most = np.array([min(len(a) // lines.CHARS_PER_EDIT, len(b) // lines.CHARS_PER_EDIT, lines.MOST_EDITS) for a, b in zip(left, right)])
    near = edits.within(pd.Series(left), pd.Series(right), most)
    assert near.mean() > 0.9
    pairs = [text for a, b, is_near in zip(left, right, near) if is_near for text in (a, b)]
    keys, own, rows = lines._batch_keys(pd.Series(pairs), lines.CHARS_PER_EDIT, lines.MOST_EDITS)
    found = pd.DataFrame({"pair": rows // 2, "key": keys, "side": rows % 2, "own": own}).groupby(["pair", "key"]).agg({"side": "nunique", "own": "any"})
    assert found[(found["side"] == 2) & found["own"]].reset_index()["pair"].nunique() == len(pairs) // 2
    long = np.array([len(p) > 300 and p.count(" ") > len(p) // 5 for p in pairs])
    assert np.bincount(rows, minlength=len(pairs))[long].mean() < 25


def test_keys_of_a_part_are_brought_together_in_little_memory():
    rng = np.random.default_rng(8)
    keys = rng.choice(1 << 38, 500_000, replace=False).astype(np.uint64) << np.uint64(2)
    keys = np.concatenate([keys, keys[:1000] | np.uint64(1)])
    packed = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
    part = pd.DataFrame({"part": [2], "spread": [0], "keys": [packed], "lines": [np.arange(len(keys)).tobytes()]})
    tracemalloc.start()
    found = lines._led(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["h"]) == [*range(1000), *range(500_000, 501_000)]
    assert found["own"].sum() == 1000
    assert found["key"].nunique() == 1000
    assert peak < 2 * len(packed + part["lines"][0])


def test_edits_change_few_character_counts():
    rng = random.Random(6)
    left = ["".join(rng.choices("abc defé😀", k=rng.randint(1, 400))) for _ in range(200)]
    right = [edited(rng, t, 1) for t in left]
    counts = [edits.character_counts(pd.Series(side)).to_numpy() for side in (left, right)]
    classes = [(c[:, :, None] >> (7 * np.arange(9))) & 127 for c in counts]
    assert (np.abs(classes[0] - classes[1]).sum(axis=(1, 2)) <= 2).all()
