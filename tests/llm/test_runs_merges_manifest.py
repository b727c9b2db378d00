"""Periodic runs, ordered merges and hash trees against plain Python. All texts and rows are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableforge.llm import manifest, merges, periodic
from tableforge.llm.jobs import WORD_VOCABULARY, vocabulary_file

ODD = [None, "", " \n", "a", "é b", "x" * 70_000, "word " * 9_000, "1" * 5_000, "a\x1cb c\x85d", "a b\tc\n" * 8]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, runs string, ids int")


def _plain_runs(words, least, periods):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            # Periods come in ascending order, so the smallest one of a stretch is kept.
            if end > start and end - start + p >= 2 * p:
                found.setdefault((start, end - start + p), p)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items() if n >= max(least, periods * p)), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least, periods", [(2, 2), (6, 3), (24, 3)])
def test_runs_equal_plain_search(least, periods):
    rng = random.Random(least)
    for _ in range(1_500):
        words = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(0, 60))]
        at, p = rng.randint(0, 60), rng.randint(1, 9)
        words = [w if i < at else words[at + (i - at) % p] if at + p <= len(words) else w for i, w in enumerate(words)]
        wanted = _plain_runs(words, least, periods)
        assert periodic.runs_of(np.array(words, np.int64), least, periods) == wanted
        text = " ".join(map(str, words))
        assert [runs for runs, _ in periodic.search([text, "9 9 7", text], least, periods)] == [wanted, _plain_runs([9, 9, 7], least, periods), wanted]


def test_suffixes_compared_in_parts(monkeypatch):
    monkeypatch.setattr(periodic, "AT_ONCE", 5)
    words = [1, 2, 3] * 9 + [4] * 30 + [1, 2, 3] * 9
    assert periodic.runs_of(np.array(words)) == _plain_runs(words, 24, 3) == [(0, 27, 3), (27, 30, 1), (57, 27, 3)]


def test_runs_are_cut_to_one_period(spark):
    found = periodic.periodic_runs(_docs(spark, [*ODD, "start " + "go on " * 12 + "end"])).orderBy("doc_id").collect()
    assert [tuple(map(tuple, r["runs"])) for r in found] == [(), (), (), (), (), (), ((0, 9_000, 1),), (), (), ((0, 24, 3),), ((1, 24, 2),)]
    assert [r["collapsed"] for r in found[:5]] == ["", "", "", "a", "é b"]
    assert (found[6]["collapsed"], found[9]["collapsed"], found[10]["collapsed"]) == ("word", "a b c", "start go on end")
    report = {r["doc_id"]: r for r in periodic.run_report(periodic.periodic_runs(_docs(spark, ODD))).collect()}
    assert tuple(report[0])[1:] == (0, None, None, None, None, _sha(""), _sha(""))
    assert tuple(report[9])[1:] == (1, 0, 24, 3, 8_000, _sha("0,24,3\n"), _sha("a b c"))
    assert periodic.periodic_runs(_docs(spark, ODD).limit(0)).count() == 0


def test_merges_equal_the_library(spark):
    file = vocabulary_file(WORD_VOCABULARY)
    model, codec = Tokenizer.from_file(file), merges.codec(file)
    rng = random.Random(4)
    parts = ["a", "b", "the", " ", "\n", "'s", "'S", "é", "é", "Σ", "σ", "İ", "1", "23", ".", "!!", "😀", "<|endoftext|>", "<|", "ing", "中", "\xa0", "\x1c", "ß", "'", "LL", "ﬁ", "‍"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3_000)] + ["".join(rng.choices("abcdeth", k=30_000))]
    for text in [*texts, *[t or "" for t in ODD]]:
        ids = model.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids) == model.decode(ids, skip_special_tokens=False)
    found = {r["doc_id"]: tuple(r)[1:] for r in merges.token_digests(_docs(spark, ODD), file).collect()}
    for i, text in enumerate(ODD):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), _sha(" ".join(map(str, ids))), _sha(model.decode(ids, skip_special_tokens=False)))
    encoded = merges.encode_texts(_docs(spark, ["ab c", None]), file).orderBy("doc_id").collect()
    assert [r["ids"] for r in encoded] == [model.encode("ab c", add_special_tokens=False).ids, []]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(merges, "RECENT_WORDS", 2)
    codec = merges.MergeCodec(vocabulary_file(WORD_VOCABULARY))
    assert codec.encode("one two three four one two") == [i for w in "one two three four one two".split() for i in codec.merged(w)]


def _plain_tree(nodes, fanout):
    """The last node and each leaf's proof."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + fanout, len(nodes))) for at in range(0, len(nodes), fanout)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    proofs[leaf].append(("".join(nodes[run[0] : node]), "".join(nodes[node + 1 : run[-1] + 1])))
        under = [[leaf for node in run for leaf in under[node]] for run in runs]
        nodes = [_sha("".join(nodes[run[0] : run[-1] + 1])) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, digits, rows", [(2, 2, 61), (3, 1, 40), (2, 8, 1)])
def test_proofs_equal_a_plain_tree(spark, fanout, digits, rows):
    """Small blocks need several storeys. Rows without an id, without a group and repeated rows are leaves too."""
    rng = random.Random(rows)
    table = [(rng.choice([i, i, i, None]), rng.choice([None, "a", "", "é", "a", "a", "b"]), _sha(str(i // 2)), "x") for i in range(rows)]
    found = manifest.manifest(spark.createDataFrame(table, "doc_id long, lang string, leaf string, root string"), "lang", "doc_id", fanout=fanout, block_digits=digits)
    groups = {}
    for row in sorted(table, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_plain_tree([row[2] for row in groups[name]], fanout) for name in names]
    root, upper = _plain_tree([subroot for subroot, _ in trees], fanout)
    wanted = [(row[0], row[2], subroot, root, proof + above) for name, (subroot, proofs), above in zip(names, trees, upper) for row, proof in zip(groups[name], proofs)]
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert found.where(manifest.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.where(manifest.folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0


def test_values_of_a_row_do_not_run_together(spark):
    rows = spark.createDataFrame([("é", None), (None, "é"), ("", ""), ("-", None)], "a string, b string")
    hashes = [r[0] for r in rows.select(manifest.row_hash([F.col("a"), F.col("b")])).collect()]
    assert hashes == [_sha("2:é-"), _sha("-2:é"), _sha("0:0:"), _sha("1:--")]


def test_an_empty_table_has_an_empty_manifest(spark):
    assert manifest.manifest(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "lang", "doc_id").count() == 0
