"""Operators on whole tables against brute force. All rows here are made up for the tests."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tableforge.llm import archive, chat, clusters, lines, mixing, overlap


def test_archive_round_trip(spark, tmp_path):
    pages = [(5, "http://a", "<p>x</p>"), (2, "http://b\r\nWARC-Type: fake", "<p>x</p>"), (9, None, "<p>x</p>"), (1, "u", None), (3, "u", ""), (4, "u", "é" * 50_000)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    records = archive.read_archive(spark, str(tmp_path / "a"))
    found = {r["page_id"]: r for r in archive.described(records).collect()}
    first = {"<p>x</p>": 2, "": 1, "é" * 50_000: 4}
    for page, _, html in pages:
        raw = (html or "").encode()
        revisit = first[html or ""] != page
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert found[page][1:] == (len(raw), digest, "revisit" if revisit else "response", first[html or ""] if revisit else None)
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 3
    assert bytes(records.where("header LIKE '%page:5>%'").first()["payload"]) == b"<p>x</p>"
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "b"), least_bytes=9)
    assert archive.described(archive.read_archive(spark, str(tmp_path / "b"))).where("record_type = 'revisit'").count() == 0


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    spark.createDataFrame([("00", bytearray(b"x"))], "digest string, payload binary").write.parquet(str(tmp_path / "payloads"))
    spark.createDataFrame([(1, "00", "h")], "page_id long, digest string, header string").write.parquet(str(tmp_path / "records"))
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, str(tmp_path)).collect()


def test_best_branch_of_a_reply_tree(spark):
    #     1 - 2 - 4        scores choose 1, 3, 5, 6
    #       \ 3 - 5 - 6
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "<|end|>\n \\p|", 2.0), (1, 4, 2, "user", "b", 0.0), (1, 5, 3, "user", None, 1.0), (1, 6, 5, "assistant", "é", 2.0)]
    messages = spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double")
    done = chat.formatted(messages)
    row = done.first()
    assert row["leaf"] == 6
    assert [row["conversation"][s["start"] : s["end"]] for s in row["loss_spans"]] == ["<\\pend\\p>\n \\bp\\p", "é"]
    read = chat.read_back(done).first()
    said = "user\nhi\nassistant\n<|end|>\n \\p|\nuser\n\nassistant\né\n"
    assert (read["n_turns"], read["turns_sha256"]) == (4, hashlib.sha256(said.encode()).hexdigest())
    assert read["loss_sha256"] == hashlib.sha256("<|end|>\n \\p|é".encode()).hexdigest()
    assert chat.formatted(messages, per_tree=5).count() == 2


def test_long_and_odd_conversations(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", str(i)) for i in range(70)] + [(2, None, None, None), (2, 0, "user", "x"), (2, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    read = {r["conv_id"]: r for r in chat.read_back(chat.formatted(chat.linear_replies(table))).collect()}
    said = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:70])
    assert (read[1]["n_turns"], read[1]["turns_sha256"]) == (70, hashlib.sha256(said.encode()).hexdigest())
    assert read[2]["n_turns"] == 3
    assert chat.formatted(chat.linear_replies(table.limit(0))).count() == 0


def test_mix_reaches_capped_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 60)) for i in range(3_000)] + [(9_000, "tiny", 4), (9_001, "zero", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(docs, (5, 2, 1))
    weights = {r["source"]: r["weight"] for r in targets.collect()}
    assert weights == {"a": 5, "b": 2, "c": 1, "tiny": 5, "zero": 2, None: 1}
    found = mixing.mixed(docs, targets).collect()
    assert len(found) == len(rows)
    total = sum(r[2] for r in rows)
    assert sum({r["source"]: r["target"] for r in found}.values()) == pytest.approx(total)
    for source in weights:
        own = [r for r in found if r["source"] == source]
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 31
    assert set(found) == set(mixing.mixed(docs.repartition(7), targets).collect())
    assert mixing.mixed(docs.limit(0), mixing.source_targets(docs.limit(0), (5,))).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("few", [lines.FEW, 1])
@pytest.mark.parametrize("most", [1, lines.MOST_EDITS])
def test_repeated_lines_go(spark, monkeypatch, few, most):
    """With few = 1 every key is crowded, so all comparisons are dealt out in blocks."""
    monkeypatch.setattr(lines, "FEW", few)
    rng = random.Random(few)
    base = ["".join(rng.choices("abcd ", k=rng.choice([rng.randint(18, 26), rng.randint(27, 130)]))) for _ in range(25)]

    def line():
        text = rng.choice(base)
        for _ in range(rng.choice([0, 1, 1, rng.randint(2, 8)])):
            at = rng.randrange(len(text))
            text = rng.choice([text[:at] + "x" + text[at + 1 :], text[:at] + text[at + 1 :], text[:at] + "y" + text[at:]])
        return text

    texts = ["\n".join(line() for _ in range(rng.randint(1, 5))) for _ in range(80)] + [None, "", "short\nshort", "\n \n \nshort\nshorT"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string")
    found = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs, most_edits=most).collect()}
    earlier: list[str] = []

    def alike(a, b):
        least = min(len(a), len(b))
        return a == b or least >= lines.LEAST_CHARS and _edits(a, b) <= min(least // 10, most)

    for i, text in enumerate(texts):
        kept = []
        for part in (text or "").split("\n"):
            if not part.strip() or not any(alike(part, e) for e in earlier):
                kept.append(part)
            earlier.append(part)
        assert found[i] == (None if text is None else "\n".join(kept))


def test_lines_with_a_changed_word_or_date_go(spark):
    """The lines are made up for the test."""
    first = "The library opens on 12 March 2021 for all members and their guests."
    texts = [first, first.replace("12 March", "27 March"), first.replace("members", "readers"), first.replace("The library opens", "Nobody ever sang")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lines.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [first, "", "", texts[3]]


def test_two_lines_under_a_key_are_compared_once(spark, monkeypatch):
    """The lines are made up for the test: their first halves agree, and their second halves hold the same letters in another order."""
    start, end = "The harbour office opens its doors at seven and ", "closes them late on every other winter evening."
    docs = spark.createDataFrame([(0, start + end), (1, start + end[::-1])], "doc_id long, text string")
    compared = []
    verified = lines._verified
    monkeypatch.setattr(lines, "_verified", lambda pairs, texts: compared.append(pairs.count()) or verified(pairs, texts))
    assert [r["n_removed"] for r in lines.without_repeated_lines(docs).collect()] == [0, 0]
    assert compared == [1, 0]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in clusters.components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}
    assert clusters.components(links.limit(0)).count() == 0


@pytest.mark.parametrize("block", [overlap.BLOCK, 4])
def test_overlap_groups_equal_brute_force(spark, monkeypatch, block):
    """With small blocks, groups are cut into several units of work."""
    monkeypatch.setattr(overlap, "BLOCK", block)
    rng = random.Random(block)
    vocabulary = ["w" + str(i) for i in range(300)]
    bases = [rng.choices(vocabulary, k=rng.choice([3, 8, 40, 90])) for _ in range(12)]
    texts = []
    for _ in range(160):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    texts += [None, "", " \n", "one", "one"]
    sets = [frozenset(tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))) if (w := (t or "").lower().split()) else frozenset() for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    found = {r["doc_id"]: r for r in overlap.near_duplicates(docs, words=4, percent=85).collect()}
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    repeated = overlap.near_duplicates(docs.unionByName(docs), words=4, percent=85)
    assert repeated.where(F.col("doc_id") == 0).distinct().count() == 1
