"""Operators on single texts against plain Python. All texts here are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tableforge.llm import fingerprints, languages, pieces, privacy, quality
from tableforge.llm.jobs import vocabulary_file

ODD = [None, "", " ", "\n\n", "a", "é\u2028b", "x" * 70_000, "word " * 9_000, "1" * 5_000, "a\x1cb c\x85d"]


def _docs(spark, texts, **more):
    rows = [(i, t, *[v[i] for v in more.values()], "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{k} string" for k in more], "counts string"]))


def test_pieces_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file())
    rng = random.Random(4)
    alphabet = "aabcdethe  \n\té▁😀ａ中ing.,!0123\x00\r\xa0"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3_000)] + [t or "" for t in ODD]
    codec = pieces.codec(vocabulary_file())
    for text in texts:
        ids = model.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == model.decode(ids)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r["doc_id"]: r for r in pieces.token_digests(_docs(spark, ODD), vocabulary_file()).collect()}
    for i, text in enumerate(ODD):
        ids = model.encode(text or "")
        assert found[i][1:] == (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids)))
    encoded = pieces.encode_texts(_docs(spark, ["ab c", None]), vocabulary_file(), out="counts")
    assert [r["counts"] for r in encoded.orderBy("doc_id").collect()] == [model.encode("ab c"), []]


def _plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    return sorted(
        ((m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text) if privacy.valid(k, m[0])),
        key=lambda s: (s[0], privacy.KINDS.index(s[2])),
    )


def test_base_spans_equal_plain_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.-+ 0123455(", k=rng.randint(1, 60)))
        assert privacy.find_spans(text, privacy.BoostedTrees())[0] == _plain_spans(text)
    assert privacy.luhn("4111111111111111") and not privacy.luhn("4111111111111112")


def test_trees_add_loosely_written_numbers_and_leave_clean_text_alone(spark):
    rng = random.Random(5)
    lines = []
    for i in range(900):
        digits = [rng.randint(1, 9) for _ in range(10)]
        number = "+1 ({}{}{}) {}{}{}-{}{}{}{}".format(*digits)
        lines.append(rng.choice([f"some words {number} and more", f"write to bob{i}@mail.example.com now", f"lot 12 of {i} things, 3 left"]))
    docs = _docs(spark, lines)
    model = privacy.fit_spans(docs)
    assert privacy.find_spans("words (415) 555-2671 more", model)[1] == [(6, 20, "phone")]
    for clean in ("chapter 12 of 300", "in 1999 and 2004, 40 percent", "pages 100 200 300 of it", "no numbers (at) all"):
        assert privacy.find_spans(clean, model)[1] == []
    found = privacy.personal_spans(_docs(spark, ODD), model).orderBy("doc_id").collect()
    assert len(found) == len(ODD) and found[0]["spans"] == ""
    assert privacy.redact("to a@b.c now", "email:3:8") == "to [email] now"


def test_disguised_personal_data_is_found_and_clean_texts_stay(spark):
    rng = random.Random(9)
    digit = lambda n: "".join(rng.choices("123456789", k=n))
    octets = lambda way: way.join(str(rng.randint(1, 255)) for _ in range(4))

    def card():
        front = digit(15)
        return next(front + d for d in "0123456789" if privacy.luhn(front + d))

    strict = [lambda: f"+{digit(2)} {digit(2)} {digit(4)} {digit(4)}", lambda: f"bob{digit(2)}@mail.example.com", lambda: octets("."), card]
    docs = _docs(spark, [f"some words {rng.choice(strict)()} and {rng.randint(2, 900)} more" for _ in range(1500)])
    model = privacy.fit_spans(docs)
    forms = {
        "phone": [lambda: f"0{digit(1)} {digit(2)} {digit(2)} {digit(2)} {digit(2)}", lambda: f"({digit(3)}){digit(3)}-{digit(4)}", lambda: f"0{digit(3)} {digit(6)}", lambda: f"0044 {digit(2)} {digit(4)} {digit(4)}"],
        "ip": [lambda: octets("[.]"), lambda: octets(" . ")],
        "email": [lambda: f"eve{digit(1)} at example dot com", lambda: f"eve{digit(1)} [at] example.com"],
        "card": [lambda: "  ".join(re.findall("....", card())), lambda: ".".join(re.findall("....", card()))],
    }
    for kind, ways in forms.items():
        for way in ways:
            planted = [way() for _ in range(50)]
            found = [(6, 6 + len(p), kind) in privacy.find_spans(f"words {p} follow", model)[1] for p in planted]
            assert np.mean(found) >= 0.9, planted[0]
    for clean in ("on 05.12.2020 at 14 30", "in 2001 2002 2003 2004", "1 . 2 . 3", "0.25 0.50 0.75 0.99", "meet at noon (or later)", "2020-01-05 12:30:11"):
        assert privacy.find_spans(f"word {clean} word", model)[1] == []
    assert privacy.personal_spans(docs.limit(0), privacy.fit_spans(docs.limit(0))).count() == 0


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_counting():
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a ", "b ", "c\n", "# ", "é\t"], k=rng.randint(0, 60))) for _ in range(2_000)]
    for text in [*texts, *[t or "" for t in ODD]]:
        assert quality.counts_of(text)[:5] == _plain_counts(text)


def test_rules_reject_low_quality_and_keep_the_rest(spark):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice("alpha beta gamma delta omega sigma kappa theta".split()) + str(rng.random())[2:4] for _ in range(40))
    texts = [plain() if i % 4 else re.sub(" ", "### ", plain()) for i in range(800)] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 800)], "doc_id long, quality int, toxic int")
    judged = {r["doc_id"]: r["kept"] for r in quality.judged(_docs(spark, texts), labels).collect()}
    assert [judged[i] for i in range(800)] == [i % 4 > 0 for i in range(800)]
    assert not judged[800]
    unlabelled = quality.judged(_docs(spark, texts[:8]), labels.limit(0))
    assert unlabelled.where("kept").count() == 8


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    syllables = {"xa": "ka lo mi tu ra".split(), "xb": "sch ein ung ter lich".split(), "xc": "qué ción oso illa dad".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    langs = [rng.choice(list(syllables)) for _ in range(300)]
    docs = _docs(spark, [text(lang, 30) for lang in langs], lang=langs)
    models = languages.fit_models(languages.training_rows(docs))
    wanted = list(syllables) * 20
    held = languages.identify(_docs(spark, [text(lang, 6) for lang in wanted]), models).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in held] == wanted
    assert all(0 <= r["score"] <= 1 for r in held)
    odd = {r["doc_id"]: r["lang_pred"] for r in languages.identify(_docs(spark, ODD), models).collect()}
    assert [odd[i] for i in (0, 1, 2, 3, 8)] == ["und"] * 5 and odd[7] in syllables
    signs = languages.identify(_docs(spark, ["½ ² 12", "①", "½ ka lo mi tu"]), models).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in signs] == ["und", "und", "xa"]
    nothing = languages.fit_models(languages.training_rows(docs.limit(0)))
    assert languages.identify(docs.limit(3), nothing).where("lang_pred = 'und'").count() == 3


@pytest.mark.parametrize("context", ["", "a", "abc"])
def test_character_probabilities_add_up(context):
    """The known characters after a context share all but what is reserved for unseen ones."""
    shares, weights = languages._kneser_ney({"x": ["abca bcab cabb acca"]})
    models = languages.CharacterModels(["x"], shares, weights)
    known = sum(np.exp(_cost(models, context) - _cost(models, context + c)) for c in "abc")
    end = np.exp(-_end_cost(models, context))
    unseen = np.exp(_cost(models, context) - _cost(models, context + "q")) / 1e-5
    assert known + end + unseen == pytest.approx(1.0, abs=1e-3)


def _cost(models, word):
    """Cost of the characters of ``word`` without its end."""
    return 0.0 if not word else float(models.word_costs([word])[0, 0]) - _end_cost(models, word)


def _end_cost(models, word):
    hashes, _ = languages._codes([word])
    p = np.full((1, 1), 1e-5, np.float32)
    for n in range(1, languages.ORDER + 1):
        gram, context = hashes[n][-1:], hashes[n][-1:] - hashes[1][-1:]
        p = languages._found(*models.grams[n - 1], gram, 0.0) + languages._found(*models.contexts[n - 1], context, 1.0) * p
    return float(-np.log(p[0, 0]))


def test_fingerprints_follow_shared_text(spark):
    from pyspark.sql import functions as F

    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    base = [word() for _ in range(400)]
    texts = [" ".join(base), " ".join(base), " ".join(base[:300] + [word() for _ in range(100)]), " ".join(word() for _ in range(400))]
    near = _docs(spark, texts).crossJoin(_docs(spark, texts[:1]).select(F.col("text").alias("other")))
    near = near.select("doc_id", fingerprints.likeness(fingerprints.fingerprint(F.col("text")), fingerprints.fingerprint(F.col("other"))).alias("near"))
    same, copy, edited, other = [r["near"] for r in near.orderBy("doc_id").collect()]
    assert same == copy == 1.0 and 0.35 < edited < 0.9 and other < 0.1
    assert fingerprints.fingerprint_of("") == fingerprints.EMPTY * fingerprints.SLOTS
    assert os.path.basename(vocabulary_file())
