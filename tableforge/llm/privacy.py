"""Personal data in texts: candidate spans, boosted trees, calibrated thresholds.

Four kinds are found: e-mail addresses, IP addresses, payment card numbers and
phone numbers. Strict patterns with their checks (octets, Luhn, digit counts) give
the base spans, which always count. Looser generators propose further, overlapping
candidates, such as national phone numbers and spelled-out addresses. Gradient-boosted trees
score each candidate from its format and context, and those above their kind's
calibrated threshold are added where they overlap no other span.

The trees learn from base spans of a sample of documents, written in looser ways
as well, against candidates that fail the checks and base spans with changed digits.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.llm.common import per_text, small_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match cannot begin inside a run of digits whose start failed, so only starts of runs are tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AT, DOT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )", r"(?: ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) |\.)"
# Every spelled-out address has one of these.
DISGUISE = re.compile(r"[\[(](?:at|AT)[\])]| (?:dot|DOT) |[\[(](?:dot|DOT|\.)[\])]")
# Disguised and national ways of writing, wide on purpose: the trees decide.
LOOSE = {
    "email": re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{AT}[A-Za-z0-9-]{{1,63}}+(?:{DOT}[A-Za-z0-9-]{{1,63}}+){{1,4}}"),
    "ip": re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:(?:{DOT}| \. )[0-9]{{1,3}}){{3}}(?![0-9]|\.[0-9])"),
    "phone": re.compile(r"(?<![0-9A-Za-z+(.,/-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ ./-][0-9]{2,8}){0,4}(?![0-9A-Za-z]|[.,/-][0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ._/-]{1,3}[0-9]{4}){3}(?![0-9])"),
}
DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[0-9]{2}\1[0-9]{2}|[0-9]{2}([./-])[0-9]{2}\2(?:19|20)[0-9]{2})(?![0-9])")
CUES = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
}
# Candidates have as many digits as their kind can have, at least and at most.
DIGITS = {"email": (0, 64), "ip": (4, 12), "card": (12, 19), "phone": (9, 15)}
CONTEXT = 24
# Documents read for the fit, drawn by a hash of their id.
FIT_TEXTS = 6_000
TREES, LEARNING_RATE, LEAST_PRECISION = 80, 0.3, 0.99

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def valid(kind: str, text: str) -> bool:
    """The check that a pattern's match must pass."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))
    digits = only_digits(text) if kind in ("card", "phone") else ""
    return kind == "email" or (12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def emails(text: str) -> list[Span]:
    """Addresses from left to right; each holds one at sign, so the search goes from sign to sign."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        end = at + 1
        if start < at and (match := DOMAIN.match(text, at)):
            end = match.end()
            found.append((start, end, "email"))
        free = end
        at = text.find("@", end)
    return found


def strict_matches(text: str) -> list[Span]:
    """Matches of the strict patterns, before their checks."""
    patterns = (("ip", ADDRESS), ("card", NUMBER), ("phone", PHONE))
    return emails(text) + [(m.start(), m.end(), kind) for kind, p in patterns for m in p.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate. Numbers of the format come first."""
    start, end, kind = span
    inside = text[start:end]
    digits = only_digits(inside)
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    groups = re.findall("[0-9]+", inside)
    around = (before + after).lower()
    return [
        KINDS.index(kind),
        len(inside),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        max((int(g[:6]) for g in groups), default=0),
        float(bool(digits) and luhn(digits)),
        len({c for c in inside if not c.isalnum()}),
        float(len(set(digits)) < 3),
        float(before[-1:].isalnum() or before[-1:] in "./-=_#"),
        float(after[:1].isalnum() or after[:1] in "/-=_%"),
        float(any(cue in around for cue in CUES[kind])),
        sum(c.isdigit() for c in before + after),
        float(digits[:1] == "0"),
        float("(" in inside or "[" in inside),
        float(bool(re.search(r"(?i)\bdot\b", inside))),
    ]


def possible(text: str, span: Span) -> bool:
    """Whether a candidate has a fitting number of digits and, for a phone number, holds no date."""
    least, most = DIGITS[span[2]]
    inside = text[span[0] : span[1]]
    return least <= len(only_digits(inside)) <= most and not (span[2] == "phone" and DATE.search(inside))


@dataclass
class Tree:
    """A split on one feature with a further split on each side."""

    splits: list[tuple[int, float]]
    leaves: list[float]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        (f, c), *below = self.splits
        right = x[:, f] > c
        inner = np.where(right, x[:, below[1][0]] > below[1][1], x[:, below[0][0]] > below[0][1])
        return np.array(self.leaves)[2 * right + inner]


def _split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The feature and cut that lower the loss most."""
    best = (-1.0, 0, np.inf)
    value = lambda g, h: g * g / (h + 1.0)
    for f in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17), method="nearest"))[:-1] if len(x) else ():
            left = x[:, f] <= cut
            gain = value(gradient[left].sum(), weight[left].sum()) + value(gradient[~left].sum(), weight[~left].sum())
            best = max(best, (float(gain), f, float(cut)))
    return best[1], best[2]


@dataclass
class BoostedTrees:
    """Sum of small trees on the log-odds scale, with a threshold per kind; without trees nothing passes."""

    trees: list[Tree] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sum((LEARNING_RATE * tree(x) for tree in self.trees), np.zeros(len(x)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Two thirds of the rows grow the trees; on the rest, each kind gets the lowest score that is precise from there up."""
        model = cls()
        if len(y) < 30 or y.min() == y.max():
            return model
        aside = np.arange(len(y)) % 3 == 2
        grow, target, score = x[~aside], y[~aside], np.zeros((~aside).sum())
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = target - p, p * (1 - p)
            f, c = _split(grow, gradient, weight)
            right = grow[:, f] > c
            below = [_split(grow[side], gradient[side], weight[side]) for side in (~right, right)]
            tree = Tree([(f, c), *below], [0.0, 1.0, 2.0, 3.0])
            leaf = tree(grow).astype(int)
            tree.leaves = (np.bincount(leaf, gradient, 4) / (np.bincount(leaf, weight, 4) + 1.0)).tolist()
            model.trees.append(tree)
            score = score + LEARNING_RATE * tree(grow)
        held = model.scores(x[aside])
        for k, kind in enumerate(KINDS):
            own = x[aside][:, 0] == k
            order = np.argsort(-held[own], kind="stable")
            precision = np.cumsum(y[aside][own][order]) / np.arange(1, own.sum() + 1)
            good = np.flatnonzero(precision >= LEAST_PRECISION)
            if len(good):
                model.thresholds[kind] = max(0.0, float(held[own][order][good[-1]]))
        return model


def find_spans(text: str, model: BoostedTrees) -> tuple[list[Span], list[Span]]:
    """The base spans of a text, and all its spans, both by start and kind."""
    if not (has_digit := re.search("[0-9]", text)) and "@" not in text and not DISGUISE.search(text):
        return [], []
    strict = strict_matches(text) if has_digit or "@" in text else []
    base = [s for s in strict if valid(s[2], text[s[0] : s[1]])]
    order = lambda s: (s[0], KINDS.index(s[2]))
    base.sort(key=order)
    taken = list(base)
    known = set(base)
    if model.thresholds:
        more = [s for s in strict if s not in known and possible(text, s)]
        loose = [(m.start(), m.end(), kind) for kind, p in LOOSE.items() if has_digit or kind == "email" for m in p.finditer(text)]
        more += [s for s in loose if s not in known and possible(text, s)]
        if more:
            scores = model.scores(np.array([features(text, s) for s in more]))
            passed = [(-score, s) for score, s in zip(scores.tolist(), more, strict=True) if score >= model.thresholds.get(s[2], np.inf)]
            covered = bytearray(len(text)) if passed else b""
            for start, end, _ in base if passed else ():
                covered[start:end] = b"\x01" * (end - start)
            for _, (start, end, kind) in sorted(passed):
                if not any(covered[start:end]):
                    covered[start:end] = b"\x01" * (end - start)
                    taken.append((start, end, kind))
            taken.sort(key=order)
    return base, taken


def _national(number: str) -> tuple[list[str], list[str]]:
    """An international number in national ways of writing, and as plain groups of digits that alone say little."""
    digits = only_digits(number)
    own = digits[-9:]
    pairs = " ".join(("0" + own)[i : i + 2] for i in range(0, 10, 2))
    area = "5" + own
    groups = re.sub("[^0-9]+", " ", number).strip()
    national = [pairs, f"0{own[:3]} {own[3:]}", f"0{own[:2]}-{own[2:5]}-{own[5:]}", f"({area[:3]}){area[3:6]}-{area[6:]}", f"({area[:3]}) {area[3:6]}-{area[6:]}"]
    if " " in groups and len(digits) <= 13:
        national.append("00" + groups)
    return national, [f"{area[:3]} {area[3:6]} {area[6:]}", f"{area[:3]}-{area[3:6]}-{area[6:]}", f"{area[:4]} {area[4:]}"]


def _examples(text: str) -> tuple[list[list[float]], list[int]]:
    """Labelled candidates of one text: each strict match as it stands and, where it is valid, rewritten loosely and spoilt."""
    x, y = [], []
    for start, end, kind in strict_matches(text):
        inside = text[start:end]
        good = valid(kind, inside)
        variants = [(inside, good)]
        cued = []
        if good and kind == "phone":
            national, plain = _national(inside)
            # Groups of digits are a phone number where they begin with a zero or an area in brackets, or the context says so.
            variants += [(t, True) for t in national] + [(t, False) for t in plain]
            cued = [(f"{cue} ", t) for cue in ("call", "phone:", "tel") for t in (*national, *plain)]
        elif good and kind == "email":
            variants += [(inside.replace("@", at).replace(".", dot), True) for at, dot in ((" [at] ", "."), (" (at) ", " (dot) "), (" at ", " dot "))]
            # Without a spelled-out dot, "at" is a word like any other.
            variants += [(inside.replace("@", " at "), False)]
        elif good and kind == "ip":
            ways = ("[.]", "(.)", "[dot]", " . ", " dot ")
            variants += [(inside.replace(".", way), True) for way in ways]
            variants += [(re.sub("^[0-9]+", "731", inside).replace(".", way), False) for way in (".", *ways)]
        elif good:
            spoilt = inside[:-1] + str((int(inside[-1]) + 3) % 10)
            digits = only_digits(inside)
            variants += [(spoilt, False)]
            if len(digits) == 16:
                fours = lambda t, way: way.join(t[i : i + 4] for i in range(0, 16, 4))
                variants += [(fours(t, way), t == digits) for way in (".", "  ", " - ", "/") for t in (digits, only_digits(spoilt))]
        before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        placed = [(before, *v, after) for v in variants] + [(before + cue, inner, True, after) for cue, inner in cued]
        # Each also without its surroundings, which often name the kind.
        placed += [(" ", *v, " ") for v in variants]
        for lead, inner, label, tail in placed:
            x.append(features(lead + inner + tail, (len(lead), len(lead) + len(inner), kind)))
            y.append(int(label))
    return x, y


def fit_spans(docs: DataFrame, text: str = "text", texts: int = FIT_TEXTS) -> BoostedTrees:
    """Trees learned from about ``texts`` documents; none where the sample holds too few candidates."""
    known = docs.where(F.col(text).isNotNull())
    share = F.lit(int(min(1.0, texts / max(1, known.count())) * 1_000_000))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(43)), F.lit(1_000_000)) < share)
    rows = drawn.where(F.col(text).rlike("[0-9@]")).select("doc_id", text).orderBy("doc_id").toLocalIterator()
    x: list[list[float]] = []
    y: list[int] = []
    for row in rows:
        more = _examples(row[1])
        x += more[0]
        y += more[1]
    return BoostedTrees.fit(np.array(x, float), np.array(y, float)) if y else BoostedTrees()


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_spans(docs: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """Per document the number of base spans of each kind, their digest and all spans.

    Spans are written ``kind:start:end`` in code points, the end exclusive. A NULL
    text has none. Repeated rows are kept.
    """
    small_batches(docs.sparkSession)
    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    def rows(texts: list[str]) -> list[tuple]:
        found = []
        for t in texts:
            base, spans = find_spans(t, model)
            kinds = [s[2] for s in base]
            found.append((*map(kinds.count, KINDS), hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
        return found

    found = per_text(F.col(text), schema, rows)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def redact(text: str, spans: str) -> str:
    """``text`` with each written span replaced by its kind in brackets; of overlapping spans the first counts."""
    out, free = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= free:
            out += [text[free : int(start)], f"[{kind}]"]
            free = int(end)
    return "".join([*out, text[free:]])
