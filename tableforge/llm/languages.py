"""Language identification with character language models.

One model per language gives each character of a word a probability from the
characters before it, by interpolated Kneser-Ney smoothing. The n-grams of all
languages lie in sorted arrays of hashes, with one column of weights per language,
and are looked up by binary search. A text gets the language whose model has the
lowest cross-entropy per character over all its words. A logistic curve, fitted on
training texts kept aside, turns the lead over the second-best language into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.llm.common import per_text, small_batches

ORDER = 4
DISCOUNT = 0.75
# One odd factor per distance from the last character; hashes are sums modulo 2**64.
FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(1, ORDER + 1)]
# Training texts read per language, drawn by a hash of the document id.
FIT_TEXTS = 300
RECENT_WORDS = 400_000
UNKNOWN = "und"
# Letters, and number signs such as one half, which only `isalpha` tells apart.
LETTER = re.compile(r"[^\W\d_]")
# Scores under this mark a text as written in none of the learned languages.
LEAST_SCORE = 0.5


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of the words and the space after each, the hashes of the 1 to ``ORDER`` characters that end there.

    Characters before a word count as spaces. Returns the hashes, one row per length,
    and the position after each word's space.
    """
    codes = np.frombuffer((" ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(w) + 1 for w in words])
    start = np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0))
    at = np.arange(len(codes))
    hashes = np.zeros((ORDER + 1, len(codes)), np.uint64)
    for back, weight in enumerate(FACTORS):
        earlier = np.where(at - back >= start, codes[np.maximum(at - back, 0)], np.uint64(32))
        hashes[back + 1] = hashes[back] + (earlier + np.uint64(1)) * weight
    return hashes, ends


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER.finditer(text))


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The rows of ``values`` at ``wanted`` in the sorted ``keys``."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], np.float32(missing))


@dataclass
class CharacterModels:
    """Sorted hash arrays per n-gram length: discounted shares of n-grams, and the weight that each context passes on."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    curve: tuple[float, float] = (50.0, 0.0)
    recent: dict[str, int] = field(default_factory=dict, repr=False)
    costs: list[np.ndarray] = field(default_factory=list, repr=False)

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Per word and language the negative log probability of its characters and its end."""
        hashes, ends = _codes(words)
        _, first, back = np.unique(hashes[ORDER], return_index=True, return_inverse=True)
        p = np.full((len(first), len(self.languages)), 1e-5, np.float32)
        for n in range(1, ORDER + 1):
            gram = hashes[n][first]
            context = gram - (hashes[1][first])
            p = _found(*self.grams[n - 1], gram, 0.0) + _found(*self.contexts[n - 1], context, 1.0) * p
        return np.add.reduceat(-np.log(p)[back], np.concatenate([[0], ends[:-1]]), axis=0)

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Per text and language the cross-entropy per character; zeros for texts without words."""
        split = [t.lower().split() for t in texts]
        new = list({w for words in split for w in words if w not in self.recent})
        if len(self.recent) + len(new) > RECENT_WORDS:
            self.recent.clear()
            self.costs.clear()
            new = list({w for words in split for w in words})
        if new:
            known = len(self.recent)
            self.recent.update(zip(new, range(known, known + len(new)), strict=True))
            lengths = np.array([[len(w) + 1] for w in new], np.float32)
            self.costs = [np.concatenate([*self.costs, np.hstack([self.word_costs(new), lengths])])]
        out = np.zeros((len(texts), len(self.languages)))
        for i, words in enumerate(split):
            if words:
                total = self.costs[0][[self.recent[w] for w in words]].sum(axis=0, dtype=np.float64)
                out[i] = total[:-1] / total[-1]
        return out

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score of each text; ``und`` and 0 without letters or models."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        entropies = self.entropies(texts)
        slope, offset = self.curve
        best = entropies.argmin(axis=1)
        lead = _lead(entropies)
        score = 1 / (1 + np.exp(-np.clip(slope * lead + offset, -30, 30)))
        return [
            (self.languages[b], float(s)) if has_letter(t) else (UNKNOWN, 0.0)
            for t, b, s in zip(texts, best.tolist(), score, strict=True)
        ]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"recent": {}, "costs": []}


def _lead(entropies: np.ndarray) -> np.ndarray:
    if entropies.shape[1] < 2:
        return np.ones(len(entropies))
    lowest = np.partition(entropies, 1, axis=1)
    return lowest[:, 1] - lowest[:, 0]


def _kneser_ney(texts: dict[str, list[str]]) -> tuple[list, list]:
    """Discounted n-gram shares and context weights of each language, per n-gram length."""
    shares: list[dict] = [{} for _ in range(ORDER)]
    weights: list[dict] = [{} for _ in range(ORDER)]
    for k, language in enumerate(texts):
        words = " ".join(texts[language]).lower().split() or [" "]
        hashes, _ = _codes(words)
        # Longest n-grams count occurrences; shorter ones count the different characters seen before them.
        grams, first, counts = np.unique(hashes[ORDER], return_index=True, return_counts=True)
        for n in range(ORDER, 0, -1):
            gram, context = hashes[n][first], hashes[n][first] - hashes[1][first]
            _, of, kinds = np.unique(context, return_inverse=True, return_counts=True)
            total = np.bincount(of, counts)
            shares[n - 1][k] = (gram, np.maximum(counts - DISCOUNT, 0) / total[of])
            weights[n - 1][k] = (context, (DISCOUNT * kinds / total)[of])
            if n > 1:
                _, lower, counts = np.unique(hashes[n - 1][first], return_index=True, return_counts=True)
                first = first[lower]
    table = lambda per, missing: [_columns(x, len(texts), missing) for x in per]
    return table(shares, 0.0), table(weights, 1.0)


def _columns(per_language: dict[int, tuple[np.ndarray, np.ndarray]], width: int, missing: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(np.concatenate([k for k, _ in per_language.values()]))
    values = np.full((len(keys), width), missing, np.float32)
    for column, (own, value) in per_language.items():
        values[np.searchsorted(keys, own), column] = value
    return keys, values


def fit_models(rows: pd.DataFrame) -> CharacterModels:
    """Models of the languages in ``rows`` (text, lang); every fifth text only calibrates the score."""
    rows = rows[np.array([has_letter(t) for t in rows["text"]], bool)].reset_index(drop=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return CharacterModels([], [], [])
    aside = rows.index % 5 == 4
    learned = {lang: rows["text"][(rows["lang"] == lang) & ~aside].tolist() for lang in languages}
    models = CharacterModels(languages, *_kneser_ney(learned))
    if aside.any():
        entropies = models.entropies(rows["text"][aside].tolist())
        right = np.array([languages[i] for i in entropies.argmin(axis=1)]) == rows["lang"][aside].to_numpy()
        models.curve = _logistic(_lead(entropies), right)
    return models


def _logistic(lead: np.ndarray, right: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset by Newton steps with a weak pull to (20, 0), which keeps a faultless sample finite."""
    weights, prior = np.array([20.0, 0.0]), np.array([20.0, 0.0])
    x = np.column_stack([lead, np.ones(len(lead))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - right) + 1e-2 * (weights - prior)
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient) * 0.5
    return max(float(weights[0]), 1.0), float(weights[1])


def training_rows(docs: DataFrame, per_language: int = FIT_TEXTS) -> pd.DataFrame:
    """About ``per_language`` texts of each language, drawn by a hash of the document id, in id order."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count()
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1_000_000)) * F.col("count") < per_language * 1_000_000
    return known.join(F.broadcast(sizes), "lang").where(drawn).select("doc_id", "text", "lang").orderBy("doc_id").toPandas()


def identify(docs: DataFrame, models: CharacterModels, text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ``rejected`` for every document, from its whole text alone.

    Texts that are NULL or have no letters get ``und`` and score 0. Repeated rows are kept.
    """
    small_batches(docs.sparkSession)
    found = per_text(F.col(text), "lang_pred string, score double", models.predict)
    named = docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
    return named.withColumn("rejected", F.col("score") < LEAST_SCORE)
