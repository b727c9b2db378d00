"""Quality rules learned from labelled documents.

Each document gets a few counts over its whole text. From the counts of labelled
documents a decision list is learned by sequential covering: a rule is grown as a
conjunction of thresholds on ratios of the counts, pruned on documents kept aside,
and accepted only if nearly everything it covers there is of low quality; the
documents it covers are set aside and the next rule is grown. The list becomes one
ordered conditional expression, which Spark evaluates like any other column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableforge.llm.common import WHITESPACE, per_text, small_batches, stored

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_distinct_words long, n_marks long, n_capitals long, n_digits long"
SYMBOLS = "#*$%&|<>"
MARKS = "!?;:=_/\\"
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
WINDOW = 5
# Ratios that rules may test: each is one count per word, or per character in words.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "marks": ("n_marks", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
}
# Most labelled documents that a fit reads; larger label tables are sampled by a hash of the document id.
FIT_ROWS = 20_000
MAX_RULES, MAX_CONDITIONS, CUTS = 12, 3, 24
LEAST_PRECISION, LEAST_COVERED = 0.95, 5


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of five words that occur at least twice in ``words``."""
    starts = len(words) - WINDOW + 1
    if starts < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(words):
        return 0
    # Windows are numbered exactly, one word at a time: equal numbers mean equal windows.
    window = ids[:starts]
    for k in range(1, WINDOW):
        _, window = np.unique(window * len(numbers) + ids[k : k + starts], return_inverse=True)
        if k < WINDOW - 1 and window.max() == starts - 1:
            return 0
    often = np.flatnonzero(np.bincount(window)[window] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, often, 1)
    np.add.at(covered, often + WINDOW, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def counts_of(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words),
        len(text) - sum(map(text.count, WHITESPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        sum(map(text.count, MARKS)),
        without(CAPITALS),
        without(DIGITS),
    )


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and the counts of each whole text. NULL counts as a text without words; repeated rows are kept."""
    small_batches(docs.sparkSession)
    counted = per_text(F.col(text), COUNTS, lambda texts: [counts_of(t) for t in texts])
    return docs.select("doc_id", counted.alias("counts")).select("doc_id", "counts.*")


@dataclass(frozen=True)
class Condition:
    """``ratio >= cut``, or ``ratio < cut`` when not ``above``."""

    ratio: str
    above: bool
    cut: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.ratio] >= self.cut) == self.above

    def column(self) -> Column:
        part, whole = RATIOS[self.ratio]
        value = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return value >= self.cut if self.above else value < self.cut


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    covered = np.ones(size, bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def _grown(values: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only low quality is covered."""
    rule: Rule = ()
    covered = np.ones(len(low), bool)
    while len(rule) < MAX_CONDITIONS and (covered & ~low).any():
        p, n = (covered & low).sum(), (covered & ~low).sum()
        best, gain = None, 1e-9
        for name, value in values.items():
            for cut in np.unique(np.quantile(value[covered], np.linspace(0, 1, CUTS), method="nearest")):
                for above in (True, False):
                    inside = covered & ((value >= cut) == above)
                    p1, n1 = (inside & low).sum(), (inside & ~low).sum()
                    if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule += (best,)
        covered &= best.holds(values)
    return rule


def _pruned(rule: Rule, values: dict[str, np.ndarray], low: np.ndarray) -> tuple[Rule, float, int]:
    """The leading conditions that do best on documents kept aside, with their precision and reach there."""
    best = (rule, 0.0, 0)
    for size in range(len(rule), 0, -1):
        covered = _covers(rule[:size], values, len(low))
        precision = float(low[covered].mean()) if covered.any() else 0.0
        if precision >= best[1]:
            best = (rule[:size], precision, int(covered.sum()))
    return best


def learn_rules(counts: dict[str, np.ndarray], low: np.ndarray, seed: int = 0) -> list[Rule]:
    """Rules that together cover low-quality documents; none where labels or low-quality documents are missing."""
    values = {name: counts[a] / np.maximum(counts[b], 1) for name, (a, b) in RATIOS.items()}
    aside = np.random.default_rng(seed).random(len(low)) < 1 / 3
    left = np.ones(len(low), bool)
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and (left & low & ~aside).sum() >= LEAST_COVERED:
        grow, prune = left & ~aside, left & aside
        rule = _grown({k: v[grow] for k, v in values.items()}, low[grow])
        if not rule:
            break
        rule, precision, reach = _pruned(rule, {k: v[prune] for k, v in values.items()}, low[prune])
        if precision < LEAST_PRECISION or reach < LEAST_COVERED:
            break
        rules.append(rule)
        left &= ~_covers(rule, values, len(low))
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The 1-based number of the first rule that holds, NULL where none does."""
    chosen: Column | None = None
    for number, rule in enumerate(rules, 1):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        chosen = F.when(holds, number) if chosen is None else chosen.when(holds, number)
    return F.lit(None).cast("int") if chosen is None else chosen.cast("int")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_rules(counts: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from at most about ``FIT_ROWS`` documents whose label has a quality; documents that already fail are left out."""
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, FIT_ROWS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = counts.where(~base_failed()).join(drawn, "doc_id").orderBy("doc_id").toPandas()
    numbers = {name: rows[name].to_numpy(float) for pair in RATIOS.values() for name in pair}
    return learn_rules(numbers, rows["quality"].to_numpy() == 0)


def judged(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The counts of every document with ``base_failed``, the first ``rule`` it meets and ``kept``.

    ``labels`` holds doc_id and quality (0 for low); without usable labels only the
    base rules judge. A document without text has no words and is not kept.
    Repeated rows are judged alike.
    """
    counts = stored(text_counts(docs, text), "text-counts")
    rule = rule_number(fit_rules(counts, labels))
    judged_rows = counts.withColumn("base_failed", base_failed()).withColumn("rule", rule)
    return judged_rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
