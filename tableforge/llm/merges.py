"""Exact subword encoding for vocabularies of ordered merges with word ends, and its decoding.

A word starts as one symbol per byte. The adjacent pair with the lowest merge rank is
joined first, the leftmost on ties, until no pair can be joined. The ranks of all pairs
of a word are the leaves of a segment tree, so its root names the next merge, and each
merge changes three leaves and the nodes above them: a word of n bytes takes n log n
steps, however long it is.

Words repeat, so each worker keeps the encodings of recent words.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.functions.text import WHITE_SPACE
from tableforge.llm.common import per_text, small_batches

# Encodings kept per worker: those of this many recent words, and of as many before them.
RECENT_WORDS = 250_000
# Longer words are rare and are encoded anew each time.
LONGEST_KEPT = 64


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    symbols, spare = [], 256
    for byte in range(256):
        symbols.append(chr(byte if byte in printable else spare))
        spare += byte not in printable
    return symbols


def spelled_out(pattern: str, highest: int) -> str:
    """``pattern`` with its letter, number and white space classes, each used inside brackets, as ranges of characters up to ``highest``."""
    kinds = groupby(range(highest + 1), key=lambda code: unicodedata.category(chr(code))[0])
    ranges = {"L": "", "N": ""}
    for kind, codes in kinds:
        if kind in ranges:
            first, *others = codes
            ranges[kind] += f"\\U{first:08x}-\\U{others[-1] if others else first:08x}"
    pattern = pattern.replace(r"\p{L}", ranges["L"]).replace(r"\p{N}", ranges["N"] or "0-9")
    return pattern.replace(r"\s", re.escape(WHITE_SPACE))


class MergeCodec:
    """Encoder and decoder for one vocabulary file: composed, lower-cased words, split by the file's own pattern."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        steps = [step["type"] for step in settings["normalizer"]["normalizers"]]
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        plain = not any(t[k] for t in settings["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or not plain or settings["decoder"] or model["unk_token"]:
            raise ValueError("the vocabulary needs another way to prepare or join texts")
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.pieces = {i: piece for piece, i in (self.ids | self.special).items()}
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        # Of a pair of ids: its rank and the id of both joined.
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.symbols = byte_symbols()
        self.words_of = re.compile(spelled_out(split["pattern"]["Regex"], sys.maxunicode)).findall
        # A short pattern is enough for ASCII texts.
        self.ascii_words_of = re.compile(spelled_out(split["pattern"]["Regex"], 127)).findall
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        self.words: dict[str, tuple[str, str]] = {}
        self.earlier_words: dict[str, tuple[str, str]] = {}

    def merged(self, word: str) -> list[int]:
        """The ids of one word."""
        letters = [self.symbols[byte] for byte in word.encode()]
        letters[-1] += self.end
        ids = [self.ids[letter] for letter in letters]
        n, pair_of = len(ids), self.merges.get
        leaves = 1 << max(0, n - 1).bit_length()
        never = len(self.merges) * leaves
        # A leaf holds rank * leaves + place, so the least one is the leftmost of the lowest rank.
        tree = [never] * (2 * leaves)
        for at, pair in enumerate(map(pair_of, zip(ids, ids[1:], strict=False)), leaves):
            if pair:
                tree[at] = pair[0] * leaves + at - leaves
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while (least := tree[1]) < never:
            left = least & leaves - 1
            right = after[left]
            joined = ids[left] = pair_of((ids[left], ids[right]))[1]
            ids[right] = -1
            following, previous = after[right], before[left]
            after[left], before[following] = following, left
            pair = pair_of((joined, ids[following])) if following < n else None
            changed = [(left, pair[0] * leaves + left if pair else never), (right, never)]
            if previous >= 0:
                pair = pair_of((ids[previous], joined))
                changed.append((previous, pair[0] * leaves + previous if pair else never))
            for at, value in changed:
                node = leaves + at
                while tree[node] != value:
                    tree[node] = value
                    if node == 1:
                        break
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
        return [i for i in ids if i >= 0]

    def _entry(self, word: str) -> tuple[str, str]:
        """A word's ids and its pieces, each followed by a space."""
        entry = self.earlier_words.get(word)
        if entry is None:
            ids = self.merged(word)
            entry = "".join([f"{i} " for i in ids]), "".join([self.pieces[i] + " " for i in ids])
        if len(word) <= LONGEST_KEPT:
            if len(self.words) >= RECENT_WORDS:
                self.earlier_words, self.words = self.words, {}
            self.words[word] = entry
        return entry

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii_words_of(text.lower())
        # Letters are lower-cased one by one: a sigma that ends a word is like any other.
        return self.words_of(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _entries(self, text: str) -> list[tuple[str, str]]:
        if not self.special or not any(token in text for token in self.special):
            known = self.words.get
            return [known(w) or self._entry(w) for w in self._words(text)]
        found = []
        for part in self.special_parts(text):
            if part in self.special:
                found.append((f"{self.special[part]} ", part + " "))
            else:
                found += [self.words.get(w) or self._entry(w) for w in self._words(part)]
        return found

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in "".join([ids for ids, _ in self._entries(text)]).split()]

    def decode(self, ids: list[int]) -> str:
        """The pieces of ``ids``, joined by one space; these vocabularies keep no white space."""
        return " ".join([self.pieces[i] for i in ids])

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids joined by one space and SHA-256 of their decoding."""
        entries = self._entries(text)
        ids = "".join([ids for ids, _ in entries])
        decoded = "".join([spelled for _, spelled in entries])
        return ids.count(" "), hashlib.sha256(ids[:-1].encode()).hexdigest(), hashlib.sha256(decoded[:-1].encode()).hexdigest()


@lru_cache(maxsize=2)
def codec(vocabulary_file: str) -> MergeCodec:
    """The codec of a vocabulary file, loaded once per process."""
    return MergeCodec(vocabulary_file)


def encode_texts(docs: DataFrame, vocabulary_file: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Append ``out``, the array of ids of each whole text. NULL and texts of white space give an empty array.

    The strings of special tokens inside a text become those tokens. An existing column
    named ``out`` is replaced. ``vocabulary_file`` must be readable by every executor.
    """
    small_batches(docs.sparkSession)
    encoded = per_text(docs[text], "ids array<int>", lambda texts: [(codec(vocabulary_file).encode(t),) for t in texts])
    return docs.withColumn(out, encoded["ids"])


def token_digests(docs: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """Per document its number of ids and the SHA-256 digests of its ids and of their decoding.

    Returns doc_id, n_tokens, ids_sha256, decoded_sha256. NULL counts as the empty text; repeated rows are kept.
    """
    small_batches(docs.sparkSession)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    found = per_text(F.col(text), schema, lambda texts: [codec(vocabulary_file).digests(t) for t in texts])
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
