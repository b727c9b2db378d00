"""Exact subword encoding with a merge-type vocabulary, and its decoding.

A text is encoded as merging its characters would: the adjacent pair whose
joined piece scores best is merged first, the leftmost on ties. Merging whole
texts is slow, so encoding searches instead. At each position it tries the
longest vocabulary piece found by an Aho-Corasick automaton, then shorter ones,
and accepts a piece only if merging it together with its left neighbour gives
back exactly those two pieces. Each prefix of a text has one encoding, so a
position from which no piece fits is marked as failed and never tried again.

Pieces never contain a space after another character, so a text is encoded
word by word, and each worker keeps the encodings of recent words.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from functools import lru_cache

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableforge.llm.common import per_text, small_batches

SPACE = "▁"
# Encodings kept per worker: those of this many recent words, and of as many before them.
RECENT_WORDS = 180_000
RECENT_PAIRS = 500_000


class PieceCodec:
    """Encoder and decoder for one vocabulary file of merge type with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        byte_of = {i: int(pieces[i][1:-1], 16) for i in ids if model.is_byte(i)}
        self.id_of_byte = {b: i for i, b in byte_of.items()}
        self.ids = {pieces[i]: i for i in ids if i not in special and i not in byte_of}
        # Bytes above 127 are spelled as lone surrogates until the whole text is decoded.
        self.spelling = [
            "" if i in special else bytes([byte_of[i]]).decode(errors="surrogateescape") if i in byte_of else pieces[i].replace(SPACE, " ")
            for i in ids
        ]
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or len(self.id_of_byte) != 256:
            raise ValueError("the vocabulary needs byte fallback and no piece with a space after another character")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # Pairs of characters that occur side by side in some piece.
        self.inner_pairs = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.words: dict[str, tuple[str, str]] = {}
        self.earlier_words: dict[str, tuple[str, str]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging, best score first, then leftmost."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (score := self.scores.get(joined := parts[left] + parts[right])) is not None:
                heapq.heappush(waiting, (-score, left, right, joined))

        for i in range(len(parts) - 1):
            propose(i, i + 1)
        while waiting:
            _, left, right, joined = heapq.heappop(waiting)
            if not parts[left] or not parts[right] or after[left] != right or len(parts[left]) + len(parts[right]) != len(joined):
                continue
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [part for part in parts if part]

    def adjacent(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text gives back these two pieces; an empty left side tests ``right`` alone."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= RECENT_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def searched(self, text: str) -> list[str]:
        """The pieces of ``text`` by backtracking; the same as ``merged``, in linear time."""
        size = len(text)
        longest = bytearray(b"\x01") * size
        for end, length in self.automaton.iter(text):
            longest[end - length + 1] = length
        failed = bytearray(size // 8 + 1)
        ids, pairs = self.ids, self.pairs
        found: list[str] = []
        left, at, length = "", 0, longest[0]
        while at < size:
            while length:
                end = at + length
                piece = text[at:end]
                if (length == 1 or piece in ids) and not failed[end >> 3] >> (end & 7) & 1:
                    fits = pairs.get((left, piece))
                    if fits or fits is None and self.adjacent(left, piece):
                        break
                length -= 1
            if length:
                found.append(piece)
                left, at = piece, end
                length = longest[at] if at < size else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                length = len(found.pop())
                left = found[-1] if found else ""
                at -= length
                length -= 1
        return found

    def _word(self, word: str) -> tuple[str, str]:
        """The ids of a word with its leading spaces, each followed by a comma, and what they spell."""
        if entry := self.words.get(word) or self.earlier_words.get(word):
            return self._keep(word, entry)
        for at in range(1, len(word)):
            if word[at - 1 : at + 1] not in self.inner_pairs:
                # No piece reaches across, so both parts stand alone; most are known.
                first, rest = word[:at], word[at:]
                a, b = self.words.get(first) or self._word(first), self.words.get(rest) or self._part(rest)
                entry = a[0] + b[0], a[1] + b[1]
                break
        else:
            entry = self._part(word)
        return self._keep(word, entry)

    def _keep(self, word: str, entry: tuple[str, str]) -> tuple[str, str]:
        if len(self.words) >= RECENT_WORDS:
            self.earlier_words, self.words = self.words, {}
        if len(word) <= 64:
            self.words[word] = entry
        return entry

    def _part(self, part: str) -> tuple[str, str]:
        # Runs of spaces tie in score, where only merging itself tells which pieces win.
        found = self.merged(part) if part.startswith(SPACE * 2) else self.searched(part)
        ids = [i for p in found for i in ([self.ids[p]] if p in self.ids else [self.id_of_byte[b] for b in p.encode()])]
        return self._keep(part, ("".join([f"{i}," for i in ids]), self._spelled(ids)))

    def _entries(self, text: str) -> list[tuple[str, str]]:
        if not text:
            return []
        spaced = text.replace(" ", SPACE)
        words = spaced.split(SPACE)
        # Single spaces are the common case; runs of spaces stay with the word that follows them.
        words = [SPACE + w for w in words] if "" not in words else re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + spaced)
        known = self.words.get
        return [known(w) or self._word(w) for w in words]

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in "".join([ids for ids, _ in self._entries(text)]).split(",")[:-1]]

    def _spelled(self, ids: list[int]) -> str:
        spelled = "".join([self.spelling[i] for i in ids])
        return spelled.encode(errors="surrogateescape").decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before a text."""
        return self._spelled(ids).removeprefix(" ")

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the comma-joined ids and SHA-256 of their decoding."""
        entries = self._entries(text)
        ids = "".join([ids for ids, _ in entries])
        decoded = "".join([spelled for _, spelled in entries]).removeprefix(" ")
        return ids.count(","), hashlib.sha256(ids[:-1].encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a vocabulary file, loaded once per process."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Append ``out``, the array of piece ids of each whole text. NULL and empty texts give an empty array.

    An existing column named ``out`` is replaced. ``model_file`` must be readable by every executor.
    """
    small_batches(docs.sparkSession)
    encoded = per_text(docs[text], "ids array<int>", lambda texts: [(codec(model_file).encode(t),) for t in texts])
    return docs.withColumn(out, encoded["ids"])


def token_digests(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Per document its number of ids and the SHA-256 digests of its ids and of their decoding.

    Returns doc_id, n_tokens, ids_sha256, decoded_sha256. NULL counts as the empty text; repeated rows are kept.
    """
    small_batches(docs.sparkSession)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    found = per_text(F.col(text), schema, lambda texts: [codec(model_file).digests(t) for t in texts])
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
