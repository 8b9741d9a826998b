"""Encode texts with a SentencePiece vocabulary, and decode them without loss.

The encoding is the segmentation with the highest total piece score.  An
Aho-Corasick automaton over all pieces reads a text once; at each position it
reports every piece that ends there, and each of them may improve the best score
of that position.  Characters without a piece fall back to their bytes.

Vocabularies made by merging pairs have ranks instead of scores, and their ids are
those that the merges leave.  There, a piece counts at a position only if merging it
with the piece before it would leave both as they are; exactly one piece does.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from beaconflow.llm.slices import by_size
from beaconflow.llm.staging import read_table, small_batches

SPACE = "▁"  # stands for a space inside pieces
REMEMBERED = 300_000  # encoded words that a task keeps


class PieceCodec:
    """A vocabulary of ``(piece, score)``, with ids by position, and the ids of the 256 bytes.

    With ``merges``, the scores are ranks: pairs with the highest one were merged first.
    """

    def __init__(self, pieces: list[tuple[str, float] | None], byte_ids: list[int], merges: bool = False) -> None:
        self.byte_ids = byte_ids
        self.automaton = ahocorasick.Automaton()
        self.raw = [b""] * len(pieces)
        for i, entry in enumerate(pieces):
            if entry and entry[0] and not self.automaton.exists(entry[0]):
                self.automaton.add_word(entry[0], (len(entry[0]), entry[1], i))
                self.raw[i] = entry[0].replace(SPACE, " ").encode()
        for b, i in enumerate(byte_ids):
            self.raw[i] = bytes([b])
        self.automaton.make_automaton()
        used = [e for e in pieces if e and e[0]]
        self.rank = {p: -s for p, s in used} if merges else {}
        self.texts = [e[0] if e else "" for e in pieces]
        self.stays: dict[int, bool] = {}  # by both piece numbers in one
        self.fallback = min((s for _, s in used), default=0.0) - 10.0
        # A text can be cut before a space, and around line ends, if no piece spans the cut.
        whole = any(SPACE in p.lstrip(SPACE) or (len(p) > 1 and "\n" in p) for p, _ in used)
        self.unit = re.compile(r"(?s).+" if whole else rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.known: dict[str, bytes] = {}  # the ids of a unit as 32-bit integers

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        model = SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(n)]
        pieces = [None if special[i] else (model.id_to_piece(i), model.get_score(i)) for i in range(n)]
        merges = all(p[1] == int(p[1]) for p in pieces if p)  # log probabilities are not whole numbers
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], merges)

    def merged(self, text: str) -> list[str]:
        """The pieces that remain when the pair with the lowest rank is merged until none is left."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, inf) for a, b in pairwise(parts)]
            low = min(ranks, default=inf)
            if low == inf:
                return parts
            i = ranks.index(low)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def follows(self, before: int, piece: int) -> bool:
        """Whether the merges leave ``piece`` as it is after ``before`` (-1: after a cut)."""
        pair = (before + 1) * len(self.texts) + piece
        known = self.stays.get(pair)
        if known is None:
            if len(self.stays) >= REMEMBERED:
                self.stays.clear()
            parts = [self.texts[before]] * (before >= 0) + [self.texts[piece]]
            known = self.stays[pair] = self.merged("".join(parts)) == parts
        return known

    def left_by_merges(self, unit: str) -> bytes:
        """The ids that the merges leave: at each position the one piece that follows the piece before it."""
        n, size, stays = len(unit), len(self.texts), self.stays
        ending = [-1] * (n + 1)  # the piece that ends at a position; -1 is a character without one
        for last, (length, _, piece) in self.automaton.iter(unit):
            if ending[last + 1] < 0:
                before = ending[last + 1 - length]
                fits = stays.get((before + 1) * size + piece)
                if fits or (fits is None and self.follows(before, piece)):
                    ending[last + 1] = piece
        ids: list[int] = []
        while n:
            piece = ending[n]
            if piece >= 0:
                ids.append(piece)
                n -= len(self.texts[piece])
            else:
                n -= 1
                ids += [self.byte_ids[b] for b in reversed(self._bytes(unit[n]))]
        ids.reverse()
        return array("i", ids).tobytes()

    def best(self, unit: str) -> bytes:
        """The ids of the best segmentation; of equal ones, the one with the longer last piece."""
        if self.rank:
            return self.left_by_merges(unit)
        n = len(unit)
        score = [0.0] + [None] * n
        back: list[tuple[int, int]] = [(0, -1)] * (n + 1)
        at = 0  # positions up to here are settled

        def settle(end: int) -> None:
            nonlocal at
            while at < end:
                at += 1
                if score[at] is None:
                    score[at], back[at] = score[at - 1] + self.fallback, (at - 1, -1)

        for last, (length, value, piece) in self.automaton.iter(unit):
            settle(last)
            s = score[last + 1 - length] + value
            if score[last + 1] is None or s > score[last + 1]:
                score[last + 1], back[last + 1] = s, (last + 1 - length, piece)
        settle(n)
        ids: list[int] = []
        while n:
            start, piece = back[n]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(self._bytes(unit[start:n]))]
            n = start
        ids.reverse()
        return array("i", ids).tobytes()

    @staticmethod
    def _bytes(char: str) -> bytes:
        return b" " if char == SPACE else char.encode()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids; the text gets a leading space, as the vocabulary expects."""
        out: list[bytes] = []
        # The stand-in for spaces is itself a character: where a text holds it, it goes through bytes.
        for k, part in enumerate(text.split(SPACE)):
            if k:
                out.append(array("i", [self.byte_ids[b] for b in SPACE.encode()]).tobytes())
            for unit in self.unit.findall((" " + part if not k else part).replace(" ", SPACE)):
                ids = self.known.get(unit)
                if ids is None:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    ids = self.best(unit)
                    if len(unit) <= 64:
                        self.known[unit] = ids
                out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids) -> str:
        return b"".join([self.raw[i] for i in np.asarray(ids).tolist()])[1:].decode()


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    return PieceCodec.load(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(text: Column, model: str | None = None) -> Column:
    """Piece ids of a text column; null stays null and an empty text gives its leading space."""
    path = model or default_model()

    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path)
        for texts in batches:
            for part in by_size(texts):
                yield pd.Series([None if t is None else codec.encode(t) for t in part], dtype=object)

    return run(text)


def decode_pieces(ids: Column, model: str | None = None) -> Column:
    """The text behind piece ids; null stays null."""
    path = model or default_model()

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path)
        for rows in batches:
            yield pd.Series([None if r is None else codec.decode(r) for r in rows], dtype=object)

    return run(ids)


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``(doc_id, pieces, n_pieces, lossless)`` for every row; ``lossless`` compares the decoded text.

    One function encodes and decodes, so that a task needs one Python process
    and one vocabulary.  Null texts have null pieces and count as lossless.
    """
    path = model or default_model()

    @F.pandas_udf("pieces array<int>, lossless boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(path)
        for texts in batches:
            for part in by_size(texts):
                ids = [None if t is None else codec.encode(t) for t in part]
                same = [i is None or codec.decode(i) == t for i, t in zip(ids, part, strict=True)]
                yield pd.DataFrame({"pieces": pd.Series(ids, dtype=object), "lossless": same})

    rows = small_batches(docs).select("doc_id", run(F.col("text")).alias("r")).select("doc_id", "r.*")
    return rows.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), "lossless")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encoded(read_table(spark, sf_dir, "documents"))
