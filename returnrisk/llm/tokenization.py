"""Byte-pair encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens.  Its language is the set of correct tokenisations,
so a word has exactly one accepted path.  It starts with one state per byte,
each followed by every byte.  A merge of ``a`` and ``b`` into ``c`` then adds one
gadget:

* ``c`` becomes a state, with the arcs that leave ``b``;
* whatever leads to ``a`` also leads to ``c``;
* the arc from ``a`` to ``b`` goes, since that pair is now written ``c``.

Copied arcs are kept as references to the state they were copied from and the
time of the copy, so that 50,000 gadgets take seconds and a few megabytes.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from returnrisk.llm.text import pieces

#: Contractions, words, numbers, other signs and white space; a leading space belongs to the word.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Every worker process has caches of its own, so their sizes weigh on an executor's memory once for each core.
CACHED_WORDS = 50_000
CACHED_STRETCHES = 150_000
CACHED_ARCS = 100_000
_SHIFT = 32


def _byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary file stands for."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Automaton:
    """The compiled merges of one vocabulary.

    ``labels`` maps a state (token id) to its bytes; ``special`` maps the
    strings that stand for one token wherever they occur in a text to its id.
    """

    def __init__(self, labels: dict[int, bytes], merges: Iterable[tuple[int, int, int]], special: dict[str, int]):
        self.labels = labels
        self.special = special
        self.prefixes = {label[:n]: -1 for label in labels.values() for n in range(1, len(label))}
        self.prefixes |= {label: token for token, label in labels.items()}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.removed: dict[int, int] = {}
        self.arcs: dict[int, bool] = {}
        for time, (a, b, c) in enumerate(merges):
            if c in self.parts:
                raise ValueError(f"two merges make token {c}")
            self.parts[c] = (time, a, b)
            self.removed[a << _SHIFT | b] = time

    @classmethod
    def from_file(cls, path: str) -> Automaton:
        """Compile a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        signs = _byte_of_sign()
        vocabulary = stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        labels = {i: bytes(signs[x] for x in token) for token, i in vocabulary.items() if token not in special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
        return cls(labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], special)

    def follows(self, state: int, token: int) -> bool:
        """Whether an arc leads from a state to a token."""
        key = state << _SHIFT | token
        if key not in self.arcs:
            if len(self.arcs) >= CACHED_ARCS:
                self.arcs.clear()
            self.arcs[key] = self._resolve(state, token)
        return self.arcs[key]

    def _resolve(self, state: int, token: int) -> bool:
        """Trace an arc back through the copies that made it, down to the bytes."""
        before = len(self.parts)
        while self.removed.get(state << _SHIFT | token, before) >= before:
            made, _, last = self.parts.get(state, (-1, 0, state))
            read, first, _ = self.parts.get(token, (-1, token, 0))
            if made < 0 and read < 0:
                return True
            if made >= read:
                state, before = last, made
                if made == read:
                    token = first
            else:
                token, before = first, read + 1
        return False

    def encode_word(self, word: bytes) -> list[int]:
        """The one accepted path whose labels spell the word.

        The longest token that an arc allows is taken first.  Each position is
        reached by one path only, so a position without a way on is never
        tried twice.
        """
        whole = self.prefixes.get(word, -1)
        if whole >= 0:
            return [whole]
        prefixes, arcs, size = self.prefixes, self.arcs, len(word)
        path: list[int] = []
        choices: list[list[tuple[int, int]]] = []
        stuck: set[int] = set()
        at = 0
        while at < size:
            found, stop = [], at + 1
            while stop <= size and (token := prefixes.get(word[at:stop])) is not None:
                if token >= 0 and stop not in stuck:
                    found.append((token, stop))
                stop += 1
            choices.append(found)
            while True:
                found = choices[-1]
                if not found:
                    stuck.add(at)
                    choices.pop()
                    if not choices:
                        raise ValueError("the vocabulary lacks a byte of the word")
                    path.pop()
                    at = 0
                    for token in path:
                        at += len(self.labels[token])
                    continue
                token, stop = found.pop()
                if path:
                    key = path[-1] << _SHIFT | token
                    open_ = arcs.get(key)
                    if open_ is None:
                        open_ = self.follows(path[-1], token)
                    if not open_:
                        continue
                path.append(token)
                at = stop
                break
        return path


class Words(dict):
    """Words seen so far with their packed token ids; a new word runs through the automaton."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def encode(self, word: str) -> bytes:
        """Token ids of a word, without a look at those seen."""
        path = self.automaton.encode_word(word.encode())
        return struct.pack(f"<{len(path)}I", *path)

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < CACHED_WORDS and len(word) <= 64:
            self[word] = ids
        return ids


class Encoder(dict):
    """Encodes texts.  Keys are stretches from one space to the next, which repeat more cheaply than words.

    A word never runs past a space, so stretches can be split on their own.
    Only white space that a space continues does, so texts with such runs are
    split as a whole.
    """

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.words = Words(automaton)
        self.split = regex.compile(SPLIT).findall
        self.runs = regex.compile(r" (?<=\s )(?=\s|\Z)").search
        self.special = automaton.special
        self.marks = regex.compile("|".join(map(regex.escape, automaton.special)) or r"(?!)")

    def __missing__(self, stretch: str) -> bytes:
        words = self.split(" " + stretch)
        # A stretch of one word is kept here only, which leaves room for the words of others.
        ids = self.words.encode(words[0]) if len(words) == 1 else b"".join(map(self.words.__getitem__, words))
        if len(self) < CACHED_STRETCHES and len(stretch) <= 64:
            self[stretch] = ids
        return ids

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def _plain(self, text: str) -> bytes:
        if self.runs(text):
            return self._split(text)
        first, *rest = text.split(" ")
        return self._split(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        found, at = [], 0
        for mark in self.marks.finditer(text):
            found += self._plain(text[at : mark.start()]), self.special[mark[0]].to_bytes(4, "little")
            at = mark.end()
        return b"".join([*found, self._plain(text[at:] if at else text)])


_encoders: dict[str, Encoder] = {}


def _encoder(key: str, automaton: Automaton) -> Encoder:
    """One encoder per worker process and vocabulary, so that tasks share its words."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(automaton)
    return _encoders[key]


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each whole text with the vocabulary file at ``vocabulary``.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers), one row per input row.  A null or empty text has no tokens.
    Only ``doc_id`` and ``text`` are read, so other columns do not matter.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(Automaton.from_file(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary, compiled.value)
        for piece in pieces(batches):
            ids = [encoder.encode(text or "") for text in piece.column("text").to_pylist()]
            yield pa.record_batch(
                [piece.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, the labels of the arcs that ``ids`` names, to a table of encoded documents.

    Bytes that do not form UTF-8 become replacement characters; null ids give
    an empty text.  An existing column ``text`` is replaced.
    """
    automaton = Automaton.from_file(vocabulary)
    labels = automaton.labels | {i: mark.encode() for mark, i in automaton.special.items()}
    shared = tokens.sparkSession.sparkContext.broadcast(labels)

    def spell(ids: bytes | None) -> str:
        return b"".join(map(shared.value.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "ids"):
            texts = pa.array(map(spell, piece.column("ids").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, "text"])

    kept = tokens.drop("text")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("text", StringType())]))
