"""Language-model scores from the counts of all words and word pairs of a corpus.

The probability of a word after another is its pair count, smoothed with
``PRIOR`` times the probability of the word alone.  Its logarithm is a sum of
three terms: one of the word, one of the word before, and one of the pair, which
is 0 for a pair never seen.  So each term can be looked up by itself.

Pair counts are held in log-frequency Bloom filters, which hold a pair once for
each step of its logarithmic count.  Frequent words and pairs are broadcast; as
only those above a share of all tokens are, their size has a fixed bound.  All
others lie in shards that grow in number with the corpus.  Texts ask a shard in
packed arrays of short hashes.  The sums come back packed as well, to the task
number that asked, and are added up there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.storage import saved
from returnrisk.llm.text import MULTIPLIER, Texts, distinct_counts, mix, pieces, signed, windows

WORD_SHARE = 1e-5
PAIR_SHARE = 1e-6
#: Training tokens for each shard.
SHARD_TOKENS = 2_000_000
STEP = 1.3
PROBES = 8
BITS_PER_ENTRY = 16
SMOOTHING = 0.1
PRIOR = 100
END = np.uint64(0x5851F42D4C957F2D)
#: Bytes of a word's and a pair's hash within a shard, of a frequent word's place, of a row's place and of a count.
WORD, PAIR, PLACE, OWNER, COUNT = 6, 4, 3, 2, 6
PARTS = "shard int, kind int, source int, words binary, pairs binary, numbers binary, owners binary, ids binary, docs array<long>"
ANSWERS = "source int, kind int, numbers binary, ids binary, docs array<long>"
STORED, ASKED, OWN = range(3)
SUMS = ["n_tokens", "n_known", "base_score", "score"]


class CountFilter:
    """A Bloom filter that maps hashes to counts within a factor of ``STEP``; absent ones read 0, but for rare errors.

    Equal counts read the same in every filter.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        steps = np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(int)
        self.base = int(steps.min()) if len(steps) else 0
        steps += 1 - self.base
        marks = np.zeros(8 * max(8, int(steps.sum()) * BITS_PER_ENTRY // 8), bool)
        self.bits = np.zeros(len(marks) // 8, np.uint8)
        for step in range(1, steps.max(initial=0) + 1):
            for places in self._places(hashes[steps >= step], step):
                marks[places] = True
        self.bits = np.packbits(marks, bitorder="little")

    @classmethod
    def read(cls, bits: bytes, base: int) -> CountFilter:
        """The filter with these ``bits`` and ``base``."""
        found = cls.__new__(cls)
        found.bits, found.base = np.frombuffer(bits, np.uint8), base
        return found

    def _places(self, hashes: np.ndarray, step: int) -> Iterator[np.ndarray]:
        value = mix(hashes + np.uint64(step * MULTIPLIER & (1 << 64) - 1))
        stride = (value >> np.uint64(32)) | np.uint64(1)
        for _ in range(PROBES):
            yield (value % np.uint64(8 * len(self.bits))).astype(np.int64)
            value = value + stride

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Quantised count of each hash."""
        steps = np.zeros(len(hashes))
        alive, step = np.arange(len(hashes)), 1
        while len(alive):
            hit = np.ones(len(alive), bool)
            for places in self._places(hashes[alive], step):
                hit &= (self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
            alive = alive[hit]
            steps[alive] = step
            step += 1
        return np.where(steps > 0, STEP ** (self.base + steps - 0.5), 0.0)


@dataclass
class Model:
    """What every worker gets, and the table of shards that stays distributed."""

    words: np.ndarray
    counts: np.ndarray
    pairs: CountFilter
    tokens: int
    vocabulary: int
    shards: int
    table: DataFrame | None = None

    def probability(self, count):
        """Smoothed probability of a word seen ``count`` times."""
        return (count + SMOOTHING) / (self.tokens + SMOOTHING * (self.vocabulary + 1))


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word, with an end after the last word of each row."""
    rows, starts, ends = texts.words()
    every = np.arange(texts.rows)
    after = np.searchsorted(rows, every, "right")
    return np.insert(rows, after, every), np.insert(texts.hashes(starts, ends), after, END)


def _find(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted ``words``, or -1."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def _count(texts: DataFrame, hashes_of) -> DataFrame:
    """Sum over all texts how often each hash occurs; tasks sum their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for piece in pieces(batches):
            waiting.append(hashes_of(Texts(piece.column("text"), lower=True)))
            held += len(waiting[-1])
            if held > 2_000_000:
                yield distinct_counts(waiting)
                waiting, held = [], 0
        if held:
            yield distinct_counts(waiting)

    return texts.select("text").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _pack(values: np.ndarray, size: int) -> bytes:
    """The lowest ``size`` bytes of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    values = np.zeros((len(data) // size, 8), np.uint8)
    values[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return values.view("<u8").ravel()


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of each."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, n, minlength=len(keys)).astype(np.int64)


def _pairs(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before, or 0 for the first of a row."""
    pairs = np.zeros(len(rows), np.uint64)
    at, pairs_found = windows(rows, hashes, 2)
    pairs[at + 1] = pairs_found | np.uint64(1 << 32)
    return pairs


def _spread(words: np.ndarray, pairs: np.ndarray, frequent: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Shards with the places of their tokens and how many of these are rare words, which come first.

    Rare words lie in the shard of the word, so that it knows their counts; others in that of the pair.
    """
    shard = (np.where(frequent, pairs, words) % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((frequent, shard))
    found, first = np.unique(shard[order], return_index=True)
    for number, places in zip(found.tolist(), np.split(order, first[1:])):
        yield number, places, int(np.count_nonzero(~frequent[places]))


def _batch(rows: list[dict]) -> pa.RecordBatch:
    fields = [*((c, pa.int32()) for c in ("shard", "kind", "source")), *((c, pa.binary()) for c in ("words", "pairs", "numbers", "owners", "ids"))]
    return pa.RecordBatch.from_pylist(rows, pa.schema([*fields, ("docs", pa.list_(pa.int64()))]))


def _in_broadcast(pairs: np.ndarray, shard: np.ndarray | int) -> np.ndarray:
    """Pairs as the broadcast filter knows them: by their hash within a shard, and the shard."""
    return (pairs << np.uint64(32)) | np.asarray(shard, np.uint64)


def _count_pairs(texts: DataFrame, model: Model) -> DataFrame:
    """Counts of word pairs for each shard; tasks sum two million tokens at a time first."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def sums(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, pairs = map(np.concatenate, zip(*waiting))
        # The first word of a text has no pair, but is counted like the others.
        _, first, n = np.unique(np.where(pairs == 0, mix(words), pairs), return_index=True, return_counts=True)
        words, pairs = words[first], pairs[first]
        frequent = _find(shared.value.words, words) >= 0
        used = (pairs != 0) | ~frequent
        words, pairs, frequent, n = words[used], pairs[used], frequent[used], n[used]
        return _batch([
            {
                "shard": shard, "kind": STORED, "words": _pack(words[places[:rare]] >> np.uint64(16), WORD),
                "pairs": _pack(pairs[places] >> np.uint64(32), PAIR), "numbers": _pack(n[places], COUNT),
            }
            for shard, places, rare in _spread(words, pairs, frequent, shared.value.shards)
        ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for piece in pieces(batches):
            rows, hashes = _tokens(Texts(piece.column("text"), lower=True))
            waiting.append((hashes, _pairs(rows, hashes)))
            held += len(hashes)
            if held > 2_000_000:
                yield sums(waiting)
                waiting, held = [], 0
        if held:
            yield sums(waiting)

    return texts.select("text").mapInArrow(run, PARTS)


def _build_shards(counted: DataFrame, model: Model) -> DataFrame:
    """One row per shard: its rare words with their counts, the filter of its pairs, and the frequent pairs left out of it."""
    least = model.tokens * PAIR_SHARE

    def build(shard: int, parts: list[dict]) -> pa.RecordBatch:
        rare, often, words = [], [], []
        for part in parts:
            word, pair, n = _unpack(part["words"], WORD), _unpack(part["pairs"], PAIR), _unpack(part["numbers"], COUNT)
            k = len(word)
            words.append((word, n[:k]))
            rare.append((pair[:k][pair[:k] > 0], n[:k][pair[:k] > 0]))
            often.append((pair[k:], n[k:]))
        (words, uses), (rare, rare_n), (pairs, n) = (_sums(*map(np.concatenate, zip(*x))) for x in (words, rare, often))
        shared = n >= least
        filter_ = CountFilter(np.concatenate([rare, pairs[~shared]]), np.concatenate([rare_n, n[~shared]]))
        return _batch([{
            "shard": shard, "kind": STORED, "words": _pack(words, WORD), "numbers": _pack(uses, COUNT), "pairs": filter_.bits.tobytes(),
            "ids": _pack(np.array([filter_.base]), 8), "owners": _pack(pairs[shared], PAIR), "docs": n[shared].tolist(),
        }])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        for batch in batches:
            for part in batch.to_pylist():
                if parts and part["shard"] != shard:
                    yield build(shard, parts)
                    parts = []
                shard = part["shard"]
                parts.append(part)
        if parts:
            yield build(shard, parts)

    return counted.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, PARTS)


def train(texts: DataFrame) -> Model:
    """Count the words and word pairs of every text (column ``text``; null is empty)."""
    table = saved(_count(texts, lambda t: _tokens(t)[1]))
    tokens, vocabulary = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = table.where(F.col("n") >= tokens * WORD_SHARE).toPandas()
    words = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, counts = words[order], frequent["n"].to_numpy(np.int64)[order]
    none = CountFilter(words[:0], counts[:0])
    model = Model(words, counts, none, tokens, vocabulary, 1 + tokens // SHARD_TOKENS)

    shards = saved(_build_shards(_count_pairs(texts, model), model))
    often = shards.where(F.size("docs") > 0).select("shard", "owners", "docs").collect()
    if often:
        hashes = np.concatenate([_in_broadcast(_unpack(row.owners, PAIR), row.shard) for row in often])
        model.pairs = CountFilter(hashes, np.concatenate([row.docs for row in often]))
    empty = {"owners": F.lit(None).cast("binary"), "docs": F.lit(None).cast("array<long>")}
    model.table = shards.withColumns(empty)
    return model


def _ask(texts: list[tuple], model: Model) -> pa.RecordBatch:
    """Sums of some texts over what is broadcast, and a question to each shard that knows more of their words and pairs."""
    source = TaskContext.get().partitionId()
    ids, docs, sizes, hashes, pairs = (np.concatenate(x) if k != 1 else sum(x, []) for k, x in enumerate(zip(*texts)))
    rows = np.repeat(np.arange(len(ids)), sizes)
    place = _find(model.words, hashes)
    frequent = place >= 0
    counts = np.where(frequent, np.append(model.counts, 0)[place], 0)
    alone = model.probability(counts)
    seen = np.zeros(len(rows))
    asked = frequent & (pairs != 0)
    seen[asked] = model.pairs.count(_in_broadcast(pairs[asked] >> np.uint64(32), pairs[asked] % np.uint64(model.shards)))
    plain = np.where(frequent, np.log10(alone), 0)
    before = np.where(frequent & (hashes != END), np.log10(PRIOR / (PRIOR + counts)), 0)
    full = plain + before + np.log10(1 + seen / (PRIOR * alone))
    sums = [sizes, *(np.bincount(rows, x, minlength=len(ids)) for x in (frequent, plain, full))]
    parts = [{"shard": int(ids[0]) % model.shards, "kind": OWN, "source": source, "ids": _pack(ids, 8), "docs": docs, "numbers": np.array(sums, "<f8").tobytes()}]

    left = ~frequent | (asked & (seen == 0))
    rows, hashes, pairs, place, frequent = (x[left] for x in (rows, hashes, pairs, place, frequent))
    for shard, places, rare in _spread(hashes, pairs, frequent, model.shards):
        asking = np.zeros(len(ids), bool)
        asking[rows[places]] = True
        owners, owner = np.flatnonzero(asking), (np.cumsum(asking) - 1)[rows[places]]
        parts.append({
            "shard": shard, "kind": ASKED, "source": source, "words": _pack(hashes[places[:rare]] >> np.uint64(16), WORD),
            "pairs": _pack(pairs[places] >> np.uint64(32), PAIR), "numbers": _pack(place[places[rare:]], PLACE),
            "owners": _pack(owner, OWNER), "ids": _pack(ids[owners], 8),
        })
    return _batch(parts)


def _answer(part: dict, words: np.ndarray, uses: np.ndarray, pairs: CountFilter, model: Model) -> np.ndarray:
    """Sums per row of what a shard knows about the words and pairs of a question."""
    word, owner = _unpack(part["words"], WORD), _unpack(part["owners"], OWNER).astype(np.int64)
    rare = len(word)
    place = _find(words, word)
    counts = np.where(place >= 0, np.append(uses, 0)[place], 0)
    alone = model.probability(np.concatenate([counts, model.counts[_unpack(part["numbers"], PLACE).astype(np.int64)]]))
    asked = _unpack(part["pairs"], PAIR)
    full = np.log10(1 + np.where(asked > 0, pairs.count(asked), 0) / (PRIOR * alone))
    plain = np.log10(alone[:rare])
    full[:rare] += plain + np.where(word != END >> np.uint64(16), np.log10(PRIOR / (PRIOR + counts)), 0)
    size = len(part["ids"]) // 8
    total = lambda owner, x: np.bincount(owner, x, minlength=size)
    return np.array([np.zeros(size), total(owner[:rare], counts > 0), total(owner[:rare], plain), total(owner, full)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, as each can be large."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _add_up(parts: Iterator[dict]) -> pa.RecordBatch:
    """The sums of all texts of one task, from its own parts, which come first, and the answers to its questions."""
    own = []
    for part in parts:
        if part["kind"] != OWN:
            break
        own.append(part)
    else:
        part = None
    ids, first, copies = np.unique(np.concatenate([_unpack(x["ids"], 8) for x in own]), return_index=True, return_counts=True)
    docs = pa.array([doc for x in own for doc in x["docs"]], pa.int64()).take(pa.array(first))
    sums = np.zeros((len(SUMS), len(ids)))
    for part in chain(own, [part] if part else [], parts):
        at = np.searchsorted(ids, _unpack(part["ids"], 8))
        for total, found in zip(sums, np.frombuffer(part["numbers"], "<f8").reshape(len(SUMS), -1)):
            np.add.at(total, at, found)
    return pa.record_batch([signed(ids), docs, pa.array(copies), *map(pa.array, sums)], ["id", "doc_id", "rows", *SUMS])


def _answers(docs: DataFrame, model: Model) -> DataFrame:
    """What each task finds out about its texts: a row for its own part of the sums, and one for each question to a shard."""
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, table=None))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, owners = [], 0, 0
        for piece in pieces(batches):
            if owners + piece.num_rows > 1 << 8 * OWNER:
                yield _ask(waiting, shared.value)
                waiting, held, owners = [], 0, 0
            rows, hashes = _tokens(Texts(piece.column("text"), lower=True))
            sizes = np.bincount(rows, minlength=piece.num_rows)
            waiting.append((piece.column("id").to_numpy(), piece.column("doc_id").to_pylist(), sizes, hashes, _pairs(rows, hashes)))
            held, owners = held + len(hashes), owners + piece.num_rows
            if held > 500_000:
                yield _ask(waiting, shared.value)
                waiting, held, owners = [], 0, 0
        if waiting:
            yield _ask(waiting, shared.value)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        numbers, packed = ((c, pa.int32()) for c in ("source", "kind")), ((c, pa.binary()) for c in ("numbers", "ids"))
        answers = pa.schema([*numbers, *packed, ("docs", pa.list_(pa.int64()))])
        shard, known = None, None
        for part in _rows(batches):
            if part["shard"] != shard:
                shard, known = part["shard"], (none, none, CountFilter(none, none))
            if part["kind"] == STORED:
                filter_ = CountFilter.read(part["pairs"], int(_unpack(part["ids"], 8).view(np.int64)[0]))
                known = _unpack(part["words"], WORD), _unpack(part["numbers"], COUNT), filter_
                continue
            if part["kind"] == ASKED:
                part["numbers"] = _answer(part, *known, shared.value).astype("<f8").tobytes()
            yield pa.RecordBatch.from_pylist([part], answers)

    texts = docs.select(F.xxhash64(F.col("doc_id").cast("long"), "text").alias("id"), F.col("doc_id").cast("long"), "text")
    parts = model.table.unionByName(texts.mapInArrow(ask, PARTS)).repartition("shard").sortWithinPartitions("shard", "kind")
    return parts.mapInArrow(answer, ANSWERS)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``base_score`` (log10 probability from single words) and
    ``score`` (from the whole model).  Exact copies of a row give one row.  A
    null or empty text has only its end.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_rows(batches), lambda part: part["source"]):
            yield _add_up(parts)

    answers = _answers(docs, model).repartition("source").sortWithinPartitions("source", F.desc("kind"))
    found = answers.mapInArrow(add_up, "id long, doc_id long, rows long, " + ", ".join(f"{c} double" for c in SUMS))
    rows = F.sum("rows")
    return found.groupBy("id").agg(
        F.max("doc_id").alias("doc_id"),
        *(F.round(F.sum(c) / rows).cast("long").alias(c) for c in SUMS[:2]), *((F.sum(c) / rows).alias(c) for c in SUMS[2:]),
    ).drop("id")
