"""Score documents for quality by attention over their passages.

Labels mark whole documents, yet a bad stretch may fill only part of one.  Each
passage is encoded by itself, gated attention learns from the document labels
which passages matter, and the weighted mean of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.text import ROW_BITS, Texts, mix, pieces, windows

PASSAGE_WORDS = 64
BUCKETS = 256
SHARES = 6
FEATURES = BUCKETS + SHARES
HIDDEN, GATES = 24, 12
TRAINING_DOCS = 5_000
STEPS, BATCH_DOCS, RATE = 900, 128, 0.01


def encode_passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and features of each passage of 64 words; a text without words is one empty passage.

    Features are the roots of hashed three-byte shares, and the shares of
    repeated runs, distinct words, capitals, digits and signs, and word length.
    """
    rows, starts, ends = texts.words()
    words = texts.hashes(starts, ends)
    count = np.bincount(rows, minlength=texts.rows)
    begin = np.concatenate([[0], np.cumsum(count)])[:-1]
    many = np.maximum(1, -(-count // PASSAGE_WORDS))
    base = np.concatenate([[0], np.cumsum(many)])
    owner = base[rows] + (np.arange(len(rows)) - begin[rows]) // PASSAGE_WORDS
    n = base[-1]
    size = np.maximum(np.bincount(owner, minlength=n), 1)

    data = texts.data
    marks = np.zeros(len(data) + 1, np.int64)
    np.add.at(marks, starts, 1)
    word = np.cumsum(marks[:-1]) - 1
    grams = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    inside = np.flatnonzero(word[: len(grams)] >= 0)
    # Batches hold texts end to end; bytes of the next text are not this one's.
    inside = inside[inside + 2 < texts.limits[rows[word[inside]] + 1]]
    buckets = (grams[inside] * np.uint32(2654435761)) >> np.uint32(24)
    counts = np.bincount(owner[word[inside]] * BUCKETS + buckets, minlength=n * BUCKETS).reshape(n, BUCKETS)
    features = np.zeros((n, FEATURES), np.float32)
    features[:, :BUCKETS] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))

    at, runs = windows(rows, words, 3)
    keys = runs ^ (rows[at].astype(np.uint64) << np.uint64(64 - ROW_BITS))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(at), bool)
    again[first] = False
    _, different = np.unique(words ^ mix(owner), return_index=True)
    chars = np.maximum(np.bincount(owner, ends - starts, minlength=n), 1)
    in_word = np.flatnonzero(word >= 0)
    place, byte = owner[word[in_word]], data[in_word]
    share = lambda marked: np.bincount(place[marked], minlength=n) / chars
    signs = (byte > 32) & (byte < 128) & ~((byte | 32) - np.uint8(97) < 26) & ~(byte - np.uint8(48) < 10)
    extra = [
        np.bincount(owner[at[again]], minlength=n) / size,
        np.bincount(owner[different], minlength=n) / size,
        share(byte - np.uint8(65) < 26),
        share(byte - np.uint8(48) < 10),
        share(signs),
        np.minimum(chars / size / 20, 2),
    ]
    features[:, BUCKETS:] = np.stack(extra, 1)
    return np.repeat(np.arange(texts.rows), many), features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and a logistic score, fitted with Adam."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"code": (FEATURES, HIDDEN), "shift": (HIDDEN,), "look": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "weigh": (GATES,), "score": (HIDDEN,), "bias": (1,)}
        self.weights = {k: draw.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}

    def forward(self, owner: np.ndarray, features: np.ndarray) -> dict[str, np.ndarray]:
        """Score of each document; passages stand in order of document and every document has one."""
        w = self.weights
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        codes = np.tanh(features @ w["code"] + w["shift"])
        look, gate = np.tanh(codes @ w["look"]), _sigmoid(codes @ w["gate"])
        logits = (look * gate) @ w["weigh"]
        attention = np.exp(logits - np.maximum.reduceat(logits, first)[owner])
        attention /= np.add.reduceat(attention, first)[owner]
        pooled = np.add.reduceat(attention[:, None] * codes, first)
        return {"codes": codes, "look": look, "gate": gate, "attention": attention, "first": first, "pooled": pooled, "p": _sigmoid(pooled @ w["score"] + w["bias"])}

    def gradients(self, owner: np.ndarray, features: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        w, f = self.weights, self.forward(owner, features)
        error = (f["p"] - labels) / len(labels)
        pooled = error[:, None] * w["score"]
        along = (f["codes"] * pooled[owner]).sum(1)
        logits = f["attention"] * (along - np.add.reduceat(f["attention"] * along, f["first"])[owner])
        both = logits[:, None] * w["weigh"]
        look, gate = both * f["gate"] * (1 - f["look"] ** 2), both * f["look"] * f["gate"] * (1 - f["gate"])
        codes = f["attention"][:, None] * pooled[owner] + look @ w["look"].T + gate @ w["gate"].T
        codes *= 1 - f["codes"] ** 2
        return {
            "code": features.T @ codes, "shift": codes.sum(0), "look": f["codes"].T @ look, "gate": f["codes"].T @ gate,
            "weigh": logits @ (f["look"] * f["gate"]), "score": error @ f["pooled"], "bias": error.sum(keepdims=True),
        }

    def fit(self, limits: np.ndarray, features: np.ndarray, labels: np.ndarray, seed: int = 7) -> AttentionModel:
        """Train on documents whose passages are ``features[limits[k]:limits[k + 1]]``."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            chosen = draw.integers(0, len(labels), BATCH_DOCS)
            sizes = limits[chosen + 1] - limits[chosen]
            owner = np.repeat(np.arange(len(chosen)), sizes)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            slopes = self.gradients(owner, features[limits[chosen][owner] + within], labels[chosen])
            rate = RATE * (1 - step / (STEPS + 1))
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> AttentionModel:
    """Fit on documents with a label (``doc_id``, ``quality`` 0 or 1): all, or ``most`` of them picked by a hash of the id.

    Without labelled documents the model is untrained.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    picked = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    quality = {r.doc_id: r.quality for r in picked.collect()}
    chosen = np.array(sorted(quality), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (b.filter(pa.array(np.isin(b.column("doc_id").to_numpy(), chosen))) for b in batches if b.num_rows)
        for piece in pieces(wanted):
            owner, features = encode_passages(Texts(piece.column("text")))
            limits = np.searchsorted(owner, np.arange(piece.num_rows + 1))
            packed = [features[a:b].astype(np.float16).tobytes() for a, b in zip(limits, limits[1:])]
            yield pa.record_batch([piece.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "passages"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = sorted(texts.mapInArrow(run, "doc_id long, passages binary").collect())
    if not rows:
        return AttentionModel()
    passages = [np.frombuffer(r.passages, np.float16).reshape(-1, FEATURES) for r in rows]
    limits = np.concatenate([[0], np.cumsum([len(p) for p in passages])])
    return AttentionModel().fit(limits, np.concatenate(passages).astype(np.float32), np.array([quality[r.doc_id] for r in rows], np.float32))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every whole text, one row per row of ``docs``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            p = shared.value.forward(*encode_passages(Texts(piece.column("text"))))["p"]
            yield pa.record_batch([piece.column("doc_id"), pa.array(p.astype(np.float64))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
