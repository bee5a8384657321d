"""Resampling, vector codes and toxicity against plain versions of themselves, on small rows that are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnrisk.llm import resampling, toxicity, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
draw = random.Random(3)


def prose(n, letters="aeioustrn"):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(n))


def _features(text):
    words = WORD.findall((text or "").translate(SMALL))
    return len(words), [" ".join(words[i : i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_ranks_equal_a_plain_draw(spark):
    texts = [None, "", "!?", "É " * 30, "x" * 3000, f"{'long' * 40} {prose(30)}", *(prose(draw.randint(5, 60)) for _ in range(150))]
    rows = [(k, t, "mine") for k, t in enumerate(texts)] + [(7, texts[7], "again"), (None, texts[8], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5)
    target = spark.createDataFrame([(texts[9],), (None,), (prose(40),)], "text string")

    buckets = lambda texts: Counter(zlib.crc32(f) % 10_000 for t in texts for f in _features(t)[1])
    corpus, wanted = buckets([t for _, t, _ in rows]), buckets([r.text for r in target.collect()])
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    expected = []
    for doc_id, text, _ in rows:
        n_words, features = _features(text)
        weight = sum(gain(zlib.crc32(f) % 10_000) for f in features)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, n_words, len(features), weight, score))
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = Counter((*r, k + 1) for k, r in enumerate(able[: len(able) // 2]))
    found = resampling.resample(docs, target, percent=50).select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    assert Counter(tuple(r) for r in found if r.rank) == drawn


def test_ties_in_score_go_to_the_smaller_id(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("score")).repartition(7)
    found = {r.doc_id: r["rank"] for r in resampling.rank_highest(rows, "doc_id < 2000", 60).collect()}
    order = [*range(1, 2000, 2), *range(0, 2000, 2)]
    assert {k: r for k, r in found.items() if r} == {k: n + 1 for n, k in enumerate(order[:1200])} and len(found) == 3000


def _plain_codes(rows, rounds=4):
    """Every distance in every round, with whole numbers only."""
    vectors = np.array([[math.floor(1024 * x) for x in v] for _, v, _ in rows], np.int64).reshape(len(rows), 4, -1)
    books = vectors[:256].transpose(1, 0, 2).copy()
    nearest = lambda p: ((vectors[:, p, None] - books[p]) ** 2).sum(2)
    for _ in range(rounds):
        codes = [nearest(p).argmin(1) for p in range(4)]
        for p in range(4):
            for entry in set(codes[p].tolist()):
                own = vectors[codes[p] == entry, p]
                books[p, entry] = own.sum(0) // len(own)
    found = np.stack([nearest(p) for p in range(4)])
    return ["".join(f"{c:02x}" for c in column) for column in found.argmin(2).T], found.min(2).sum(0).tolist(), books


@pytest.mark.parametrize("size", [3, 900])
def test_vector_codes_equal_full_search(spark, size):
    centres = np.random.default_rng(1).normal(size=(12, 8))
    noise = np.random.default_rng(2).normal(size=(size, 8))
    # Rounded values and copies make equal distances.
    vectors = [[round(float(x), 1) for x in centres[k % 12] + noise[k] / 5] for k in range(size)]
    rows = [(k, v if k % 7 else vectors[0], "ab"[k % 2] if k % 3 else None) for k, v in enumerate(vectors)]
    odd = [(9001, None, "a"), (9002, [1.0, None] * 4, "a"), (9003, [float("nan")] * 8, None), (9004, [float("inf")] * 8, "b")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string").repartition(3)
    codes, books = vector_codes.encode(table)
    found = sorted(vector_codes.with_label_errors(codes).collect())
    plain, errors, plain_books = _plain_codes(rows)
    totals = Counter()
    for (_, _, label), error in zip(rows, errors):
        totals[label] += error
    assert [tuple(r) for r in sorted(found, key=lambda r: r.vec_id)] == [
        (k, label, code, error, totals[label]) for (k, _, label), code, error in zip(rows, plain, errors)
    ]
    assert (books == plain_books).all()


def _edits(word):
    letters = "abcdeiltmno"
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {
        a + c + b for a, b in cuts for c in letters
    } | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}


def test_automaton_finds_exactly_the_words_one_edit_away():
    terms = [("idiot", False), ("moron", False), ("scum", False), ("lament", True)]
    automaton = toxicity.TermAutomaton(terms)
    near = {w: k for k in (0, 1) for w in _edits(terms[k][0])}
    others = [prose(1, "abcdeiltmno") for _ in range(3000)] + ["scu", "scam", "cum", "idio", "idot", "diiot", "lamentable", "lamnetable"]
    words = sorted({w for w in [*near, *others, *(t for t, _ in terms)] if len(w) > 1})
    _, _, found = automaton.match(" ".join(words))
    for word, find in zip(words, found):
        if word.startswith("lament"):
            assert find == 6
        elif word in dict(terms[:3]):
            assert find == 2 * [t for t, _ in terms].index(word)
        elif word in near:
            assert find == 2 * near[word] + 1, word
        elif not any(word[:n] in _edits("lament") for n in (5, 6, 7)):
            assert find == -1, word
    assert found[words.index("lamnetable")] == 7


def test_toxicity_separates_abuse_from_quotation_on_held_out_documents(spark):
    # Made-up abuse, its misspellings, and harmless texts that quote it.
    insults = ["wretchface", "slimeball", "gutterrat"]
    kinds = [
        lambda k: (1, f"{prose(30)} you are a {insults[k % 3]} {prose(30)}"),
        lambda k: (0, f'{prose(30)} the witness reported the word "{insults[k % 3]}" in court {prose(30)}'),
        lambda k: (0, prose(60)),
    ]
    rows = [(k, *kinds[k % 3](k // 3)) for k in range(600)]
    rows += [(1000, 1, f"{prose(20)} you are a slimebal {prose(20)}"), (1001, 1, f"{prose(20)} you are a 5LIMEBALL"), (1002, 0, None), (1003, 0, "")]
    df = spark.createDataFrame(rows, "doc_id long, toxic int, text string").repartition(4)
    model = toxicity.train(df.drop("toxic"), df.where("doc_id < 400").select("doc_id", "toxic"))
    assert {text for text, _ in model.automaton.terms} >= set(insults)
    scores = {r.doc_id: r.score for r in toxicity.score(df, model).collect()}
    wrong = [k for k, toxic, _ in rows if k >= 400 and (scores[k] >= 0.7) != bool(toxic)]
    assert len(wrong) <= 4 and not {1000, 1001, 1002, 1003} & set(wrong)
    assert scores[1002] == scores[1003]


def test_empty_tables_and_missing_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert resampling.resample(none, none).count() == 0
    assert [r["rank"] for r in resampling.resample(docs, none).collect()] == [None, None]
    assert toxicity.score(none, toxicity.train(none, labels)).count() == 0
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, toxicity.train(docs, labels)).collect())
    codes, books = vector_codes.encode(spark.createDataFrame([(1, None, None)], "vec_id long, embedding array<float>, label int"))
    assert vector_codes.with_label_errors(codes).count() == 0 and books.size == 0
