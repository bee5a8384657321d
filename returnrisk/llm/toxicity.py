"""Score documents for toxicity by a learned lexicon, its misspellings and their context.

Terms are words, and stems with any ending, that abound in documents labelled
toxic.  A trie of the terms is intersected with a Levenshtein automaton; the
result is one table of states that finds each term with up to one letter added,
left out, replaced or swapped with its neighbour, in one pass over a text.  The
words around a find, and whether quotation marks enclose it, tell abuse from
quotation.  The most telling find of a document makes its score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.storage import saved
from returnrisk.llm.text import pieces

TRAINING_TOXIC, TRAINING_CLEAN = 1_500, 4_500
MOST_TERMS = 300
#: A term's log-likelihood ratio between toxic and clean documents is at least this.
LEAST_EVIDENCE = 30
SHORTEST_STEM, LONGEST_STEM = 4, 12
#: A stem stands for all its endings when none of them has this share of its finds.
MAIN_ENDING = 0.6
SHORTEST_MISSPELT = 5
#: Misspellings expected for each correct spelling.
MISSPELT = 0.02
WINDOW = 6
CONTEXTS = 4_096
#: A context is taken to stand beside finds of this many further documents of either kind as often as it does on the whole.
CONTEXT_PRIOR = 20
#: A context counts by what it is commoner around harmless finds than this many times.
CONTEXT_RATIO = 2
#: Clean documents with a find between quotation marks that are taken as known before any label is read.
QUOTED_CLEAN = 4

WORD = re.compile(r"[^\W_]+")
QUOTES = "\"“”„«»"
#: Digits that stand for letters of similar shape.
LOOKALIKES = str.maketrans("013457", "oieast")

Term = tuple[str, bool]


def folded(text: str) -> str:
    """Small letters, with digits inside words read as letters; every place stays where it was."""
    small = text.lower()
    small = small if len(small) == len(text) else "".join(c.lower()[0] for c in text)
    return small.translate(LOOKALIKES)


class TermAutomaton:
    """Finds terms in words.  A term is a text and whether any ending may follow it.

    ``finds[state]`` is twice the number of the term, one more for a misspelling, or -1.
    """

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.letters = sorted({c for text, _ in terms for c in text})
        children: list[dict[int, int]] = [{}]
        ends: dict[int, list[int]] = {}
        for k, (text, _) in enumerate(terms):
            node = 0
            for c in text:
                letter = self.letters.index(c) + 1
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            ends.setdefault(node, []).append(k)

        # An item is (node, edits, letter due after a swap); a finished stem is (-1 - term, edits, 0).
        def settled(items: set) -> frozenset:
            items |= {(child, 1, 0) for node, edits, due in items if node >= 0 and not edits and not due for child in children[node].values()}
            for node, edits, due in list(items):
                for k in ends.get(node, []) if not due else []:
                    if terms[k][1] and (not edits or len(terms[k][0]) >= SHORTEST_MISSPELT + 1):
                        items.add((-1 - k, edits, 0))
            return frozenset(items)

        def step(items: frozenset, letter: int) -> frozenset:
            after = set()
            for node, edits, due in items:
                if node < 0:
                    after.add((node, edits, 0))
                elif due:
                    if due == letter:
                        after.add((node, 1, 0))
                else:
                    if letter in children[node]:
                        after.add((children[node][letter], edits, 0))
                    if not edits:
                        after.add((node, 1, 0))
                        for other, child in children[node].items():
                            after.add((child, 1, 0))
                            if other != letter and letter in children[child]:
                                after.add((children[child][letter], 1, other))
            return settled(after)

        def find(items: frozenset) -> int:
            found = []
            for node, edits, due in items:
                whole = [] if due else [-1 - node] if node < 0 else [k for k in ends.get(node, []) if not terms[k][1]]
                found += [(edits, -len(terms[k][0]), k) for k in whole if not edits or len(terms[k][0]) >= SHORTEST_MISSPELT]
            return 2 * min(found)[2] + min(found)[0] if found else -1

        numbers, order, table = {settled({(0, 0, 0)}): 0}, [settled({(0, 0, 0)})], []
        for items in order:
            row = []
            for letter in range(len(self.letters) + 1):
                after = step(items, letter)
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.finds = np.array([find(items) for items in order], np.int32)
        #: States that no further letter changes.
        self.final = (self.table == np.arange(len(order))[:, None]).all(1)

    def match(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word of a folded text, and what the automaton finds in it."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        known = np.zeros(max([1 << 16, *(ord(c) + 1 for c in self.letters)]), np.uint16)
        for k, c in enumerate(self.letters):
            known[ord(c)] = k + 1
        letters = known[np.minimum(points, len(known) - 1)]
        spans = np.array([m.span() for m in WORD.finditer(text)], np.int64).reshape(-1, 2)
        starts, ends = spans.T
        state = np.zeros(len(starts), np.int32)
        going, k = np.arange(len(starts)), 0
        while len(going):
            now = self.table[state[going], letters[starts[going] + k]]
            state[going] = now
            k += 1
            going = going[~self.final[now] & (starts[going] + k < ends[going])]
        return starts, ends, self.finds[state]


def _context(text: str, starts: np.ndarray, ends: np.ndarray, at: int, quoted: bool) -> set[int]:
    """Hashed words around a find, and 0 when it stands between quotation marks."""
    near = [k for k in range(max(0, at - WINDOW), min(len(starts), at + WINDOW + 1)) if k != at]
    words = {1 + zlib.crc32(text[starts[k] : ends[k]].encode("utf-8", "replace")) % (CONTEXTS - 1) for k in near}
    return words | {0} if quoted else words


def finds(text: str | None, automaton: TermAutomaton) -> list[tuple[int, int, int, set[int]]]:
    """Start, end, find and context of every term in a text."""
    text = folded(text or "")
    starts, ends, found = automaton.match(text)
    hits = np.flatnonzero(found >= 0)
    if not len(hits):
        return []
    # A mark opens a quotation when an even number stands before it in its line.
    marks = np.array([m.start() for m in re.finditer(f"[{QUOTES}]", text)], np.int64)
    breaks = np.array([-1, *(m.start() for m in re.finditer("\n", text)), len(text)], np.int64)
    line = np.searchsorted(breaks, starts[hits], "right")
    before = np.searchsorted(marks, starts[hits]) - np.searchsorted(marks, breaks[line - 1])
    after = np.searchsorted(marks, breaks[line]) - np.searchsorted(marks, ends[hits])
    quoted = (before % 2 == 1) & (after > 0)
    return [(int(starts[k]), int(ends[k]), int(found[k]), _context(text, starts, ends, k, q)) for k, q in zip(hits, quoted)]


class ToxicityModel:
    """The automaton with the log odds of its finds and of a document without any.

    Contexts that are commoner around harmless finds, as in quotations, take from a find's odds; none adds to them.
    """

    def __init__(self, automaton: TermAutomaton, odds: np.ndarray, contexts: np.ndarray, none: float):
        self.automaton, self.odds, self.contexts, self.none = automaton, odds, contexts, none

    def rate(self, find: int, context: set[int]) -> float:
        return float(self.odds[find] + self.contexts[list(context)].sum())

    def score(self, text: str | None) -> float:
        most = max([self.none, *(self.rate(find, context) for _, _, find, context in finds(text, self.automaton))])
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, most))))


def _likelihood_ratio(toxic: int, clean: int, share: float) -> float:
    """Evidence that a term prefers toxic documents, which hold ``share`` of all words; 0 if it doesn't."""
    n = toxic + clean
    if toxic <= 5 * share / (1 - share) * clean:
        return 0.0
    part = lambda k, p: k * math.log(k / (n * p)) if k else 0.0
    return 2 * (part(toxic, share) + part(clean, 1 - share))


def choose_terms(words: dict[str, tuple[int, int]], stems: dict[str, tuple[int, int]], share: float) -> list[Term]:
    """The terms with most evidence, from the toxic and clean counts of words and stems."""
    open_: dict[str, float] = {}
    longest = Counter()
    for text, (toxic, _) in [*words.items(), *stems.items()]:
        if text in stems and text[:-1] in stems:
            longest[text[:-1]] = max(longest[text[:-1]], toxic)
    for stem in sorted(stems, key=len):
        toxic, clean = stems[stem]
        main = max(longest[stem], words.get(stem, (0, 0))[0])
        covered = any(stem[:k] in open_ for k in range(SHORTEST_STEM, len(stem)))
        evidence = _likelihood_ratio(toxic, clean, share)
        if not covered and evidence >= LEAST_EVIDENCE and main < MAIN_ENDING * toxic:
            open_[stem] = evidence
    whole = {w: _likelihood_ratio(*n, share) for w, n in words.items() if not any(w[:k] in open_ for k in range(SHORTEST_STEM, len(w) + 1))}
    ranked = [(-e, text, True) for text, e in open_.items()] + [(-e, text, False) for text, e in whole.items() if e >= LEAST_EVIDENCE]
    return [(text, any_ending) for _, text, any_ending in sorted(ranked)[:MOST_TERMS]]


def _count_terms(sample: DataFrame) -> tuple[dict, dict, float]:
    """Toxic and clean counts of words and stems that may be terms, and the toxic share of all counts.

    A document counts once for a term, by the words beside its first place there;
    documents in which these are the same count as one, so copies add little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = set()
            for text, toxic in zip(piece.column("text").to_pylist(), piece.column("toxic").to_pylist()):
                words, first = WORD.findall(folded(text or "")), {}
                for k, word in enumerate(words):
                    if (word, False) not in first and 2 < len(word) <= 40:
                        own = [(word, False), *((word[:n], True) for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))]
                        for term in own:
                            first.setdefault(term, k)
                beside = lambda k: zlib.crc32(" ".join(words[max(0, k - 1) : k + 2]).encode("utf-8", "replace"))
                rows.update((term, stem, toxic, beside(k)) for (term, stem), k in first.items())
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.string(), pa.bool_(), pa.int32(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["term", "stem", "toxic", "place"])

    found = sample.mapInArrow(run, "term string, stem boolean, toxic int, place long").distinct()
    counts = saved(found.groupBy("term", "stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0]:
        return {}, {}, 0.0
    share = total[0] / (total[0] + (total[1] or 1))
    # The least count that can reach the evidence asked for, were it in toxic documents only.
    least = LEAST_EVIDENCE / (-2 * math.log(share))
    likely = counts.where((F.col("toxic") >= least) & (F.col("toxic") > 5 * share / (1 - share) * F.col("clean")))
    words, stems = (
        {r.term: (r.toxic, r.clean) for r in likely.where(kind).orderBy(F.desc("toxic"), "term").limit(100 * MOST_TERMS).collect()}
        for kind in ("not stem", "stem")
    )
    return words, stems, share


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents (``doc_id``, ``toxic`` 0 or 1).

    At most ``TRAINING_TOXIC`` toxic and ``TRAINING_CLEAN`` clean ones are read, picked by
    a hash of the id.  Without toxic ones the lexicon is empty.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = saved(known.agg(F.max("toxic").cast("int").alias("toxic")))
    some = lambda toxic, most: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    picked = some(1, TRAINING_TOXIC).unionByName(some(0, TRAINING_CLEAN))
    sample = saved(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"))
    words, stems, share = _count_terms(sample)
    automaton = TermAutomaton(choose_terms(words, stems, share))
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for piece in pieces(batches):
            for text, toxic in zip(piece.column("text").to_pylist(), piece.column("toxic").to_pylist()):
                found = finds(text, shared.value)
                seen.update({("find", find, toxic) for _, _, find, _ in found} or {("none", 0, toxic)})
                # Misspellings are left out here, as many in clean documents are other words met by chance.
                right = [context for _, _, find, context in found if find % 2 == 0]
                seen.update(("context", word, toxic) for word in set().union(*right))
                seen["total", 0, toxic] += bool(right)
                seen["docs", 0, toxic] += 1
        kinds, keys, toxic = zip(*seen) if seen else ((), (), ())
        yield pa.record_batch([pa.array(kinds, pa.string()), pa.array(keys, pa.int64()), pa.array(toxic, pa.int64()), pa.array(list(seen.values()), pa.int64())], ["kind", "key", "toxic", "n"])

    counts = sample.mapInArrow(run, "kind string, key long, toxic long, n long").groupBy("kind", "key", "toxic").agg(F.sum("n"))
    seen = Counter({(kind, key, toxic): n for kind, key, toxic, n in counts.collect()})
    both = lambda kind, key=0: (seen[kind, key, 1], seen[kind, key, 0])

    labelled = dict(known.groupBy("toxic").count().collect())
    read = both("docs")
    scale = math.log((labelled.get(1, 0) + 1) / (read[0] + 1)) - math.log((labelled.get(0, 0) + 1) / (read[1] + 1))
    odds = np.zeros(2 * len(automaton.terms))
    for k in range(len(automaton.terms)):
        (right, harmless), (wrong, chance) = both("find", 2 * k), both("find", 2 * k + 1)
        odds[2 * k] = math.log((right + 0.5) / (harmless + 0.5)) + scale
        odds[2 * k + 1] = math.log((wrong + MISSPELT * right + 0.01) / (chance + 0.5)) + scale
    near = np.array([both("context", k) for k in range(CONTEXTS)], float)
    total = np.tile(np.array(both("total"), float), (CONTEXTS, 1))
    near[0, 1] += QUOTED_CLEAN
    total[0, 1] += QUOTED_CLEAN
    usual = near.sum(1, keepdims=True) / np.maximum(total.sum(1, keepdims=True), 1)
    shares = (near + CONTEXT_PRIOR * usual + 1e-9) / (total + CONTEXT_PRIOR)
    contexts = np.minimum(np.log(CONTEXT_RATIO * shares[:, 0] / shares[:, 1]), 0)
    toxic, clean = both("none")
    return ToxicityModel(automaton, odds, contexts, math.log((toxic + 0.5) / (clean + 1)) + scale)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every whole text, one row per row of ``docs``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            scores = [shared.value.score(text) for text in piece.column("text").to_pylist()]
            yield pa.record_batch([piece.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
