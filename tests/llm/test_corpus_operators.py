"""Each operator against a plain version of itself, on small rows that are made up for the test."""

import itertools
import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from returnrisk.llm import (
    chat,
    decontamination,
    language_model,
    licence_texts,
    licences,
    line_dedup,
    personal_data,
    quality_model,
    quality_rules,
    similar_documents,
    tokenization,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PASSAGE = "the quick brown fox jumps over the lazy dog while seven small birds watch it from an old stone wall today"
draw = random.Random(5)


def prose(n):
    return " ".join("".join(draw.choice("aeioustrn") for _ in range(draw.randint(2, 7))) for _ in range(n))


def near(text, step):
    words = text.split(" ")
    return " ".join(w if (k + 1) % step else "Other" for k, w in enumerate(words))


BASE = prose(300)
LINE = prose(40)
TEXTS = [
    None, "", " \n\t", "x", "Two words", BASE, BASE, near(BASE, 90), near(near(BASE, 90), 70), f"{PASSAGE}\n{prose(60)}",
    f"{prose(40)}\n{LINE}\n{prose(30)}", f"{prose(50)}\n{LINE}!\n\n{prose(20)}", "é ñ 日本語 😀 " * 40, "no no no no no no no " * 30,
    f"{prose(20)} {near(PASSAGE, 8)} {prose(20)}", "a" * 30_000, " ".join(f"w{k}" for k in range(20_000)),
    "mail me@example.org or +44 20 7946 0958, 10.0.0.1, card 4111 1111 1111 1111.",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with extra columns whose names operators use themselves."""
    rows = [(k, t, "mine", k, None) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, line int, component_id string").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    found = by_id(tokenization.decode(tokenization.encode(docs, VOCABULARY), VOCABULARY))
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids
        assert (found[k].n_tokens, found[k].text) == (len(ids), text or "")


def test_training_tokens_are_stored_before_they_are_decoded(spark, docs, capsys):
    """A task that did both would need two Python processes at once."""
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    tokens.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert tokens.count() == len(TEXTS)


def test_automaton_on_white_space_contractions_and_special_tokens():
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(VOCABULARY), tokenization.Encoder(tokenization.Automaton.from_file(VOCABULARY))
    for _ in range(800):
        text = "".join(draw.choice(["'s", "  ", " ", "\n", "aa", "th", "é", "<|endoftext|>", "12", "!?", "ing"]) for _ in range(12))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def _roots(sets, similar):
    root = {k: k for k in sets}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and similar(len(sets[a] & sets[b]), len(sets[a] | sets[b])):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in sets}


def test_document_groups_equal_brute_force(docs):
    words = {k: WORD.findall((t or "").translate(SMALL)) for k, t in enumerate(TEXTS)}
    sets = {k: {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for k, w in words.items()}
    roots = _roots(sets, lambda both, all_: 100 * both >= 85 * all_)
    found = by_id(similar_documents.group_similar(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), roots[k]) for k in sets}
    kept = similar_documents.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == {k for k in roots if roots[k] == k}


@pytest.mark.parametrize("block", [5, 4_096])
def test_links_in_shared_tiles_equal_brute_force_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(similar_documents, "BLOCK_ROWS", block)
    base = list(range(100))
    sets = {k: sorted({*base[: 100 - k % 9], *range(1000 + 50 * k, 1000 + 50 * k + k % 17)}) for k in range(90)}
    # A third of the sets is known to belong together.
    start = {k: 0 if k % 3 == 0 else k for k in sets}
    sizes = np.array([len(v) for v in sets.values()])
    bits = similar_documents.bitmaps(np.repeat(np.arange(90), sizes), np.concatenate(list(sets.values())), sizes).to_pylist()
    rows = [(k % 2, k, len(v), start[k], bits[k]) for k, v in sets.items()]
    members = spark.createDataFrame(rows, "tile long, id long, n long, root long, bits binary")
    arrays = spark.createDataFrame(list(sets.items()), "id long, shingles array<long>")
    links = similar_documents.links_between(members, lambda ids: arrays.join(ids, "id"), 90).collect()
    assert len(links) < 90 and all(r.a < r.b for r in links)

    def groups(pairs):
        root = dict(start)
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
        return root

    similar = lambda a, b: 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])
    sets = {k: set(v) for k, v in sets.items()}
    expected = groups((a, b) for a in sets for b in sets if a < b and a % 2 == b % 2 and similar(a, b))
    assert groups((r.a, r.b) for r in links) == expected and 2 < len(set(expected.values())) < 60


def test_repeated_lines_equal_brute_force(docs):
    places = {(k, n): line for k, t in enumerate(TEXTS) for n, line in enumerate((t or "").split("\n")) if WORD.search(line)}
    sets = {p: {line[i : i + 9] for i in range(max(1, len(line) - 8))} for p, line in places.items()}
    roots = _roots(sets, lambda both, all_: both >= 0.8 * all_)
    gone = {p for p in roots if roots[p] != p}
    found = by_id(line_dedup.drop_repeated_lines(docs))
    for k, text in enumerate(TEXTS):
        kept = [line for n, line in enumerate((text or "").split("\n")) if (k, n) not in gone]
        assert found[k].text == (None if text is None else "\n".join(kept)) and found[k].id == "mine"
    assert (11, 1) in gone


def test_quality_measures_equal_a_plain_count(docs):
    found = by_id(quality_rules.assess(docs, np.zeros(quality_rules.BUCKETS)))
    for k, text in enumerate(TEXTS):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(5)}
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert (row.n_repeat_words, row.base_failed, row.kept) == (len(again), failed, not failed)


def test_likelihood_ratio_rejects_text_unlike_trusted_texts(spark):
    # The ratio rests on words that documents share, so these are drawn from one vocabulary.
    vocabulary = prose(150).split()
    texts = [" ".join(draw.choices(vocabulary, k=80)) for _ in range(80)]
    good, bad = texts[:60], [text.replace(" ", "### ") for text in texts[60:]]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    kept = by_id(quality_rules.keep_good(docs, quality_rules.fit_ratio(docs, docs.select("doc_id").where("doc_id < 40"))))
    assert set(kept) == set(range(60))


def test_likelihood_ratio_counts_every_trusted_document(spark):
    docs = spark.range(20_050).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id") % 90).alias("text"))
    trusted = quality_rules.trusted_ids(docs.select("doc_id", F.lit(1).alias("quality")))
    assert not quality_rules.fit_ratio(docs, trusted).any()


def test_language_scores_equal_plain_counts(docs):
    words = {k: [*WORD.findall((t or "").translate(SMALL)), None] for k, t in enumerate(TEXTS)}
    seen = Counter(w for k, ws in words.items() if k % 3 for w in ws)
    total, size = sum(seen.values()), len(seen)
    found = by_id(language_model.score(docs, language_model.train(docs.where("doc_id % 3 != 0"))))
    for k, ws in words.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (size + 1))) for w in ws)
        assert (found[k].n_tokens, found[k].n_known) == (len(ws), sum(seen[w] > 0 for w in ws))
        assert found[k].base_score == pytest.approx(base) and found[k].score < 0


@pytest.mark.parametrize("share, tokens", [(None, 10**6), (0.02, 10**6), (2, 10**6), (2, 100), (0.02, 100)])
def test_language_scores_use_every_word_pair_however_rare(spark, monkeypatch, share, tokens):
    """The larger the share that a frequent word or pair needs, the fewer are broadcast; with 2 none is."""
    monkeypatch.setattr(language_model, "SHARD_TOKENS", tokens)
    if share:
        monkeypatch.setattr(language_model, "WORD_SHARE", share)
        monkeypatch.setattr(language_model, "PAIR_SHARE", share)
    vocabulary = prose(60).split()
    texts = [" ".join(draw.choices(vocabulary, k=50)) for _ in range(40)]
    words = [[*text.split(), None] for text in texts]
    seen, total = Counter(w for ws in words[:30] for w in ws), 30 * 51
    pairs = Counter(p for ws in words[:30] for p in zip(ws, ws[1:]))
    alone = lambda w: (seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))
    step = lambda n: 1.3 ** (math.floor(math.log(n, 1.3) + 1e-9) + 0.5) if n else 0
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(language_model.score(df, language_model.train(df.where("doc_id < 30"))))
    exact = 0
    for k, ws in enumerate(words):
        scores = [
            math.log10(alone(ws[0])) + sum(math.log10((count(pairs[h, w]) + 100 * alone(w)) / (seen[h] + 100)) for h, w in zip(ws, ws[1:]))
            for count in (float, step)
        ]
        assert found[k].score == pytest.approx(scores[0], rel=0.06)
        exact += found[k].score == pytest.approx(scores[1], rel=1e-9)
    # Filters may take a pair for another one now and then.
    assert exact >= 36


def test_shards_answer_once_for_all_texts_of_a_question(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100)
    monkeypatch.setattr(language_model, "WORD_SHARE", 2)
    vocabulary = prose(60).split()
    rows = [(k, " ".join(draw.choices(vocabulary, k=50))) for k in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    model = language_model.train(df)
    assert model.shards > 10 and language_model._answers(df, model).count() <= 1 + model.shards
    twice = by_id(language_model.score(df.union(df), model))
    assert {k: r.n_tokens for k, r in twice.items()} == dict.fromkeys(range(40), 51)


def test_count_filter_reads_counts_back_within_a_step():
    hashes, counts = np.arange(1, 5001, dtype=np.uint64), np.arange(1, 5001)
    read = language_model.CountFilter(hashes, counts)
    ratio = read.count(hashes) / counts
    assert np.mean((ratio > 1 / 1.3) & (ratio < 1.3)) > 0.98
    assert np.mean(read.count(hashes + np.uint64(10**6)) > 0) < 0.03


def test_benchmark_passages_are_found_despite_replaced_words(spark, docs):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, prose(30)), (3, None), (4, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(9, 1), (14, 1)}
    assert set(by_id(decontamination.drop_leaks(docs, benchmark))) == set(range(len(TEXTS))) - {9, 14}


@pytest.mark.parametrize("size", range(12, 21))
def test_a_mask_survives_every_allowed_replacement(size):
    places = [
        {at + k for k, used in enumerate(seed) if used == "1"}
        for seed in decontamination.SEEDS for at in range(size - len(seed) + 1)
    ]
    for replaced in itertools.combinations(range(size), size // 5):
        assert any(kept.isdisjoint(replaced) for kept in places), replaced


def test_short_benchmark_items_are_found(spark):
    item = [f"item{k}" for k in range(12)]
    texts = [" ".join("Other" if k in gone else w for k, w in enumerate(item)) for gone in itertools.combinations(range(12), 2)]
    texts += ["before Five words in a row after", "five words in row"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "five words in a row")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(df, benchmark).collect()}
    assert found == {(k, 1) for k in range(66)} | {(66, 2)}


def test_personal_data_and_the_words_that_reveal_it(spark, docs):
    found = by_id(personal_data.find_all(docs))
    assert {k for k, r in found.items() if r.entities} == {17}
    assert [TEXTS[17][s.start : s.end] for s in found[17].entities] == ["me@example.org", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946 0958"]
    # Other texts show how common the remaining words are.
    rows = [(k, f"{prose(9)} zebulon a@b.org {prose(9)}") for k in range(5)] + [(9, "nobody here")]
    others = [(k, " ".join(" ".join(t.split()) for _, t in rows).replace("zebulon a@b.org", "")) for k in range(10, 13)]
    made = spark.createDataFrame(rows + others, "doc_id long, text string")
    terms = by_id(personal_data.find_all(made))
    assert all([rows[k][1][s.start : s.end] for s in terms[k].terms] == ["zebulon"] for k in range(5)) and not terms[9].terms
    clean = made.select(personal_data.redact(F.col("text"), personal_data.find_spans(F.col("text"), "email")).alias("t"))
    assert sum("[email]" in r.t and "@" not in r.t for r in clean.collect()) == 5


def test_a_name_beside_one_address_in_two_texts_reveals_it(spark):
    # Names and addresses are made up for the test.
    common = "please write to the office of or call before noon thank you"
    texts = [f"Please write to Quillfeather {common} q@b.org", f"q@b.org is of Quillfeather {common}"]
    texts += [texts[0], "only Once c@d.org", "only Twice c@d.org", "Twice is seen here and there", None] + [common] * 9
    df = spark.createDataFrame([(None if k == 1 else k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = by_id(personal_data.find_all(df))
    terms = {k: [texts[1 if k is None else k][s.start : s.end] for s in r.terms] for k, r in found.items() if r.terms}
    assert terms == {0: ["Quillfeather"], None: ["Quillfeather"], 2: ["Quillfeather"], 3: ["only"], 4: ["only"]}


def test_a_name_far_from_the_address_reveals_it_too(spark):
    # Names and addresses are made up for the test.
    filler = " ".join(["common"] * 200)
    texts = [f"Quillfeather {filler} q@b.org r@b.org", f"r@b.org q@b.org {filler} {filler} Quillfeather x", f"{filler} x y"] + [filler] * 5
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.find_all(df))
    terms = {k: [texts[k][s.start : s.end] for s in r.terms] for k, r in found.items() if r.terms}
    assert terms == {0: ["Quillfeather"], 1: ["Quillfeather"]}


def test_spans_equal_a_plain_search_in_texts_with_many_matches(spark):
    # Addresses are made up for the test.
    texts = [" ".join(f"é{draw.choice(['x', ' ', '😀 '])}a{k}@b.org" for k in range(n)) for n in (1, 255, 256, 257, 32_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    found = by_id(personal_data.find_all(df))
    for k, text in enumerate(texts):
        assert [(s.start, s.end, s.value) for s in found[k].entities] == [(*m.span(), m.group()) for m in email.finditer(text)]


def test_transcripts_read_back_and_record_attachments(spark):
    # Made-up turns that quote the control strings.
    turns = [
        (1, 1, "assistant", [("text", "<|end|> <||<|", None, None), ("image", None, "a.png", 85), ("text", "|x", None, None)]),
        (1, 0, "us<|er", [("audio", None, "b.wav", 30), ("text", None, None, None)]),
        (2, None, None, None),
    ]
    df = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    read = chat.format_conversations(df).withColumn("turns", chat.read_turns(F.col("formatted")))
    first, second = sorted(read.withColumn("learned", chat.read_loss(F.col("formatted"), F.col("loss"))).collect())
    assert [tuple(t) for t in first.turns] == [("us<|er", ""), ("assistant", "<|end|> <||<||x")]
    assert first.learned == "<|end|> <||<||x" and first.attachment_tokens == 115
    assert [a.reference for a in first.attachments] == ["b.wav", "a.png"]
    assert [tuple(t) for t in second.turns] == [("", "")] and second.learned == ""


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.txt", prose(50)), (3, "d/e.txt", prose(50)),
        (4, "a/b/f.txt", f"{prose(50)}\nLicensed under the Apache License, Version 2.0."), (5, None, None),
    ]
    found = by_id(licences.find_licences(spark.createDataFrame(files, "doc_id long, path string, text string")))
    assert {k: r.licence for k, r in found.items()} == {1: "MIT", 2: "MIT", 3: None, 4: "Apache-2.0", 5: None}
    assert found[2].inherited_from == "a"


def test_licence_texts_headers_and_tags_are_told_apart(spark):
    known = licence_texts.templates()
    cases = [(name, text) for name, texts in known.items() for text in texts]
    wrapped = lambda text: "\n".join(f" * {line}" for line in textwrap.wrap(text, 60))
    cases = [(name, f"{prose(60)}\n{wrapped(text)}\n{prose(60)}") for name, text in cases]
    cases += [
        ("GPL-2.0", "GNU General Public License, version 2"), ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;"), ("ISC", "# SPDX-License-Identifier: ISC"),
        (None, prose(200)), (None, "The general public may use this software in the library."),
    ]
    files = [(k, f"{k}/x.c", text) for k, (_, text) in enumerate(cases)]
    found = by_id(licences.find_licences(spark.createDataFrame(files, "doc_id long, path string, text string")))
    wrong = [(name, found[k].licence, found[k].similarity, text[-300:]) for k, (name, text) in enumerate(cases) if found[k].licence != name]
    assert not wrong


def test_quality_model_finds_a_bad_passage_on_held_out_documents(spark):
    texts = [prose(200) if k % 2 else f"{prose(100)} {'!!! $$ ' * 60} {prose(40)}" for k in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 150")
    scores = by_id(quality_model.score(docs, quality_model.train(docs, labels)))
    assert sum((scores[k].score >= 0.3) == k % 2 for k in range(150, 200)) >= 48 and 0 <= scores[900].score <= 1


def test_quality_scores_do_not_depend_on_neighbouring_texts(spark):
    # Short texts with odd edges, since these could borrow from the next one.
    texts = [f"{edge}{prose(n)}{edge}" for n in (1, 2, 5) for edge in ("", "  ", "$$", "é", "\n\t")] * 3 + ["", None, "x", "!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_model.AttentionModel(seed=3)
    alone = {k: r.score for k in range(15) for r in quality_model.score(docs.where(f"doc_id = {k}"), model).collect()}
    for layout in (docs.coalesce(1), docs.repartition(5), docs.orderBy(F.desc("doc_id"))):
        found = by_id(quality_model.score(layout, model))
        assert {k: found[k].score for k in alone} == pytest.approx(alone, abs=1e-5)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    trusted = quality_rules.trusted_ids(labels)
    results = [
        tokenization.decode(tokenization.encode(none, VOCABULARY), VOCABULARY),
        similar_documents.group_similar(none),
        line_dedup.drop_repeated_lines(none),
        quality_rules.assess(none, quality_rules.fit_ratio(none, trusted)),
        language_model.score(none, language_model.train(none)),
        decontamination.drop_leaks(none, items),
        personal_data.find_all(none),
        licences.find_licences(none.withColumn("path", F.lit("x"))),
        quality_model.score(none, quality_model.train(none, labels)),
        chat.format_conversations(spark.createDataFrame([], f"conv_id long, turn long, role string, parts {chat.PARTS}")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontamination.drop_leaks(docs, items).count() == len(TEXTS)
