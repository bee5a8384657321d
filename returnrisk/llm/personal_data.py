"""Find personal data, and the words that would give it away.

Emails, IP addresses, card and phone numbers are found by pattern.  Removing
them is not always enough: a word that the corpus shows in texts with one
protected value and hardly anywhere else still reveals it, wherever in these
texts it stands.  Its disclosure is the share of all its uses that are in texts
with that value, smoothed by the number of different texts which show both: a
word seen once tells little.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.storage import saved

#: The quantifiers never give back what they took, and a match begins where its run of characters does; both keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has no match of the kind.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
WORD = r"[^\x20\x09-\x0D]+"
#: Words and values that may overlap are looked up by stretches of this many characters.
STRETCH = 100
#: As many texts that don't show a word together with the value are added to those that do.
PRIOR_TEXTS = 1
#: Words whose disclosure is above this reveal the value.  As it is a half, both must be in two different texts at least.
DISCLOSURE = 0.5
#: Running sums are taken within blocks of this many entries and then over the blocks, as each step copies a whole array.
BLOCK = 256
#: Rows with the same text are spread over this many tasks.
SALTS = 32
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sums_before(sizes: Column) -> Column:
    """For each entry of an array of integers, the sum of those before it."""

    def add(state: Column, size: Column) -> Column:
        return F.struct((state["at"] + size).alias("at"), F.concat(state["sums"], F.array(state["at"])).alias("sums"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("sums"))
    firsts = F.when(F.size(sizes) > 0, F.sequence(F.lit(1), F.size(sizes), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(sizes, first, F.lit(BLOCK)), start, add))

    def join(blocks: Column) -> Column:
        before = F.aggregate(F.transform(blocks, lambda b: b["at"]), start, add)["sums"]
        return F.flatten(F.zip_with(blocks, before, lambda b, at: F.transform(b["sums"], lambda x: x + at)))

    return _let(blocks, join)


def _places(text: Column, pattern: str) -> Column:
    """Each match of a pattern as ``value``, with the code points before it as ``start``."""

    def place(found: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(found)), F.length)
        return _let(gaps, lambda gaps: F.zip_with(
            F.zip_with(_let(F.zip_with(gaps, found, lambda g, m: g + F.length(m)), _sums_before), gaps, lambda at, g: at + g),
            found, lambda start, value: F.struct(start.alias("start"), value.alias("value")),
        ))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def find_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind as (kind, start, end, value); places are in code points, end exclusive."""

    def span(match: Column) -> Column:
        end = match["start"] + F.length(match["value"])
        return F.struct(F.lit(kind).alias("kind"), match["start"].alias("start"), end.alias("end"), match["value"].alias("value"))

    found = F.transform(F.filter(_places(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])), span)
    possible = F.contains(text, F.lit(HINTS[kind])) if HINTS[kind] else F.lit(True)
    if kind == "card":
        possible = text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")
    elif kind == "ip":
        possible = text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]")
    return F.when(possible, found).otherwise(F.array().cast(SPANS))


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and ``entities``, the spans by kind and place, one row per input row."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("entities", F.concat(*(find_spans(F.col("text"), kind) for kind in PATTERNS)))


def _stretches(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.floor(start / STRETCH), F.floor((end - 1) / STRETCH))).alias("stretch")


def texts_by_value(texts: DataFrame) -> DataFrame:
    """``copy`` and ``group`` for each text that shares a protected value with another text.

    Values found in exactly the same texts are disclosed by the same words, so they form one group.
    """
    values = texts.select("copy", F.explode(F.array_distinct(F.transform("entities", lambda e: e["value"]))).alias("value"))
    marks = [F.bit_xor(F.xxhash64("copy", F.lit(k))) for k in range(2)]
    shared = values.groupBy("value").agg(F.count("*").alias("texts"), F.struct(*marks).alias("group")).where("texts > 1")
    return values.join(shared, "value").select("copy", "group").distinct()


def words_of(texts: DataFrame) -> DataFrame:
    """Each word of each text, with its place.  A word that touches a protected value is part of it and left out."""
    words = texts.select("copy", "times", F.explode(_places(F.col("text"), WORD)).alias("w")).select(
        "copy", "times", F.col("w.value").alias("word"), F.col("w.start").alias("start"), (F.col("w.start") + F.length("w.value")).alias("end")
    )
    values = texts.select("copy", F.explode("entities").alias("e")).select("copy", "e", _stretches(F.col("e.start"), F.col("e.end")))
    touches = (F.col("end") > F.col("e.start")) & (F.col("start") < F.col("e.end"))
    parts = words.select("copy", "start", "end", _stretches(F.col("start"), F.col("end"))).join(values, ["copy", "stretch"]).where(touches)
    return words.join(parts.select("copy", "start").distinct(), ["copy", "start"], "left_anti")


def revealing_words(found: DataFrame, words: DataFrame, holders: DataFrame) -> DataFrame:
    """Words that disclose a group of protected values: ``word``, ``group`` and ``disclosure``.

    The disclosure of a word is the share of its uses in the whole corpus that
    are in texts with the value, times n / (n + ``PRIOR_TEXTS``) for n different
    texts that show both.
    """
    counts = words.groupBy("copy", "word").agg(F.sum("times").alias("near"))
    uses = found.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).groupBy("word")
    # A word used mostly in other texts discloses no value of these.
    shown = counts.groupBy("word").agg(F.sum("near").alias("shown"), F.count("*").alias("in_texts")).where("in_texts > 1")
    possible = shown.join(uses.agg(F.count("*").alias("uses")), "word").where(F.col("shown") / F.col("uses") > DISCLOSURE)
    pairs = counts.join(possible.select("word", "uses"), "word").join(holders, "copy").groupBy("word", "uses", "group")
    disclosure = F.col("near") / F.col("uses") * F.col("texts") / (F.col("texts") + PRIOR_TEXTS)
    both = pairs.agg(F.sum("near").alias("near"), F.count("*").alias("texts"))
    return both.select("word", "group", disclosure.alias("disclosure")).where(F.col("disclosure") > DISCLOSURE)


def find_all(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``entities`` and ``terms``: patterns found, and words of the text that reveal them, as spans.

    One row per distinct row of ``docs``; a null or empty text has no spans.
    """
    found = find_entities(docs)
    texts = saved(found.where(F.size("entities") > 0).groupBy(F.xxhash64("text").alias("copy")).agg(
        F.first("text").alias("text"), F.first("entities").alias("entities"), F.count("*").alias("times")
    ))
    holders = saved(texts_by_value(texts))
    words = saved(words_of(texts.join(holders, "copy", "left_semi")))
    term = F.struct(F.lit("term").alias("kind"), "start", "end", F.col("word").alias("value"))
    disclosed = revealing_words(found, words, holders).join(holders, "group").select("copy", "word").distinct()
    terms = words.join(disclosed, ["copy", "word"]).groupBy("copy").agg(F.array_sort(F.collect_set(term)).alias("terms"))
    terms = terms.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    keyed = found.select("doc_id", F.xxhash64("text").alias("copy"), salt.alias("salt"), "entities").distinct()
    return keyed.join(terms, ["copy", "salt"], "left").select(
        "doc_id", "entities", F.coalesce("terms", F.array().cast(SPANS)).alias("terms")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; a span inside an earlier one adds nothing."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["end"] > state["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], before, mark).alias("text"))

    return F.aggregate(ordered, start, replace, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
