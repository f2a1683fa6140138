"""Quality rules for texts: counts with fixed limits, and how far a text's make-up lies from that
of its language.

Every language of the corpus gets a reference: the shares of the character classes in its
texts and the shares of its most common words.  A text's own shares are compared with the
references by Jensen-Shannon distance (0: equal, 1: nothing in common), and the text passes
if both distances to one reference are within their limits.  Short texts have unsteady
shares, so each distance counts only from a least length on.

Everything is built-in array and string functions over one row at a time; only counts per
language are shuffled."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words of a window; windows that a text holds twice make its repeated words.
#: Must be a power of two.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Character classes besides white space, lower case ASCII letters and all other characters.
CLASSES = ["A-Z", "0-9", r".,;:!?'\"()\-", r"#$%&*+/<=>@\[\\\]^_`{|}~"]
#: Common words in a language's reference, and the words that the search for them tracks.
COMMON = 24
SKETCH_ITEMS = 10_000
#: A language needs this share of the documents for a reference of its own, so there are at
#: most 1,000 references.
LEAST_SHARE = 0.001
#: Greatest distances of an ordinary text, and the characters and words from which on they count.
MAX_CLASS_DISTANCE, CLASS_LENGTH = 0.26, 200
MAX_WORD_DISTANCE, WORD_LENGTH = 0.3, 128

_REFERENCES = "array<struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def _without(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]+", "")


def characters_of(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def repeated_lines(text: Column) -> Column:
    """How many of the text's lines that hold a word equal an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text holds more than once."""

    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
        starts = F.array_sort(F.transform(let(places, twice), lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        step = lambda s, at: F.struct((at + window).alias("end"), (s["n"] + F.least(F.lit(window), at + window - s["end"])).alias("n"))
        return F.aggregate(starts, none, step, lambda s: s["n"])

    def of_hashes(each: Column) -> Column:
        # Hashes of two, four and then all eight words in a row.
        def joined(hashes: Column, apart: int) -> Column:
            later = lambda h: F.slice(h, apart + 1, F.greatest(F.size(h) - apart, F.lit(0)))
            return let(hashes, lambda h: F.zip_with(h, later(h), lambda a, b: F.xxhash64(a, b)))

        windows, apart = each, 1
        while apart < window:
            windows, apart = joined(windows, apart), 2 * apart
        whole = F.slice(windows, 1, F.greatest(F.size(each) - window + 1, F.lit(0)))
        return let(whole, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes).cast("bigint")


def class_counts(text: Column, word_chars: Column) -> Column:
    """Characters of each class: white space, lower case letters, ``CLASSES``, and the rest."""

    def of_rest(rest: Column) -> Column:
        each = [F.length(rest) - F.length(_without(rest, c)) for c in CLASSES]
        return F.array(
            F.length(text) - word_chars, word_chars - F.length(rest), *each,
            F.length(_without(rest, "".join(CLASSES))),
        )

    return F.transform(let(_without(text, r"a-z\x20\x09-\x0D"), of_rest), lambda n: n.cast("bigint"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda t: F.transform(counts, lambda n: F.when(t > 0, n / t).otherwise(0.0)))


def _part(p: Column, q: Column) -> Column:
    """What one bin adds to the divergence, in bits."""
    half = lambda a: F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(0.0)
    return (half(p) + half(q)) / 2


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares."""
    parts = F.zip_with(p, q, _part)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> list[dict]:
    """A reference for every language that holds at least ``LEAST_SHARE`` of the documents with a
    language: the shares of the character classes, and of its ``COMMON`` most frequent words."""
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sizes = known.filter("lang is not null").groupBy("lang").count()
    least = (sizes.agg(F.sum("count")).first()[0] or 0) * LEAST_SHARE
    langs = [r.lang for r in sizes.filter(F.col("count") >= least).collect()]
    known = known.filter(F.col("lang").isin(langs))

    # A sketch over all words names the frequent ones, which are then counted exactly.
    spoken = known.select("lang", F.explode(words_of(F.col("text"))).alias("word"))
    tops = spoken.groupBy("lang").agg(F.expr(f"approx_top_k(word, {4 * COMMON}, {SKETCH_ITEMS})").alias("top")).select("lang", "top.item").collect()
    frequent = sorted({word for r in tops for word in r.item})

    def counted(words: Column) -> Column:
        """Structs (class, word, n): the words in all as class -1, then classes, then frequent words."""
        entry = lambda number, word, n: F.struct(number.cast("int").alias("class"), word.cast("string").alias("word"), n.cast("bigint").alias("n"))
        of_class = F.transform(class_counts(F.col("text"), characters_of(words)), lambda n, i: entry(i, F.lit(None), n))
        of_word = F.transform(F.filter(words, lambda w: w.isin(frequent)), lambda w: entry(F.lit(None), w, F.lit(1)))
        return F.concat(F.array(entry(F.lit(-1), F.lit(None), F.size(words))), of_class, of_word)

    counts = known.select("lang", F.inline(let(words_of(F.col("text")), counted))).groupBy("lang", "class", "word").agg(F.sum("n").alias("n")).collect()

    references = []
    for name in sorted(langs):
        own = [r for r in counts if r.lang == name]
        n_words = next((r.n for r in own if r["class"] == -1), 0)
        classes = [r.n for r in sorted((r for r in own if (r["class"] or 0) >= 0 and r.word is None), key=lambda r: r["class"])]
        common = sorted((r for r in own if r.word is not None), key=lambda r: (-r.n, r.word))[:COMMON]
        if n_words and sum(classes):
            references.append({
                "lang": name, "classes": [n / sum(classes) for n in classes],
                "words": [r.word for r in common], "shares": [r.n / n_words for r in common],
            })
    return references


def _word_distance(counts: Column, n_words: Column, reference: Column) -> Column:
    """Distance between a text's and a reference's shares of common words and of all the rest.

    ``counts`` maps each word of any reference that occurs in the text to its count."""

    def of_shares(own: Column) -> Column:
        rest = lambda shares: F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)
        return distance(F.concat(own, F.array(rest(own))), F.concat(reference["shares"], F.array(rest(reference["shares"]))))

    held = lambda word: F.coalesce(F.try_element_at(counts, word), F.lit(0))
    return let(F.transform(reference["words"], lambda word: held(word) / n_words), of_shares)


def check(docs: DataFrame, references: list[dict], text: str = "text", lang: str = "lang", into: str = "rules") -> DataFrame:
    """``docs`` with a struct column ``into``: the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, the distances ``class_distance`` and ``word_distance``
    to the nearest reference, ``base_failed`` and ``kept``.

    A text fails at the base with fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` % repeated ones; a null or empty text does, too.  Others are kept
    unless they are unlike every reference.  A text shorter than a distance's least length is
    not judged by it.  A text whose named language is too rare for a reference is judged at the
    base alone, and so are all texts if there is no reference.  A null language is no obstacle.
    An existing column ``into`` is replaced, all others stay, and so do repeated rows."""
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.from_json(F.lit(json.dumps(references)), _REFERENCES)
    listed = sorted({word for r in references for word in r["words"]})
    has_reference = F.col(lang).isNull() | F.col(lang).cast("string").isin([r["lang"] for r in references]) if references else F.lit(False)

    def nearest(words: Column, m: Column) -> Column:
        """The reference with the smallest sum of both distances, as (sum, class, word)."""

        def to_each(classes: Column, counts: Column) -> Column:
            def to_one(r: Column) -> Column:
                both = F.struct(distance(classes, r["classes"]).alias("c"), _word_distance(counts, m["n_words"], r).alias("w"))
                return let(both, lambda d: F.struct((d["c"] + d["w"]).alias("sum"), d["c"].alias("c"), d["w"].alias("w")))

            return F.array_min(F.transform(known, to_one))

        common = F.filter(words, lambda w: w.isin(listed))
        counts = let(common, lambda all_: F.transform(F.array_distinct(all_), lambda w: F.struct(w.alias("word"), (F.size(all_) - F.size(F.array_remove(all_, w))).alias("n"))))
        return let(F.struct(_shares(class_counts(body, m["word_chars"])).alias("classes"), F.map_from_entries(counts).alias("counts")), lambda own: to_each(own["classes"], own["counts"]))

    def verdict(words: Column, m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        judged = F.when(~failed & has_reference, nearest(words, m))
        odd_classes = lambda near: (F.length(body) >= CLASS_LENGTH) & (near["c"] > MAX_CLASS_DISTANCE)
        odd_words = lambda near: (m["n_words"] >= WORD_LENGTH) & (near["w"] > MAX_WORD_DISTANCE)
        fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return let(judged, lambda near: F.struct(
            *[m[f].alias(f) for f in fields], near["c"].alias("class_distance"), near["w"].alias("word_distance"),
            failed.alias("base_failed"), (~failed & ~F.coalesce(odd_classes(near) | odd_words(near), F.lit(False))).alias("kept"),
        ))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), characters_of(words).cast("bigint").alias("word_chars"),
            F.length(_without(body, "^" + SYMBOLS)).cast("bigint").alias("n_symbols"),
            repeated_lines(body).alias("n_dup_lines"), repeated_words(words).alias("n_repeat_words"),
        )

    return docs.withColumn(into, let(words_of(body), lambda words: let(measured(words), lambda m: verdict(words, m))))
