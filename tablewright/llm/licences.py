"""Finding licence texts and notices in documents by word-bigram similarity to templates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.llm.licence_texts import licence_templates
from tablewright.llm.textwork import computed_once

# Words of the templates that ordinary prose is full of, so they say little about a document.
COMMON = {"a", "all", "and", "any", "as", "at", "be", "by", "for", "from", "if", "in", "is", "it", "may", "not", "of", "on",
          "or", "out", "that", "the", "this", "to", "under", "use", "was", "with", "work", "you"}


def words_of(text: Column) -> Column:
    """Words of normalised text: lower case, letters and digits, inner dots kept."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+", " "), r"\.+(?= |$)", "")
    return F.array_remove(F.split(plain, " "), "")


def bigrams(words: Column) -> Column:
    """Neighbouring words joined by a space, in order and with repeats."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))


def telling_words(template: Row) -> set[str]:
    """Words of which every text that is similar enough to the template has at least one.

    Such a text shares ``least`` of the template's bigrams, so it has one of any ``size - least + 1``.  Of each
    bigram its more telling word is taken, and then the bigrams with the most telling ones.
    """

    def telling(word: str) -> tuple[bool, bool, int, str]:
        return word.isalpha(), word not in COMMON, len(word), word

    best = sorted((max(map(telling, pair.split(" "))) for pair in template.theirs), reverse=True)
    return {word if letters else "" for letters, _, _, word in best[: len(best) - template.least + 1]}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def find_licences(docs: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """Licence texts, headers and short notices anywhere in every whole text.

    A template is compared with each run of as many words that begins with one of its bigrams, across line
    ends and within lines, by the Dice coefficient of the distinct word bigrams.  Sets of sizes a and b
    share at least ``threshold * b / (2 - threshold)`` bigrams if they are so alike: that bound on the size
    rules out nearly all templates and runs before any comparison.  Of overlapping runs the one with most shared
    bigrams stays, then the most similar, the first licence by name and the first in the text.

    Returns (``id_col``, line on which the notice begins, from 1, licence, dice), one row per notice found.
    NULL and empty texts and texts under two words have none; repeated rows repeat their notices.
    """
    named = [(k, t) for k, texts in (licence_templates() if templates is None else templates).items() for t in texts]
    # The templates are an argument of about a hundred texts, so they travel in the expressions.
    table = [
        Row(licence=t.licence, length=len(t.pairs), theirs=sorted(set(t.pairs)),
            least=ceil(threshold * len(set(t.pairs)) / (2 - threshold) - 1e-9))
        for t in docs.sparkSession.createDataFrame(named, "licence string, notice string")
        .select("licence", bigrams(words_of(F.col("notice"))).alias("pairs")).where(F.size("pairs") > 0).collect()
    ]

    def texts(values: set[str] | list[str]) -> Column:
        return F.lit(sorted(values)).cast("array<string>")

    known = F.array(*[
        F.struct(F.lit(t.licence).alias("licence"), F.lit(t.length).alias("length"), F.lit(t.least).alias("least"),
                 texts(t.theirs).alias("theirs")) for t in table
    ])
    telling = set().union(*map(telling_words, table))
    likely = docs.select(id_col, text_col)
    if "" not in telling:
        likely = likely.where(F.arrays_overlap(F.split(F.lower(text_col), r"[^\p{L}]+"), texts(telling)))

    tokens = F.flatten(F.transform(F.split(text_col, "\n"), lambda line, i: F.transform(
        words_of(line), lambda word: F.struct(word.alias("word"), (i + 1).alias("line")))))
    read = computed_once(likely, tokens=tokens)
    read = computed_once(read, pairs=bigrams(F.col("tokens.word")))
    read = computed_once(read, present=F.array_intersect("pairs", texts({pair for t in table for pair in t.theirs})))
    read = computed_once(read, candidates=F.filter(
        known, lambda t: F.size(F.array_intersect("present", t.theirs)) >= t.least)).where(F.size("candidates") > 0)

    def runs(t: Column) -> Column:
        hits = F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), lambda i: F.array_contains(t.theirs, F.get("pairs", i)))
        # A run can only do if enough of the template's bigrams follow closely.
        return _let(hits, lambda at: F.transform(
            F.filter(at, lambda start, i: F.get(at, i + t.least - 1) < start + t.length),
            lambda start: _let(F.slice("pairs", start + 1, t.length), lambda ours: _let(
                F.size(F.array_intersect(ours, t.theirs)), lambda shared: F.struct(
                    (-shared).alias("shared"),
                    (-2 * shared / (F.size(F.array_distinct(ours)) + F.size(t.theirs))).alias("dice"),
                    t.licence.alias("licence"), start.alias("start"), (start + t.length).alias("last"),
                )))))

    similar = F.array_sort(F.filter(F.flatten(F.transform("candidates", runs)), lambda run: run.dice <= -threshold))
    read = computed_once(read.select(id_col, "tokens", "pairs", "candidates"), similar=similar)
    best = F.aggregate("similar", F.slice("similar", 1, 0), lambda kept, run: F.when(
        F.exists(kept, lambda k: (k.start <= run["last"]) & (run.start <= k["last"])), kept,
    ).otherwise(F.concat(kept, F.array(run))))
    return read.select(id_col, "tokens", F.explode(best).alias("best")).select(
        id_col, F.get("tokens.line", F.col("best.start")).alias("line"), "best.licence", (-F.col("best.dice")).alias("dice"))
