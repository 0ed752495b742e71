"""Quality rules: text statistics and decision lists learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.textwork import computed_once
from tablewright.sources.tables import new_run_dir

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _repeated_words(windows: Column) -> Column:
    """Words inside windows of three that occur twice or more; ``windows`` holds (hash, position), sorted."""
    alike = F.filter(windows, lambda w, i: (w.h == F.get(windows, i - 1).h) | (w.h == F.get(windows, i + 1).h))
    return F.array_sort(F.transform(alike, lambda w: w.i))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text, one output row per input row.

    Columns after ``id_col``: n_words; word_chars (code points in words); n_symbols (``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words (words in three-word
    windows found twice or more, the first included); n_capitals; n_marks (ASCII punctuation).  NULL
    and empty texts count 0 throughout.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = computed_once(
        docs.select(F.col(id_col), text.alias("__text")),
        __words=F.array_remove(F.split(F.col("__text"), r"[\x20\x09-\x0D]+"), ""),
    )
    less = lambda pattern: F.length("__text") - F.length(F.regexp_replace("__text", pattern, ""))
    lines = F.filter(F.split(F.col("__text"), "\n"), lambda x: F.length(F.translate(x, _SPACES, "")) > 0)
    counted = computed_once(
        rows,
        n_words=F.size("__words").cast("long"),
        word_chars=F.length(F.translate("__text", _SPACES, "")).cast("long"),
        n_symbols=(F.length("__text") - F.length(F.translate("__text", _SYMBOLS, ""))).cast("long"),
        __lines=lines,
        n_capitals=less(r"\p{Lu}+").cast("long"),
        n_marks=less(r"\p{Punct}+").cast("long"),
        __windows=F.slice(
            F.transform("__words", lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2))),
            F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0)),
        ),
    )
    # Only texts in which some window repeats have their windows sorted.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = computed_once(counted, __sorted=F.when(
        repeats, F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    found = computed_once(placed, __at=F.when(F.col("__sorted").isNotNull(), _repeated_words(F.col("__sorted"))))
    # Each repeated window adds the words that the next one does not start with.
    covered = F.aggregate(
        F.transform("__at", lambda p, i: F.least(F.coalesce(F.get("__at", i + 1) - p, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n,
    )
    return found.select(
        id_col, "n_words", "word_chars", "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_capitals", "n_marks",
    )


def features() -> dict[str, Column]:
    """The ratios that rules compare with thresholds, from ``text_statistics``."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / chars,
        "capitals": F.col("n_capitals") / chars,
        "marks": F.col("n_marks") / chars,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def holds(rule: list[Condition]) -> Column:
    return reduce(and_, (c.column() for c in rule), F.lit(True))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, steps: int = 12,
                precision: float = 0.95, least_rows: int = 5) -> list[list[Condition]]:
    """Learn an ordered list of rules for bad documents by sequential covering.

    ``labelled`` has the columns of ``text_statistics`` and a boolean ``bad``.  Two thirds of the rows grow
    a rule, one threshold condition at a time; the rest prune conditions that do not help and refuse a
    rule that is right in less than ``precision`` of its cases.  Rows that a rule covers are then set
    aside for the next one.  Every step is one aggregation over all labelled rows that returns two counts
    per feature and threshold; without bad rows the list is empty.
    """
    values = features()
    quantiles = [i / steps for i in range(1, steps)]
    edges: dict[str, list[float]] = {}
    cuts = labelled.groupBy("bad").agg(*[F.percentile(v, quantiles).alias(n) for n, v in values.items()]).collect()
    if not any(row.bad for row in cuts):
        return []
    for name in values:
        edges[name] = sorted({x for row in cuts for x in (row[name] or [])})
    growing = F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) > 0

    def counts(rows: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
        """Good and bad rows of every feature's interval between thresholds."""
        interval = lambda name, v: F.size(F.filter(F.lit(edges[name]), lambda e: e < v))
        cells = F.array(*[F.struct(F.lit(n).alias("f"), interval(n, v).alias("at")) for n, v in values.items() if edges[n]])
        found = rows.select("bad", F.explode(cells).alias("c")).groupBy("c.f", "c.at").agg(
            F.count_if(~F.col("bad")).alias("good"), F.count_if("bad").alias("bad"))
        return {(r.f, r.at): (r.good, r.bad) for r in found.collect()}

    def grow(rows: DataFrame) -> list[Condition]:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            table = counts(rows.where(holds(rule)))
            best, best_score, pure = None, 0.0, False
            for name, at in edges.items():
                cells = [table.get((name, i), (0, 0)) for i in range(len(at) + 1)]
                good, bad = sum(c[0] for c in cells), sum(c[1] for c in cells)
                low_good = low_bad = 0
                for i, edge in enumerate(at):
                    low_good, low_bad = low_good + cells[i][0], low_bad + cells[i][1]
                    for above, g, b in ((False, low_good, low_bad), (True, good - low_good, bad - low_bad)):
                        # Bad rows kept, weighed by how far the share of bad rows rises (m-estimate).
                        score = b * ((b + 0.5) / (b + g + 5) - (bad + 0.5) / (bad + good + 5))
                        if b >= least_rows and score > best_score:
                            best, best_score, pure = Condition(name, above, edge), score, g == 0
            if best is None:
                break
            rule.append(best)
            if pure:
                break
        return rule

    def prune(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
        heads = [holds(rule[: i + 1]) for i in range(len(rule))]
        found = rows.agg(*[F.count_if(h & (F.col("bad") == b)) for h in heads for b in (False, True)]).first()
        worth = [(bad - good) / (good + bad + 1) for good, bad in zip(found[::2], found[1::2])]
        keep = max(range(len(rule)), key=lambda i: (worth[i], -i))
        good, bad = found[2 * keep], found[2 * keep + 1]
        return rule[: keep + 1] if bad and bad >= precision * (good + bad) else []

    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        left = labelled.where(~reduce(lambda a, b: a | b, map(holds, rules), F.lit(False)))
        rule = grow(left.where(growing))
        rule = rule and prune(left.where(~growing), rule)
        if not rule:
            break
        rules.append(rule)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one ordered conditional: False at the first rule that holds, else True."""
    return reduce(lambda so_far, rule: so_far.when(holds(rule), F.lit(False)), rules, F.when(F.lit(False), F.lit(False))
                  ).otherwise(F.lit(True))


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", taught_rows: int = 200_000) -> DataFrame:
    """Statistics of every document and whether the learned rules keep it.

    ``labels`` holds ``id_col`` and ``label_col`` (0 for bad); ids with differing labels or none teach
    nothing.  ``base_failed`` marks texts under 50 words or with more than half of their words in repeated
    windows; they are not kept and do not teach.  The rules are fitted on at most about ``taught_rows``
    labelled documents, chosen by a hash of the id, so fitting needs the same memory at any table size;
    every document is judged.  Returns one row per input row.
    """
    run = new_run_dir(docs.sparkSession, "quality")
    text_statistics(docs, id_col, text_col).write.parquet(f"{run}/statistics")
    found = docs.sparkSession.read.parquet(f"{run}/statistics").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    known = labels.groupBy(id_col).agg(F.min(label_col).alias("__low"), F.max(label_col).alias("__high")).where(
        "__low = __high").select(id_col, (F.col("__low") == 0).alias("bad"))
    found.where(~F.col("base_failed")).join(known, id_col).write.parquet(f"{run}/labelled")
    labelled = docs.sparkSession.read.parquet(f"{run}/labelled")
    share = taught_rows / max(labelled.count(), taught_rows)
    taught = labelled.where(F.shiftrightunsigned(F.xxhash64(id_col), 1) / float(2**63) <= share)
    rules = learn_rules(taught.drop(id_col, "base_failed"))
    return found.withColumn("kept", ~F.col("base_failed") & verdict(rules))
