"""Removing passages that an earlier place in the corpus already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.textwork import WORD, computed_once, row_key
from tablewright.sources.tables import new_run_dir

_SPACE = r"[\x20\x09-\x0D]"
_BLANKS = " \t\n\x0b\f\r"
_NO_ID = 2**63 - 1
_RARITY = 12  # one word in so many is marked


def _word_hashes(text: str) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(_BLANKS)), f"[{_BLANKS}]+"), lambda word: F.xxhash64(word))


def _blocks(texts: DataFrame, min_words: int) -> DataFrame:
    """All windows of ``min_words`` words, in blocks of neighbours that have the same anchor.

    A window's anchor is the short word run at the first marked word in its first part, or at the end of that part if
    no word there is marked.  The hash of a word marks it, so equal windows have equal anchors wherever they stand.
    Returns (key, id, anchor, around, start, last): hashes of the anchor and of all words of the block's windows, and
    where the first and last of them begin.
    """
    gram = max(1, min_words // 6)
    reach = min_words - gram + 1
    split = computed_once(texts, words=_word_hashes("text")).drop("text").where(F.size("words") >= min_words)
    marked = computed_once(split, marks=F.filter(
        F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) % _RARITY == 0))
    unmarked = F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-1)), "marks"), F.concat("marks", F.array(F.size("words"))),
        lambda mark, following: F.when(following - mark > reach, F.sequence(mark + reach, following - 1)).otherwise(
            F.array().cast("array<int>"))))
    final = F.size("words") - min_words
    # A block without a mark is a single window.
    blocks = F.concat(
        F.transform("marks", lambda at, i: F.struct(
            at.alias("at"), F.greatest(F.coalesce(F.get("marks", i - 1), F.lit(-1)) + 1, at - (reach - 1)).alias("start"),
            F.least(at, final).alias("last"))),
        F.transform(unmarked, lambda at: F.struct(
            at.alias("at"), (at - (reach - 1)).alias("start"), F.least(at - (reach - 1), final).alias("last"))))
    return marked.select("key", "id", "words", F.inline(blocks)).where("start <= last").select(
        "key", "id", F.xxhash64(F.slice("words", F.col("at") + 1, gram)).alias("anchor"),
        F.xxhash64(F.col("at") - F.col("start"), F.slice(
            "words", F.col("start") + 1, F.col("last") - F.col("start") + min_words)).alias("around"), "start", "last")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Runs of at least ``min_words`` words that stand earlier in the corpus, wherever in a line they begin or end.

    Returns (key, opens, closes): ``row_key`` of the row and, per run, its first word and the one after its last.

    A word goes if a window of ``min_words`` words around it has an equal one in a document with a smaller id, or
    earlier in its own text without overlap.  Equal blocks of windows are settled at once; different blocks with one
    anchor are compared window by window, each in the first document that has it.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "lines")
    texts = docs.select(row_key(id_col, text_col).alias("key"),
                        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))

    alike = Window.partitionBy("anchor", "around").orderBy("id", "key", "start")
    anchor = Window.partitionBy("anchor")
    blocks = _blocks(texts, min_words).repartition("anchor").sortWithinPartitions("anchor", "around", "id", "key", "start")
    blocks.select(
        "key", "start", "last", (F.first("id").over(alike) < F.col("id")).alias("known"),
        ((F.min("around").over(anchor) != F.max("around").over(anchor))
         | F.coalesce(F.lag("key").over(alike) == F.col("key"), F.lit(False))
         | F.coalesce(F.lead("key").over(alike) == F.col("key"), F.lit(False))).alias("open"),
    ).where("known or open").drop("open").write.parquet(f"{run}/blocks")
    found = spark.read.parquet(f"{run}/blocks")

    ranges = found.where("not known").groupBy("key").agg(F.collect_list(F.struct("start", "last")).alias("ranges"))
    starts = F.flatten(F.transform("ranges", lambda x: F.sequence(x.start, x.last)))
    windows = computed_once(texts.join(ranges, "key"), words=_word_hashes("text"), starts=starts).select(
        "key", "id", "words", F.explode("starts").alias("start"),
    ).select(
        "key", "id", "start", F.xxhash64(F.slice("words", F.col("start") + 1, min_words)).alias("window"),
        F.hash(F.get("words", "start"), F.get("words", F.col("start") + (min_words - 1))).alias("edges"))
    equal = Window.partitionBy("window", "edges").orderBy("id", "key", "start")
    own = Window.partitionBy("window", "edges", "id", "key").orderBy("start")
    again = windows.repartition("window", "edges").sortWithinPartitions("window", "edges", "id", "key", "start").select(
        "key", "start", F.first("id").over(equal).alias("first"), "id", F.first("start").over(own).alias("before"),
    ).where((F.col("first") < F.col("id")) | (F.col("start") >= F.col("before") + min_words))

    passages = found.where("known").select("key", "start", "last").unionByName(
        again.select("key", "start", F.col("start").alias("last")))
    earlier = Window.partitionBy("key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("last") + min_words
    opens = F.col("reach").isNull() | (F.col("start") > F.col("reach"))
    return passages.withColumn("reach", F.max(end).over(earlier)).groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(opens, F.col("start")))).alias("opens"),
        F.sort_array(F.concat(F.collect_list(F.when(opens, F.col("reach"))), F.array(F.max(end)))).alias("closes"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 50) -> DataFrame:
    """Every document without the passages of ``min_words`` words or more that an earlier place in the corpus has.

    Returns ``doc`` (the input row as a struct), ``n_lines``, ``removed`` (0-based numbers of the lines that
    lost all their words), ``changed`` (whether any word went) and ``text``, what is left.  A line that lost
    all its words goes with its line end; other lines keep the rest of their words.  Untouched texts come
    back unchanged, NULL stays NULL, exact repeats of a whole row count as one document and are treated alike.
    """
    passages = repeated_passages(docs, id_col, text_col, min_words)
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("key"))
    # Every piece is a word with the white space after it; white space before the first word is a piece too.
    found = computed_once(
        rows.join(passages, "key", "left").withColumn("text", F.col("doc")[text_col]), changed=F.col("opens").isNotNull(),
        n_lines=F.coalesce(F.size(F.split("text", "\n")), F.lit(0)), lines=F.when(F.col("opens").isNotNull(), F.split("text", "\n")),
        pieces=F.when(F.col("opens").isNotNull(), F.split("text", f"(?<={_SPACE})(?!{_SPACE})")),
        lead=F.col("text").rlike(f"^{_SPACE}").cast("int"),
    )
    edges = computed_once(
        found, opens_=F.concat(F.transform("opens", lambda x: x + F.col("lead")), F.array(F.size("pieces"))),
        closes_=F.concat(F.array(F.lit(0)), F.transform("closes", lambda x: F.least(x, F.size("pieces") - F.col("lead")) + F.col("lead"))),
    )

    def between(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("pieces", start + 1, F.greatest(end - start, F.lit(0))), "")

    # Line ends within removed passages stay for now, so that lines keep their numbers.
    rest = F.array_join(F.transform("opens_", lambda x, i: F.concat(
        between(F.get(F.col("closes_"), i), x),
        F.coalesce(F.regexp_replace(between(x, F.get(F.col("closes_"), i + 1)), r"[^\n]+", ""), F.lit("")),
    )), "")
    left = computed_once(edges, left=F.when(F.col("changed"), F.split(rest, "\n")))
    compared = computed_once(left, after=F.zip_with("lines", "left", lambda old, new: F.when(
        (old == new) | ~old.rlike(WORD), old).when(new.rlike(WORD), F.rtrim(new))))
    gone = F.filter(F.transform("after", lambda x, i: F.when(x.isNull(), i)), lambda i: i.isNotNull())
    return compared.select(
        "doc", "n_lines",
        F.coalesce(gone, F.array().cast("array<int>")).alias("removed"), "changed",
        F.when(F.col("changed"), F.array_join("after", "\n")).otherwise(F.col("text")).alias("text"),
    )
