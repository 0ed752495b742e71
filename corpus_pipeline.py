"""From raw documents to packed training sequences in five stages.

``run(spark, tables_dir)`` applies ``STAGES`` to the documents table.  Each stage is a function of
``(spark, docs, tables_dir)``; its result is written and read again before the next one, so a lost executor
repeats one stage at most.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.jobs import tokenizer_file
from tablewright.llm.language import UNKNOWN, identify_language, train_language_model
from tablewright.llm.lines import drop_repeated_lines
from tablewright.llm.mixing import mix_sources
from tablewright.llm.neardups import near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.textwork import row_key
from tablewright.sources.tables import load, new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach.

    Texts that are NULL or have no letter go, and texts that no language explains better than all others
    together.  Without labelled documents nothing can be judged, so all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return identify_language(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has; documents left without a word go."""
    found = drop_repeated_lines(docs)
    changed = F.col("changed")
    left = found.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("doc", F.when(
        changed, F.col("doc").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long")),
    ).otherwise(F.col("doc"))).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80% of its five-word shingles."""
    first = near_duplicates(docs).where("first").select(F.col("key").alias("__key")).distinct()
    keyed = docs.withColumn("__key", row_key("doc_id", "text"))
    return keyed.join(first, "__key").dropDuplicates(["__key"]).select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources share the words by weight.

    A document comes once for every whole pass of its source, and once more if at least half of it lies
    within the source's last, partial pass; texts are never cut.
    """
    times = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5).cast("int")
    return mix_sources(docs).where(times > 0).select("doc", F.explode(F.sequence(F.lit(1), times))).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("line dedup", without_repeated_passages),
    ("near duplicates", one_of_each_group),
    ("source mix", weighted_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = load(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
