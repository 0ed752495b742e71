"""Whole-table jobs of the corpus operators: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.codes import encode_vectors, train_codebooks
from tablewright.llm.language import identify_language, train_language_model
from tablewright.llm.licences import find_licences
from tablewright.llm.lines import drop_repeated_lines
from tablewright.llm.mixing import mix_sources
from tablewright.llm.neardups import near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.pages import extract_main_text
from tablewright.llm.passages import remove_known_passages, words_removed
from tablewright.llm.phrases import find_collocations
from tablewright.llm.quality import judge_documents
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.vectors import link_vectors
from tablewright.sources.tables import load


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of one and a half times the corpus takes of every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc.doc_id", "size", "source_size", "target", "taken")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens."""
    return pack_documents(load(spark, tables_dir, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of the id, is held out of training."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents with its line and similarity."""
    return find_licences(load(spark, tables_dir, "documents"))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier documents hold."""
    found = drop_repeated_lines(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed", "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and the verdict of rules learned from the quality labels."""
    judged = judge_documents(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_capitals", "n_marks")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, width=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and how many others each links with."""
    return link_vectors(load(spark, tables_dir, "embeddings"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur elsewhere too."""
    found = remove_repeats(load(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(load(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_known_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the runs of 50 words that a document with a smaller id has."""
    found = remove_known_passages(load(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", words_removed("spans").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 codebook indexes, with its error and the checksum of the codebooks."""
    vectors = load(spark, tables_dir, "embeddings")
    books = train_codebooks(vectors)
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return encode_vectors(vectors, books).select(
        "vec_id", F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return find_collocations(load(spark, tables_dir, "documents"))
