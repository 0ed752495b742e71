"""Jobs over all stored JSON documents, products and users alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.json_doc import with_document
from tablewright.functions.json_text import json_fragments, json_paths
from tablewright.sources.tables import load


def valid_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that is one JSON object: table_name, document_id and its text."""
    sides = [("product_docs", "product_id", "json_data"), ("user_docs", "doc_id", "body")]
    products, users = (
        with_document(load(spark, tables_dir, table), text).where(F.col("__doc").isNotNull())
        .select(F.lit(table).alias("table_name"), F.col(key).alias("document_id"), F.col(text).alias("text"))
        for table, key, text in sides
    )
    return products.unionByName(users)


def document_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's specifications and each user's roles as the text that stands in the document."""
    docs = valid_documents(spark, tables_dir)
    specs = docs.where(F.col("table_name") == "product_docs").select(
        "table_name", "document_id", F.lit("$.specs").alias("path"), F.lit(None).cast("int").alias("position"),
        json_fragments("text", ["specs"])[0].alias("fragment"))
    roles = docs.where(F.col("table_name") == "user_docs").select(
        "table_name", "document_id", F.lit("$.users[*].roles").alias("path"),
        F.posexplode(json_fragments("text", ["users", "*", "roles"])).alias("position", "fragment"))
    return specs.unionByName(roles)


def document_path_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path of the stored documents with its value types and how often each occurs."""
    found = valid_documents(spark, tables_dir).select("table_name", F.inline(json_paths("text")))
    return found.groupBy("table_name", "path", "value_type").agg(
        F.sum("value_count").alias("value_count"), F.count(F.lit(1)).alias("document_count"))
