"""Preparing text corpora for language-model training on Spark.

Each module holds one operator over a DataFrame of documents, pages or
vectors: near-duplicate detection, exact substring and line removal, licence
scans, source mixing, sequence packing, language identification, quality
rules and main-text extraction.  ``jobs`` applies them to whole tables.
"""
