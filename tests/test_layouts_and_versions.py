"""Tables of several part files, rows without load times and documents at the edge of validity."""

import glob
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.functions.json_text import paths_of
from tablewright.functions.tsql import iso8601_to_utc_second
from tablewright.operators.current import latest_versions
from tablewright.plans import documents, messages, streams, wide
from tablewright.sources import catalog
from tablewright.sources.tables import load
from tablewright.streaming.buckets import add_rows, publish_buckets, read_buckets, superseded_folders, touched_buckets
from tablewright.streaming.keyed_upsert import run_keyed_upsert


def test_streams_read_tables_of_several_files(spark, small_dir, scratch):
    for name in ("message_log", "wide_rows"):
        load(spark, small_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert streams.message_stream_run_summary(spark, scratch).count() == messages.message_run_summary(spark, small_dir).count() > 0
    assert streams.wide_stream_append(spark, scratch).count() == wide.wide_keyed_load(spark, small_dir).count() > 0


def test_a_row_without_a_load_time_is_the_oldest(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "b", None), (2, "c", "2025-01-01")], "id long, v string, t string")
    kept = latest_versions(rows.withColumn("t", F.col("t").cast("timestamp_ntz")), "id", "t").kept
    assert sorted((r.id, r.v) for r in kept.collect()) == [(1, "a"), (2, "c")]


def test_a_time_alone_is_no_instant(spark):
    assert spark.range(1).select(iso8601_to_utc_second(F.lit("12:30:00"))).first()[0] is None


def test_managed_tables_are_never_replaced(spark, small_dir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS kept_tables")
    spark.range(3).write.mode("overwrite").saveAsTable("kept_tables.staff")
    with pytest.raises(ValueError):
        catalog.register_workspace(spark, "kept_tables", small_dir, ["staff"])
    assert spark.table("kept_tables.staff").count() == 3


def test_a_stop_before_publishing_leaves_the_last_version(spark, scratch):
    rows = spark.createDataFrame([(i, i) for i in range(50)], "k long, v long")
    publish_buckets(f"{scratch}/t", 0, ["k"], 4, lambda: rows, spark)
    # A later version that was written but never published.
    rows.limit(1).withColumn("__bucket", F.lit(0)).write.partitionBy("__bucket").parquet(f"{scratch}/t/_staged-x")
    assert read_buckets(spark, f"{scratch}/t", rows.schema).count() == 50
    one = rows.where("k = 7").withColumn("v", F.lit(-1).cast("long"))
    only = touched_buckets(one, ["k"], 4)

    def changed():
        return read_buckets(spark, f"{scratch}/t", rows.schema, only).where("k <> 7").unionByName(one)

    for _ in range(2):   # the second run repeats a published version
        publish_buckets(f"{scratch}/t", 1, ["k"], 4, changed, spark)
    got = {r.k: r.v for r in read_buckets(spark, f"{scratch}/t", rows.schema).collect()}
    assert got == {i: -1 if i == 7 else i for i in range(50)}


def test_a_small_arrival_writes_few_rows(spark, scratch):
    schema = "k long, v long, t timestamp_ntz"
    arrivals, table = f"{scratch}/arrivals", f"{scratch}/out/table"

    def arrive(first, last, value):
        spark.range(first, last).select(
            F.col("id").alias("k"), F.lit(value).cast("long").alias("v"),
            F.make_date(F.lit(2025), F.lit(1), F.lit(value)).cast("timestamp_ntz").alias("t"),
        ).coalesce(1).write.mode("append").parquet(arrivals)
        return run_keyed_upsert(spark, arrivals, schema, "k", "t", f"{scratch}/out", f"{scratch}/checkpoint", buckets=4)

    assert arrive(0, 20_000, 1).count() == 20_000
    expected = {k: 1 for k in range(20_000)}
    for value in (2, 3):
        got = arrive(value * 100, value * 100 + 200, value)
        expected.update((k, value) for k in range(value * 100, value * 100 + 200))
        assert {r.k: r.v for r in got.collect()} == expected
        newest = max(glob.glob(f"{table}/v*"))
        assert spark.read.option("recursiveFileLookup", True).parquet(newest).count() == 200
    assert superseded_folders(spark, table) == []


def test_changes_are_merged_once_they_outgrow_a_bucket(spark, scratch):
    table = f"{scratch}/t"
    merge = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    for version in range(12):
        rows = spark.range(50).select(F.col("id").alias("k"), F.lit(version).cast("long").alias("v"))
        for _ in range(2):  # the second run repeats a published version
            add_rows(table, version, ["k"], 2, rows, merge)
        found = read_buckets(spark, table, rows.schema)
        assert found.count() <= 200
        assert {tuple(r) for r in merge(found).collect()} == {(k, version) for k in range(50)}
    add_rows(table, 12, ["k"], 2, rows.limit(0), merge)
    gone = superseded_folders(spark, table)
    assert gone and not any(f"v{11:012d}" in folder for folder in gone)


def test_document_jobs_agree_with_reading_each_document(spark, odd_dir):
    profile = Counter()
    texts = {}
    for table, key, text in (("product_docs", "product_id", "json_data"), ("user_docs", "doc_id", "body")):
        for row in load(spark, odd_dir, table).select(key, text).collect():
            try:
                if isinstance(json.loads(row[1] or ""), dict):
                    texts.setdefault((table, row[0]), set()).add(row[1])
                    profile.update((table, *found) for found in paths_of(row[1]).elements())
            except ValueError:
                pass
    got = documents.document_path_profile(spark, odd_dir).collect()
    assert {(r.table_name, r.path, r.value_type): r.value_count for r in got} == profile
    fragments = documents.document_fragments(spark, odd_dir).where("fragment IS NOT NULL").collect()
    assert {r.path for r in fragments} == {"$.specs", "$.users[*].roles"}
    assert all(any(r.fragment in text for text in texts[r.table_name, r.document_id]) for r in fragments)
