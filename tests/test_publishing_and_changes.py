"""XML layouts, file hand-over, repairs, renames and periods on small rows made up for the tests."""

import datetime as dt
import glob
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.functions import tsql
from tablewright.functions.json_text import paths_of
from tablewright.operators.checks import new_key_check, store_by_key
from tablewright.operators.renames import rename_plan
from tablewright.plans import comparison, role_periods, staff_files, text_values, users
from tablewright.sources.loads import append_rows, create_table
from tablewright.sources.sinks import write_observed, write_outputs

DAY = dt.datetime(2025, 1, 1)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_employee_files_keep_every_character(spark, scratch):
    texts = [" a & b\r\nc\td ]]> ", "", None, "   ", "\r", "<x> é😀", "\x85 "]
    rows = [(i, t, texts[-i], None, Decimal("12.30") if i else None) for i, t in enumerate(texts)]
    unfit = [(90, "a\x00b", None, None, None), (91, "￾", None, None, None)]
    frame = spark.createDataFrame(rows + unfit, "id long, name string, email string, department string, salary decimal(12,2)")
    assert staff_files.write_employee_files(frame.repartition(3), scratch + "/out")
    assert sorted(map(tuple, staff_files.read_employee_files(spark, scratch + "/out/files").collect())) == rows
    assert sorted(r.id for r in spark.read.parquet(scratch + "/out/quarantine").collect()) == [90, 91]
    assert {ET.parse(path).getroot().tag for path in glob.glob(scratch + "/out/files/part-*")} == {"Employees"}
    assert not staff_files.write_employee_files(frame.where("id > 80"), scratch + "/none")


def test_a_rename_needs_the_same_place_and_type(spark):
    def columns(catalog, table, names):
        return [(catalog, "dbo", table, name, i, kind, None) for i, (name, kind) in enumerate(names, start=1)]

    rows = columns("target", "T", [("id", "int"), ("old", "int"), ("b", "text"), ("gone", "int"), ("c", "int"), ("x", "int")])
    rows += columns("source", "t", [("ID", "int"), ("new", "int"), ("B", "text"), ("other", "text"), ("C", "int"), ("y", "int"), ("z", "int")])
    rows += columns("source", "only here", [("q", "int")])
    inventory = spark.createDataFrame(rows, "catalog string, namespace string, table_name string, column_name string, ordinal int, "
                                            "data_type string, max_length int").withColumns({"precision": F.lit(1), "scale": F.lit(None)})
    assert sorted((r.change, r.old_name, r.new_name, r.table_name) for r in rename_plan(inventory).collect()) == [
        ("add", None, "other", "t"), ("add", None, "z", "t"), ("drop", "gone", None, "t"), ("rename", "old", "new", "t"),
        ("rename", "x", "y", "t")]


def test_role_periods_follow_event_time_not_arrival(spark):
    def body(minute, roles):
        return '{"users":[{"id":1,"roles":%s}],"metadata":{"timestamp":"%sZ"}}' % (roles, at(minute).isoformat())

    told = [(1, body(30, '["a"]'), 0), (2, body(10, '["a","b","a"]'), 9), (2, body(10, '["a","b","a"]'), 9), (3, body(20, '["a"]'), 5),
            (4, body(40, "[]"), 1), (5, body(50, '["a",null]'), 1), (6, body(20, '["b"]'), 4), (7, body(45, "null"), 9)]
    docs = spark.createDataFrame([(d, b, at(m)) for d, b, m in told], "doc_id long, body string, received_at timestamp_ntz")
    got = sorted(tuple(r)[1:] for r in role_periods.role_periods(docs).collect())
    assert got == [("a", at(10), at(40), 3), ("a", at(50), None, 1), ("b", at(10), at(20), 1)]


def test_compare_reports_only_what_changed(spark):
    old, new = at(0), at(60)
    rows = [(1, "a", old), (1, "a", new), (2, "a", old), (2, "A", new), (3, "n", new), (4, "x", old), (4, "p", new), (4, "q", new),
            (5, "a", old), (6, None, old), (6, None, new), (7, "e", old), (7, "f", old), (7, "f", new)]
    frame = spark.createDataFrame(rows, "row_id long, v string, loaded_at timestamp_ntz")
    assert sorted(map(tuple, comparison.data_compare(frame, at(30), columns=["v"]).collect())) == [
        (2, "change", "v"), (3, "add", None), (4, "drop", None), (7, "add", None)]
    assert comparison.data_compare(frame, at(90), columns=["v"]).isEmpty()


def test_search_and_collisions_compare_characters(spark):
    rows = spark.createDataFrame([(1, "Straße  "), (2, "straße"), (3, "STRASSÉ"), (4, "aAa a%a"), (5, None), (6, ""), (7, "  "), (6, "")],
                                 "id long, v string")
    assert [tuple(r) for r in text_values.search_table(rows, "t", "AA").collect()] == [("t", "v", "4", 1)]
    assert [tuple(r) for r in text_values.search_table(rows, "t", "a%").collect()] == [("t", "v", "4", 1)]
    assert sorted(tuple(r)[2:] for r in text_values.collisions(rows, "t", ["v"]).collect()) == [("", 2, 3), ("Straße  ", 2, 2)]


def test_tables_declare_the_collation_of_their_columns(spark):
    """Filters, groups and joins follow the declaration: case and trailing spaces do not count, accents do."""
    create_table(spark, "collated_for_test.t", "id int, name string COLLATE UNICODE_CI_RTRIM")
    append_rows(spark.createDataFrame([(1, "René"), (2, "RENÉ "), (3, "Rene"), (4, " René")], "id int, name string"), "collated_for_test.t")
    names = spark.table("collated_for_test.t")
    assert sorted(r.id for r in names.where("name = 'rené'").collect()) == [1, 2]
    assert sorted(r["count"] for r in names.groupBy("name").count().collect()) == [1, 1, 2]
    assert names.alias("a").join(names.alias("b"), F.col("a.name") == F.col("b.name")).count() == 6


def test_roles_that_are_objects_keep_their_text(spark):
    body = '{"users":[{"id":1,"roles":["a",{"b":1.10,"a":[1e2,"1"]},null,2.0,[]]},{"id":2,"roles":["x"]},{"id":3}]}'
    docs = spark.createDataFrame([(1, body, DAY)], "doc_id long, body string, received_at timestamp_ntz")
    assert [r.roles for r in users.users(docs).orderBy("position").collect()] == [
        ["a", '{"b":1.10,"a":[1e2,"1"]}', None, "2.0", "[]"], ["x"], None]


def test_all_common_iso_8601_forms_are_read(spark):
    forms = {"2025-01-01": at(0), "2025-01-01T00:10Z": at(10), "20250101T001000Z": at(10), "2025-01-01T02:00+02": at(0),
             "2025-01-01 00:00:59.5": at(1), "2025-01-01T00:00:59,4999999-00:00": dt.datetime(2025, 1, 1, 0, 0, 59), "2025-02-30": None,
             "00:10:00": None, "2025": None}
    rows = spark.createDataFrame([(text,) for text in forms], "t string").select("t", tsql.iso8601_to_utc_second("t").alias("got"))
    assert {r.t: r.got for r in rows.collect()} == forms


def test_half_a_surrogate_pair_is_replaced():
    assert dict(paths_of('{"a\\ud800é": 1, "\\ud83d\\ude00": 2}')) == {("$.a�é", "number"): 1, ("$.😀", "number"): 1}


def test_checking_a_batch_moves_only_the_batch(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS keys_for_test")
    spark.sql("DROP TABLE IF EXISTS keys_for_test.stored")
    stored = store_by_key(spark.range(1000).unionByName(spark.range(5, 6)), "keys_for_test.stored", "id", 4)
    batch = spark.createDataFrame([(5,), (1000,), (1001,), (1001,), (None,)], "id long")
    found = new_key_check(batch, stored, "id", 4)
    assert sorted(map(tuple, found.collect()), key=str) == [(1001, 2, 0), (5, 1, 2), (None, 1, 0)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = new_key_check(batch, stored, "id", 4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_counts_come_from_the_rows_written(spark, scratch):
    rows = spark.range(10)
    log = write_outputs(spark, scratch + "/out", {"all": rows, "some": rows.where("id > 6"), "none": rows.where("false")})
    assert {r.output: r.row_count for r in log.collect()} == {"all": 10, "some": 3, "none": 0}
    assert write_observed(rows, scratch + "/more", top=F.max("id")) == {"top": 9}
