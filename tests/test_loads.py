"""Loads into catalog tables, read the way any other user of the tables reads them.  All rows are made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablewright.plans import dummy, long_texts
from tablewright.sources.loads import append_rows, create_table, replace_rows

NOW = dt.datetime(2025, 1, 1, 10, 30)


@pytest.fixture()
def space():
    return f"loads_{uuid.uuid4().hex}"


def rows_of(spark, table):
    """Rows as a second session sees them."""
    return sorted(map(tuple, spark.newSession().sql(f"SELECT * FROM {table}").collect()), key=repr)


def failing(rows):
    """Rows of which the last cannot be computed, so that writing them stops half-way."""
    return rows.withColumn("id", F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")))


def test_left_out_columns_get_their_default_and_null_stays(spark, space):
    table = f"{space}.t"
    assert create_table(spark, table, "id bigint, name string DEFAULT 'none', n int, made timestamp_ntz DEFAULT localtimestamp()")
    append_rows(spark.createDataFrame([(2, 1)], "n int, id int"), table)
    append_rows(spark.createDataFrame([(2, None, None)], "id long, name string, made timestamp_ntz"), table)
    assert not create_table(spark, table, "other int")
    got = rows_of(spark, table)
    assert [r[:3] for r in got] == [(1, "none", 2), (2, None, None)]
    assert got[0][3] is not None and got[1][3] is None
    with pytest.raises(ValueError, match="other"):
        append_rows(spark.createDataFrame([(3,)], "other int"), table)


def test_stopped_loads_leave_the_table_as_it_was(spark, space):
    table = f"{space}.t"
    create_table(spark, table, "id bigint DEFAULT 7, name string")
    append_rows(spark.createDataFrame([(1, "a")], "id long, name string"), table)
    before = rows_of(spark, table)
    for change in (append_rows, replace_rows):
        with pytest.raises(Exception, match="stopped"):
            change(failing(spark.range(10)), table)
        assert rows_of(spark, table) == before
    replace_rows(spark.table(table).select(F.upper("name").alias("name")), table)
    assert rows_of(spark, table) == [(7, "A")]


def test_archive_seed_and_archive_again(spark, space, scratch):
    """One table, changed by several jobs: each sees the rows of those before it."""
    docs = spark.createDataFrame([(7, "{b}", NOW), (5, "", NOW), (9, None, NOW), (8, "{a}", NOW - dt.timedelta(1)),
                                  (8, "{a}", NOW - dt.timedelta(1))], "doc_id long, body string, received_at timestamp_ntz")
    table = f"{space}.long_texts"
    first = long_texts.archive_documents(spark, docs, table, f"{scratch}/1", NOW).orderBy("id").collect()
    want = [(1, 8, "{a}"), (2, 8, "{a}"), (3, 5, ""), (4, 7, "{b}")]
    assert [tuple(r) for r in first] == [(i, f"Document {d}", body, NOW) for i, d, body in want]
    assert spark.read.parquet(f"{scratch}/1/quarantine").count() == 1
    assert long_texts.ensure_seeded(spark, table).count() == 4
    again = long_texts.archive_documents(spark, docs, table, f"{scratch}/2").collect()
    assert sorted(r.id for r in again) == [5, 6, 7, 8]
    assert len({r.created_date for r in again}) == 1 and again[0].created_date.microsecond == 0
    assert len(rows_of(spark, table)) == 8


def test_an_empty_table_is_seeded_once(spark, space):
    table = f"{space}.long_texts"
    seeded = long_texts.ensure_seeded(spark, table, NOW).orderBy("id").collect()
    assert [(r.id, r.label, r.created_date) for r in seeded] == [(1, "short", NOW), (2, "medium", NOW), (3, "large", NOW)]
    assert long_texts.ensure_seeded(spark, table).count() == len(rows_of(spark, table)) == 3


def test_top_up_continues_ids_and_reruns_add_nothing(spark, space):
    table = f"{space}.dummy_rows"
    create_table(spark, table, dummy.DUMMY_SCHEMA)
    append_rows(spark.createDataFrame([(4, "x"), (4, "x"), (9, "y")], "id long, name string"), table)
    added = dummy.top_up(spark, table, 10)
    assert sorted(r.id for r in added.collect()) == list(range(10, 17))
    assert dummy.top_up(spark, table, 10).count() == 0
    assert len(rows_of(spark, table)) == 10
