"""Column helpers: T-SQL value semantics, collation keys, seeded values, documents."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.functions import json_doc, seeded, text, tsql
from tablewright.functions.json_text import fragments_at, paths_of


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_integer_division_truncates_toward_zero(spark):
    rows = [(7, 2), (-7, 2), (7, -2), (5, 0), (None, 3), (3, None)]
    got = one(spark, tsql.int_div("a", "b"), "a int, b int", rows)
    assert got == [3, -3, -3, None, None, None]


def test_integer_mean_truncates(spark):
    got = one(spark, tsql.integer_mean_truncated("s", "n"), "s long, n long", [(3, 2), (-3, 2), (5, 0)])
    assert got == [1, -1, None]


def test_exact_mean_truncates_without_rounding_carry(spark):
    # 2/3 and a value whose seventh decimal would round the sixth up.
    rows = [(Decimal("2.0000"), 3), (Decimal("1.2345679"), 1), (Decimal("-2.0000"), 3), (Decimal("1"), 0)]
    got = one(spark, tsql.exact_mean_truncated("s", "n", 6), "s decimal(28,7), n long", rows)
    assert got == [Decimal("0.666666"), Decimal("1.234567"), Decimal("-0.666666"), None]


def test_concat_skips_null_and_plus_propagates(spark):
    df = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    rows = df.select(tsql.concat_skip_nulls("x", "y"), tsql.concat_propagate("x", "y")).collect()
    assert [tuple(r) for r in rows] == [("a", None), ("ab", "ab")]


def test_replicate_and_char_guards(spark):
    got = one(spark, tsql.replicate(F.lit("ab"), "n"), "n int", [(3,), (0,), (-1,)])
    assert got == ["ababab", "", None]
    got = one(spark, tsql.char_code("c"), "c int", [(9,), (65,), (300,), (-1,)])
    assert got == ["\t", "A", None, None]


def test_format_n2_rounds_half_away_from_zero(spark):
    got = one(spark, tsql.format_n2("x"), "x decimal(12,3)", [(Decimal("1234.565"),), (Decimal("84250"),), (None,)])
    assert got == ["1,234.57", "84,250.00", None]


def test_choose_is_null_out_of_range(spark):
    got = one(spark, tsql.choose("i", F.lit("a"), F.lit("b")), "i int", [(1,), (2,), (0,), (3,), (-1,)])
    assert got == ["a", "b", None, None, None]


def test_round_to_second_and_iso_time_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("2024-03-10T02:30:00.5Z",), ("2025-02-10T00:22:42+02:00",), ("2025-02-10T00:22:42",), ("junk",)]
        got = one(spark, tsql.iso8601_to_utc_second("s"), "s string", rows)
        assert got == [
            dt.datetime(2024, 3, 10, 2, 30, 1),
            dt.datetime(2025, 2, 9, 22, 22, 42),
            dt.datetime(2025, 2, 10, 0, 22, 42),
            None,
        ]
        ts = one(spark, tsql.round_to_second(F.col("s").cast("timestamp_ntz")), "s string",
                 [("2024-03-10 02:30:00.499999",), ("1969-12-31 23:59:59.5",)])
        assert ts == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(1970, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_collation_key_ignores_case_and_trailing_spaces_only(spark):
    rows = [("Engineering",), ("ENGINEERING  ",), (" engineering",), ("Éngineering",), (None,)]
    got = one(spark, text.ci_key("d") == F.lit("engineering"), "d string", rows)
    assert got == [True, True, False, False, None]


def test_xml_escaping(spark):
    got = one(spark, text.xml_attr("A", "v"), "v string", [('a&b<c>"d',), (None,)])
    assert got == [' A="a&amp;b&lt;c&gt;&quot;d"', ""]


def test_seeded_values_do_not_depend_on_partitioning(spark):
    base = spark.range(1000)
    one_part = base.coalesce(1).select("id", seeded.seeded_guid(7, "g", "id").alias("g"),
                                       seeded.seeded_int(7, "i", "id", 10).alias("i"))
    many = base.repartition(13).select("id", seeded.seeded_guid(7, "g", "id").alias("g"),
                                       seeded.seeded_int(7, "i", "id", 10).alias("i"))
    assert sorted(one_part.collect()) == sorted(many.collect())
    guids = [r.g for r in one_part.collect()]
    assert len(set(guids)) == 1000
    assert all(len(g) == 36 and g == g.upper() and g.count("-") == 4 for g in guids)
    other = base.select(seeded.seeded_guid(8, "g", "id").alias("g")).collect()
    assert set(guids).isdisjoint({r.g for r in other})


def test_strict_json_object(spark):
    rows = [
        ('{"a": 1}',), ('  {"a": 1}\n',), ('{"a": 1} junk',), ('{"a": 1}]',), ('{"a": ',), ("[1, 2]",),
        ('"text"',), ("{}{}",), (None,), ('{"a": 1}, {"b": 2}',),
    ]
    parsed = json_doc.with_document(spark.createDataFrame(rows, "j string").coalesce(1), "j", "v")
    got = [r.ok for r in parsed.select(F.col("v").isNotNull().alias("ok")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, False]


def test_json_scalars_and_maps(spark):
    doc = '{"s": "x\\u00e9\\"", "n": 800, "b": true, "o": {"k": 1}, "a": [1], "z": null, "specs": {"p": 2, "q": {}}}'
    df = json_doc.with_document(spark.createDataFrame([(doc,)], "j string"), "j", "v")
    r = df.select(
        *[json_doc.scalar_text("v", f"$.{k}").alias(k) for k in ["s", "n", "b", "o", "a", "z", "missing"]],
        json_doc.object_text_map("v", "$.specs").alias("m"),
    ).first()
    assert (r.s, r.n, r.b, r.o, r.a, r.z, r.missing) == ('xé"', "800", "true", None, None, None, None)
    assert r.m == {"p": "2", "q": None}


def test_json_numbers_keep_their_spelling_and_keys_may_repeat(spark):
    big = '{"t": "' + 'x\\" 12 ' * 40_000 + '", "n": 7.10}'
    cases = {
        '{"n": 1.50}': "1.50", '{"n":13.0}': "13.0", '{"n": [1], "n": 1e3}': "1e3", '{"n" : -0 }': "-0",
        '{"n": 01}': None, '{"n": 1.}': None, '{"n": -}': None, '{"n": 1, 2: 3}': None, '{"n": 1 2}': None,
        '{"a": "-5 \\\\", "n": "1.0"}': "1.0", big: "7.10",
    }
    df = spark.createDataFrame([(d,) for d in cases], "j string")
    got = {r.j: r.n for r in json_doc.with_document(df, "j", "v").select("j", json_doc.scalar_text("v", "$.n").alias("n")).collect()}
    assert got == cases


def test_json_fragments_stand_in_the_document():
    doc = ' {"s": { "b": 1.50,  "x\\u0041": [2, 1e3]} , "users": [{"roles": [ "a" ]}, 7, {"roles": "[x]"}, {"roles": {}}]}'
    assert fragments_at(doc, ["s"]) == ['{ "b": 1.50,  "x\\u0041": [2, 1e3]}']
    assert fragments_at(doc, ["s", "xA"]) == ["[2, 1e3]"]
    assert fragments_at(doc, ["s", "b"]) == fragments_at(doc, ["missing"]) == [None]
    assert fragments_at(doc, ["users", "*", "roles"]) == ['[ "a" ]', None, None, "{}"]
    assert fragments_at('{"users": {}}', ["users", "*", "roles"]) == []


def test_json_paths_count_every_value():
    found = paths_of('{"a": [1, 2.5, "3", null], "b.c": {}, "d": [[true]], "e": ' + "9" * 5000 + "}")
    assert found == {
        ("$.a", "array"): 1, ("$.a[*]", "number"): 2, ("$.a[*]", "string"): 1, ("$.a[*]", "null"): 1,
        ("$.b.c", "object"): 1, ("$.d", "array"): 1, ("$.d[*]", "array"): 1, ("$.d[*][*]", "boolean"): 1,
        ("$.e", "number"): 1,
    }


def test_quoted_names_reach_columns(spark):
    name = "c[o]l`1/x.y"
    df = spark.createDataFrame([(1,)], "a int").withColumnRenamed("a", name)
    assert df.select(F.col(text.quoted(name))).first()[0] == 1
