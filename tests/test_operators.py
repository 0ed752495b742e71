"""Operators checked against brute-force Python on small rows built here.

The rows below are made up for the tests; they include NULLs, exact repeats,
conflicting versions, hot keys and awkward text.
"""

import datetime as dt
import glob
import itertools
import os
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.checks import RuleViolationError
from tablewright.operators.current import latest_versions
from tablewright.operators.numbering import number_rows
from tablewright.plans import dummy, long_texts, messages, wide
from tablewright.sources.tables import load
from tablewright.streaming.keyed_upsert import run_keyed_upsert
from tablewright.streaming.message_summary import run_until_caught_up

T0 = dt.datetime(2025, 1, 1)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def brute_latest(rows, key_idx, time_idx, tie_idx=None):
    by_key = defaultdict(set)
    for r in rows:
        if r[key_idx] is not None:
            by_key[r[key_idx]].add(r)
    kept = set()
    for versions in by_key.values():
        order = (lambda r: (r[time_idx], r[tie_idx])) if tie_idx is not None else (lambda r: r[time_idx])
        top = max(order(r) for r in versions)
        cands = {r for r in versions if order(r) == top}
        if len(cands) == 1:
            kept |= cands
    return kept


def test_latest_versions_matches_brute_force(spark):
    rows = [
        (1, "a", t(0), 1), (1, "a", t(0), 1), (1, "b", t(5), 2),          # re-sent later
        (2, "a", t(1), 1), (2, "b", t(1), 1),                               # conflict at the latest time
        (3, "a", t(2), 1), (3, "b", t(2), 2),                               # tie broken by batch
        (4, None, t(3), 1), (4, None, t(3), 1),                             # repeats with NULL
        (None, "x", t(4), 1),                                               # NULL key
    ]
    rows += [(9, f"v{i % 3}", t(i % 7), i % 2) for i in range(3000)]      # one hot key
    df = spark.createDataFrame(rows, "id long, v string, ts timestamp_ntz, b long")
    split = latest_versions(df, "id", "ts", "b")
    got = {tuple(r) for r in split.kept.collect()}
    assert got == brute_latest(rows, 0, 2, 3)
    assert {r.id for r in split.conflicts.collect()} == {2} | ({9} if 9 not in {r[0] for r in got} else set())


def test_number_rows_is_gap_free_and_ordered(spark, small_dir):
    df = load(spark, small_dir, "wide_rows")
    expected = sorted(
        (tuple(r) for r in df.collect()),
        key=lambda r: tuple((v is not None, v) for v in (r[0], r[12], r[11], r[1], r[3])),
    )
    for parts in (1, 3, 7):
        out = number_rows(df, wide.full_row_order(), partitions=parts).orderBy("row_number").collect()
        assert [r.row_number for r in out] == list(range(1, len(expected) + 1))
        keys = [tuple((v is not None, v) for v in (r.row_id, r.loaded_at, r.batch_id, r.column1, r.column3)) for r in out]
        assert keys == sorted(keys)
        assert Counter(tuple(r)[1:] for r in out) == Counter(expected)


def test_cross_product_top_matches_brute_force(spark):
    for n in (1, 5, 12):
        ids = [(i // 2,) for i in range(n)]
        df = spark.createDataFrame(ids, "id long")
        got = [(r.position, r.a_id, r.b_id, r.c_id) for r in dummy.cross_product_top(df).orderBy("position").collect()]
        keys = sorted(i[0] for i in ids)
        want = [(p + 1, *trip) for p, trip in enumerate(itertools.islice(itertools.product(keys, keys, keys), 1000))]
        assert got == want


def test_sequence_gaps_match_brute_force(spark, odd_dir):
    rows = [(1, s) for s in (1, 2, 5, 6, 9)] + [(2, s) for s in (3, 3, 4)] + [(3, 1)] + [(4, s) for s in range(1, 50, 7)]
    df = spark.createDataFrame([(r, s, T0, 0, None, "m") for r, s in rows],
                               "run_id long, seq long, logged_at timestamp_ntz, severity int, code int, message string")
    for frame in (df, load(spark, odd_dir, "message_log")):
        present = defaultdict(set)
        for r in frame.select("run_id", "seq").collect():
            if r.seq is not None and r.seq >= 1:
                present[r.run_id].add(r.seq)
        want = set()
        for run, seqs in present.items():
            missing = [s for s in range(1, max(seqs) + 1) if s not in seqs]
            for _, grp in itertools.groupby(enumerate(missing), key=lambda p: p[1] - p[0]):
                g = [s for _, s in grp]
                want.add((run, g[0], g[-1], g[-1] - g[0] + 1))
        got = {tuple(r) for r in messages.sequence_gaps(frame).collect()}
        assert got == want


def brute_publish(rows):
    limits = {2: 50, 7: 100, 10: 255}
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r[11]].append(r)
    published_keys, log = set(), []
    for batch in sorted(by_batch):
        batch_rows = by_batch[batch]
        counts = Counter(r[0] for r in batch_rows)
        faulty = 0
        for r in batch_rows:
            bad = r[0] is None or counts[r[0]] > 1 or r[0] in published_keys
            bad = bad or any(r[i] is not None and len(r[i]) > n for i, n in limits.items())
            faulty += bad
        if faulty == 0:
            published_keys |= {r[0] for r in batch_rows}
        log.append((batch, len(batch_rows), faulty, faulty == 0))
    return log


def test_batch_publishing_matches_brute_force(spark, odd_dir, scratch):
    df = load(spark, odd_dir, "wide_rows")
    got = sorted(tuple(r) for r in wide.publish_batches(spark, df, scratch).collect())
    assert got == brute_publish([tuple(r) for r in df.collect()])


def test_batches_are_decided_in_a_fixed_number_of_passes(spark, odd_dir, scratch):
    """Every batch shares a key with the next one, so every other batch is published."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in load(spark, odd_dir, "wide_rows").schema
               if f.name not in ("row_id", "batch_id")]
    passes = {}
    for batches in (4, 40):
        rows = spark.range(batches).select(F.explode(F.array("id", F.col("id") + 1)).alias("row_id"), *columns, F.col("id").alias("batch_id"))
        spark.sparkContext.setJobGroup(f"{scratch}/{batches}", "publish")
        got = sorted(tuple(r) for r in wide.publish_batches(spark, rows, f"{scratch}/{batches}").collect())
        passes[batches] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}/{batches}"))
        assert got == [(b, 2, b % 2, b % 2 == 0) for b in range(batches)]
        assert spark.read.parquet(f"{scratch}/{batches}/published").count() == batches
    assert passes[40] <= passes[4] + 4


def test_latest_versions_are_not_sent_to_the_driver(spark):
    rows = spark.range(50_000).select("id", F.lit(T0).cast("timestamp_ntz").alias("ts"))
    kept = latest_versions(rows, "id", "ts").kept
    kept.collect()
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_text_round_trip_keeps_every_character(spark, scratch):
    # Made-up awkward values for the test.
    awkward = ["", None, " lead and trail ", "a\r\nb\nc\td", "non-ASCII: 日本語 ✓ café", "x" * 70000, '"quoted", comma',
               "␀NULL", "␀NULL␀", "␀", "\\back\\slash"]
    rows = [(i, label, textv, t(i)) for i, (label, textv) in enumerate(itertools.product(["", None, "␀NULL␀"], awkward))]
    rows += rows[:3]
    df = spark.createDataFrame(rows, long_texts.LONG_TEXT_SCHEMA)
    result = {r.format: (r.rows_written, r.rows_matching) for r in long_texts.roundtrip(spark, df, scratch).collect()}
    assert result == {f: (len(rows), len(rows)) for f in ("csv", "jsonl", "parquet")}


def test_literal_folder_names(spark, scratch, small_dir):
    df = load(spark, small_dir, "long_texts")
    out = long_texts.write_and_read_literal(spark, df, scratch, long_texts.LITERAL_FOLDERS)
    assert {r.folder: r.rows_read for r in out.collect()} == {f: df.count() for f in long_texts.LITERAL_FOLDERS}


def test_message_stream_survives_restart(spark, scratch, odd_dir):
    log = load(spark, odd_dir, "message_log")
    parts = [log.where(F.pmod(F.xxhash64("run_id", "seq", "message"), F.lit(4)) == i) for i in range(4)]
    landing = f"{scratch}/landing"

    def arrive(index, part):
        # Each arrival is written apart and linked flat into the landing folder.
        part.write.parquet(f"{scratch}/arrivals/{index}")
        for j, f in enumerate(sorted(glob.glob(f"{scratch}/arrivals/{index}/*.parquet"))):
            os.makedirs(landing, exist_ok=True)
            os.link(f, f"{landing}/arrival-{index}-{j}.parquet")

    for i, part in enumerate(parts[:2]):
        arrive(i, part)
    kw = dict(checkpoint=f"{scratch}/ckpt", summary_path=f"{scratch}/summary", max_files_per_trigger=1,
              file_glob="arrival-*.parquet")
    run_until_caught_up(spark, landing, **kw)
    for i, part in enumerate(parts[2:] + [parts[0]], start=2):   # more arrivals, then a redelivery
        arrive(i, part)
    got = run_until_caught_up(spark, landing, **kw)
    again = run_until_caught_up(spark, landing, **kw)
    want = messages.message_run_summary(spark, odd_dir)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_keyed_stream_matches_batch_load(spark, scratch, odd_dir):
    rows = load(spark, odd_dir, "wide_rows")
    landing = f"{scratch}/landing"
    for i in range(3):
        rows.where(F.pmod(F.coalesce(F.col("row_id"), F.lit(0)) + i, F.lit(3)) == 0).write.parquet(f"{landing}/p{i}")
    for i, f in enumerate(sorted(glob.glob(f"{landing}/p*/*.parquet"))):
        os.link(f, f"{landing}/arrival-{i}.parquet")
    args = (spark, landing, wide.WIDE_SCHEMA, "row_id", "loaded_at", f"{scratch}/out", f"{scratch}/ckpt")
    run_keyed_upsert(*args, max_files_per_trigger=1, file_glob="arrival-*.parquet")
    got = run_keyed_upsert(*args, max_files_per_trigger=1, file_glob="arrival-*.parquet")
    want = latest_versions(rows, "row_id", "loaded_at").kept
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_rule_check_fails_after_writing(spark, scratch, odd_dir):
    with pytest.raises(RuleViolationError):
        wide.check_wide_rules(spark, load(spark, odd_dir, "wide_rows"), f"{scratch}/violations")
    assert spark.read.parquet(f"{scratch}/violations").count() > 0
    assert spark.read.parquet(f"{scratch}/violations_outcome").first().outcome == "failed"


def test_rule_check_passes_with_warnings_only(spark, scratch, small_dir):
    warned = load(spark, small_dir, "wide_rows").where("row_id is not null and length(column2) <= 50").limit(3).withColumns(
        {"column1": F.lit(-1), "column10": F.lit("short")})
    found = wide.check_wide_rules(spark, warned, f"{scratch}/violations")
    assert found.where("code = 50004").count() == 3
    assert spark.read.parquet(f"{scratch}/violations_outcome").first().outcome == "succeeded"


def test_strict_division_fails_on_zero(spark):
    df = spark.createDataFrame([(1, 1, 5, 0)], "row_id long, batch_id long, column8 int, column1 int")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        wide.checked_division(df, strict=True).collect()
    ok = spark.createDataFrame([(1, 1, -7, 2)], "row_id long, batch_id long, column8 int, column1 int")
    assert wide.checked_division(ok, strict=True).first().quotient == -3


def test_profile_estimate_within_five_percent(spark, small_dir):
    df = load(spark, small_dir, "wide_rows")
    est = {r.column_name: (r.null_count, r.approx_distinct) for r in wide.column_profile_approx(df).collect()}
    pdf = df.toPandas()
    for c in df.columns:
        exact = pdf[c].dropna().nunique()
        assert est[c][0] == int(pdf[c].isna().sum())
        assert abs(est[c][1] - exact) <= 0.05 * exact, c


def test_plan_keeps_aggregates_on_hash_path(spark, small_dir):
    df = latest_versions(load(spark, small_dir, "staff"), "id", "loaded_at", "batch_id").kept
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_numbering_never_gathers_the_rows(spark, small_dir):
    out = number_rows(load(spark, small_dir, "wide_rows"), wide.full_row_order(), partitions=4)
    held = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) == 4 and max(held) < sum(held) / 2
    assert pd.Series([r.row_number for r in out.collect()]).is_unique


def test_numbering_spreads_a_value_held_by_many_rows(spark):
    rows = spark.range(4000).select(F.lit(7).alias("k"), (F.col("id") % 2).alias("v"))
    out = number_rows(rows, [F.col("k").asc()], partitions=4)
    assert sorted(r.row_number for r in out.collect()) == list(range(1, 4001))
    per_part = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1


def test_external_declaration_reads_files_and_drops_without_deleting(spark, small_dir):
    from tablewright.sources.tables import table_path

    name = "wide_rows_declared_for_test"
    declared = wide.declare_external_table(spark, name, wide.WIDE_SCHEMA, table_path(small_dir, "wide_rows"))
    assert declared.count() == load(spark, small_dir, "wide_rows").count()
    wide.drop_declaration(spark, name)
    assert not spark.catalog.tableExists(name)
    for wrong in ("column8 bigint", "column3 decimal(12,3)"):
        with pytest.raises(TypeError):
            wide.declare_external_table(spark, name, wrong, table_path(small_dir, "wide_rows"))
    assert os.path.exists(table_path(small_dir, "wide_rows"))
