"""Corpus operators against brute-force versions and on odd rows.  All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import language, licence_texts, licences, lines, mixing, neardups, packing, pages, quality, repeats, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, key string, component int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Prose with near copies, exact copies, shared passages and odd rows."""
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 7))) for _ in range(400)]
    prose = lambda n: "\n".join(" ".join(rnd.choices(vocabulary, k=12)) for _ in range(n))
    base = [prose(8) for _ in range(25)]
    near = [b.replace(b.split()[5], "changed", 1) for b in base[:8]]
    passage = prose(7)
    shared = [f"{prose(3)}\n{passage}\n{prose(2)}" for _ in range(5)]
    odd = [None, "", " \n\t ", "one", "Two Words", "two words", "x" * 5000, "same " * 300]
    return base + near + base[:3] + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, 1, 7, "k", 2) for i, t in enumerate(texts)]
    rows += [rows[4], (4, "another text under a used id", None, "s1", None, None, None, None),
             (None, "a text without an id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(spark, texts, empty):
    plain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in neardups.near_duplicates(plain, width=3, percent=85).collect()}
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i: i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == [
        (len(s), label[i]) for i, s in enumerate(sets)]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert neardups.near_duplicates(empty).count() == 0


def test_near_duplicates_take_odd_rows(docs):
    found = neardups.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.component_id for r in found if r.doc_id is None} == {None}


def test_large_nodes_branch_and_stay_whole(spark, texts, monkeypatch):
    monkeypatch.setattr(neardups, "_NODE_ROWS", 2)
    monkeypatch.setattr(neardups, "_BLOCK_SHINGLES", 150)
    words = texts[0].split()
    copies = [(i, " ".join([*words[:i], f"edit{i}", *words[i + 1:]])) for i in range(12)]
    plain = spark.createDataFrame(copies, "doc_id long, text string")
    assert {r.component_id for r in neardups.near_duplicates(plain, width=3, depth=2).collect()} == {0}


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_repeated_strings_match_every_window(spark, texts, empty, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "_GROUP_PLACES", crowded)
    monkeypatch.setattr(repeats, "_SEGMENT", 900)
    plain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i: i + 200] for d in data for i in range(len(d) - 199))
    for r in repeats.remove_repeats(plain).collect():
        d = data[r.doc_id]
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i: i + 200]] > 1:
                gone[i: i + 200] = b"\1" * 200
        assert (r.n_bytes, r.n_removed, len(r.spans)) == (len(d), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]))
        assert r.kept_sha256 == hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()
    assert repeats.remove_repeats(empty).count() == 0


def test_equal_surroundings_are_compared_once(spark, texts, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "new_run_dir", lambda spark, job: f"{tmp_path}/{job}")
    passage = " ".join(texts[:4])
    rows = [(i, f"{i:03}" * 100 + passage + f"{i:03}" * 100) for i in range(40)]
    assert {r.n_removed >= len(passage.encode()) for r in repeats.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {True}
    # Only the anchors at the edges of the passage differ from text to text; those within wait on one comparison at most.
    compared = spark.read.parquet(f"{tmp_path}/repeats/marked").select(F.explode("marks").alias("m")).where("m.way > 0")
    assert compared.groupBy("m.gram", "m.again").count().where("again and count > 2").count() == 0
    assert compared.count() < 40 * len(passage.encode()) / 200


def test_repeated_strings_take_partitions_of_empty_texts(spark):
    rows = [(0, None), (1, ""), (2, ""), (3, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in found) == [(i, 0, 0) for i in range(4)]


def test_vectors_link_as_all_cosines_do(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_BLOCK_ROWS", 7)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    x = np.repeat(centres, 6, 0) + rng.standard_normal((72, 16)) * 0.2
    x[5] = x[3]
    rows = [(i, [float(a) for a in v]) for i, v in enumerate(x)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, []), (105, [1.0])]
    found = {r.vec_id: r for r in vectors.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [found[i].n_links for i in range(72)] == (near.sum(1) - 1).tolist()
    label = np.arange(72)
    for _ in range(72):
        label = np.where(near, label, 99).min(1)
    assert [found[i].component_id for i in range(72)] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_mix_reaches_targets_and_repeats_itself(docs, empty):
    def taken():
        return sorted(map(str, mixing.mix_sources(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken").collect()))

    assert taken() == taken()
    rows = mixing.mix_sources(docs).select("doc.source", "size", "target", "taken", "source_size").collect()
    total = sum(r.size for r in rows)
    for source, mine in {s: [r for r in rows if r.source == s] for s in {r.source for r in rows}}.items():
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= len(mine)
    assert all(r.taken <= 2 * r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    assert mixing.mix_sources(empty).count() == 0


def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    pieces = packing.token_pieces(docs, path, capacity=100).collect()
    want = collections.Counter(
        (r.doc_id, tuple(exact.encode(r.text or "", add_special_tokens=False).ids + [0])) for r in docs.collect())
    whole = collections.defaultdict(list)
    for p in pieces:
        assert p.length == 100 or p.piece == 0
        whole[p.doc_id, p.piece].append(np.frombuffer(p.ids, "<u4").tolist())
    single = [k for k, n in collections.Counter(i for i, _ in want.elements()).items() if n == 1]
    for (i, ids) in want:
        if i in single:
            assert sum((whole[i, k][0] for k in range(-(-len(ids) // 100))), []) == list(ids)
    placed = packing.pack_documents(docs, path, capacity=100).collect()
    sequences = collections.defaultdict(list)
    for p in placed:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        assert [a for a, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 100
    assert packing.pack_documents(empty, path).count() == 0


def test_added_tokens_in_texts_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        ours = packing.byte_tokenizer(f.read())
    for text in ("a<|endoftext|>b", "one <|endoftext|> two<|endoftext|>", "<|endoftext|", "plain é text"):
        assert ours.encode(text, allowed_special="all") == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_fill_plan_uses_exact_complements():
    counts = np.zeros(11, int)
    counts[[7, 3, 6, 2, 1]] = [4, 4, 5, 10, 2]
    plan = packing.fill_plan(counts, 10)
    used = collections.Counter(length for lengths, times in plan for length in lengths for _ in range(times))
    assert [used[i] for i in range(11)] == counts.tolist()
    assert ((7, 3), 4) in plan and all(sum(lengths) <= 10 for lengths, _ in plan)


def test_language_falls_back_to_ngrams(spark, docs, empty):
    rows = [("the house and the garden are here", "en"), ("das haus und der garten sind hier", "de")] * 20
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    asked = ["the garden", "der garten", "gardener", "undsinder", None, "", "12 !?"]
    found = [(r.lang_pred, r.score) for r in language.identify_language(
        spark.createDataFrame(list(enumerate(asked)), "i int, text string").coalesce(1), model).orderBy("doc.i").collect()]
    assert [f[0] for f in found] == ["en", "de", "en", "de", "und", "und", "und"]
    assert all(0 <= f[1] <= 1 for f in found)
    nothing = language.train_language_model(empty)
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_a_large_vocabulary_takes_little_memory(spark):
    words = spark.range(20_000).select(
        F.concat_ws(" ", *[F.translate(F.hex(F.xxhash64("id", F.lit(i))), "0123456789", "ghijklmnop") for i in range(10)]).alias("text"),
        F.when(F.col("id") % 2 == 0, "x").otherwise("y").alias("lang"))
    tracemalloc.start()
    try:
        model = language.train_language_model(words, docs_per_language=10_000, longest=2)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.words) == 200_000
    assert most < 30e6


def test_later_passages_go_and_the_first_stays(docs, texts, empty):
    found = lines.drop_repeated_lines(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc.doc_id: r for r in found if r.doc.doc_id != 4}
    shared = [i for i, t in enumerate(texts) if t and len(t.split("\n")) == 12]
    assert by_id[shared[0]].removed == []
    assert all(by_id[i].removed == list(range(3, 10)) for i in shared[1:])
    assert by_id[33].text == "" and by_id[0].text == texts[0]
    assert by_id[len(texts) - 8].text is None
    assert lines.drop_repeated_lines(empty).count() == 0


def first_passages(texts, width):
    """Words left when every window of ``width`` words stays only where it stands first, by comparing all windows."""
    seen, left = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        lost = set()
        here = {}
        for i in range(len(words) - width + 1):
            window = tuple(words[i: i + width])
            if window in seen or here.setdefault(window, i) <= i - width:
                lost.update(range(i, i + width))
        seen.update(here)
        left.append([w for i, w in enumerate(words) if i not in lost])
    return left


def test_passages_are_found_without_python_workers(spark, capsys):
    rnd = random.Random(9)
    # Few different words: many windows repeat, and long stretches have the same few word hashes.
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randrange(160))) for words in ("ab", "abc", "xyz", "pqrstu", "k") * 12]
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_words=12)
    found.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "InArrow" not in plan and "Python" not in plan
    left = {r.doc.doc_id: WORD.findall(r.text) for r in found.collect()}
    assert [left[i] for i in range(len(texts))] == first_passages(texts, 12)


def test_passages_go_wherever_they_begin_and_end(spark):
    rnd = random.Random(8)
    prose = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    lay = lambda words, width: "\n".join(" ".join(words[i: i + width]) for i in range(0, len(words), width))
    passage, long = prose(50), prose(400)
    edited = [f"edit{i}" if i % 60 == 7 else w for i, w in enumerate(long)]
    texts = [
        lay(prose(30) + passage + prose(30), 200), lay(prose(13) + passage + prose(20), 9), lay(passage[1:] + prose(40), 7),
        lay(long, 60), lay(edited, 60), " \n" + lay(prose(5) + passage, 11), "same " * 300, lay(long, 60), None, "",
    ]
    gone = first_passages(texts, 50)
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    left = {r.doc.doc_id: r.text for r in found}
    assert [WORD.findall(left[i] or "") for i in range(len(texts))] == gone
    assert len(gone[1]) == 33 and len(gone[4]) < 60 and len(gone[6]) == 50 and not gone[7]
    assert left[1].split("\n")[0] == texts[1].split("\n")[0] and left[8] is None


def test_a_large_group_of_near_copies_takes_few_jobs(spark):
    words = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join([*words[:100], f"own{i}", *words[100:]])) for i in range(600)]
    context = spark.sparkContext
    context.setJobGroup("near copies", "near copies")
    try:
        found = neardups.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {r.component_id for r in found} == {0}
    assert len(context.statusTracker().getJobIdsForGroup("near copies")) < 115


def test_few_pairs_are_lost_to_the_token_bound():
    rnd = np.random.default_rng(5)
    for similarity in (0.8, 0.85):
        shared = rnd.binomial(neardups.POSITIONS, similarity, 1_000_000)
        assert (shared < neardups.least_shared_tokens(similarity)).sum() <= 2


def test_licence_notices(spark, empty):
    mit = licence_texts.TEXTS["MIT"]
    commented = "\n".join(f"# {line}" for line in mit.strip().split("\n"))
    rows = [
        (1, "Some prose here.\nReleased under the MIT License.\n"
            "This work is licensed under the GNU General Public License, version 2."),
        (2, "The license to publish this work under a new name."), (3, None), (4, ""), (5, "licensed"),
        (6, "x = 1\n# SPDX-License-Identifier: GPL-3.0-only\ny = 2"),
        (7, "This file is released under the MIT License, see LICENSE."),
        (8, "Copyright (c) 2024 Acme Inc. All rights reserved."),
        (9, f"#!/bin/sh\n# Copyright Acme\n{commented}\nexit 0"),
        (10, "Released under\nthe BSD 3-Clause\nLicense"),
        (11, licence_texts.TEXTS["BSD-2-Clause"] + "\n" + licence_texts.TEXTS["BSD-3-Clause"]),
        (12, "prose " * 50_000 + mit.replace("publish, ", "") + "prose of the software " * 20_000),
        (13, licence_texts.GNU_HEADER.format(name="GNU General Public License", version="2")),
    ]
    found = licences.find_licences(spark.createDataFrame(rows + rows[:1], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in found) == [
        (1, 2, "MIT"), (1, 2, "MIT"), (1, 3, "GPL-2.0"), (1, 3, "GPL-2.0"), (6, 2, "GPL-3.0"), (7, 1, "MIT"),
        (8, 1, "all-rights-reserved"), (9, 3, "MIT"), (10, 1, "BSD-3-Clause"), (11, 2, "BSD-2-Clause"),
        (11, 18, "BSD-3-Clause"), (12, 2, "MIT"), (13, 2, "GPL-2.0")]
    assert licences.find_licences(empty).count() == 0


def test_licences_match_a_comparison_of_all_runs(spark):
    templates = {"A": ["a b c d e f g", "b c"], "B": ["a b c d x y", "c d c d c e 1.0"], "C": ["1 2 3"]}

    def plain(text):
        words = [w.rstrip(".") for w in re.findall(r"[\w.]+", text.lower()) if w.strip(".")]
        lines = [i for i, line in enumerate(text.split("\n"), 1) for w in re.findall(r"[\w.]+", line) if w.strip(".")]
        pairs, runs = list(zip(words, words[1:])), []
        for licence, theirs in ((k, t.split()) for k, texts in templates.items() for t in texts):
            theirs = list(zip(theirs, theirs[1:]))
            for i in range(len(pairs)):
                ours = set(pairs[i: i + len(theirs)])
                shared = len(ours & set(theirs))
                dice = 2 * shared / (len(ours) + len(set(theirs)))
                if pairs[i] in theirs and dice >= 0.8:
                    runs.append((-shared, -dice, licence, i, i + len(theirs)))
        kept = []
        for run in sorted(runs):
            if all(run[3] > k[4] or k[3] > run[4] for k in kept):
                kept.append(run)
        return [(lines[run[3]], run[2], round(-run[1], 9)) for run in kept]

    rnd = random.Random(8)
    texts = ["".join(rnd.choice("abcdefgxy") + rnd.choice([" ", " ", " ", "\n", ". "]) for _ in range(60)) for _ in range(60)]
    texts += ["q a b c d e f g a b c D, e f\ng", "a b c d x y a b c d e f g", "c d c d c e 1.0.", "1 2\n3", "1 2 4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = licences.find_licences(docs, templates).collect()
    expected = sorted((i, *notice) for i, text in enumerate(texts) for notice in plain(text))
    assert len(expected) > 20
    assert sorted((r.doc_id, r.line, r.licence, round(r.dice, 9)) for r in found) == expected


def test_text_statistics_match_a_plain_count(docs, empty):
    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        full = [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(inside)

    got = quality.text_statistics(docs).collect()
    assert sorted(tuple(r)[1:6] for r in got) == sorted(plain(r.text) for r in docs.collect())
    assert quality.text_statistics(empty).count() == 0


def test_quality_rules_are_learned(spark):
    good = [(i, f"word{i} " + " ".join(f"plain{i * j % 97} text{j}" for j in range(40))) for i in range(90)]
    bad = [(100 + i, " ".join(f"a{i * j}%%%" for j in range(70))) for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad if i % 10], "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in quality.judge_documents(docs, labels).collect()}
    assert judged == {i: i < 100 for i, _ in good + bad}
    none = quality.judge_documents(docs, labels.limit(0))
    # Without labels only the base rule speaks: document 100 repeats a single word.
    assert [r.doc_id for r in none.where("not kept").collect()] == [100]
    assert {r.doc_id: r.kept for r in quality.judge_documents(docs, labels, taught_rows=120).collect()} == judged


def test_page_text(spark):
    frame = "<div>Site name</div>{}<div>Imprint &amp; contact</div>"
    html = [
        "<head><title>x</title></head><body><nav><a>Menu</a></nav><article><h1>Head</h1><p>One <b>bold</b>\n &lt;word&gt;"
        "<span class='ad'>Buy</span><p>Two<div class='comments'><p>First!</p></div></article><footer>End</footer>",
        frame.format("<p>Only here"), frame.format("<p>Only there"), None, "", "<script>var a = '<p>';</script>",
    ]
    rows = [(i, f"https://h.example/{'a' if i else 'b'}/{i}", h) for i, h in enumerate(html)] + [(9, None, "<p>No address")]
    found = {r.page_id: r.text for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[0] == "Head\nOne bold <word>\nTwo"
    assert (found[3], found[4], found[5], found[9]) == ("", "", "", "No address")
    assert pages.main_text(pages.text_blocks(html[1]), pages.text_blocks(html[2])) == "Only here"


@pytest.mark.parametrize("html, text", [
    ('<form><article><p>A</p></article></form>', "A"),
    ('<div class="page with-sidebar"><article><p>A</p></article><div class="sidebar">s</div></div>', "A"),
    ('<article><h2 id="related-work">R</h2><p id="comment-on-method">C</p><div class="ad">x</div></article>', "R\nC"),
    ('<main>M</main><section id="comments"><article class="comment">c</article></section>', "M"),
    ('<p id="notice">A</p><p class="cookie-notice">b</p>a < b <a href="', "A\na < b"),
])
def test_only_marked_parts_are_hidden(html, text):
    assert pages.main_text(pages.text_blocks(html), []) == text


@pytest.mark.parametrize("part", ["<div><span></p></i>", "<b>", "<!--", "<a x='", "<li><b>x"])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    pages.text_blocks(part * (10**6 // len(part)))
    assert time.process_time() - start < 30


def test_long_white_space_is_tokenised():
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    text = "a" + " " * 1_200_000 + "b"
    assert packing.encoded(vocabulary, text) == packing.plain_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def test_fractions_and_raised_digits_are_no_letters():
    assert language.words_of("½ ² 3") == {}
    assert language.words_of("a½b A x1") == {"a": 2, "b": 1, "x": 1}


@pytest.mark.parametrize("ranges", ["1", "7"])
def test_page_frames_go_from_copies_and_at_range_edges(spark, ranges):
    frame = "<div>Site name</div><p>Story {}</p><div>Imprint</div>"
    rows = [(i, f"https://h.example/{i:02}", frame.format(i // 3)) for i in range(24)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.page_id: r.text for r in found} == {i: f"Story {i // 3}" for i in range(24)}


def test_articles_that_neighbouring_pages_share_are_teasers(spark):
    teaser, page = "<article><p>Most read</p><p>Ten tips</p></article>", "<main>{}<article><p>Story {}</p><p>Same end</p></article></main>"
    html = [page.format(teaser, 1), page.format(teaser, 2), page.format("", 3), page.format("", 3), teaser]
    hosts = ["a", "a", "b", "b", "c"]
    rows = [(i, f"https://{host}.example/{i}", h) for i, (host, h) in enumerate(zip(hosts, html))]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        0: "Story 1\nSame end", 1: "Story 2\nSame end", 2: "Story 3\nSame end", 3: "Story 3\nSame end", 4: "Most read\nTen tips"}


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, empty):
    import corpus_pipeline

    for table in (docs.select("doc_id", "text", "lang", "source", "n_chars"), empty):
        rows, columns = table, table.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "").checkpoint()
            assert rows.columns == columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, rows, "").where(F.col("length") > 2048).count() == 0
