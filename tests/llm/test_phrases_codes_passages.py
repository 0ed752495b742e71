"""Phrase mining, vector codes and passage removal against brute-force versions.  All texts are made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import codes, passages, phrases, skew

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EXTRA = ", words int, n long, key string, start int, hash long"


@pytest.fixture(scope="module")
def texts():
    """Texts of few words, with shared and repeated passages, copies and odd rows."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcé", k=rnd.randint(1, 4))) for _ in range(60)]

    def prose(n):
        return "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))

    common = prose(45)
    found = [prose(80) + common + prose(rnd.randint(0, 60)) for _ in range(12)]
    found += [found[3], found[3][7:], found[5].replace(" ", "\n"), common * 3, None, "", " \n\t ", "One", "of of " * 300, "x" * 5000,
              "A b\x1cc d", prose(30) + found[2][50:400]]
    return found


def with_odd_rows(rows):
    """Extra columns of clashing names, a repeated row, a repeated id and a missing id."""
    full = [(i, t, lang, 1, 2, "k", 3, 4) for i, t, lang in rows]
    return full + [full[4], (4, "another text", None, *[None] * 5), (None, rows[2][1], "en", *[None] * 5)]


def test_known_passages_match_all_windows(spark, texts):
    rows = with_odd_rows([(i, t, "en") for i, t in enumerate(texts)])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string" + EXTRA)
    width = 20
    split = [(math.inf if r[0] is None else r[0], WORD.findall(r[1] or "")) for r in rows]
    first = {}
    for i, words in sorted(split):
        for at in range(len(words) - width + 1):
            first.setdefault(tuple(words[at: at + width]), i)
    expected = collections.Counter()
    for i, words in split:
        gone = set()
        for at in range(len(words) - width + 1):
            if first[tuple(words[at: at + width])] < i:
                gone.update(range(at, at + width))
        expected[None if i == math.inf else i, len(words), len(gone),
                 " ".join(w for at, w in enumerate(words) if at not in gone)] += 1
    found = passages.remove_known_passages(docs, min_words=width).withColumn("gone", passages.words_removed("spans"))
    assert collections.Counter((r.doc_id, r.n_words, r.gone, r.text) for r in found.collect()) == expected
    assert sum(n for (_, _, gone, _), n in expected.items() if gone) > 5
    assert passages.remove_known_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("every", [1, 2, 40])
def test_collocations_match_full_counts(spark, texts, every):
    """Whatever the sample proposes, the result is that of counting every phrase."""
    rows = with_odd_rows([(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string" + EXTRA)
    at_least, top = 4, 30
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for row in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in row[1] or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[row[2] or "und"] += len(words)
            for size in range(1, 6):
                counts[row[2] or "und"].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if n >= at_least}
        explained = {p[a:b] for p, n in frequent.items() for a in range(len(p)) for b in range(a + 2, len(p) + 1)
                     if b - a < len(p) and n >= frequent[p[a:b]]}
        scored = []
        for phrase in frequent.keys() - explained:
            if len(phrase) > 1:
                score, cut = min((1000 * frequent[phrase] * totals[lang] // (frequent[phrase[:k]] * frequent[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                scored.append((-score, -frequent[phrase], " ".join(phrase).encode(), frequent[phrase[:cut]], frequent[phrase[cut:]]))
        expected += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    found = phrases.find_collocations(docs, min_count=at_least, top=top, every=every).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert len(expected) > top


def test_collocations_of_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([(None, None), ("en", ""), (None, " .\n")], "lang string, text string")
    assert phrases.find_collocations(docs, min_count=1).collect() == []
    assert phrases.find_collocations(docs.limit(0), min_count=1).collect() == []


def test_scores_beyond_64_bits(spark):
    """The product of three counts leaves 64 bits; the quotient does not."""
    a, n, l, r = 3 * 10**12, 9 * 10**12, 4 * 10**12, 5 * 10**12
    row = spark.range(1).select(phrases.association(*[F.lit(x) for x in (a, n, l, r)]).alias("score")).first()
    assert row.score == 1000 * a * n // (l * r)


def test_nearest_entries_match_full_search():
    rnd = np.random.default_rng(2)
    for spread in (2, 300):
        entries = rnd.integers(-spread, spread, (40, 4))
        entries[7] = entries[3]
        parts = rnd.integers(-spread * 2, spread * 2, (500, 4))
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, best = codes.nearest_entries(parts, entries)
        assert np.array_equal(found, distances.argmin(axis=1)) and np.array_equal(best, distances.min(axis=1))


def test_vector_codes_match_plain_clustering(spark):
    rnd = random.Random(9)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(8)], rnd.choice([1, 2, None])) for i in range(300)]
    odd = [(900, None, 1), (901, [1.0] * 7 + [None], 1), (902, [math.nan] * 8, 1), (903, [math.inf] + [0.0] * 7, 2),
           (904, [1.0] * 3, 1), (905, [], None), (906, [1e30] * 8, 2), (907, [0.0] * 8, 5)]
    kept = rows + [odd[-1], rows[5]]
    schema = "vec_id long, embedding array<double>, label int, code string, error long, vectors int"
    vectors = spark.createDataFrame([(*r, "c", 1, 2) for r in rows + odd + [rows[5]]], schema)
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in kept}
    ids = [r[0] for r in sorted(kept)]
    books = [[whole[i][p * 2: p * 2 + 2] for i in ids[:16]] for p in range(4)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), i) for i, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            groups = collections.defaultdict(list)
            for i in ids:
                groups[nearest(book, whole[i][p * 2: p * 2 + 2])[1]].append(whole[i][p * 2: p * 2 + 2])
            for entry, members in groups.items():
                book[entry] = [sum(m[c] for m in members) // len(members) for c in range(2)]
    trained = codes.train_codebooks(vectors, parts=4, size=16)
    assert trained.tolist() == books
    expected, by_label = [], collections.Counter()
    for i, _, label in kept:
        pairs = [nearest(books[p], whole[i][p * 2: p * 2 + 2]) for p in range(4)]
        expected.append((i, [p[1] for p in pairs], sum(p[0] for p in pairs), label))
        by_label[label] += expected[-1][2]
    found = codes.encode_vectors(vectors, trained).collect()
    assert sorted(map(tuple, found)) == sorted((i, code, error, by_label[label]) for i, code, error, label in expected)
    nothing = vectors.limit(0)
    assert codes.encode_vectors(nothing, codes.train_codebooks(nothing)).count() == 0


def test_lookup_joins_frequent_and_rare_keys_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(3000)] + [(i, i) for i in range(2, 60)] + [(99, 0)], "k long, v long")
    table = rows.where("k < 99").groupBy("k").agg(F.count("*").alias("uses"), F.max("v").alias("top"))
    assert sorted(map(tuple, skew.lookup(rows, table, ["k"], "uses").select("k", "v", "top").collect())) == sorted(
        [(1, i, 2999) for i in range(3000)] + [(i, i, i) for i in range(2, 60)])
