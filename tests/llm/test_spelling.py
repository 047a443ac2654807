"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
import string

from starmart.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, least_length=7, ratio=10):
    counts = {w: n for w, n in counts.items() if w and len(w) >= least_length and n >= 2}
    form, around = {}, {w: [v for v in counts if near(v, w)] for w in counts}
    for word, words in around.items():
        best = min(words, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(around[word]), counts.get(form[word])))
    return sorted(rows, key=str)


def grouped(spark, counts, **options):
    rows = [(w, n, "own") for w, n in counts.items()]
    runs = spark.createDataFrame(rows, "word string, times int, form string").selectExpr("word", "form", "explode(sequence(1, times))")
    return sorted(map(tuple, spelling.variant_groups(runs, **options).collect()), key=str)


def test_edits_at_every_place(spark):
    draw = random.Random(3)
    counts = {}
    for length in (7, 8, 10, 11, 12, 17, 18, 27, 40):
        base = "".join(draw.choice("abcé") for _ in range(length))
        counts[base] = 2000
        for at in range(length):
            for edited in (base[:at] + base[at + 1 :], base[:at] + "x" + base[at:], base[:at] + draw.choice("abx") + base[at + 1 :]):
                counts.setdefault(edited, draw.choice([1, 2, 5, 200, 201]))
    assert grouped(spark, counts) == expected(counts)


def test_repeated_letters_chains_and_ties(spark):
    counts = {"a" * n: n for n in range(5, 60)}
    counts |= {"chainone": 2, "chainonx": 20, "chainoxx": 200, "chaixoxx": 2000, "chaixyxx": 1}
    counts |= {"tiedword": 3, "tiedwora": 40, "tiedworb": 40, "tiedwor": 39, None: 4, "": 9, "short": 50}
    assert grouped(spark, counts) == expected(counts)


def test_other_limits(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choice("ab") for _ in range(draw.randint(2, 6))): draw.randint(1, 90) for _ in range(80)}
    assert grouped(spark, counts, least_length=3, ratio=3) == expected(counts, 3, 3)


def test_very_long_words(spark):
    long = "".join(random.Random(1).choices(string.ascii_lowercase, k=30_000))
    rows = grouped(spark, {long: 30, long[:20_000] + long[20_001:]: 3, long[1:]: 2})
    assert [(n, n_near, form_n) for *_, n, n_near, form_n in sorted(rows, key=lambda r: r[3])] == [(2, 1, 30), (3, 1, 30), (30, 2, None)]


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Éclairs, HOUSEHOLD-goods x1 abcdefg2abcdef"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, spelling.word_runs(docs).collect())) == [(1, "abcdefg"), (1, "household"), (1, "Éclairs")]


def test_no_words(spark):
    assert grouped(spark, {"onlyword": 1}) == []
    assert spelling.variant_groups(spark.createDataFrame([], "word string")).collect() == []
