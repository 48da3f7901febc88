"""Spelling variants against a comparison of all pairs of words."""

import random

import numpy as np

from schoolpulse.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def variants(counts, length, least, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= length and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return rows


def test_variants_match_all_pairs(spark):
    rng = random.Random(2)
    letters = "aabbcé×"
    counts = {"".join(rng.choices(letters, k=rng.randrange(1, 8))): rng.choice([1, 5, 6, 25, 130, 700]) for _ in range(900)}
    counts |= {"a" * 5000: 9, "a" * 5001: 45, "a" * 5002: 3}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), least_length=4)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == variants(counts, 4, 5, 5)
    assert any(r[1] and r[2] != r[1] for r in rows), "no chain of forms in this sample"


def test_neighbourhood_is_full_and_free_of_repeats():
    words = ["aabac", "zzzzz", "abcde"]
    found = {n: set() for n in range(3)}
    total = 0
    for rows, keys in spelling.neighbourhood(words):
        total += len(rows)
        for n, key in zip(rows.tolist(), keys.tolist()):
            found[n].add(key)
    k = spelling.SYMBOLS
    assert sum(map(len, found.values())) == total
    assert len(found[2]) == 1 + 5 * (k - 1) + 6 * k - 5 + len({w for w in _shorter(spelling._symbols(["abcde"])[0])})
    for other in ["aaba", "aabacc", "aabxc", "xaabac", "aabac"]:
        assert spelling.reduced([other])[0] in found[0]


def _shorter(symbols: np.ndarray) -> list[tuple]:
    return [tuple(np.delete(symbols, i)) for i in range(len(symbols))]


def test_words_of_whole_texts(spark, monkeypatch):
    texts = ["Élan élan, ABC-abc x2y", None, "", "ß×÷ 中文 naïve", "w" * 3_000_000, "one two " * 400_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {"Élan": 1, "élan": 1, "abc": 2, "x": 1, "y": 1, "ß×÷": 1, "naïve": 1, "w" * 3_000_000: 1, "one": 400_000, "two": 400_000}
    none = spelling.spelling_variants(spelling.word_counts(docs.limit(0)))
    assert none.isEmpty() and none.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.spelling_variants(spark.createDataFrame([(None, 9), ("abcdef", None)], "word string, n long")).isEmpty()
