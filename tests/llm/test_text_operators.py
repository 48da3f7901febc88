"""Near-duplicates, benchmark leaks, repeated passages and likelihoods against brute force over small tables."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolpulse.llm.components import connected_components
from schoolpulse.llm.decontaminate import leaked_items, tiles
from schoolpulse.llm.hidden_markov import score_texts
from schoolpulse.llm.near_dedup import bag_minhash, near_duplicates
from schoolpulse.llm.substring_dedup import repeated_words, without_repeats

# Extra columns bear the names that the operators use inside.
SCHEMA = "doc_id long, text string, id string, hash string, marks string, band int, kept string"


def words(*numbers):
    return " ".join(f"w{n}" for n in numbers)


def corpus():
    """Texts made up for the tests: copies, edited copies, moved passages, and odd rows."""
    rng = np.random.default_rng(7)
    fresh = lambda n: [f"x{v}" for v in rng.integers(0, 10**9, n)]
    base, passage = fresh(120), fresh(45)
    edited = base[:60] + ["other"] + base[61:]
    return [" ".join(base), " ".join(edited), " ".join(base), " ".join(fresh(40) + passage + fresh(30)), " ".join(passage + fresh(25)),
            "\n".join(fresh(10) + passage[5:40]), words(*[1, 2, 3] * 40), words(1, 2, 3), words(1, 2, 3), "", None, " \t\n", "single",
            " ".join(fresh(30_000)), "É" * 50 + " " + " ".join(fresh(19)), " ".join(passage[:20]), " ".join(passage[:19])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, t, *[None] * 5) for n, t in enumerate(corpus())], SCHEMA).repartition(3)


def shingles(text):
    w = text.encode().split()
    return Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else Counter([tuple(w)] if w else [])


def test_near_duplicates_match_all_pairs(docs):
    texts = corpus()
    parent = list(range(len(texts)))
    for b, y in enumerate(texts):
        for a, x in enumerate(texts[:b]):
            if x is None or y is None:
                continue
            both, either = shingles(x) & shingles(y), shingles(x) | shingles(y)
            if x == y or both and both.total() >= 0.8 * either.total():
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    assert {r.id: r.class_id for r in near_duplicates(docs).collect()} == dict(enumerate(parent))


def test_loose_groups_match_all_pairs(spark):
    """Made-up texts of one pool of passages: few pairs are similar, and most of these hold no centre of a band."""
    rng = np.random.default_rng(5)
    held = rng.random((700, 40)) < 0.84
    texts = [" ".join(f"p{p}w{n}" for p in np.flatnonzero(row) for n in range(12)) for row in held]
    bags = [set(shingles(t)) for t in texts]
    number = {s: n for n, s in enumerate(sorted(set().union(*bags)))}
    table = np.zeros((len(texts), len(number)), np.float32)
    for row, bag in zip(table, bags, strict=True):
        row[[number[s] for s in bag]] = 1
    common, size = (table @ table.T).astype(float), table.sum(1)
    near = common >= 0.8 * (size[:, None] + size - common)
    expected = np.arange(len(texts))
    while (least := np.where(near, expected, len(texts)).min(1)).tolist() != expected.tolist():
        expected = least
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert 1 < len(set(expected.tolist())) < len(texts)
    assert {r.id: r.class_id for r in found} == dict(enumerate(expected.tolist()))


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(1)
    found, true = [], []
    for _ in range(60):
        element = rng.integers(0, 2**63, 150).astype(np.uint64)
        a = rng.integers(1, 12, 150)
        b = np.where(rng.random(150) < 0.4, rng.integers(1, 12, 150), a)
        signs = bag_minhash(np.repeat([0, 1], [a.sum(), b.sum()]), np.concatenate([np.repeat(element, a), np.repeat(element, b)]), 2)
        found.append((signs[0] == signs[1]).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(found) - np.mean(true)) < 0.02


def test_components_of_chains_and_stars(spark):
    edges = [(n, n + 1) for n in range(100, 140)] + [(7, n) for n in range(8, 60)] + [(3, 3), (60, 59), (8, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(100, 141)} | {n: 7 for n in range(7, 61)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_words_match_a_scan_in_order(docs):
    seen, expected = set(), {}
    for number, text in enumerate(corpus()):
        own = (text or "").encode().split()
        covered = [False] * len(own)
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            if window in seen:
                covered[i : i + 20] = [True] * 20
            seen.add(window)
        expected[number] = (len(own), sum(covered), b" ".join(w for w, c in zip(own, covered, strict=True) if not c).decode())
    assert sum(e[1] for e in expected.values()) > 250
    found = repeated_words(docs)
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected


def test_repeated_rows_and_missing_ids_count_once(spark):
    text = words(*range(40))
    rows = [(5, text), (5, text), (None, text), (9, text)]
    found = repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.n_removed) for r in found) == [(0, 0), (5, 0), (5, 0), (9, 40)]


def test_many_copies_of_a_row_find_an_earlier_text(spark):
    text = words(*range(40))
    rows = [(1, text)] + [(2, None)] * 4 + [(9, text)] * 5
    found = repeated_words(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")).collect()
    assert sorted((r.id, r.n_removed) for r in found) == [(1, 0)] + [(2, 0)] * 4 + [(9, 40)] * 5


def test_texts_are_cut_in_place(spark, docs):
    expected = {r.id: r for r in repeated_words(docs).collect()}
    left = without_repeats(docs.withColumn("band", F.col("doc_id").cast("int")))
    assert left.columns == [*docs.columns, "n_removed"]
    found = {r.doc_id: r for r in left.collect()}
    assert len(found) == len(corpus())
    for number, text in enumerate(corpus()):
        row = found[number]
        assert row.band == number and row.id is None and row.n_removed == expected[number].n_removed
        assert row.text == (expected[number].kept if row.n_removed else text)
    rows = spark.createDataFrame([(None, " a  b "), (None, None), (5, words(*range(40))), (5, words(*range(40)))], "doc_id long, text string")
    assert sorted(map(str, without_repeats(rows).drop("n_removed").collect())) == sorted(map(str, rows.collect()))
    assert without_repeats(docs.limit(0)).count() == 0


def test_leaks_are_found_in_any_order_and_case(spark):
    item = words(*range(40))
    moved = words(*range(20, 40)) + " between them. " + words(*range(20)).upper().replace(" ", ", ")
    texts = ["before " + item + " after", moved, words(*range(25)), None, "", words(*range(50, 90)), item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in leaked_items(docs, items).collect()}
    assert found == {(d, i): 1.0 for d in (0, 1, 6) for i in (1, 4)}
    assert leaked_items(docs, items.limit(0)).count() == 0
    assert leaked_items(docs.limit(0), items).count() == 0


def test_tiles_do_not_overlap():
    a = np.array([1, 2, 3, 4, 5, 6, 7, 1, 2, 3, 4, 5], np.uint64)
    b = np.array([1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 5], np.uint64)
    assert sorted(size for _, _, size in tiles(a, b)) == [5, 5]


def test_likelihoods_hold_their_parts(docs):
    texts = dict(enumerate(corpus()))
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    tokens = {n: [*(t or "").encode().translate(lower).split(), None] for n, t in texts.items()}
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 3 == 1}
    counts = Counter(w for n, own in tokens.items() if n not in held_out for w in own)
    total = counts.total() + len(counts) + 1
    found = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 3 != 1).collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens[r.id]
        assert (r.training, r.n_tokens, r.n_known, r.train_tokens) == (r.id not in held_out, len(own), sum(w in counts for w in own), counts.total())
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in own))
        assert r.score < 0 and math.isfinite(r.score)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_hidden_states_beat_single_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = score_texts(docs, F.col("doc_id") % 5 != 0).where("not training").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.95 * held[1]
