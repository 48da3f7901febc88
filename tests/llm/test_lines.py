"""Shared lines against a plain count of every line."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from schoolpulse.llm import line_dedup

SCHEMA = "doc_id long, text string, kept string, _id int"


def kept_texts(rows, least, keep_first=False):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(line_dedup.BLANKS))
    documents = sorted(set(rows), key=lambda r: (r[0] is not None, r[0]))
    count = Counter(k for _, text in documents for k in {key(line) for line in (text or "").split("\n")} - {""})
    first, out = set(), {}
    for row in documents:
        lines = []
        for line in (row[1] or "").split("\n"):
            k = key(line)
            if count[k] < least or keep_first and k not in first:
                lines.append(line)
            first.add(k)
        out[row] = "\n".join(lines)
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_go(spark, keep_first):
    rng = random.Random(4)
    pool = ["Menu", " menu\t", "MENU", "É", "é", "", "  ", "home | about", "end\r", "end", "x" * 9000, *map(str, range(60))]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randrange(1, 12)))) for n in range(150)]
    rows += [(500, None), (501, ""), (502, "\n"), (503, "\n".join(["again"] * 40)), (None, "Menu\nonly here"), (7, "another text of 7\nmenu")]
    table = [(*r, "old", 1) for r in rows] + [(*rows[3], "old", 1)] * 20
    docs = spark.createDataFrame(table, SCHEMA)
    maps = line_dedup.keep_bitmaps(docs, 10, keep_first)
    left = line_dedup.apply_bitmaps(docs.withColumn("whole", F.col("text")), maps).collect()
    want = kept_texts(rows, 10, keep_first)
    assert len(left) == len(table)
    for r in left:
        assert (r.text or "") == want[r.doc_id, r.whole] and (r["kept"], r["_id"]) == ("old", 1)
        assert r.n_lines == (r.whole or "").count("\n") + 1
    assert any(r.n_dropped for r in left) and not all(r.n_dropped for r in left)


def test_bitmaps_are_runs(spark):
    docs = spark.createDataFrame([(n, f"a{n}\nb{n}\nshared\nshared\nc{n}") for n in range(3)] + [(9, "shared")], "doc_id long, text string")
    maps = {r.id: r for r in line_dedup.keep_bitmaps(docs, 4).collect()}
    assert [tuple(run) for run in maps[1].kept] == [(0, 2), (4, 1)] and (maps[1].n_lines, maps[1].n_dropped) == (5, 2)
    assert maps[9].kept == [] and maps[9].n_dropped == 1
    assert line_dedup.keep_bitmaps(docs.limit(0)).isEmpty() and line_dedup.keep_bitmaps(docs, 5).isEmpty()


def test_no_python_in_the_plans(spark):
    docs = spark.createDataFrame([(n, "a\nb") for n in range(12)], "doc_id long, text string")
    maps = line_dedup.keep_bitmaps(docs)
    for frame in (maps, line_dedup.apply_bitmaps(docs, maps)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan and "SinglePartition" not in plan
