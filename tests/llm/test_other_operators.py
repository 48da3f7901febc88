"""Archives, shards, neighbours, tokens, languages, page text and the pipeline."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from schoolpulse.llm import bpe, html_text, language_id, nearest, queries, sharding, warc

DEFINITION = "byte_bpe_50k.json"


def test_archives_keep_every_payload(spark, tmp_path):
    rows = [(1, "http://a.example/x y\n", b"same"), (2, None, b"same"), (3, "http://b.example", None), (4, "u", b""), (5, "u", "é".encode() * 30_000),
            (6, "u", random.Random(1).randbytes(17 << 20))]
    pages = spark.createDataFrame([(i, u, bytearray(p) if p is not None else None) for i, u, p in rows], "id long, uri string, payload binary")
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b"")))
    warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "w"), "2025-01-01T00:00:00Z")
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == len(rows)
    for i, _, payload in rows:
        r = found[f"<urn:x-page:{i}>"]
        payload = payload or b""
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        again = {1: 2, 3: 4}.get(i)
        assert r.refers_to == (f"<urn:x-page:{again}>" if again else None) and r.record_type == ("revisit" if again else "response")
        assert bytes(r.payload) == (b"" if again else payload)
    assert found["<urn:x-page:1>"].uri == "http://a.example/x%20y%0A"


@pytest.mark.parametrize("part", [700, 5_000, 1 << 20])
def test_byte_ranges_cut_members_anywhere(spark, tmp_path, part):
    """Records made up of bytes that look like the start of a gzip member, stored uncompressed."""
    rng = random.Random(part)
    payloads = [b"".join(rng.choice([warc.MAGIC, b"\x1f\x8b", rng.randbytes(40)]) for _ in range(rng.randrange(60))) for _ in range(60)]
    out = b""
    for n, payload in enumerate(payloads):
        packer = zlib.compressobj(0, zlib.DEFLATED, 31)
        record = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{n}>\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"
        out += packer.compress(record) + packer.flush()
    (tmp_path / "a.warc").write_bytes(out)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == {f"<urn:{n}>": p for n, p in enumerate(payloads)}


def test_shards_follow_the_mixture(spark):
    rows = [(n, None if n % 10 == 9 else "big" if n % 3 else f"s{n % 5}", n) for n in range(1003)] + [(7, "big", 7)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot long").withColumnRenamed("slot", "_rank")
    found = sharding.assign_shards(docs, F.col("source"), F.col("doc_id"), shards=7).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == len(rows) and list(sizes.index) == list(range(7)) and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    per = found.fillna({"source": "-"}).groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (per.max(axis=1) - per.min(axis=1)).max() <= len(per)
    assert sharding.assign_shards(docs.limit(0), F.col("source"), F.col("doc_id")).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(n, v.astype(np.float32).tolist()) for n, v in enumerate(rng.normal(size=(1500, 8)))]
    rows += [(2000 + n, rows[50][1]) for n in range(300)]  # equal vectors tie
    odd = [(5000, None), (5050, [0.0] * 8), (5100, [float("nan")] * 8), (5150, [1.0, None] + [0.0] * 6), (5200, [1.0, 2.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    ids, unit = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = {}
    for at in np.flatnonzero(ids % 50 == 0):
        score = (unit * unit[at]).sum(1)
        score[at] = -9
        true |= {(int(ids[at]), int(ids[i])): score[i] for i in np.lexsort((ids, -score.round(12)))[:5]}
    hits = {(r.query_id, r.vec_id): r.score for r in found}
    assert len(found) == len(true) and len(hits.keys() & true.keys()) >= 0.9 * len(true)
    assert all(hits[k] == pytest.approx(true[k], abs=1e-12) for k in hits.keys() & true.keys())
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 50] == [2000, 2001, 2002, 2003, 2004]
    assert nearest.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(frame.where("vec_id < 3"), F.lit(True)).count() == 6


def test_tokens_equal_the_tokenizer_and_decode(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFINITION)
    texts = ["", "Hello  world\n\n", "naïve café 🙂 日本", "a<|endoftext|>b", "'S don't", "ab" * 30_000, "\x1c\x85  x", "1234 ½", "aaaa" * 9]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate([*texts, None])], "doc_id long, text string, decoded string")
    definition = queries.tokenizer_definition(path)
    found = {r.doc_id: r for r in bpe.decode_tokens(bpe.encode_texts(docs, definition), definition).collect()}
    at_once = bpe.encode_texts(docs, definition, decoded="decoded").select("doc_id", "token_ids", "decoded").collect()
    assert {r.doc_id: (r.token_ids, r.decoded) for r in at_once} == {n: (r.token_ids, r.decoded) for n, r in found.items()}
    own = tokenizers.Tokenizer.from_file(path)
    for n, text in enumerate([*texts, ""]):
        assert np.frombuffer(found[n].token_ids, "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
        assert found[n].decoded == text


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumnRenamed("source", "score")
    model = language_id.train(docs.where("doc_id % 4 != 0").select(F.col("doc_id").alias("id"), "text", "lang"))
    assert sorted(map(sorted, model.families)) == [["de", "en"], ["es", "fr"]]
    held = language_id.detect(docs.where("doc_id % 4 = 0"), model).where("lang is not null and text rlike '[a-z]'")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !! 99"), (4, "x")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.detect(odd, model).collect()}
    assert [found[n] for n in (1, 2, 3)] == [("und", 0.0)] * 3 and found[4][0] != "und"
    assert language_id.train(docs.limit(0).select(F.col("doc_id").alias("id"), "text", "lang")) is None
    assert {r.lang_pred for r in language_id.detect(odd, None).collect()} == {"und"}


PAGES = {
    "<body><nav>Menu</nav><article><h1>T&eacute;st</h1><p>one<b>two</b><p>a &lt; b<br>c<div class='ad'>Buy</div><section id=comments>No</section>"
    "</article><footer>f</footer>": "Tést onetwo a < b c",
    "<p>plain<script>if (a<b) { x('</p>') }</script> text<!-- no -->": "plain text",
    "<div class=sidebar>s</div><main><p>Main</p><form><input> go</form></main>": "Main",
    "": "",
    "no markup at all": "no markup at all",
    "<article>cut in a <b": "cut in a",
}


def test_page_text(spark):
    rows = [(n, f"http://h{n}.example/", page) for n, page in enumerate([*PAGES, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("old"))
    assert [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [*PAGES.values(), ""]


def test_template_is_known_by_its_repeats(spark):
    """Pages of one made-up site whose containers have no telling names."""
    rows = [(n, f"http://a.example/{n}", f"<div><div>Home {'About' * (n % 2)}</div><div><p>Story {n}</p></div></div>".replace("<div><p>", "<div class=c><p>")) for n in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {n: f"Story {n}" for n in range(40)}


def test_pipeline_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("component", F.lit(1))
    extra = docs.limit(1).withColumn("doc_id", F.lit(10**6)).withColumn("text", F.lit("123 456"))
    docs = docs.unionByName(extra.withColumn("doc_id", extra.doc_id.cast("long")))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "component"]
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] >= counts[4] > 0.7 * counts[0]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.where("not exact").count() == 0 and last.count() == counts[4]
    assert corpus_pipeline.STAGES[1][1](spark, docs.limit(0), folder).count() == 0


def test_small_sources_reach_all_shards(spark):
    docs = spark.createDataFrame([(n, f"only {n}") for n in range(300)], "doc_id long, source string")
    found = sharding.assign_shards(docs, F.col("source"), F.col("doc_id"), shards=10).toPandas()
    assert set(found.groupby("shard").size()) == {30}
    fractions = sharding.assign_shards(docs.unionByName(docs.selectExpr("doc_id + 1000 as doc_id", "'big' as source")), F.col("source"), F.col("doc_id"), shards=10)
    small = fractions.where("source != 'big'").groupBy("shard").count().collect()
    assert len(small) == 10 and max(r["count"] for r in small) < 60


def test_groups_of_any_size_are_joined(spark):
    from schoolpulse.llm.groups import join_groups
    rows = spark.createDataFrame([("hot", n) for n in range(3000)] + [(f"k{n % 700}", n) for n in range(2100)] + [(None, 1), ("alone", 2)], "key string, v int")
    groups = rows.where("key != 'alone'").groupBy("key").agg(F.max("v").alias("top"), F.count("*").alias("n"))
    for total in (1, 5102, 10_000 * 10):
        found = join_groups(rows, groups, "key", total)
        assert found.columns == ["key", "v", "top", "n"] and found.where("key = 'hot' and top = 2999 and n = 3000").count() == 3000
        assert found.where("key like 'k%' and n = 3 and top >= v").count() == 2100 and found.count() == 5100


def test_pipeline_drops_foreign_texts_and_repeats(spark, data_root):
    """Made-up odd rows: other languages, noise, repeated rows, a missing id and an id with two texts."""
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 60").first().text
    alone, twin = "Only this document holds this sentence about seven purple lamps.", "A second sentence, about nine green chairs, stands in two documents."
    odd = {-1: "Школы ежедневно проверяют свое подключение к интернету, чтобы учителя могли планировать уроки.", -2: "学校は毎日インターネット接続を確認しています。学校は毎日。",
           -3: "xkq zvw jjp qqz wkx vbn zzk plm", -4: "Szkoły w całym kraju sprawdzają codziennie swoje połączenia z internetem, aby nauczyciele mogli lepiej planować lekcje."}
    rows = [*odd.items(), (-5, alone), (-5, alone), (-6, twin), (-7, twin), (-7, "The other text of this id is about three old ships at sea."), (None, item)]
    added = spark.createDataFrame([(i, t, None, "made up", len(t)) for i, t in rows], docs.schema)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs.unionByName(added), folder).cache()
    assert not {r.doc_id for r in known.where("doc_id < 0").collect()} & odd.keys()
    assert known.where("source != 'made up'").count() >= 0.995 * docs.where("text rlike '[a-zA-Z]'").count()
    once = stages["near-duplicates"](spark, known, folder).where("source = 'made up'").cache()
    texts = sorted(r.text for r in once.collect())
    assert texts == sorted([alone, twin, rows[8][1]] + [item] * (item in texts))
    leaks = stages["benchmark leaks"](spark, known.where("source = 'made up'"), folder)
    assert leaks.where("doc_id is null").isEmpty() and leaks.count() == 5


def texts_of(spark, pages):
    rows = [(n, url, page) for n, (url, page) in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    return [r.text for r in found]


def test_names_are_read_as_a_whole(spark):
    story = "word " * 40
    pages = {
        f"<form action=x><div><p>{story}</p><label>Name</label><input></div></form>": story.strip(),
        "<form><p>Search this site</p><input></form><p>Body</p>": "Body",
        "<div class='share-price-report'>Shares rose</div><div class='social-share'>Send</div>": "Shares rose",
        "<div class='post-hidden-gems'>Gems</div><div class='comment-list'>Me too</div>": "Gems"}
    assert texts_of(spark, [(f"http://n{n}.example/", page) for n, page in enumerate(pages)]) == list(pages.values())


def test_small_sites_and_copied_stories(spark):
    """Made-up sites without telling names: 9 pages, and 100 pages of which 71 are copies, some with a page number."""
    site = lambda menu, story: f"<div><div>{menu}</div><div class=c><p>{story}</p></div></div>"
    small = [(f"http://s.example/{n}", site("Home About", f"Story {n}")) for n in range(9)]
    copied = [(f"http://c.example/{n}", site("Home", "One" if n < 71 else f"Tale {n}")) for n in range(100)]
    numbered = [(f"http://d.example/{n}", site("Home", "One" if n < 71 else f"Tale {n}") + f"<!-- {n} -->") for n in range(100)]
    tales = ["One" if n < 71 else f"Tale {n}" for n in range(100)]
    assert texts_of(spark, small + copied + numbered) == [f"Story {n}" for n in range(9)] + tales + tales
    assert texts_of(spark, [(f"http://e.example/{n}", site("Home", "Same") + f"<!-- {n} -->") for n in range(5)]) == ["Home Same"] * 5


def test_importance_of_contents_and_presentation(spark):
    page = lambda n: f"<div class=a>{n}<p>x</p></div><div class=b>{'<p>x</p>' * n}</div><div class=k>same</div><article>{'old' if n % 19 else 'new'}</article>"
    pages = spark.createDataFrame([("h", page(n)) for n in range(1, 21)] + [("h", page(1))] * 50, "host string, html string")
    tree = {r.path: r for r in html_text.style_tree(pages).collect()}
    assert {r.pages for r in tree.values()} == {20}
    assert tree["/div.a"].content == 1 and tree["/div.a"].presentation == 0 and tree["/div.b"].presentation == 1
    assert tree["/div.b"].importance > tree["/div.a"].importance > html_text.UNIMPORTANT > tree["/div.k"].importance
    assert tree["/article"].importance > tree["/div.k"].importance


def test_neighbours_of_repeated_rows_and_mixed_lengths(spark):
    rng = np.random.default_rng(5)
    rows = [(n, rng.normal(size=6 if n % 3 else 4).tolist()) for n in range(240)]
    frame = spark.createDataFrame([(*r, "x") for r in rows * 6], "vec_id long, embedding array<double>, rank string").repartition(5)
    found = {}
    for r in nearest.nearest_neighbours(frame, F.col("vec_id") % 10 == 0, recall=1.0).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    for query in range(0, 240, 10):
        same = [(-cosine(rows[query][1], v), n) for n, v in rows if n != query and len(v) == len(rows[query][1])]
        assert found[query] == dict(enumerate([n for _, n in sorted(same)[:5]], 1))
