"""Token alignment against a walk over both lists of tokens, with the tokenizers' own library for A."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from schoolpulse.llm import token_alignment as alignment
from schoolpulse.llm.queries import tokenizer_definition

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "Schools test daily.", "naïve café 中文 😀 tokenisation", " two  blanks ", "", None, "a", "<|endoftext|> </s> <0x41>", "tab\tnew\nline\r\n", "▁under",
    "ﬁne ½ é", "\x00\x1c\x85", "Schools test daily.", "word " * 30_000, "x" * 20_000, " " * 40_000 + "end"]


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_common_ends_at_any_cut(piece):
    rng = np.random.default_rng(piece)
    for size in (0, 1, 5, 60):
        a, b = (np.flatnonzero(rng.random(size * 2) < p) for p in (0.5, 0.3))
        in_a, in_b = alignment.common_ends(a, b, piece)
        both = np.intersect1d(a, b)
        assert (a[in_a] == both).all() and (b[in_b] == both).all() and len(in_a) == len(in_b) == len(both)


def walk(text, a, b, table_a, table_b):
    """Groups and links of one text, one token at a time."""
    whole = (" " + (text or "")).encode()
    if not text or b"".join(table_a[i] for i in a) != whole or b"".join(table_b[i] for i in b) != whole:
        return 0, 0, "", Counter()
    groups, links, at = [], Counter(), 0
    ends = {}
    for n, token in enumerate(b):
        at += len(table_b[token])
        ends[at] = n
    at = from_a = from_b = 0
    for n, token in enumerate(a):
        at += len(table_a[token])
        if at in ends:
            to = ends[at]
            groups.append(",".join(map(str, a[from_a : n + 1])) + "|" + ",".join(map(str, b[from_b : to + 1])))
            links[token, b[to]] += 1
            from_a, from_b = n + 1, to + 1
    return len(a), len(b), ";".join(groups), links


def test_groups_and_links(spark):
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    with open(FILES[1], "rb") as file:
        model = file.read()
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("ab cdé\n.1'st ", k=rng.randrange(80))) for _ in range(60)]
    tables = alignment.Tokens(tokenizer_definition(), model)
    docs = spark.createDataFrame([(n % 70, t, "old", [n]) for n, t in enumerate(texts)], "doc_id long, text string, groups string, tags array<int>").repartition(3)
    aligned = alignment.align_texts(docs, tokenizer_definition(), model)
    want = [walk(t, first.encode(f" {t}", add_special_tokens=False).ids if t else [], second.encode(t or ""), tables.bytes_a, tables.bytes_b) for t in texts]
    found = {r.tags[0]: r for r in aligned.collect()}
    for n, (n_a, n_b, groups, links) in enumerate(want):
        r = found[n]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, len(groups.split(";")) if groups else 0), texts[n]
        assert {(x.a, x.b): x.n for x in r.links} == links
    total = sum((w[3] for w in want), Counter())
    best = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    stored = aligned.selectExpr("tags[0] as row", "links").cache()
    for r in alignment.score_links(stored, alignment.link_counts(stored), "row").collect():
        links = want[r.row][3]
        assert r.n_links == sum(links.values()) and r.count_sum == sum(n * total[k] for k, n in links.items())
        assert r.n_best == sum(n for k, n in links.items() if total[k] == best[k[1]])
    stored.unpersist()
    assert alignment.align_texts(docs.limit(0), tokenizer_definition(), model).isEmpty()
