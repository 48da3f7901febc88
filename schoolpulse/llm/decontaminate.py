"""Documents that contain benchmark texts, found by greedy string tiling.

Runs of LEAST words that a document shares with a benchmark text are the seeds.
A pair whose seeds can reach the wanted coverage is tiled: the longest run of
unmarked words common to both, found by hashes that slide over the words, is
marked in both, again and again, until only shorter runs are left. Tiles may lie
in any order, so rearranged passages count too, and no word counts twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.words import chunks, run_hashes

LEAST = 5
"""Words in the shortest tile."""
BLOCK_BYTES = 32 << 20
"""Benchmark text held by each task at a time; more is compared in several passes."""


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, doc_id: str = "doc_id", item_id: str = "item_id",
                 text_column: str = "text") -> DataFrame:
    """Benchmark texts found in documents: (doc_id, item_id, n_words, n_matched, coverage).

    A pair is listed if tiles cover `coverage` or more of the benchmark text's
    words. Case and punctuation make no difference. Null texts, and benchmark
    texts of fewer than five words, match nothing. Repeated rows are listed as
    often as they occur in `docs`, and once per benchmark row.
    """
    plain = F.regexp_replace(F.lower(F.col(text_column)), r"[^\p{L}\p{M}\p{N}]+", " ")
    texts = docs.select(F.col(doc_id).alias("doc_id"), plain.alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), plain.alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        tiled = texts.mapInArrow(_matcher(part, coverage), "doc_id long, item_id long, n_words int, n_matched int, coverage double")
        found = tiled if found is None else found.unionByName(tiled)
    return found


def _matcher(items: pa.Table, coverage: float):
    """A function over batches of documents that yields their matches with `items`."""
    ids = items.column("item_id").to_pylist()
    words, runs, owner, place = [], [], [], []
    column = items.column("text").combine_chunks()
    for row, _, part in chunks(column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)):
        at, hashes = part.runs(LEAST)
        runs.append(hashes)
        owner.append(part.text[at] + row)
        place.append(at - part.first[part.text[at]])
        words += [part.hashes[a:b] for a, b in zip(part.first[:-1], part.first[1:], strict=True)]
    seeds, owner, place = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((runs, np.uint64), (owner, np.int64), (place, np.int64)))
    order = np.argsort(seeds, kind="stable")
    seeds, owner, place = seeds[order], owner[order], place[order]
    sieve = np.zeros(1 << 22, bool)
    sieve[seeds >> np.uint64(42)] = True

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row, _, part in chunks(batch.column("text")):
                at, hashes = part.runs(LEAST)
                maybe = sieve[hashes >> np.uint64(42)]
                at, hashes = at[maybe], hashes[maybe]
                low, high = np.searchsorted(seeds, hashes), np.searchsorted(seeds, hashes, "right")
                n = high - low
                hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                text = np.repeat(part.text[at], n)
                shared = np.unique(np.stack([text, owner[hit], place[hit]]), axis=1)
                new = np.flatnonzero((shared[:2, 1:] != shared[:2, :-1]).any(0)) + 1
                bounds = [0, *new.tolist(), shared.shape[1]] if shared.shape[1] else []
                for a, b in pairwise(bounds):
                    text_no, item = int(shared[0, a]), int(shared[1, a])
                    places = shared[2, a:b]
                    reach = LEAST + np.minimum(np.diff(places), LEAST).sum()
                    if reach >= coverage * len(words[item]):
                        own = part.hashes[part.first[text_no] : part.first[text_no + 1]]
                        matched = sum(size for _, _, size in tiles(own, words[item]))
                        if matched >= coverage * len(words[item]):
                            out.append((row + text_no, ids[item], len(words[item]), matched, matched / len(words[item])))
            rows, *columns = zip(*out, strict=True) if out else [()] * 5
            docs = batch.column("doc_id").take(pa.array(rows, pa.int64())).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([docs, *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.float64()), strict=True))],
                                             ["doc_id", "item_id", "n_words", "n_matched", "coverage"])

    return match


def tiles(a: np.ndarray, b: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word hashes: (start in a, start in b, length), longest first."""
    free_a, free_b, found = np.ones(len(a), bool), np.ones(len(b), bool), []

    def common(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and hashes of the unmarked runs of `size` words that both have."""
        sides = []
        for words, free in ((a, free_a), (b, free_b)):
            taken = np.concatenate([[0], np.cumsum(~free)])
            at = np.flatnonzero(taken[size:] == taken[: len(taken) - size])
            sides.append((at, run_hashes(words, at, at + size)))
        (at_a, run_a), (at_b, run_b) = sides
        both_a, both_b = np.isin(run_a, run_b), np.isin(run_b, run_a)
        return at_a[both_a], run_a[both_a], at_b[both_b], run_b[both_b]

    size = min(len(a), len(b))
    while size >= least:
        runs = common(size)
        if not len(runs[0]):  # the longest common length lies below: halve the range
            low, high = least - 1, size
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if len(common(middle)[0]) else (low, middle)
            size = low
            continue
        places: dict[int, list[int]] = {}
        for at, run in zip(runs[0].tolist(), runs[1].tolist(), strict=True):
            places.setdefault(run, []).append(at)
        for at, run in zip(runs[2].tolist(), runs[3].tolist(), strict=True):
            if free_b[at : at + size].all():
                start = next((x for x in places[run] if free_a[x : x + size].all()), None)
                if start is not None:
                    free_a[start : start + size] = free_b[at : at + size] = False
                    found.append((start, at, size))
    return found
