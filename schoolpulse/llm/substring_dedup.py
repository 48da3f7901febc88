"""Removal of passages that repeat an earlier place of the corpus, word for word.

A relative Lempel-Ziv parse of every text against the corpus itself. Texts are
cut where their own words say (the run of SEED words with the smallest hash
among those of a window begins a block), so equal passages are cut into equal
blocks wherever they stand. The shared index of blocks then gives whole
factors: a block that occurs earlier is a duplicate span with all its windows.
Where a factor ends, blocks begin alike and go on differently; there the single
windows are looked up, so that spans are exact to the word.

Every batch of texts settles its own repeats before anything is shuffled. A
passage found in a third of all documents so reaches a task of the index once
per batch and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.llm.words import chunks, mix, run_hashes
from schoolpulse.sources.sinks import cut_lineage

SEED = 5
"""Words whose hash decides where blocks begin."""
PLAIN, REPEATED, SPLIT, WITNESS = range(4)
"""What a batch knows of a block: nothing; that it repeats; that its windows need a look; a copy of such a row."""
MANY = 4
"""Different blocks with one seed in a batch from which on their windows are looked up at once."""
MOST_ROWS = 512
"""Texts put together at once."""
_OTHER = 0xC2B2AE3D27D4EB4F | 1


def repeated_words(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the words that repeat an earlier place: (id, n_words, n_removed, kept).

    A word goes if one of the runs of `window` words that cover it also starts
    earlier: in a text of smaller id, or further up in the same text. `kept`
    joins the other words by blanks; a null text has no words. Rows of equal id
    must be copies of one text and get equal results; a row without an id is
    returned whole and is no source for others.
    """
    found = _with_repeats(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), MOST_ROWS):
                yield _kept(batch.slice(at, MOST_ROWS), window)

    return found.mapInArrow(keep, "id long, n_words long, n_removed long, kept string")


def without_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` with repeated words taken out of their texts, and `n_removed`, their number.

    The words that go are those of `repeated_words`. All other columns stay,
    and so does, with its white space, a text that repeats nothing.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != text_column])
    found = _with_repeats(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), others.alias("others")), window)
    schema = found.select("others", F.lit(0).cast("long").alias("n_removed"), "text").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), MOST_ROWS):
                part = batch.slice(at, MOST_ROWS)
                left, text = _kept(part, window), part.column("text")
                changed = pc.greater(left.column("n_removed"), 0)
                text = pc.if_else(changed, left.column("kept").cast(text.type), text)
                yield pa.RecordBatch.from_arrays([part.column("others"), left.column("n_removed"), text], ["others", "n_removed", "text"])

    columns = [F.col("text").alias(c) if c == text_column else F.col("others").getField(c).alias(c) for c in docs.columns]
    return found.mapInArrow(cut, schema).select(*columns, "n_removed")


def _with_repeats(texts: DataFrame, window: int) -> DataFrame:
    """`texts` with the places of their repeats: whole blocks in `marks`, single windows in `starts`."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _blocks(batch, window)

    rows = texts.where("id is not null").select("id", "text").mapInArrow(blocks, "seed long, context long, id long, start int, windows int, kind int")
    alike, same = Window.partitionBy("seed"), Window.partitionBy("seed", "context").orderBy("id", "start")
    marks = (rows.withColumn("differ", F.min("context").over(alike) != F.max("context").over(alike))
             .withColumn("place", F.rank().over(same))
             .where(f"kind in ({REPEATED}, {SPLIT}) or kind = {PLAIN} and (differ or place > 1)")
             .select("id", "start", "windows", F.expr(f"kind = {REPEATED} or kind = {PLAIN} and place > 1").alias("whole"))
             .groupBy("id").agg(F.collect_list(F.struct("start", "windows", "whole")).alias("marks")))
    marked = texts.join(cut_lineage(marks), "id", "left")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _windows(batch, window)

    # No filter and all columns here: else the join would be another one, and the texts would be shuffled twice.
    needed = marked.select(*[c for c in marked.columns if c != "text"], F.expr("if(exists(marks, m -> not m.whole), text, null)").alias("text"))
    single = needed.mapInArrow(windows, "hash long, other long, id long, start int, known boolean")
    again = (single.withColumn("place", F.rank().over(Window.partitionBy("hash", "other").orderBy("id", "start")))
             .where("known or place > 1").groupBy("id").agg(F.collect_list("start").alias("starts")))

    return marked.join(again, "id", "left")


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the leftmost smallest of every `width` neighbouring values."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def _firsts(ids: np.ndarray, starts: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether a row is the earliest place (id, start) with its key, or a copy of that row."""
    order = np.lexsort((starts, ids, key))
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
    first = np.empty(len(key), bool)
    first[order] = (ids[order] == ids[head]) & (starts[order] == starts[head])
    return first


def _blocks(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Blocks of all texts of a batch, each with what the batch alone can tell."""
    parts = []
    for row, to, words in chunks(batch.column("text")):
        starts = words.starts(window)
        if not len(starts):
            continue
        every = np.arange(len(words.begin) - SEED + 1)
        seeds = run_hashes(words.hashes, every, every + SEED)
        place = _smallest(seeds, window - SEED + 1)[starts]
        new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.diff(np.r_[new, len(starts)])
        low = starts[new]
        context = run_hashes(words.hashes, low, low + count + window - 1, _OTHER)
        ids = batch.column("id").slice(row, to - row).to_numpy(zero_copy_only=False)
        text = words.text[low]
        parts.append((seeds[place[new]], context, ids[text], low - words.first[text], count))
    if not parts:
        return _rows(*[np.zeros(0, np.int64)] * 6)
    seed, context, ids, start, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    key = context ^ mix(seed)
    first = _firsts(ids, start, key)
    kind = np.where(first, PLAIN, REPEATED)
    own = np.flatnonzero(first)
    own = np.sort(own[np.unique(key[own], return_index=True)[1]])  # one copy of a row speaks for all
    stays = ~first
    stays[own] = True
    _, group, size = np.unique(seed[own], return_inverse=True, return_counts=True)
    split = own[size[group] >= MANY]
    kind[split] = SPLIT
    _, one = np.unique(seed[split], return_index=True)
    _, two = np.unique(seed[split][::-1], return_index=True)
    witness = np.concatenate([split[one], split[len(split) - 1 - two]])
    alone = kind != PLAIN
    spread = mix(ids.astype(np.uint64) * np.uint64(_OTHER) + start.astype(np.uint64))
    columns = [c[stays] for c in (np.where(alone, spread, seed), np.where(alone, 0, context), ids, start, count, kind)]
    more = [seed[witness], context[witness], ids[witness], start[witness], count[witness], np.full(len(witness), WITNESS)]
    return _rows(*(np.concatenate([a, b]) for a, b in zip(columns, more, strict=True)))


def _rows(seed, context, ids, start, count, kind) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(seed.astype(np.uint64).view(np.int64)), pa.array(context.astype(np.uint64).view(np.int64)),
         pa.array(ids.astype(np.int64)), *(pa.array(x.astype(np.int32)) for x in (start, count, kind))],
        ["seed", "context", "id", "start", "windows", "kind"])


def _flat_marks(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start, windows and whole of all marks of a batch."""
    marks = column.flatten()
    row = np.repeat(np.arange(len(column)), np.nan_to_num(np.array(pc.list_value_length(column).to_numpy(zero_copy_only=False), float)).astype(int))
    return (row, *(marks.field(n).to_numpy(zero_copy_only=False) for n in ("start", "windows", "whole")))


def _windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The single windows of blocks that share only a part with others."""
    row, start, count, whole = _flat_marks(batch.column("marks"))
    row, start, count = (x[~whole.astype(bool)] for x in (row, start, count))
    order = np.argsort(row, kind="stable")
    row, start, count = row[order], start[order], count[order]
    hashes, others, places, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, to, words in chunks(batch.column("text")):
        a, b = np.searchsorted(row, [low, to])
        n = count[a:b]
        at = np.repeat(start[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
        text = np.repeat(row[a:b], n)
        begin = at + words.first[text - low]
        hashes.append(run_hashes(words.hashes, begin, begin + window))
        others.append(run_hashes(words.hashes, begin, begin + window, _OTHER))
        places.append(at)
        texts.append(text)
    hashed, other, at = (np.concatenate(x) for x in (hashes, others, places))
    ids = batch.column("id").to_numpy(zero_copy_only=False)[np.concatenate(texts)]
    known = ~_firsts(ids, at, hashed ^ mix(other))
    hashed = np.where(known, mix(hashed + mix(ids.astype(np.uint64) + at.astype(np.uint64))), hashed)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashed.view(np.int64)), pa.array(other.view(np.int64)), pa.array(ids.astype(np.int64)), pa.array(at.astype(np.int32)), pa.array(known)],
        ["hash", "other", "id", "start", "known"])


def _kept(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """What is left of every text."""
    counts, removed, kept = [], [], []
    texts = batch.column("text").cast(pa.large_binary()).to_pylist()
    for text, marks, starts in zip(texts, batch.column("marks").to_pylist(), batch.column("starts").to_pylist(), strict=True):
        words = (text or b"").split()
        spans = [(m["start"], m["start"] + m["windows"] + window - 1) for m in marks or () if m["whole"]]
        spans += [(s, s + window) for s in starts or ()]
        counts.append(len(words))
        end, left = 0, []
        for low, high in sorted(spans):
            left += words[end:low]
            end = max(end, high)
        left += words[end:]
        removed.append(len(words) - len(left))
        kept.append(b" ".join(left))
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["id", "n_words", "n_removed", "kept"])
