"""Groups of near-duplicate texts, by weighted Jaccard similarity of their five-word shingles.

BagMinHash: each shingle owns one random process of points for every level its
count can reach. Levels lie in intervals that double in length, so a frequent
shingle costs a few processes and not one per repeat, and points in the top
interval above the count are passed over. Every point falls on one register,
and a register keeps its earliest point; two texts agree in a register with
the probability of their weighted Jaccard similarity.

Registers are joined to bands. Texts that share a band are compared with its
centres, exactly, by the overlap of their shingle multisets, and groups are the
connected components of what proved similar. Most bands then lie in one group.
In the others, members that are still apart are compared with each other, also
exactly, in blocks of bounded size. Exact copies are represented by one text
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.components import connected_components
from schoolpulse.llm.groups import join_groups
from schoolpulse.llm.words import Words, chunks, mix
from schoolpulse.sources.sinks import cut_lineage

SHINGLE = 5
BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
_NEXT, _LEVEL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xA24BAED4963EE407)
_LOW = np.uint64(0xFFFFFFFF)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
BLOCK = 256
"""Members of a band compared at once with as many others, about."""
MOST_ROWS = 4096
"""Texts signed at once; their number is kept in 12 bits of a sorting key."""


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The class of every text: (id, class_id), one row per row of `docs`.

    `class_id` is the smallest id in the group. Texts are similar if their
    multisets of five-word shingles overlap by `threshold` or more; a text of
    one to four words is one shingle. Equal texts share a class whatever their
    length; a null text, and a row without an id, is a class of its own.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = cut_lineage(texts.where("id is not null and text is not null")
                         .select("id", F.unhex(F.md5("text")).alias("content"), "text")
                         .mapInArrow(_signatures, "id long, content binary, bands array<long>"))
    first = signed.groupBy("content").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"), F.count("*").alias("n"))
    met = _centres(first)
    pairs = cut_lineage(met.select("id", F.explode(F.array("main", "drawn")).alias("other")).where("id != other")
                        .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    shingles = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
    bags = cut_lineage(shingles.mapInArrow(_bags, "id long, bag array<int>").dropDuplicates(["id"]))
    links = (pairs.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a")
             .join(bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b")
             .withColumn("common", F.size(F.array_intersect("bag_a", "bag_b")))
             .where(F.col("common") >= threshold * (F.size("bag_a") + F.size("bag_b") - F.col("common")))
             .select("a", "b"))
    groups = connected_components(links)
    others = met.where("id not in (main, drawn)").select("id", "band").join(groups.withColumnRenamed("node", "id"), "id", "left")
    joined = connected_components(_links_between(others.select("id", "band", F.coalesce("component", "id").alias("group")), bags, threshold))
    copies = join_groups(signed.select("id", "content"), first.select("content", "first", "n"), "content", signed.count()).select("id", "first").distinct()
    classes = (copies.join(groups.withColumnRenamed("node", "first"), "first", "left")
               .select("id", F.coalesce("component", "first").alias("node"))
               .join(joined, "node", "left").select("id", F.coalesce("component", "node").alias("class_id")))
    return texts.select("id").join(classes, "id", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))


def _centres(first: DataFrame) -> DataFrame:
    """Texts that share a band, with its two centres: (id, band, main, drawn).

    One centre is the text whose bands are shared most, which finds the
    original among its edited copies; the other is drawn by a hash, anew for
    every band, so that copies meet different members of their group.
    """
    bands = cut_lineage(first.select(F.col("first").alias("id"), F.posexplode("bands").alias("place", "band"))
                        .select("id", F.xxhash64("place", "band").alias("band")))
    sizes = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(bands.join(sizes, "band"))
    weight = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    member = shared.select("id", "band").join(weight, "id")
    centres = (member.groupBy("band")
               .agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("main"), F.min_by("id", F.xxhash64("id", "band")).alias("drawn")))
    return cut_lineage(shared.select("id", "band").join(centres, "band").select("id", "band", "main", "drawn"))


def _links_between(members: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between groups that have similar texts in one band; `members` has (id, band, group).

    Only texts outside the largest group of a band are compared with all its
    members, so the work grows with what is still apart.
    """
    sizes = members.groupBy("band", "group").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("band").agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("top"))
             .where("groups > 1")
             .select("band", F.col("top.group").alias("largest"), F.ceil(F.col("n") / BLOCK).alias("columns"),
                     F.ceil((F.col("n") - F.col("top.n")) / BLOCK).alias("rows")))
    placed = cut_lineage(members.join(mixed, "band").withColumn("salt", F.xxhash64("id", "band")))
    row, column = F.pmod("salt", "rows"), F.pmod("salt", "columns")
    left = placed.where("group != largest").select(
        "id", "band", "group", row.alias("row"), F.explode(F.expr("sequence(0, columns - 1)")).alias("column"), F.lit(True).alias("left"))
    right = placed.select("id", "band", "group", F.explode(F.expr("sequence(0, rows - 1)")).alias("row"), column.alias("column"), F.lit(False).alias("left"))

    def compare(block: pa.Table) -> pa.Table:
        return _forest(block.filter(block.column("left")), block.filter(pc.invert(block.column("left"))), threshold)

    return left.unionByName(right).join(bags, "id").groupBy("band", "row", "column").applyInArrow(compare, "a long, b long")


def _forest(some: pa.Table, others: pa.Table, threshold: float) -> pa.Table:
    """Fewest links between the groups of two tables (id, group, bag) that connect all whose texts are similar."""
    sides = []
    for table in (some, others):
        bag = table.column("bag").combine_chunks()
        bag = pa.concat_arrays(bag.chunks) if isinstance(bag, pa.ChunkedArray) else bag
        size = np.diff(bag.offsets.to_numpy()) if len(bag) else np.zeros(0, np.int64)
        sides.append((table.column("group").to_numpy(), size.astype(np.int64), np.repeat(np.arange(len(size)), size), bag.flatten().to_numpy()))
    (group_a, size_a, text_a, bag_a), (group_b, size_b, text_b, bag_b) = sides
    if len(group_a) and len(group_b):
        # Similar texts share one of their rarest shingles: all but the commonest `threshold` of each text.
        shingle, which, count = np.unique(np.concatenate([bag_a, bag_b]), return_inverse=True, return_counts=True)
        which_a, which_b = which[: len(bag_a)], which[len(bag_a) :]
        rare_a, rare_b = (_rarest(t, w, n, count, threshold) for t, w, n in ((text_a, which_a, size_a), (text_b, which_b, size_b)))
        seen_a, seen_b = (np.bincount(w[r], minlength=len(shingle)) > 0 for w, r in ((which_a, rare_a), (which_b, rare_b)))
        use_a = np.unique(text_a[rare_a & seen_b[which_a]])
        use_b = np.unique(text_b[rare_b & seen_a[which_b]])
        common = _common(text_a, which_a, use_a, text_b, which_b, use_b, len(shingle))
        near = (common > 0) & (common >= threshold * (size_a[use_a, None] + size_b[use_b] - common)) & (group_a[use_a, None] != group_b[use_b])
        a, b = np.nonzero(near)
        pairs = np.unique(np.stack([group_a[use_a[a]], group_b[use_b[b]]]), axis=1)
    else:
        pairs = np.zeros((2, 0), np.int64)
    root: dict[int, int] = {}
    links = []
    for pair in pairs.T.tolist():
        ends = []
        for node in pair:
            while (up := root.get(node, node)) != node:
                root[node] = root.get(up, up)
                node = up
            ends.append(node)
        if ends[0] != ends[1]:
            root[max(ends)] = min(ends)
            links.append(pair)
    return pa.table({n: pa.array([p[k] for p in links], pa.int64()) for k, n in enumerate("ab")})


def _rarest(text: np.ndarray, which: np.ndarray, size: np.ndarray, count: np.ndarray, threshold: float) -> np.ndarray:
    """Whether a shingle is among those of its text of which similar texts must share one."""
    order = np.lexsort((which, count[which], text))
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    return place <= size[text] * (1 - threshold) + 1e-6


def _common(text_a: np.ndarray, which_a: np.ndarray, use_a: np.ndarray, text_b: np.ndarray, which_b: np.ndarray, use_b: np.ndarray, shingles: int) -> np.ndarray:
    """Number of shingles that each used text of one side shares with each of the other."""
    common = np.zeros((len(use_a), len(use_b)))
    cells = []
    for text, which, use in ((text_a, which_a, use_a), (text_b, which_b, use_b)):
        inside = np.isin(text, use)
        cells.append((np.searchsorted(use, text[inside]), which[inside]))
    both = np.flatnonzero(np.logical_and(*(np.bincount(which, minlength=shingles) > 0 for _, which in cells)))
    cells = [(text[inside], np.searchsorted(both, which[inside])) for text, which in cells for inside in [np.isin(which, both)]]
    for low in range(0, len(both), 4096):
        width = min(4096, len(both) - low)
        parts = []
        for (text, which), use in zip(cells, (use_a, use_b), strict=True):
            inside = (which >= low) & (which < low + width)
            part = np.zeros((len(use), width), np.float32)
            part[text[inside], which[inside] - low] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    return common


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; a short text is one shingle."""
    at, hashes = words.runs(SHINGLE)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    begin = words.first[short]
    whole = np.zeros(len(short), np.uint64)
    for n in range(SHINGLE - 1):
        inside = n < counts[short]
        whole[inside] = mix(whole[inside] + words.hashes[begin[inside] + n] + np.uint64(1))
    return np.concatenate([words.text[at], short]), np.concatenate([hashes, whole])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), MOST_ROWS):
            part = batch.slice(at, MOST_ROWS)
            for row, to, words in chunks(part.column("text")):
                signs = bag_minhash(*_shingles(words), to - row)
                filled = np.diff(words.first) > 0
                bands = signs.astype(np.uint16).reshape(-1).view(np.int64)  # four registers of 16 bits make a band
                offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1, BANDS)[filled].reshape(-1)))
                rows = part.slice(row, to - row)
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("content"), lists], ["id", "content", "bands"])


def bag_minhash(text: np.ndarray, shingle: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (texts x registers) of multisets given as rows of text number and element hash."""
    keys, weight = np.unique(text.astype(np.uint64) << np.uint64(52) | shingle >> np.uint64(12), return_counts=True)
    owner, element = (keys >> np.uint64(52)).astype(np.int64), keys << np.uint64(12)
    total = np.bincount(owner, weight, texts)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1  # intervals [0, 1), [1, 2), [2, 4), [4, 8), ...
    which = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    length = np.maximum(low, 1).astype(float)
    owner, limit = owner[which], weight[which] - low
    state = mix(element[which] + _LEVEL * level.astype(np.uint64))
    best = np.full(texts * registers, _EMPTY)
    horizon = registers * (np.log(registers) + 2) / np.maximum(total, 1)

    def step(state: np.ndarray, time: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state = mix(state + _NEXT)
        return state, time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / length

    state, time = step(state, np.zeros(len(state)), length)
    while len(state):
        due = time <= horizon[owner]
        late = [x[~due] for x in (state, time, length, owner, limit)]
        state, time, length, owner, limit = (x[due] for x in (state, time, length, owner, limit))
        waiting = [late]
        while len(state):
            drawn = mix(state ^ _LEVEL)
            inside = ((drawn >> np.uint64(40)).astype(float) / 2.0**24 * length).astype(np.int64) < limit
            register = owner * registers + ((drawn & _LOW) % np.uint64(registers)).astype(np.int64)
            point = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | mix(drawn) & _LOW
            np.minimum.at(best, register[inside], point[inside])
            state, time = step(state, time, length)
            due = time <= horizon[owner]
            waiting.append([x[~due] for x in (state, time, length, owner, limit)])
            state, time, length, owner, limit = (x[due] for x in (state, time, length, owner, limit))
        state, time, length, owner, limit = (np.concatenate(x) for x in zip(*waiting, strict=True))
        open_texts = (best.reshape(texts, registers) == _EMPTY).any(1)
        more = open_texts[owner]
        state, time, length, owner, limit = (x[more] for x in (state, time, length, owner, limit))
        horizon[open_texts] *= 1.5
    return (best & _LOW).reshape(texts, registers)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle multisets as sets of integers: the n-th copy of a shingle is an element of its own."""
    for batch in batches:
        for row, to, words in chunks(batch.column("text")):
            text, shingle = _shingles(words)
            order = np.lexsort((shingle, text))
            text, shingle = text[order], shingle[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
            at = np.arange(len(text))
            copy = at - np.maximum.accumulate(np.where(new, at, 0))
            bag = (mix(shingle + _NEXT * copy.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            offsets = np.searchsorted(text, np.arange(to - row + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, to - row), pa.ListArray.from_arrays(pa.array(offsets), pa.array(bag))], ["id", "bag"])
