"""Approximate nearest neighbours by cosine, through a hierarchical k-means tree.

The tree is fitted to a bounded sample; every vector is then put into its leaf.
A query opens nodes best bin first, from a priority queue ordered by the
nearness of their centres. How many leaves it opens is calibrated: a few
queries are compared with all vectors, and visits widen until the leaves hold
the wanted share of their true neighbours.

Leaves are compared in blocks of bounded size, so a leaf with a third of all
vectors is spread over many tasks. Of equal vectors in a batch only the smallest
ids can be among the nearest, and only these go on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.sources.sinks import cut_lineage

SAMPLE = 20_000
"""Vectors the tree is fitted to, about."""
BRANCHES, LEAF_SAMPLE = 8, 50
CALIBRATION = 200
"""Queries compared with all vectors to calibrate the number of visits, about."""
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000
RESULT = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Nodes of the tree: unit centres, children, and the leaf number (-1 inside)."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, rows: np.ndarray, centre: np.ndarray, rng: np.random.Generator) -> int:
        """Add the subtree of these unit vectors; returns its node."""
        node = len(self.centres)
        self.centres.append(centre)
        self.children.append([])
        self.leaf.append(-1)
        split = _kmeans(rows, rng) if len(rows) > LEAF_SAMPLE else None
        if split is None:
            self.leaf[node] = self.leaves
            self.leaves += 1
        else:
            for part, mean in split:
                self.children[node].append(self.grow(part, mean, rng))
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each unit vector, by the nearest child at every level."""
        out = np.zeros(len(rows), np.int32)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if self.leaf[node] >= 0:
                out[own] = self.leaf[node]
            elif len(own):
                nearest = (rows[own] @ np.stack([self.centres[c] for c in self.children[node]]).T).argmax(1)
                waiting += [(c, own[nearest == n]) for n, c in enumerate(self.children[node])]
        return out

    def visits(self, near: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order, given the nearness of a query to every node's centre."""
        queue = [(-float(near[0]), 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            for child in self.children[node]:
                heapq.heappush(queue, (-float(near[child]), child))


def _kmeans(rows: np.ndarray, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Up to BRANCHES clusters with their unit means; None if the rows can't be told apart."""
    centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
    for _ in range(12):
        own = (rows @ centres.T).argmax(1)
        used = np.unique(own)
        centres = np.stack([_unit(rows[own == n].sum(0)[None])[0] for n in used])
    own = (rows @ centres.T).argmax(1)
    parts = [(rows[own == n], centres[n]) for n in np.unique(own)]
    return parts if len(parts) > 1 else None


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows divided by their length; lengths are summed row by row, so equal rows give equal results."""
    rows = np.asarray(rows, float)
    scale = np.abs(rows).max(1, keepdims=True)
    rows = rows / np.where(scale > 0, scale, 1)
    length = np.sqrt((rows * rows).sum(1, keepdims=True))
    return rows / np.where(length > 0, length, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null or zero, and all its components finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.95, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The `k` nearest other vectors of each query: (query_id, rank, vec_id, score).

    `queries` is a condition on `vectors` that marks the queries. `score` is
    the cosine in double precision; ties go to the smaller id. Vectors that are
    null or zero or that hold null or non-finite components take no part;
    neither do rows without an id. Vectors of each length are searched among
    themselves. Repeated rows count once.
    """
    rows = (vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                    F.coalesce(queries, F.lit(False)).alias("query")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.sum(F.col("query").cast("int")).alias("q")).collect()
    found = vectors.sparkSession.createDataFrame([], RESULT)
    for size in sizes:
        if size["q"]:
            found = found.unionByName(_search(rows.where(F.size("vector") == size["size"]), size["size"], size["n"], size["q"], k, recall))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(rows: DataFrame, size: int, count: int, queries: int, k: int, recall: float) -> DataFrame:
    """Neighbours of the marked rows among all rows, which hold `count` vectors of one `size` (RESULT)."""
    kind = rows.schema["vector"].dataType.simpleString()
    drawn = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    testing = F.col("query") & (drawn("calibrate") < CALIBRATION / queries)  # kept out of the sample, so that recall is measured on unseen vectors
    fitted = _one(rows.where(~testing & (drawn("fit") < SAMPLE / count)).orderBy("id").select("vector").toArrow().column(0))
    sample = _unit(_matrix(fitted)) if len(fitted) else np.zeros((0, size))
    tree = Tree()
    tree.grow(sample, _unit(sample.sum(0)[None])[0] if len(sample) else np.zeros(size), np.random.default_rng(0))
    centres = np.stack(tree.centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch.column("vector"))
                batch = batch.take(pa.array(_least_copies(matrix, batch.column("id").to_numpy(), k + 1)))
                yield batch.append_column("leaf", pa.array(tree.place(_unit(_matrix(batch.column("vector"))))))

    placed = cut_lineage(rows.select("id", "vector").mapInArrow(place, f"id long, vector {kind}, leaf int"))
    held = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    asked = rows.where("query").select("id", "vector")
    visits = _calibrate(tree, centres, placed, rows.where(testing).select("id", "vector").dropDuplicates(["id"]), k, recall)

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _unit(_matrix(batch.column("vector"))) @ centres.T if len(batch) else []
            lists = []
            for row in near:
                opened, seen = [], 0
                for leaf in tree.visits(row):
                    if len(opened) >= visits and seen > k:
                        break
                    opened.append(leaf)
                    seen += held.get(leaf, 0)
                lists.append(opened)
            yield batch.append_column("leaves", pa.array(lists, pa.list_(pa.int32())))

    probes = cut_lineage(asked.mapInArrow(open_leaves, f"id long, vector {kind}, leaves array<int>")
                         .select("id", "vector", F.explode("leaves").alias("leaf")))
    wanted = {r["leaf"]: r["count"] for r in probes.groupBy("leaf").count().collect()}
    parts = rows.sparkSession.createDataFrame(
        [(leaf, -(-held[leaf] // BLOCK_ROWS), -(-n // BLOCK_QUERIES)) for leaf, n in wanted.items() if leaf in held],
        "leaf int, row_blocks int, query_blocks int")
    salt = F.xxhash64("id", F.lit("block"))
    left = (placed.join(F.broadcast(parts), "leaf").withColumn("row_block", F.pmod(salt, "row_blocks").cast("int"))
            .withColumn("query_block", F.explode(F.expr("sequence(0, query_blocks - 1)"))))
    right = (probes.join(F.broadcast(parts), "leaf").withColumn("query_block", F.pmod(salt, "query_blocks").cast("int"))
             .withColumn("row_block", F.explode(F.expr("sequence(0, row_blocks - 1)"))))
    block, columns = ["leaf", "row_block", "query_block"], ["leaf", "row_block", "query_block", "id", "vector"]

    def compare(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(candidates) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _nearest(*(x for t in (asked, candidates) for x in _distinct(_one(t.column("id")).to_numpy(), _matrix(_one(t.column("vector"))))), k)

    return left.select(*columns).groupBy(*block).cogroup(right.select(*columns).groupBy(*block)).applyInArrow(compare, RESULT)


def _distinct(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors without repeated rows; an id with two vectors keeps both."""
    rows = np.rec.fromarrays([ids, _as_items(matrix)])
    first = np.sort(np.unique(rows, return_index=True)[1])
    return ids[first], _unit(matrix[first])


def _as_items(matrix: np.ndarray) -> np.ndarray:
    """Each row as one item that can be sorted."""
    return np.ascontiguousarray(matrix).view([("", matrix.dtype)] * matrix.shape[1]).ravel()


def _one(column: pa.ChunkedArray) -> pa.Array:
    column = column.combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _least_copies(matrix: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Rows that are among the `most` smallest ids of their equal vectors."""
    _, same = np.unique(_as_items(matrix), return_inverse=True)
    order = np.lexsort((ids, same))
    order = order[np.r_[True, (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0)]]  # repeated rows once
    at = np.arange(len(order))
    new = np.r_[True, same[order][1:] != same[order][:-1]]
    return np.sort(order[at - np.maximum.accumulate(np.where(new, at, 0)) < most])


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pa.Table:
    """The k best rows of each query, other than itself, scored row by row so that equal vectors tie."""
    out = []
    for at in range(0, len(query_ids), 256):
        part = queries[at : at + 256]
        rough = part @ rows.T
        rough[query_ids[at : at + 256, None] == ids] = -np.inf
        least = np.partition(rough, -k, 1)[:, -k, None] if len(ids) > k else np.full((len(part), 1), -np.inf)
        query, row = np.nonzero((rough >= least - 1e-12) & (rough > -np.inf))
        score = (part[query] * rows[row]).sum(1)
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < k
        out.append((query_ids[at + query[best]], ids[row[best]], score[best]))
    return pa.table({n: np.concatenate(x) for n, x in zip(("query_id", "vec_id", "score"), zip(*out, strict=True), strict=True)})


def _calibrate(tree: Tree, centres: np.ndarray, placed: DataFrame, sample: DataFrame, k: int, recall: float) -> int:
    """Leaves to open so that the sampled queries find `recall` of their true neighbours."""
    asked = sample.orderBy("id").toArrow()
    if not len(asked) or tree.leaves == 1:
        return 1
    ids, queries = _one(asked.column("id")).to_numpy(), _unit(_matrix(_one(asked.column("vector"))))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = batch.column("id").to_numpy()
                best = _nearest(ids, queries, *_distinct(own, _matrix(batch.column("vector"))), k)
                leaf = dict(zip(own.tolist(), batch.column("leaf").to_pylist(), strict=True))
                best = best.append_column("leaf", pa.array([leaf[i] for i in best.column("vec_id").to_pylist()], pa.int32()))
                yield from best.to_batches()

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (placed.mapInArrow(exact, "query_id long, vec_id long, score double, leaf int")
            .distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).collect())
    turn = {int(i): {leaf: n for n, leaf in enumerate(tree.visits(row))} for i, row in zip(ids, queries @ centres.T, strict=True)}
    needed = np.array([turn[r["query_id"]][r["leaf"]] + 1 for r in true])
    visits = 1
    while len(needed) and visits < tree.leaves and (needed <= visits).mean() < recall:
        visits += 1
    return visits
