"""Alignment of two tokenizers: where tokens of both end at the same byte of a text.

The token ends of both are two ascending lists. Their merged order is cut by
diagonals into pieces of equal work: binary searches, one for each diagonal and
all at once, say how far each list reaches into the merged order there. Pieces
are merged on their own and emit the ends they share; the shared ends of
neighbouring pieces, put in a row, bound the groups, also those that span pieces.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.llm.bpe import PATTERN, ByteBpe

PIECE = 1 << 14
"""Tokens of both tokenizers in one piece of the merged order."""
BATCH_BYTES = 1 << 20
"""Text encoded at once; a longer text is encoded by itself."""
BROADCAST_PAIRS = 1_000_000
"""Pairs of token ids up to which their counts are sent to every executor (about 60 MB)."""
LONG_BLANK = regex.compile(r"\p{White_Space}{5000}")
"""White space that the fast encoder's pattern can't take in one run."""
ID_BITS = 22
COLUMNS = "n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:long>>"


class Tokens:
    """Both tokenizers with the bytes of every token. Strings of special tokens in a text are ordinary text."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        self.exact = ByteBpe(definition)
        self.exact.marks = None
        self.bytes_a = self.exact.bytes_of
        special = set(self.exact.special.values())
        ranks = {token: number for number, token in enumerate(self.bytes_a) if number not in special}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = [self._piece_bytes(n) for n in range(self.b.get_piece_size())]
        self.length_a, self.length_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.bytes_a, self.bytes_b))
        size = max(len(self.bytes_a), len(self.bytes_b))
        self.written = np.array([f"{n}{mark}" for n in range(size) for mark in ",|;"], object)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()

    def _encode_a(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return np.frombuffer(self.exact.encode([text])[0], "<u4").tolist()
        return self.a.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text by both; none where the tokens of one don't spell blank + text."""
        a = [self._encode_a(f" {t}") if t else [] for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for n, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or _spelled(self.bytes_a, a[n]) != whole or _spelled(self.bytes_b, b[n]) != whole:
                a[n] = b[n] = []
        return a, b


@functools.lru_cache(maxsize=1)
def _tokens(definition: str, model: bytes) -> Tokens:
    return Tokens(definition, model)


def _spelled(table: list[bytes], ids: list[int]) -> bytes:
    return b"".join(itemgetter(*ids)(table)) if len(ids) > 1 else b"".join(table[i] for i in ids)


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in `a` and in `b` (ascending, no value twice) of the values that both hold."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(diagonal), bool)
        first[open] = a[middle[open]] <= b[diagonal[open] - middle[open] - 1]
        low, high = np.where(open & first, middle + 1, low), np.where(open & ~first, middle, high)
    to_a, to_b = low, diagonal - low
    inner = np.flatnonzero((to_a > 0) & (to_b < len(b)))
    to_b[inner] += a[to_a[inner] - 1] == b[to_b[inner]]  # equal ends fall into one piece
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a0, a1, b0, b1 in zip(to_a[:-1], to_a[1:], to_b[:-1], to_b[1:], strict=True):
        if a0 < a1 and b0 < b1:
            at = np.searchsorted(b[b0:b1], a[a0:a1])
            both = b[b0 + np.minimum(at, b1 - b0 - 1)] == a[a0:a1]
            in_a.append(a0 + np.flatnonzero(both))
            in_b.append(b0 + at[both])
    return np.concatenate(in_a), np.concatenate(in_b)


def _aligned(tokens: Tokens, texts: list[str]) -> pa.StructArray:
    """Counts, groups and links (COLUMNS) of some texts."""
    per_a, per_b = tokens.encode(texts)
    n_a, n_b = (np.fromiter(map(len, p), np.int64, len(p)) for p in (per_a, per_b))
    a, b = (np.fromiter(chain.from_iterable(p), np.int64, n.sum()) for p, n in ((per_a, n_a), (per_b, n_b)))
    in_a, in_b = common_ends(np.cumsum(tokens.length_a[a]), np.cumsum(tokens.length_b[b]))
    # Every text ends a group. Written out, a group's tokens of A come first, then those of B.
    first = np.searchsorted(in_a, np.concatenate([[0], np.cumsum(n_a)]))
    size_a, size_b = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
    out = np.empty(len(a) + len(b), np.int64)
    mark = np.zeros(len(a), np.int64)
    mark[in_a] = 1
    out[np.arange(len(a)) + np.repeat(in_b + 1 - size_b, size_a)] = a * 3 + mark
    mark = np.zeros(len(b), np.int64)
    mark[in_b] = 2
    out[np.arange(len(b)) + np.repeat(in_a + 1, size_b)] = b * 3 + mark
    written, ends = tokens.written[out].tolist(), np.cumsum(n_a + n_b).tolist()
    groups = ["".join(written[start:end])[:-1] for start, end in zip([0, *ends[:-1]], ends, strict=True)]
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    links, times = np.unique((text << 2 * ID_BITS) + (a[in_a] << ID_BITS) + b[in_b], return_counts=True)
    bounds = np.searchsorted(links >> 2 * ID_BITS, np.arange(len(texts) + 1)).astype(np.int32)
    ids = [pa.array((links >> shift & (1 << ID_BITS) - 1).astype(np.int32)) for shift in (ID_BITS, 0)]
    pairs = pa.StructArray.from_arrays([*ids, pa.array(times)], ["a", "b", "n"])
    columns = [pa.array(n_a), pa.array(n_b), pa.array(np.diff(first)), pa.array(groups, pa.string()), pa.ListArray.from_arrays(bounds, pairs)]
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups", "links"])


def align_texts(docs: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """Align the tokens of blank + text by a byte-level BPE file (A) and of text by a sentencepiece model (B).

    `text` goes, other columns stay, and these come: n_a and n_b (tokens),
    n_groups, `groups` (`a1,a2|b1;a3|b2,b3`: the ids between common ends), and
    `links`, the pairs of ids that end together and how often. Texts that are
    null, empty or not spelled by both have no tokens.
    """
    others = [c for c in docs.columns if c not in (text, "n_a", "n_b", "n_groups", "groups", "links")]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others), COLUMNS])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(definition, model)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            sizes = np.cumsum([len(t) for t in texts])
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BATCH_BYTES, "right")))
                found = _aligned(tokens, texts[at:to])
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *found.flatten()], [*others, *(f.name for f in found.type)])
                at = to

    return docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text}`")).mapInArrow(align, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts (a, b, count), and whether no id links more with that b (best)."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, counts: DataFrame, row: str) -> DataFrame:
    """Per row of `aligned`: n_links, n_best (links that are the best of their b), and the sum of the counts of its links.

    `row` tells rows apart. `aligned` and `counts` should be stored tables, as they are read more than once.
    """
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select(row, F.inline("links")).join(counts, ["a", "b"])
    sums = links.groupBy(row).agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                  F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return aligned.drop("links").join(sums, row, "left").fillna(0, ["n_links", "n_best", "count_sum"])
