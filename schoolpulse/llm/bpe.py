"""Byte-level BPE: whole texts to token ids and back, from a tokenizer file.

Each pre-token keeps its adjacent pairs in a segment tree whose leaves hold the
pair's merge rank and place. The root is the leftmost pair of lowest rank; a
merge changes three leaves and the nodes above them, and encoding ends when
the root holds no mergeable pair. Many pre-tokens are merged side by side as
rows of one array, and each worker remembers those it has met.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
NONE = np.int64(1) << 62
REMEMBERED = 150_000
"""New pre-tokens after which a worker forgets those that it hasn't met since the last time."""
TREE_CELLS = 1 << 19


def _byte_characters() -> dict[str, int]:
    """The characters by which tokenizer files write bytes: printable ones stand for themselves, others follow 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of one tokenizer definition (the JSON text of a byte-level BPE file)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, to_byte = spec["model"]["vocab"], _byte_characters()
        size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.bytes_of: list[bytes] = [b""] * size
        for token, number in vocab.items():
            self.bytes_of[number] = bytes(to_byte[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, number in self.special.items():
            self.bytes_of[number] = content.encode()
        self.of_byte = np.array([vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.split = regex.compile(PATTERN)
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(marks)})") if marks else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of pairs of token ids; NONE where they don't merge or one is missing (-1)."""
        if not len(self.pairs):
            return np.full(left.shape, NONE)
        wanted = left << 32 | right & 0xFFFFFFFF
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.rank[at], NONE)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Token ids (little-endian, 32 bits each) of words no longer than `width`, a power of two."""
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        place = np.arange(width)
        inside = place < lengths[:, None]
        tokens = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        tokens[:, :width][inside] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after = np.where(place + 1 < lengths[:, None], place + 1, width)
        after = np.concatenate([after, np.full((n, 1), width)], 1)
        before = np.concatenate([np.broadcast_to(np.where(place > 0, place - 1, width), (n, width)), np.full((n, 1), width)], 1)
        tree = np.full((n, 2 * width), NONE)
        rank = self.ranks(tokens[:, :width], np.take_along_axis(tokens, after[:, :width], 1))
        tree[:, width:] = np.where(rank < NONE, rank * width + place, NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            rank, left = np.divmod(tree[row, 1], width)
            right = after[row, left]
            tokens[row, left] = self.merged[rank]
            tokens[row, right] = -1
            after[row, left] = beyond = after[row, right]
            before[row, beyond] = left
            first = before[row, left]
            leaves = np.stack([left, right, first])
            fresh = np.stack([self.ranks(tokens[row, left], tokens[row, beyond]), np.full(len(row), NONE),
                              self.ranks(tokens[row, first], tokens[row, left])])
            fresh = np.where(fresh < NONE, fresh * width + leaves, NONE)
            rows, real = np.broadcast_to(row, leaves.shape), leaves < width
            rows, node = rows[real], leaves[real] + width
            tree[rows, node] = fresh[real]
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            row = row[tree[row, 1] < NONE]
        tokens = tokens[:, :width]
        kept = tokens >= 0
        flat, ends = tokens[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def learn(self, words: set[str]) -> None:
        """Encode pre-tokens that aren't known yet, those of similar length together."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(1 << max(1, (len(word.encode()) - 1).bit_length()), []).append(word)
        for width, alike in by_width.items():
            step = max(1, TREE_CELLS // width)
            for at in range(0, len(alike), step):
                part = alike[at : at + step]
                self.known.update(zip(part, self.merge([w.encode() for w in part], width), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        split = [self._pieces(t) for t in texts]
        fresh = {w for words in split for w in words if w not in self.known}
        again = fresh & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        self.learn(fresh - again)
        coded = [b"".join([self.known[w] for w in words]) for words in split]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        return coded

    def _pieces(self, text: str) -> list[str]:
        if self.marks is None or not self.marks.search(text):
            return self.split.findall(text)
        for mark, number in self.special.items():
            self.known[mark] = np.array([number], "<u4").tobytes()
        parts = self.marks.split(text)
        return [w for n, part in enumerate(parts) for w in ([part] if n % 2 else self.split.findall(part))]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no UTF-8 become replacement characters."""
        if len(ids) < 2:
            return b"".join(self.bytes_of[i] for i in ids).decode("utf-8", "replace")
        return b"".join(itemgetter(*ids.tolist())(self.bytes_of)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def tokenizer(definition: str) -> ByteBpe:
    """The tokenizer of a definition, made once in each worker."""
    return ByteBpe(definition)


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the binary column `ids`: the tokens of `text` as little-endian 32-bit integers.

    All other columns stay. A null text is an empty one and has no tokens; the
    contents of special tokens in a text become those tokens. With `decoded`,
    a column of that name holds the text decoded from the tokens: the same
    worker does both, where a `decode_tokens` behind this would need a second
    worker with a tokenizer of its own.
    """
    docs = docs.drop(ids, *([decoded] if decoded else []))
    schema = docs.withColumn(ids, F.lit(b"")).schema
    if decoded:
        schema = schema.add(decoded, "string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(definition)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = ["" if t is None else t for t in part.column(text).to_pylist()]
                coded = bpe.encode(texts)
                part = part.append_column(ids, pa.array(coded, pa.binary()))
                if decoded:
                    part = part.append_column(decoded, pa.array([bpe.decode(np.frombuffer(b, "<u4")) for b in coded], pa.string()))
                yield part

    return docs.mapInArrow(encode, schema)


def decode_tokens(tokens: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column `text`: what the tokens in the binary column `ids` stand for; null for null."""
    schema = tokens.drop(text).withColumn(text, F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(definition)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                out = [None if b is None else bpe.decode(np.frombuffer(b, "<u4")) for b in part.column(ids).to_pylist()]
                yield part.append_column(text, pa.array(out, pa.string()))

    return tokens.drop(text).mapInArrow(decode, schema)
