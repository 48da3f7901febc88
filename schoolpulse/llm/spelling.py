"""Spelling variants: rare words that are one letter away from a much more frequent one.

Letters are hashed to a few symbols. Every reduced word is joined with the full
one-edit neighbourhoods of all reduced words, which holds every true pair and a
few chance ones; the words themselves decide. A reduced alphabet keeps the
neighbourhoods small: they grow with the number of symbols, not of letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.sources.sinks import cut_lineage

WORD = regex.compile(r"[a-zÀ-ÿ]+")
GAP = regex.compile(r"[^a-zÀ-ÿ]")
PIECE = 1 << 20
"""Characters whose words are counted at once; a longer word stays whole."""
HELD_WORDS = 300_000
"""Different words that a task counts before it passes them on."""
SYMBOLS = 8
CELLS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def lower_ascii(text: str) -> str:
    """A-Z in lower case; other capitals stay."""
    return text.encode().lower().decode()


def pieces(text: str) -> Iterator[str]:
    """Parts of a lower-case text, cut between words."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + PIECE)
        to = gap.end() if gap else len(text)
        yield text[at:to]
        at = to


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every word (word, n) in all texts.

    Words are whole runs of A-Z, a-z and the characters U+00C0 to U+00FF, with
    A-Z in lower case. A null text has none. Tasks count before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for body in batch.column(0):
                for piece in pieces(lower_ascii(body.as_py() or "")):
                    found.update(WORD.findall(piece))
                if len(found) > HELD_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(words: list[str]) -> np.ndarray:
    """Symbols 1 to SYMBOLS of words of one length, a row for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)
    return (letters * _BASE >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def reduced(words: list[str]) -> np.ndarray:
    """Key of every reduced word, for words of one length."""
    symbols = _symbols(words)
    return (symbols * _powers(symbols.shape[1])).sum(1, dtype=np.uint64)


def neighbourhood(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Number of a word and key of a reduced word at most one edit away from it, each pair once, for words of one length."""
    symbols = _symbols(words)
    n, length = symbols.shape
    power = _powers(length + 1)
    before = np.zeros((n, length + 1), np.uint64)
    np.cumsum(symbols * power[:length], 1, out=before[:, 1:])
    total = before[:, -1:]
    yield np.arange(n), total[:, 0]
    # Of equal symbols side by side only the last is left out, and none is put in before its equal: the results differ.
    shorter = before[:, :-1] + (total - before[:, 1:]) * _BACK
    last = np.ones(symbols.shape, bool)
    last[:, :-1] = symbols[:, :-1] != symbols[:, 1:]
    yield np.nonzero(last)[0], shorter[last]
    longer = before + (total - before) * _BASE
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        other = np.ones((n, length + 1), bool)
        other[:, :-1] = symbols != symbol
        yield np.nonzero(other)[0], (longer + symbol * power)[other]
        other = other[:, :-1]
        yield np.nonzero(other)[0], (total + (symbol - symbols) * power[:length])[other]


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Ids and words of one length at a time, about CELLS letters together."""
    for batch in batches:
        ids, words = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            step = max(1, CELLS // int(length))
            for start in range(0, len(at), step):
                part = at[start : start + step]
                yield ids[part], words[part].tolist()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, words in _by_length(batches):
        yield pa.RecordBatch.from_pydict({"other": ids, "key": reduced(words).view(np.int64)})


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, words in _by_length(batches):
        for row, key in neighbourhood(words):
            yield pa.RecordBatch.from_pydict({"id": ids[row], "key": key.view(np.int64)})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced character apart: id, word, n, near, near_n, both ways round.

    `words` has one row per non-empty word: id (long), word, n.
    """
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = words.select("id", "word").repartition(tasks, "id")
    known = spread.mapInArrow(_keys, "other long, key long")
    candidates = spread.mapInArrow(_around, "id long, key long").join(known, "key").where("id != other").select("id", "other")
    near = words.select(F.col("id").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (candidates.join(near, "other").join(words, "id")
            .where(F.levenshtein("word", "near", 1) == 1).select("id", "word", "n", "near", "near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) from form to form: (word, root). Chains halve with every round, and must not be circles."""
    hops = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = hops.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        hops = cut_lineage(hops.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        if hops.where("_moved").isEmpty():
            return hops.select("word", "root")
        hops = hops.select("word", "root")


def spelling_variants(counts: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word: word, form, root, n, n_near, form_n.

    `counts` holds words and their occurrences (word, n), as from `word_counts`.
    Words are those of `least_length` characters and `least_count` occurrences
    or more. `n_near` counts the words one character away. The form is the most
    frequent of these (the smallest in code-point order among equals) if it is
    at least `ratio` (over 1) times as frequent as the word, else null; `root`
    follows forms to the last one, and is the word itself without one.
    """
    kept = counts.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    words = cut_lineage(kept.select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("id").agg(F.count("*").alias("n_near"), most.alias("most"))
    usual = F.when(-F.col("most.less") >= F.col("n") * ratio, F.struct(F.col("most.near").alias("form"), (-F.col("most.less")).alias("form_n")))
    judged = cut_lineage(words.join(near, "id", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), usual.alias("usual"))
                         .select("word", "n", "n_near", "usual.form", "usual.form_n"))
    roots = last_forms(judged.where("form is not null"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
