"""Language model scores of texts from a hidden Markov model of their words.

The model walks through latent states; each state emits classes of words, and a
class emits its words by their frequency in the training texts. Frequent words
are classes of their own, all others share classes by their last letters, so
states learn languages and styles while every word keeps an exact probability.

Baum-Welch runs over all training texts, whole, until their likelihood settles:
each partition adds up its expected counts, and only their sums, of a size fixed
by the model, reach the driver. A first guess comes from a bounded sample. Long
texts are walked through in segments side by side; a segment's likelihood by its
first and last state joins it to its neighbours, so that no transition is lost. Scores come from the scaled forward
recursion over whole texts. Counts of rare words never leave the executors:
they are joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.words import Words, chunks, mix, text_buffers
from schoolpulse.sources.sinks import cut_lineage

STATES = 8
OWN_CLASS, KNOWN_WORDS = 4_000, 200_000
"""Most words that are classes of their own, and most whose counts every task holds."""
ENDINGS = 1024
END = OWN_CLASS + ENDINGS
"""The class of the end of a text."""
CLASSES = END + 1
SAMPLE_TEXTS, GUESSES = 1_000, 4
"""Texts of the first guess, about, and random guesses of which the most likely one is taken."""
COUNTED_TEXTS = 4_000
"""Texts whose words are counted before their counts are shuffled."""
SEGMENT, BLOCK = 1024, 1 << 19
"""Words in a row that Baum-Welch walks through step by step, and words it holds at once. Segments of longer texts are joined exactly."""
SETTLED = 0.001
"""Baum-Welch ends when a round raises the log10 probability of a word by less than this."""


@dataclass
class Vocabulary:
    """Frequent words with their counts and classes, and the totals of all words."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    ends: int
    class_log: np.ndarray
    """log10 of each class's denominator; 0 for classes of one word."""

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of every word; the count of words that aren't held is -1."""
        if not len(self.hashes):
            return OWN_CLASS + _ending(words), np.full(len(words.begin), -1)
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        held = self.hashes[at] == words.hashes
        own = held & (self.classes[at] < OWN_CLASS)
        return np.where(own, self.classes[at], OWN_CLASS + _ending(words)), np.where(held, self.counts[at], -1)


def _ending(words: Words) -> np.ndarray:
    """A number below ENDINGS for the last two bytes of each word."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = words.data[np.maximum(words.end - 2, words.begin)].astype(np.uint64)
    return (mix(last << np.uint64(8) | before) % np.uint64(ENDINGS)).astype(np.int64)


def read_vocabulary(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Word counts of all `texts` (column text): what every task holds, and the table (hash, n) of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), COUNTED_TEXTS):
                parts = [(w.hashes, _ending(w)) for _, _, w in chunks(batch.column("text").slice(at, COUNTED_TEXTS), lower=True)]
                hashes, endings = (np.concatenate(x) for x in zip(*parts, strict=True))
                word, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(endings[at].astype(np.int32)), pa.array(n)], ["hash", "ending", "n"])

    table = cut_lineage(texts.select("text").mapInArrow(count, "hash long, ending int, n long")
                        .groupBy("hash").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")))
    ends = texts.count()
    steps = F.floor(F.log2("n") * 16).cast("int").alias("step")  # counts on a fine logarithmic scale: a few hundred steps
    sizes = sorted(((r["step"], r["count"]) for r in table.groupBy(steps).count().collect()), reverse=True)
    least, total = 1 << 30, 0
    for step, n in sizes:
        total += n
        if total > KNOWN_WORDS:
            break
        least = step
    held = table.where(F.floor(F.log2("n") * 16) >= least).toArrow()
    hashes, counts, endings = (held.column(c).to_numpy() for c in ("hash", "n", "ending"))
    order = np.lexsort((hashes, -counts))
    classes = OWN_CLASS + endings.astype(np.int64)
    classes[order[:OWN_CLASS]] = np.arange(min(OWN_CLASS, len(order)))
    tails = table.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    denominator = np.ones(CLASSES)
    tokens = distinct = 0
    for row in tails:
        denominator[OWN_CLASS + row["ending"]] += row["n"] + row["words"]
        tokens, distinct = tokens + row["n"], distinct + row["words"]
    own = order[:OWN_CLASS]
    np.subtract.at(denominator, OWN_CLASS + endings[own], counts[own] + 1)
    by_hash = np.argsort(hashes.view(np.uint64))
    return Vocabulary(hashes.view(np.uint64)[by_hash], counts[by_hash], classes[by_hash], tokens + ends, distinct + bool(ends), ends,
                      np.log10(denominator)), table.select("hash", "n")


@dataclass
class Model:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # states x classes

    @classmethod
    def of_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        """Probabilities from expected counts, with a little added to each so that nothing is impossible."""
        prior = (emit.sum(0) + 0.1) / (emit.sum() + 0.1 * CLASSES)
        emit = emit + 5.0 * prior
        return cls((start + 0.1) / (start + 0.1).sum(), (move + 0.1) / (move + 0.1).sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    @classmethod
    def of_totals(cls, total: np.ndarray) -> Model:
        """The same from one array: states x start, move and emit."""
        return cls.of_counts(total[:, 0], total[:, 1 : 1 + STATES], total[:, 1 + STATES :])

    def expect(self, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, float]:
        """Expected counts (states x start, move and emit) over the sequences classes[first[i]:first[i + 1]], and their log10 likelihood."""
        bounds, opens = _segments(first)
        before, after = self._joints(classes, bounds, opens)
        total, likelihood, low = np.zeros((STATES, 1 + STATES + CLASSES)), 0.0, 0
        while low < len(opens):
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + BLOCK, "right")) - 1)
            part = slice(low, high)
            counts, log = self._expect_segments(classes[bounds[low] : bounds[high]].astype(np.intp), bounds[low : high + 1] - bounds[low], opens[part], before[part], after[part])
            total, likelihood, low = total + counts, likelihood + log, high
        return total, likelihood

    def _expect_segments(self, classes: np.ndarray, bounds: np.ndarray, opens: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, float]:
        """Expected counts of segments, given the states `before` each and what its last state means for the words `after` it."""
        order, begin, active = _side_by_side(bounds[:-1], np.diff(bounds))
        opens, before, after = opens[order], before[order], after[order]
        emit, move = self.emit.T.astype(np.float32), self.move.astype(np.float32)
        prior = np.where(opens[:, None], self.start, before @ self.move).astype(np.float32)
        sums = np.ones((STATES, STATES), np.float32)  # short rows add up faster by multiplication
        forward, scaled, likelihood = [], [], 0.0
        for t, n in enumerate(active):
            emitted = emit[classes[begin[:n] + t]]
            now = (prior if t == 0 else forward[-1][:n] @ move) * emitted
            scale = now @ sums
            now /= scale
            emitted /= scale
            forward.append(now)
            scaled.append(emitted)
            likelihood += float(np.log10(scale[:, 0]).sum(dtype=float))
        moved, held, beta = np.zeros((STATES, STATES)), np.zeros((len(classes), STATES), np.float32), after[:0]
        for t in range(len(active) - 1, -1, -1):
            n, on = active[t], len(beta)
            grown = np.empty((n, STATES), np.float32)
            if on < n:
                grown[on:] = after[on:n] / ((forward[t][on:] * after[on:n]) @ sums)
            if on:
                later = scaled[t + 1]
                later *= beta
                np.matmul(later, move.T, out=grown[:on])
                moved += forward[t][:on].T @ later
            share = forward[t] * grown
            held[begin[:n] + t] = share
            beta = grown
        moved += before[~opens].T @ (share[~opens] / prior[~opens])
        emissions = np.stack([np.bincount(classes, held[:, s], CLASSES) for s in range(STATES)])
        return np.concatenate([share[opens].sum(0, dtype=float)[:, None], self.move * moved, emissions], 1), likelihood

    def _joints(self, classes: np.ndarray, bounds: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the segments of one text tell each other.

        Per segment: the probabilities of the states at the end of the one
        before it, and the likelihood of all words after it by its last state.
        """
        before, after = np.zeros((len(opens), STATES), np.float32), np.ones((len(opens), STATES), np.float32)
        ends = np.append(opens[1:], True)
        tied = np.flatnonzero(~opens | ~ends)
        paths = self._paths(classes, bounds[tied], bounds[tied + 1] - bounds[tied])
        for k, path in zip(tied, paths, strict=True):
            if not ends[k]:
                state = (self.start if opens[k] else before[k] @ self.move) @ path
                before[k + 1] = state / state.sum()
        for k, path in zip(tied[::-1], paths[::-1], strict=True):
            if not opens[k]:
                state = self.move @ (path @ after[k])
                after[k - 1] = state / state.sum()
        return before, after

    def _paths(self, classes: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Likelihood of each segment by its first and last state, up to a factor."""
        order, begin, active = _side_by_side(begin, length)
        emit, move = (self.emit / self.emit.max(0)).T.astype(np.float32), self.move.astype(np.float32)
        paths = np.eye(STATES, dtype=np.float32) * emit[classes[begin]][:, None]
        for t, n in enumerate(active[1:], 1):
            now = (paths[:n].reshape(-1, STATES) @ move).reshape(-1, STATES, STATES) * emit[classes[begin[:n] + t]][:, None]
            paths[:n] = now / now.sum((1, 2), keepdims=True) if t % 4 == 0 else now
        out = np.empty(paths.shape)
        out[order] = paths
        return out

    def log_likelihood(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 of the probability of every sequence, by the scaled forward recursion."""
        order, begin, active = _side_by_side(first[:-1], np.diff(first))
        total, emit, state = np.zeros(len(order)), self.emit.T.copy(), None
        for t, n in enumerate(active):
            state = (self.start if t == 0 else state[:n] @ self.move) * emit[classes[begin[:n] + t]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state = state / scale[:, None]
        out = np.empty(len(order))
        out[order] = total
        return out


def _sequences(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all texts with the end of each, the bounds of the texts, and the counts of the words."""
    classes, counts = vocabulary.look_up(words)
    return np.insert(classes, words.first[1:], END), words.first + np.arange(len(words.first)), counts


def _side_by_side(begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of sequences by length, longest first, where each begins, and how many go on at every step."""
    order = np.argsort(-length, kind="stable")
    steps = np.arange(1, length.max(initial=0) + 1)
    return order, begin[order], np.searchsorted(-length[order], -steps, "right")


def _segments(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of segments of up to SEGMENT words, and whether each opens a text."""
    parts = -(-np.diff(first) // SEGMENT)
    offset = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(first[:-1], parts) + offset * SEGMENT, first[-1]), offset == 0


def fit(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Baum-Welch over all `texts` (text, draw) until their likelihood settles, from a first guess made on a bounded sample.

    `draw` is a hash of the row; the rows with the smallest ones are the sample.
    """

    def classes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in chunks(batch.column("text"), lower=True):
                classes, first, _ = _sequences(words, vocabulary)
                data = [pa.py_buffer((first * 2).astype(np.int64)), pa.py_buffer(classes.astype(np.int16))]
                lists = pa.Array.from_buffers(pa.large_binary(), to - row, [None, *data]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("draw").slice(row, to - row), lists], ["draw", "classes"])

    # Words are looked up once; every round reads their classes, two bytes each.
    stored = cut_lineage(texts.mapInArrow(classes_of, "draw long, classes binary"))
    share = min(1.0, SAMPLE_TEXTS / max(1, vocabulary.ends))
    drawn = stored.where(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003).select("classes").toArrow().column(0).to_pylist()
    flat, first = _stored_sequences(pa.array(sorted(drawn), pa.binary()))
    rng = np.random.default_rng(0)
    base = np.bincount(flat, minlength=CLASSES)

    def improve(model: Model, rounds: int) -> tuple[float, Model]:
        reached = 0.0
        for _ in range(rounds if len(flat) else 0):
            counts, reached = model.expect(flat, first)
            model = Model.of_totals(counts)
        return reached, model

    guesses = [Model.of_counts(np.ones(STATES), np.ones((STATES, STATES)) + 20 * np.eye(STATES), base * rng.gamma(1.0, size=(STATES, CLASSES)) / STATES)
               for _ in range(GUESSES)]
    _, model = max((improve(guess, 5) for guess in guesses), key=lambda found: found[0])
    _, model = improve(model, 10)
    likelihood, gain = -np.inf, np.inf
    while gain > SETTLED:
        model, reached = _baum_welch(stored, model)
        likelihood, gain = reached, (reached - likelihood) / max(1, vocabulary.tokens)
    return model


def _stored_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts of a stored column, and the bounds of the texts."""
    data, offsets = text_buffers(column)
    return data.view(np.int16), offsets // 2


def _baum_welch(stored: DataFrame, model: Model) -> tuple[Model, float]:
    """One round: expected counts of every partition, summed by Spark, and the log10 likelihood of all texts before it."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, likelihood = np.zeros((STATES, 1 + STATES + CLASSES)), 0.0
        for batch in batches:
            counts, log = model.expect(*_stored_sequences(batch.column("classes")))
            total, likelihood = total + counts, likelihood + log
        cells = np.append(total, likelihood)
        at = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(cells[at])], ["cell", "n"])

    sums = stored.select("classes").mapInArrow(expect, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(STATES * (1 + STATES + CLASSES) + 1)
    cells[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    return Model.of_totals(cells[:-1].reshape(STATES, -1)), float(cells[-1])


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores of all texts by a model of those for which `training` holds.

    Returns (id, training, n_tokens, n_known, train_tokens, base_score, score),
    one row per row of `docs`. Tokens are the words in lower case (A to Z) and
    one end per text; `n_known` of them occur in training. `score` is the log10
    probability of the text, `base_score` that of independent words with one
    added to every count. A null text has only its end.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training").select("text", F.xxhash64("id", "text").alias("draw"))
    vocabulary, table = read_vocabulary(learned)
    model = fit(learned, vocabulary)
    end_log = np.log10(vocabulary.ends + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            known, base, hidden = (np.full(len(rows), x, float) for x in (bool(vocabulary.ends), end_log, 0.0))
            classes, lengths, rare = [np.zeros(0, np.int16)], [np.zeros(0, np.int64)], [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for low, _, words in chunks(batch.column("text"), lower=True):
                path, first, counts = _sequences(words, vocabulary)
                classes.append(path.astype(np.int16))
                lengths.append(np.diff(first))
                text, held, own = words.text + low, counts >= 0, path[path != END]
                shared = own >= OWN_CLASS
                common = np.log10(np.where(held, counts, 0) + 1)
                known += np.bincount(text[held], minlength=len(rows))
                base += np.bincount(text, common, len(rows))
                hidden += np.bincount(text[shared], common[shared] - vocabulary.class_log[own[shared]], len(rows))
                rare.append((rows[text[~held]], words.hashes[~held]))
            first = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            hidden += model.log_likelihood(np.concatenate(classes), first)
            yield _score_rows(rows, mix(rows.astype(np.uint64)), batch, np.diff(first), known, base, hidden)
            row, word = (np.concatenate(x) for x in zip(*rare, strict=True))
            nothing = np.zeros(len(row))
            yield _score_rows(row, word, None, nothing, nothing, nothing, nothing)

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    parts = numbered.mapInArrow(score, "row long, hash long, word boolean, id long, training boolean, n_tokens long, n_known long, base double, hidden double")
    rare = F.when(F.col("word"), F.log10(F.coalesce("n", F.lit(0)) + 1)).otherwise(0.0)
    whole = parts.join(table, "hash", "left").groupBy("row").agg(
        F.max("id").alias("id"), F.max("training").alias("training"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + (F.col("word") & F.col("n").isNotNull()).cast("int")).alias("n_known"),
        F.sum(F.col("base") + rare).alias("base"), F.sum(F.col("hidden") + rare).alias("score"))
    total = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return whole.select("id", "training", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * total).alias("base_score"), "score")


def _score_rows(row, word, batch, tokens, known, base, hidden) -> pa.RecordBatch:
    """Rows of one text each, or of one rare word each if there is no batch."""
    n = len(row)
    return pa.RecordBatch.from_arrays(
        [pa.array(row), pa.array(word.view(np.int64)), pa.array(np.full(n, batch is None)),
         batch.column("id").cast(pa.int64()) if batch else pa.nulls(n, pa.int64()), batch.column("training") if batch else pa.nulls(n, pa.bool_()),
         pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(hidden)],
        ["row", "hash", "word", "id", "training", "n_tokens", "n_known", "base", "hidden"])
