"""Language of whole texts, told apart first by family and then within it.

Texts are described by counts of hashed byte n-grams. Languages whose average
texts are most alike form a family. A linear support vector machine per family
picks the family, and one machine per pair of languages in it votes for the
language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.words import chunks

FEATURES = 4096
PER_LANGUAGE = 1500
"""Labelled texts per language that the machines learn from, about; more rows are sampled by a hash of their id."""
UNKNOWN = "und"


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row ranges with the unit vectors of their texts: damped counts of runs of one to three bytes."""
    for at in range(0, len(column), 512):
        for row, to, words in chunks(column.slice(at, 512), lower=True):
            data = words.data.astype(np.uint32)
            if len(data) < 3:
                data = np.pad(data, (0, 3 - len(data)), constant_values=32)
            owner = np.repeat(np.arange(to - row, dtype=np.int64), np.diff(words.offsets))
            counts = np.zeros((to - row) * FEATURES)
            for size in (1, 2, 3):
                run = np.full(len(data) - size + 1, size, np.uint32)
                for n in range(size):
                    run = run * np.uint32(257) + data[n : len(data) - size + 1 + n]
                slot = (run * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
                n = min(len(slot), len(owner) - size + 1)
                if n > 0:
                    inside = owner[:n] == owner[size - 1 :][:n]
                    counts += np.bincount((owner[:n] * FEATURES + slot[:n])[inside], minlength=len(counts))
            table = np.sqrt(counts).astype(np.float32).reshape(-1, FEATURES)
            yield at + row, at + to, table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def fit_svm(rows: np.ndarray, own: np.ndarray, sign: np.ndarray, cost: float = 10.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss that tells rows[own] apart by their sign.

    Dual coordinate descent; the last column of `rows` is 1 and carries the bias.
    """
    weight, dual, slack = np.zeros(rows.shape[1], np.float32), np.zeros(len(own)), 1 / (2 * cost)
    scale = np.einsum("ij,ij->i", rows, rows)[own] + slack
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(own)):
            row = rows[own[i]]
            gradient = sign[i] * float(row @ weight) - 1 + dual[i] * slack
            new = max(dual[i] - gradient / scale[i], 0.0)
            if new != dual[i]:
                weight += np.float32((new - dual[i]) * sign[i]) * row
                dual[i] = new
    return weight


@dataclass
class LanguageModel:
    """Families of languages with their machines."""

    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]
    means: dict[str, np.ndarray]

    def likeness(self, rows: np.ndarray, language: np.ndarray, score: np.ndarray) -> np.ndarray:
        """How much rows resemble the average text of their language, weighed by the score of that language (0 to 1)."""
        average = np.stack([self.means.get(x, np.zeros(rows.shape[1])) for x in language]) if len(rows) else rows
        return np.einsum("ij,ij->i", rows, average) * score

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each row of features."""
        rows = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], 1)
        margins = rows @ self.family_weights.T
        family = margins.argmax(1)
        second = np.sort(margins, 1)[:, -2] if len(self.families) > 1 else np.full(len(rows), -np.inf)
        score = _sure(margins.max(1) - second)
        language = np.empty(len(rows), object)
        for number, members in enumerate(self.families):
            own = np.flatnonzero(family == number)
            votes, sure = np.zeros((len(own), len(members))), np.full((len(own), len(members)), 1.0)
            for a, b in combinations(range(len(members)), 2):
                margin = rows[own] @ self.pair_weights[members[a], members[b]]
                votes[:, a] += margin > 0
                votes[:, b] += margin <= 0
                sure[:, a] = np.minimum(sure[:, a], _sure(2 * margin))
                sure[:, b] = np.minimum(sure[:, b], _sure(-2 * margin))
            best = (votes + 0.5 * sure).argmax(1)
            language[own] = np.array(members, object)[best]
            score[own] *= sure[np.arange(len(own)), best]
        return language, score


def _sure(gap: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(2 * gap, -50, 50)))


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Learn from rows of (id, text, lang); None if no row has both text and language.

    The sample is bounded by the number of languages times `per_language`.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, table in features(batch.column("text")):
                packed = [r.tobytes() for r in table.astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, to - row), pa.array(packed, pa.binary())], ["lang", "row"])

    sample = drawn.select("lang", "text").mapInArrow(describe, "lang string, row binary").toArrow()
    lang = np.array(sample.column("lang").to_pylist(), object)
    if not len(lang):
        return None
    rows = np.ones((len(lang), FEATURES + 1), np.float32)
    for n, row in enumerate(sample.column("row")):
        rows[n, :-1] = np.frombuffer(row.as_buffer(), np.float16)
    order = np.lexsort((rows[:, 0], lang))  # whatever order the tasks ended in
    lang = lang[order]
    own = {name: order[lang == name] for name in sorted(set(lang))}
    means = {name: rows[n, :-1].mean(0) for name, n in own.items()}
    means = {name: m / max(float(np.linalg.norm(m)), 1e-9) for name, m in means.items()}
    families = _families(means)
    member = {name: k for k, names in enumerate(families) for name in names}
    family = np.array([member[x] for x in lang])
    heads = np.stack([fit_svm(rows, order, np.where(family == k, 1.0, -1.0)) for k in range(len(families))])
    pairs = {}
    for names in families:
        for a, b in combinations(names, 2):
            both = np.concatenate([own[a], own[b]])
            pairs[a, b] = fit_svm(rows, both, np.repeat([1.0, -1.0], [len(own[a]), len(own[b])]))
    return LanguageModel(families, heads, pairs, means)


def _families(means: dict[str, np.ndarray]) -> list[list[str]]:
    """Join the most similar groups of languages until about the square root of their number is left."""
    groups = [[n] for n in means]
    unit = {n: m / max(float(np.linalg.norm(m)), 1e-9) for n, m in means.items()}
    while len(groups) > math.ceil(math.sqrt(len(means))):
        a, b = max(combinations(range(len(groups)), 2),
                   key=lambda p: np.mean([unit[x] @ unit[y] for x in groups[p[0]] for y in groups[p[1]]]))
        groups[a] = sorted(groups[a] + groups.pop(b))
    return groups


def detect(docs: DataFrame, model: LanguageModel | None, text: str = "text", likeness: str | None = None) -> DataFrame:
    """Add `lang_pred` and `score` to `docs`, replacing columns of these names.

    A null text, one without a letter, and every text if there was nothing to
    learn from, is `und` with score 0. The score only compares the languages
    that were learned. A column named by `likeness` says whether the text
    resembles any of them: it is low for texts in other languages and for noise.
    """
    docs = docs.drop("lang_pred", "score", *([likeness] if likeness else []))
    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    if likeness:
        schema = schema.add(likeness, "double")
    legible = f"_letters_{len(docs.columns)}"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_letter = batch.column(legible).to_numpy(zero_copy_only=False)
            batch = batch.drop_columns([legible])
            for row, to, table in features(batch.column(text)):
                if model is None:
                    lang, score = np.full(to - row, UNKNOWN, object), np.zeros(to - row)
                else:
                    lang, score = model.predict(table)
                    lang = np.where(has_letter[row:to], lang, UNKNOWN)
                    score = np.where(has_letter[row:to], score, 0.0)
                part = batch.slice(row, to - row)
                part = part.append_column("lang_pred", pa.array(lang, pa.string())).append_column("score", pa.array(score, pa.float64()))
                if likeness:
                    alike = model.likeness(table, lang, score) if model else score
                    part = part.append_column(likeness, pa.array(alike, pa.float64()))
                yield part

    return docs.withColumn(legible, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).mapInArrow(predict, schema)
