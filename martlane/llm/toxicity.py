"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and word stems, hashed. The machine gives
each term a weight and a short vector; the product of two vectors is the
weight of seeing both terms together. So it learns that an insult next to the
mention of a group means more than either alone, which a linear model misses.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.batches import map_slices, read_table, slices, texts_of
from martlane.llm.language_id import held_out
from martlane.session import ship_once

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
FACTORS = 8
CACHED_WORDS = 400_000


def hashed_terms(word: str) -> list[int]:
    """The word and its first letters, as signed 64-bit hashes."""
    terms = [f"={word}", *(f"^{word[:n]}" for n in STEMS if len(word) >= n)]
    return np.array([xxhash.xxh3_64_intdigest(t.encode()) for t in terms], np.uint64).view(np.int64).tolist()


@dataclass
class FactorizationMachine:
    """``terms`` maps a hashed term to its row in ``weights`` and ``vectors``."""

    terms: dict[int, int]
    weights: np.ndarray
    vectors: np.ndarray
    bias: float
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str) -> float:
        """The chance that a text is toxic."""
        rows: set[int] = set()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in set(WORD.findall(text.lower())):
            own = self.known.get(word)
            if own is None:
                own = self.known[word] = tuple(r for t in hashed_terms(word) if (r := self.terms.get(t)) is not None)
            if own:
                rows.update(own)
        total = self.bias
        if rows:
            at = np.fromiter(sorted(rows), np.int64, len(rows))
            v = self.vectors[at]
            total += float(self.weights[at].sum() + ((v.sum(axis=0) ** 2).sum() - (v**2).sum()) / 2)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def telling_terms(terms: list[np.ndarray], labels: np.ndarray, least: float) -> np.ndarray:
    """The terms whose presence depends on the label: a likelihood-ratio (G-test)
    statistic of ``least`` or more. Without this, a small sample's rare terms
    would be learnt by heart."""
    kept, place = np.unique(np.concatenate(terms), return_inverse=True)
    label = np.repeat(labels, [len(t) for t in terms])
    cells = np.stack([np.bincount(place[label == y], minlength=len(kept)) for y in (0, 1)], axis=1).astype(float)
    sizes = np.array([(labels == 0).sum(), (labels == 1).sum()], float)
    ratio = np.zeros(len(kept))
    for seen, all_seen in ((cells, cells.sum(axis=1)), (sizes - cells, len(labels) - cells.sum(axis=1))):
        expected = all_seen[:, None] * sizes / len(labels)
        ratio += 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(axis=1)
    return kept[ratio >= least]


def train(
    rows: list[tuple[np.ndarray, int]], least: float = 13.0, epochs: int = 12, batch: int = 64, seed: int = 5
) -> FactorizationMachine:
    """Fit to ``(hashed terms, label)`` rows; ``least``: see :func:`telling_terms`."""
    labels = np.array([y for _, y in rows], float)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if rows else 0.01
    bias = float(np.log(share / (1 - share)))
    both = bool(rows) and 0 < labels.sum() < len(labels)
    kept = telling_terms([t for t, _ in rows], labels, least) if both else np.zeros(0, np.int64)
    draw = np.random.default_rng(seed)
    weights, vectors = np.zeros(len(kept)), draw.normal(0, 0.01, (len(kept), FACTORS))
    if len(kept):
        columns = []
        for terms, _ in rows:
            at = np.minimum(np.searchsorted(kept, terms), len(kept) - 1)
            columns.append(at[kept[at] == terms])
        square_w, square_v = np.full(len(kept), 1e-4), np.full(vectors.shape, 1e-2)
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for begin in range(0, len(order), batch):
                own = order[begin : begin + batch]
                size = np.array([len(columns[k]) for k in own])
                doc, at = np.repeat(np.arange(len(own)), size), np.concatenate([columns[k] for k in own])
                v = vectors[at]
                summed = np.stack([np.bincount(doc, v[:, f], len(own)) for f in range(FACTORS)], axis=1)
                total = bias + np.bincount(doc, weights[at] - (v**2).sum(axis=1) / 2, len(own)) + (summed**2).sum(axis=1) / 2
                error = labels[own] - 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                bias += 0.02 * float(error.mean())
                rows_at, place = np.unique(at, return_inverse=True)
                slope = np.bincount(place, error[doc]) - 0.002 * weights[rows_at]
                slope_v = error[doc][:, None] * (summed[doc] - v)
                slope_v = np.stack([np.bincount(place, slope_v[:, f]) for f in range(FACTORS)], axis=1) - 0.02 * vectors[rows_at]
                square_w[rows_at] += slope**2
                square_v[rows_at] += slope_v**2
                weights[rows_at] += 0.1 * slope / np.sqrt(square_w[rows_at])
                vectors[rows_at] += 0.01 * slope_v / np.sqrt(square_v[rows_at])
    return FactorizationMachine({t: k for k, t in enumerate(kept.tolist())}, weights, vectors, bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    toxic: int = 2500,
    clean: int = 4500,
) -> FactorizationMachine:
    """Train on at most ``toxic`` and ``clean`` labelled rows where ``usable``
    holds, drawn by the hash of their key. Texts count whole."""
    spark = docs.sparkSession
    ship_once(spark)
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    drawn = [
        known.where(usable & (F.col("label") == value)).orderBy(F.xxhash64(F.col(key)), key).limit(most)
        for value, most in ((1, toxic), (0, clean))
    ]
    # At most ``toxic`` + ``clean`` keys.
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))

    def terms(batches):
        for part in slices(batches, "text"):
            found = [
                np.unique([t for w in set(WORD.findall(x.lower())) for t in hashed_terms(w)] or np.zeros(0, np.int64))
                for x in texts_of(part, "text")
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in found], pa.binary()), part.column("label")], ["terms", "label"]
            )

    rows = (
        docs.select(F.col(key), F.col(text).alias("text"))
        .join(sample, key)
        .select("text", "label")
        .mapInArrow(terms, "terms binary, label int")
        .collect()
    )
    rows.sort(key=lambda r: (bytes(r.terms), r.label))
    return train([(np.frombuffer(bytes(r.terms), np.int64), r.label) for r in rows])


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without known terms.
    Repeated rows are scored each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.array([shared.value.score(t) for t in texts_of(batch, "text")])
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
            ["key", "score", "predicted"],
        )

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
        "text",
        step,
        f"key {kind}, score double, predicted int",
    ).withColumnRenamed("key", key)


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores under ``threshold``, unchanged."""
    ship_once(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for part in slices(batches, text):
            yield part.filter(pa.array([shared.value.score(t) < threshold for t in texts_of(part, text)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a quarter of them is kept from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"), ~held_out("doc_id", 4, 2))
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")
