"""Language of documents from a linear-chain conditional random field.

Every word gets a language. A word speaks for a language through its affixes,
character n-grams and, for words common in the training text, itself; learned
transitions say how rarely the language changes from one word to the next.
The forward-backward algorithm gives each word's chances given its whole text,
so a foreign passage is told apart from foreign-looking words. A document has
the language that most of its words are expected to be in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.llm.batches import map_slices, read_table, texts_of

WORD = regex.compile(r"\p{L}+")
FEATURE_BITS = 18
GRAMS = (2, 3, 4)  # with the word's edges, so they include its affixes
UNKNOWN = "und"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words end to end, and where each word's begin."""
    code = np.frombuffer("".join([f"\2{w}\3" for w in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    start = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(words)), size)
    left = (start + size)[owner] - np.arange(len(code))  # characters up to the word's end
    factor = np.uint64(0x9E3779B97F4A7C15)
    found, owners = [], []
    gram = code.copy()
    for n in range(2, max(GRAMS) + 1):
        gram = gram * np.uint64(0x100000001B3) + np.concatenate([code[n - 1 :], np.zeros(n - 1, np.uint64)])
        if n in GRAMS:
            at = np.flatnonzero(left >= n)
            found.append(gram[at] + np.uint64(n))
            owners.append(owner[at])
    # The word itself: a sum of its characters weighted by their place.
    place = (np.arange(len(code)) - start[owner]).astype(np.uint64)
    spread = code * factor * (place * np.uint64(2) + np.uint64(1)) ** np.uint64(3)
    found.append(np.add.reduceat(spread, start) if len(words) else np.zeros(0, np.uint64))
    owners.append(np.arange(len(words)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    hashed = np.concatenate(found)[order] * factor
    return (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(words)))


def forward_backward(
    scores: np.ndarray, first: np.ndarray, start: np.ndarray, change: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward values of many chains laid end to end.

    ``scores``: chances by word and label; ``first``: where chains begin;
    ``start`` and ``change``: chances of the first label and of a change. The
    words are cut into chunks whose transfer matrices compose, so all chunks
    advance side by side, however long a chain is.
    """
    n, k = scores.shape
    length = max(1, int(n**0.5))
    chunks = -(-n // length)
    e = np.ones((chunks * length, k))
    e[:n] = scores
    begin = np.zeros(chunks * length, bool)
    begin[:n] = first
    begin[n:] = True
    e = np.ascontiguousarray(e.reshape(chunks, length, k).transpose(1, 0, 2))
    begin = np.ascontiguousarray(begin.reshape(chunks, length).T)

    def forward(a: np.ndarray, at: int) -> np.ndarray:
        """One word further; ``a`` holds row vectors in its last axis."""
        moved = a @ change
        new = begin[at]
        if new.any():
            moved[new] = a[new].sum(-1, keepdims=True) * start
        moved *= e[at].reshape(chunks, *(1,) * (a.ndim - 2), k)
        return moved / moved.sum(axis=tuple(range(1, a.ndim)), keepdims=True)

    whole = np.repeat(np.eye(k)[None], chunks, axis=0)
    for at in range(length):
        whole = forward(whole, at)
    enter, leave = np.full((chunks, k), 1 / k), np.full((chunks, k), 1 / k)
    for c in range(1, chunks):
        row = enter[c - 1] @ whole[c - 1]
        enter[c] = row / row.sum()
    for c in range(chunks - 2, -1, -1):
        column = whole[c + 1] @ leave[c + 1]
        leave[c] = column / column.sum()

    ahead, back = np.empty_like(e), np.empty_like(e)
    state = enter
    for at in range(length):
        state = ahead[at] = forward(state, at)
    state = leave
    for at in range(length - 1, -1, -1):
        back[at] = state
        carried = state * e[at]
        state = carried @ change.T
        new = begin[at]
        if new.any():
            state[new] = (carried[new] @ start)[:, None]
        state /= state.sum(-1, keepdims=True)
    unfold = lambda x: x.transpose(1, 0, 2).reshape(-1, k)[:n]
    return unfold(ahead), unfold(back)


@dataclass
class LanguageModel:
    """A trained field: feature weights, and log chances of starts and changes."""

    languages: list[str]
    weights: np.ndarray
    start: np.ndarray
    change: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """Each word's chances by language, from its features alone."""
        feature, begin = word_features(words)
        total = np.add.reduceat(self.weights[feature], begin, axis=0) if words else np.zeros((0, len(self.languages)))
        total -= total.max(axis=1, keepdims=True)
        return np.maximum(np.exp(total), 1e-12)

    def chances(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """By text: the expected share of its words in each language, and its words."""
        words = [WORD.findall(t.lower()) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        share = np.zeros((len(texts), len(self.languages)))
        if sizes.any():
            coded = pa.array([w for own in words for w in own], pa.string()).dictionary_encode()
            score = self.scores(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            stop = np.cumsum(sizes)
            some = np.flatnonzero(sizes)
            first = np.zeros(len(score), bool)
            first[(stop - sizes)[some]] = True
            ahead, back = forward_backward(score, first, np.exp(self.start), np.exp(self.change))
            chance = ahead * back
            chance /= chance.sum(axis=1, keepdims=True)
            share[some] = np.add.reduceat(chance, (stop - sizes)[some], axis=0) / sizes[some, None]
        return share, sizes


def spliced_runs(rows: list[tuple[str, str]], run: int, seed: int) -> Iterator[tuple[str, list[str]]]:
    """Runs of about ``run`` words from all documents in mixed order: code-switched
    text in which the language of every word is known."""
    draw = np.random.default_rng(seed)
    runs = []
    for text, language in rows:
        words, at = WORD.findall(text.lower()), 0
        while at < len(words):
            n = int(draw.geometric(1 / run))
            runs.append((language, words[at : at + n]))
            at += n
    for k in draw.permutation(len(runs)):
        yield runs[k]


def train(rows: list[tuple[str, str]], steps: int = 30, run: int = 40, seed: int = 7) -> LanguageModel:
    """Fit the field to ``(text, language)`` rows by gradient ascent on its likelihood."""
    languages = sorted({language for _, language in rows})
    k = len(languages)
    number = {language: i for i, language in enumerate(languages)}
    words, labels = [], []
    for language, own in spliced_runs(rows, run, seed):
        words += own
        labels += [number[language]] * len(own)
    uniform = np.log(np.full(k, 1 / max(k, 1)))
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, k), np.float32), uniform, np.tile(uniform, (k, 1)))
    if not words or k < 2:
        return model
    coded = pa.array(words, pa.string()).dictionary_encode()
    index, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    feature, begin = word_features(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(begin, len(feature))))
    gold = np.eye(k)[labels]
    first = np.zeros(len(words), bool)
    first[0] = True
    seen_change = gold[:-1].T @ gold[1:]
    squares, squares_change = np.full(model.weights.shape, 1e-8), np.full((k, k), 1e-8)
    for _ in range(steps):
        total = np.add.reduceat(model.weights[feature], begin, axis=0)
        score = np.maximum(np.exp(total - total.max(axis=1, keepdims=True)), 1e-12)[index]
        change = np.exp(model.change)
        ahead, back = forward_backward(score, first, np.exp(model.start), change)
        chance = ahead * back
        chance /= chance.sum(axis=1, keepdims=True)
        onward = score[1:] * back[1:]
        scale = np.einsum("ni,ij,nj->n", ahead[:-1], change, onward, optimize=True)
        expected_change = change * (ahead[:-1].T @ (onward / scale[:, None]))
        by_word = np.stack([np.bincount(index, (gold - chance)[:, j], len(distinct)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(feature, by_word[owner, j], 1 << FEATURE_BITS) for j in range(k)], axis=1)
        slope -= 0.05 * model.weights
        squares += slope**2
        model.weights += (0.3 * slope / np.sqrt(squares)).astype(np.float32)
        slope_change = seen_change - expected_change
        squares_change += slope_change**2
        model.change = model.change + 0.3 * slope_change / np.sqrt(squares_change)
        model.change -= np.log(np.exp(model.change).sum(axis=1, keepdims=True))
    return model


def fit_language_model(docs: DataFrame, usable: Column, label: str = "lang", text: str = "text", sample: int = 800) -> LanguageModel:
    """Train on at most ``sample`` distinct texts where ``usable`` holds and the
    label is known. Languages take turns, so each has an equal share or all its
    texts; of a language, texts are drawn by their hash. Texts count whole."""
    known = docs.where(usable & F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(text).alias("draw")
    )
    turn = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    drawn = (
        known.select("label", "draw").distinct().withColumn("turn", turn).where(F.col("turn") <= sample)
        .orderBy("turn", "draw", "label").limit(sample)
    )
    rows = known.join(F.broadcast(drawn), ["label", "draw"]).dropDuplicates(["label", "draw"]).collect()
    rows.sort(key=lambda r: (r.turn, r.draw, r.label))
    return train([(r.text, r.label) for r in rows])


def predict_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score``, its expected share of the words.

    A text that is null, has no letter, or comes to a model without languages
    gets ``und`` and 0. Ties go to the language that sorts first. Repeated
    rows are predicted each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        share, sizes = model.chances(texts_of(batch, "text"))
        names, score = [UNKNOWN] * len(sizes), np.zeros(len(sizes))
        if model.languages:
            best = share.argmax(axis=1)
            names = [model.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), sizes.tolist(), strict=True)]
            score = np.where(sizes > 0, np.clip(share.max(axis=1), 0, 1), 0)
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(names, pa.string()), pa.array(score)], ["key", "lang_pred", "score"]
        )

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
        "text",
        step,
        f"key {kind}, lang_pred string, score double",
    ).withColumnRenamed("key", key)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part kept from training, by its key's CRC-32."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents; a third of them is kept from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs, ~held_out("doc_id", 3, 1))
    found = predict_language(docs, model)
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")
