"""Remove passages of words that occur more than once in a corpus.

A window of 35 words is repeated only if any shorter run of words in it is. So
each window is represented by the run of 18 words in it with the smallest hash
(equal windows choose alike, and neighbours mostly choose the same run). Tasks
count those runs in count-min sketches, which merge into one that never
underestimates. A second pass over the texts lets only windows with a suspected
run through; their own hashes are counted exactly. Rows are never gathered by
passage, so one that very many texts share is no burden to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.llm import twice_seen
from martlane.llm.batches import carried, map_slices, read_table, restored, slices, texts_of
from martlane.session import new_run_dir, shared_root, ship_once

ROWS = 2
POSITION_BITS = 28
BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i < n."""
    inverse = pow(BASE, -1, 2**64)
    out = []
    for factor in (BASE, inverse):
        row = np.full(n, factor, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word hashes, by its first word."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    up, down = (p[:n] for p in _powers(max(1 << 20, 1 << (n - 1).bit_length())))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    found = (total[length:] - total[:-length]) * down[: n - length + 1]
    return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def smallest_runs(runs: np.ndarray, choices: int) -> np.ndarray:
    """For each window, the position of the smallest of the ``choices`` runs in
    it, the first of equals."""
    mask = np.uint64((1 << POSITION_BITS) - 1)
    best = (runs & ~mask) | np.arange(len(runs), dtype=np.uint64)
    reach = 1
    while reach * 2 <= choices:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    if reach < choices:
        best = np.minimum(best[: len(runs) - choices + 1], best[choices - reach :])
    return (best & mask).astype(np.int64)


class Windows:
    """The windows of a slice of texts and the runs that stand for them."""

    def __init__(self, texts: list[str], window: int) -> None:
        words = [t.encode().split() for t in texts]
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.first = np.cumsum(self.sizes) - self.sizes
        coded = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
        one = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        hashes = one[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
        short = (window + 1) // 2
        self.runs = run_hashes(hashes, short)
        self.hashes = run_hashes(hashes, window)
        # With 32 more bits, unequal windows are not taken for equal ones in any corpus.
        self.more = (run_hashes(twice_seen.mixed(hashes, 0), window) >> np.uint64(32)).astype(np.uint32)
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        inside = self.text[: len(self.hashes)] == self.text[window - 1 :] if len(self.hashes) else np.zeros(0, bool)
        self.start = np.flatnonzero(inside)
        if len(self.start):
            self.run = smallest_runs(self.runs, window - short + 1)[self.start]
        else:
            self.run = np.zeros(0, np.int64)


def covered(size: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` words lie in a window that begins in ``starts``."""
    change = np.zeros(size + 1, np.int64)
    change[starts] += 1  # starts are distinct
    change[starts + window] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(
    docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text", untouched: bool = False
) -> DataFrame:
    """Remove each word that a repeated window of ``window`` words covers.

    Words are runs of anything but ASCII white space, compared as they are. A
    window is repeated if the same words also start anywhere else in the
    table, in the same text or another; all of its copies go. Returns ``row``
    (a struct of the other columns), ``text`` (the kept words joined by
    spaces, or with ``untouched`` the text as it was if nothing is removed),
    ``n_words`` and ``n_removed``. Null texts have no words. Repeated rows are
    repeats of each other; ``key`` may be null or repeated.
    """
    spark = docs.sparkSession
    shared_root(spark)
    ship_once(spark)
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = twice_seen.table_bits(size / 7)

    def mark(batches):
        def chosen() -> Iterator[np.ndarray]:
            for part in slices(batches, "text"):
                found = Windows(texts_of(part, "text"), window)
                yield found.runs[np.unique(found.run)]

        yield from twice_seen.marks(chosen(), twice_seen.counted_cells, bits, ROWS)

    twice = twice_seen.seen_twice(source.select("text").mapInArrow(mark, twice_seen.SCHEMA), bits)
    lists = {"known": "int", "several": "long", "several_more": "int", "single": "long", "single_more": "int", "at": "int"}
    schema = f"key {kind}, digest long, " + ", ".join(f"{name} array<{kind}>" for name, kind in lists.items())

    def suspects(batch: pa.RecordBatch) -> pa.RecordBatch:
        """By text, its windows with a suspected run.

        Windows that this slice has more than once are ``known`` to be repeated,
        by their first word; one of each is in ``several`` for those elsewhere.
        Hashes and places lie in plain arrays, which take the least room.
        """
        found = Windows(texts_of(batch, "text"), window)
        start = found.start[twice_seen.suspected(twice.value, found.runs[found.run], ROWS, shared=False)]
        text_of, hashes = found.text[start], found.hashes[start].view(np.int64)
        at = (start - found.first[text_of]).astype(np.int32)
        more = found.more[start].view(np.int32)
        order = np.lexsort((more, hashes))
        alike = np.append(False, (np.diff(hashes[order]) == 0) & (np.diff(more[order]) == 0))[: len(order)]
        followed = np.append(alike[1:], False)[: len(order)]
        again = np.zeros(len(order), bool)
        again[order] = alike | followed
        example = np.sort(order[followed & ~alike])

        def by_text(rows: np.ndarray, values: pa.Array) -> pa.ListArray:
            ends = np.cumsum(np.bincount(text_of[rows], minlength=batch.num_rows))
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)

        known, alone = np.flatnonzero(again), np.flatnonzero(~again)
        picked = [(known, at), (example, hashes), (example, more), (alone, hashes), (alone, more), (alone, at)]
        columns = [by_text(chosen, pa.array(values[chosen])) for chosen, values in picked]
        rows = pa.array(np.unique(text_of), pa.int64())
        return pa.RecordBatch.from_arrays(
            [x.take(rows) for x in (batch.column("key"), batch.column("digest"), *columns)], ["key", "digest", *lists]
        )

    path = new_run_dir(spark, "windows")
    map_slices(source, "text", suspects, schema).write.option("compression", "zstd").parquet(path)
    marked = spark.read.parquet(path)
    single = marked.select("key", "digest", F.inline(F.arrays_zip(F.col("single").alias("window"), F.col("single_more").alias("more"), "at")))
    several = marked.select(F.inline(F.arrays_zip(F.col("several").alias("window"), F.col("several_more").alias("more"))))
    # A slice sends each window once at most, so even one that all texts have
    # makes few rows, and windows can be counted where their rows are.
    times = F.sum("n").over(Window.partitionBy("window", "more"))
    repeats = (
        single.withColumn("n", F.lit(1))
        .unionByName(several.withColumn("n", F.lit(2)), allowMissingColumns=True)
        .withColumn("n", times)
        .where("n > 1 and at is not null")
        .select("key", "digest", "at", F.lit(None).cast("array<int>").alias("known"))
        .unionByName(marked.where(F.size("known") > 0).select("key", "digest", F.lit(None).cast("int").alias("at"), "known"))
        .groupBy("key", "digest")
        .agg(F.concat(F.collect_list("at"), F.flatten(F.collect_list("known"))).alias("starts"))
    )

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, sizes, gone = [], [], []
        for value, starts in zip(texts_of(batch, "text"), batch.column("starts"), strict=True):
            words = value.encode().split()
            kept = words
            if starts.is_valid:
                out = covered(len(words), np.unique(starts.values.to_numpy()), window)
                kept = [w for w, drop in zip(words, out.tolist(), strict=True) if not drop]
            same = untouched and len(kept) == len(words)
            texts.append(value if same else b" ".join(kept).decode())
            sizes.append(len(words))
            gone.append(len(words) - len(kept))
        return pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())],
            ["row", "text", "n_words", "n_removed"],
        )

    whole = docs.select(docs[key].alias("key"), F.xxhash64(text).alias("digest"), *carried(docs, text)).alias("d")
    joined = whole.join(repeats.alias("x"), F.expr("d.digest = x.digest and d.key <=> x.key"), "left").select(
        "d.row", "d.text", "x.starts"
    )
    row = joined.schema["row"].dataType.simpleString()
    return map_slices(joined, "text", remove, f"row {row}, text string, n_words long, n_removed long")


def without_repeats(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with the repeated passages removed; other texts stay as they are."""
    return restored(remove_repeats(docs, text=text, untouched=True, **options), docs, text)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those removed, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
