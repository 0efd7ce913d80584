"""Drop lines that many documents share, all but one copy.

Most lines of a corpus occur once. Two Bloom filters, of the hashes seen once
and seen twice, find them without moving anything; only lines suspected of
repeats are shuffled, as digests, to count their documents and to choose the
one that keeps the line.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm import twice_seen
from martlane.llm.batches import carried, map_slices, read_table, restored, slices, texts_of
from martlane.session import shared_root, ship_once

HASHES = 3


def line_key(line: bytes, shortest: int) -> bytes | None:
    """A UTF-8 line without outer white space, A-Z lower-cased; None if it has
    fewer than ``shortest`` code points."""
    key = line.strip()
    if len(key) < shortest:
        return None
    if not key.isascii() and len(key.decode()) < shortest:
        return None
    return key.lower()


def digest(key: bytes) -> bytes:
    """128 bits that stand for a line when it is confirmed exactly."""
    return hashlib.blake2b(key, digest_size=16).digest()


def dedup_lines(
    docs: DataFrame, shortest: int = 40, documents: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop every line found in at least ``documents`` rows, but for the row with
    the largest ``key`` that has it.

    Lines are alike if they match without outer ASCII white space and with A-Z
    lower-cased; lines of under ``shortest`` code points stay. The kept lines
    are joined by newlines. Returns ``row`` (a struct of the other columns),
    ``text``, ``n_lines`` (before) and ``n_dropped``; :func:`without_repeated_lines`
    restores the columns. A null or empty text is one empty line. Rows with
    equal keys count as documents each, and if theirs is the largest key all of
    them keep the line. Null keys are smaller than any other.
    """
    spark = docs.sparkSession
    shared_root(spark)
    ship_once(spark)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = twice_seen.table_bits(size / 16)

    def keys(batch: pa.RecordBatch) -> list[set[bytes]]:
        return [
            {k for line in t.encode().split(b"\n") if (k := line_key(line, shortest)) is not None}
            for t in texts_of(batch, "text")
        ]

    def hashes(own: set[bytes]) -> list[int]:
        return [xxhash.xxh3_64_intdigest(k) for k in own]

    def mark(batches):
        found = (np.array([h for own in keys(part) for h in hashes(own)], np.uint64) for part in slices(batches, "text"))
        yield from twice_seen.marks(found, twice_seen.bloom_cells, bits, HASHES)

    twice = twice_seen.seen_twice(source.mapInArrow(mark, twice_seen.SCHEMA), bits)

    def suspects(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [list(k) for k in keys(batch)]
        lines = [k for ks in own for k in ks]
        row = np.repeat(np.arange(len(own)), [len(ks) for ks in own])
        at = np.flatnonzero(twice_seen.suspected(twice.value, np.array(hashes(lines), np.uint64), HASHES, shared=True))
        return pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(row[at])), pa.array([digest(lines[k]) for k in at], pa.binary())],
            ["key", "line"],
        )

    kind = docs.schema[key].dataType.simpleString()
    repeats = map_slices(source, "text", suspects, f"key {kind}, line binary").checkpoint()
    common = (
        repeats.groupBy("line").agg(F.count("*").alias("n"), F.max("key").alias("keeper")).where(F.col("n") >= documents)
    )
    dropped = (
        repeats.join(common, "line")
        .where(~F.col("key").eqNullSafe(F.col("keeper")))
        .groupBy("key")
        .agg(F.collect_set("line").alias("lines"))
    )

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, before, gone = [], [], []
        for value, lines in zip(texts_of(batch, "text"), batch.column("lines").to_pylist(), strict=True):
            all_lines = value.split("\n")
            kept = all_lines
            if lines:
                out = set(lines)
                kept = [x for x in all_lines if (k := line_key(x.encode(), shortest)) is None or digest(k) not in out]
            texts.append("\n".join(kept))
            before.append(len(all_lines))
            gone.append(len(all_lines) - len(kept))
        return pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
            ["row", "text", "n_lines", "n_dropped"],
        )

    whole = docs.select(docs[key].alias("key"), *carried(docs, text)).alias("d")
    joined = whole.join(dropped.alias("x"), F.expr("d.key <=> x.key"), "left").select("d.row", "d.text", "x.lines")
    row = joined.schema["row"].dataType.simpleString()
    return map_slices(joined, "text", keep, f"row {row}, text string, n_lines long, n_dropped long")


def without_repeated_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with the lines dropped that :func:`dedup_lines` drops."""
    return restored(dedup_lines(docs, text=text, **options), docs, text)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines before, those dropped, and a digest of the rest."""
    return dedup_lines(read_table(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
