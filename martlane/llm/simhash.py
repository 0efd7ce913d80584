"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. Fingerprints that differ in few bits are found in three steps:

* they must agree in some block of bits, and in some part of the rest, so each
  is dealt to sixteen small groups by such parts;
* for every fingerprint the distances to fixed reference fingerprints (pivots)
  are computed once. By the triangle inequality two fingerprints are at least
  as far apart as their distances to any pivot differ, so pairs with a larger
  difference in one of them are discarded. Groups are sorted by the first
  pivot's distance, which bounds how far a fingerprint looks for partners;
* what is left is verified bit by bit.

Copies have one fingerprint and count once. A group yields no pairs but a
spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.batches import map_slices, read_table, texts_of
from martlane.llm.components import connected_components
from martlane.session import shared_root, ship_once

SEED = 42
#: Reference fingerprints, spread by a multiplicative hash.
PIVOTS = np.array([(k * 0x9E3779B97F4A7C15 ^ (k * 0xD6E8FEB86659FD93) >> 7) % 2**64 for k in range(1, 9)], np.uint64)
HELD_ROWS = 200_000


def fingerprints(texts: list[str], shingle: int = 3) -> np.ndarray:
    """The fingerprints of texts; of fewer words than a shingle has, all form one."""
    hashes, sizes = [], []
    for text in texts:
        words = text.encode().lower().split()
        joined = b" ".join(words)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        stop = np.cumsum(size) - 1
        begin = (stop - size + 1)[: max(1, len(words) - shingle + 1)].tolist()
        end = stop[min(shingle, len(words)) - 1 :].tolist() if words else []
        hashes += [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begin, end, strict=True)] if words else []
        sizes.append(len(end))
    count = np.array(sizes, np.int64)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        begin = (np.cumsum(count) - count)[some]
        values = np.array(hashes, np.uint64)
        for bit in range(64):
            votes = np.add.reduceat((values >> np.uint64(bit) & np.uint64(1)).astype(np.int64), begin)
            out[some] |= (2 * votes > count[some]).astype(np.uint64) << np.uint64(bit)
    return out


def near_links(group: np.ndarray, prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all rows of a group within ``bits`` of each other; rows
    are sorted by group and first pivot distance."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(prints))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = int(root[x])
        return x

    at, apart = np.arange(len(prints)), 0
    while True:
        apart += 1
        at = at[at + apart < len(prints)]
        to = at + apart
        # Rows are in order, so who is out of reach now stays so.
        reach = (group[at] == group[to]) & (table[to, 0] - table[at, 0] <= bits)
        at, to = at[reach], to[reach]
        if not len(at):
            return
        a, b = at, to
        for pivot in range(1, len(PIVOTS)):
            close = np.abs(table[a, pivot] - table[b, pivot]) <= bits
            a, b = a[close], b[close]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        a, b = a[near], b[near]
        new = root[a] != root[b]
        for x, y in zip(a[new].tolist(), b[new].tolist(), strict=True):
            p, q = find(x), find(y)
            if p != q:
                root[max(p, q)] = min(p, q)
                yield x, y
        if new.any():
            for _ in range(3):
                root[at] = root[root[at]]


def link_fingerprints(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that
    join all within ``bits`` (at most 3) of each other, directly or by others."""
    if not 0 <= bits <= 3:
        raise ValueError("up to 3 differing bits are supported")
    part = lambda shift, width: F.shiftrightunsigned("print", shift).bitwiseAND(F.lit((1 << width) - 1))
    # Four blocks of 16 bits; the other 48 bits in four parts of 12. Of each
    # four, 3 differing bits leave one as it is.
    groups = []
    for block in range(4):
        rest = [b for b in range(4) if b != block]
        high = part(16 * rest[2], 16)
        middle = part(16 * rest[1], 16)
        low = part(16 * rest[0], 16)
        joined = F.shiftleft(high, 32).bitwiseOR(F.shiftleft(middle, 16)).bitwiseOR(low)
        for quarter in range(4):
            cut = F.shiftrightunsigned(joined, 12 * quarter).bitwiseAND(F.lit(0xFFF))
            groups.append(
                F.lit(block * 4 + quarter).cast("long") * (1 << 28) + part(16 * block, 16) * (1 << 12) + cut
            )
    first = int(PIVOTS[0].view(np.int64))

    def links(batches):
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def answer(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            found = list(near_links(group, prints.view(np.uint64), bits))
            at = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(prints[at[:, 0]]), pa.array(prints[at[:, 1]])], ["a", "b"])

        def gathered() -> list[np.ndarray]:
            return [np.concatenate(x) for x in zip(*held, strict=True)]

        for batch in batches:
            held.append(tuple(batch.column(c).to_numpy() for c in ("group", "print", "distance")))
            if sum(len(x[0]) for x in held) >= HELD_ROWS:
                group, prints, distance = gathered()
                yield answer(group, prints)
                # Later rows can only reach the last group's, near its last distance.
                keep = (group == group[-1]) & (distance >= distance[-1] - bits)
                held = [(group[keep], prints[keep], distance[keep])]
        if held:
            yield answer(*gathered()[:2])

    ship_once(prints.sparkSession)
    return (
        prints.select("print", F.explode(F.array(*groups)).alias("group"))
        .withColumn("distance", F.bit_count(F.col("print").bitwiseXOR(F.lit(first))))
        .repartition(F.col("group"))
        .sortWithinPartitions("group", "distance", "print")
        .mapInArrow(links, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, bits: int = 3, key: str = "doc_id", text: str = "text", largest: bool = False
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key of its group of near-duplicates, or with
    ``largest`` the largest.

    Texts are compared with A-Z lower-cased, by ``shingle`` words in a row.
    Fingerprints are linked at up to ``bits`` differing bits, and groups hold
    all that links reach. Null and empty texts have fingerprint zero and are
    linked like any other; repeated rows are in one group. A null key is never
    a group's smallest or largest unless all of its keys are null.
    """
    pick = F.max if largest else F.min
    spark = docs.sparkSession
    shared_root(spark)
    kind = docs.schema[key].dataType.simpleString()

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = fingerprints(texts_of(batch, "text"), shingle)
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))], ["key", "print"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    printed = map_slices(source, "text", step, f"key {kind}, print long").checkpoint()
    distinct = printed.groupBy("print").agg(pick("key").alias("first"))
    found = connected_components(link_fingerprints(distinct.select("print"), bits))
    linked = distinct.join(found, F.col("print") == F.col("node"))
    groups = linked.groupBy("root").agg(pick("first").alias("component_id"))
    by_print = (
        distinct.join(found, F.col("print") == F.col("node"), "left")
        .join(groups, "root", "left")
        .select("print", F.coalesce("component_id", "first").alias("component_id"))
    )
    return printed.join(by_print, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with
    the smallest ``key``, or with ``largest=True`` the largest. Of rows equal in key and text one stays."""
    found = near_duplicates(docs, key=key, text=text, **options)
    kept = found.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("kept")).distinct()
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), docs[key].alias("key"), F.xxhash64(text).alias("digest"))
    return (
        whole.join(kept, F.col("key").eqNullSafe(F.col("kept")), "left_semi")
        .dropDuplicates(["key", "digest"])
        .select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
