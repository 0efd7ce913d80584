"""Document fingerprints by I-Match over randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a band:
frequent terms say little about a document and rare ones change with every
typing error. A document is represented by its distinct lexicon terms in
sorted order, hashed once for the whole lexicon and once for each of several
random subsets of it. A small edit leaves the terms of many subsets alone, so
the share of equal hashes tells how alike two documents are. Subsets differ
in density, so that short and long documents both have some that fit.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.batches import map_slices, read_table, shuffles_removed, slices, texts_of
from martlane.llm.simhash import near_duplicates
from martlane.session import ship_once

TERM = re.compile(r"\w+")
#: Share of the lexicon in each random subset.
DENSITIES = (1 / 4,) * 4 + (1 / 16,) * 8 + (1 / 64,) * 16 + (1 / 256,) * 16 + (1 / 1024,) * 20
HELD_TERMS = 300_000


@dataclass
class Lexicon:
    """Terms in the band, each with a bit for every random subset it is in."""

    subsets: dict[str, int]

    def fingerprint(self, text: str) -> str:
        """Hashes in hex, eight digits each: the whole lexicon, then the subsets.

        A subset without a term of the text is all zeros. A text without any
        lexicon term is told by all its terms, or by itself if it has none.
        """
        terms = set(TERM.findall(text.lower()))
        kept = sorted(terms & self.subsets.keys())
        whole = "\n".join(kept or sorted(terms)) or text
        out = [xxhash.xxh3_64_intdigest(whole.encode()) >> 32]
        members: list[list[str]] = [[] for _ in DENSITIES]
        for term in kept:
            bits = self.subsets[term]
            while bits:
                low = bits & -bits
                members[low.bit_length() - 1].append(term)
                bits ^= low
        out += [xxhash.xxh3_64_intdigest("\n".join(m).encode()) >> 32 if m else 0 for m in members]
        return "".join([f"{x:08x}" for x in out])


def likeness(a: str, b: str) -> float:
    """The share of equal hashes among those that either fingerprint has."""
    if a == b:
        return 1.0
    pairs = [(a[i : i + 8], b[i : i + 8]) for i in range(0, len(a), 8)]
    there = [x == y for x, y in pairs if x != "00000000" or y != "00000000"]
    return sum(there) / max(1, len(there))


def build_lexicon(docs: DataFrame, text: str = "text", rarest: float = 1 / 1000, commonest: float = 1 / 20) -> Lexicon:
    """The terms found in between ``rarest`` and ``commonest`` of all documents.

    Near-duplicates count as one document. Otherwise the terms of a text with
    many copies would all be too common, with none left to tell it by.

    There are at most 1 / ``rarest`` times as many as a document has terms on
    average, whatever the number of documents, so the lexicon can be
    broadcast.
    """

    def distinct_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = ["\n".join(set(TERM.findall(t.lower()))) for t in texts_of(batch, "text")]
        return pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(terms, pa.string())], ["digest", "terms"])

    def count(batches):
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["term", "n"]
            )

        for part in slices(batches, "terms"):
            for value in texts_of(part, "terms"):
                held.update(value.split("\n") if value else ())
                if len(held) > HELD_TERMS:
                    yield rows()
                    held.clear()
        yield rows()

    texts = docs.select(F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    chosen = near_duplicates(texts, key="digest").select(F.col("component_id").alias("digest")).distinct().checkpoint()
    total = chosen.count()
    with shuffles_removed(docs.sparkSession):
        found = (
            # Copies are told by their digests, so only terms are moved, not texts.
            map_slices(texts, "text", distinct_terms, "digest long, terms string")
            .dropDuplicates(["digest"])
            .join(chosen, "digest", "left_semi")
            .select("terms")
            .mapInArrow(count, "term string, n long")
            .groupBy("term")
            .agg(F.sum("n").alias("n"))
            .where(F.col("n").between(math.ceil(total * rarest), max(2, math.floor(total * commonest))))
        )
        terms = [row.term for row in found.select("term").collect()]
    limits = [int(d * 2**32) for d in DENSITIES]
    subsets = {}
    for term in terms:
        draws = np.frombuffer(
            b"".join([xxhash.xxh3_128_digest(term, seed=s) for s in range(-(-len(limits) // 4))]), "<u4"
        )
        subsets[term] = sum(1 << k for k, limit in enumerate(limits) if draws[k] < limit)
    return Lexicon(subsets)


def fingerprint_documents(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` of every document; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [shared.value.fingerprint(t) for t in texts_of(batch, "text")]
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(own, pa.string())], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", step, f"key {kind}, fingerprint string"
    ).withColumnRenamed("key", key)


def in_key_order(docs: DataFrame, key: str) -> DataFrame:
    """Deal rows over partitions by ascending ranges of ``key``, sorted within.

    The last row of each range is also sent ahead of the next one with
    ``ahead`` true (and the very last ahead of the first), so that every row
    finds its predecessor in its own partition. Nulls come first.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(sorted(set(docs.approxQuantile(key, [k / ranges for k in range(1, ranges)], 0.2 / ranges))))

    @F.pandas_udf("int")
    def range_of(values):
        return pd.Series(np.searchsorted(cuts, values.fillna(-np.inf), "left"))

    home: Column = range_of(F.col(key).cast("double"))
    last = dict(docs.select(key).groupBy(home.alias("home")).agg(F.max(key)).collect())
    order = sorted(last)
    after = {h: order[(k + 1) % len(order)] for k, h in enumerate(order)}
    # One entry for each range: bounded by the number of partitions.
    lasts = F.array(*(F.lit(last.get(h)) for h in range(len(cuts) + 1)))
    afters = F.array(*(F.lit(after.get(h, 0)) for h in range(len(cuts) + 1)))
    own = docs.withColumn("home", home)
    ahead = F.col(key).eqNullSafe(lasts[F.col("home")])
    places = F.array(
        F.struct(F.col("home").alias("to"), F.lit(False).alias("ahead")),
        F.when(ahead, F.struct(afters[F.col("home")].alias("to"), F.lit(True).alias("ahead"))),
    )
    return (
        own.withColumn("place", F.explode(F.array_compact(places)))
        .select(*docs.columns, "place.to", "place.ahead")
        .repartitionById(ranges, F.col("to"))
        .sortWithinPartitions(F.col("to"), F.col("ahead").desc(), F.col(key))
        .drop("to")
    )


def edit_robustness(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints of ``docs`` bear a large edit, one row per document.

    Each text is edited by replacing its last half (``n_chars`` // 2 code
    points) by as much of the start of the next document in descending
    ``key``; the last is followed by the first. Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the
    next document). Null texts count as empty; rows with the same key follow
    each other in any order. ``key`` is a number.
    """
    spark = docs.sparkSession
    ship_once(spark)
    shared = spark.sparkContext.broadcast(lexicon)
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches):
        before, mark = "", ""
        for part in slices(batches, "text"):
            rows = []
            for key, value, ahead in zip(
                part.column("key").to_pylist(), texts_of(part, "text"), part.column("ahead").to_pylist(), strict=True
            ):
                own = shared.value.fingerprint(value)
                if not ahead:
                    half = len(value) // 2
                    edited = value[: len(value) - half] + before[:half]
                    changed = shared.value.fingerprint(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((key, len(value), digest, own, changed, likeness(own, changed), likeness(own, mark)))
                before, mark = value, own
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    kind = docs.schema[key].dataType.simpleString()
    if docs.isEmpty():
        ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(False).alias("ahead"))
    else:
        ordered = in_key_order(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key")
    schema = (
        f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return ordered.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they bear an edit of half the text."""
    docs = read_table(spark, folder, "documents")
    return edit_robustness(docs, build_lexicon(docs))
