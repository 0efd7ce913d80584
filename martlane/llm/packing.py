"""Pack tokenised documents into training windows with next to no padding.

Whole windows are cut off long documents first. What is left of each document
is shorter than a window, so the corpus is described by one small histogram
of lengths. Combinations of two or three lengths that fill a window exactly
are listed, and non-negative least squares finds how often to use each so
that together they match the histogram. The rounded repeats are packed as
planned; what remains is laid end to end, longest first, and cut at window
ends. The last, partly filled stretch is cut into powers of two.

The plan depends on the histogram alone. Each document finds its place from
its rank among the documents of its length, so no group of documents ever
meets in one task.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.llm.batches import map_slices, read_table, texts_of
from martlane.llm.pieces import byte_encoding
from martlane.llm.token_counts import TOKENIZER, tokenizer_text
from martlane.session import shared_root

BUCKETS = 64
FREQUENT = 48


def combinations(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Length combinations that fill a window of ``len(counts)`` tokens: all
    pairs, equal shares, and triples with two of the most frequent lengths."""
    window, there = len(counts), set(np.flatnonzero(counts).tolist())
    found = {(a, window - a) for a in there if a <= window - a and window - a in there}
    found |= {(window // k,) * k for k in (3, 4, 8) if window % k == 0 and window // k in there}
    often = sorted(there, key=lambda n: (-counts[n], n))[:FREQUENT]
    for a in often:
        for b in often:
            if a <= b and window - a - b in there:
                found.add(tuple(sorted((a, b, window - a - b))))
    return sorted(found)


def least_squares(columns: list[tuple[int, ...]], target: np.ndarray, sweeps: int = 100) -> np.ndarray:
    """Non-negative repeats of ``columns`` whose summed lengths come closest to
    ``target``, by coordinate descent."""
    repeats, left = np.zeros(len(columns)), target.astype(float).tolist()
    parts = [[(n, c.count(n)) for n in sorted(set(c))] for c in columns]
    for _ in range(sweeps):
        moved = 0.0
        for k, part in enumerate(parts):
            step = sum([m * left[n] for n, m in part]) / sum([m * m for _, m in part])
            step = max(step, -repeats[k])
            if step:
                repeats[k] += step
                moved = max(moved, abs(step))
                for n, m in part:
                    left[n] -= m * step
        if moved < 0.01:
            break
    return repeats


@dataclass
class Plan:
    """Where the k-th document of each length goes. ``slots``: by length, rows of
    (first rank, end rank, copies in a window, first sequence, offset)."""

    window: int
    slots: dict[int, list[tuple[int, int, int, int, int]]] = field(default_factory=dict)
    loose: dict[int, tuple[int, int]] = field(default_factory=dict)  # length: (first rank, first token)
    sequences: int = 0
    ends: list[int] = field(default_factory=list)  # of the sequences after the last whole window

    def pieces(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """(start in the rest, length, sequence, offset) of a document's rest."""
        for first, end, copies, sequence, offset in self.slots.get(length, ()):
            if first <= rank < end:
                turn, copy = divmod(rank - first, copies)
                return [(0, length, sequence + turn, offset + copy * length)]
        first, token = self.loose[length]
        at = token + (rank - first) * length
        stop, out, begin = at + length, [], at
        whole = self.ends[0]
        while at < stop:
            if at < whole:
                sequence, start = divmod(at, self.window)
                start, end = at - start, at - start + self.window
            else:
                k = int(np.searchsorted(self.ends, at, "right"))
                sequence, start, end = whole // self.window + k - 1, self.ends[k - 1], self.ends[k]
            n = min(end, stop) - at
            out.append((at - begin, n, self.sequences + sequence, at - start))
            at += n
        return out


def plan_windows(counts: np.ndarray) -> Plan:
    """Plan sequences of ``len(counts)`` tokens for ``counts[n]`` rests of length n."""
    plan, left = Plan(len(counts)), counts.copy()
    used = np.zeros_like(counts)
    columns = combinations(counts)
    repeats = least_squares(columns, counts)
    for k in np.argsort(-repeats, kind="stable").tolist():
        lengths = sorted(set(columns[k]))
        copies = [columns[k].count(n) for n in lengths]
        times = min(int(repeats[k] + 0.5), *(int(left[n]) // m for n, m in zip(lengths, copies, strict=True)))
        if times <= 0:
            continue
        offset = 0
        for n, m in zip(lengths, copies, strict=True):
            first = int(used[n])
            plan.slots.setdefault(n, []).append((first, first + times * m, m, plan.sequences, offset))
            used[n] += times * m
            left[n] -= times * m
            offset += n * m
        plan.sequences += times
    token = 0
    for n in range(len(counts) - 1, 0, -1):
        if left[n]:
            plan.loose[n] = (int(used[n]), token)
            token += n * int(left[n])
    plan.ends = [token // plan.window * plan.window]
    for bit in reversed(range(plan.window.bit_length())):
        if (token - plan.ends[0]) >> bit & 1:
            plan.ends.append(plan.ends[-1] + (1 << bit))
    return plan


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: ``key``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    A document is its token ids and ``end_id``; an empty or null text is
    ``end_id`` alone. ``start`` counts the document's ids before the piece and
    ``offset`` the ids before it in its sequence. ``ids_crc32`` is the CRC-32
    of the piece's ids as little-endian unsigned 32-bit integers. Sequences
    hold ``window`` ids, but for at most one of each smaller power of two.
    Repeated rows are packed each; an empty table gives no rows; other columns
    are not read. ``tokenizer`` is the text of a ``tokenizers`` JSON file.
    """
    spark = docs.sparkSession
    shared_root(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    kind = docs.schema[key].dataType.simpleString()

    def ids_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        encode = byte_encoding(shared.value).encode
        return [np.array([*encode(x, allowed_special="all"), end_id], "<u4") for x in texts_of(batch, "text")]

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = ids_of(batch)
        sums = [[zlib.crc32(x[at : at + window]) for at in range(0, len(x), window)] for x in ids]
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("digest"), pa.array(list(map(len, ids)), pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
            ["key", "digest", "tokens", "sums"],
        )

    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    measured = (
        map_slices(texts, "text", measure, f"key {kind}, digest long, tokens long, sums array<long>")
        .withColumn("rest", (F.col("tokens") % window).cast("int"))
        .withColumn("bucket", F.pmod(F.xxhash64("key", "digest"), F.lit(BUCKETS)).cast("int"))
        .checkpoint()
    )

    # At most window * BUCKETS rows.
    by_rest = np.zeros((window, BUCKETS), np.int64)
    whole = np.zeros((window, BUCKETS), np.int64)
    for row in measured.groupBy("rest", "bucket").agg(
        F.count("*").alias("n"), F.sum(F.expr(f"tokens div {window}")).alias("whole")
    ).collect():
        by_rest[row.rest, row.bucket] = row.n
        whole[row.rest, row.bucket] = row.whole
    counts = by_rest.sum(axis=1)
    counts[0] = 0
    plan = plan_windows(counts)
    ranks_before = np.cumsum(by_rest, axis=1) - by_rest
    first_whole = np.cumsum(whole).reshape(whole.shape) - whole + plan.sequences + plan.ends[0] // window + len(plan.ends) - 1
    known = spark.sparkContext.broadcast((plan, ranks_before, first_whole))

    among, full = Window.partitionBy("rest", "bucket").orderBy("key", "sums"), F.expr(f"tokens div {window}")
    ranked = measured.withColumn("rank", F.row_number().over(among) - 1).withColumn(
        "whole_before", F.sum(full).over(among.rowsBetween(Window.unboundedPreceding, 0)) - full
    )

    fields = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def place(batches):
        plan, ranks_before, first_whole = known.value
        for batch in batches:
            rows, doc = [], []
            columns = [batch.column(c).to_pylist() for c in ("tokens", "sums", "rest", "bucket", "rank", "whole_before")]
            for at, (tokens, sums, rest, bucket, rank, before) in enumerate(zip(*columns, strict=True)):
                full = tokens // window
                sequence = int(first_whole[rest, bucket]) + before
                own = [(k * window, window, sums[k], tokens, sequence + k, 0) for k in range(full)]
                if rest:
                    parts = plan.pieces(rest, int(ranks_before[rest, bucket]) + rank)
                    for start, length, number, offset in parts:
                        own.append((full * window + start, length, sums[-1] if len(parts) == 1 else None, tokens, number, offset))
                rows += own
                doc += [at] * len(own)
            take = pa.array(doc, pa.int64())
            cells = list(zip(*rows, strict=True)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(take), batch.column("digest").take(take), *(pa.array(c, pa.int64()) for c in cells)],
                ["key", "digest", *fields],
            )

    placed = ranked.mapInArrow(place, f"key {kind}, digest long, " + ", ".join(f"{f} long" for f in fields))

    # Only documents whose rest was cut need their ids once more.
    cut = (
        placed.where("ids_crc32 is null")
        .groupBy("key", "digest")
        .agg(F.collect_list(F.struct(*fields)).alias("pieces"))
    )

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, doc = [], []
        for at, (ids, pieces) in enumerate(zip(ids_of(batch), batch.column("pieces").to_pylist(), strict=True)):
            for piece in pieces:
                piece["ids_crc32"] = zlib.crc32(ids[piece["start"] : piece["start"] + piece["length"]])
                rows.append(piece)
                doc.append(at)
        columns = [pa.array([r[f] for r in rows], pa.int64()) for f in fields]
        return pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(doc, pa.int64())), *columns], ["key", *fields])

    same = F.expr("s.digest = c.digest and s.key <=> c.key")
    source = texts.alias("s").join(cut.alias("c"), same).select("s.key", "s.digest", "s.text", "c.pieces")
    joined = source.dropDuplicates(["key", "digest"]).drop("digest")
    checked = map_slices(joined, "text", check, f"key {kind}, " + ", ".join(f"{f} long" for f in fields))
    return placed.where("ids_crc32 is not null").drop("digest").unionByName(checked).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_text(TOKENIZER))
