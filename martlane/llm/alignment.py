"""Align the tokens of two tokenizers over the same texts.

Both cut a text into tokens that cover its bytes. Where two tokens end at the
same byte the text falls into groups: runs of tokens of either side that spell
the same. The ends are found by galloping: each end of the shorter list is
looked for in the longer one in steps that double, then by halving, beginning
at the rank of an end before it. The ranks of common ends slice the groups.

Tokens that end together are linked. How often two ids are linked in the whole
corpus tells which of one vocabulary's entries stand for one of the other's.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.batches import map_slices, read_table, slices, texts_of
from martlane.llm.pieces import byte_encoding
from martlane.llm.token_counts import TOKENIZER, tokenizer_text
from martlane.session import new_run_dir

PIECES = "piece_bpe_32k.model"
#: Text and links that a task works on at a time; each byte of text takes about a hundred while it is aligned.
SLICE_BYTES, SLICE_LINKS = 1_000_000, 1_000_000
ALIGNED = "key {}, n_a long, n_b long, n_groups long, groups string, links_a array<int>, links_b array<int>"


def gallop(keys: np.ndarray, within: np.ndarray) -> np.ndarray:
    """How many values of ``within`` are below each key; both ascend.

    Every 2^k-th key is placed first, then those halfway between. A search
    begins where the key before it ended up, doubles its step until it is past
    the key, and halves the last step.
    """
    rank = np.zeros(len(keys) + 1, np.int64)
    padded = np.append(within, np.iinfo(np.int64).max)
    stride = 1 << len(keys).bit_length()
    while stride:
        at = np.arange(stride, len(keys) + 1, 2 * stride)
        key, low = keys[at - 1], rank[at - stride]
        high, step, going = low.copy(), 1, np.arange(len(at))
        while len(going):
            going = going[padded[high[going]] < key[going]]
            low[going] = high[going] + 1
            high[going] = np.minimum(high[going] + step, len(within))
            step *= 2
        while (wide := np.flatnonzero(low < high)).size:
            middle = (low[wide] + high[wide]) >> 1
            below = padded[middle] < key[wide]
            low[wide[below]] = middle[below] + 1
            high[wide[~below]] = middle[~below]
        rank[at] = low
        stride >>= 1
    return rank[1:]


def spelling(piece: str) -> bytes:
    """The bytes that an entry of a piece vocabulary stands for."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Spellings:
    """The bytes of each id of a vocabulary."""

    def __init__(self, entries: list[bytes]) -> None:
        self.bytes = pa.array(entries, pa.binary())
        self.size = np.array([len(e) for e in entries], np.int64)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        if self.size[ids].sum() != len(text):
            return False
        return not len(ids) or self.bytes.take(pa.array(ids)).buffers()[2].to_pybytes()[: len(text)] == text


class Aligner:
    """Aligns a byte-level vocabulary (A) with a piece vocabulary (B)."""

    def __init__(self, byte_source: str, piece_model: bytes) -> None:
        self.a = byte_encoding(byte_source)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        entries = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            entries[self.a.encode_single_token(token)] = token
        self.bytes_a = Spellings(entries)
        self.bytes_b = Spellings([spelling(self.b.id_to_piece(k)) for k in range(self.b.vocab_size())])
        # Each id in decimal, followed by what may stand behind it.
        self.most = max(len(entries), self.b.vocab_size())
        self.written = pa.array([f"{k}{sign}" for sign in (",", "|", ";", "") for k in range(self.most)])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of each text; none where they don't spell the same."""
        none = np.zeros(0, np.int64)
        left, right = [], []
        for text, pieces in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = f" {text}"
            a, b = np.array(self.a.encode_ordinary(whole), np.int64), np.array(pieces, np.int64)
            expected = whole.encode()
            same = text and self.bytes_a.spells(a, expected) and self.bytes_b.spells(b, expected)
            left.append(a if same else none)
            right.append(b if same else none)
        return left, right

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ALIGNED but the key."""
        left, right = self.encode(texts)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (left, right))
        a, b = np.concatenate(left), np.concatenate(right)
        # Both sides cover the same bytes, so texts can be aligned end to end.
        end_a, end_b = np.cumsum(self.bytes_a.size[a]), np.cumsum(self.bytes_b.size[b])
        short, long = (end_a, end_b) if len(a) <= len(b) else (end_b, end_a)
        rank = gallop(short, long)
        common = np.flatnonzero(np.append(long, -1)[rank] == short)
        at_a, at_b = (common, rank[common]) if len(a) <= len(b) else (rank[common], common)

        # Differences of ranks are the groups' sizes; groups lie end to end, A's tokens first.
        stop_a, stop_b = np.cumsum(n_a), np.cumsum(n_b)
        size_a, size_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[at_a], sign_b[at_b] = 1, 2
        sign_b[stop_b[n_b > 0] - 1] = 3
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(at_b + 1 - size_b, size_a)] = a + sign_a * self.most
        order[np.arange(len(b)) + np.repeat(at_a + 1, size_b)] = b + sign_b * self.most
        text = self.written.take(pa.array(order))
        ends = np.frombuffer(text.buffers()[1], np.int32)[np.concatenate([[0], stop_a + stop_b])]
        groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), text.buffers()[2])

        until = np.searchsorted(at_a, stop_a)
        offsets = pa.array(np.concatenate([[0], until]).astype(np.int32))
        links = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (a[at_a], b[at_b])]
        return [pa.array(n_a), pa.array(n_b), pa.array(np.diff(until, prepend=0)), groups, *links]


@lru_cache(maxsize=1)
def aligner(byte_source: str, piece_model: bytes) -> Aligner:
    """The loaded tokenizers, kept for all tasks of a worker process."""
    return Aligner(byte_source, piece_model)


def align_tokens(docs: DataFrame, byte_source: str, piece_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``; ``n_a`` and ``n_b``, the tokens of the
    byte-level and the piece tokenizer; ``n_groups``; ``groups``, written as
    ``a1,a2|b1;a3|b2,b3`` with ids in order; and ``links_a`` and ``links_b``,
    the ids of tokens that end together, pair by pair.

    Both read the text behind one space and take special tokens' strings as
    plain text. Null and empty texts have no tokens, nor have texts that one
    side doesn't spell out exactly, such as those holding U+2581, which piece
    vocabularies write spaces as. Repeated rows are aligned each; other columns
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_source, piece_model))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = aligner(*shared.value).align(texts_of(batch, "text"))
        names = ["key", "n_a", "n_b", "n_groups", "groups", "links_a", "links_b"]
        return pa.RecordBatch.from_arrays([batch.column("key"), *found], names)

    source = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema = ALIGNED.format(docs.schema[key].dataType.simpleString())
    return map_slices(source, "text", step, schema, SLICE_BYTES).withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``n``: how often two ids are linked in all of ``aligned``.

    Of two tokens that end together one ends with the other's bytes. So there
    are at most as many pairs as the entries of both vocabularies have bytes
    (twice, where a piece vocabulary has a byte as a piece too), however large
    the corpus is.
    """
    pair = F.explode(F.arrays_zip("links_a", "links_b"))
    return aligned.select(pair.alias("x")).groupBy(F.col("x.links_a").alias("a"), F.col("x.links_b").alias("b")).agg(F.count("*").alias("n"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links whose pair is the most
    frequent one of its B id, ties included) and ``count_sum`` (the links'
    counts added up) in place of the links. ``counts`` is small, see
    :func:`link_counts`, and is sent to every task."""
    table = counts.select((F.col("a").cast("long") * 2**32 + F.col("b")).alias("pair"), "b", "n").toPandas().sort_values("pair")
    best = table["n"] == table.groupby("b")["n"].transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(x.to_numpy() for x in (table["pair"], table["n"], best)))
    kept = [c for c in aligned.columns if c not in ("links_a", "links_b")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, most = shared.value
        for batch in slices(batches, "links_a", SLICE_LINKS, pc.list_value_length):
            a, b = batch.column("links_a"), batch.column("links_b")
            size = a.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.searchsorted(pairs, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy())
            stop = np.cumsum(size)
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (most, times)]
            rated = [pa.array(size), *(pa.array(x[stop] - x[stop - size]) for x in sums)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + rated, [*kept, "n_links", "n_best", "count_sum"])

    fields = [f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept]
    return aligned.mapInArrow(run, ", ".join([*fields, "n_links long, n_best long, count_sum long"]))


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document.

    ``groups_sha256`` is the digest of a document's groups, empty without
    tokens. Links are stored in the shared folder, since they are read twice:
    to count pairs over all documents, then to rate each link by these counts.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        model = f.read()
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizer_text(TOKENIZER, tokenizers), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    path = new_run_dir(spark, "alignment")
    stored = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links_a", "links_b")
    stored.write.option("compression", "zstd").parquet(path)
    links = spark.read.parquet(path)
    return rate_links(links, link_counts(links))
