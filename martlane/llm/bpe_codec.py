"""Byte-pair encoding and decoding of whole partitions at once.

All new words of a slice are laid out as one row of symbols. An index maps
each mergeable pair to every position where it stands. Pairs are taken in
ascending merge rank, merged at all their positions together, and the lists
of the pairs that appear next to the merged symbols are extended.
"""

from __future__ import annotations

import hashlib
import heapq
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.batches import map_slices, read_table, texts_of
from martlane.llm.pieces import SPACE, WHITE, PieceSplitter, byte_letters, load
from martlane.llm.token_counts import CACHED_PIECES, tokenizer_text

TOKENIZER = "word_bpe_49k.json"


def merge_all(words: list[list[int]], merges: dict[tuple[int, int], tuple[int, int]]) -> list[list[int]]:
    """Encode words, given as symbol ids; ``merges``: pair -> (rank, merged id)."""
    symbol: list[int] = []
    for word in words:
        symbol += word
        symbol.append(-1)  # no pair crosses it
    after = list(range(1, len(symbol) + 1))
    before = list(range(-1, len(symbol) - 1))
    places: dict[int, list[int]] = {}
    pairs: dict[int, tuple[int, int, int]] = {}
    for at, pair in enumerate(zip(symbol, symbol[1:], strict=False)):
        if (found := merges.get(pair)) is not None:
            if found[0] not in places:
                places[found[0]], pairs[found[0]] = [], (*pair, found[1])
            places[found[0]].append(at)
    active = list(places)
    heapq.heapify(active)
    while active:
        rank = heapq.heappop(active)
        left, right, merged = pairs[rank]
        found = places.pop(rank)
        # Where both halves are alike, overlapping pairs merge from the left.
        for at in sorted(found) if left == right else found:
            to = after[at]
            if symbol[at] != left or symbol[to] != right:
                continue  # a merge of lower rank took one of the two
            symbol[at], symbol[to] = merged, -2
            after[at] = end = after[to]
            before[end] = at
            start = before[at]
            for place, pair in ((start, (symbol[start], merged)), (at, (merged, symbol[end]))):
                new = merges.get(pair)
                if new is not None and place >= 0:
                    if new[0] not in places:
                        places[new[0]], pairs[new[0]] = [], (*pair, new[1])
                        heapq.heappush(active, new[0])
                    places[new[0]].append(place)
    out, at = [], 0
    for word in words:
        end = at + len(word)
        out.append([s for s in symbol[at:end] if s >= 0])
        at = end + 1
    return out


class WordCodec:
    """Encodes and decodes with a vocabulary whose words end in ``</w>``."""

    def __init__(self, text: str) -> None:
        self.tokenizer, vocab, merges = load(text)
        self.splitter = PieceSplitter(self.tokenizer, leading_space=False, digit_runs=False)
        self.merges = {(vocab[a], vocab[b]): (r, vocab[a + b]) for r, (a, b) in enumerate(merges)}
        letters = {b: c for c, b in byte_letters().items()}
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + "</w>"] for b in range(256)]
        self.token = {i: t for t, i in vocab.items()} | {i: t for t, i in self.splitter.special.items()}
        self.special = {t.encode(): i for t, i in self.splitter.special.items()}
        # Characters newer than Python's own tables go through the library.
        self.newer = np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)), bool, 0x110000)
        self.known: dict[bytes, tuple[bytes, bytes, int]] = {}

    def normalize(self, text: str) -> str:
        """Composed form and lower case; special tokens stay as they are."""
        if text.isascii():
            plain = str.lower
        elif self.newer[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            plain = self.tokenizer.normalizer.normalize_str
        else:
            plain = lambda t: unicodedata.normalize("NFC", t).replace("Σ", "σ").lower()
        out, at = [], 0
        for found in self.splitter.special_pattern.finditer(text):
            out += [plain(text[at : found.start()]), found.group()]
            at = found.end()
        return "".join([*out, plain(text[at:])])

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes, int]]:
        """Of each text: its ids as little-endian unsigned 32-bit integers,
        the text decoded from them, and their number."""
        pieces, index, per_text = self.splitter.split([self.normalize(t) for t in texts])
        words = pieces.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        known = self.known
        new = [w for w in words if w not in known]
        plain = []
        for w in new:
            if w in self.special:
                known[w] = self.pack([self.special[w]])
            elif self.splitter.classes[ord(w[:4].decode(errors="ignore")[0])] in (SPACE, WHITE):
                known[w] = (b"", b"", 0)
            else:
                plain.append(w)
        symbols = [[*(self.inner[b] for b in w[:-1]), self.last[w[-1]]] for w in plain]
        for w, ids in zip(plain, merge_all(symbols, self.merges), strict=True):
            known[w] = self.pack(ids)
        rows, out, at, order = [known[w] for w in words], [], 0, index.tolist()
        for n in per_text.tolist():
            own = [x for i in order[at : at + n] if (x := rows[i])[2]]
            out.append((b"".join([x[0] for x in own]), b" ".join([x[1] for x in own]), sum([x[2] for x in own])))
            at += n
        return out

    def pack(self, ids: list[int]) -> tuple[bytes, bytes, int]:
        return np.array(ids, "<u4").tobytes(), self.decode(ids).encode(), len(ids)

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, as a tokenizer without a decoder has it."""
        return " ".join([self.token[i] for i in ids])


@lru_cache(maxsize=1)
def word_codec(text: str) -> WordCodec:
    """The codec, kept for all tasks of a worker process."""
    return WordCodec(text)


def encode_and_decode(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", digests: bool = False
) -> DataFrame:
    """One row per document: ``key``, ``n_tokens``, and ``ids`` (little-endian
    unsigned 32-bit integers) and ``decoded`` text, or with ``digests`` their
    SHA-256 as lowercase hex in ``ids_sha256`` and ``decoded_sha256``.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file with word-end
    vocabulary. A null text counts as empty: no ids, empty text. Special
    tokens written out in a text become their own ids. Repeated rows are
    encoded each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = word_codec(shared.value).encode(texts_of(batch, "text"))
        if digests:
            own = [[hashlib.sha256(x[k]).hexdigest() for x in found] for k in (0, 1)]
        else:
            own = [pa.array([x[0] for x in found], pa.binary()), [x[1].decode() for x in found]]
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array([x[2] for x in found], pa.int64()), *(pa.array(x) for x in own)],
            ["key", "n_tokens", *names],
        )

    kind = docs.schema[key].dataType.simpleString()
    types = ("string", "string") if digests else ("binary", "string")
    return map_slices(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
        "text",
        step,
        f"key {kind}, n_tokens long, {names[0]} {types[0]}, {names[1]} {types[1]}",
    ).withColumnRenamed("key", key)


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and decoded text."""
    return encode_and_decode(read_table(spark, folder, "documents"), tokenizer_text(TOKENIZER), digests=True)
