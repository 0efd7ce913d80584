"""Token counts per document, from a tokenizer compiled to transducers.

A text is cut into pieces by one transducer (:mod:`martlane.llm.pieces`) and
every distinct piece is counted by another
(:mod:`martlane.llm.transducer`), so no token is ever materialised.
"""

from __future__ import annotations

import os
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.llm.batches import map_slices, read_table, texts_of
from martlane.llm.pieces import PieceSplitter, byte_letters, load
from martlane.llm.transducer import BpeTransducer, Vocabulary

TOKENIZER = "byte_bpe_50k.json"
CACHED_PIECES = 400_000


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class ByteTokenizer:
    """Token counts of whole texts under a byte-level vocabulary.

    Pieces seen before are looked up; the table starts afresh when it is full.
    """

    def __init__(self, text: str) -> None:
        # A task has one core; the library would start a thread for each.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library, self.vocab, self.merges = load(text)
        self.splitter = PieceSplitter(self.library, leading_space=True, digit_runs=True)
        self.special = {t.encode() for t in self.splitter.special}
        self.counts: dict[bytes, int] = {}

    @cached_property
    def machine(self) -> BpeTransducer:
        letters, vocab = byte_letters(), self.vocab
        return BpeTransducer(
            Vocabulary(
                {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.splitter.special},
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in self.merges],
            )
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        pieces, index, per_text = self.splitter.split(texts)
        if len(self.counts) > CACHED_PIECES:
            self.counts.clear()
        known, count, words = self.counts, self.machine.count, pieces.to_pylist()
        sizes = np.fromiter(
            (known.get(w) or known.setdefault(w, 1 if w in self.special else count(w)) for w in words),
            np.int64,
            len(words),
        )
        total = np.concatenate([[0], np.cumsum(sizes[index])])
        stop = np.cumsum(per_text)
        return total[stop] - total[stop - per_text]


@lru_cache(maxsize=1)
def byte_tokenizer(text: str) -> ByteTokenizer:
    """The compiled tokenizer, kept for all tasks of a worker process."""
    return ByteTokenizer(text)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file with a byte-level
    vocabulary. Special tokens written out in a text count as one token each,
    as the library has it; none are added. A null text counts as empty (0
    tokens); repeated rows are counted each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(batch, "text")
        counts = byte_tokenizer(shared.value).count(texts)
        sizes = [len(t.encode()) for t in texts]
        return pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(counts)], ["key", "n_bytes", "n_tokens"]
        )

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
        "text",
        step,
        f"key {kind}, n_bytes long, n_tokens long",
    ).withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Token counts of all documents and whether each is over ``limit`` tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_text(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
