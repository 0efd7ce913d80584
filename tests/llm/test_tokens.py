"""Token operators against the tokenizer library itself."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from martlane.llm import bpe_codec, packing, token_counts

ODD = ["", " ", "\0", "a", "it's we'll 'tis ' s", "x" * 5000 + " " * 3000, "é\n\n  ñ 中文 😀", "<|endoftext|>a<|startoftext|>", "ΑΣ İ ﬁ"]


def texts():
    draw = random.Random(3)
    parts = ["a", "'s", "'ll", "THE", " ", "\n", "\t", "12", "!", "é", "中", "😀", "<|endoftext|>", "-"]
    return ODD + ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "extra") for k, t in enumerate(texts())] + [(9000, None, None), (9001, "same", ""), (9001, "same", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_match_the_library(docs):
    source = token_counts.tokenizer_text(token_counts.TOKENIZER)
    library = Tokenizer.from_str(source)
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, source).collect()}
    for row in docs.collect():
        text = row.text or ""
        assert found[row.doc_id].n_tokens == len(library.encode(text, add_special_tokens=False).ids), text
        assert found[row.doc_id].n_bytes == len(text.encode())


def test_codec_matches_the_library(docs):
    source = token_counts.tokenizer_text(bpe_codec.TOKENIZER)
    library = Tokenizer.from_str(source)
    found = {r.doc_id: r for r in bpe_codec.encode_and_decode(docs, source).collect()}
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(found[row.doc_id].ids), "<u4").tolist() == ids, row.text
        assert found[row.doc_id].decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("window", [64, 256])
def test_packing_places_every_id_once(docs, window):
    source = token_counts.tokenizer_text(token_counts.TOKENIZER)
    library = Tokenizer.from_str(source)
    pieces = packing.pack_documents(docs, source, window=window).toPandas()
    for row in docs.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == row.doc_id].drop_duplicates("start").sort_values("start")
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n]) for a, n in zip(own.start, own.length, strict=True)]
    partly = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]]
        partly += [own.length.sum()] if own.length.sum() != window else []
    assert len(partly) == len(set(partly)) and all(n < window and n & (n - 1) == 0 for n in partly)


def test_empty_tables(docs):
    none, source = docs.limit(0), token_counts.tokenizer_text(token_counts.TOKENIZER)
    assert token_counts.count_tokens(none, source).count() == 0
    assert packing.pack_documents(none, source).count() == 0
    assert bpe_codec.encode_and_decode(none, token_counts.tokenizer_text(bpe_codec.TOKENIZER)).count() == 0
