"""Token alignment against a plain version that walks both token lists."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from martlane.llm import alignment, token_counts
from martlane.llm.pieces import byte_letters

TEXTS = ["", None, " ", "a", "Hello wörld, it's 1234!", "中文 and 😀\n\n\tx", "holds ▁ a piece mark", "<|endoftext|> </s>", "\0 odd \x7f", "x" * 40_000, " " * 40_000, "same text", "same text"]


@pytest.fixture(scope="module")
def sources():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECES), "rb") as f:
        return token_counts.tokenizer_text(token_counts.TOKENIZER), f.read()


def tokens(sources, text):
    """Ids and end offsets of both sides, or nothing where they spell differently."""
    library = Tokenizer.from_str(sources[0])
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=sources[1])
    a, b, letters = library.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text), byte_letters()
    spelled_a = [bytes(letters[c] for c in library.id_to_token(k)) for k in a]
    spelled_b = [alignment.spelling(pieces.id_to_piece(k)) for k in b]
    if not text or not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
        return [], [], [], []
    return a, np.cumsum([*map(len, spelled_a)]).tolist(), b, np.cumsum([*map(len, spelled_b)]).tolist()


def test_alignment_matches_a_plain_walk(spark, sources):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    aligned = alignment.align_tokens(docs, *sources).checkpoint()
    found = {r.doc_id: r for r in aligned.collect()}
    rated = {r.doc_id: r for r in alignment.rate_links(aligned, alignment.link_counts(aligned)).collect()}
    links, seen = {}, Counter()
    for doc, text in enumerate(t or "" for t in TEXTS):
        a, ends_a, b, ends_b = tokens(sources, text)
        groups, i, j = [], 0, 0
        links[doc] = []
        for end in sorted(set(ends_a) & set(ends_b)):
            p, q = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            links[doc].append((a[p - 1], b[q - 1]))
            i, j = p, q
        assert (found[doc].n_a, found[doc].n_b, found[doc].n_groups) == (len(a), len(b), len(groups)), text
        assert found[doc].groups == ";".join(groups), text
        seen.update(links[doc])
    for doc, own in links.items():
        best = sum(seen[pair] == max(n for (_, b), n in seen.items() if b == pair[1]) for pair in own)
        assert (rated[doc].n_links, rated[doc].n_best, rated[doc].count_sum) == (len(own), best, sum(seen[p] for p in own))
    assert found[6].n_a == 0 and found[7].n_a > 4


def test_nothing_to_align(spark, sources):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokens(docs, *sources)
    assert alignment.rate_links(aligned, alignment.link_counts(aligned)).count() == 0


def test_galloping_finds_ranks():
    draw = np.random.default_rng(1)
    for keys, within in ((0, 5), (5, 0), (1, 1), (40, 3000), (900, 1000)):
        a, b = (np.sort(draw.choice(10_000, n, replace=False)) for n in (keys, within))
        assert alignment.gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
