"""Deduplication operators against brute-force versions on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from martlane.llm import line_dedup, simhash, substring_dedup

COLUMNS = "doc_id long, text string, row string, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7)))
    lines = [" ".join(word() for _ in range(draw.randint(3, 20))) for _ in range(30)]
    passage = " ".join(word() for _ in range(60))
    rows = []
    for k in range(120):
        own = [draw.choice(lines) if draw.random() < 0.4 else " ".join(word() for _ in range(25)) for _ in range(6)]
        if k % 7 == 0:
            own.insert(2, passage)
        rows.append((k, "\n".join(own)))
    rows += [(200 + k, rows[3][1].replace("a", "a" if k % 2 else "A", 3)) for k in range(15)]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "x " * 400), (304, "one two"), (305, rows[5][1]), (305, rows[5][1])]
    return spark.createDataFrame([(*r, "clash", None) for r in rows], COLUMNS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def test_lines(docs):
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    holders, rows = defaultdict(list), docs.collect()
    for r in rows:
        for k in {key(x) for x in (r.text or "").split("\n")}:
            holders[k].append(r.doc_id)
    want = Counter()
    for r in rows:
        kept = [x for x in (r.text or "").split("\n") if len(k := key(x)) < 40 or len(holders[k]) < 5 or r.doc_id == max(holders[k])]
        want[r.doc_id, "\n".join(kept)] += 1
    found = line_dedup.without_repeated_lines(docs)
    assert found.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in found.collect()) == want
    assert any(len(v) >= 5 and len(k) >= 40 for k, v in holders.items())


def test_passages(docs):
    rows, size = docs.collect(), 35
    words = [(r.text or "").encode().split() for r in rows]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    want = Counter()
    for r, w in zip(rows, words, strict=True):
        out = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        want[r.doc_id, b" ".join(x for i, x in enumerate(w) if i not in out).decode(), len(out)] += 1
    found = substring_dedup.remove_repeats(docs)
    assert Counter((r.row.doc_id, r.text, r.n_removed) for r in found.collect()) == want
    assert substring_dedup.without_repeats(docs).columns == docs.columns


def test_common_passages_can_be_split_between_tasks(spark):
    """Made-up texts: one passage in every text, each time between other words."""
    passage = " ".join(f"w{k}" for k in range(35))
    rows = [(k, f"before{k} {passage} after{k}") for k in range(64)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(64)
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        found = substring_dedup.remove_repeats(table)
        assert {(r.text, r.n_removed) for r in found.collect()} == {(f"before{k} after{k}", 35) for k in range(64)}
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_near_duplicates(docs):
    rows, prints = docs.collect(), []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r.text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            group[a] = min(group[b] for b in range(len(rows)) if (prints[a] ^ prints[b]).bit_count() <= 3)
    least = {g: min(r.doc_id for r, h in zip(rows, group, strict=True) if h == g) for g in set(group)}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group, strict=True))
    assert Counter(tuple(r) for r in simhash.near_duplicates(docs).collect()) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_shared_line_survives_in_the_pipeline(spark):
    """Made-up texts: the last document with a shared line has a near copy before it."""
    draw = random.Random(3)
    words = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    line, body = "a-line-of-over-forty-characters-that-documents-share", words(900)
    rows = [(k, f"{words(60)}\n{line}") for k in range(5)] + [(k, f"{body}\n{line}") for k in (8, 9)]
    table = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, n_chars int")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        table = stage(spark, table, "")
    kept = {r.doc_id: r.text for r in table.collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 9]
    assert [k for k, text in kept.items() if line in text] == [9]


def test_empty_tables(docs):
    none = docs.limit(0)
    for step in (line_dedup.without_repeated_lines, substring_dedup.without_repeats, simhash.without_near_duplicates):
        assert step(none).count() == 0
