"""Chat formatting and the prefix trie against plain Python versions."""

import hashlib
import random
import re

import numpy as np
import pytest

from martlane.llm import chat_format, prefix_trie

# Made-up turns: markers, half markers and markers that were escaped before.
TEXTS = [None, "", "hi there", "</s>", "[INST] ok [/INST]", "<\\s>", "<\\\\/s>[", "a\nb\\", "[ROLE]x[TEXT]", "<", "$0 \\1"]
ROLES = ["user", "assistant", "system", "tool", "[INST]", "", None]


def make_turns(seed, conversations=60):
    draw = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(draw.randint(1, 6)):
            rows.append((conv, draw.choice([turn, turn, None]), draw.choice(ROLES), draw.choice(TEXTS), "extra"))
    return rows + rows[:5] + [(None, 0, "user", "no id", "extra"), (500, 0, "user", "long " * 100_000, "extra")]


SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def ordered(rows):
    """Turns by conversation; null turns first, equal ones by role and text."""
    found = {}
    for conv, turn, role, text, _ in rows:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(own)] for conv, own in found.items()}


def test_formatting_can_be_read_back(spark):
    rows = make_turns(1)
    found = chat_format.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = ordered(rows)
    assert len(found) == len(expected)
    for row in found:
        turns = expected[row.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_training_text_holds_no_marker_but_its_own(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]", ""), (1, 1, "assistant", "<\\s>", "")]
    row = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert [s.text for s in row.segments] == ["[INST]", "<\\/s>[\\INST] ok [\\/INST]", "[/INST]", "<s>", "<\\\\s>", "</s>"]
    assert [s.loss for s in row.segments] == [False] * 4 + [True, False]


@pytest.mark.parametrize(
    ("roles", "in_order", "well_formed"),
    [("sua", 3, True), ("uaua", 4, True), ("su", 2, False), ("uua", 1, False), ("a", 0, False), ("ut", 1, False)],
)
def test_order_of_turns(spark, roles, in_order, well_formed):
    names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    rows = [(1, k, names[r], "x", "") for k, r in enumerate(roles)]
    row = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.turns_in_order, row.well_formed) == (in_order, well_formed)


def test_templates_with_unclear_markers_are_refused():
    with pytest.raises(ValueError, match="markers"):
        chat_format.Template(marks={"user": chat_format.Marks("<a>", "b<c>")}, order={}, complete=())


def brute_force_trie(conversations):
    """Every beginning with its figures, straight from their definitions."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = lambda p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes)
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        ends = ",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(path))))
        found[min(members), len(path)] = (
            min(nodes[path[:-1]]) if path else None,
            len(members),
            children(path),
            sum(not children(p) for p in below),
            sum((len(nodes[p]) - 1) * words(p) for p in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


def trie(df, ids=None):
    rows = prefix_trie.conversation_trie(df, ids).collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shard", [1, 7, 400_000])
def test_trie_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard)
    draw = random.Random(shard)
    texts = ["a", "b c", "", None, "d  e\tf"]
    conversations = {c: [("user", draw.choice(texts) or "") for _ in range(draw.randint(0, 5))] for c in range(150)}
    # One conversation with many copies, one with a turn longer than all, one deep one.
    conversations |= {c: [("user", "same"), ("assistant", "answer")] for c in range(200, 260)}
    conversations |= {300: [("user", "same")] * 70, 301: [("user", "same")] * 69 + [("user", "x " * 1000)]}
    rows = [(c, k, r, t or None, "") for c, own in conversations.items() for k, (r, t) in enumerate(own)]
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3, None]], "conv_id long")
    # Small batches, so that shards end within partitions.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        found = trie(spark.createDataFrame([*rows, (None, 0, "user", "no id", "")], SCHEMA), ids)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == brute_force_trie(conversations)


def test_trie_of_nothing(spark):
    assert trie(spark.createDataFrame([], SCHEMA)) == {}


def test_matching_parentheses():
    draw = random.Random(5)
    text, open_ = "", 0
    while len(text) < 3000 or open_:
        up = len(text) < 3000 and (not open_ or draw.random() < 0.5)
        text, open_ = text + "()"[not up], open_ + (1 if up else -1)
    stack, expected = [], {}
    for at, sign in enumerate(text):
        if sign == "(":
            stack.append(at)
        else:
            expected[stack.pop()] = at
    excess = np.cumsum([1 if sign == "(" else -1 for sign in text], dtype=np.int32)
    opened = np.array(sorted(expected))
    assert prefix_trie.matching(excess, opened).tolist() == [expected[k] for k in opened.tolist()]
