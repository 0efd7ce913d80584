"""The prefix trie of a table of conversations, and what shared beginnings save.

Conversations that begin with the same turns need these turns computed or
stored once. The trie has a node for every distinct beginning. It is built in
shards: conversations are sorted by their turns, so those that begin alike lie
side by side, and each shard writes its part of the trie as balanced
parentheses, opened and closed in depth-first order. On these

* the matching parenthesis, found over blocks of least excess, delimits a
  node's subtree;
* the number of pairs ``()`` up to a position counts leaves;
* running sums over nodes in order give what a subtree saves.

Only nodes on the way to a shard's first and last conversation can go on in
another shard. These spines are merged by the digests of their turns, and the
sums below them are added up by doubling the distance they are passed on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.session import shared_root, ship_once

SHARD_TURNS = 400_000
PARTS = 32
NODES = (
    "path binary, above binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words long, ends string"
)
FIELDS = [x.split(" ")[0] for x in NODES.split(", ")]


def matching(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Where the parentheses at ``opened`` close: the next position with less excess.

    ``blocks[k]`` has the least excess of every 2^k positions. A search climbs
    to the first block that goes low enough, then descends to the place in it.
    """
    blocks = [excess]
    while len(blocks[-1]) > 1:
        even = np.append(blocks[-1], np.iinfo(excess.dtype).max)[: len(blocks[-1]) + len(blocks[-1]) % 2]
        blocks.append(np.minimum(even[::2], even[1::2]))
    goal, at = excess[opened] - 1, opened + 1
    level = np.full(len(opened), len(blocks) - 1)
    left = np.arange(len(opened))
    for k, least in enumerate(blocks[:-1]):
        # A block on the left is looked into together with its neighbour, one level up.
        right = at[left] & 1 == 1
        hit = right & (least[np.minimum(at[left], len(least) - 1)] <= goal[left])
        level[left[hit]] = k
        at[left[right & ~hit]] += 1
        left = left[~hit]
        at[left] >>= 1
    for k in range(len(blocks) - 1, 0, -1):
        inside = np.flatnonzero(level >= k)
        at[inside] *= 2
        at[inside] += blocks[k - 1][at[inside]] > goal[inside]
    return at


def _paths(first: np.ndarray) -> list[bytes]:
    """A digest of each beginning of one conversation, the empty one included."""
    digest = hashlib.md5(usedforsecurity=False)
    found = []
    for turn in first:
        digest.update(turn.tobytes())
        found.append(digest.digest())
    return found


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """The nodes of conversations sorted by their turns, then id.

    ``keys`` holds two hashes per turn, all conversations end to end, each
    beginning with a row of zeros for the root.
    """
    n = len(ids)
    begin = np.cumsum(lengths) - lengths
    # Turns in common with the conversation before.
    both = np.minimum(lengths[1:], lengths[:-1])
    depth = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    same = (keys[np.repeat(begin[1:], both) + depth] == keys[np.repeat(begin[:-1], both) + depth]).all(axis=1)
    shared = np.zeros(n + 1, np.int64)
    if n > 1:
        shared[1:-1] = np.minimum.reduceat(np.where(same, np.repeat(both, both), depth), np.cumsum(both) - both)

    opens, closes = lengths - shared[:-1], lengths - shared[1:]
    steps = np.repeat(np.tile(np.array([1, -1], np.int8), n), np.stack([opens, closes], axis=1).ravel())
    excess = np.cumsum(steps, dtype=np.int32)
    node = np.flatnonzero(steps == 1)
    close = matching(excess, node)
    depth = excess[node].astype(np.int64) - 1
    count = len(node)

    first = np.repeat(np.arange(n), opens)
    reached = np.cumsum(opens + closes) - closes
    after = np.searchsorted(reached, close, "right")
    convs = after - first
    least = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([first, after], axis=1).ravel())[::2]
    leaf = np.cumsum((steps[:-1] == 1) & (steps[1:] == -1))
    leaves = leaf[close - 1] - np.where(node > 0, leaf[node - 1], 0)
    own = words[begin[first] + depth]
    saving = np.concatenate([[0], np.cumsum((convs - 1) * own)])
    order = np.arange(count)
    saved = saving[order + (close - node + 1) // 2] - saving[order]
    # A node's parent is the last one before it that is one level up.
    by_depth = np.argsort(depth, kind="stable")
    parent = by_depth[np.searchsorted((depth * count + order)[by_depth], (depth - 1) * count + order) - 1]
    parent[0] = -1
    children = np.bincount(parent[1:], minlength=count)

    # Who may go on in another shard, and what hangs off these within this one.
    spine = (first == 0) | (after == n)
    path = np.full(count, None, object)
    for row, nodes in ((0, order[: lengths[0]]), (n - 1, np.flatnonzero(after == n))):
        path[nodes] = np.array(_paths(keys[begin[row] : begin[row] + lengths[row]]), object)
    hanging = np.flatnonzero(~spine & spine[parent])
    for values in (leaves, saved, children):
        held = np.zeros(count, np.int64)
        np.add.at(held, parent[hanging], 1 if values is children else values[hanging])
        values[spine] = held[spine]

    ends = np.full(count, None, object)
    ending = np.cumsum(opens) - 1
    at = np.flatnonzero(np.diff(ending, prepend=-1))
    for target, members in zip(ending[at].tolist(), np.split(ids, at[1:]), strict=True):
        ends[target] = ",".join(map(str, members.tolist()))
    for k in np.flatnonzero(~spine).tolist():
        ends[k] = hashlib.sha256((ends[k] or "").encode()).hexdigest()

    above = np.where(parent >= 0, path[parent], None)
    known = (parent >= 0) & ~spine[parent]
    columns = [
        pa.array(path, pa.binary()), pa.array(above, pa.binary()), pa.array(least), pa.array(depth),
        pa.array(least[parent], mask=~known), pa.array(convs), pa.array(children), pa.array(leaves),
        pa.array(saved), pa.array(own), pa.array(ends, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, FIELDS)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the nodes of one partition, a bounded number of turns at a time."""

    def built(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        turns = table.column("turns").chunk(0)
        lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        a, b, words = (x.to_numpy(zero_copy_only=False) for x in turns.flatten().flatten())
        begin = np.cumsum(lengths) - lengths
        keys = np.insert(np.stack([a, b], axis=1), begin, 0, axis=0)
        return shard_nodes(table.column("id").to_numpy(), lengths + 1, keys, np.insert(words, begin, 0))

    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows + len(batch.column("turns").flatten())
        if size >= SHARD_TURNS:
            yield built(held)
            held, size = [], 0
    if held:
        yield built(held)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's ids, which come in order and in pieces."""
    path, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends"])

    for batch in batches:
        for own, ids in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if own == path:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                yield result()
            path, digest = own, hashlib.sha256(ids.encode())
    if digest:
        yield result()


def _summed_below(tree: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node summed over its subtree.

    Each round passes the sums on to the ancestor twice as far up as before,
    so a trie of depth d takes about log2(d) rounds.
    """
    found = tree.select("path", F.col("above").alias("up"), "n_leaves", "saved_tokens").checkpoint()
    while not found.where("up is not null").isEmpty():
        passed = found.where("up is not null").groupBy(F.col("up").alias("path")).agg(
            F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
        )
        further = found.select(F.col("path").alias("up"), F.col("up").alias("next"))
        found = (
            found.join(passed, "path", "left")
            .join(further, "up", "left")
            .select(
                "path",
                F.col("next").alias("up"),
                (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
            )
            .checkpoint()
        )
    return found.drop("up")


def _merged(parts: DataFrame) -> DataFrame:
    """The nodes that several shards have in part, each with all its sums."""
    whole = parts.groupBy("path").agg(
        F.max("above").alias("above"),
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("off"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
        F.max("words").alias("words"),
    ).checkpoint()
    children = whole.where("above is not null").groupBy(F.col("above").alias("path")).agg(F.count("*").alias("on"))
    whole = whole.join(children, "path", "left").withColumn("n_children", F.col("off") + F.coalesce("on", F.lit(0)))
    sums = _summed_below(
        whole.select(
            "path",
            "above",
            (F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        )
    )
    ends = (
        parts.where("ends is not null")
        .select("path", F.substring_index("ends", ",", 1).cast("long").alias("first"), "ends")
        .repartition("path")
        .sortWithinPartitions("path", "first")
        .select("path", "ends")
        .mapInArrow(_digests, "path binary, ends string")
    )
    return (
        whole.drop("n_leaves", "saved_tokens")
        .join(sums, "path")
        .join(ends, "path", "left")
        .withColumn("ends", F.coalesce("ends", F.sha2(F.lit(""), 256)))
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per distinct beginning (a node) of the conversations in ``turns``.

    ``conv_id`` is the smallest conversation that begins so, and with ``depth``,
    the number of turns, names the node. ``parent_conv_id`` is the same for the
    beginning one turn shorter, null for the root, which is the empty beginning.
    ``n_convs`` counts conversations, ``n_children`` different next turns,
    ``n_leaves`` nodes at or below this one that nothing follows.
    ``saved_tokens`` is what computing shared turns once saves at and below the
    node: the words of each node's last turn times all its conversations but
    one. ``ends_sha256`` is the digest of the comma-separated ids that end here.

    ``conversations`` lists all ids, for conversations without turns. Turns are
    the same if role and text are; null counts as empty. They are sorted by
    ``turn``, null first, those with equal numbers by a hash; repeated rows are
    turns of their own. Rows without an id are left out. Ids are integers; an
    empty table has no nodes. Texts are reduced to hashes before any shuffle.
    """
    spark = turns.sparkSession
    shared_root(spark)
    ship_once(spark)
    blank = lambda name: F.coalesce(F.col(f"`{name}`"), F.lit(""))
    keyed = turns.select(
        F.col(f"`{conversation}`").cast("long").alias("id"),
        F.struct(
            F.col(f"`{turn}`").alias("turn"),
            F.struct(
                F.xxhash64(blank(role), blank(text)).alias("a"),
                F.xxhash64(F.lit(1), blank(role), blank(text)).alias("b"),
                F.regexp_count(blank(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
            ).alias("key"),
        ).alias("turn"),
    ).where("id is not null")
    whole = keyed.groupBy("id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["key"]).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col(f"`{conversation}`").cast("long").alias("id")).where("id is not null").distinct()
        whole = ids.join(whole, "id", "full").withColumn("turns", F.coalesce("turns", F.array().cast(whole.schema["turns"].dataType)))
    nodes = (
        whole.repartitionByRange("turns", "id").sortWithinPartitions("turns", "id").mapInArrow(_shards, NODES).checkpoint()
    )
    spine = _merged(nodes.where("path is not null"))
    # A very common beginning has many nodes next to it; they look it up in PARTS places.
    part = F.pmod(F.xxhash64("conv_id", "depth"), F.lit(PARTS))
    parts = F.explode(F.array(*(F.lit(k).cast("long") for k in range(PARTS))))
    parents = spine.select(F.col("path").alias("above"), F.col("conv_id").alias("above_conv_id"), parts.alias("part"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    inner = nodes.where("path is null and above is null").select(*columns)
    outer = nodes.where("path is null and above is not null").select("above", *columns)
    joined = (
        outer.unionByName(spine.withColumn("parent_conv_id", F.lit(None).cast("long")).select("above", *columns))
        .withColumn("part", part)
        .join(parents, ["above", "part"], "left")
        .withColumn("parent_conv_id", F.col("above_conv_id"))
        .select(*columns)
    )
    return inner.unionByName(joined).withColumnRenamed("ends", "ends_sha256").withColumnRenamed("conv_id", conversation)
