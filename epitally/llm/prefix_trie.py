"""A trie of conversations by their opening turns, to see what a shared context would save.

Conversations that begin with the same turns share a path from the root. The
trie is never held whole:

1. Every turn gets the digest of all turns up to it, so a number names a node.
   From here on, no texts are needed.
2. Conversations are put in order of their paths, which brings those with a
   common beginning together, and are cut into shards of equal count.
3. A shard writes its part of the trie as balanced parentheses: a node opens,
   its subtree follows, and it closes. The excess of opened over closed nodes,
   with the minima of ever larger blocks of it, shows where each node closes.
   What lies in between is its subtree: adjacent pairs are leaves, and
   differences of running sums give the tokens saved.
4. Nodes on the border of two shards, the spines, appear in both. A shard
   counts there only what the one before it has not, so adding up merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm.positions import placed
from epitally.operators.joins import checked_broadcast
from epitally.workspace import materialize

#: Conversations whose part of the trie is built at once.
SHARD_CONVERSATIONS = 4096
_SEEDS = (17, 71)
_NODES = (
    "depth int, a long, b long, parent_a long, parent_b long, shared boolean, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``: for every turn, two digests of all turns up to it, and its words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *[F.xxhash64(F.lit(seed), role, text).alias(f"said_{seed}") for seed in _SEEDS],
        words.alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", *[f"said_{seed}" for seed in _SEEDS])
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # Every turn is hashed with its place, so the sum names the sequence, not just its turns.
    placed_turns = said.withColumn("place", F.row_number().over(order))
    digests = [
        F.expr(f"bit_xor(xxhash64({seed}, place, {', '.join(f'said_{s}' for s in _SEEDS)}))").over(so_far).alias(name)
        for seed, name in zip(_SEEDS, ("a", "b"), strict=True)
    ]
    steps = placed_turns.select("conv_id", F.struct("place", *digests, "words").alias("step"))
    paths = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("path"))
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(paths, "conv_id", "left").select(
        "conv_id",
        F.transform(F.coalesce("path", F.array()), lambda s: F.struct(s["a"].alias("a"), s["b"].alias("b"))).alias("path"),
        F.transform(F.coalesce("path", F.array()), lambda s: s["words"]).alias("words"),
    )


def close_positions(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each of the nodes that open at ``opens`` closes: the first later place with a lower excess.

    ``excess`` counts open nodes after each parenthesis and ends at 0.
    """
    blocks = [np.append(excess, [-1] * ((1 << len(excess).bit_length()) - len(excess)))]
    while len(blocks[-1]) > 1:
        blocks.append(blocks[-1].reshape(-1, 2).min(axis=1))
    wanted, at, level = excess[opens], opens + 1, np.zeros(len(opens), dtype=np.int64)
    # Up through blocks that stay at or above the node, then down to its end.
    climbing = np.arange(len(opens))
    for n, low in enumerate(blocks):
        i = at[climbing]
        stops = (i & 1 == 1) & (low[np.minimum(i, len(low) - 1)] < wanted[climbing])
        level[climbing[stops]] = n
        climbing = climbing[~stops]
        at[climbing] = (at[climbing] + 1) >> 1
    for n in range(len(blocks) - 1, 0, -1):
        down = level >= n
        left = 2 * at[down]
        at[down] = left + (blocks[n - 1][left] >= wanted[down])
    return at


def _least(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` in each range."""
    tables = [values]
    while len(tables[-1]) > 1 << (len(tables) - 1):
        step = 1 << (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-step], tables[-1][step:]))
    found = np.empty(len(begin), dtype=values.dtype)
    sizes = np.frexp(end - begin)[1] - 1
    for n in np.unique(sizes):
        of = sizes == n
        found[of] = np.minimum(tables[n][begin[of]], tables[n][end[of] - (1 << n)])
    return found


def _shard_nodes(ids: np.ndarray, paths: pa.Array, words: pa.Array, shared_before: int, shared_after: int) -> pa.Table:
    """The nodes of conversations in path order.

    ``shared_before`` nodes of the first path are also in the shard before, and
    ``shared_after`` ones of the last path in the shard after; the root counts.
    """
    # The root stands before every path.
    turns = np.diff(paths.offsets.to_numpy())
    sizes = turns + 1
    first = np.concatenate(([0], np.cumsum(sizes)))
    depth = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    steps = {"a": paths.flatten().field("a"), "b": paths.flatten().field("b"), "words": words.flatten()}
    flat = {name: np.zeros(first[-1], dtype=np.int64) for name in steps}
    for name, values in steps.items():
        flat[name][depth > 0] = values.to_numpy(zero_copy_only=False)

    # A node opens where the conversation before went another way.
    owner = np.repeat(np.arange(len(ids)), sizes)
    above = first[np.maximum(owner - 1, 0)] + depth
    known = (owner > 0) & (depth < sizes[owner - 1])
    above = np.where(known, above, 0)
    known &= (flat["a"][above] == flat["a"]) & (flat["b"][above] == flat["b"])
    opened = np.flatnonzero(~known)
    common = np.bincount(owner[known], minlength=len(ids))

    # For each conversation: what the one before leaves closes, what it adds opens.
    runs = np.stack([np.concatenate(([0], sizes[:-1] - common[1:])), sizes - common], axis=1).ravel()
    runs = np.append(runs, sizes[-1])
    is_open = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
    reader = np.repeat(np.arange(len(runs)) // 2, runs)
    opens = np.flatnonzero(is_open)
    closes = close_positions(np.cumsum(np.where(is_open, 1, -1)), opens)

    # Each step's node: the one last opened at its depth.
    order = np.argsort(depth, kind="stable")
    number = np.full(len(depth), -1)
    number[opened] = np.arange(len(opened))
    node = np.empty(len(depth), dtype=np.int64)
    node[order] = np.maximum.accumulate(np.where(known, -1, number + depth * len(depth))[order]) - depth[order] * len(depth)
    level, owners = depth[opened], owner[opened]
    parent = np.where(level > 0, node[np.maximum(opened - 1, 0)], -1)
    spine_before = node[: min(shared_before, sizes[0])]
    spine_after = node[first[-2] :][:shared_after]
    new = np.ones(len(opened), dtype=np.int64)
    new[spine_before] = 0

    def within(value: np.ndarray) -> np.ndarray:
        """Sum of the nodes' ``value`` over each subtree."""
        sums = np.zeros(len(is_open) + 1, dtype=np.int64)
        sums[opens + 1] = value
        sums = np.cumsum(sums)
        return sums[closes] - sums[opens]

    members = reader[closes] - owners
    is_leaf = (closes == opens + 1).astype(np.int64)
    if shared_after == sizes[-1]:
        # The next shard goes on from this conversation's last node, and counts it.
        is_leaf[spine_after[-1]] = 0
    shared = np.zeros(len(opened), dtype=bool)
    shared[spine_before] = shared[spine_after] = True
    smallest = _least(ids, owners, owners + members)
    last = np.flatnonzero(np.append(common[1:] != np.maximum(sizes[1:], sizes[:-1]), True))
    ends = dict(zip(node[first[1:] - 1][last].tolist(), np.split(ids, last[:-1] + 1), strict=True))
    none = np.zeros(0, dtype=np.int64)
    digests = [None if s else ids_digest([ends.get(n, none)]) for n, s in enumerate(shared.tolist())]
    root = parent < 0
    columns = {
        "depth": pa.array(level.astype(np.int32)),
        "a": flat["a"][opened],
        "b": flat["b"][opened],
        "parent_a": pa.array(flat["a"][opened][parent], mask=root),
        "parent_b": pa.array(flat["b"][opened][parent], mask=root),
        "shared": shared,
        "conv_id": smallest,
        # A parent on a spine may have a smaller member elsewhere.
        "parent_conv_id": pa.array(smallest[parent], mask=root | shared[parent]),
        "n_convs": members,
        "n_children": np.bincount(parent[~root], weights=new[~root], minlength=len(opened)).astype(np.int64),
        "n_leaves": within(is_leaf),
        "saved_tokens": within((members - new) * flat["words"][opened]),
        "ends_sha256": pa.array(digests, pa.string()),
    }
    return pa.table(columns)


def ids_digest(parts: list[np.ndarray]) -> str:
    """SHA-256 (hex) of ascending ids in decimal, joined by commas."""
    digest, between = hashlib.sha256(), b""
    for ids in parts:
        if len(ids):
            digest.update(between + ",".join(map(str, ids.tolist())).encode())
            between = b","
    return digest.hexdigest()


def _spine_ends(ends: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``ends_sha256`` of the conversations ``ends`` (a, b, conv_id).

    A digest is sequential, so a node's ids pass through one task, in order
    and a batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha256": state.hexdigest()}])

        for batch in batches:
            a, b, ids = [c.to_numpy() for c in batch.columns]
            edges = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
            for begin, end in zip([0, *edges], [*edges, len(a)], strict=True):
                if begin == end:
                    continue
                again = key == (a[begin], b[begin])
                if not again:
                    if key:
                        yield row()
                    key, state = (a[begin], b[begin]), hashlib.sha256()
                state.update((b"," if again else b"") + ",".join(map(str, ids[begin:end].tolist())).encode())
        if key:
            yield row()

    dealt = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return dealt.select("a", "b", "conv_id").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` (smallest conversation that begins so), ``depth`` (turns; 0 is
    the root), ``parent_conv_id`` (of the beginning one turn shorter),
    ``n_convs``, ``n_children`` (distinct next turns), ``n_leaves`` (beginnings
    under it that none continues), ``saved_tokens`` (words of repeated turns
    under it, beyond their first occurrence) and ``ends_sha256`` (digest of the
    conversations that end here).

    ``conversations`` (conv_id) adds ones that may have no turns. Turns are
    ordered by turn, nulls first; those that share a number stand in a fixed
    order. A null role or text is an empty one. Rows without a conv_id are left
    out. No conversations give no rows.

    One task holds the digests, 16 bytes a turn, of ``shard_conversations``.
    """
    paths = _paths(turns, turns if conversations is None else conversations)
    rows = placed(paths.withColumn("table", F.lit("")), "table", "path", "conv_id")
    rows = rows.withColumn("shard", F.floor(F.col("at") / shard_conversations)).select("shard", "at", "conv_id", "path", "words")
    # The last path of each shard and the first of the next: digests that are in both are shared nodes.
    edge = F.col("at") % shard_conversations
    firsts = rows.where(edge == 0).select(F.col("shard"), F.col("path").alias("path_after"))
    lasts = rows.where(edge == shard_conversations - 1).select((F.col("shard") + 1).alias("shard"), "path")
    borders = materialize(
        lasts.join(firsts, "shard").select("shard", (F.size(F.array_intersect("path", "path_after")) + 1).alias("n")), "borders"
    )
    # Both sides of a border learn of it.
    borders = borders.select("shard", "n", F.lit(True).alias("before")).unionByName(
        borders.select(F.col("shard") - 1, "n", F.lit(False)).toDF("shard", "n", "before")
    )

    def build(rows: pa.Table, borders: pa.Table) -> pa.Table:
        rows = rows.sort_by("at").combine_chunks()
        shared = {b["before"]: b["n"] for b in borders.to_pylist()}
        lists = [rows.column(c).combine_chunks() for c in ("path", "words")]
        return _shard_nodes(rows.column("conv_id").to_numpy(), *lists, shared.get(True, 0), shared.get(False, 0))

    nodes = rows.groupBy("shard").cogroup(borders.groupBy("shard")).applyInArrow(build, _NODES)
    nodes = materialize(nodes, "shard-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = materialize(
        nodes.where("shared")
        .groupBy("depth", "a", "b", "parent_a", "parent_b")
        .agg(F.min("conv_id").alias("conv_id"), *sums),
        "spines",
    )
    last = F.try_element_at("path", F.lit(-1))
    ends = rows.select("conv_id", *[F.coalesce(last[c], F.lit(0)).alias(c) for c in ("a", "b")])
    spine_keys = checked_broadcast(spines.select("a", "b"))
    digests = _spine_ends(ends.join(spine_keys, ["a", "b"], "left_semi"))
    merged = spines.join(digests, ["a", "b"], "left").select(
        *[c for c in nodes.columns if c not in ("shared", "parent_conv_id", "ends_sha256")],
        F.lit(None).cast("long").alias("parent_conv_id"),
        F.coalesce("ends_sha256", F.lit(ids_digest([]))).alias("ends_sha256"),
    )
    parents = spines.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("spine_conv_id"))
    return (
        nodes.where("not shared")
        .drop("shared")
        .unionByName(merged)
        .join(checked_broadcast(parents), ["parent_a", "parent_b"], "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            F.coalesce("parent_conv_id", "spine_conv_id").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "ends_sha256",
        )
    )
