"""Dealing rows to shards on a consistent-hash ring with bounded loads.

The ring has a fixed number of slots. Every shard owns virtual nodes at
hashed slots, and a key belongs to the next node clockwise. A shard takes no
more than its capacity; keys beyond it go on clockwise to the next node whose
shard has room. Rows per slot are counted on the cluster; the plan is made
from those counts alone, so its size does not depend on the input.
"""

from __future__ import annotations

import hashlib
import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.workspace import materialize

SLOTS = 1 << 16
VIRTUAL_NODES = 64


def _nodes(shards: int) -> list[tuple[int, int]]:
    """Slot and shard of every virtual node, clockwise."""
    found = {}
    for shard in range(shards):
        for node in range(VIRTUAL_NODES):
            at = int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % SLOTS
            found.setdefault(at, shard)
    return sorted(found.items())


def plan_ring(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[dict[str, int]]:
    """Say where the rows of each slot go, given ``counts`` of rows by slot.

    Each entry sends rows ``low`` to ``high`` (exclusive) of ``slot`` to a
    ``shard``, numbered there from ``first``. With no ``slack``, capacities are
    even and the shards' row counts differ by at most one; with some, a shard
    may hold that share more than the mean and fewer rows move when rows or
    shards are added.
    """
    total = sum(counts.values())
    if slack:
        room = [math.ceil(total / shards * (1 + slack))] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    nodes = _nodes(shards)
    onward = list(range(len(nodes)))

    def open_node(at: int) -> int:
        """The next node from ``at`` whose shard has room; full ones are skipped for good."""
        passed = []
        while not room[nodes[at][1]]:
            passed.append(at)
            at = onward[at] if onward[at] != at else (at + 1) % len(nodes)
        for p in passed:
            onward[p] = at
        return at

    waiting, at = [], 0
    for slot in sorted(counts):
        while at < len(nodes) and nodes[at][0] < slot:
            at += 1
        waiting.append((at % len(nodes), slot, 0, counts[slot]))
    plan, used = [], [0] * shards
    # First every node takes its own keys, then what is left over moves on.
    for moving in (False, True):
        left = []
        for node, slot, low, high in waiting:
            while low < high:
                if moving:
                    node = open_node(node)
                shard = nodes[node][1]
                taken = min(high - low, room[shard])
                if taken:
                    plan.append({"slot": slot, "low": low, "high": low + taken, "shard": shard, "first": used[shard]})
                    room[shard] -= taken
                    used[shard] += taken
                    low += taken
                elif not moving:
                    left.append((node, slot, low, high))
                    break
        waiting = left
    return plan


def deal_to_shards(rows: DataFrame, key: Column, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place there, from 0 without gaps) to every row of ``rows``.

    Rows keep their columns, in ``row``. Equal keys share a slot of the ring
    and are told apart by their other columns, so any number of them can be
    spread. A null key is a key like others.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.xxhash64(key).alias("hash")).withColumn(
        "ring_slot", F.pmod("hash", F.lit(SLOTS))
    )
    # At most SLOTS rows.
    counts = {r.ring_slot: r["count"] for r in keyed.groupBy("ring_slot").count().collect()}
    schema = "array<struct<slot:long,low:long,high:long,shard:int,first:long>>"
    plan = F.from_json(F.lit(json.dumps(plan_ring(counts, shards, slack))), schema)
    spark = rows.sparkSession
    parts = materialize(spark.range(1).select(F.inline(plan)).withColumnRenamed("slot", "ring_slot"), "ring-plan")
    order = Window.partitionBy("ring_slot").orderBy("hash", "row")
    placed = keyed.withColumn("place", F.row_number().over(order) - 1)
    return placed.join(F.broadcast(parts), "ring_slot").where("place >= low and place < high").select(
        "row", "shard", (F.col("first") + F.col("place") - F.col("low")).alias("slot")
    )
