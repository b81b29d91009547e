"""A Merkle tree over a table's records, to prove that none was changed, lost or added.

Every record's digest is a leaf. The records of a shard ascend by their key,
and each run of eight neighbouring nodes is hashed into a parent until one
node remains, the shard's root. The shards' roots are joined into one root of
the table in the same way.

On each level, lag and lead windows over a run give every node its siblings,
and the run's first child hashes them into the parent. Levels shrink by eight,
so all levels above the leaves hold a seventh of their rows. On the way back
down, each node hands its children the siblings of its own line: all that a
reader of one record needs to recompute the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm.positions import placed
from epitally.workspace import materialize

#: Neighbouring nodes that make one parent.
FANOUT = 8
_SIBLINGS = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 (hex) of a record: each field as its length in bytes and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _in_runs(nodes: DataFrame) -> DataFrame:
    """``nodes`` (shard, at, size, digest) plus ``parent``, the number of their run,
    and the digests ``before`` and ``after`` them in it.

    The window ends with the run: offsets beyond a node's slot or the run's
    length give nothing.
    """
    run = Window.partitionBy("shard", "parent").orderBy("at")
    before = [F.lag("digest", n).over(run) for n in range(FANOUT - 1, 0, -1)]
    after = [F.lead("digest", n).over(run) for n in range(1, FANOUT)]
    return nodes.withColumn("parent", F.floor(F.col("at") / FANOUT)).select(
        "*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after")
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level from ``leaves`` up, until each shard has a single one."""
    levels = [leaves]
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        children = levels[-1].select("shard", "at", "size", "digest").where("size > 1")
        parents = _in_runs(children).where(F.col("at") % FANOUT == 0).select(
            "shard",
            F.col("parent").alias("at"),
            F.ceil(F.col("size") / FANOUT).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        )
        levels.append(materialize(parents, "tree-level"))
        widest = -(-widest // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every shard and its ``level``."""
    return reduce(
        DataFrame.unionByName,
        [nodes.where("size = 1").select("shard", "digest", F.lit(n).alias("level")) for n, nodes in enumerate(levels)],
    )


def _with_siblings(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``siblings`` on the way up, continued by those of their shard in ``tops``.

    ``tops`` has shard, level and siblings; its other columns are handed down too.
    """
    above: DataFrame | None = None
    for n, nodes in reversed(list(enumerate(levels))):
        # A shard ends on one level only, so its node 0 is in one of both tables.
        ended = tops.where(F.col("level") == n).drop("level").withColumn("parent", F.lit(0).cast("long"))
        parents = (ended if above is None else above.unionByName(ended)).withColumnRenamed("siblings", "further")
        own = F.array(F.struct("before", "after"))
        siblings = F.when(F.col("size") > 1, F.concat(own, "further")).otherwise(F.col("further"))
        found = _in_runs(nodes).join(parents, ["shard", "parent"]).withColumn("siblings", siblings)
        found = found.drop("before", "after", "further", "parent", "size")
        above = found.drop("digest").withColumnRenamed("at", "parent") if n else found
    return above


def merkle_manifest(records: DataFrame, digest: Column, shard: Column, key: Column) -> DataFrame:
    """The manifest of ``records``: one row for each, with what proves that it belongs to the table.

    ``record`` (the row as it came; select only what the manifest should
    carry), ``leaf`` (its ``digest``), ``siblings`` (digests before and after
    its line, from the leaves to the root), ``subroot`` (of its ``shard``) and
    ``root``. Records ascend by ``key``, nulls first; those that share a key
    ascend by digest, so the root does not depend on the order of rows. Records
    without a shard form one of their own, before all others. An empty table
    gives no rows.
    """
    # Null must differ from every name and come first.
    named = F.coalesce(F.concat(F.lit("="), shard.cast("string")), F.lit(""))
    leaves = placed(
        records.select(F.struct("*").alias("record"), digest.alias("digest"), named.alias("shard"), key.alias("key")),
        "shard",
        "key",
        "digest",
    ).drop("key")
    levels = _levels(leaves)
    subroots = _tops(levels).select(
        F.lit("").alias("shard"), "digest", F.struct(F.col("shard").alias("of"), "level").alias("record")
    )
    upper = _levels(placed(subroots, "shard", "record"))
    root = _tops(upper).select(
        "shard", "level", F.array().cast(_SIBLINGS).alias("siblings"), F.col("digest").alias("root")
    )
    shards = _with_siblings(upper, root).select(
        F.col("record.of").alias("shard"), "record.level", "siblings", F.col("digest").alias("subroot"), "root"
    )
    shards = materialize(shards, "shard-proofs")
    return _with_siblings(levels, shards).select(
        "record", F.col("digest").alias("leaf"), "siblings", "subroot", "root"
    )


def folded_root(digest: Column, siblings: Column) -> Column:
    """The root that follows from a record's digest and its siblings.

    It equals the table's root only if the record is the one in the manifest.
    """
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def sibling_digest(siblings: Column) -> Column:
    """SHA-256 (hex) of all ``siblings``, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
