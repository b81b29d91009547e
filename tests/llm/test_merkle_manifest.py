"""The manifest's trees against a plain version, on small records made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from epitally.llm.merkle_manifest import folded_root, merkle_manifest, record_digest, sibling_digest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings in order."""
    nodes, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 8
            siblings[leaf] += [x for j, x in enumerate(nodes[first : first + 8], first) if j != i]
        at = [i // 8 for i in at]
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def test_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.sql("SELECT 12L AS n, 'é' AS a, '' AS b, CAST(NULL AS STRING) AS c").select(
        record_digest(*map(F.col, ("n", "a", "b", "c")))
    )
    assert row.first()[0] == _hash("2:12", "2:é", "0:", "-")


def test_proofs_equal_plain_trees_and_find_changes(spark):
    sizes = {None: 1, "": 8, "a": 9, "b": 65, "é": 200, "z": 2, **{f"s{n}": 3 for n in range(12)}}
    rows = [(n if n else None, s, f"{s}{n // 2}") for s, size in sizes.items() for n in range(size)]
    # Names that the operator makes itself, and a row that stands there three times.
    rows += [(5, "b", "again")] * 3
    df = spark.createDataFrame(rows, "at long, shard string, digest string").repartition(5)
    leaf = record_digest(F.col("at"), F.col("digest"))
    found = merkle_manifest(df, leaf, F.col("shard"), F.col("at"))
    changed = F.when(F.col("record.at") % 5 == 0, F.lit(_hash("other"))).otherwise(F.col("leaf"))
    found = found.select(
        "*", sibling_digest(F.col("siblings")).alias("proof"), folded_root(changed, F.col("siblings")).alias("folded")
    ).collect()

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    shards = {}
    for at, shard, digest in rows:
        shards.setdefault(shard, []).append((-1 if at is None else at, _hash(field(at), field(digest))))
    order = sorted(shards, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf in sorted(shards[s])]) for s in order}
    root, above = _tree([trees[s][0] for s in order])
    expected = sorted(
        (leaf, trees[s][0], root, _hash(*own, *above[order.index(s)]))
        for s in order
        for (_, leaf), own in zip(sorted(shards[s]), trees[s][1], strict=True)
    )
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all((r.folded == root) == (r.record.at is None or r.record.at % 5 > 0) for r in found)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a")], "id long, text string")
    leaf = record_digest(F.col("id"), F.col("text"))
    row = merkle_manifest(one, leaf, F.col("text"), F.col("id")).first()
    assert (row.subroot, row.root, row.siblings) == (row.leaf, row.leaf, [])
    assert merkle_manifest(one.where("false"), leaf, F.col("text"), F.col("id")).count() == 0
