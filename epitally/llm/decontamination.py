"""Finding benchmark items inside documents, also where a few words differ.

Documents are compared with items through windows as long as an item.

1. A window that is similar enough shares at least one shingle with its item.
   Shared shingles therefore show where windows have to be taken, and how they
   lie on the item. A run of shared shingles gives one window; where words were
   added or dropped between two runs, the best one may lie between theirs, so
   all of these are taken.
2. Every window gets a SimHash: 128 bits of which similar word sequences share
   most. The fingerprint is cut into blocks. Within the search radius, at
   least one block is within its share of the radius, so an index of the
   items' block values and all their near values misses nothing.
3. Candidates are decided by the exact similarity of their shingles, each
   weighted by how often it occurs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.workspace import materialize

#: Fingerprint bits and search radius. Two word sequences at similarity 0.8
#: differ in about 20 bits, with a standard deviation of 4.
BITS = 128
RADIUS = 39
BLOCKS = 16
BLOCK_BITS = BITS // BLOCKS
#: Benchmarks with fewer shingles than this are sent to all tasks whole.
BROADCAST_SHINGLES = 2_000_000


def _words(text: Column) -> Column:
    """Lower-cased words of ``text``, cut at white space."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingle(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def _shingles(words: Column, size: int) -> Column:
    """All shingles of a short word sequence; with fewer words, the whole one."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(size))))


def _fingerprint(shingles: Column) -> Column:
    """SimHash of ``shingles`` as two longs: every bit is the majority of theirs."""

    def half(seed: int) -> Column:
        hashes = F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed)))

        def bit(b: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
            return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda x, b: x.bitwiseOR(bit(b)))

    return F.array(half(1), half(2))


def _blocks(fingerprint: Column) -> Column:
    """Each block's value together with its number."""
    per_long = 64 // BLOCK_BITS
    values = [
        F.shiftright(fingerprint[i // per_long], BLOCK_BITS * (i % per_long)).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
        for i in range(BLOCKS)
    ]
    return F.array(*[(v + (i << BLOCK_BITS)).cast("int") for i, v in enumerate(values)])


def _near_blocks(fingerprint: Column) -> Column:
    """Values within a block's share of the radius of each of the blocks."""
    flips = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
    masks = F.array(*[F.lit(f) for f in flips])
    return F.flatten(F.transform(_blocks(fingerprint), lambda block: F.transform(masks, lambda m: block.bitwiseXOR(m))))


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def _similarity(a: Column, b: Column) -> Column:
    """Shared over total weight of two shingle sequences, weighted by occurrence."""

    def times(shingles: Column, s: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == s))

    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s))
    )
    return shared / (F.size(a) + F.size(b) - shared)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Where documents hold items of a benchmark.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns
    distinct ``doc_id``, ``item_id``, ``first_word`` (position of the window,
    from 0), ``n_words`` and ``similarity``. A window has as many words as its
    item, less those by which the item overhangs the text. An item with fewer
    words than a shingle is one shingle as a whole. Null and blank texts match
    nothing.
    """
    items = materialize(
        benchmark.select("item_id", _words(F.col("text")).alias("item_words"))
        .where(F.size("item_words") > 0)
        .withColumn("item_shingles", _shingles(F.col("item_words"), shingle_words))
        .withColumn("item_print", _fingerprint(F.col("item_shingles"))),
        "benchmark-items",
    )
    sizes = sorted(r[0] for r in items.select(F.least(F.size("item_words"), F.lit(shingle_words))).distinct().collect())
    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    found = [_alignments(texts, items, size, shingle_words) for size in sizes]
    if not found:
        return docs.select("doc_id", F.lit(None).cast("long").alias("item_id")).where("false").selectExpr(
            "doc_id", "item_id", "0 as first_word", "0 as n_words", "0d as similarity"
        )
    aligned = materialize(reduce(DataFrame.unionByName, found).distinct(), "alignments")
    windows = materialize(_windows(docs, aligned, 1 - similarity).distinct(), "windows")
    printed = materialize(
        windows.withColumn("shingles", _shingles(F.col("window"), shingle_words)).withColumn(
            "print", _fingerprint(F.col("shingles"))
        ),
        "printed-windows",
    )
    index = items.select(F.explode(F.array_distinct(_near_blocks(F.col("item_print")))).alias("block"), "item_id", "item_print", "item_shingles")
    probes = printed.select("*", F.explode(_blocks(F.col("print"))).alias("block"))
    return (
        probes.join(index, "block")
        .where(_distance(F.col("print"), F.col("item_print")) <= RADIUS)
        .withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= similarity)
        .select("doc_id", "item_id", "first_word", F.size("window").alias("n_words"), "similarity")
        .distinct()
    )


def _windows(docs: DataFrame, aligned: DataFrame, change: float) -> DataFrame:
    """The words of ``docs`` on which an item lies as ``aligned`` says, or between two such places.

    Windows in which more than the share ``change`` of the words was added
    between two runs are not similar enough.
    """
    order = Window.partitionBy("of", "item_size").orderBy("start")
    near = F.col("following") - F.col("start") <= F.ceil(F.col("item_size") * (change / (1 - change)))
    last = F.when(near, F.col("following") - 1).otherwise(F.col("start"))
    tried = aligned.withColumn("following", F.lead("start").over(order)).select(
        "of", "item_size", F.explode(F.sequence("start", last)).alias("start")
    )
    # Only texts that share a shingle are split again.
    known = docs.select("doc_id", "text").join(aligned.select("of").distinct(), F.col("doc_id").eqNullSafe(F.col("of")), "left_semi")
    words = known.select("doc_id", _words(F.col("text")).alias("words"))
    first = F.greatest("start", F.lit(0))
    window = F.slice("words", first + 1, F.col("start") + F.col("item_size") - first)
    return words.join(tried, F.col("doc_id").eqNullSafe(F.col("of"))).select("doc_id", first.alias("first_word"), window.alias("window"))


def _alignments(texts: DataFrame, items: DataFrame, size: int, shingle_words: int) -> DataFrame:
    """Where items' beginnings would lie in ``texts`` by the runs of shingles that they share.

    ``of`` (doc_id), ``item_size`` and ``start``, which is negative if the text begins inside the item.
    """
    fitting = items.where(F.least(F.size("item_words"), F.lit(shingle_words)) == size)
    places = fitting.select(
        "item_words", F.explode(F.sequence(F.lit(0), F.size("item_words") - size)).alias("offset")
    ).select(
        _shingle(F.col("item_words"), F.col("offset"), size).alias("shingle"),
        "offset",
        F.size("item_words").alias("item_size"),
        F.when(F.col("offset") > 0, F.xxhash64(F.get("item_words", F.col("offset") - 1))).alias("word_before"),
    ).distinct()
    places = materialize(places, "benchmark-shingles")
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)
    at = F.col("at")
    before = F.when(at > 0, F.xxhash64(F.get("words", at - 1)))
    positions = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))
    starts = (
        # The outer form, or Spark would split every text twice to test for positions.
        texts.select("doc_id", "words", F.explode_outer(positions).alias("at"))
        .join(places, _shingle(F.col("words"), at, size) == F.col("shingle"))
        # Where the words before are equal too, the run began earlier.
        .where(at.isNotNull() & F.coalesce(before != F.col("word_before"), F.lit(True)))
    )
    return starts.select(F.col("doc_id").alias("of"), "item_size", (at - F.col("offset")).alias("start"))
