"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full sets decide.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches the threshold; documents connected through links form one group.

1. One pass over the texts gives each document its set's size and digest, one
   key per MinHash band, and an odd sketch: every MinHash sample flips one bit
   of a small bitmap. The population count of two bitmaps' XOR estimates high
   similarities closely, from 64 bytes a document.
2. Equal sets are linked by digest; only the first document of each goes on.
3. In each band bucket, documents are first compared with one hub instead of
   with each other. That joins large groups of copies by few comparisons.
   Only what then still lies in different groups is compared pair by pair,
   on the sketches and on odd sketches of the full sets.
4. Pairs whose sketches are near enough are decided on the full shingle sets.

With the default 45 bands of 6 samples, a pair at similarity 0.8 shares no
band with a chance of about 1 in a million; more similar pairs with less.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.llm.components import components
from epitally.llm.words import hashed_words, in_parts, mixed, window_hashes
from epitally.workspace import materialize

SKETCH_LONGS = 8
SKETCH_BITS = 64 * SKETCH_LONGS
#: Size of the odd sketch of a full shingle set.
PARITY_LONGS = 16
#: Shingles that are hashed at once; bounds memory on long documents.
_SLICE = 4096
#: Text bytes whose words and shingles are held together.
_PART_BYTES = 1 << 19


@dataclass(frozen=True)
class NearDuplicateRule:
    """How many words make a shingle, the least similarity in percent, and the bands."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 45
    band_rows: int = 6

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    @property
    def sketch_limit(self) -> int:
        """Largest XOR population count a linked pair may show: five standard
        deviations above the mean at the threshold."""
        differ = 1 - self.percent / 100
        flips = 2 * self.samples * differ
        left = (1 - 2 / SKETCH_BITS) ** flips
        from_samples = 2 * left * (self.samples * differ * (1 - differ)) ** 0.5
        from_bits = (SKETCH_BITS * (1 - left**2)) ** 0.5 / 2
        return int(SKETCH_BITS * (1 - left) / 2 + 5 * (from_samples**2 + from_bits**2) ** 0.5) + 1


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle numbers. A text with fewer words has
    its whole word sequence as its one shingle; one without words has none."""
    words, first = hashed_words(texts, fold_case=True)
    windows = window_hashes(words, shingle_words)
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= shingle_words:
            yield np.unique(windows[begin : end - shingle_words + 1])
        else:
            yield window_hashes(words[begin:end], max(1, int(end - begin)))


def _min_hashes(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _SLICE):
        table = factors[:, None] * short[None, at : at + _SLICE]
        table += shifts[:, None]
        np.minimum(low, table.min(axis=1), out=low)
    return low


def _odd_bits(values: np.ndarray, longs: int) -> np.ndarray:
    """A bitmap in which every one of ``values`` flips the bit that its hash names."""
    bits = (mixed(values) & np.uint64(64 * longs - 1)).astype(np.int64)
    odd = (np.bincount(bits, minlength=64 * longs) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _odd_sketch(samples: np.ndarray) -> np.ndarray:
    return _odd_bits(samples.astype(np.uint64) | (np.arange(len(samples), dtype=np.uint64) << np.uint64(32)), SKETCH_LONGS)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int64, copy=False)))


def _signatures(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Per document: set size, set digest, band keys and odd sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, 2 * rule.samples + 1, dtype=np.uint64)).astype(np.uint32)
        factors, shifts = seeds[: rule.samples] | np.uint32(1), seeds[rule.samples :]
        salts = mixed(np.arange(rule.bands, dtype=np.uint64) + np.uint64(1 << 40))
        for batch in in_parts(batches, 1, _PART_BYTES):
            sizes, digests, keys, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1), rule.shingle_words):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append((0, 0))
                    keys.append(np.zeros(0, dtype=np.int64))
                    sketches.append(np.zeros(0, dtype=np.int64))
                    continue
                again = mixed(shingles)
                digests.append((int(again.sum().view(np.int64)), int(np.bitwise_xor.reduce(again).view(np.int64))))
                samples = _min_hashes(shingles, factors, shifts)
                key = salts.copy()
                for row in samples.reshape(rule.bands, rule.band_rows).T:
                    key = mixed(key ^ row)
                keys.append(key.view(np.int64))
                sketches.append(_odd_sketch(samples))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([d[0] for d in digests], pa.int64()),
                    pa.array([d[1] for d in digests], pa.int64()),
                    _lists(keys),
                    _lists(sketches),
                ],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "sketch"],
            )

    schema = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, schema)


def _full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1, _PART_BYTES):
            sets = list(shingle_sets(batch.column(1), shingle_words))
            parities = [_odd_bits(s, PARITY_LONGS) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists([s.view(np.int64) for s in sets]), _lists(parities)],
                names=["doc_id", "shingles", "parity"],
            )

    return docs.select("doc_id", "text").mapInArrow(fill, "doc_id long, shingles array<long>, parity array<long>")


def _distance(a: str, b: str, longs: int) -> Column:
    """Bits in which two bitmaps differ."""
    return reduce(
        lambda x, y: x + y, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(longs)]
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("sizes"), shared.alias("shared"))
        .where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule | None = None) -> DataFrame:
    """Group the near duplicates of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest doc_id of its group) and ``kept`` (it is
    that document). A null, empty or blank text has no shingles and is alone.
    Rows that repeat a doc_id count as one document. A row without a doc_id is
    grouped only with equal sets; alone, its component_id is null.
    """
    rule = rule or NearDuplicateRule()
    signed = materialize(_signatures(docs, rule), "signatures")
    digest = ["n_shingles", "set_sum", "set_xor"]
    classes = materialize(
        signed.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id")), "equal-sets"
    )

    firsts = signed.join(classes.select(F.col("first_id").alias("doc_id"), *digest), ["doc_id", *digest], "left_semi")
    in_bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared_bands = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(in_bands.join(shared_bands, "band"), "band-members")
    # The text that others were copied from meets more of them than they meet
    # each other, so the best-connected document of a bucket is its hub.
    reach = members.groupBy("doc_id").agg(F.sum("size").alias("reach"))
    hubs = (
        members.join(reach, "doc_id")
        .groupBy("band")
        .agg(F.max(F.struct("reach", F.negative("doc_id").alias("id"))).alias("hub"))
        .select("band", F.struct("hub.reach", F.negative("hub.id").alias("id")).alias("hub"))
    )
    members = materialize(members.select("band", "doc_id").join(hubs, "band"), "hub-members")
    involved = materialize(members.select("doc_id").distinct(), "involved")
    sketches = materialize(firsts.select("doc_id", "sketch").join(involved, "doc_id", "left_semi"), "sketches")
    # Repeated ids go before the sets are made, which are much larger; usually there are none.
    repeated = materialize(signed.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(involved, "doc_id", "left_semi")
    texts = texts.join(repeated, "doc_id", "left_anti").unionByName(
        texts.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    )
    sets = materialize(_full_sets(texts, rule.shingle_words), "sets")

    def near(pairs: DataFrame) -> DataFrame:
        a = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"))
        b = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"))
        close = _distance("sketch_a", "sketch_b", SKETCH_LONGS) <= rule.sketch_limit
        return pairs.join(a, "a").join(b, "b").where(close).select("a", "b")

    # Every document with the best-connected hub it meets, then with the hubs
    # of those buckets that still hold several groups.
    first_hubs = (
        members.where("doc_id <> hub.id")
        .groupBy(F.col("doc_id").alias("a"))
        .agg(F.max("hub").alias("hub"))
        .select("a", F.col("hub.id").alias("b"))
    )
    links = materialize(_confirmed(near(first_hubs), sets, rule.percent), "hub-links")
    groups = components(links)

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )

    def unfinished(rows: DataFrame) -> DataFrame:
        """``rows`` of buckets that hold more than one group."""
        split = rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return rows.join(split.where("low < high").select("band"), "band", "left_semi")

    open_members = materialize(unfinished(grouped(members.select("band", "doc_id", "hub.id"))), "open-members")
    of_hub = open_members.where("doc_id = id").select("band", F.col("component").alias("hub_component"))
    second_hubs = (
        open_members.join(of_hub, "band")
        .where("component <> hub_component")
        .select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )
    links = materialize(links.unionByName(_confirmed(near(second_hubs), sets, rule.percent)), "hub-links")
    groups = components(links)

    # What is still apart within a bucket is compared pair by pair on sketches.
    rest = unfinished(grouped(open_members.select("band", "doc_id"))).join(sketches, "doc_id")
    rest = materialize(rest.join(sets.select("doc_id", "parity", F.size("shingles").alias("n")), "doc_id"), "apart")
    one = rest.select("band", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "sketch", "parity", "n")])
    two = rest.select("band", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "sketch", "parity", "n")])
    # Odd bits of the full sets never exceed the number of shingles that differ.
    may_link = _distance("parity_a", "parity_b", PARITY_LONGS) * (100 + rule.percent) <= (
        F.col("n_a") + F.col("n_b")
    ) * (100 - rule.percent)
    apart = (
        one.join(two, "band")
        .where((F.col("component_a") < F.col("component_b")) & may_link)
        .where(_distance("sketch_a", "sketch_b", SKETCH_LONGS) <= rule.sketch_limit)
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .distinct()
    )
    links = links.unionByName(_confirmed(apart, sets, rule.percent))
    groups = components(links)

    placed = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", *digest).join(placed, digest, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
