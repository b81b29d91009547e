"""Removing long passages that an earlier document already has.

A word is removed when some window of ``window`` consecutive words covers it
whose word sequence also starts in a document with a smaller doc_id.

Windows are found level by level, each twice as long as the one before: for 50
words, those of 13, 25 and 50. Of the short windows inside each full window
only the one with the smallest hash counts, so equal passages pick the same
ones wherever they stand, and about one position in twenty is shuffled. Only
where a window repeats in another document is it extended to the next length,
until none is left or the full windows decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.common_keys import join_facts
from epitally.llm.words import hashed_words, in_parts, window_hashes
from epitally.operators.joins import checked_broadcast
from epitally.workspace import materialize


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive ``values``."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(texts: pa.Array, window: int, *lengths: int) -> tuple[np.ndarray, ...]:
    """Of every window that lies within one text: the text's index, and for each
    of ``lengths`` the hash of the window of that length that stands for it."""
    words, first = hashed_words(texts)
    if len(words) < window:
        none = np.zeros(0, dtype=np.int64)
        return none, *[none] * len(lengths)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = len(words) - window + 1
    inside = owner[:starts] == owner[window - 1 :]
    picked = [_sliding_min(window_hashes(words, n), window - n + 1) for n in lengths]
    return owner[:starts][inside], *[p[inside].view(np.int64) for p in picked]


def _levels(window: int) -> list[int]:
    """Lengths that double up to ``window``, the first a quarter of it."""
    return [-(-window // part) for part in (4, 2, 1)]


def _rows(ids: pa.Array, owner: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row per run of equal ``hashes`` within a text."""
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return pa.RecordBatch.from_arrays([ids.take(pa.array(owner[new])), pa.array(hashes[new])], names=["doc_id", "hash"])


def _split_list(lists: pa.Array, at: int) -> np.ndarray:
    value = lists[at].values
    return np.zeros(0, dtype=np.int64) if value is None else value.to_numpy(zero_copy_only=False)


def _repeated(rows: DataFrame) -> DataFrame:
    """Rows whose hash occurs in several documents, with the first of those."""
    spread = rows.groupBy("hash").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("n")
    )
    spread = materialize(spread.where("first_id < last_id").drop("last_id"), "repeated-windows")
    return join_facts(rows, spread, "hash")


def _later_copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text a document with a smaller doc_id has; they need no search.

    Documents of several rows are not among them.
    """
    keys = materialize(
        texts.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("key"), F.length("text").alias("size")),
        "text-keys",
    )
    firsts = keys.groupBy("key", "size").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("n")
    )
    firsts = materialize(
        firsts.where("first_id < last_id").select(F.struct("key", "size").alias("content"), "first_id", "n"), "first-copies"
    )
    contents = keys.select("doc_id", F.struct("key", "size").alias("content"))
    later = join_facts(contents, firsts, "content").where("doc_id > first_id")
    single = keys.groupBy("doc_id").count().where("count = 1")
    return materialize(later.join(single, "doc_id", "left_semi").select("doc_id"), "later-copies")


def _extended(batches: Iterator[pa.RecordBatch], window: int, length: int, longer: int) -> Iterator[pa.RecordBatch]:
    """What stands for full windows at length ``longer``, where their window of ``length`` is among
    those picked before (third column)."""
    for batch in in_parts(batches, 1):
        owner, short, long = _windows(batch.column(1), window, length, longer)
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        keep = np.zeros(len(owner), dtype=bool)
        for i, (begin, end) in enumerate(pairwise(ends)):
            if begin < end:
                keep[begin:end] = np.isin(short[begin:end], _split_list(batch.column(2), i))
        yield _rows(batch.column(0), owner[keep], long[keep])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Take out of ``docs`` (doc_id, text) what earlier documents already say.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by one space). A null text has no
    words. A row without a doc_id has no place in the order: it keeps all its
    words and takes none from others. Rows that repeat a doc_id are parts of
    one document and leave each other alone.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    copies = _later_copies(texts)

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            yield _rows(batch.column(0), *_windows(batch.column(1), window, _levels(window)[0]))

    rows = texts.where("doc_id is not null").mapInArrow(first_level, "doc_id long, hash long")
    rows = materialize(rows.join(checked_broadcast(copies), "doc_id", "left_anti"), "shortest-windows")
    repeated = materialize(_repeated(rows), "repeats")
    for length, longer in pairwise(_levels(window)):
        if repeated.isEmpty():
            break
        candidates = repeated.groupBy("doc_id").agg(F.collect_set("hash").alias("picked"))
        extended = texts.join(candidates, "doc_id").mapInArrow(
            partial(_extended, window=window, length=length, longer=longer), "doc_id long, hash long"
        )
        repeated = materialize(_repeated(materialize(extended, "longer-windows")), "repeats")
    covered = (
        repeated.where("doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set("hash").alias("covered"))
        .withColumn("whole", F.lit(False))
        .unionByName(copies.withColumn("whole", F.lit(True)), allowMissingColumns=True)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            yield _without(batch, window)

    return texts.join(covered, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def _without(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """``batch`` (doc_id, text, covered, whole) without the words under covered windows."""
    n_words, n_removed, kept = [], [], []
    for i in range(batch.num_rows):
        text = batch.column(1).slice(i, 1)
        words = (text[0].as_py() or "").encode().split()
        gone = np.zeros(len(words) + 1, dtype=np.int64)
        covered = _split_list(batch.column(2), i)
        if len(covered):
            _, full = _windows(text, window, window)
            starts = np.flatnonzero(np.isin(full, covered))
            gone[starts] += 1
            np.subtract.at(gone, starts + window, 1)
            gone = np.cumsum(gone)
            words = [w for w, g in zip(words, gone, strict=False) if not g]
        if batch.column(3)[i].as_py() and len(words) >= window:
            words = []
        n_words.append(len(gone) - 1)
        n_removed.append(len(gone) - 1 - len(words))
        kept.append(b" ".join(words).decode())
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
        names=["doc_id", "n_words", "n_removed", "kept_text"],
    )
