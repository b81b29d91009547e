"""A subword language model that counts every way to split a word.

A text is a sequence of lower-cased words and one end. The probability of a
word is the sum, over all its segmentations into pieces of an existing
vocabulary, of the product of the pieces' probabilities; a forward recursion
in log space adds them up. Pieces start with the ranks the vocabulary file
gives them (read by Zipf's law) and are then weighted by how often the
training texts use them, so the model follows the corpus.

Beside it stands the plain word model with add-one smoothing, as the mark to
beat and for texts whose words are all known.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.llm.words import distinct_words, hashed_words, in_parts
from epitally.workspace import materialize

#: Marks the start of a word in the vocabulary's pieces.
WORD_START = "▁"
#: Strength of the vocabulary's own ranks against the corpus counts, in pieces.
PRIOR_PIECES = 10_000.0
#: Text whose distinct words one task gathers before it hands on their counts.
COUNTED_BYTES = 16 << 20


@dataclass(frozen=True)
class Pieces:
    """Natural log probabilities of pieces that open a word, of those inside one, and of a text's end."""

    opening: dict[bytes, float]
    inner: dict[bytes, float]
    end: float


Beginnings = dict[bytes, float | None]


def beginnings(table: dict[bytes, float]) -> Beginnings:
    """``table`` plus None for all that only begins a piece, so that a search can stop early."""
    found: Beginnings = dict.fromkeys(piece[:n] for piece in table for n in range(1, len(piece)))
    return found | table


def read_pieces(model_file: str) -> Pieces:
    """The pieces of a sentencepiece vocabulary, by rank after Zipf's law.

    Pieces across word borders cannot occur and are left out. Byte pieces make
    sure that every word has a segmentation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    ranked = sorted(ids, key=lambda i: (-model.get_score(i) if not model.is_byte(i) else math.inf, i))
    opening, inner = {}, {bytes([b]): 0.0 for b in range(256)}
    for rank, i in enumerate(ranked):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            inner[bytes([int(piece[3:5], 16)])] += 1 / (rank + 10)
        elif WORD_START not in piece[1:]:
            table, text = (opening, piece[1:]) if piece[0] == WORD_START else (inner, piece)
            table[text.encode()] = table.get(text.encode(), 0.0) + 1 / (rank + 10)
    opening.setdefault(b"", 1 / 10)
    end = 1 / 20
    total = end + sum(opening.values()) + sum(inner.values())
    floor = 1 / (len(ids) + 10)
    return Pieces(
        {k: math.log(v / total) for k, v in opening.items()},
        {k: math.log((v or floor) / total) for k, v in inner.items()},
        math.log(end / total),
    )


def _log_sum(ways: list[float]) -> float:
    if len(ways) == 1:
        return ways[0]
    top = max(ways)
    return top + math.log(sum([math.exp(w - top) for w in ways]))


def word_log_probability(word: bytes, opening: Beginnings, inner: Beginnings) -> float:
    """Log of the summed probability of all segmentations of ``word``."""
    size = len(word)
    forward: list[list[float]] = [[] for _ in range(size + 1)]
    forward[0].append(opening[b""])
    for start in range(-1, size):
        # The opening piece starts where the first inner one could, too.
        table, so_far = (opening, 0.0) if start < 0 else (inner, _log_sum(forward[start]))
        first = max(start, 0)
        for end in range(first + 1, size + 1):
            piece = table.get(word[first:end], 0)
            if piece == 0:
                break
            if piece is not None:
                forward[end].append(so_far + piece)
    return _log_sum(forward[size])


def best_pieces(word: bytes, opening: Beginnings, inner: Beginnings) -> list[tuple[bool, bytes]]:
    """The likeliest segmentation of ``word``: whether a piece opens the word, and its bytes."""
    size = len(word)
    score, back = [opening[b""], *[-math.inf] * size], [-1] * (size + 1)
    for start in range(-1, size):
        table, so_far = (opening, 0.0) if start < 0 else (inner, score[start])
        first = max(start, 0)
        for end in range(first + 1, size + 1):
            piece = table.get(word[first:end], 0)
            if piece == 0:
                break
            if piece is not None and so_far + piece > score[end]:
                score[end], back[end] = so_far + piece, start
    end, found = size, []
    while back[end] >= 0:
        found.append((False, word[back[end] : end]))
        end = back[end]
    return [*found, (True, word[:end])]


def _word_counts(docs: DataFrame) -> DataFrame:
    """Every distinct word with its count in training texts and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 0, COUNTED_BYTES):
            trains = batch.column(1)
            for train in (True, False):
                texts = batch.column(0).filter(pc.equal(trains, train))
                numbers, counts, words = distinct_words(texts, fold_case=True)
                counts = pa.array(counts.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(numbers.view(np.int64)),
                        pa.array(words, pa.binary()),
                        counts if train else pa.array(np.zeros(len(words), dtype=np.int64)),
                        counts,
                    ],
                    names=["hash", "word", "trained", "total"],
                )

    rows = docs.select("text", "train").mapInArrow(count, "hash long, word binary, trained long, total long")
    return rows.groupBy("hash", "word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def _fitted(counts: DataFrame, n_texts: int, pieces: Pieces) -> Pieces:
    """``pieces`` weighted by their use in the training words' likeliest segmentations."""

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, inner, used = beginnings(pieces.opening), beginnings(pieces.inner), Counter()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for piece in best_pieces(word, opening, inner):
                    used[piece] += n
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([o for o, _ in used], pa.bool_()),
                pa.array([p for _, p in used], pa.binary()),
                pa.array(list(used.values()), pa.int64()),
            ],
            names=["opens", "piece", "n"],
        )

    used = counts.where("trained > 0").select("word", "trained").mapInArrow(use, "opens boolean, piece binary, n long")
    # At most one row for each piece of the vocabulary.
    found = {(r.opens, bytes(r.piece)): r.n for r in used.groupBy("opens", "piece").agg(F.sum("n").alias("n")).collect()}
    total = sum(found.values()) + n_texts + PRIOR_PIECES

    def weight(prior: float, n: int) -> float:
        return math.log((n + PRIOR_PIECES * math.exp(prior)) / total)

    return Pieces(
        {k: weight(v, found.get((True, k), 0)) for k, v in pieces.opening.items()},
        {k: weight(v, found.get((False, k), 0)) for k, v in pieces.inner.items()},
        weight(pieces.end, n_texts),
    )


def score_texts(docs: DataFrame, held_out: Column, vocabulary_file: str, frequent_words: int = 200_000) -> DataFrame:
    """Train both models on the rows of ``docs`` (doc_id, text) that are not ``held_out``, and score all.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word model) and ``score`` (lattice model), both log10. A
    null or blank text is just an end. A null ``held_out`` counts as false.

    Word counts are looked up in two ways: the ``frequent_words`` commonest are
    sent to all tasks, the rest are joined. The bound changes the split, not
    the result.
    """
    marked = docs.select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("train"))
    counts = materialize(_word_counts(marked), "word-counts")
    n_texts = marked.where("train").count()
    words = counts.agg(F.sum("trained").alias("n"), F.count_if(F.col("trained") > 0).alias("v")).first()
    train_tokens = (words.n or 0) + n_texts
    smoothed = train_tokens + words.v + (n_texts > 0) + 1
    pieces = _fitted(counts, n_texts, read_pieces(vocabulary_file))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, inner = beginnings(pieces.opening), beginnings(pieces.inner)
        for batch in batches:
            scores = [word_log_probability(w, opening, inner) / math.log(10) for w in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(scores, pa.float64())], names=["hash", "trained", "total", "score"]
            )

    known = materialize(
        counts.select("hash", "trained", "total", "word").mapInArrow(
            weigh, "hash long, trained long, total long, score double"
        ),
        "word-scores",
    )
    common = known.orderBy(F.desc("total"), "hash").limit(frequent_words).select("hash", "trained", "score")
    lookup = common.orderBy("hash").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([c.to_numpy() for c in lookup.columns])
    ends = (1 if n_texts else 0, math.log10((n_texts + 1) / smoothed), pieces.end / math.log(10))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, trained, scores = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in in_parts(batches, 1):
            words, first = hashed_words(batch.column(1), fold_case=True)
            words = words.view(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            at = np.minimum(np.searchsorted(hashes, words), max(0, len(hashes) - 1))
            hit = hashes[at] == words if len(hashes) else np.zeros(len(words), dtype=bool)
            at = at[hit]

            def summed(values: np.ndarray) -> np.ndarray:
                return np.bincount(owner[hit], weights=values, minlength=batch.num_rows)

            rare_first = np.concatenate(([0], np.cumsum(np.bincount(owner[~hit], minlength=batch.num_rows))))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + batch.num_rows)),
                    batch.column(0),
                    batch.column(2),
                    pa.array(np.diff(first).astype(np.int64) + 1),
                    pa.array(summed(trained[at] > 0).astype(np.int64) + ends[0]),
                    pa.array(summed(np.log10((trained[at] + 1) / smoothed)) + ends[1]),
                    pa.array(summed(scores[at]) + ends[2]),
                    pa.ListArray.from_arrays(pa.array(rare_first.astype(np.int32)), pa.array(words[~hit])),
                ],
                names=["row", "doc_id", "train", "n_tokens", "n_known", "base_score", "score", "rare"],
            )
            row += batch.num_rows

    schema = (
        "row long, doc_id long, train boolean, n_tokens long, n_known long, "
        "base_score double, score double, rare array<long>"
    )
    partly = marked.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "train").mapInArrow(score, schema)
    partly = materialize(partly, "partial-scores")
    rest = (
        partly.select("row", F.explode("rare").alias("hash"))
        .join(known.select("hash", "trained", F.col("score").alias("word_score")), "hash")
        .groupBy("row")
        .agg(
            F.count_if(F.col("trained") > 0).alias("more_known"),
            F.sum(F.log10((F.col("trained") + 1) / F.lit(float(smoothed)))).alias("more_base"),
            F.sum("word_score").alias("more_score"),
        )
    )
    none = F.lit(0)
    return partly.join(rest, "row", "left").select(
        "doc_id",
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", none)).alias("score"),
    )
