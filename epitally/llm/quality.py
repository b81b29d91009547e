"""Rejecting poor and toxic documents: the text's own evidence, set against its site's record.

A small logistic classifier, trained on labelled documents, gives each text
its log odds of being bad. Sites differ, so the odds are then moved by what is
known of where the document comes from: the share of bad documents of its host
and of its path within the host. Those shares are empirical Bayes estimates.
A host with few documents is drawn to the share of the whole corpus, a path
with few to that of its host, and how strongly follows from how much hosts and
paths really differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.llm.words import hashed_words, in_parts, text_bytes
from epitally.workspace import materialize

#: Words and word openings the classifier may weigh, and how many bytes an opening has.
FEATURES = 512
OPENINGS = (4, 5)
#: Weight of the penalty on the classifier's weights.
RIDGE = 0.05

#: Text bytes that are looked at together.
_PART_BYTES = 1 << 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#$%&*+/<=>@\\^_`{|}~[]")] = True


@dataclass(frozen=True)
class TextClassifier:
    """Log odds that a text is bad, from terms that occur in it and from its shape."""

    terms: np.ndarray
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        rows = np.hstack([_presence(texts, self.terms), (_shape(texts) - self.mean) / self.spread, np.ones((len(texts), 1))])
        return rows @ self.weights


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words, then openings of each length: their numbers and the texts they are in."""
    for size in (None, *OPENINGS):
        found, first = hashed_words(texts, fold_case=True, plain=True, opening=size)
        yield found ^ np.uint64(size or 0), np.repeat(np.arange(len(texts)), np.diff(first))


def _presence(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """1 where a text has one of the sorted ``terms``."""
    rows = np.zeros((len(texts), len(terms)))
    for found, owner in _terms(texts) if len(terms) else ():
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        hit = terms[at] == found
        rows[owner[hit], at[hit]] = 1
    return rows


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of bounded size, so that words are held for a few texts only."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    return (part.column(0) for part in in_parts([batch], 0, _PART_BYTES))


def _telling_terms(texts: pa.Array, bad: np.ndarray) -> np.ndarray:
    """The terms whose presence says most about badness, sorted."""
    share = bad.mean() if len(bad) else 0.5
    counted, done = [[] for _ in (None, *OPENINGS)], 0
    for part in _parts(texts):
        marks, done = bad[done : done + len(part)], done + len(part)
        for counts, (found, owner) in zip(counted, _terms(part), strict=True):
            order = np.lexsort((owner, found))
            found, owner = found[order], owner[order]
            new = np.ones(len(found), dtype=bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            words, at, seen = np.unique(found[new], return_inverse=True, return_counts=True)
            counts.append((words, seen, np.bincount(at, weights=marks[owner[new]], minlength=len(words))))
    terms, surprises = [np.zeros(0, dtype=np.uint64)], [np.zeros(0)]
    for counts in filter(None, counted):
        words, seen, hits = map(np.concatenate, zip(*counts, strict=True))
        words, at = np.unique(words, return_inverse=True)
        seen, hits = np.bincount(at, weights=seen), np.bincount(at, weights=hits)
        surprise = np.abs(hits - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
        often = seen >= 5
        terms.append(words[often])
        surprises.append(surprise[often])
    best = np.argsort(-np.concatenate(surprises), kind="stable")[:FEATURES]
    return np.sort(np.concatenate(terms)[best])


def _shape(texts: pa.Array) -> np.ndarray:
    """Share of symbols, share of words that repeat, and logarithm of the word count."""
    data, offsets = text_bytes(texts)
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))[offsets]
    words, first = hashed_words(texts, fold_case=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    size = np.maximum(np.diff(first), 1)
    repeated = np.bincount(owner[again], minlength=len(texts)) / size
    return np.stack([np.diff(symbols) / np.maximum(np.diff(offsets), 1), repeated, np.log(size)], axis=1)


def train_classifier(texts: pa.Array, bad: np.ndarray) -> TextClassifier:
    """Fit the classifier on ``texts`` and whether each is ``bad``.

    A penalty on the weights keeps rare terms small. Without texts every text is even odds.
    """
    chosen = _telling_terms(texts, bad)
    shape = np.concatenate([np.zeros((0, 3)), *map(_shape, _parts(texts))])
    mean = shape.mean(0) if len(texts) else np.zeros(3)
    spread = shape.std(0) + 1e-6 if len(texts) else np.ones(3)
    rows, done = np.ones((len(texts), len(chosen) + 4)), 0
    for part in _parts(texts):
        rows[done : done + len(part), : len(chosen)] = _presence(part, chosen)
        done += len(part)
    rows[:, len(chosen) : -1] = (shape - mean) / spread
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], RIDGE)
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (bad - guess) - ridge * weights
        curve = (rows * (guess * (1 - guess) + 1e-9)[:, None]).T @ rows + np.diag(ridge)
        weights = weights + np.linalg.solve(curve, slope)
    return TextClassifier(chosen, weights, mean, spread)


def train_on_labels(docs: DataFrame, labels: DataFrame, most: int = 6000) -> TextClassifier:
    """Train on at most ``most`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id, quality (0 is poor) and toxic (1 is toxic); a
    document is bad if it is either. Null marks count as good.
    """
    marks = labels.where("doc_id is not null").select(
        "doc_id", F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False)).cast("double").alias("bad")
    )
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").limit(most).toArrow()
    return train_classifier(rows.column("text").combine_chunks(), rows.column("bad").to_numpy())


def _shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
    """Each group's share of bad documents, drawn to ``prior``.

    ``groups`` has ``n`` documents and ``bad`` expected bad ones. The ``weight``
    of the prior, in documents, is the one at which the groups' shares would vary
    as much as they do (method of moments).
    """
    share = F.col("bad") / F.col("n")
    noise = prior * (1 - prior) / F.col("n")
    found = groups.select(
        F.sum(F.col("n") * ((share - prior) ** 2 - noise)) / F.sum("n"), F.sum(F.col("n") * prior * (1 - prior)) / F.sum("n")
    ).first()
    between, within = (found[0] or 0.0), (found[1] or 0.25)
    weight = min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return groups.withColumn("weight", F.lit(weight)).withColumn(name, _share(F.col("bad"), F.col("n"), prior))


def _share(bad: Column, n: Column, prior: Column) -> Column:
    return (bad + F.col("weight") * prior) / (n + F.col("weight"))


def _odds(share: Column) -> Column:
    bounded = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def text_log_odds(text: Column, classifier: TextClassifier) -> Column:
    """Log odds that each text is bad; a null text is an empty one."""

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(classifier.log_odds, _parts(texts))]))

    return judge(F.coalesce(text, F.lit("")))


def judge_documents(docs: DataFrame, log_odds: Column, host: Column, path: Column) -> DataFrame:
    """Judge every row of ``docs`` by its text's ``log_odds`` and by where it comes from.

    Returns ``document`` (the row as it came), ``text_log_odds``, ``host_share``
    and ``path_share`` (estimated shares of bad documents), ``probability`` (of
    being bad) and ``rejected``. The path's share leaves out the document itself,
    so that no text counts twice. Rows without a host share one, as do those
    without a path.
    """
    known = materialize(
        docs.select(F.struct("*").alias("document"), log_odds.alias("text_log_odds"), host.alias("host"), path.alias("path")),
        "judged-texts",
    )
    probability = 1 / (1 + F.exp(-F.col("text_log_odds")))
    paths = materialize(
        known.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(probability).alias("bad")), "path-records"
    )
    total = paths.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.5
    hosts = _shrunk(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), F.lit(total), "host_share")
    known_paths = paths.alias("p").join(
        hosts.select(F.col("host").alias("of"), "host_share"), F.col("host").eqNullSafe(F.col("of"))
    )
    sites = materialize(_shrunk(known_paths.drop("of"), F.col("host_share"), "path_share"), "site-records")
    sites = sites.select(F.col("host").alias("of"), F.col("path").alias("at"), "n", "bad", "weight", "host_share")
    judged = known.join(
        sites, F.col("host").eqNullSafe(F.col("of")) & F.col("path").eqNullSafe(F.col("at"))
    ).withColumn("path_share", _share(F.col("bad") - probability, F.col("n") - 1, F.col("host_share")))
    odds = F.col("text_log_odds") + _odds(F.col("path_share")) - _odds(F.lit(total))
    return judged.select(
        "document",
        "text_log_odds",
        "host_share",
        "path_share",
        (1 / (1 + F.exp(-odds))).alias("probability"),
        (odds > 0).alias("rejected"),
    )
