"""Benchmark items under edits, against all windows of a text. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from epitally.llm.decontamination import find_benchmark_items


def _shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _best(text: list[str], item: list[str], beyond: int = 0) -> float:
    """The highest similarity of any window as long as the item; it may reach ``beyond`` the text's ends."""
    wanted, best = _shingles(item), 0.0
    for start in range(-beyond, max(len(text) - len(item), 0) + beyond + 1):
        window = _shingles(text[max(start, 0) : start + len(item)])
        shared = (window & wanted).total()
        best = max(best, shared / (window.total() + wanted.total() - shared))
    return best


def _edited(rnd: random.Random, item: list[str]) -> list[str]:
    words = list(item)
    for _ in range(rnd.randrange(5)):
        at, n = rnd.randrange(len(words)), rnd.choice([1, 1, 2, 6])
        words[at : at + rnd.choice([0, 1, n])] = [f"new{rnd.randrange(99)}" for _ in range(rnd.choice([0, 1, n]))]
    return words


def test_every_window_that_is_similar_enough_is_found(spark):
    rnd = random.Random(12)

    def words(n):
        return [f"w{rnd.randrange(5000)}" for _ in range(n)]

    items = {i: words(rnd.choice([40, 70, 100])) for i in range(12)}
    texts = {}
    for n in range(150):
        item = rnd.choice(list(items.values()))
        texts[n] = words(rnd.choice([0, 30])) + _edited(rnd, item) + words(rnd.choice([0, 30]))
    # Both ends changed, and six words added in the middle: only a window between the two halves will do.
    items[50] = words(100)
    texts[500] = words(50) + words(3) + items[50][3:50] + words(6) + items[50][50:97] + words(3) + words(50)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    pairs = [(d, i) for d in texts for i in items]
    whole = {(d, i) for d, i in pairs if _best(texts[d], items[i]) >= 0.8}
    cut_off = {(d, i) for d, i in pairs if _best(texts[d], items[i], beyond=30) >= 0.8}
    assert (500, 50) in whole and 60 < len(whole) < 150
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}
    assert whole <= found <= cut_off
