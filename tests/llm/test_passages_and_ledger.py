"""Repeated passages against all windows, and a secret ledger that outlives a run.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from epitally.llm.queries import document_secrets
from epitally.llm.repeated_passages import remove_repeated_passages
from epitally.llm.secret_ledger import scan_with_ledger


def _expected(rows, window):
    """What each row keeps, from every window of every document."""
    first = {}
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1) if doc is not None else ():
            key = tuple(words[i : i + window])
            first[key] = min(doc, first.get(key, doc))
    kept = []
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1) if doc is not None else ():
            if first[tuple(words[i : i + window])] < doc:
                gone |= set(range(i, i + window))
        kept.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(kept, key=repr)


@pytest.mark.parametrize("window", [50, 7, 3, 1])
def test_passages_equal_a_search_of_all_windows(spark, window):
    rnd = random.Random(window)
    passages = [[rnd.choice("abcdefgh") * rnd.randint(1, 9) for _ in range(rnd.randint(window, 3 * window))] for _ in range(6)]
    rows = []
    for doc in range(120):
        words = [f"own{doc}-{i}" for i in range(rnd.randint(0, 20))]
        for _ in range(rnd.randint(0, 3)):
            passage = rnd.choice(passages)
            words += passage[rnd.randint(0, 3) :] + [f"gap{doc}"] * rnd.randint(0, 1)
        rows.append((doc, " ".join(words)))
    common = " ".join(passages[0])
    # One passage that most documents share, copies, a document of two rows, rows without an id or text.
    rows += [(1000 + i, f"start{i} {common} end{i}") for i in range(300)] + [(2000 + i, common) for i in range(50)]
    rows += [(3000, common), (3000, " ".join(f"only{i}" for i in range(2 * window))), (None, common), (3001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = remove_repeated_passages(docs, window).collect()
    assert sorted(map(tuple, found), key=repr) == _expected(rows, window)


def test_a_stored_ledger_scans_only_new_texts(spark, scratch):
    ledger = os.path.join(scratch, "ledger")
    docs = spark.createDataFrame(
        [(1, "password=hunter22"), (2, "password=hunter22"), (3, "nothing"), (4, None)], "doc_id long, text string"
    )

    def run(rows, version="1"):
        """Findings by document, and how many texts the ledger then knows."""
        found = {r.doc_id: [f.kind for f in r.findings] for r in scan_with_ledger(rows, ledger, version).collect()}
        return found, spark.read.parquet(ledger).count()

    expected = {1: ["assign"], 2: ["assign"], 3: [], 4: []}
    assert run(docs.where("false")) == ({}, 0)
    assert run(docs) == (expected, 3)
    files = set(os.listdir(ledger))
    assert run(docs) == (expected, 3)
    assert set(os.listdir(ledger)) == files
    more = docs.unionByName(spark.createDataFrame([(5, "token: abcdef"), (6, "nothing")], docs.schema))
    assert run(more) == (expected | {5: ["assign"], 6: []}, 4)
    # Other rules: everything is scanned again, and both results stay.
    assert run(docs, "2") == (expected, 7)


def _plain_spans(text):
    """Secrets of ``text`` by plain patterns, as kind:start:end."""
    assign = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    rules = (("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern, group, least) in enumerate(rules)
        for m in re.finditer(pattern, text or "", re.ASCII)
        if len(m[group]) >= least
    ]
    return ",".join(f"{kind}:{begin}:{end}" for begin, _, end, kind in sorted(found))


def test_secrets_of_a_table_equal_plain_patterns(spark, scratch):
    rnd = random.Random(5)
    parts = ["password", "Token", "api_key", "=", ": ", '"', "'", " ", "AKIA", "Z9" * 8, "0f" * 12, "é", "😀", "abc", "\n", "-", "x1" * 3]
    rows = [(i, "".join(rnd.choices(parts, k=rnd.randint(0, 40)))) for i in range(3000)] + [(9000, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    texts = dict(rows)
    found = document_secrets(spark, scratch).collect()
    assert len(found) == len(rows)
    for r in found:
        spans = _plain_spans(texts[r.doc_id])
        assert (r.spans, r.base_sha256) == (spans, hashlib.sha256(spans.encode()).hexdigest())
        assert [r.n_assign, r.n_access, r.n_hex] == [spans.count(k) for k in ("assign", "access", "hex")]
