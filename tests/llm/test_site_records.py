"""Estimated shares of bad documents against a plain version, on scores made up for the test."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epitally.llm.quality import judge_documents


def _weight(groups: list[tuple[int, float, float]]) -> float:
    """Documents that the prior counts for; groups are (n, bad, prior)."""
    size = sum(n for n, _, _ in groups)
    between = sum(n * ((bad / n - p) ** 2 - p * (1 - p) / n) for n, bad, p in groups) / size
    within = sum(n * p * (1 - p) for n, _, p in groups) / size
    return min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6


def test_shares_equal_a_plain_version(spark):
    rnd = random.Random(4)
    lean = {"good": -4, "bad": 4, None: -1, "mixed": 0}
    rows = []
    for n in range(400):
        host = rnd.choice(["good", "good", "bad", None, "mixed"])
        path = rnd.choice(["a", "b", None])
        rows.append((n, host, path, rnd.gauss(lean[host] + 3 * (path == "b"), 2)))
    rows += [(900, "single", "a", 6.0), (901, "bad", "rare", -9.0)]
    df = spark.createDataFrame(rows, "weight long, host string, path string, n double")
    found = judge_documents(df, F.col("n"), F.col("host"), F.col("path")).collect()

    chance = {i: 1 / (1 + math.exp(-odds)) for i, _, _, odds in rows}
    total = sum(chance.values()) / len(chance)
    hosts, paths = defaultdict(list), defaultdict(list)
    for i, host, path, _ in rows:
        hosts[host].append(chance[i])
        paths[host, path].append(chance[i])
    weight = _weight([(len(c), sum(c), total) for c in hosts.values()])
    host_share = {h: (sum(c) + weight * total) / (len(c) + weight) for h, c in hosts.items()}
    weight = _weight([(len(c), sum(c), host_share[h]) for (h, _), c in paths.items()])
    assert len(found) == len(rows)
    for r in found:
        d, others = r.document, paths[r.document.host, r.document.path]
        share = (sum(others) - chance[d.weight] + weight * host_share[d.host]) / (len(others) - 1 + weight)
        odds = d.n + math.log(share / (1 - share)) - math.log(total / (1 - total))
        assert (r.host_share, r.path_share) == (pytest.approx(host_share[d.host]), pytest.approx(share))
        assert (r.probability, r.rejected) == (pytest.approx(1 / (1 + math.exp(-odds))), odds > 0)
    # A site's record can turn a doubtful text either way.
    assert any(r.rejected != (r.text_log_odds > 0) for r in found)
