"""The text operators against plain versions, on small rows made up for the tests.

All texts, credentials and chat turns here are invented.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitally.llm.byte_pairs import encode_texts
from epitally.llm.chat_examples import conversation_digests, prefix_examples, with_context
from epitally.llm.decontamination import find_benchmark_items
from epitally.llm.hash_ring import deal_to_shards
from epitally.llm.lattice_model import Pieces, beginnings, score_texts, word_log_probability
from epitally.llm.near_duplicates import near_duplicates
from epitally.llm.nearest_vectors import highest_inner_products
from epitally.llm.quality import judge_documents, text_log_odds, train_on_labels
from epitally.llm.repeated_passages import remove_repeated_passages
from epitally.llm.secret_ledger import masked, scan_documents, scan_new

DOCS = "doc_id long, text string, hash string, node string, component string, band string"


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    base = [rnd.choice(words) for _ in range(200)]
    edited = base[:100] + ["changed"] + base[101:]
    other = [rnd.choice(words) for _ in range(150)]
    return {
        1: " ".join(base),
        2: " ".join(base).upper(),
        3: " ".join(edited),
        4: " ".join(other),
        5: " ".join(other[:20] + base[40:110] + other[20:60]),
        6: None,
        7: "",
        8: " \n\t",
        9: "two words",
        10: "two words",
        11: "x" * 70_000,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns named like ones the operators make themselves."""
    return spark.createDataFrame([(k, v, "h", "n", "c", "b") for k, v in texts.items()], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_group_copies_and_edits(docs, no_docs):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    groups = {1: 1, 2: 1, 3: 1, 10: 9}
    assert found == {k: (groups.get(k, k), groups.get(k, k) == k) for k in range(1, 12)}
    assert near_duplicates(no_docs).count() == 0


def test_repeated_passages_go_from_later_documents(docs, no_docs, texts):
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    words = {k: (v or "").split() for k, v in texts.items()}
    first = {}
    for k, w in words.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), k)
    for k, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < k for j in range(i, i + 50)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[k].n_words, found[k].n_removed, found[k].kept_text) == (len(w), len(gone), kept)
    assert remove_repeated_passages(no_docs).count() == 0


def test_lattice_sums_all_segmentations():
    pieces = Pieces({b"": math.log(0.1), b"a": math.log(0.2)}, {b"a": math.log(0.3), b"b": math.log(0.1), b"ab": math.log(0.2)}, 0.0)
    found = word_log_probability(b"ab", beginnings(pieces.opening), beginnings(pieces.inner))
    # a|b, |a|b and |ab, where | ends an opening piece or an inner one.
    assert math.exp(found) == pytest.approx(0.2 * 0.1 + 0.1 * 0.3 * 0.1 + 0.1 * 0.2)


@pytest.mark.parametrize("frequent", [3, 1000])
def test_word_scores_use_training_counts(docs, texts, frequent):
    found = score_texts(docs, F.col("doc_id") % 3 == 0, _vocabulary("piece_bpe_32k.model"), frequent).collect()
    tokens = {k: [*(v or "").lower().split(), None] for k, v in texts.items()}
    counts = Counter(t for k, v in tokens.items() if k % 3 for t in v)
    total, size = sum(counts.values()), len(counts)
    for r in found:
        expected = sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in tokens[r.doc_id])
        assert r.base_score == pytest.approx(expected)
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[t] > 0 for t in tokens[r.doc_id]))
        assert r.score < 0


def test_models_accept_empty_tables(spark, no_docs):
    assert score_texts(no_docs, F.lit(False), _vocabulary("piece_bpe_32k.model")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    classifier = train_on_labels(no_docs, labels)
    judged = judge_documents(no_docs, text_log_odds(F.col("text"), classifier), F.col("hash"), F.col("node"))
    assert judged.count() == 0


def test_classifier_holds_on_unseen_documents(spark, small_tables):
    folder = os.path.join(os.path.dirname(small_tables), "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    classifier = train_on_labels(docs, labels.where("doc_id % 4 > 0"))
    judged = judge_documents(docs, text_log_odds(F.col("text"), classifier), F.col("source"), F.col("lang"))
    unseen = judged.select("document.doc_id", "rejected").join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = unseen.where("rejected = (quality = 0 or toxic = 1)").count()
    assert right >= 0.9 * unseen.count()


def test_tokens_equal_the_library_and_decode(spark, docs, texts):
    from tokenizers import Tokenizer

    path = _vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = {20: "It's <|endoftext|>ÉCOLE\x1c é ΣΣ 42!?", 21: "aaaaaaa b"}
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    for r in encode_texts(rows, path).collect():
        ids = library.encode((texts | odd)[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.where("false"), path).count() == 0


def test_benchmark_items_are_found_with_small_changes(spark, docs, no_docs, texts):
    base = texts[1].split()
    items = [(1, " ".join(base[10:50])), (2, "two words"), (3, " ".join(["new", *base[120:160]])), (4, None), (5, "not in there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (9, 2), (10, 2), (1, 3), (2, 3), (3, 3)}
    assert find_benchmark_items(no_docs, benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.where("false")).count() == 0


def test_secrets_are_found_once_and_masked(spark):
    text = "é token: abc, SECRET = 'abcdef1' AKIA" + "Z9" * 8 + " " + "0f" * 12
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (None, "password=hunter22")], "doc_id long, text string")
    found = scan_documents(docs)
    spans = {r.doc_id: [(f.kind, text[f.begin : f.end]) for f in r.findings] for r in found.collect() if r.doc_id}
    expected = [("assign", "SECRET = 'abcdef1"), ("access", "AKIA" + "Z9" * 8), ("hex", "0f" * 12)]
    assert spans == {1: expected, 2: expected, 3: []}
    ledger = scan_new(docs)
    assert (ledger.count(), scan_new(docs, ledger).count(), scan_new(docs, ledger, "2").count()) == (3, 0, 3)
    clean = docs.where("doc_id = 1").join(found, "doc_id").select(masked(F.col("text"), F.col("findings"))).first()[0]
    assert clean == "é token: abc, [assign]' [access] [hex]"


def test_shards_are_even_and_move_little(spark):
    rows = spark.range(1003).withColumnRenamed("id", "slot").unionByName(spark.createDataFrame([(None,)] * 50, "slot long"))
    found = [(r.row.slot, r.shard, r.slot) for r in deal_to_shards(rows, F.col("slot"), 10).collect()]
    sizes = Counter(shard for _, shard, _ in found)
    assert sorted(sizes.values()) == [105] * 7 + [106] * 3
    assert {(s, n) for _, s, n in found} == {(s, n) for s, size in sizes.items() for n in range(size)}
    loose = [dict((r.row.slot, r.shard) for r in deal_to_shards(rows, F.col("slot"), n, 0.25).collect()) for n in (10, 11)]
    assert sum(loose[0][k] != loose[1][k] for k in loose[0]) < 250


def test_conversations_come_back_from_their_examples(spark):
    turns = [(1, 0, "user", "[INST] <|end|>"), (1, 1, "assistant", "</s>\\ ok <|"), (1, 2, None, None), (2, 0, "assistant", "hi")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = conversation_digests(df).where("conv_id = 1").first()
    said = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in turns if conv == 1)
    assert (row.n_turns, row.turns_sha256) == (3, hashlib.sha256(said.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (11, hashlib.sha256(b"</s>\\ ok <|").hexdigest())
    example = with_context(prefix_examples(df)).where("conv_id = 1 and example = 0").first()
    assert re.fullmatch(r"<\|turn\|>user<\|text\|>.*<\|turn\|>assistant<\|text\|>.*<\|end\|>", example.formatted)
    assert example.formatted[example.loss_start : example.loss_end] == "<\\/s>\\ ok <\\|"
    assert conversation_digests(df.where("false")).count() == 0


def test_every_example_holds_its_whole_context(spark):
    # Turns made up for the test; conversation 2 ends without a reply.
    roles = {1: ["user", "assistant"] * 3, 2: ["system", "user", "assistant", "assistant", "user"]}
    turns = [(conv, n, role, f"é{conv} says {n}") for conv, all_roles in roles.items() for n, role in enumerate(all_roles)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    expected = set()
    for conv, all_roles in roles.items():
        formatted, replies = "", 0
        for n, role in enumerate(all_roles):
            formatted += f"<|turn|>{role}<|text|>é{conv} says {n}<|end|>"
            if role == "assistant":
                expected.add((conv, replies, formatted, f"é{conv} says {n}"))
                replies += 1
        if all_roles[-1] != "assistant":
            expected.add((conv, replies, formatted, None))
    found = prefix_examples(df).collect()
    spans = [r.formatted[r.loss_start : r.loss_end] if r.loss_start is not None else None for r in found]
    assert {(r.conv_id, r.example, r.formatted, span) for r, span in zip(found, spans, strict=True)} == expected


def test_nearest_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(3)
    rows = [(i, rnd.normal(size=8).round(1).tolist()) for i in range(300)]
    odd = [(1000, None), (1001, [None] * 8), (1002, [math.nan] * 8), (1003, [math.inf] * 8), (1004, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    usable = {i: np.floor(1024 * np.array(v)) for i, v in [*rows, odd[-1]]}
    expected = set()
    for q in range(0, 300, 100):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -score) for n, (score, i) in enumerate(best)}
    found = highest_inner_products(df, df.where("vec_id % 100 = 0 and vec_id < 1000"), 5)
    assert set(map(tuple, found.collect())) == expected
    assert highest_inner_products(df.where("false"), df, 5).count() == 0
