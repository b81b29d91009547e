"""Every stage of the corpus pipeline on odd rows. All texts and credentials are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Columns named like ones that the stages make themselves come after those of the table.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "findings string, blob string, row string, digest string, rejected string"
)
SECRET = "password = hunter2hunter"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rnd = random.Random(1)
    item = " ".join(rnd.choice("abcdefgh") * 3 + str(rnd.randrange(99)) for _ in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    good, bad = [(i, 1, 0) for i in range(100, 130)], [(i, 0, 1) for i in range(130, 160)]
    spark.createDataFrame(good + bad, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    plain = ["the river runs down to the old town " + str(rnd.random()) for _ in good]
    vile = ["filthy vermin filthy vermin " + str(rnd.random()) for _ in bad]
    rows = list(enumerate(plain + vile, 100))
    rows += [(1, f"the river and {SECRET}"), (1, "the town"), (1, f"the town {SECRET}"), (None, f"the old river {SECRET}")]
    rows += [(2, None), (3, ""), (4, "the town " + item), (5, "the town " + item.upper() + " now"), (None, "filthy vermin")]
    docs = [(i, t, "en", None if i == 1 else "web", 7, "f", "b", "r", "d", "x") for i, t in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _texts(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_poor_documents_go(spark, docs, folder):
    kept = corpus_pipeline.reject_poor_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    # Few labels say little about texts of a word or two.
    found = _texts(kept)
    assert [t for t in found if "vermin" in t[1]] == []
    assert [t for t in found if "river" in t[1]] == [t for t in _texts(docs) if "river" in t[1]]


def test_one_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = [i for i, _ in _texts(kept)]
    assert 4 in ids and 5 not in ids and ids.count(1) == 3 and ids.count(0) == 2


def test_benchmark_documents_go(spark, docs, folder):
    kept = corpus_pipeline.drop_benchmark_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _texts(kept) == [t for t in _texts(docs) if t[0] not in (4, 5)]


def test_secrets_are_masked_in_every_row(spark, docs, folder):
    kept = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _texts(kept) == sorted((i, t.replace(SECRET, "[assign]")) for i, t in _texts(docs))


def test_texts_become_tokens(spark, docs, folder):
    tokens = corpus_pipeline.tokenize(spark, docs, folder)
    assert sorted(r.doc_id or 0 for r in tokens.collect()) == [i for i, _ in _texts(docs)]


def test_stages_accept_an_empty_table(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
