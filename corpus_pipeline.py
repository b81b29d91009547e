"""Cleaning a document collection for training, stage by stage.

Every stage takes what the one before kept, written as Parquet and read back.
All but the last return the columns of ``documents``:

1. poor and toxic documents go;
2. one document of each group of near duplicates stays;
3. documents that hold benchmark items go;
4. secrets in texts are masked;
5. texts become token ids, with the text that these decode to.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.byte_pairs import encode_texts
from epitally.llm.decontamination import find_benchmark_items
from epitally.llm.near_duplicates import near_duplicates
from epitally.llm.quality import judge_documents, text_log_odds, train_on_labels
from epitally.llm.queries import vocabulary_file
from epitally.llm.secret_ledger import masked, scan_new
from epitally.workspace import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _digest(text: Column) -> Column:
    """What names a text by its content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the classifier and the source's record do not reject.

    Rows are judged one by one, with or without a doc_id; a null text is an
    empty one. Without labels nothing is known, and all documents stay.
    """
    classifier = train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # Texts stay where they are: only ids and digests go through the judgement.
    odds = text_log_odds(F.col("text"), classifier)
    scored = docs.select("doc_id", _digest(F.col("text")).alias("digest"), "source", "lang", odds.alias("odds"))
    judged = judge_documents(scored, F.col("odds"), F.col("source"), F.col("lang"))
    keys = ("doc_id", "digest", "source", "lang")
    rejected = judged.where("rejected").select(*[F.col(f"document.{k}").alias(k) for k in keys]).distinct()
    rejected = materialize(rejected, "rejected-documents")
    own = (docs["doc_id"], _digest(docs["text"]), docs["source"], docs["lang"])
    same = [a.eqNullSafe(rejected[k]) for a, k in zip(own, keys, strict=True)]
    return docs.join(rejected, reduce(Column.__and__, same), "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows that share a doc_id are one document and stay or go together. Rows
    without a doc_id, and documents without words, stay.
    """
    dropped = materialize(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "dropped-documents")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without benchmark items.

    Rows that share a doc_id, or have none, go together if one of them holds an item.
    """
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = materialize(leaks.select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put each secret's kind in its place; all rows stay, and texts without secrets stay as they are.

    Findings are joined by what a text says, so rows with the same doc_id, or
    without one, are masked like all others.
    """
    found = materialize(scan_new(docs).where(F.size("findings") > 0).select("blob", "findings"), "texts-with-secrets")
    rows = docs.select(F.struct("*").alias("row")).join(found, _digest(F.col("row.text")) == F.col("blob"), "left")
    text = F.when(F.col("findings").isNull(), F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("findings")))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row and the text they decode to; a null text has none."""
    return encode_texts(docs, vocabulary_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", reject_poor_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_documents),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
