"""The operators of this package over the tables of a folder, with production settings.

Each function takes the session and the folder, applies its operator to whole
tables, and returns per-row results with digests instead of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm.byte_pairs import encode_texts
from epitally.llm.decontamination import find_benchmark_items
from epitally.llm.hash_ring import deal_to_shards
from epitally.llm.lattice_model import score_texts
from epitally.llm.near_duplicates import NearDuplicateRule, near_duplicates
from epitally.llm.nearest_vectors import highest_inner_products
from epitally.llm.piece_encoding import encode_with_offsets
from epitally.llm.quality import judge_documents, text_log_odds, train_on_labels
from epitally.llm.repeated_passages import remove_repeated_passages
from epitally.llm.secret_ledger import RULES, scan_documents, scan_with_ledger

SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A file in the folder of tokenizer vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), NearDuplicateRule(shingle_words=4))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's judgement: its own evidence, its source's record, and whether it is rejected."""
    docs = _table(spark, tables_dir, "documents")
    classifier = train_on_labels(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", "source", "lang", text_log_odds(F.col("text"), classifier).alias("log_odds"))
    return judge_documents(scored, F.col("log_odds"), F.col("source"), F.col("lang")).select(
        "document.doc_id", "text_log_odds", "host_share", "path_share", "probability", "rejected"
    )


def document_secrets(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Every document's secrets: counts by kind and their spans.

    With ``ledger_path``, findings are kept there, and later runs scan only new texts.
    """
    docs = _table(spark, tables_dir, "documents")
    found = scan_with_ledger(docs, ledger_path) if ledger_path else scan_documents(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")
    return found.select(
        "doc_id", *[count(rule.kind) for rule in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities under models trained without a seventh of the documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_texts(_table(spark, tables_dir, "documents"), held_out, vocabulary_file("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return deal_to_shards(docs, F.col("doc_id"), SHARDS).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_texts(_table(spark, tables_dir, "documents"), vocabulary_file("word_bpe_49k.json")).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, against all vectors."""
    vectors = _table(spark, tables_dir, "embeddings")
    return highest_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's pieces, of the bytes they came from, and of the text they decode to."""
    encoded = encode_with_offsets(_table(spark, tables_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("begins").alias("begins_hash"),
    )
