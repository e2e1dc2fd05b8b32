"""Training-data jobs over a folder of Parquet tables.

Each takes the session and the folder that holds ``documents.parquet`` and,
where named, ``embeddings``, ``pages``, ``benchmark`` or ``labels``. Tokenizer
files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.clusters import cluster_vectors, whole_vectors
from silverline.llm.collocations import collocations
from silverline.llm.knn import top_inner_products, whole_numbers
from silverline.llm.langid import fit_languages, in_held_out_fold, predict_language
from silverline.llm.lines import repeated_lines
from silverline.llm.main_text import extract_main_text
from silverline.llm.packing import pack_documents
from silverline.llm.personal_data import KINDS, personal_data, spans_text
from silverline.llm.repeats import repeated_passages
from silverline.llm.sharding import sharded_documents
from silverline.llm.simhash import fingerprint_hex, near_duplicates
from silverline.llm.templates import benchmark_leaks
from silverline.llm.toxicity import fit_toxicity, sampled_labels, score_toxicity
from silverline.runtime import work_dir

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 16
# One vector in so many is a query.
QUERY_STEP = 50
VECTOR_SIZE = 64
CLUSTER_SCALE = 1024
CLUSTER_SEED = 3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every 50th embedding with all others."""
    vectors = whole_numbers(_table(spark, base_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", fingerprint_hex(F.col("fingerprint")))


def repeated_document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus, near repeats included."""
    return repeated_lines(_table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    return repeated_passages(_table(spark, base_dir, "documents")).drop("spans")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four of five folds of the labels."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    sample = sampled_labels(labels.where(~in_held_out_fold("doc_id")).select("doc_id", "toxic"))
    learned = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    scores = score_toxicity(docs, fit_toxicity(learned))
    return scores.select("doc_id", in_held_out_fold("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes."""
    placed = sharded_documents(_table(spark, base_dir, "documents"), SHARDS, work_dir(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds."""
    docs = _table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~in_held_out_fold("doc_id")), tokenizer_file(PIECE_VOCABULARY))
    found = predict_language(docs, model)
    return found.select("doc_id", in_held_out_fold("doc_id").alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token pieces of all documents in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, its numbers or names changed or not."""
    return benchmark_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, base_dir, "pages"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding of full length, with its distance and the sums of distances."""
    return cluster_vectors(whole_vectors(_table(spark, base_dir, "embeddings"), VECTOR_SIZE, CLUSTER_SCALE), CLUSTER_SEED)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of strict formats, and all spans."""
    found = personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("strict", lambda m: m["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("strict")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations(_table(spark, base_dir, "documents"))
