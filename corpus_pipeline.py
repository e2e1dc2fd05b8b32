"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents its predecessor kept and the
folder of source tables. Its result is stored before the next one starts, so a
run survives lost executors. All stages but the last return the columns of
``documents``; the first one adds ``corpus_row_key``, by which the others tell rows
apart, as ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.jobs import PIECE_VOCABULARY, WORD_TOKENIZER, tokenizer_file
from silverline.llm.langid import UNDETERMINED, fit_languages, predict_language
from silverline.llm.lines import without_repeated_lines
from silverline.llm.packing import pack_documents
from silverline.llm.simhash import near_duplicates
from silverline.llm.tables import stored
from silverline.llm.templates import benchmark_leaks

# Documents whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5
ROW_KEY = "corpus_row_key"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a distinct ``corpus_row_key`` for each row, in the order of their ids, null ids last."""
    # Texts part rows with equal ids, so that many null ids don't meet in one task.
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW_KEY, F.monotonically_increasing_id())


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with row keys that stay the same however often they are read."""
    return docs if ROW_KEY in docs.columns else stored(numbered(docs), "numbered-documents")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language the model knows; ``lang`` becomes the predicted one.

    Texts that are null or hold no letter are rejected.
    """
    model = fit_languages(docs, tokenizer_file(PIECE_VOCABULARY))
    rows = docs if ROW_KEY in docs.columns else numbered(docs)
    # The prediction's columns may have namesakes in the documents.
    own = {c: f"documents_{c}" for c in ("lang_pred", "score") if c in rows.columns}
    found = predict_language(rows.withColumnsRenamed(own), model, keep_columns=True)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)).withColumn("lang", F.col("lang_pred"))
    return kept.drop("lang_pred", "score").withColumnsRenamed({new: c for c, new in own.items()}).select(*rows.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus; every document stays."""
    return without_repeated_lines(_with_keys(docs), id_col=ROW_KEY).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group."""
    rows = _with_keys(docs)
    heads = near_duplicates(rows, id_col=ROW_KEY).where("doc_id = component_id").select(F.col("doc_id").alias(ROW_KEY))
    return rows.join(heads, ROW_KEY, "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _with_keys(docs)
    leaks = benchmark_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW_KEY)
    return rows.join(leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct(), ROW_KEY, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
