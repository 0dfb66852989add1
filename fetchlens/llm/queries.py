"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels`` and ``pages`` tables, each as ``NAME.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from fetchlens.llm.columns import id_hash_bucket
from fetchlens.llm.exact_dedup import find_exact_duplicates
from fetchlens.llm.language_id import fit_text_model, identify_languages
from fetchlens.llm.language_model import score_texts
from fetchlens.llm.licenses import scan_licenses
from fetchlens.llm.mixing import schedule_mixture, tempered_mixture
from fetchlens.llm.packing import tokenize_and_chunk, pack_chunks
from fetchlens.llm.page_archives import read_pages, resolve_revisits, write_archives
from fetchlens.llm.quality import assess_quality
from fetchlens.llm.simhash import find_near_duplicates
from fetchlens.llm.toxicity import fit_toxicity, score_toxicity
from fetchlens.sources.scratch import create_temp_dir

TOKENIZER_NAME = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def default_tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """Pack document chunks into training sequences, with a checksum of each chunk's token ids."""
    docs = read_documents(spark, data_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_file or default_tokenizer_file())
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup, domain suffix and host."""
    model = fit_text_model(read_documents(spark, data_dir))
    return identify_languages(spark.read.parquet(f"{data_dir}/pages.parquet"), model)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text signals and apply the quality rules."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a data mixture that downweights large sources."""
    docs = read_documents(spark, data_dir)
    return schedule_mixture(docs, tempered_mixture(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the documents."""
    return score_texts(read_documents(spark, data_dir), held_out=id_hash_bucket(5) == 1)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = id_hash_bucket(4).eqNullSafe(2)
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, train_labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the pages to web archives, read them back and return each record's metadata."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = write_archives(pages, output_dir or create_temp_dir(spark, "archives"))
    return resolve_revisits(
        read_pages(archives),
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_documents(spark, data_dir))
