"""Corpus job entry points. Each runs one operator with default parameters on the full tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from cropmart.llm import (
    chat,
    context_mixing,
    decontamination,
    licenses,
    near_duplicates,
    piece_codec,
    quality_classifier,
    quality_rules,
    unigram,
    url_filter,
    warc,
)
from cropmart.llm.corpus import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    FILES,
    LABELS,
    PAGES,
)
from cropmart.llm.piece_model import SentencePieceModel
from cropmart.operators.joins import repartition_small_scan
from cropmart.storage.inputs import read_table
from cropmart.storage.scratch import make_temporary_folder


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, input_dir, DOCUMENTS))


def archive_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back with digest verification, and return a page inventory.

    If ``archive_dir`` is not set, the archives go to a temporary directory that lasts until the application ends.
    """
    archives = warc.write_pages(
        read_table(spark, input_dir, PAGES),
        archive_dir or make_temporary_folder(spark, "warc"),
    )
    return warc.build_page_inventory(warc.read_archives(archives))


def classify_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with content and page classifiers co-trained from the labels."""
    labels = read_table(spark, input_dir, LABELS)
    return quality_classifier.classify(_read_documents(spark, input_dir), labels).drop(
        "text_hash"
    )


def scan_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect each file's license from its own notice or the nearest license file up the directory tree."""
    return licenses.scan_licenses(
        repartition_small_scan(read_table(spark, input_dir, FILES))
    )


def format_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render every conversation as training text, with the span of each turn and the loss mask."""
    return chat.format_conversations(read_table(spark, input_dir, CONVERSATIONS))


def judge_urls(spark: SparkSession, input_dir: str, block_list: str) -> DataFrame:
    """Mark each page as allowed or blocked using a blocklist read from text files with one URL per line."""
    return url_filter.judge_urls(
        read_table(spark, input_dir, PAGES), spark.read.text(block_list).toDF("url")
    )


def tokenize_documents(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to the original text."""
    return piece_codec.tokenize(
        _read_documents(spark, input_dir), SentencePieceModel.read(model_path)
    )


def apply_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate every document against quality rules with per-language thresholds certified on the labels."""
    return quality_rules.evaluate_quality_rules(
        _read_documents(spark, input_dir), read_table(spark, input_dir, LABELS)
    ).drop("text_hash")


def flag_benchmark_quotes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the closest matching item."""
    benchmark = read_table(spark, input_dir, BENCHMARK)
    return decontamination.flag_contaminated(
        _read_documents(spark, input_dir), benchmark
    ).drop("text_hash")


def score_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a context-mixing model and a unigram model.

    Both models are trained on 90% of the documents. The rest, selected by a checksum of the id, are ``held_out``, as
    are rows with a null id.
    """
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    docs = _read_documents(spark, input_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    train_docs = docs.filter("NOT held_out")
    scored = unigram.score(
        context_mixing.score(docs, context_mixing.train(train_docs)),
        unigram.count_tokens(train_docs),
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups = near_duplicates.group_near_duplicates(
        read_table(spark, input_dir, DOCUMENTS)
    )
    return groups.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("text_hash")
