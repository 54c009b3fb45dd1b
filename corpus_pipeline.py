"""Convert raw documents to token ids: filter low-quality text, deduplicate, decontaminate, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus with its ``labels`` and ``benchmark``.
A filtering stage returns the retained rows unchanged, with all their columns regardless of name. Rows are identified
by id and text together, so rows with a null or duplicate id can still be distinguished. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropmart.llm import (
    decontamination,
    near_duplicates,
    piece_codec,
    quality_classifier,
    quality_rules,
)
from cropmart.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from cropmart.llm.piece_model import SentencePieceModel
from cropmart.llm.selection import exclude_documents
from cropmart.operators.joins import repartition_small_scan
from cropmart.storage.inputs import read_table
from cropmart.storage.scratch import materialize


def drop_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    rule_results = quality_rules.evaluate_quality_rules(
        repartition_small_scan(docs), read_table(spark, sf_dir, LABELS)
    )
    return exclude_documents(docs, rule_results.filter("NOT kept"))


def drop_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier co-trained on ``docs`` scores as more likely junk than clean.

    The quality rules have already removed most labelled junk, so labelled documents missing from ``docs`` are
    reloaded from the corpus as training examples. They are never added to the output. Null text is treated as
    empty. Duplicate rows get the same result, and ties are kept.
    """
    labels = read_table(spark, sf_dir, LABELS)
    dropped_ids = materialize(
        labels.select("doc_id").subtract(docs.select("doc_id")), "dropped"
    )
    dropped_docs = read_table(spark, sf_dir, DOCUMENTS).join(
        dropped_ids, "doc_id", "left_semi"
    )
    predictions = quality_classifier.classify(
        repartition_small_scan(docs), labels, also_learn_from=dropped_docs
    )
    return exclude_documents(docs, predictions.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by 3-word SimHashes within Hamming distance 3.

    Null and empty texts form a single cluster, as do duplicate rows.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents quoting a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    return exclude_documents(
        docs,
        decontamination.find_benchmark_matches(
            repartition_small_scan(docs), read_table(spark, sf_dir, BENCHMARK)
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as SentencePiece ids, verified by a round trip. Null and empty texts produce no tokens."""
    return piece_codec.tokenize(repartition_small_scan(docs), SentencePieceModel.read())


STAGES = [
    ("quality_rules", drop_by_rules),
    ("quality_classifier", drop_by_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in the shared folder for the next stage."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
