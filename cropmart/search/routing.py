"""Route natural-language questions to typed lookups, using a classifier trained on the tool called after each search."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    unix_micros,
    upper,
    when,
)

from cropmart.storage.warehouse import Warehouse

HOLDOUT = timedelta(hours=72)

_MODEL_METADATA_KEY = "question_router"
# Accented Portuguese letters and the unaccented equivalents that users often type instead.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuuc"


def split_searches(tool_calls: DataFrame, holdout: timedelta = HOLDOUT) -> DataFrame:
    """Return one row per search with its ``subset``. The latest searches are held out to simulate future data."""
    log_end = tool_calls.select(F.max(unix_micros("called_at"))).scalar()
    age = log_end - unix_micros("called_at")
    subset = (
        when(col("next_tool").isNull(), "unlabelled")
        .when(age < holdout // timedelta(microseconds=1), "test")
        .otherwise("train")
    )
    searches = tool_calls.filter(
        (col("tool_name") == "search") & col("question").isNotNull()
    )
    deduplicated = searches.select(
        "call_id", "called_at", "next_tool", "question"
    ).distinct()
    return deduplicated.select(
        "call_id", subset.alias("subset"), "next_tool", "question"
    )


def _tokenize_question() -> Column:
    normalized = translate(
        regexp_replace(lower(upper("question")), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return array_distinct(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0))


def train_router(
    examples: DataFrame, num_features: int = 1 << 14
) -> PipelineModel | None:
    """Fit a logistic regression that predicts ``next_tool`` from ``question`` tokens. Return None for empty input.

    Feature hashing keeps the model size fixed regardless of how many place names the log contains. Regularization
    applies to unscaled weights, which prevents overfitting to a wrong label on a token seen only once.
    """
    if examples.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol="next_tool", outputCol="label").fit(examples)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LogisticRegression(
            family="multinomial",
            regParam=0.01,
            standardization=False,
            maxIter=20,
            tol=1e-4,
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_tool",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(examples).withColumn("words", _tokenize_question())
    )


def route(questions: DataFrame, router: PipelineModel | None) -> DataFrame:
    """Add ``predicted_tool`` for each ``question``, null if there is no model."""
    if router is None:
        return questions.withColumn("predicted_tool", lit(None).cast("string"))
    return router.transform(questions.withColumn("words", _tokenize_question())).select(
        *questions.columns, "predicted_tool"
    )


def save_router(warehouse: Warehouse, router: PipelineModel) -> None:
    """Save a model to the warehouse, replacing the previous one only after the write completes."""
    model_dir = f"{_MODEL_METADATA_KEY}/{uuid.uuid4().hex}"
    router.save(f"{warehouse.root}/{model_dir}")
    with warehouse.transaction() as txn:
        txn.notes[_MODEL_METADATA_KEY] = model_dir


def load_router(warehouse: Warehouse) -> PipelineModel | None:
    model_dir = warehouse.note(_MODEL_METADATA_KEY)
    return PipelineModel.load(f"{warehouse.root}/{model_dir}") if model_dir else None
