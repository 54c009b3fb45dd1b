import random

import numpy as np

from cropmart.llm.corpus import DOCUMENTS, LABELS
from cropmart.llm.quality_classifier import CoTrainingConfig, classify
from cropmart.storage.inputs import read_table
from tests.llm.made_up import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, to_sorted_tuples, to_tuples


def test_holdout_predictions_are_accurate_and_calibrated(spark, input_dir):
    docs, labels = (
        read_table(spark, input_dir, table) for table in (DOCUMENTS, LABELS)
    )
    predictions = classify(docs, labels.filter("doc_id % 3 > 0"))
    holdout = predictions.join(
        labels.filter("doc_id % 3 = 0 AND quality IS NOT NULL"), "doc_id"
    )
    quality, kept, score = np.array(to_tuples(holdout, "quality", "kept", "score")).T
    assert kept[quality == 1].mean() >= 0.98
    assert kept[quality == 0].mean() <= 0.1
    assert np.mean((score - quality) ** 2) < 0.02
    assert predictions.count() == docs.count()


def test_co_training_transfers_unlabelled_patterns_between_views(spark):
    rng, rows = random.Random(1), []

    def add_documents(count, make_text, source):
        rows.extend(
            [(len(rows) + n, make_text(), "en", source, 300) for n in range(count)]
        )
        return range(len(rows) - count, len(rows))

    def make_symbol_text():
        return prose(rng, 40).translate(str.maketrans("aoi", "#$|"))

    def make_digit_text():
        return " ".join(
            f"{word}{rng.randrange(100, 1000)}" for word in prose(rng, 40).split()
        )

    labels = [(n, 1) for n in add_documents(600, lambda: prose(rng, 40), "library")]
    labels += [(n, 0) for n in add_documents(600, make_symbol_text, "spam")]
    unseen_source_ids = add_documents(300, make_symbol_text, "farm")
    unseen_content_ids = add_documents(300, make_digit_text, "spam")

    def compute_mean_scores(n_rounds):
        predictions = classify(
            documents(spark, rows),
            frame(spark, LABELS, labels),
            settings=CoTrainingConfig(n_rounds, 0.8),
        )
        _, content_scores, page_scores = np.array(
            to_sorted_tuples(predictions, "doc_id", "content_score", "page_score")
        ).T
        return (
            page_scores[unseen_source_ids].mean(),
            content_scores[unseen_content_ids].mean(),
        )

    assert min(compute_mean_scores(n_rounds=0)) > 0.3
    assert max(compute_mean_scores(n_rounds=3)) < 0.1


def test_scores_edge_cases_and_keeps_all_rows_with_empty_or_single_class_labels(spark):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (n, prose(rng, 40) if n % 2 else junk(rng, 40)) for n in range(100)
    ]
    labels = with_conflicting_columns(
        frame(
            spark,
            LABELS,
            [(n, n % 2) for n in range(100)] * 2 + [(None, 0), (900, None)],
        )
    )
    predictions = classify(documents(spark, rows), labels)
    assert predictions.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert to_sorted_tuples(predictions.filter("doc_id < 100"), "doc_id", "kept") == [
        (n, bool(n % 2)) for n in range(100)
    ]
    for degenerate_labels in (labels.limit(0), labels.filter("quality = 0")):
        assert to_sorted_tuples(
            classify(documents(spark, rows), degenerate_labels), "score", "kept"
        ) == [(0.5, True)] * len(rows)
    assert classify(documents(spark, []), labels).isEmpty()
