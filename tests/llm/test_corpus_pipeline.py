"""End-to-end pipeline tests on a synthetic corpus with documents for every filter stage to drop."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from cropmart.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from cropmart.storage.inputs import read_table
from cropmart.storage.scratch import materialize
from tests.llm.made_up import documents, junk, make_edge_case_rows, prose
from tests.support import frame, to_sorted_tuples, write_inputs

CLEAN = range(400)
SYMBOLS = range(400, 440)
DIGITS = range(440, 520)
SHORT, COPY, NEAR_COPY, QUOTE = range(600, 604)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(1)
    item = prose(rng, 25)
    texts = {n: prose(rng, 60 if n else 4_000) for n in CLEAN} | {
        n: junk(rng, 60) for n in SYMBOLS
    }
    texts |= {n: " ".join(str(rng.getrandbits(30)) for _ in range(60)) for n in DIGITS}
    texts |= {
        SHORT: "too short",
        COPY: texts[5],
        NEAR_COPY: f"{texts[0]} more",
        QUOTE: f"{prose(rng, 50)} {item}",
    }
    rows_by_table = {
        DOCUMENTS: [(n, text, "en", "web", len(text)) for n, text in texts.items()],
        LABELS: [(n, 1) for n in CLEAN[50:]]
        + [(n, 0) for n in (*SYMBOLS[10:], *DIGITS[10:])],
        BENCHMARK: [(1, item)],
    }
    return write_inputs(tmp_path_factory.mktemp("corpus"), rows_by_table)


def ids(docs):
    return [doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")]


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs = read_table(spark, corpus, DOCUMENTS)
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus), name)
        assert docs.dtypes == input_docs.dtypes and docs.exceptAll(input_docs).isEmpty()
        dropped_ids.append(set(ids(input_docs)) - set(ids(docs)))
    assert dropped_ids == [{SHORT, *SYMBOLS}, set(DIGITS), {COPY, NEAR_COPY}, {QUOTE}]


def test_classifier_trains_on_labelled_documents_dropped_by_quality_rules(
    spark, corpus
):
    clean = read_table(spark, corpus, DOCUMENTS).filter(f"doc_id < {CLEAN.stop}")
    unlabelled = frame(
        spark, DOCUMENTS, [(999, junk(random.Random(2), 60), "en", "web", 500)]
    )
    assert ids(
        corpus_pipeline.drop_by_classifier(spark, clean.union(unlabelled), corpus)
    ) == list(CLEAN)


def test_run_tokenizes_only_clean_documents(spark, corpus):
    assert ids(
        corpus_pipeline.run(spark, corpus).filter("round_trip AND n_tokens > 0")
    ) == list(CLEAN)


ALL_EDGE_CASE_IDS = [None, None, 900, 901, 902, 903, 904, 905, 905, 906, 906, 907]
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [None, 903, 905, 905, 906],
    "simhash_near_dedup": [None, 900, 903, 904, 905, 906, 906, 907],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus, name, stage
):
    docs = documents(spark, make_edge_case_rows())
    result = materialize(stage(spark, docs, corpus), name)
    if stage is corpus_pipeline.drop_by_classifier:
        # Predictions for out-of-distribution text are unspecified, but ordinary prose must be retained.
        assert not Counter(RETAINED_EDGE_CASE_IDS["quality_rules"]) - Counter(
            ids(result)
        )
    else:
        assert ids(result) == RETAINED_EDGE_CASE_IDS.get(name, ALL_EDGE_CASE_IDS)
    if stage is not corpus_pipeline.tokenize:
        assert result.columns == docs.columns and set(to_sorted_tuples(result)) <= set(
            to_sorted_tuples(docs)
        )
    assert stage(spark, materialize(docs.limit(0), "nothing"), corpus).isEmpty()
