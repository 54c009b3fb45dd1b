import hashlib
import re
import tracemalloc
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, upper

from cropmart import tables
from cropmart.domain import MAIZE, SOY
from cropmart.plans import questions
from cropmart.search import cell_index, routing
from cropmart.storage.inputs import read_table
from cropmart.storage.warehouse import Warehouse
from tests.samples import harvest
from tests.support import (
    timestamp_at,
    frame,
    read_records,
    to_sorted_tuples,
    to_tuples,
    write_inputs,
)


def words(text):
    return set(re.findall(r"[^\W\d_]{4,}", text.lower()))


def get_unit_vectors(records, id_column):
    vectors = {
        row[id_column]: np.array(row["embedding"] or [], float) for row in records
    }
    valid_vectors = {
        key: v
        for key, v in vectors.items()
        if len(v) == 384 and np.isfinite(v).all() and v.any()
    }
    return {
        key: vector / np.linalg.norm(vector) for key, vector in valid_vectors.items()
    }


def make_dictionary_entries(spark, *descriptions):
    return frame(
        spark,
        tables.DICTIONARY_ENTRIES,
        [(n, f"object {n}", text) for n, text in enumerate(descriptions)],
    )


@dataclass(frozen=True)
class ConstantEncoder:
    width: int
    value: float
    identity: str = "constant"

    def load(self):
        return lambda texts: np.full((len(texts), self.width), self.value)


@pytest.mark.parametrize("clustered", [True, False])
def test_approximate_search_has_high_recall_and_exact_scores(
    spark, input_dir, tmp_path, clustered
):
    if not clustered:
        random_vectors = list(
            enumerate(np.random.default_rng(8).normal(size=(1100, 384)).tolist())
        )
        rows_by_table = {
            tables.DICTIONARY_ENTRIES: [
                (n, "", "", vector) for n, vector in random_vectors[100:]
            ],
            tables.SEARCH_QUESTIONS: [
                (n, "", vector) for n, vector in random_vectors[:100]
            ],
        }
        input_dir = write_inputs(tmp_path, rows_by_table)
    entry_vectors = get_unit_vectors(
        read_records(input_dir, tables.DICTIONARY_ENTRIES), "entry_id"
    )
    query_vectors = get_unit_vectors(
        read_records(input_dir, tables.SEARCH_QUESTIONS), "question_id"
    )
    results = to_sorted_tuples(questions.approx_dictionary_search(spark, input_dir))
    assert [row[:2] for row in results] == [
        (question_id, rank)
        for question_id in sorted(query_vectors)
        for rank in range(1, 6)
    ]
    assert [score for *_, score in results] == pytest.approx(
        [query_vectors[q] @ entry_vectors[e] for q, _, e, _ in results]
    )
    fifth_best_scores = {
        q: np.sort(np.array(list(entry_vectors.values())) @ vector)[-5]
        for q, vector in query_vectors.items()
    }
    assert (
        np.mean([score >= fifth_best_scores[q] - 1e-6 for q, _, _, score in results])
        >= 0.9
    )


@pytest.mark.parametrize("copies", [0, 1, 40])
def test_cell_index_breaks_ties_by_entry_id(spark, warehouse, copies):
    vector = [1.0] * 384
    entries = [(n, "", "", vector) for n in range(copies)] + [(99, "", "", [0.0] * 384)]
    questions_df = frame(
        spark, tables.SEARCH_QUESTIONS, [(1, "", vector), (2, "", None)]
    )
    cell_index.write_index(warehouse, frame(spark, tables.DICTIONARY_ENTRIES, entries))
    results_df = cell_index.search(warehouse, questions_df)
    assert to_sorted_tuples(results_df, "rank_no", "entry_id") == [
        (n + 1, n) for n in range(min(copies, 5))
    ]


def test_coverage_excludes_years_without_values_and_lists_gaps(spark, tmp_path):
    rows_with_area = [
        row
        for year in (2013, 2015, 2019, 2020)
        for row in harvest(1, "Vila", year, SOY, area=1)
    ]
    rows_by_table = {
        tables.RAW_PRODUCTION: rows_with_area
        + harvest(1, "Vila", 2023, SOY)
        + harvest(1, "Vila", 2014, MAIZE),
        tables.RAW_WEATHER: [(1, "2020-01-01", None), (1, "2021-01-01", 0)],
        tables.RAW_PRICES: [],
    }
    entries = dict(
        to_sorted_tuples(
            questions.document_mart(spark, write_inputs(tmp_path, rows_by_table))
        )
    )
    assert (
        entries["municipality 1"]
        == "Vila: produção de 2013 a 2020, exceto 2014, 2016 a 2018; chuva de 2021 a 2021."
    )
    assert (
        entries[f"crop {MAIZE}"]
        == "Milho (em grão): sem dados de produção; sem dados de preços."
    )
    assert (
        "soja em abril, milho em maio, trigo em outubro" in entries["harvest_calendar"]
    )


def test_router_is_accurate_on_test_set_and_can_be_reloaded(
    spark, input_dir, warehouse
):
    routed_df = questions.route_questions(spark, input_dir, warehouse.root)
    test_predictions = to_tuples(
        routed_df.filter("subset = 'test'"), "next_tool", "predicted_tool"
    )
    assert (
        np.mean([actual == predicted for actual, predicted in test_predictions]) >= 0.7
    )

    searches_df = routing.split_searches(
        read_table(spark, input_dir, tables.TOOL_CALLS)
    )
    padded_uppercase_df = searches_df.withColumn(
        "question", concat(lit("  "), upper("question"))
    )
    rerouted_df = routing.route(
        padded_uppercase_df, routing.load_router(Warehouse(spark, warehouse.root))
    )
    assert to_sorted_tuples(rerouted_df.drop("question")) == to_sorted_tuples(routed_df)


def test_split_holds_out_last_72_hours_of_full_log(spark):
    def make_search_call(call_id, second, next_tool):
        return dict(
            call_id=call_id,
            called_at=timestamp_at(second),
            tool_name="search",
            question="",
            next_tool=next_tool,
        )

    calls = [
        make_search_call(1, 0, "prices"),
        make_search_call(2, 0.001, "revenue"),
        make_search_call(3, 0, None),
        (4, timestamp_at(72 * 3600), "prices"),
    ]
    searches_df = routing.split_searches(frame(spark, tables.TOOL_CALLS, calls * 2))
    routed_df = routing.route(
        searches_df, routing.train_router(searches_df.filter("subset = 'train'"))
    )
    assert to_sorted_tuples(routed_df, "call_id", "subset", "predicted_tool") == [
        (1, "train", "prices"),
        (2, "test", "prices"),
        (3, "unlabelled", "prices"),
    ]
    assert (
        to_sorted_tuples(
            routing.route(searches_df, routing.train_router(searches_df.limit(0))),
            "predicted_tool",
        )
        == [(None,)] * 3
    )
