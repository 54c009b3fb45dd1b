import random
import re
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from cropmart.functions.names import search_pattern
from cropmart.operators.joins import join_salted
from cropmart.operators.least_squares import fit_per_group
from cropmart.operators.neighbours import find_nearest
from cropmart.operators.pattern_join import match_patterns
from cropmart.operators.ranking import get_median_rows, number_rows
from cropmart.session import overridden
from tests.support import assert_same_rows, frame, to_sorted_tuples, to_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def matches_like_pattern(text: str, name: str) -> bool:
    def fold_case(value: str) -> str:
        return "".join(char.lower()[0] for char in value)

    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"(?s)\\.|.", f"%{fold_case(text)}%")
    regex = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return bool(re.fullmatch(regex, fold_case(name), re.DOTALL))


@pytest.mark.parametrize("few_names", [0, 1000])
def test_pattern_join_matches_brute_force(spark, few_names):
    rng = random.Random(3)
    alphabet = "aaabbAãÃ σΣİ%_\\.\n🌧E"
    names = [
        "",
        *("".join(rng.choices(alphabet, k=rng.randrange(1, 24))) for _ in range(150)),
    ]
    texts = {"", "%", "\\", "___", *names}
    texts |= {"".join(rng.choices(alphabet, k=rng.randrange(1, 5))) for _ in range(300)}
    texts |= {name[rng.randrange(6) :].upper().replace("\\", "\\\\") for name in names}
    texts_df = frame(spark, "text string", [(text,) for text in texts])
    patterns_df = texts_df.withColumn("pattern", search_pattern(col("text")))
    names_df = frame(spark, "id int, name string", enumerate(names))
    matches_df = match_patterns(patterns_df, "pattern", names_df, "name", few_names)
    expected = sorted(
        (text, n)
        for text in texts
        for n, name in enumerate(names)
        if matches_like_pattern(text, name)
    )
    assert (
        to_sorted_tuples(patterns_df.join(matches_df, "pattern"), "text", "id")
        == expected
    )


def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(40).selectExpr("id % 10 AS key", "id AS match")
    joined_df = join_salted(skewed_df, lookup_df, ["key"], "id", rows_per_salt=20)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed_df.join(lookup_df, "key")
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in to_tuples(
                    joined_df.select("key", spark_partition_id())
                )
                if key == 0
            }
        )
        > 4
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with overridden(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(
            spark.range(1000).repartition(5), [desc("id")], "place"
        )
        assert to_sorted_tuples(numbered_df) == [
            (row_number, 1000 - row_number) for row_number in range(1, 1001)
        ]
    assert to_sorted_tuples(number_rows(spark.range(0), ["id"], "place")) == []


def test_median_rows_give_exact_medians_with_skewed_groups(spark):
    rng = random.Random(4)
    groups = {
        key: [float(rng.randrange(50)) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 4, 2000, 7])
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = frame(
        spark,
        "id int, key int, value double",
        [(n, *row) for n, row in enumerate(rows)],
    )
    with overridden(spark, NO_COALESCE_CONF):
        median_rows_df = get_median_rows(df, ["key"], ["value", "id"])
        medians_df = median_rows_df.selectExpr(
            "key", "size", "(lower.value + upper.value) / 2"
        )
        assert to_sorted_tuples(medians_df) == [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ]


@pytest.mark.parametrize("query_block, item_block", [(100, 1000), (100, 7), (3, 20)])
def test_nearest_neighbours_are_exact_with_broadcast_or_shuffle(
    spark, query_block, item_block
):
    rng = np.random.default_rng(6)
    items = rng.normal(size=(60, 8)).astype(np.float32)
    items[10:30] = items[9]
    queries = np.vstack([rng.normal(size=(9, 8)), items[9] * 4]).astype(np.float32)
    invalid_vectors = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0] * 9]
    schema = "id bigint, vector array<float>"

    expected = [(10, n, None, n + 1) for n in range(63)]
    for query_id, query in enumerate(queries.astype(float)):
        cosines = [
            sum(query * item) / np.linalg.norm(query) / np.linalg.norm(item)
            for item in items.astype(float)
        ]
        ranked = sorted(enumerate(cosines), key=lambda pair: (-pair[1], pair[0])) + [
            (n, None) for n in (60, 61, 62)
        ]
        expected += [
            (query_id, n, cosine, rank)
            for rank, (n, cosine) in enumerate(ranked, start=1)
        ]

    queries_df = frame(spark, schema, enumerate([*queries.tolist(), [0.0] * 8]))
    items_df = frame(spark, schema, enumerate([*items.tolist(), *invalid_vectors]))
    for k in (4, 63):
        neighbours_df = find_nearest(
            queries_df, items_df, k, 8, query_block, item_block
        )
        assert_same_rows(neighbours_df, [row for row in expected if row[3] <= k])


def test_grouped_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {key: rng.normal(size=(size, 3)) + 10 for key, size in enumerate([5, 400])}
    df = frame(
        spark,
        "key int, a double, b double, y double",
        [(k, *row) for k, g in groups.items() for row in g],
    )
    for key, sample_count, slopes, intercept in to_tuples(
        fit_per_group(df, ["key"], ["a", "b"], "y")
    ):
        group = groups[key]
        expected = np.linalg.lstsq(
            np.column_stack([group[:, :2], np.ones(sample_count)]), group[:, 2]
        )[0]
        assert [*slopes, intercept] == pytest.approx(expected)
