import random
import re

import numpy as np
import pytest
import xxhash

from cropmart.llm import jobs, near_duplicates
from cropmart.llm.components import EDGES_SCHEMA, connected_components
from cropmart.llm.corpus import DOCUMENTS, WORD_PATTERN
from cropmart.session import overridden
from tests.llm.made_up import documents, make_edge_case_rows, prose
from tests.support import frame, sort_rows, read_records, to_sorted_tuples

# Spread rows across many tasks and Arrow batches, as they would be on a cluster.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


def reference_simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(fingerprints, labels, max_distance):
    """Compare all pairs by Hamming distance and propagate the minimum label until convergence."""
    fingerprints = np.asarray(fingerprints).view(np.uint64)
    labels = np.asarray(labels)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_fingerprints_and_components_match_brute_force(spark, input_dir):
    ids, fingerprints = zip(
        *(
            (row["doc_id"], reference_simhash(row["text"]))
            for row in read_records(input_dir, DOCUMENTS)
        ),
        strict=True,
    )
    components = reference_connected_components(
        np.array(fingerprints, np.uint64), ids, 3
    )
    expected = zip(
        ids, (f"{value:016x}" for value in fingerprints), components, strict=True
    )
    assert to_sorted_tuples(
        jobs.group_near_duplicates(spark, input_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == sorted(expected)


@pytest.mark.parametrize(
    "distance, bucket_rows", [(3, 1_024), (3, 40), (5, 200), (1, 40), (0, 40)]
)
def test_preserves_connectivity_in_dense_clusters_and_long_chains(
    spark, distance, bucket_rows
):
    rng, fingerprints = random.Random(distance), []
    for size, is_chain in (
        (1_200, False),
        (300, True),
        (300, True),
        *[(3, False)] * 100,
    ):
        centre = rng.getrandbits(64)
        for _ in range(size):
            fingerprints.append(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(1, distance + 1))
                )
            )
            centre = fingerprints[-1] if is_chain else centre
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    with overridden(spark, SMALL_BATCH_CONF):
        edges = near_duplicates.link_similar_fingerprints(
            frame(spark, "fingerprint bigint", zip(fingerprints)), distance, bucket_rows
        )
        roots = dict(to_sorted_tuples(connected_components(edges)))
    assert [
        roots.get(value, value) for value in fingerprints.tolist()
    ] == reference_connected_components(fingerprints, fingerprints, distance)


def test_long_shuffled_path_forms_one_component(spark):
    nodes = random.Random(1).sample(range(-500, 500), 1_000)
    edges = frame(
        spark,
        EDGES_SCHEMA,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)] * 2,
    )
    with overridden(spark, SMALL_BATCH_CONF):
        assert to_sorted_tuples(connected_components(edges)) == [
            (node, -500) for node in range(-499, 500)
        ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = prose(random.Random(2), 3_000)
    rows = [
        *make_edge_case_rows(),
        (2, text + " more"),
        (1, text.replace("b", "B")),
        (3, text.replace(" ", "\n")),
    ]
    docs = documents(spark, rows)
    groups = near_duplicates.group_near_duplicates(docs)
    fingerprints = sort_rows(
        (n, value % 2**64)
        for n, value in to_sorted_tuples(groups, "doc_id", "fingerprint")
    )
    assert fingerprints == sort_rows(
        (n, reference_simhash(text)) for n, text, *_ in rows
    )
    expected_duplicates = [
        (None, 900),
        (1, 1),
        (2, 1),
        (3, 1),
        (900, 900),
        (901, 900),
        (902, 900),
        (905, 905),
        (905, 905),
    ]
    assert (
        to_sorted_tuples(groups.filter("component_size > 1"), "doc_id", "component_id")
        == expected_duplicates
    )

    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [n for (n,) in to_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        1,
        900,
        903,
        904,
        905,
        906,
        906,
        907,
    ]
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).isEmpty()
