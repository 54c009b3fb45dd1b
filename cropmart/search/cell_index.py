"""Approximate nearest-neighbour search using a two-level inverted-file (IVF) index.

k-means clusters all entries into regions, then each region into cells. Both levels run to convergence. The number of
cells grows with the dictionary, so they are stored in a regular table that no single process loads in full.

A query first probes the cells with the nearest centroids. It then probes every other cell whose centroid and radius
suggest it could contain a better match. Nothing is tuned on queries: well-clustered vectors need few probes, while
unstructured vectors result in a scan of all cells.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    concat,
    count,
    lit,
    sqrt,
)

from cropmart.functions.binding import let
from cropmart.functions.vectors import DIMENSIONS, has_direction
from cropmart.operators import neighbours
from cropmart.search.dictionary import ANSWERS_PER_QUESTION, as_vectors
from cropmart.storage.scratch import materialize
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import Table

# The first-level fan-out bounds the size of every broadcast and collect in this module. Region size is unbounded.
FAN_OUT = 4_096
# Maximum expected score gain of a member over its centroid, as a fraction of the cell radius. At 1, search is exact.
RADIUS_FACTOR = 0.5

CELLS = Table(
    "dictionary_cells",
    {"cell": "bigint", "region": "int", "radius": "float", "embedding": "array<float>"},
    key=("cell",),
)
CELL_MEMBERS = Table(
    "dictionary_cell_members",
    {"region": "int", "cell": "bigint", "id": "bigint", "vector": "array<float>"},
    key=("id",),
)
_CELL_ASSIGNMENT_SCHEMA = f"{CELL_MEMBERS.schema}, radius float, embedding array<float>"


def _get_searchable_vectors(df: DataFrame, id_column: str) -> DataFrame:
    return as_vectors(df, id_column).filter(has_direction(col("vector")))


def write_index(warehouse: Warehouse, entries: DataFrame, seed: int = 7) -> None:
    """Rebuild the index from all n valid entries, with about sqrt(n) entries per cell.

    A region too large for one task, such as one with many duplicate vectors, is split into blocks that are clustered
    independently.
    """
    vectors = _get_searchable_vectors(entries, "entry_id")
    vector_count = vectors.count()
    with warehouse.transaction() as txn:
        if not vector_count:
            txn.create(CELLS)
            txn.create(CELL_MEMBERS)
            return
        clustered = _cluster_into_regions(
            vectors, min(FAN_OUT, max(2, round(vector_count ** (1 / 3)))), seed
        )
        block_counts = clustered.groupBy("region").agg(
            ceil(count("*") / neighbours.ITEM_BLOCK_SIZE).alias("parts")
        )
        blocks = clustered.join(broadcast(block_counts), "region").withColumn(
            "part", neighbours.assign_block(col("parts"))
        )

        def cluster_block(block: pa.Table) -> pa.Table:
            return _cluster_into_cells(
                block, math.ceil(len(block) / math.sqrt(vector_count)), seed
            )

        assignments = materialize(
            blocks.groupBy("region", "part").applyInArrow(
                cluster_block, _CELL_ASSIGNMENT_SCHEMA
            ),
            "cells",
        )
        txn.replace(CELLS, assignments.filter("id = cell"))
        txn.replace(CELL_MEMBERS, assignments)


def _cluster_into_regions(vectors: DataFrame, num_regions: int, seed: int) -> DataFrame:
    dense = vectors.withColumn("dense", array_to_vector(col("vector")))
    normalized = Normalizer(inputCol="dense", outputCol="features").transform(dense)
    # Stop only on convergence. The block solver fails when duplicate vectors yield fewer than k centroids.
    kmeans = KMeans(
        k=num_regions,
        initMode="random",
        solver="row",
        maxIter=2**31 - 1,
        seed=seed,
        predictionCol="region",
    )
    return materialize(
        kmeans.fit(normalized).transform(normalized).select("region", "id", "vector"),
        "regions",
    )


def _cluster_into_cells(block: pa.Table, num_cells: int, seed: int) -> pa.Table:
    """Run k-means to convergence. A cell's id is its smallest member id, whose row stores the centroid and radius."""
    block = block.sort_by("id")
    points, _ = neighbours.normalize_vectors(block["vector"], DIMENSIONS)
    centroids = np.random.default_rng(seed).choice(points, num_cells, replace=False)
    inertia = np.inf
    while True:
        nearest = np.argmax(
            points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1
        )
        _, first_indices, labels = np.unique(
            nearest, return_index=True, return_inverse=True
        )
        centroids = (
            np.eye(len(first_indices))[labels].T @ points / np.bincount(labels)[:, None]
        )
        distances = np.linalg.norm(points - centroids[labels], axis=1)
        inertia, previous_inertia = distances @ distances, inertia
        if inertia >= previous_inertia:
            break
    radii = np.zeros(len(first_indices))
    np.maximum.at(radii, labels, distances)
    masked_labels = pa.array(
        labels, mask=first_indices[labels] != np.arange(len(block))
    )
    return pa.table(
        {
            **{name: block[name] for name in ("region", "id", "vector")},
            "cell": block["id"].take(first_indices[labels]),
            "radius": pa.array(radii.astype(np.float32)).take(masked_labels),
            "embedding": pa.array(list(centroids.astype(np.float32))).take(
                masked_labels
            ),
        }
    )


def search(
    warehouse: Warehouse,
    questions: DataFrame,
    k: int = ANSWERS_PER_QUESTION,
    radius_factor: float = RADIUS_FACTOR,
) -> DataFrame:
    """Return the approximate top ``k`` entries, with exact scores, for each question with a valid ``embedding``."""
    if not warehouse.has(CELLS):
        raise FileNotFoundError(f"the warehouse at {warehouse.root} has no cell index")
    queries = _get_searchable_vectors(questions, "question_id")
    # Cells are never empty, so probing k cells yields at least k entries.
    nearest_cells = materialize(
        neighbours.find_nearest(
            queries, as_vectors(warehouse.read(CELLS), "cell"), k, DIMENSIONS
        ),
        "visits",
    )
    initial_matches = materialize(
        _search_cells(warehouse, queries, nearest_cells, k), "found"
    )
    extra_cells = find_candidate_cells(
        warehouse, queries, initial_matches, radius_factor
    ).join(nearest_cells, ["query_id", "item_id"], "left_anti")
    matches = neighbours.rank_top_k(
        initial_matches.union(
            _search_cells(warehouse, queries, materialize(extra_cells, "visits"), k)
        ),
        k,
    )
    return matches.selectExpr(
        "query_id AS question_id",
        "rank_no",
        "item_id AS entry_id",
        "similarity AS score",
    )


def find_candidate_cells(
    warehouse: Warehouse, queries: DataFrame, matches: DataFrame, radius_factor: float
) -> DataFrame:
    """Find each query's cells where centroid score + ``radius_factor`` * radius >= its lowest score in ``matches``.

    Augmenting both vectors with two extra components reduces this inequality to the sign of a single dot product.
    """
    min_scores = matches.groupBy(col("query_id").alias("id")).agg(
        F.min("similarity").alias("worst")
    )
    vector = col("vector").cast("array<double>")
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    extra_components = let(
        norm, lambda scale: array(radius_factor * scale, -col("worst") * scale)
    )
    augmented_queries = queries.join(min_scores, "id").select(
        "id", concat(vector, extra_components).alias("vector")
    )
    augmented_cells = warehouse.read(CELLS).selectExpr(
        "cell AS id", "concat(embedding, array(radius + 1e-5, 1)) AS vector"
    )
    return neighbours.find_non_negative_matches(
        augmented_queries, augmented_cells, DIMENSIONS + 2
    )


def _search_cells(
    warehouse: Warehouse, queries: DataFrame, probes: DataFrame, k: int
) -> DataFrame:
    probes = probes.selectExpr("query_id AS id", "item_id AS cell")
    # Members are stored by region, so filtering on the probed regions lets the scan skip the rest.
    regions = (
        warehouse.read(CELLS)
        .join(probes, "cell", "left_semi")
        .select("region")
        .distinct()
    )
    members = warehouse.read(CELL_MEMBERS).filter(
        col("region").isin([row["region"] for row in regions.collect()])
    )
    return neighbours.find_nearest_by_key(
        probes.join(queries, "id"), members, ["cell"], k, DIMENSIONS
    )
