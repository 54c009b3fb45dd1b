"""Exact nearest neighbour search by cosine similarity.

Scores are computed by matrix multiplication within each task, and only each block's top ``k`` per query are emitted.
Both inputs have the columns ``id`` and ``vector``. An invalid vector (null, wrong length, non-finite or all zeros)
has a null similarity to every vector, and nulls rank last.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cropmart.operators.ranking import top_n_per_group

# Maximum queries and items per matrix multiplication, which produces about 160 MB of scores.
QUERY_BLOCK_SIZE = 2_000
ITEM_BLOCK_SIZE = 10_000

_MATCH_SCHEMA = "query_id bigint, item_id bigint, similarity double"
_DOT_PRODUCT_TOLERANCE = 1e-9

# Scores a block of queries against a block of items and returns the candidate matches.
Scorer = Callable[[pa.Table, pa.Table], pa.Table]


def find_nearest(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    dimensions: int,
    query_block_size: int = QUERY_BLOCK_SIZE,
    item_block_size: int = ITEM_BLOCK_SIZE,
) -> DataFrame:
    """Return the ``k`` most similar ``item_id`` values per ``query_id``, with ``similarity`` and ``rank_no``.

    Ties are broken by item id. If the queries fit in one block, they are broadcast and the items are scanned without
    a shuffle. Otherwise both sides are split into blocks and cogrouped.
    """
    return rank_top_k(
        _score_all_blocks(
            queries,
            items,
            partial(_best, k=k, dimensions=dimensions),
            query_block_size,
            item_block_size,
        ),
        k,
    )


def find_nearest_by_key(
    queries: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    k: int,
    dimensions: int,
    query_block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Like ``find_nearest``, but compare each query only to items that share ``keys`` with one of its rows.

    The caller must limit each key to about ``ITEM_BLOCK_SIZE`` items. Keys with many queries are split automatically.
    """
    return rank_top_k(
        _score_keyed_blocks(
            queries,
            items,
            keys,
            partial(_best, k=k, dimensions=dimensions),
            query_block_size,
        ),
        k,
    )


def find_non_negative_matches(
    queries: DataFrame, items: DataFrame, dimensions: int
) -> DataFrame:
    """Return every (``query_id``, ``item_id``) pair with a non-negative ``similarity``."""
    return _score_all_blocks(
        queries,
        items,
        partial(_score_non_negative, dimensions=dimensions),
        QUERY_BLOCK_SIZE,
        ITEM_BLOCK_SIZE,
    )


def _score_all_blocks(
    queries: DataFrame,
    items: DataFrame,
    scorer: Scorer,
    query_block_size: int,
    item_block_size: int,
) -> DataFrame:
    collected_queries = (
        queries.select("id", "vector").limit(query_block_size + 1).toArrow()
    )
    if collected_queries.num_rows > query_block_size:
        num_shards = max(1, math.ceil(items.count() / item_block_size))
        sharded_items = items.withColumn("shard", assign_block(lit(num_shards)))
        replicated_queries = queries.withColumn(
            "shard", explode_blocks(lit(num_shards))
        )
        return _score_keyed_blocks(
            replicated_queries, sharded_items, ["shard"], scorer, query_block_size
        )

    broadcast_queries = items.sparkSession.sparkContext.broadcast(collected_queries)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, item_block_size):
                yield from scorer(
                    broadcast_queries.value,
                    pa.table(batch.slice(start, item_block_size)),
                ).to_batches()

    return items.select("id", "vector").mapInArrow(score_partition, _MATCH_SCHEMA)


def _score_keyed_blocks(
    queries: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    scorer: Scorer,
    query_block_size: int,
) -> DataFrame:
    block_counts = queries.groupBy(*keys).agg(
        ceil(count("*") / query_block_size).alias("blocks")
    )
    group_keys = [*keys, "block"]

    def with_block(df: DataFrame, block: Column) -> DataFrame:
        return (
            df.join(block_counts, list(keys))
            .withColumn("block", block)
            .select(*group_keys, "id", "vector")
        )

    query_df = with_block(queries, assign_block(col("blocks")))
    item_df = with_block(items, explode_blocks(col("blocks")))
    cogrouped = query_df.groupBy(*group_keys).cogroup(item_df.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        lambda query_block, item_block: scorer(query_block, item_block), _MATCH_SCHEMA
    )


def assign_block(num_blocks: Column) -> Column:
    """Hash each row's ``id`` to one of ``num_blocks`` blocks."""
    return pmod(xxhash64("id"), num_blocks).cast("int")


def explode_blocks(num_blocks: Column) -> Column:
    """Replicate each row across all ``num_blocks`` blocks."""
    return explode(sequence(lit(0), num_blocks.cast("int") - 1))


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        matches, ["query_id"], [desc_nulls_last("similarity"), "item_id"], k, "rank_no"
    )


def normalize_vectors(
    vectors: pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and a validity mask. Invalid vectors are replaced with zeros."""
    size_matches = pc.equal(pc.list_value_length(vectors), dimensions).fill_null(False)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[size_matches.to_numpy()] = (
        pc.list_flatten(vectors.filter(size_matches)).to_numpy().reshape(-1, dimensions)
    )
    norms = np.linalg.norm(matrix, axis=1)
    is_valid = np.isfinite(norms) & (norms > 0)
    return (
        np.divide(
            matrix, norms[:, None], out=np.zeros_like(matrix), where=is_valid[:, None]
        ),
        is_valid,
    )


def _score_non_negative(
    queries: pa.Table, items: pa.Table, dimensions: int
) -> pa.Table:
    scores = (
        normalize_vectors(queries["vector"], dimensions)[0]
        @ normalize_vectors(items["vector"], dimensions)[0].T
    )
    query_indices, item_indices = np.nonzero(scores >= 0)
    ids = queries["id"].take(query_indices).cast(pa.int64()), items["id"].take(
        item_indices
    ).cast(pa.int64())
    return pa.table(
        [*ids, scores[query_indices, item_indices]],
        ["query_id", "item_id", "similarity"],
    )


def _best(queries: pa.Table, items: pa.Table, k: int, dimensions: int) -> pa.Table:
    """Return the top ``k`` items in an item block for each query in a query block."""
    k = min(k, items.num_rows)
    item_ids = items["id"].to_numpy()
    top_ids = np.zeros((queries.num_rows, k), dtype=np.int64)
    similarities = np.zeros((queries.num_rows, k))
    if top_ids.size:
        query_vecs, query_valid = normalize_vectors(queries["vector"], dimensions)
        item_vecs, item_valid = normalize_vectors(items["vector"], dimensions)
        for i, approx_scores in enumerate(query_vecs @ item_vecs.T):
            # Rounding error in a matrix product depends on a vector's position in the block. Rescore the candidates
            # individually so that identical vectors always get identical scores and ties are broken by id.
            is_valid = item_valid & query_valid[i]
            approx_scores[~is_valid] = -np.inf
            candidates = np.flatnonzero(
                approx_scores
                >= np.partition(approx_scores, -k)[-k] - _DOT_PRODUCT_TOLERANCE
            )
            scores = np.where(
                is_valid[candidates],
                (item_vecs[candidates] * query_vecs[i]).sum(axis=1),
                -np.inf,
            )
            order = np.lexsort((item_ids[candidates], -scores))[:k]
            top_ids[i], similarities[i] = item_ids[candidates[order]], scores[order]
    return pa.table(
        {
            "query_id": pa.array(queries["id"].to_numpy().repeat(k), pa.int64()),
            "item_id": top_ids.ravel(),
            "similarity": pa.array(
                similarities.ravel(), mask=np.isinf(similarities.ravel())
            ),
        }
    )
