"""Near-duplicate detection using SimHash fingerprints and a Hamming-distance search with pigeonring filtering.

The bits are split into d + 1 segments arranged in a ring. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments differs in at most l * d / (d + 1) bits (Qin and
Xiao, "Pigeonring", 2018). The starting segment therefore matches exactly and serves as the bucket key. Longer chains
prune a bucket's candidate pairs before the full distance is computed.

Oversized buckets are split rather than truncated or compared exhaustively. Their members are re-bucketed on a new
ring, built from the bits in which they differ, until all buckets are small. This handles both large clusters of near
duplicates and corpora so large that a single segment is no longer selective.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from cropmart.llm.batches import Batches, rebatch_by_key
from cropmart.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    union_sets,
    build_star_edges,
)
from cropmart.llm.corpus import DOC_KEY_COLUMNS, doc_key_columns, text_or_empty
from cropmart.llm.selection import select_distinct_documents
from cropmart.operators.joins import join_lookup, repartition_small_scan
from cropmart.storage.scratch import materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash by majority vote over the XXH64 hashes of the ASCII-lowercased word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + offset : start + offset + SHINGLE_BATCH_SIZE]
                for offset in range(width)
            ),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's document key and its SimHash ``fingerprint`` as a signed long."""

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(
        *doc_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        fingerprint_batches,
        texts.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema,
    )


def _assign_buckets(rows: DataFrame, num_segments: int) -> DataFrame:
    """Assign each fingerprint to one bucket per ``ring`` segment, with the ``chain`` of masks that starts there."""
    return rows.selectExpr("*", "posexplode(ring) AS (first, mask)").selectExpr(
        "xxhash64(bucket, first, fingerprint & mask) AS bucket",
        "fingerprint",
        f"slice(concat(ring, ring), first + 1, {num_segments}) AS chain",
    )


def _segment_masks_sql(varying_bits: str, num_segments: int) -> str:
    """Build a SQL expression that splits the bits set in ``varying_bits`` evenly into ``num_segments`` masks."""
    segment_of_bit = f"bit_count({varying_bits} & ~shiftleft(-1L, bit)) * {num_segments} div bit_count({varying_bits})"
    add_bit = f"(mask, bit) -> if({segment_of_bit} = segment, mask | ({varying_bits} & shiftleft(1L, bit)), mask)"
    return f"transform(sequence(0, {num_segments - 1}), segment -> aggregate(sequence(0, 63), 0L, {add_bit}))"


def link_within_buckets(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return the edges of a spanning forest over each bucket's fingerprint pairs within ``max_distance``.

    ``rows`` must contain complete buckets, sorted by bucket. The full set of pairs never leaves the task.
    """
    buckets = rows["bucket"].to_numpy()
    fingerprints = rows["fingerprint"].to_numpy()
    num_segments = max_distance + 1
    chain_masks = np.bitwise_or.accumulate(
        rows["chain"].flatten().to_numpy().reshape(-1, num_segments), axis=1
    ).view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    roots = np.arange(len(rows))
    active = np.arange(len(rows))
    offset = 1
    while (active := active[active + offset < bucket_ends[active]]).size:
        left = active
        diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
            np.uint64
        )
        for length in range(2, num_segments):
            is_candidate = (
                np.bitwise_count(diff_bits & chain_masks[left, length - 1])
                <= length * max_distance // num_segments
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        union_sets(roots, left, left + offset)
        offset += 1
    is_non_root = fingerprints[roots] != fingerprints
    return build_star_edges(fingerprints[is_non_root], fingerprints[roots[is_non_root]])


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 1_024
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    num_segments = max_distance + 1
    initial_ring = fingerprints.sparkSession.sql(
        f"SELECT {_segment_masks_sql('-1L', num_segments)}"
    ).first()[0]
    pending = fingerprints.select("fingerprint").distinct()
    pending = pending.withColumns(
        {"bucket": lit(0).cast("long"), "ring": lit(initial_ring).cast("array<long>")}
    )
    small_bucket_dfs = []
    while True:
        bucketed = materialize(_assign_buckets(pending, num_segments), "buckets")
        # A bucket with fewer varying bits than segments has too few distinct fingerprints to need splitting.
        oversized_buckets = materialize(
            bucketed.groupBy("bucket")
            .agg(
                count("*").alias("size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(
                f"size > {max_bucket_size} AND bit_count(varying) >= {num_segments}"
            )
            .selectExpr(
                "bucket", f"{_segment_masks_sql('varying', num_segments)} AS ring"
            ),
            "crowded",
        )
        if oversized_buckets.isEmpty():
            break
        small_bucket_dfs.append(bucketed.join(oversized_buckets, "bucket", "left_anti"))
        pending = bucketed.drop("chain").join(oversized_buckets, "bucket")

    link_batch = partial(link_within_buckets, max_distance=max_distance)
    sorted_rows = (
        reduce(DataFrame.unionByName, small_bucket_dfs, bucketed)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return sorted_rows.mapInArrow(
        lambda batches: map(link_batch, rebatch_by_key(batches, "bucket")), EDGES_SCHEMA
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key, ``fingerprint`` and ``root`` (the smallest fingerprint in its component)."""
    fingerprints = materialize(
        fingerprint(repartition_small_scan(docs), shingle_words), "fingerprints"
    )
    roots = connected_components(
        link_similar_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``fingerprint``, ``component_id`` (the smallest id in its component) and ``component_size``.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank texts have fingerprint
    zero and are matched like any other. Long texts are not truncated, and a tied SimHash vote gives a 0 bit. Duplicate
    rows are preserved, and rows that share an id are grouped by their own texts. ``component_id`` is null only if all
    ids in the component are null. Other columns are ignored, and empty input gives an empty result.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    components = assignments.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return join_lookup(assignments, components, ["root"]).select(
        "doc_id", "fingerprint", "component_id", "component_size", "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` component: the one with the smallest id, with all columns."""
    min_doc_key = F.min(struct(col("doc_id").isNull(), *DOC_KEY_COLUMNS)).alias("first")
    return select_distinct_documents(
        docs,
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(min_doc_key)
        .select("first.*"),
    )
