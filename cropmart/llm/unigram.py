"""A unigram model with additive smoothing, used as a baseline for language-model scores.

Text is tokenized by lowercasing A-Z, splitting on whitespace and appending one end-of-text token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from cropmart.llm.batches import (
    Batches,
    split_batches_by_size,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from cropmart.llm.corpus import text_or_empty
from cropmart.storage.scratch import materialize

SMOOTHING = 0.1
COUNTING_BYTES, LOOK_UP_BYTES = 8 << 20, 3 << 20


def _split_tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. Appending a space yields the end token, an empty string that cannot collide with a word."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each ``token`` and its total count in ``times``. Null ``text`` counts as empty."""

    def count_batch_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", COUNTING_BYTES):
            yield pa.record_batch(
                _split_tokens(batch["text"]).flatten().value_counts().flatten(),
                ["token", "times"],
            )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_batch_tokens, "token string, times bigint"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("times").alias("times")), "tokens"
    )


def _compute_vocabulary_stats(
    token_counts: DataFrame, max_broadcast_tokens: int
) -> tuple[int, int, DataFrame]:
    """Return the total token count, the vocabulary size and up to ``max_broadcast_tokens`` most frequent short tokens.

    All three are derived from a log-scale histogram with eight buckets per doubling, to avoid sorting the vocabulary.
    """
    bucket = when(octet_length("token") <= 64, floor(8 * log2("times"))).otherwise(-1)
    histogram = sorted(
        token_counts.groupBy(bucket).agg(count("*"), F.sum("times")).collect(),
        reverse=True,
    )
    buckets, distinct_counts, total_counts = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    top_buckets = buckets[
        (np.cumsum(distinct_counts) <= max_broadcast_tokens) & (buckets >= 0)
    ]
    return (
        int(total_counts.sum()),
        int(distinct_counts.sum()),
        token_counts.filter(bucket.isin(top_buckets.tolist())),
    )


def score(
    docs: DataFrame, token_counts: DataFrame, max_broadcast_tokens: int = 1 << 18
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (its log10 probability).

    Up to ``max_broadcast_tokens`` of the most frequent short tokens are broadcast and looked up map-side. The rest are
    joined to ``token_counts``, so the vocabulary can be any size and frequent words do not become hot keys.
    """
    total_tokens, vocab_size, frequent_tokens = _compute_vocabulary_stats(
        token_counts, max_broadcast_tokens
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        frequent_tokens.toArrow().combine_chunks()
    )

    def look_up_batch(texts: pa.Array) -> pa.StructArray:
        token_lists = _split_tokens(texts)
        tokens = token_lists.flatten()
        doc_offsets = token_lists.offsets.to_numpy()[:-1]
        indices = (
            pc.index_in(tokens, broadcast_counts.value["token"])
            .fill_null(-1)
            .to_numpy()
        )
        log_counts = np.append(
            np.log10(broadcast_counts.value["times"].to_numpy() + SMOOTHING), 0
        )
        rare_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(np.add.reduceat(indices < 0, doc_offsets)),
            tokens.filter(indices < 0),
        )
        fields = {
            "size": token_lists.value_lengths(),
            "logs": np.add.reduceat(log_counts[indices], doc_offsets),
            "rare": rare_tokens,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @arrow_udf("size int, logs double, rare array<string>")
    def look_up_tokens(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": texts})], "text", LOOK_UP_BYTES
        )
        return pa.concat_arrays([look_up_batch(batch["text"]) for batch in batches])

    passthrough_struct = struct(
        lit(0).alias("text"),
        *(docs[f"`{name}`"] for name in docs.columns if name != "text"),
    )
    docs_with_id = docs.select(
        monotonically_increasing_id().alias("row"),
        passthrough_struct.alias("others"),
        "text",
    )
    lookup_result = look_up_tokens(text_or_empty().cast("binary"))
    partial_scores = materialize(
        docs_with_id.withColumn("found", lookup_result).drop("text"), "looked-up"
    )
    rare_scores = (
        partial_scores.select("row", explode("found.rare").alias("token"))
        .join(token_counts, "token", "left")
        .groupBy("row")
        .agg(
            F.sum(log10(coalesce("times", lit(0)) + SMOOTHING)).alias("rare_logs"),
            count_if(col("times").isNull()).alias("unknown"),
        )
    )
    n_tokens = col("found.size").cast("long")
    log_count_sum = expr("found.logs + coalesce(rare_logs, 0)")
    score_columns = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - coalesce("unknown", lit(0)),
        "train_tokens": lit(total_tokens).cast("long"),
        "base_score": log_count_sum
        - n_tokens * math.log10(total_tokens + SMOOTHING * (vocab_size + 1)),
    }
    passthrough_columns = [
        col("others")[name].alias(name)
        for name in docs.columns
        if name not in ("text", *score_columns)
    ]
    return partial_scores.join(rare_scores, "row", "left").select(
        *passthrough_columns,
        *(column.alias(name) for name, column in score_columns.items()),
    )
