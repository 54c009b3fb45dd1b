"""A byte-level language model based on online logistic context mixing (Mahoney, 2005).

Each bit of a text is predicted by several predictors, each using exact counts conditioned on the last few bytes and
the preceding bits of the current byte. A mixer sums their log-odds using weights selected by a *gate*: the bit position
and the number of high-confidence contexts. An adaptive probability map (APM) then calibrates the mixed prediction
using the errors of similar past predictions.

Training counts the bits of all texts and pretrains the mixer on them. Scoring encodes each text online from that
state: a block of bytes is predicted, and then the text's own copy of the weights and the APM is updated. Predictions
never use later bits, and no text affects another's score.

The counts are a materialized table that grows with the corpus. Counts for the most frequent contexts are broadcast,
and the rest are joined to the texts that need them, so scores do not depend on the broadcast size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)

from cropmart.llm.batches import (
    PARTIAL_SUMS_SCHEMA,
    Batches,
    reduce_partial_sums,
    split_batches_by_size,
    limit_arrow_batch_size,
    lengths_to_offsets,
    to_partial_sums_batch,
)
from cropmart.llm.corpus import text_or_empty
from cropmart.operators.joins import join_lookup
from cropmart.storage.scratch import materialize

# A byte that never occurs in UTF-8. It terminates every text and pads the context before the first byte.
END_MARKER = b"\xff"
PADDING_BYTES = 7

PSEUDO_COUNT = 0.4
MIN_CONFIDENT_COUNT = 32
MAX_LOG_ODDS = 15
BLOCK_BYTES = 128
MIXER_RATE = 0.002
MAP_RATE = 0.005
MAX_STEP = 0.05
PRIOR_PRECISION = 50.0

# Batch sizes that bound memory usage. Only the first two affect the result.
GRAMS_PER_SHARD = 100_000
GRAMS_PER_STEP = 512
GRAMS_AT_ONCE = 2_048
COUNTING_BYTES = 4 << 20
CODING_BYTES = 2 << 20
STRETCH_BYTES = 1 << 18
LANES = 24


@dataclass(frozen=True)
class Contexts:
    """The predictors' context lengths in bytes.

    A *gram* is an integer with a byte in the high bits and its longest context in the low bits. A *context* stores all
    of its bytes below a sentinel bit that encodes its length, so contexts never collide. A *pair* has a context in the
    high bits and the byte that follows it in the low bits.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4)

    def __post_init__(self) -> None:
        if not 0 <= min(self.orders) <= max(self.orders) < PADDING_BYTES:
            raise ValueError(f"orders must lie between 0 and {PADDING_BYTES - 1}")

    def grams(self, data: bytes) -> np.ndarray:
        """Return the gram for every byte after the first ``PADDING_BYTES``."""
        windows = np.ndarray(len(data) - PADDING_BYTES, "<u8", data, strides=(1,))
        return (windows >> 8 * (PADDING_BYTES - max(self.orders))).view(np.int64)

    def pairs(self, grams: np.ndarray) -> np.ndarray:
        """Return the pairs, indexed by gram and order."""
        max_order = max(self.orders)
        contexts = np.stack(
            [
                grams >> 8 * (max_order - k) & (1 << 8 * k) - 1 | 1 << 8 * k
                for k in self.orders
            ],
            axis=1,
        )
        return contexts << 8 | (grams >> 8 * max_order)[:, None]

    def each_pair(self) -> Column:
        """Explode the ``gram`` column into one row per ``pair``."""
        max_order = max(self.orders)
        contexts = (
            f"shiftright(gram, {8 * (max_order - k)}) & {256**k - 1}L | {256**k}L"
            for k in set(self.orders)
        )
        pairs = (
            expr(f"shiftleft({context}, 8) | shiftright(gram, {8 * max_order})")
            for context in contexts
        )
        return explode(array(*pairs)).alias("pair")


class ContextCounts:
    """Complete pair counts for a subset of contexts, built from Arrow arrays and deduplicated by pair."""

    def __init__(self, pairs: pa.Array, counts: pa.Array) -> None:
        distinct, first_indices = np.unique(pairs.to_numpy(), return_index=True)
        # Append a sentinel larger than any pair so that every search stays in bounds.
        self.pairs = np.append(distinct, 1 << 62)
        self.before = lengths_to_offsets(np.append(counts.to_numpy()[first_indices], 0))

    def lacks(self, contexts: np.ndarray) -> np.ndarray:
        return self.pairs[self.pairs.searchsorted(contexts << 8)] >> 8 != contexts

    def sightings(self, pairs: np.ndarray) -> np.ndarray:
        """Count how often each pair's context was followed by the first 0, 1, ... 8 bits of its byte."""
        widths = 256 >> np.arange(9)
        starts = pairs[..., None] & -widths
        return (
            self.before[self.pairs.searchsorted(starts + widths)]
            - self.before[self.pairs.searchsorted(starts)]
        )

    @cached_property
    def _predictions(self) -> tuple[np.ndarray, np.ndarray]:
        logits = np.empty((len(self.pairs), 8), np.float32)
        confident = np.empty(len(self.pairs), bool)
        for batch_slice in _gram_batch_slices(len(self.pairs)):
            logits[batch_slice], confident[batch_slice] = _log_odds(
                self.sightings(self.pairs[batch_slice])
            )
        return logits, confident

    def predict(
        self, pairs: np.ndarray, rare_counts: ContextCounts | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``_log_odds`` for arbitrary pairs, falling back to ``rare_counts`` for missing contexts."""
        indices = self.pairs.searchsorted(pairs)
        logits, confident = (
            cached.take(indices, axis=0) for cached in self._predictions
        )
        unseen = self.pairs[indices] != pairs
        if rare_counts is not None:
            use_fallback = unseen.copy()
            use_fallback[unseen] = self.lacks(pairs[unseen] >> 8)
            logits[use_fallback], confident[use_fallback] = _log_odds(
                rare_counts.sightings(pairs[use_fallback])
            )
            unseen &= ~use_fallback
        logits[unseen], confident[unseen] = _log_odds(self.sightings(pairs[unseen]))
        return logits, confident


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained context mixing model.

    ``counts`` is the broadcast ``ContextCounts`` of the most frequent contexts, and ``rare`` holds the remaining
    counts, if any. The mixer ``weights`` are indexed by gate, order and bit.
    """

    contexts: Contexts
    counts: Broadcast
    weights: np.ndarray
    rare: DataFrame | None = None


def _gram_batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + GRAMS_AT_ONCE) for start in range(0, count, GRAMS_AT_ONCE)
    )


def _log_odds(prefix_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds of the observed bits, and whether each context's count reaches ``MIN_CONFIDENT_COUNT``."""
    matches = prefix_counts[..., 1:].astype(np.float32)
    mismatches = (-np.diff(prefix_counts)).astype(np.float32)
    return (
        np.log((matches + PSEUDO_COUNT) / (mismatches + PSEUDO_COUNT)),
        prefix_counts[..., 0] >= MIN_CONFIDENT_COUNT,
    )


def _compute_gates(confident: np.ndarray) -> np.ndarray:
    """One-hot encode the number of high-confidence contexts for each gram."""
    return np.eye(confident.shape[1] + 1, dtype=np.float32)[confident.sum(axis=1)]


def _count_grams(docs: DataFrame, contexts: Contexts) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", COUNTING_BYTES):
            grams = pa.chunked_array(
                contexts.grams(END_MARKER * PADDING_BYTES + text + END_MARKER)
                for text in batch["text"].to_pylist()
            )
            yield pa.record_batch(grams.value_counts().flatten(), ["gram", "times"])

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    return (
        texts.mapInArrow(count_partition, "gram bigint, times bigint")
        .groupBy("gram")
        .agg(F.sum("times").alias("times"))
    )


def _count_pairs(grams: DataFrame, contexts: Contexts) -> DataFrame:
    """Return one row per ``context``, with its ``total`` and the ``counts`` of its pairs (at most 256)."""
    pairs = (
        grams.select(contexts.each_pair(), "times")
        .groupBy("pair")
        .agg(F.sum("times").alias("times"))
    )
    return pairs.groupBy(shiftright("pair", 8).alias("context")).agg(
        F.sum("times").alias("total"),
        collect_list(struct("pair", "times")).alias("counts"),
    )


def _split_counts_by_frequency(
    counts: DataFrame, frequent: int
) -> tuple[ContextCounts, DataFrame | None]:
    """Return the counts of the most frequent contexts (at most ``frequent`` pairs) and the remaining rows, if any."""
    bucket = floor(8 * log2("total"))
    histogram = sorted(
        counts.groupBy(bucket).agg(F.sum(size("counts"))).collect(), reverse=True
    )
    buckets, bucket_sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    is_frequent = bucket.isin(buckets[np.cumsum(bucket_sizes) <= frequent].tolist())
    frequent_counts = counts.filter(is_frequent).select(inline("counts")).toArrow()
    return ContextCounts(*frequent_counts.columns), (
        counts.filter(~is_frequent) if bucket_sizes.sum() > frequent else None
    )


def _pretrain_mixer(
    grams: DataFrame, contexts: Contexts, counts: Broadcast, rare: DataFrame | None
) -> np.ndarray:
    """Fit initial weights with one online Newton pass per shard of grams, then take their precision-weighted mean.

    Each gram is predicted from leave-one-out counts to mimic unseen text. Shard assignment and ordering are
    hash-based, so the weights do not depend on how the corpus is partitioned.
    """
    n_inputs = len(contexts.orders)
    prior_precision = np.tile(
        PRIOR_PRECISION * np.eye(n_inputs), (n_inputs + 1, 8, 1, 1)
    )
    uniform_weights = np.full((n_inputs + 1, 8, n_inputs, 1), 1 / n_inputs)

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = uniform_weights.copy()
        precision = prior_precision.copy()
        rare_counts = ContextCounts(
            *shard.select(["pair", "times"]).drop_null().columns
        )
        sorted_grams = (
            shard.select(["gram", "times", "draw"]).drop_null().sort_by("draw")
        )
        for batch in sorted_grams.combine_chunks().to_batches(GRAMS_PER_STEP):
            pairs = contexts.pairs(batch["gram"].to_numpy())
            logits, confident = _log_odds(
                counts.value.sightings(pairs) + rare_counts.sightings(pairs) - 1
            )
            gates = _compute_gates(confident)
            for gate in np.flatnonzero(gates.any(axis=0)):
                mask = gates[:, gate] > 0
                features = logits[mask].transpose(2, 0, 1)
                gram_counts = batch["times"].to_numpy()[mask, None]
                error = 1 / (
                    1
                    + np.exp(
                        np.clip(features @ weights[gate], -MAX_LOG_ODDS, MAX_LOG_ODDS)
                    )
                )
                precision[gate] += features.mT @ (
                    features * (gram_counts * error * (1 - error))
                )
                step = np.linalg.solve(
                    precision[gate], features.mT @ (gram_counts * error)
                )
                weights[gate] += step / np.maximum(
                    np.abs(step).max(axis=1, keepdims=True) / (4 * MAX_STEP), 1
                )
        return pa.table(
            to_partial_sums_batch(
                np.concatenate([precision, precision @ weights], axis=-1)
            )
        )

    n_shards = math.ceil(grams.count() / GRAMS_PER_SHARD) or 1
    sharded = grams.withColumn("draw", xxhash64("gram")).withColumn(
        "shard", pmod("draw", lit(n_shards))
    )
    training_df = sharded.withColumn("pair", lit(None).cast("long"))
    if rare is not None:
        shard_contexts = sharded.select("shard", contexts.each_pair()).select(
            "shard", shiftright("pair", 8).alias("context")
        )
        joined = (
            shard_contexts.distinct()
            .join(rare, "context")
            .select("shard", inline("counts"))
        )
        training_df = training_df.unionByName(joined, allowMissingColumns=True)
    sums = reduce_partial_sums(
        training_df.groupBy("shard").applyInArrow(fit_shard, PARTIAL_SUMS_SCHEMA),
        (n_inputs + 1, 8, n_inputs, n_inputs + 1),
    )
    merged = np.linalg.solve(
        prior_precision + sums[..., :-1],
        prior_precision @ uniform_weights + sums[..., -1:],
    )
    return merged[..., 0].mT.astype(np.float32)


def train(
    docs: DataFrame, contexts: Contexts = Contexts(), frequent: int = 1 << 20
) -> ContextMixingModel:
    """Train a model on every byte of ``text``. Null texts are treated as empty, and rows are not deduplicated.

    The counts of up to ``frequent`` pairs are broadcast, which affects speed and memory but not scores.
    A model trained on an empty corpus predicts uniformly, at 8 bits per byte.
    """
    limit_arrow_batch_size(docs.sparkSession)
    grams = materialize(_count_grams(docs, contexts), "grams")
    frequent_counts, rare = _split_counts_by_frequency(
        materialize(_count_pairs(grams, contexts), "contexts"), frequent
    )
    counts = docs.sparkSession.sparkContext.broadcast(frequent_counts)
    return ContextMixingModel(
        contexts, counts, _pretrain_mixer(grams, contexts, counts, rare), rare
    )


def _score_block_and_update(
    logits: np.ndarray, gates: np.ndarray, weights: np.ndarray, apms: np.ndarray
) -> np.ndarray:
    """Return the per-byte loss in nats for one block of each text, and update ``weights`` and ``apms`` in place.

    ``logits`` are the log-odds of the observed bits. Each APM is kept antisymmetric, so the probabilities of a bit's
    two values still sum to one.
    """
    n_lanes, n_buckets = apms.shape
    sum_matrix = np.tile(np.eye(8, dtype=np.float32), (logits.shape[-1] // 8, 1))
    mixed = np.clip(
        (gates @ weights * logits) @ sum_matrix, -MAX_LOG_ODDS, MAX_LOG_ODDS
    )
    bucket = (
        np.rint(mixed).astype(np.intp)
        + (MAX_LOG_ODDS + n_buckets * np.arange(n_lanes))[:, None, None]
    )
    inverse_odds = np.exp(-mixed - apms.take(bucket))
    error = inverse_odds / (1 + inverse_odds)

    weights += np.clip(
        MIXER_RATE * (gates.mT @ (error @ sum_matrix.T * logits)), -MAX_STEP, MAX_STEP
    )
    gradient = np.bincount(bucket.ravel(), error.ravel(), apms.size).reshape(apms.shape)
    apms += np.clip(MAP_RATE * (gradient - gradient[:, ::-1]), -MAX_STEP, MAX_STEP)
    return np.log1p(inverse_odds) @ np.ones(8, np.float32)


def _predict_distinct_grams(
    grams: np.ndarray,
    contexts: Contexts,
    counts: ContextCounts,
    rare_counts: ContextCounts | None,
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode ``grams`` and return their indices, plus the log-odds and gates of each distinct gram."""
    encoded = pa.array(grams).dictionary_encode()
    n_inputs = len(contexts.orders)
    distinct = encoded.dictionary.to_numpy()
    logits = np.empty((len(distinct), n_inputs, 8), np.float32)
    gates = np.empty((len(distinct), n_inputs + 1), np.float32)
    # Sort lookups by context for better CPU cache locality.
    sort_order = np.argsort(distinct & 256 ** max(contexts.orders) - 1)
    for indices in (
        sort_order[batch_slice] for batch_slice in _gram_batch_slices(len(distinct))
    ):
        logits[indices], confident = counts.predict(
            contexts.pairs(distinct[indices]), rare_counts
        )
        gates[indices] = _compute_gates(confident)
    return encoded.indices.to_numpy(), logits.reshape(len(distinct), -1), gates


def compute_code_lengths(
    texts: list[bytes],
    contexts: Contexts,
    counts: ContextCounts,
    initial_weights: np.ndarray,
    rare_counts: ContextCounts | None = None,
) -> np.ndarray:
    """Return the code length in bits of each text, including its end marker.

    Texts of similar length are scored together, and predictions are computed once per distinct gram. Long texts are
    processed in chunks, with their weights and APM carried over between chunks.
    """
    sort_order = np.argsort([-len(text) for text in texts], kind="stable")
    padded = [
        END_MARKER * PADDING_BYTES + texts[index] + END_MARKER for index in sort_order
    ]
    weights = np.tile(
        initial_weights.reshape(len(initial_weights), -1), (len(texts), 1, 1)
    )
    apms = np.zeros((len(texts), 2 * MAX_LOG_ODDS + 1), np.float32)
    nats = np.zeros(len(texts))
    for offset in range(0, len(padded[0]) - PADDING_BYTES, STRETCH_BYTES):
        chunks = [
            text[offset : offset + PADDING_BYTES + STRETCH_BYTES]
            for text in padded
            if len(text) - PADDING_BYTES > offset
        ]
        lengths = np.array([len(chunk) - PADDING_BYTES for chunk in chunks])
        starts = lengths_to_offsets(lengths + PADDING_BYTES)
        gram_indices, logits, gates = _predict_distinct_grams(
            contexts.grams(b"".join(chunks)), contexts, counts, rare_counts
        )
        for first_lane in range(0, len(chunks), LANES):
            for block_start in range(0, lengths[first_lane], BLOCK_BYTES):
                active = slice(
                    first_lane,
                    first_lane
                    + np.count_nonzero(
                        lengths[first_lane : first_lane + LANES] > block_start
                    ),
                )
                positions = block_start + np.arange(BLOCK_BYTES)
                # A text's last block overruns into the next text. The overrun is excluded from the loss,
                # and the state it updates is never used again.
                block = gram_indices.take(starts[active, None] + positions, mode="clip")
                losses = _score_block_and_update(
                    logits.take(block, axis=0),
                    gates.take(block, axis=0),
                    weights[active],
                    apms[active],
                )
                nats[active] += losses.sum(
                    axis=1, where=positions < lengths[active, None], dtype=np.float64
                )
    return nats[np.argsort(sort_order)] / math.log(2)


def _find_missing_contexts(
    texts: list[bytes], contexts: Contexts, counts: ContextCounts
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text indices and their contexts that are missing from ``counts``, in chunks that may contain duplicates."""
    starts = lengths_to_offsets([PADDING_BYTES + len(text) + 1 for text in texts])
    grams = contexts.grams(
        b"".join(END_MARKER * PADDING_BYTES + text + END_MARKER for text in texts)
    )
    for offset in range(0, len(grams), CODING_BYTES):
        encoded = pa.array(
            grams[offset : offset + CODING_BYTES] & 256 ** max(contexts.orders) - 1
        ).dictionary_encode()
        distinct = contexts.pairs(encoded.dictionary.to_numpy()) >> 8
        indices = encoded.indices.to_numpy()
        is_missing = counts.lacks(distinct)
        positions = np.flatnonzero(is_missing.any(axis=1)[indices])
        text_indices = starts.searchsorted(offset + positions, side="right") - 1
        in_bounds = offset + positions < starts[text_indices + 1] - PADDING_BYTES
        row_indices, order_indices = np.nonzero(
            is_missing[indices[positions]] & in_bounds[:, None]
        )
        yield text_indices[row_indices], distinct[
            indices[positions[row_indices]], order_indices
        ]


def _fetch_rare_counts(texts: DataFrame, model: ContextMixingModel) -> DataFrame:
    """For each ``key``, collect the non-broadcast counts of the contexts in its ``text`` into a ``fetched`` column."""
    contexts, counts = model.contexts, model.counts

    def emit_lookup_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", CODING_BYTES):
            for text_indices, missing in _find_missing_contexts(
                batch["text"].to_pylist(), contexts, counts.value
            ):
                lookup_keys = pa.table(
                    {"key": batch["key"].take(text_indices), "context": missing}
                )
                yield from lookup_keys.group_by(
                    ["key", "context"], use_threads=False
                ).aggregate([]).to_batches()

    matched = texts.mapInArrow(emit_lookup_keys, "key bigint, context bigint").join(
        model.rare, "context"
    )
    return matched.groupBy("key").agg(flatten(collect_set("counts")).alias("fetched"))


def _total_bits(model: ContextMixingModel, *columns: Column | str) -> Column:
    """Return a column with the code length in bits of each text, including its end marker.

    ``columns`` are the text as bytes, followed by its rare counts if the model has any.
    """
    contexts = model.contexts
    counts = model.counts
    weights = model.weights

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        rare_counts = (
            ContextCounts(*batch["fetched"].flatten().flatten())
            if batch.num_columns > 1
            else None
        )
        return compute_code_lengths(
            batch["text"].to_pylist(), contexts, counts.value, weights, rare_counts
        )

    @arrow_udf("double")
    def compute_bits(*arrays: pa.Array) -> pa.Array:
        input_batch = pa.record_batch(list(arrays), ["text", "fetched"][: len(arrays)])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *map(
                        score_batch,
                        split_batches_by_size([input_batch], "text", CODING_BYTES),
                    ),
                ]
            )
        )

    return compute_bits(*columns)


def score(docs: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Add ``score``, the log10 probability of ``text``, and ``bits_per_byte``, which counts the end marker as a byte.

    Existing columns with those names are overwritten, and all others are preserved. Every row is scored independently,
    including long texts and duplicates.
    """
    text = text_or_empty().cast("binary")
    join_key = xxhash64(text).alias("key")
    keyed_docs = docs.select(struct("*").alias("row"), join_key)
    if model.rare is None:
        bits = _total_bits(model, text)
    else:
        # Hash collisions are harmless: colliding texts only receive extra counts, which do not change predictions.
        rare_counts = _fetch_rare_counts(
            docs.select(join_key, text.alias("text")), model
        )
        keyed_docs = join_lookup(keyed_docs, rare_counts, ["key"], "left")
        bits = _total_bits(model, text, "fetched")
    scored = keyed_docs.withColumn("text", col("row.text")).withColumn("bits", bits)
    metrics = {
        "score": -col("bits") * math.log10(2),
        "bits_per_byte": col("bits") / (octet_length(text) + 1),
    }
    columns = {name: col("row")[name] for name in docs.columns} | metrics
    return scored.select(*(value.alias(name) for name, value in columns.items()))
