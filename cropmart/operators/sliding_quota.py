"""Exact sliding-window rate limiting over an event log.

An event is admitted if its key has fewer than ``cap`` *admitted* events in the preceding window. Each decision depends
on earlier ones, so the rule cannot be expressed as a window function. Events for normal keys are shuffled once, sorted
and evaluated in a single pass. That does not scale to hot keys, which use the following steps to avoid sending all of
a key's events to one task:

1. Count events per key and timestamp, and pack the counts into one row per frame (a tumbling window as long as the
   quota window). The timestamp resolution bounds the row size regardless of traffic volume.
2. Group frames into fixed-size chunks. A task scans one key's chunk in order and grants slots to each timestamp.
3. A frame is uncontended if its demand plus the previous frame's is within the cap: all its events are admitted
   regardless of earlier history. Each chunk starts with a short warm-up that overlaps the previous chunk and almost
   always contains an uncontended frame.
4. Defer only the overloads that span the entire warm-up. These are replayed sequentially by chunk, and the only state
   carried between chunks is the last frame's grants, at most ``cap`` slots.
5. Join each event to its frame's grants. If a timestamp got only some of its requested slots, break ties by id.

Events must have an ``event_id``, a timestamp ``ts`` and non-null keys, and are evaluated in order of ``ts``, then
``event_id``. Rows with the same id are duplicates and count once. The input is read more than once, so it should come
from a materialized table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)

from cropmart.functions.dates import tumbling_window_index, to_micros
from cropmart.operators.busy_keys import transform_by_key_size
from cropmart.operators.merge import union_all
from cropmart.operators.ranking import top_n_per_group
from cropmart.storage.scratch import materialize

CHUNK_FRAMES = 1_440
WARMUP_FRAMES = 60


@dataclass(frozen=True)
class Quota:
    """A limit of ``cap`` admissions within any ``window``. A slot is released after exactly one window."""

    cap: int
    window: timedelta = timedelta(seconds=60)

    def __post_init__(self) -> None:
        if self.cap < 1 or self.window <= timedelta(0):
            raise ValueError(f"a quota needs a positive cap and window, got {self}")


def admitted_events(
    events: DataFrame, keys: Sequence[str], quota: Quota, refused_too: bool = False
) -> DataFrame:
    """Return each admitted ``event_id`` with the ``slots_used`` by its key at arrival time.

    With ``refused_too``, return all events and all their columns. Rejected events have ``slots_used`` equal to the cap.
    """

    def process_hot(df: DataFrame) -> DataFrame:
        deduplicated = materialize(df.distinct(), "events")
        event_grants = _with_grants(deduplicated, keys, quota, calm_too=True)
        admitted = _select_admitted(event_grants.filter("grant.slots > 0"), keys, quota)
        slot_counts = admitted.selectExpr(
            "event_id", "grant.in_use + place - 1 AS slots_used"
        )
        return deduplicated.join(slot_counts, "event_id", "left").fillna(
            quota.cap, "slots_used"
        )

    usage = transform_by_key_size(
        events,
        keys,
        "event_id",
        partial(_with_slots_used, keys=keys, quota=quota),
        process_hot,
    )
    return (
        usage
        if refused_too
        else usage.filter(col("slots_used") < quota.cap).select(
            "event_id", "slots_used"
        )
    )


def with_admitted(events: DataFrame, keys: Sequence[str], quota: Quota) -> DataFrame:
    """Add an ``admitted`` flag to each event. Cheaper than ``admitted_events``: uncontended frames need no grants."""

    def process_normal(df: DataFrame) -> DataFrame:
        return _with_slots_used(df, keys, quota).selectExpr(
            *df.columns, f"slots_used < {quota.cap} AS admitted"
        )

    def process_hot(df: DataFrame) -> DataFrame:
        event_grants = _with_grants(
            materialize(df.distinct(), "events"), keys, quota, calm_too=False
        )
        admitted_ties = _select_admitted(
            event_grants.filter("grant.slots < grant.asked"), keys, quota
        )
        cutoffs = admitted_ties.groupBy(*keys, "ts").agg(
            F.max("event_id").alias("last_winner")
        )
        admitted = "lucky IS NULL OR (grant IS NOT NULL AND event_id <= coalesce(last_winner, event_id)) AS admitted"
        return event_grants.join(
            materialize(cutoffs, "ties"), [*keys, "ts"], "left"
        ).selectExpr(*df.columns, admitted)

    return transform_by_key_size(events, keys, "event_id", process_normal, process_hot)


def _with_slots_used(events: DataFrame, keys: Sequence[str], quota: Quota) -> DataFrame:
    """Deduplicate events and add ``slots_used``. The input must already be partitioned by key."""
    # Sorting by hash first avoids most comparisons between keys with a common prefix.
    hashed = events.withColumn("_hash", xxhash64(*keys))
    sorted_df = hashed.sortWithinPartitions("_hash", *keys, "ts", "event_id").drop(
        "_hash"
    )
    schema = events.withColumn("slots_used", lit(0)).schema.toNullable()
    return sorted_df.mapInArrow(
        partial(
            replay_events, keys=keys, cap=quota.cap, window=to_micros(quota.window)
        ),
        schema,
    )


def replay_events(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], cap: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Compute slot usage for a sorted partition, carrying only the held slots and last row between batches."""
    held_slots = np.empty(0, dtype=np.int64)
    last_row = None
    for batch in filter(len, batches):
        lagged = pa.concat_batches([(last_row or batch)[:1], batch[:-1]])
        is_first = batch["event_id"].to_numpy() != lagged["event_id"].to_numpy()
        is_first[0] |= last_row is None

        # Map all keys onto one timeline, a window apart. Held slots are requested again and always fit within the cap.
        elapsed = pc.subtract(batch["ts"], lagged["ts"]).cast(pa.int64()).to_numpy()
        gaps = np.where(
            _columns_equal(lagged, batch, keys), np.minimum(elapsed, window), window
        )
        times = np.concatenate([held_slots, gaps.cumsum()])
        requested = np.concatenate([np.ones_like(held_slots), is_first])
        bounds = np.concatenate(
            [[0], np.flatnonzero(np.diff(times // window)) + 1, [len(times)]]
        )
        over_cap_indices = np.flatnonzero(times[cap:] - times[:-cap] < window) + cap
        contended_frames = np.unique(
            bounds.searchsorted(over_cap_indices, side="right") - 1
        )
        granted = _allocate_slots(
            times, requested, bounds, contended_frames, held_slots[:0], cap, window
        )

        slots = times[granted > 0]
        in_use = (
            granted.cumsum()
            - granted
            - slots.searchsorted(times - window, side="right")
        )
        yield batch.append_column(
            "slots_used", pa.array(in_use[len(held_slots) :], pa.int32())
        ).filter(is_first)
        held_slots = slots[slots > times[-1] - window] - times[-1]
        last_row = batch.slice(len(batch) - 1)


def _select_admitted(
    event_grants: DataFrame, keys: Sequence[str], quota: Quota
) -> DataFrame:
    candidates = event_grants.select(*keys, "ts", "event_id", "grant")
    return top_n_per_group(
        candidates, [*keys, "ts"], ["event_id"], quota.cap, "place"
    ).filter("place <= grant.slots")


def _with_grants(
    events: DataFrame, keys: Sequence[str], quota: Quota, calm_too: bool
) -> DataFrame:
    """Add ``lucky`` (the frame's offsets that were granted slots) and the ``grant`` for the event's offset, if any."""
    offset = pmod(unix_micros("ts"), lit(to_micros(quota.window)))
    framed_events = events.withColumns(
        {"frame": tumbling_window_index(col("ts"), quota.window), "offset": offset}
    )
    grants = replay(aggregate_frames(framed_events, keys, quota), keys, quota, calm_too)
    joined = framed_events.join(
        grants.withColumn("lucky", col("grants.offset")), [*keys, "frame"], "left"
    )
    return joined.withColumn(
        "grant", expr("get(grants, int(array_position(lucky, offset)) - 1)")
    )


def aggregate_frames(df: DataFrame, keys: Sequence[str], quota: Quota) -> DataFrame:
    """Aggregate to one row per key and ``frame``, with the request count (``asked``) at each ``offset``.

    Counts are clamped to ``cap + 1``, which is enough to show that the cap was exceeded.
    """
    counts = df.groupBy(*keys, "frame", "offset").agg(
        expr(f"int(least(count(*), {quota.cap + 1})) AS asked")
    )
    # Encode each (offset, count) pair as an integer, which is much cheaper to collect and sort than a struct.
    base = quota.cap + 2
    packed = counts.groupBy(*keys, "frame").agg(
        expr(f"sort_array(collect_list(offset * {base} + asked)) AS ticks")
    )
    return packed.selectExpr(
        *keys,
        "frame",
        f"transform(ticks, tick -> tick div {base}) AS offset",
        f"transform(ticks, tick -> int(tick % {base})) AS asked",
    )


def assign_chunks(frames: DataFrame) -> DataFrame:
    """Assign each frame to a ``chunk``, replicating it into the next chunk if it falls in that chunk's warm-up."""
    first_chunk, last_chunk = (
        floor((col("frame") + lookahead) / CHUNK_FRAMES)
        for lookahead in (0, WARMUP_FRAMES)
    )
    return frames.select(explode(sequence(first_chunk, last_chunk)).alias("chunk"), "*")


def replay(
    frames: DataFrame, keys: Sequence[str], quota: Quota, calm_too: bool
) -> DataFrame:
    """Compute ``grants`` for every frame with a rejection, or for all frames if ``calm_too`` is set."""

    def run_pass(chunks: DataFrame) -> DataFrame:
        grants = lit(None).cast(
            "array<struct<offset: bigint, asked: int, slots: int, in_use: int>>"
        )
        schema = chunks.withColumn("grants", grants).schema.toNullable()
        replay_fn = partial(
            replay_chunks,
            keys=keys,
            cap=quota.cap,
            window=to_micros(quota.window),
            calm_too=calm_too,
        )
        sorted_df = chunks.repartition("chunk", *keys).sortWithinPartitions(
            "chunk", *keys, "frame"
        )
        return materialize(sorted_df.mapInArrow(replay_fn, schema), "grants")

    passes = [run_pass(assign_chunks(frames))]
    deferred = passes[0].filter("grants IS NULL").drop("grants")
    # Collects only one row per chunk, regardless of how many keys are overloaded in it.
    for chunk in sorted(
        row["chunk"] for row in deferred.select("chunk").distinct().collect()
    ):
        chunk_frames = deferred.filter(col("chunk") == chunk)
        last_frames = union_all(passes[:1] + passes[1:][-1:]).filter(
            f"frame = {chunk * CHUNK_FRAMES - 1}"
        )
        # Restore state by requesting the held slots again. They fit within the cap, so all are granted.
        held_slots = last_frames.filter("size(grants) > 0").selectExpr(
            "chunk + 1 AS chunk",
            *keys,
            "frame",
            "grants.offset",
            "grants.slots AS asked",
        )
        passes.append(run_pass(chunk_frames.union(held_slots)))
    return (
        union_all(passes).filter("grants IS NOT NULL").select(*keys, "frame", "grants")
    )


def replay_chunks(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    cap: int,
    window: int,
    calm_too: bool,
) -> Iterator[pa.RecordBatch]:
    """Allocate slots over a partition's sorted frames. Deferred frames keep their requests and have null grants."""
    held_slots = np.empty(0, dtype=np.int64)
    last_row = None
    prev_demand = 0
    prev_unresolved = False
    for batch in filter(len, batches):
        offsets = batch["offset"].flatten().to_numpy()
        requested = batch["asked"].flatten().to_numpy()
        sizes = batch["offset"].value_lengths().to_numpy()
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        demand = np.add.reduceat(requested.astype(np.int64), bounds[:-1])
        is_consecutive = _is_next_frame(last_row, batch, keys)
        depends_on_prev = is_consecutive & (
            demand + np.concatenate([[prev_demand], demand[:-1]]) > cap
        )

        # Map all frames onto one timeline, with the previous batch's last frame at zero and an empty frame at each gap.
        times = np.cumsum(2 - is_consecutive).repeat(sizes) * window + offsets
        granted = _allocate_slots(
            times,
            requested,
            bounds,
            np.flatnonzero(depends_on_prev | (demand > cap)),
            held_slots,
            cap,
            window,
        )
        slots = np.concatenate([held_slots, times.repeat(granted)])
        in_use = (
            slots.searchsorted(times) - slots.searchsorted(times - window, side="right")
        ).astype(np.int32)

        # An overload at the start of the warm-up may have begun earlier. It also affects the next frame's slot usage.
        position = batch["frame"].to_numpy() - batch["chunk"].to_numpy() * CHUNK_FRAMES
        unresolved = np.concatenate(
            [[prev_unresolved], position[~depends_on_prev] == -WARMUP_FRAMES]
        )[np.cumsum(~depends_on_prev)]
        is_deferred = unresolved | (
            calm_too
            & is_consecutive
            & np.concatenate([[prev_unresolved], unresolved[:-1]])
        )
        has_rejections = np.add.reduceat(granted.astype(np.int64), bounds[:-1]) < demand

        grant_fields = {
            "offset": offsets,
            "asked": requested,
            "slots": granted,
            "in_use": in_use,
        }
        result = {
            **{name: batch[name] for name in ("chunk", *keys, "frame")},
            **{
                name: pc.if_else(is_deferred, batch[name], None)
                for name in ("offset", "asked")
            },
            "grants": _pack_grants(grant_fields, bounds, is_deferred),
        }
        should_emit = (
            calm_too | has_rejections | is_deferred | (position == CHUNK_FRAMES - 1)
        )
        yield pa.record_batch(result).filter((position >= 0) & should_emit)
        held_slots = offsets[bounds[-2] :].repeat(granted[bounds[-2] :])
        last_row = batch.slice(len(batch) - 1)
        prev_demand = demand[-1]
        prev_unresolved = unresolved[-1]


def _pack_grants(
    grant_fields: dict[str, np.ndarray], bounds: np.ndarray, is_deferred: np.ndarray
) -> pa.ListArray:
    """Build each frame's list of grants, omitting offsets with no slots. Deferred frames get null."""
    has_slots = grant_fields["slots"] > 0
    grants = pa.StructArray.from_arrays(
        [values[has_slots] for values in grant_fields.values()], list(grant_fields)
    )
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(has_slots)])[bounds],
        grants,
        mask=pa.array(is_deferred),
    )


def _is_next_frame(
    last_row: pa.RecordBatch | None, batch: pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return a mask of rows whose frame immediately follows the previous row's, within the same chunk and key."""
    columns = ["frame", "chunk", *keys]
    lagged = pa.concat_batches(
        [(last_row or batch).select(columns)[:1], batch.select(columns)[:-1]]
    )
    return _columns_equal(lagged, batch, columns[1:]) & (
        lagged["frame"].to_numpy() + 1 == batch["frame"].to_numpy()
    )


def _columns_equal(
    left: pa.RecordBatch, right: pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    return np.all(
        [
            pc.equal(left[name], right[name]).to_numpy(zero_copy_only=False)
            for name in columns
        ],
        axis=0,
    )


def _allocate_slots(
    times: np.ndarray,
    requested: np.ndarray,
    bounds: np.ndarray,
    contended_frames: np.ndarray,
    held_slots: np.ndarray,
    cap: int,
    window: int,
) -> np.ndarray:
    """Return the number of slots granted at each of ``times``. ``bounds`` holds the frame boundary indices."""
    granted = requested.copy()
    for i in contended_frames:
        frame = slice(bounds[i], bounds[i + 1])
        if i:
            prev_frame = slice(bounds[i - 1], bounds[i])
            held_slots = times[prev_frame].repeat(granted[prev_frame])
        # A slot is released at most once per frame, so cumulative rejections equal the running maximum of the shortfall
        # between cumulative demand and the slots that the previous frame left unused or has since released.
        available = (
            cap
            - len(held_slots)
            + held_slots.searchsorted(times[frame] - window, side="right")
        )
        rejected = np.maximum.accumulate(
            np.maximum(requested[frame].cumsum() - available, 0)
        )
        granted[frame] -= np.diff(rejected, prepend=0)
    return granted
