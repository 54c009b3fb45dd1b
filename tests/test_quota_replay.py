"""Compare quota replay with a brute-force reference on generated traffic split into arbitrary batches and chunks."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropmart.operators import sliding_quota
from cropmart.operators.sliding_quota import (
    CHUNK_FRAMES,
    WARMUP_FRAMES,
    Quota,
    replay_chunks,
    replay_events,
)
from tests.brute_force import expected_slots_used
from tests.support import timestamp_at, frame, to_sorted_tuples

WINDOW = 10

demands = st.dictionaries(st.integers(0, WINDOW - 1), st.integers(1, 4))
SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "key": pa.int64(),
        "frame": pa.int64(),
        "offset": pa.list_(pa.int64()),
        "asked": pa.list_(pa.int32()),
    }
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(demands, min_size=1, max_size=6), max_size=4),
    st.integers(1, 12),
    st.integers(1, 7),
)
def test_replay_chunks_matches_brute_force(frames_by_key, cap, batch_size):
    rows, expected = [], []
    for key, frames in enumerate(frames_by_key):
        admitted = []
        for frame_no, demand in enumerate(frames, start=-8):
            if offsets := sorted(demand):
                rows.append(
                    dict(
                        chunk=-1,
                        key=key,
                        frame=frame_no,
                        offset=offsets,
                        asked=[demand[o] for o in offsets],
                    )
                )
            for offset in offsets:
                ts = frame_no * WINDOW + offset
                slots_used = sum(ts - admitted_ts < WINDOW for admitted_ts in admitted)
                if granted := min(demand[offset], cap - slots_used):
                    admitted += [ts] * granted
                    expected.append((key, frame_no, offset, granted, slots_used))

    batches = pa.Table.from_pylist(rows, SCHEMA).to_batches(batch_size) if rows else []
    replayed = [
        row
        for batch in replay_chunks(iter(batches), ["key"], cap, WINDOW, True)
        for row in batch.to_pylist()
    ]
    actual = [
        (r["key"], r["frame"], g["offset"], g["slots"], g["in_use"])
        for r in replayed
        for g in r["grants"]
    ]
    assert actual == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_multi_day_overload_is_exact_when_replayed_in_daily_chunks(spark, seed):
    rng = random.Random(seed)
    quota = Quota(3, timedelta(seconds=60))
    day_seconds = 86_400
    requests = [
        ("busy", second + rng.randrange(9))
        for second in range(0, 3 * day_seconds + 5_000, 9)
    ]
    # These overloads end just before, at and just after midnight, and are followed by single requests.
    for end in range(day_seconds - 180, day_seconds + 180, 30):
        requests += [
            (f"until {end}", second)
            for second in (
                *range(day_seconds - 7_000, end, 7 + seed),
                end + 50,
                end + 110,
            )
        ]
    events = [
        {"event_id": n, "ts": timestamp_at(second), "key": key}
        for n, (key, second) in enumerate(requests)
    ]
    slots_used = expected_slots_used(
        sorted(events, key=lambda e: (e["ts"], e["event_id"])),
        lambda e: e["key"],
        quota,
    )
    events_df = frame(spark, "event_id bigint, ts timestamp, key string", events)

    decisions = to_sorted_tuples(
        sliding_quota.with_admitted(events_df, ["key"], quota), "event_id", "admitted"
    )
    assert decisions == sorted((n, used < quota.cap) for n, used in slots_used.items())
    admitted = to_sorted_tuples(
        sliding_quota.admitted_events(events_df, ["key"], quota)
    )
    assert admitted == sorted(
        (n, used) for n, used in slots_used.items() if used < quota.cap
    )


def test_chunk_size_is_limited_to_one_day_plus_warmup(spark):
    frames_df = spark.range(-CHUNK_FRAMES, 30 * CHUNK_FRAMES).withColumnRenamed(
        "id", "frame"
    )
    chunk_sizes = dict(
        to_sorted_tuples(
            sliding_quota.assign_chunks(frames_df).groupBy("chunk").count()
        )
    )
    assert sorted(chunk_sizes) == list(range(-1, 31))
    assert max(chunk_sizes.values()) == CHUNK_FRAMES + WARMUP_FRAMES


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(-WINDOW, 3 * WINDOW), st.integers(1, 3)
        ),
        max_size=60,
    ),
    st.integers(1, 6),
    st.integers(1, 40),
)
def test_replay_events_deduplicates_and_matches_brute_force(requests, cap, batch_size):
    rows, expected, admitted = [], [], []
    for event_id, (key, ts, copies) in enumerate(sorted(requests)):
        rows += [dict(event_id=event_id, key=key, ts=ts)] * copies
        slots_used = sum(
            key == admitted_key and ts - admitted_ts < WINDOW
            for admitted_key, admitted_ts in admitted
        )
        admitted += [(key, ts)] * (slots_used < cap)
        expected.append((event_id, slots_used))

    schema = pa.schema(
        {"event_id": pa.int64(), "key": pa.int64(), "ts": pa.timestamp("us", "UTC")}
    )
    batches = pa.Table.from_pylist(rows, schema).to_batches(batch_size)
    replayed = [
        row
        for batch in replay_events(iter(batches), ["key"], cap, WINDOW)
        for row in batch.to_pylist()
    ]
    assert [(row["event_id"], row["slots_used"]) for row in replayed] == expected
