"""Sequential reference implementation of the admission rules, used to verify the distributed versions."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import timedelta

from cropmart.operators.sliding_quota import Quota
from cropmart.traffic.admission import AdmissionRules
from tests.support import timestamp_at


def expected_events(request_log: Iterable[dict]) -> list[dict]:
    """Return deduplicated events sorted by timestamp and ID, each with its client key and a late-arrival flag."""
    events = {}
    for row in request_log:
        forwarded = (row.get("forwarded_for") or "").split(",")[0].strip()
        fallback = "desconhecido" if row.get("peer") is None else row["peer"]
        is_late = row["received_at"] - row["ts"] > timedelta(minutes=10)
        events[row["event_id"]] = {
            **row,
            "client_key": forwarded or fallback,
            "late": is_late,
        }
    return sorted(events.values(), key=lambda event: (event["ts"], event["event_id"]))


def expected_slots_used(
    events: Iterable[dict], key_fn: Callable[[dict], Hashable], quota: Quota
) -> dict[int, int]:
    """Map each event ID to the number of quota slots already in use for its key. Events must be sorted."""
    admitted_by_key = defaultdict(list)
    slots_used = {}
    for event in events:
        admitted_times = admitted_by_key[key_fn(event)]
        slots_used[event["event_id"]] = sum(
            event["ts"] - ts < quota.window for ts in admitted_times[-quota.cap :]
        )
        if slots_used[event["event_id"]] < quota.cap:
            admitted_times.append(event["ts"])
    return slots_used


def expected_outcomes(events: list[dict], rules: AdmissionRules) -> dict[int, str]:
    outcomes = {event["event_id"]: "exempt" for event in events}
    non_exempt = [event for event in events if event["url_path"] != "/healthz"]
    outcomes |= {event["event_id"]: "client_limited" for event in non_exempt}
    usage = expected_slots_used(
        non_exempt,
        lambda event: (event["instance_name"], event["client_key"]),
        rules.per_client,
    )
    within_client_quota = [
        event for event in non_exempt if usage[event["event_id"]] < rules.per_client.cap
    ]
    outcomes |= {event["event_id"]: "unauthorized" for event in within_client_quota}
    authorized = [event for event in within_client_quota if event["authorized"]]
    usage = expected_slots_used(
        authorized, lambda event: event["instance_name"], rules.per_instance
    )
    cap = rules.per_instance.cap
    return outcomes | {
        event_id: "accepted" if used < cap else "instance_limited"
        for event_id, used in usage.items()
    }


def make_random_log(seed: int, size: int, seconds: int) -> list[dict]:
    """Generate a request log with a hot client key, tied and future timestamps, borderline delays and duplicates."""
    rng = random.Random(seed)
    rows = []
    for event_id in rng.sample(range(2**62, 2**62 + size), size):
        offset = rng.randrange(seconds) + rng.choice([0, 0, 0, 0.000001, 0.5])
        rows.append(
            {
                "event_id": event_id,
                "ts": timestamp_at(offset),
                "received_at": timestamp_at(
                    offset
                    + rng.choices(
                        [1, 300, 600, 600.001, 4000, -1800], [88, 4, 3, 2, 2, 1]
                    )[0]
                ),
                "instance_name": rng.choice(["a", "a", "b"]),
                "forwarded_for": rng.choice(
                    [
                        "hot",
                        "hot",
                        "\thot , via",
                        "HOT",
                        "*",
                        "",
                        None,
                        f"c{event_id % 40}",
                    ]
                ),
                "peer": rng.choice(["proxy", "", None]),
                "url_path": rng.choice(
                    ["/mcp"] * 6 + ["/healthz", "/healthz/", f"/probe/{event_id % 7}"]
                ),
                "authorized": rng.choice([True, True, True, False, None]),
            }
        )
    return rows + rng.choices(rows, k=size // 10)
