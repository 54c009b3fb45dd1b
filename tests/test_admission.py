from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from cropmart.operators.sliding_quota import Quota, admitted_events, with_admitted
from cropmart.plans import service
from cropmart.session import overridden
from cropmart.tables import REQUEST_LOG
from cropmart.traffic.admission import DEFAULT_RULES, AdmissionRules
from tests.brute_force import (
    expected_events,
    expected_outcomes,
    make_random_log,
    expected_slots_used,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    frame,
    read_records,
    to_sorted_tuples,
    write_inputs,
)

EVENT_SCHEMA = "event_id bigint, ts timestamp, client string"
STRICT_RULES = AdmissionRules(Quota(4), Quota(5, timedelta(seconds=45)))


@pytest.fixture(params=["given log", "made-up flood"])
def case(request, spark, input_dir, tmp_path):
    """Yield a log directory and its rules. The synthetic log uses tiny Arrow batches so quota state spans batches."""
    if request.param == "given log":
        yield input_dir, DEFAULT_RULES
    else:
        with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
            yield write_inputs(
                tmp_path,
                {REQUEST_LOG: make_random_log(seed=1, size=4000, seconds=3000)},
            ), STRICT_RULES


def test_sliding_quota_handles_boundary_burst_and_steady_traffic(spark):
    seconds_by_client = {
        "boundary": [0, 1, 2, 59, 60, 61, 62],
        "crowd": [0] * 150 + [61],
        "steady": range(0, 200, 10),
    }
    requests = [
        (timestamp_at(second), client)
        for client, seconds in seconds_by_client.items()
        for second in seconds
    ]
    rows = [(event_id, *request) for event_id, request in enumerate(requests)]
    events = frame(spark, EVENT_SCHEMA, rows)
    admitted_seconds = defaultdict(list)
    admitted_by_id = dict(
        to_sorted_tuples(admitted_events(events, ["client"], Quota(2)))
    )
    for event_id, ts, client in rows:
        if event_id in admitted_by_id:
            admitted_seconds[client].append((ts - timestamp_at(0)).total_seconds())
    rejected_df = with_admitted(events, ["client"], Quota(2)).filter("NOT admitted")
    assert to_sorted_tuples(rejected_df, "event_id") == [
        row[:1] for row in rows if row[0] not in admitted_by_id
    ]
    assert admitted_seconds == {
        "boundary": [0, 1, 60, 61],
        "crowd": [0, 0, 61],
        "steady": [0, 10, 60, 70, 120, 130, 180, 190],
    }


def test_default_rate_limits_apply_per_client_and_instance_to_authorized_requests(
    spark, tmp_path
):
    groups = [
        ("one", "same", True, 60),
        ("two", "*", False, 10),
        ("two", None, True, 240),
    ]
    requests = [
        (instance, client, token)
        for instance, client, token, count in groups
        for _ in range(count)
    ]
    log = [
        (
            n,
            timestamp_at(0),
            timestamp_at(0),
            instance,
            client or f"c{n}",
            None,
            "/mcp",
            token,
        )
        for n, (instance, client, token) in enumerate(requests)
    ]
    outcomes_df = service.label_request_outcomes(
        spark, write_inputs(tmp_path, {REQUEST_LOG: log})
    )
    assert to_sorted_tuples(
        outcomes_df.groupBy("instance_name", "outcome").count()
    ) == [
        ("one", "accepted", 30),
        ("one", "client_limited", 30),
        ("two", "accepted", 120),
        ("two", "instance_limited", 120),
        ("two", "unauthorized", 10),
    ]


def test_request_outcomes_match_brute_force(spark, case):
    log_dir, rules = case
    events = expected_events(read_records(log_dir, REQUEST_LOG))
    outcomes = expected_outcomes(events, rules)
    expected = [
        (e["event_id"], e["instance_name"], e["client_key"], outcomes[e["event_id"]])
        for e in events
    ]
    assert_same_rows(
        service.label_request_outcomes(spark, log_dir, rules=rules), expected
    )


def test_shared_quota_decisions_match_brute_force(spark, case):
    log_dir, rules = case
    events = [
        event
        for event in expected_events(read_records(log_dir, REQUEST_LOG))
        if event["url_path"] != "/healthz"
    ]
    slots_used = expected_slots_used(
        events, lambda event: event["client_key"], rules.per_client
    )
    expected = [
        (
            e["event_id"],
            e["client_key"],
            slots_used[e["event_id"]] < rules.per_client.cap,
            slots_used[e["event_id"]],
        )
        for e in events
    ]
    assert_same_rows(
        service.client_quota_decisions(spark, log_dir, rules.per_client), expected
    )


def test_refusal_runs_match_brute_force(spark, case):
    log_dir, rules = case
    events = expected_events(read_records(log_dir, REQUEST_LOG))
    outcomes = expected_outcomes(events, rules)
    events_by_client = defaultdict(list)
    for event in events:
        if outcomes[event["event_id"]] != "exempt":
            events_by_client[event["instance_name"], event["client_key"]].append(event)
    expected = []
    for client, client_events in events_by_client.items():
        for accepted, group in groupby(
            client_events, lambda event: outcomes[event["event_id"]] == "accepted"
        ):
            run = list(group)
            if not accepted and len(run) >= 10:
                unauthorized_count = sum(
                    outcomes[event["event_id"]] == "unauthorized" for event in run
                )
                run_bounds = run[0]["event_id"], run[0]["ts"], run[-1]["ts"]
                expected.append(
                    (
                        *client,
                        *run_bounds,
                        unauthorized_count,
                        len(run) - unauthorized_count,
                    )
                )
    assert expected
    assert_same_rows(service.refusal_runs(spark, log_dir, rules=rules), expected)


@pytest.mark.parametrize("cap, seconds", [(0, 60), (1, 0)])
def test_quota_requires_positive_cap_and_window(cap, seconds):
    with pytest.raises(ValueError, match="positive"):
        Quota(cap, timedelta(seconds=seconds))
