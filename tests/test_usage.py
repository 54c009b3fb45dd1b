from collections import Counter, defaultdict

from cropmart.plans import service
from cropmart.tables import REQUEST_LOG, TOOL_CALLS
from cropmart.traffic import usage
from cropmart.traffic.events import enrich_requests
from tests.brute_force import expected_events
from tests.support import timestamp_at, frame, read_records, to_sorted_tuples, to_tuples


def resolve_client_ids(log):
    client_by_event_id = {
        event["event_id"]: event["client_key"] for event in expected_events(log)
    }
    return [client_by_event_id[row["event_id"]] for row in log]


def assert_heavy_clients(estimates, exact_counts, min_share):
    threshold = min_share * sum(exact_counts.values())
    assert {
        client for client, count in exact_counts.items() if count >= threshold
    } <= set(estimates)
    assert all(exact_counts[client] >= threshold / 2 for client in estimates)
    assert all(
        abs(estimate - exact_counts[client]) <= threshold / 2
        for client, estimate in estimates.items()
    )


def test_client_key_uses_first_forwarded_address_with_peer_fallback(spark):
    headers = [(" \tA , b", "p"), (", b", "p"), ("", ""), (None, None), ("  ", None)]
    log_df = frame(
        spark,
        REQUEST_LOG,
        [{"forwarded_for": header, "peer": peer} for header, peer in headers],
    )
    assert to_tuples(enrich_requests(log_df), "client_key") == [
        ("A",),
        ("p",),
        ("",),
        ("desconhecido",),
        ("desconhecido",),
    ]


def test_instance_sleeps_after_exactly_fifteen_idle_minutes(spark):
    requests = [
        (1, 10, "/mcp"),
        (1, 10, "/mcp"),
        (2, 909.5, "/healthz"),
        (3, 1809.5, "/healthz"),
    ]
    log_df = frame(
        spark,
        REQUEST_LOG,
        [
            (n, timestamp_at(second), timestamp_at(second), "a", None, None, path)
            for n, second, path in requests
        ],
    )
    assert to_sorted_tuples(usage.awake_periods(log_df)) == [
        ("a", timestamp_at(10), timestamp_at(1809.5), 1799.5, 2, False),
        ("a", timestamp_at(1809.5), timestamp_at(2709.5), 900.0, 1, True),
    ]


def test_tool_usage_distinguishes_null_from_empty_arguments(spark):
    arguments = [(1, None), (1, None), (2, None), (3, ""), (4, "Serra"), (5, "serra")]
    calls_df = frame(
        spark,
        TOOL_CALLS,
        [
            (n, timestamp_at(86_399), "production", argument)
            for n, argument in arguments
        ],
    )
    assert to_sorted_tuples(usage.tool_usage_daily(calls_df)) == [
        (timestamp_at(0).date(), "production", 5, 4, 2)
    ]


def test_distinct_client_estimates_are_within_five_percent(spark, input_dir):
    log = read_records(input_dir, REQUEST_LOG)
    clients_by_period = defaultdict(list)
    for row, client in zip(log, resolve_client_ids(log), strict=True):
        clients_by_period["all"].append(client)
        clients_by_period[row["ts"].date().isoformat()].append(client)
    estimates = to_sorted_tuples(service.approx_distinct_clients(spark, input_dir))
    assert [period for period, _, _ in estimates] == sorted(clients_by_period)
    for period, estimate, log_rows in estimates:
        exact_count = len(set(clients_by_period[period]))
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
        assert log_rows == len(clients_by_period[period])


def test_heavy_client_estimates_are_within_error_bounds(spark, input_dir):
    exact_counts = Counter(resolve_client_ids(read_records(input_dir, REQUEST_LOG)))
    assert_heavy_clients(
        dict(to_tuples(service.approx_heavy_clients(spark, input_dir))),
        exact_counts,
        0.001,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id % 100 = 0 THEN 'just heavy' WHEN id % 205 = 1 THEN 'just light' ELSE string(id) END"
    log_df = spark.range(0, 200_000, 1, 8).selectExpr(
        f"{address_expr} AS forwarded_for", "'proxy' AS peer"
    )
    exact_counts = Counter(client for (client,) in to_tuples(log_df, "forwarded_for"))
    estimates = dict(
        to_tuples(usage.find_heavy_hitters(log_df, share=0.01, tasks_per_sketch=3))
    )
    assert set(estimates) == {"just heavy"}
    assert_heavy_clients(estimates, exact_counts, 0.01)
