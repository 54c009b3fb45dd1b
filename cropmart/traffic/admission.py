"""Replay the service's admission rules over its request log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count_if,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from cropmart.functions.dates import tumbling_window_index
from cropmart.operators.busy_keys import transform_by_key_size
from cropmart.operators.joins import join_salted
from cropmart.operators.merge import union_all
from cropmart.operators.sliding_quota import Quota, admitted_events, with_admitted
from cropmart.storage.scratch import materialize
from cropmart.tables import Table
from cropmart.traffic.events import enrich_requests

EXEMPT = "exempt"
CLIENT_LIMITED = "client_limited"
UNAUTHORIZED = "unauthorized"
INSTANCE_LIMITED = "instance_limited"
ACCEPTED = "accepted"

# Each instance keeps its own counters.
INSTANCE_KEYS = ["instance_name"]
CLIENT_KEYS = ["instance_name", "client_key"]

REQUEST_OUTCOMES = Table(
    "request_outcomes",
    {
        "event_id": "bigint",
        "ts": "timestamp",
        "instance_name": "string",
        "client_key": "string",
        "outcome": "string",
    },
    key=("event_id",),
)


@dataclass(frozen=True)
class AdmissionRules:
    """The per-client and per-instance rate limits that each instance enforces.

    The client quota is checked before authorisation to limit request floods. The instance quota is checked after
    it, so anonymous traffic cannot exhaust the capacity shared by authorised clients.
    """

    per_client: Quota = Quota(30)
    per_instance: Quota = Quota(120)


DEFAULT_RULES = AdmissionRules()


def admission_events(request_log: DataFrame) -> DataFrame:
    """Select the event columns needed for rate limiting. Duplicates are dropped later, in the quota's sort step."""
    return enrich_requests(request_log).select(
        "event_id", "ts", *CLIENT_KEYS, "is_health_check", "authorized"
    )


def label_outcomes(
    events: DataFrame, rules: AdmissionRules = DEFAULT_RULES
) -> DataFrame:
    """Add each event's ``outcome``. An event that passes the client quota counts against it even if rejected later."""
    client_results = materialize(client_decisions(events, rules.per_client), "screened")
    is_eligible = col("accepted") & col("authorized")
    instance_results = with_admitted(
        client_results.filter(is_eligible), INSTANCE_KEYS, rules.per_instance
    )
    branches = (
        (events.filter("is_health_check").distinct(), lit(EXEMPT)),
        (
            client_results.filter(~is_eligible),
            when(col("accepted"), UNAUTHORIZED).otherwise(CLIENT_LIMITED),
        ),
        (instance_results, when(col("admitted"), ACCEPTED).otherwise(INSTANCE_LIMITED)),
    )
    return union_all(
        df.select(*events.columns, outcome.alias("outcome")) for df, outcome in branches
    )


def client_decisions(events: DataFrame, quota: Quota) -> DataFrame:
    """Exclude health checks and flag whether each event was ``accepted`` by its instance's client quota."""
    non_exempt = events.filter(~col("is_health_check"))
    return with_admitted(non_exempt, CLIENT_KEYS, quota).withColumnRenamed(
        "admitted", "accepted"
    )


def shared_quota_decisions(events: DataFrame, quota: Quota) -> DataFrame:
    """Like ``client_decisions``, but share the quota across instances and report ``slots_used`` before each event."""
    non_exempt = events.filter(~col("is_health_check")).select(
        "event_id", "ts", "client_key"
    )
    return admitted_events(non_exempt, ["client_key"], quota, refused_too=True).select(
        "event_id",
        "client_key",
        (col("slots_used") < quota.cap).alias("accepted"),
        "slots_used",
    )


def refusal_runs(
    outcomes: DataFrame, min_length: int = 10, rules: AdmissionRules = DEFAULT_RULES
) -> DataFrame:
    """Find runs of consecutive rejections per instance and client. Only an accepted request ends a run.

    A run is identified by the number of the client's requests accepted before it. For regular keys this is a running
    count. For hot keys it comes from an aggregate per quota window, whose list of accepted requests is bounded by the
    quota. This avoids shuffling all of a hot key's rejections to a single task.
    """
    sort_key = struct("ts", "event_id")
    is_accepted = col("outcome") == ACCEPTED

    def aggregate_runs(rejected: DataFrame) -> DataFrame:
        return rejected.groupBy(*CLIENT_KEYS, "run").agg(
            F.min(sort_key)["event_id"].alias("first_event_id"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(col("outcome") == UNAUTHORIZED).alias("unauthorized"),
            count_if(col("outcome") != UNAUTHORIZED).alias("rate_limited"),
        )

    def process_regular_keys(df: DataFrame) -> DataFrame:
        event_window = Window.partitionBy(xxhash64(*CLIENT_KEYS), *CLIENT_KEYS).orderBy(
            "ts", "event_id"
        )
        run_id = count_if(is_accepted).over(
            event_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return aggregate_runs(df.withColumn("run", run_id).filter(~is_accepted))

    def process_hot_keys(df: DataFrame) -> DataFrame:
        events = materialize(df, "busy").withColumn(
            "frame", tumbling_window_index(col("ts"), rules.per_client.window)
        )
        cumulative_window = Window.partitionBy(*CLIENT_KEYS).orderBy("frame")
        window_stats = (
            events.groupBy(*CLIENT_KEYS, "frame")
            .agg(
                collect_list(when(is_accepted, sort_key)).alias("accepted"),
                bool_and(is_accepted).alias("calm"),
            )
            .withColumn(
                "accepted_by_end", F.sum(size("accepted")).over(cumulative_window)
            )
            .filter(~col("calm"))
        )
        run_id = col("accepted_by_end") - size(
            F.filter("accepted", lambda accepted_key: accepted_key > sort_key)
        )
        rejected = join_salted(
            events.filter(~is_accepted),
            window_stats,
            [*CLIENT_KEYS, "frame"],
            "event_id",
            rows_per_salt=20_000,
        )
        return aggregate_runs(rejected.withColumn("run", run_id))

    non_exempt = outcomes.filter(col("outcome") != EXEMPT).select(
        *REQUEST_OUTCOMES.columns
    )
    runs = transform_by_key_size(
        non_exempt, CLIENT_KEYS, "event_id", process_regular_keys, process_hot_keys
    )
    return runs.filter(col("unauthorized") + col("rate_limited") >= min_length).drop(
        "run"
    )
