"""Exact and approximate usage metrics from the request and tool call logs."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from cropmart.functions.dates import tumbling_window_index, to_micros, utc_date
from cropmart.storage.scratch import materialize
from cropmart.traffic.events import client_key, deduplicate_events

IDLE_TIMEOUT = timedelta(minutes=15)
CALL_ARGUMENTS = (
    "municipality_text",
    "crop_text",
    "asked_year",
    "start_year",
    "end_year",
    "question",
)


def client_traffic(request_log: DataFrame) -> DataFrame:
    """Aggregate each client's requests, health checks, requests without a token, distinct instances and time range."""
    events = deduplicate_events(
        request_log, "client_key", "instance_name", "is_health_check", "authorized"
    )
    return events.groupBy("client_key").agg(
        count("*").alias("requests"),
        count_if("is_health_check").alias("health_checks"),
        count_if(~col("is_health_check") & ~col("authorized")).alias("without_token"),
        count_distinct("instance_name").alias("instances"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def awake_periods(
    request_log: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Sessionise each instance's requests into uptime periods that end after ``idle_timeout`` of inactivity.

    A tumbling window of that length cannot contain requests from two sessions, so requests are pre-aggregated to one
    row per window. The input to the window functions then scales with the time range rather than request volume.
    """
    ts_micros = unix_micros("ts")
    timeout_micros = to_micros(idle_timeout)
    window_stats = (
        deduplicate_events(request_log, "instance_name", "is_health_check")
        .groupBy(
            "instance_name",
            tumbling_window_index(col("ts"), idle_timeout).alias("frame"),
        )
        .agg(
            F.min(ts_micros).alias("first"),
            F.max(ts_micros).alias("last"),
            count("*").alias("requests"),
            bool_and("is_health_check").alias("health_only"),
        )
    )
    window_spec = Window.partitionBy("instance_name").orderBy("frame")
    is_new_period = col("first") - lag("last").over(window_spec) >= timeout_micros
    sessionized = window_stats.withColumn("woke", is_new_period).withColumn(
        "period", count_if("woke").over(window_spec)
    )
    start = F.min("first")
    end = F.max("last") + timeout_micros
    periods = sessionized.groupBy("instance_name", "period").agg(
        timestamp_micros(start).alias("woke_at"),
        timestamp_micros(end).alias("slept_at"),
        ((end - start) / 1e6).alias("awake_seconds"),
        F.sum("requests").alias("requests"),
        bool_and("health_only").alias("health_only"),
    )
    return periods.drop("period")


def tool_usage_daily(tool_calls: DataFrame) -> DataFrame:
    """Count calls and repeated argument sets per UTC day and tool. Repeats indicate potential cache hits."""
    group_cols = ["call_date", "tool_name"]
    calls = tool_calls.withColumn("call_date", utc_date(col("called_at"))).select(
        "call_id", *group_cols, *CALL_ARGUMENTS
    )
    repeat_counts = (
        calls.distinct()
        .groupBy(*group_cols, *CALL_ARGUMENTS)
        .agg(count("*").alias("repeats"))
    )
    return repeat_counts.groupBy(*group_cols).agg(
        F.sum("repeats").alias("calls"),
        count("*").alias("distinct_arguments"),
        F.max("repeats").alias("most_repeats"),
    )


def estimate_distinct_clients(request_log: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct clients per UTC day and for the whole log (period ``all``) in a single scan.

    Builds one HyperLogLog sketch of ``2 ** precision`` registers per day and merges the daily sketches for the
    total. The standard error is 0.8% at the default precision.
    """
    # Hash the keys first because the sketch ignores empty strings.
    daily = request_log.groupBy(utc_date(col("ts")).cast("string").alias("period")).agg(
        hll_sketch_agg(xxhash64(client_key()), precision).alias("sketch"),
        count("*").alias("log_rows"),
    )
    overall = daily.agg(
        lit("all").alias("period"),
        hll_union_agg("sketch").alias("sketch"),
        coalesce(F.sum("log_rows"), lit(0)).alias("log_rows"),
    )
    estimate = hll_sketch_estimate("sketch").alias("client_estimate")
    return daily.unionByName(overall).select("period", estimate, "log_rows")


def find_heavy_hitters(
    request_log: DataFrame, share: float = 0.001, tasks_per_sketch: int = 256
) -> DataFrame:
    """Return every client with at least ``share`` of all log rows and none with less than ``share / 2``, without
    shuffling all client keys.

    Each group of scan tasks is aggregated into one bounded-size frequent-items sketch. With ``21 / share`` counters,
    a sketch overcounts by at most ``share / 8`` of its rows and omits only clients with at most ``share / 4`` of them.
    These errors are additive across sketches, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    num_counters = lit(math.ceil(21 / share))
    top_k = call_function("approx_top_k", col("client_key"), num_counters, num_counters)
    sketch_id = floor(spark_partition_id() / tasks_per_sketch)
    client_keys = request_log.select(
        sketch_id.alias("sketch_no"), client_key().alias("client_key")
    )
    sketches = materialize(
        client_keys.groupBy("sketch_no").agg(
            top_k.alias("tracked"), count("*").alias("log_rows")
        ),
        "client-sketches",
    )
    estimates = (
        sketches.select(inline("tracked"))
        .groupBy(col("item").alias("client_key"))
        .agg(F.sum("count").alias("row_estimate"))
    )
    return estimates.filter(
        col("row_estimate")
        >= sketches.select(F.sum("log_rows")).scalar() * share * 0.75
    )
