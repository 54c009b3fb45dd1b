"""Jobs that analyze the query service's request log and tool log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropmart.operators.sliding_quota import Quota
from cropmart.storage.inputs import read_table
from cropmart.storage.scratch import materialize
from cropmart.storage.warehouse import Warehouse
from cropmart.tables import REQUEST_LOG, TOOL_CALLS
from cropmart.traffic import admission, usage
from cropmart.traffic.admission import DEFAULT_RULES, REQUEST_OUTCOMES, AdmissionRules


def _read_admission_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return admission.admission_events(read_table(spark, input_dir, REQUEST_LOG))


def label_request_outcomes(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    rules: AdmissionRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the admission rules (exemption, both quotas and authorization) and store each request's outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as txn:
        txn.replace(
            REQUEST_OUTCOMES,
            admission.label_outcomes(_read_admission_events(spark, input_dir), rules),
        )
    return warehouse.read(REQUEST_OUTCOMES).drop("ts")


def client_quota_decisions(
    spark: SparkSession, input_dir: str, quota: Quota = DEFAULT_RULES.per_client
) -> DataFrame:
    """Evaluate every request as if all instances shared one quota per client."""
    return admission.shared_quota_decisions(
        _read_admission_events(spark, input_dir), quota
    )


def refusal_runs(
    spark: SparkSession,
    input_dir: str,
    min_length: int = 10,
    rules: AdmissionRules = DEFAULT_RULES,
) -> DataFrame:
    """Find long runs of consecutive rejected requests, typical of scanners and runaway agents."""
    outcomes = materialize(
        admission.label_outcomes(_read_admission_events(spark, input_dir), rules),
        "outcomes",
    )
    return admission.refusal_runs(outcomes, min_length, rules)


def client_traffic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize requests per client."""
    return usage.client_traffic(read_table(spark, input_dir, REQUEST_LOG))


def instance_awake_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each instance's billable uptime periods and flag those with only health check traffic."""
    return usage.awake_periods(read_table(spark, input_dir, REQUEST_LOG))


def tool_usage_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count daily calls per tool and measure how often their arguments repeat."""
    return usage.tool_usage_daily(read_table(spark, input_dir, TOOL_CALLS))


def approx_distinct_clients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct client count per day and overall, using constant memory."""
    return usage.estimate_distinct_clients(read_table(spark, input_dir, REQUEST_LOG))


def approx_heavy_clients(
    spark: SparkSession, input_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the clients that send at least ``share`` of all traffic, with estimated counts."""
    return usage.find_heavy_hitters(read_table(spark, input_dir, REQUEST_LOG), share)
