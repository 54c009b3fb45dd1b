"""Test shuffle counts, write volume, and partition and batch sizes. All request logs are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from cropmart import tables
from cropmart.operators import busy_keys
from cropmart.plans import backfills, loading, service
from cropmart.storage.warehouse import Warehouse
from cropmart.streaming import quotas
from cropmart.tables import REQUEST_LOG
from tests.samples import BatchSizeEncoder
from tests.support import timestamp_at, frame, to_sorted_tuples, write_inputs

EVENT_COUNT = 6_000


@pytest.fixture
def even_log(tmp_path):
    """Write a request log with no client or instance skew and return its directory."""
    log = [
        (
            n,
            timestamp_at(n),
            timestamp_at(n),
            f"i{n % 600}",
            f"c{n % 1_200}",
            None,
            "/mcp",
            True,
        )
        for n in range(EVENT_COUNT)
    ]
    return write_inputs(tmp_path / "log", {REQUEST_LOG: log})


@pytest.fixture
def written(spark, monkeypatch):
    """Track the number of rows written to each Parquet path."""
    row_counts = Counter()
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts[path] = spark.read.schema("anything int").parquet(path).count()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_hot_key_is_split_and_partition_count_scales_for_other_keys(spark, monkeypatch):
    def make_tagger(step):
        return lambda df: df.withColumns(
            {"step": lit(step), "task": spark_partition_id()}
        )

    monkeypatch.setattr(busy_keys, "TASK_ROWS", 500)
    skewed_df = spark.range(20_000).selectExpr(
        "id", "if(id < 5000, -1, id % 3000) AS key"
    )
    partitioned_df = busy_keys.transform_by_key_size(
        skewed_df, ["key"], "id", make_tagger("ordinary"), make_tagger("busy")
    )
    assignments = to_sorted_tuples(partitioned_df, "key", "step", "task")
    assert len(assignments) == 20_000
    assert {step for key, step, _ in assignments if key == -1} == {"busy"}
    assert set(
        Counter(key for key, step, _ in set(assignments) if step == "ordinary").values()
    ) == {1}
    assert (
        max(
            Counter(
                (step, partition_id) for _, step, partition_id in assignments
            ).values()
        )
        < 750
    )


def test_labelling_unskewed_traffic_materializes_one_intermediate_table(
    spark, even_log, written
):
    assert service.label_request_outcomes(spark, even_log).count() == EVENT_COUNT
    assert written.total() == 2 * EVENT_COUNT


def test_refusal_runs_use_one_shuffle_for_unskewed_traffic(spark, even_log, capsys):
    service.refusal_runs(spark, even_log).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_rebuild_encodes_dictionary_in_bounded_batches(spark, tmp_path, warehouse):
    source_tables = (
        tables.PRODUCTION_PAYLOADS,
        tables.WEATHER_PAYLOADS,
        tables.PRICE_PAYLOADS,
        tables.PRICE_SERIES,
    )
    entries = [(n, "object", f"text {n}") for n in range(2_000)]
    input_path = write_inputs(
        tmp_path / "input",
        dict.fromkeys(source_tables, ()) | {tables.DICTIONARY_ENTRIES: entries},
    )
    loading.rebuild_warehouse(
        spark, input_path, warehouse.root, encoder=BatchSizeEncoder()
    )
    index_df = Warehouse(spark, warehouse.root).read(tables.DATA_DICTIONARY)
    assert to_sorted_tuples(
        index_df.selectExpr("count(*)", "max(embedding[0]) <= 256")
    ) == [(2_000, True)]


def test_streamed_outcomes_are_aggregated_before_writing(spark, even_log, written):
    counts_df = backfills.stream_request_outcomes(spark, even_log, deliveries=1)
    assert to_sorted_tuples(counts_df.groupBy("outcome").sum("requests")) == [
        ("accepted", EVENT_COUNT)
    ]
    # Expect only three large writes: the stream input, the micro-batch, and the client quota decisions.
    assert sum(row_count > EVENT_COUNT / 2 for row_count in written.values()) == 3


def test_micro_batch_is_written_without_shuffle_and_duplicates_count_once(
    spark, tmp_path, warehouse, capsys
):
    job = quotas.ClientQuotaStream(warehouse)
    job._gather(frame(spark, job.unsettled, [(1, timestamp_at(0))])).explain()
    assert "Exchange" not in capsys.readouterr().out

    times = [(0, 0), (0, 700), (2_000, 2_000)]
    log = [
        (
            n,
            timestamp_at(event_time),
            timestamp_at(arrival_time),
            "a",
            "c",
            None,
            "/mcp",
            True,
        )
        for n, (event_time, arrival_time) in enumerate(times)
    ]
    decisions_df = backfills.stream_client_quota(
        spark, write_inputs(tmp_path, {REQUEST_LOG: log * 40}), warehouse.root, 1
    )
    assert to_sorted_tuples(decisions_df, "event_id", "accepted") == [
        (0, True),
        (2, True),
    ]
    assert to_sorted_tuples(
        Warehouse(spark, warehouse.root).read(job.late_events), "event_id"
    ) == [(1,)]


def test_shared_quota_uses_one_shuffle_and_no_writes_for_unskewed_traffic(
    spark, even_log, written, capsys
):
    service.client_quota_decisions(spark, even_log).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert not written
