import pytest

from cropmart import cli, tables
from cropmart.domain import SOY, Region, Season
from cropmart.plans import loading, serving
from tests.samples import harvest
from tests.support import to_sorted_tuples, write_inputs


def test_runs_job_with_options_and_writes_output(
    spark, input_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output = str(tmp_path / "prices")
    options = [
        "--crop",
        "soja (",
        "--first-year",
        "2020",
        "--last-year",
        "2020",
        "--output",
        output,
    ]
    cli.main(["lookup_prices", input_dir, *options])
    assert set(to_sorted_tuples(spark.read.parquet(output), "crop", "price_year")) == {
        ("Soja (em grão)", 2020)
    }


@pytest.mark.parametrize("arguments", [["--help"], ["fetch_live_sources", "--help"]])
def test_help_includes_job_descriptions(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(arguments)
    assert "Call the public services" in capsys.readouterr().out


def test_warehouse_persists_region_and_rejects_mismatch(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows_by_table = {
        tables.RAW_PRODUCTION: harvest(1, "Vila - PR", 2022, SOY, yield_kg_ha=600),
        tables.RAW_PRICES: [
            ("s", SOY, "2022-02-01", 100, 60),
            ("s", SOY, "2022-04-01", 999, 60),
        ],
    }
    inputs = write_inputs(tmp_path / "in", rows_by_table)
    region_path = tmp_path / "region.json"
    region_path.write_text(Region("PR", Season(9, 1), {SOY: 2}).to_json())
    cli.main(
        [
            "build_dim_municipality",
            inputs,
            "--warehouse-dir",
            warehouse.root,
            "--region",
            str(region_path),
        ]
    )
    for job in (
        loading.build_fact_production,
        loading.build_dim_crop,
        loading.build_fact_monthly_price,
    ):
        job(spark, inputs, warehouse.root)
    assert to_sorted_tuples(
        serving.revenue_view(spark, warehouse.root), "municipality", "revenue_ha"
    ) == [("Vila", 1000)]
    with pytest.raises(ValueError, match="was loaded for"):
        loading.build_dim_municipality(spark, inputs, warehouse.root, Region())
