"""Test the CLI commands end to end on a small dataset."""

from __future__ import annotations

import json

import pytest

from tripmart import query
from tripmart.cli import main
from tripmart.plans.mart import Mart
from tripmart.sources.landing import land_lookup_files

# Synthetic test data: one valid trip, and one that exceeds the default distance limit.
HEADER = "vendor_id,pickup_datetime,pickup_location_id,trip_distance,total_amount\n"
DELIVERIES = {
    "near": "1,2019-01-05 08:00:00,10,2,11.25\n",
    "far": "1,2019-01-06 08:00:00,10,250,700\n",
}


def test_queries_can_be_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        query.main(["--help"])
    assert "Revenue per day." in capsys.readouterr().out
    query.main(["dim_rate_code", awkward_dir, "--output", f"{tmp_path}/rates"])
    assert spark.read.parquet(f"{tmp_path}/rates").count() == 3


@pytest.mark.slow
def test_pipeline_runs_end_to_end(spark, awkward_dir, tmp_path, capsys):
    def run_cli(*args: str, exit_code: int = 0) -> str:
        assert main([*args, "--root", f"{tmp_path}/lake"]) == exit_code
        return capsys.readouterr().out

    land_lookup_files(
        spark, Mart(spark, awkward_dir).raw_lookups, f"{tmp_path}/lookups"
    )
    for name, line in DELIVERIES.items():
        (tmp_path / f"{name}.csv").write_text(HEADER + line)
    (tmp_path / "no_small_totals.sql").write_text(
        "SELECT count_if(total_amount < 20) FROM trips"
    )

    run_cli(
        "ingest", "near", f"{tmp_path}/near.csv", "--lookups", f"{tmp_path}/lookups"
    )
    run_cli("clean", "--grain", "day")
    run_cli("model")
    validation_result = json.loads(
        run_cli("validate", "near", "--check", f"{tmp_path}/no_small_totals.sql")
    )
    assert (validation_result["decision"], validation_result["failed_checks"]) == (
        "GO",
        "no_small_totals",
    )
    assert "fact_daily_zone_summary" in run_cli("export", "--single-file")
    run_cli("reload")
    assert "Harbour" in run_cli("dashboard")

    assert (
        json.loads(run_cli("process", "far", f"{tmp_path}/far.csv", exit_code=1))[
            "decision"
        ]
        == "STOP_ALL_BAD"
    )
    assert "failed_dq_checks" in run_cli("status")
    assert "RELEASED" in run_cli("release", "--max-distance", "300")
    assert json.loads(run_cli("validate", "far"))["decision"] == "GO"
    assert "|711.25" in run_cli("sql", "SELECT sum(total_amount) FROM fact_trips")
    assert "REMOVED" in run_cli("rollback", "near")
    assert "|700.0" in run_cli("sql", "SELECT sum(total_amount) FROM fact_trips")
