"""The command line runs the jobs end to end over small files."""

import json

import pytest

from tripyard.__main__ import run
from tripyard.plans.builds import QualityCheckFailed


def test_jobs_from_the_command_line(spark, sf0001, scratch):
    raw = f"{sf0001}/raw_trips.parquet"
    counts = run(["publish", "--raw", raw, "--out", f"{scratch}/messages"], spark)
    assert counts["published"] == counts["transformed"] > 0
    loaded = run(["raw-load", "--raw", raw, "--clean", f"{scratch}/clean", "--dead-letters", f"{scratch}/dead"], spark)
    assert loaded["appended"] > 0
    marts = ["--clean", f"{scratch}/clean", "--zone-mart", f"{scratch}/zone", "--hourly-mart", f"{scratch}/hourly"]
    days = run(["backfill", *marts, "--start", "2024-01-01", "--end", "2024-01-31"], spark)
    assert days["zone_dates"]
    assert run(["build", *marts, "--run-date", "2024-01-15"], spark)["ready"]
    report = run(["quality", *marts, "--run-date", "2024-01-15", "--reports", f"{scratch}/reports"], spark)
    assert report["status"] in ("pass", "warn")
    with pytest.raises(QualityCheckFailed):
        run(["quality", *marts, "--run-date", "2023-01-01", "--reports", f"{scratch}/reports"], spark)
    zones = run(["zones", "--lookup", f"{sf0001}/taxi_zones.parquet", "--dimension", f"{scratch}/dim"], spark)
    assert json.loads(json.dumps(zones))["zones"] == 265
