"""Each job with an expected-result SQL statement returns the same rows as DuckDB running it."""

import pytest

from tests.oracle import duckdb_rows, spark_rows
from tripyard.plans import history, raw_trips, reports

CASES = {
    "raw_conformance": (raw_trips.raw_conformance, raw_trips.RAW_CONFORMANCE_SQL),
    "trip_ids": (raw_trips.trip_ids, raw_trips.TRIP_IDS_SQL),
    "canonical_trips": (raw_trips.canonical_trips, raw_trips.CANONICAL_TRIPS_SQL),
    "daily_zone_stats": (history.daily_zone_stats, history.DAILY_ZONE_STATS_SQL),
    "hourly_patterns": (history.hourly_patterns, history.HOURLY_PATTERNS_SQL),
    "daily_totals": (history.daily_totals, history.DAILY_TOTALS_SQL),
    "hourly_profile": (history.hourly_profile, history.HOURLY_PROFILE_SQL),
    "zone_hourly_profile": (history.zone_hourly_profile, history.ZONE_HOURLY_PROFILE_SQL),
    "top_zones": (history.top_zones, history.TOP_ZONES_SQL),
    "partition_readiness": (history.partition_readiness, history.PARTITION_READINESS_SQL),
    "date_scoped_scan": (history.date_scoped_scan, history.DATE_SCOPED_SCAN_SQL),
    "date_series": (history.date_series, history.DATE_SERIES_SQL),
    "quality_row_counts": (history.quality_row_counts, history.QUALITY_ROW_COUNTS_SQL),
    "quality_null_rates": (history.quality_null_rates, history.QUALITY_NULL_RATES_SQL),
    "quality_anomalies": (history.quality_anomalies, history.QUALITY_ANOMALIES_SQL),
    "quality_gate": (history.quality_gate, history.QUALITY_GATE_SQL),
    "quality_report": (history.quality_report, history.QUALITY_REPORT_SQL),
    "borough_daily_totals": (history.borough_daily_totals, history.BOROUGH_DAILY_TOTALS_SQL),
    "zone_stats_endpoint": (history.zone_stats_endpoint, history.ZONE_STATS_ENDPOINT_SQL),
    "daily_stats_endpoint": (history.daily_stats_endpoint, history.DAILY_STATS_ENDPOINT_SQL),
    "hourly_patterns_endpoint": (history.hourly_patterns_endpoint, history.HOURLY_PATTERNS_ENDPOINT_SQL),
    "zone_flows": (reports.zone_flows, reports.ZONE_FLOWS_SQL),
    "zone_period_report": (reports.zone_period_report, reports.ZONE_PERIOD_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, folder):
    query, sql = CASES[name]
    sf_dir = f"{data_root}/{folder}"
    got = spark_rows(query(spark, sf_dir))
    want = duckdb_rows(sql, sf_dir)
    assert len(got) == len(want)
    assert got == want
