"""Physical plans: no Python evaluation, date filters at the scan, partial aggregation."""

import inspect

import pytest

from tripyard.operators.rules import rule_messages
from tripyard.plans import history, messages, raw_trips

HELPERS = {"read_messages", "clean_history", "zone_mart", "hourly_mart", "readiness", "valid_trips", "ingest_events", "archive_lines"}


def _jobs():
    for module in (raw_trips, messages, history):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_python_evaluation(spark, sf0001, name, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_dated_reads_filter_at_the_scan(spark, sf0001):
    for df in (
        history.date_scoped_scan(spark, sf0001),
        history.quality_null_rates(spark, sf0001),
        history.partition_readiness(spark, sf0001),
    ):
        plan = _plan(df)
        assert "PushedFilters: [IsNotNull(pickup_date), GreaterThanOrEqual(pickup_date" in plan


def test_partitioned_reads_prune_partitions(spark, sf0001, scratch):
    from tripyard.sources.clean_table import read_clean_range

    spark.read.parquet(f"{sf0001}/clean_trips.parquet").write.partitionBy("pickup_date").parquet(f"{scratch}/clean")
    plan = _plan(read_clean_range(spark, f"{scratch}/clean", "2023-12-10", "2023-12-12"))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


@pytest.mark.parametrize("job", [history.daily_zone_stats, history.hourly_patterns, raw_trips.dedup_trips, raw_trips.rule_hits])
def test_aggregates_combine_before_the_shuffle(spark, sf0001, job):
    df = job(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and ("partial_" in plan or "Partial" in plan or plan.count("HashAggregate") >= 2)


def test_parsing_messages_needs_no_array_functions(spark, sf0001):
    """They run a function per item and can't be compiled, which is slow for every message."""
    plan = _plan(messages.parse_messages(spark, sf0001))
    assert "parseJson" in plan and "lambda" not in plan


def test_rule_texts_are_built_for_broken_rules_only(spark):
    for texts in rule_messages():
        assert str(texts).startswith("Column<'CASE WHEN")
