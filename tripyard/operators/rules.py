"""Business rules over canonical trip events: every rule runs, errors and warnings are kept in
rule order, and an event is valid when it has no error. Warnings never invalidate."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.numbers import fixed_decimals, float_text
from tripyard.functions.times import as_of_column, plain_text
from tripyard.schemas import CLEAN_COLUMNS, MAX_ZONE_ID, MIN_ZONE_ID


@dataclass(frozen=True)
class Limits:
    """What a feed may deliver: zones, the money and miles of a usual trip, its length, and how far a
    vehicle's clock may run ahead."""

    zones: tuple[int, int] = (MIN_ZONE_ID, MAX_ZONE_ID)
    fare: float = 1000
    miles: float = 200
    shortest: dt.timedelta = dt.timedelta(seconds=30)
    longest: dt.timedelta = dt.timedelta(hours=24)
    ahead: dt.timedelta = dt.timedelta(hours=1)


USUAL = Limits()


@dataclass(frozen=True)
class Rule:
    """One rule: its name (the message up to ': '), severity, firing condition and message.

    ``condition`` and ``text`` take the clock; a NULL input never fires a rule.
    """

    name: str
    severity: str
    condition: Callable[[Column], Column]
    text: Callable[[Column], Column]

    def fires(self, clock: Column) -> Column:
        return F.coalesce(self.condition(clock), F.lit(False))

    def message(self, clock: Column) -> Column:
        return F.when(self.fires(clock), self.text(clock))


def trip_seconds() -> Column:
    """Signed, fractional seconds from pickup to dropoff."""
    return (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / F.lit(1e6)


def _labelled(label: str, value: Callable[[], Column]) -> Callable[[Column], Column]:
    return lambda _: F.concat(F.lit(label + ": "), value())


def _zone_rule(name: str, zones: tuple[int, int]) -> Rule:
    def outside(_: Column) -> Column:
        return (F.col(name) < zones[0]) | (F.col(name) > zones[1])

    return Rule(f"Invalid {name}", "error", outside, _labelled(f"Invalid {name}", lambda: F.col(name).cast("string")))


def _negative_rule(name: str) -> Rule:
    def text() -> Column:
        return F.col(name).cast("string") if name == "passenger_count" else float_text(F.col(name))

    return Rule(f"Negative {name}", "error", lambda _: F.col(name) < 0, _labelled(f"Negative {name}", text))


def business_rules(limits: Limits = USUAL) -> list[Rule]:
    """All rules in the order in which their messages appear."""
    return [
        _zone_rule("pickup_location_id", limits.zones),
        _zone_rule("dropoff_location_id", limits.zones),
        _negative_rule("fare_amount"),
        Rule(
            "Unusually high fare_amount",
            "warning",
            lambda _: F.col("fare_amount") > limits.fare,
            _labelled("Unusually high fare_amount", lambda: float_text(F.col("fare_amount"))),
        ),
        _negative_rule("tip_amount"),
        _negative_rule("total_amount"),
        _negative_rule("trip_distance"),
        Rule(
            "Unusually long trip_distance",
            "warning",
            lambda _: F.col("trip_distance") > limits.miles,
            _labelled("Unusually long trip_distance", lambda: float_text(F.col("trip_distance"))),
        ),
        Rule(
            "dropoff_datetime before pickup_datetime",
            "error",
            lambda _: trip_seconds() < 0,
            lambda _: F.lit("dropoff_datetime before pickup_datetime"),
        ),
        Rule(
            "Very short trip duration",
            "warning",
            lambda _: (trip_seconds() >= 0) & (trip_seconds() < limits.shortest.total_seconds()),
            lambda _: F.concat(
                F.lit("Very short trip duration: "), fixed_decimals(trip_seconds(), 0), F.lit(" seconds")
            ),
        ),
        Rule(
            "Very long trip duration",
            "warning",
            lambda _: trip_seconds() > limits.longest.total_seconds(),
            lambda _: F.concat(
                F.lit("Very long trip duration: "),
                fixed_decimals(trip_seconds() / F.lit(3600.0), 1),
                F.lit(" hours"),
            ),
        ),
        Rule(
            "pickup_datetime in future",
            "error",
            lambda clock: F.col("pickup_datetime") > clock + F.lit(limits.ahead),
            _labelled("pickup_datetime in future", lambda: plain_text(F.col("pickup_datetime"))),
        ),
        _negative_rule("passenger_count"),
        Rule(
            "Zero passenger_count",
            "warning",
            lambda _: F.col("passenger_count") == 0,
            lambda _: F.lit("Zero passenger_count"),
        ),
    ]


def is_valid_condition(as_of: dt.datetime | str | None = None, limits: Limits = USUAL) -> Column:
    """True when no error rule fires; built from the conditions alone, not the message texts."""
    clock = as_of_column(as_of)
    fired = F.lit(False)
    for rule in business_rules(limits):
        if rule.severity == "error":
            fired = fired | rule.fires(clock)
    return ~fired


def rule_messages(as_of: dt.datetime | str | None = None, limits: Limits = USUAL) -> tuple[Column, Column]:
    """The errors and warnings arrays, each in rule order, with no NULL entries.

    Texts are put together only for events that break a rule, since most break none.
    """
    clock = as_of_column(as_of)

    def texts(severity: str) -> Column:
        rules = [r for r in business_rules(limits) if r.severity == severity]
        fired = reduce(or_, [r.fires(clock) for r in rules])
        found = F.array_compact(F.array(*[r.message(clock) for r in rules]))
        return F.when(fired, found).otherwise(F.array().cast("array<string>"))

    return texts("error"), texts("warning")


def validate(events: DataFrame, as_of: dt.datetime | str | None = None, limits: Limits = USUAL) -> DataFrame:
    """Events with ``is_valid``, ``errors`` and ``warnings`` appended; a narrow projection."""
    errors, warnings = rule_messages(as_of, limits)
    return events.select(
        "*", is_valid_condition(as_of, limits).alias("is_valid"), errors.alias("errors"), warnings.alias("warnings")
    )


def rule_hit_counts(events: DataFrame, as_of: dt.datetime | str | None = None, limits: Limits = USUAL) -> DataFrame:
    """One row per rule, all fourteen always: ``rule``, ``severity`` and ``hits``.

    The counts come from one global aggregate with a partial per task, then are unpivoted.
    """
    clock, rules = as_of_column(as_of), business_rules(limits)
    counts = events.agg(
        *[F.count_if(r.fires(clock)).alias(f"r{i}") for i, r in enumerate(rules)]
    )
    pairs = ", ".join(
        f"'{r.name}', '{r.severity}', r{i}" for i, r in enumerate(rules)
    )
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, severity, hits)").select(
        "rule", "severity", F.col("hits").cast("long")
    )


def split_branch(validated: DataFrame) -> DataFrame:
    """Every validated row once, with ``branch`` 'valid' (no errors) or 'invalid'."""
    return validated.select(
        *CLEAN_COLUMNS, F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("invalid")).alias("branch")
    )


def annotate(validated: DataFrame) -> DataFrame:
    """The annotated event record: canonical columns, then the error and warning lists."""
    return validated.select(
        *CLEAN_COLUMNS,
        F.col("errors").alias("validation_errors"),
        F.col("warnings").alias("validation_warnings"),
    )


def rule_dead_letters(validated: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Dead letters of rule failures: error 'validation_failed', all errors and the whole event.

    Columns named in ``carry`` (such as a message id) come first.
    """
    return validated.where(~F.col("is_valid")).select(
        *(carry or []), F.lit("validation_failed").alias("error"), "errors", *CLEAN_COLUMNS
    )
