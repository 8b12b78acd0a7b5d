"""Broker messages to trip events: strict JSON decoding, lax field typing, bounds, and the
parse and rule dead letters, all as column expressions over one scan of the message table.

Bodies are parsed with Spark's variant JSON parser, which ignores text after the first value. So a
body must parse as the only item of an array and as the value of an object; nothing but one JSON
value does both. Of a repeated key the last value counts. A bare ``NaN`` is not JSON.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.text import is_valid_utf8, payload_excerpt
from tripyard.functions.times import as_of_column, parse_iso_time, utc_day
from tripyard.operators.canonical import BOUNDS, bound_holds
from tripyard.operators.rules import validate
from tripyard.schemas import CLEAN_COLUMNS, DEAD_LETTER_COLUMNS

INTEGER_FIELDS = ["vendor_id", "pickup_location_id", "dropoff_location_id", "passenger_count", "payment_type"]
DOUBLE_FIELDS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
TIME_FIELDS = ["pickup_datetime", "dropoff_datetime", "ingestion_timestamp"]
REQUIRED_FIELDS = ["trip_id", "pickup_datetime", "pickup_location_id"]
BODY_FIELDS = ["trip_id"] + TIME_FIELDS + INTEGER_FIELDS + DOUBLE_FIELDS

_WHOLE_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FRACTION_TYPES = ["DOUBLE", "FLOAT"]
_DIGITS = r"^[+-]?[0-9]+\z"


def _is_whole(kind: Column) -> Column:
    return kind.isin(*_WHOLE_TYPES)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_WHOLE_TYPES, *_FRACTION_TYPES) | kind.startswith("DECIMAL")


# The body fields as variants, read from the object in one pass.
_FIELDS_STRUCT = "struct<" + ", ".join(f"{n}: variant" for n in BODY_FIELDS) + ">"


def _top_kind(text: Column) -> Column:
    """Kind of a decodable JSON body's top-level value, from its first non-blank character."""
    first = F.substring(F.regexp_replace(text, r"^[ \t\n\r]+", ""), 1, 1)
    return (
        F.when(first == "{", F.lit("OBJECT"))
        .when(first == "[", F.lit("ARRAY"))
        .when(first == '"', F.lit("STRING"))
        .when(first == "n", F.lit("VOID"))
        .otherwise(F.lit("SCALAR"))
    )


def _only_value(text: Column) -> Column:
    """The body as a variant when it holds exactly one JSON value, else NULL."""
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(named.isNotNull() & (F.size(items) == 1), F.get(items, F.lit(0)))


def _field(name: str) -> Column:
    return F.col("_f_" + name)


def _kind(name: str) -> Column:
    return F.col("_k_" + name)


def _integer_value(name: str) -> Column:
    """Value of an integer field: integers, numbers with a zero fraction, or digit strings."""
    kind, f = _kind(name), _field(name)
    as_double = F.try_variant_get(f, "$", "double")
    text = F.try_variant_get(f, "$", "string")
    return (
        F.when(_is_whole(kind), F.try_variant_get(f, "$", "bigint"))
        .when(_is_number(kind) & (as_double == F.floor(as_double)), as_double.try_cast("long"))
        .when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast("long"))
    )


def _double_value(name: str) -> Column:
    kind, f = _kind(name), _field(name)
    return F.when(_is_number(kind), F.try_variant_get(f, "$", "double"))


def _text_value(name: str) -> Column:
    return F.when(_kind(name) == "STRING", F.try_variant_get(_field(name), "$", "string"))


def _absent_or_null(name: str) -> Column:
    return _kind(name).isNull() | (_kind(name) == "VOID")


def parse_bodies(messages: DataFrame, as_of: dt.datetime | str | None = None, carry: list[str] | None = None) -> DataFrame:
    """Every message with its canonical columns (meaningless when it fails), ``parse_error`` (NULL,
    'json_decode_error' or 'parse_error'), ``parse_message`` and, for failures, ``raw``.

    ``messages`` needs ``message_id`` and the body bytes in ``data``; columns in ``carry``
    are kept. A chain of narrow projections, each naming its results so that no expression
    is repeated; no shuffle.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    carry = carry or []
    keep = ["message_id", *carry, "data"]
    text = F.col("data").cast("string")
    utf8 = is_valid_utf8(F.col("data"))
    staged = messages.select(*keep, utf8.alias("_utf8"), F.when(utf8, _only_value(text)).alias("_doc"))
    staged = staged.select("*", _top_kind(text).alias("_kind"))
    staged = staged.select("*", F.col("_doc").isNotNull().alias("_decoded"))
    is_object = F.col("_decoded") & F.col("_kind").startswith("OBJECT")
    fields = F.try_variant_get("_doc", "$", _FIELDS_STRUCT)
    staged = staged.select(
        *keep, "_utf8", "_decoded", "_kind", is_object.alias("_object"), F.when(is_object, fields).alias("_fields")
    )
    staged = staged.select(
        *keep, "_utf8", "_decoded", "_kind", "_object", *[F.col("_fields")[n].alias("_f_" + n) for n in BODY_FIELDS]
    )
    staged = staged.select("*", *[F.schema_of_variant(_field(n)).alias("_k_" + n) for n in BODY_FIELDS])

    # read once here, since parsing a time looks at its text many times
    staged = staged.select("*", *[_text_value(n).alias("_t_" + n) for n in TIME_FIELDS])

    values: dict[str, Column] = {"trip_id": _text_value("trip_id")}
    for name in TIME_FIELDS:
        values[name] = parse_iso_time(F.col("_t_" + name))
    for name in INTEGER_FIELDS:
        values[name] = _integer_value(name)
    for name in DOUBLE_FIELDS:
        values[name] = _double_value(name)
    staged = staged.select(
        *keep, "_utf8", "_decoded", "_kind", "_object", *["_k_" + n for n in BODY_FIELDS],
        *[values[n].alias("_v_" + n) for n in BODY_FIELDS],
    )

    def v(name: str) -> Column:
        return F.col("_v_" + name)

    problems: list[Column] = [
        F.when(~_absent_or_null("trip_id") & v("trip_id").isNull(), F.lit("trip_id: not a string"))
    ]
    for name in TIME_FIELDS:
        problems.append(F.when(~_absent_or_null(name) & v(name).isNull(), F.lit(f"{name}: not an ISO-8601 time")))
    for name in INTEGER_FIELDS:
        problems.append(F.when(~_absent_or_null(name) & v(name).isNull(), F.lit(f"{name}: not an integer")))
    for name in DOUBLE_FIELDS:
        problems.append(F.when(~_absent_or_null(name) & v(name).isNull(), F.lit(f"{name}: not a number")))
    for name in REQUIRED_FIELDS:
        problems.append(F.when(_absent_or_null(name), F.lit(f"{name}: field required")))
    problems.append(
        F.when(_kind("ingestion_timestamp") == "VOID", F.lit("ingestion_timestamp: null is not a time"))
    )
    for name, lo, hi in BOUNDS:
        problems.append(F.when(~bound_holds(v(name), lo, hi), F.lit(f"{name}: out of bounds")))
    staged = staged.select("*", F.coalesce(*problems).alias("_problem"))

    error = (
        F.when(~F.col("_utf8"), F.lit("parse_error"))
        .when(~F.col("_decoded"), F.lit("json_decode_error"))
        .when(~F.col("_object"), F.lit("parse_error"))
        .when(F.col("_problem").isNotNull(), F.lit("parse_error"))
    )
    message = (
        F.when(~F.col("_utf8"), F.lit("body is not valid UTF-8"))
        .when(~F.col("_decoded"), F.lit("body is not strict JSON"))
        .when(
            ~F.col("_object"),
            F.concat(F.lit("JSON value is not an object: "), F.coalesce(F.col("_kind"), F.lit("?"))),
        )
        .otherwise(F.col("_problem"))
    )
    staged = staged.select("*", error.alias("parse_error"))
    ok = F.col("parse_error").isNull()
    # canonical columns are meaningful only where parse_error is NULL; consumers filter on it
    outputs = {n: v(n) for n in BODY_FIELDS}
    outputs["ingestion_timestamp"] = F.when(
        _kind("ingestion_timestamp").isNull(), as_of_column(as_of)
    ).otherwise(v("ingestion_timestamp"))
    outputs["pickup_date"] = utc_day(v("pickup_datetime"))
    return fence(
        staged.select(
            "message_id",
            *carry,
            *[outputs[n].alias(n) for n in CLEAN_COLUMNS],
            "parse_error",
            F.when(~ok, message).alias("parse_message"),
            F.when(~ok, payload_excerpt(F.col("data"))).alias("raw"),
        )
    )


def fence(df: DataFrame) -> DataFrame:
    """Re-emit every row through a one-row generator.

    Later filters and projections cannot be inlined into the parse expressions below it: the
    optimizer would otherwise copy the whole parse into every filter that references a parsed
    column, once per reference. The rows and columns are unchanged.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parsed_events(parsed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Messages that parse: ``message_id`` (and ``carry``) plus the canonical columns."""
    return parsed.where(F.col("parse_error").isNull()).select("message_id", *(carry or []), *CLEAN_COLUMNS)


def attribute_mismatches(parsed: DataFrame) -> DataFrame:
    """Parsed messages whose ``trip_id`` or ``pickup_date`` attribute is not the body's, text compared
    exactly. ``parsed`` carries ``attributes``. An absent attribute is no mismatch."""
    rows = parsed_events(parsed, carry=["attributes"]).select(
        "message_id",
        F.col("attributes.trip_id").alias("attr_trip_id"),
        "trip_id",
        F.col("attributes.pickup_date").alias("attr_pickup_date"),
        "pickup_date",
    )
    found = F.array_compact(
        F.array(
            F.when(F.col("attr_trip_id") != F.col("trip_id"), F.lit("trip_id")),
            F.when(F.col("attr_pickup_date") != F.col("pickup_date").cast("string"), F.lit("pickup_date")),
        )
    )
    return rows.select("*", found.alias("mismatches")).where(F.size("mismatches") > 0)


def parse_dead_letters(parsed: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One dead letter per message that fails to parse: class, cause, excerpt and the clock."""
    return parsed.where(F.col("parse_error").isNotNull()).select(
        "message_id",
        F.col("parse_error").alias("error"),
        F.col("parse_message").alias("message"),
        "raw",
        as_of_column(as_of).alias("timestamp"),
    )


def classify_messages(
    messages: DataFrame, as_of: dt.datetime | str | None = None, carry: list[str] | None = None
) -> DataFrame:
    """Every message parsed and validated: canonical columns, ``parse_error``,
    ``parse_message``, ``raw``, ``is_valid``, ``errors``, ``warnings`` and a ``dead_error``
    class that is NULL exactly for the valid events."""
    parsed = parse_bodies(messages, as_of, carry)
    checked = validate(parsed, as_of)
    dead_error = F.when(F.col("parse_error").isNotNull(), F.col("parse_error")).when(
        ~F.col("is_valid"), F.lit("validation_failed")
    )
    return checked.withColumn("dead_error", dead_error)


def dead_letters(classified: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Parse and rule failures in one nullable-superset shape, repeats kept, from one scan."""
    is_parse = F.col("parse_error").isNotNull()
    is_rule = ~is_parse
    return classified.where(F.col("dead_error").isNotNull()).select(
        "message_id",
        F.col("dead_error").alias("error"),
        F.when(is_parse, F.col("parse_message")).alias("message"),
        F.when(is_parse, F.col("raw")).alias("raw"),
        F.when(is_parse, as_of_column(as_of)).alias("timestamp"),
        F.when(is_rule, F.col("errors")).alias("errors"),
        *[F.when(is_rule, F.col(c)).alias(c) for c in CLEAN_COLUMNS],
    ).select(*DEAD_LETTER_COLUMNS)


def valid_events(classified: DataFrame, carry: list[str] | None = None) -> DataFrame:
    return classified.where(F.col("dead_error").isNull()).select(*(carry or []), *CLEAN_COLUMNS)


def message_counts(classified: DataFrame) -> DataFrame:
    """One row: messages, dead letters by class, valid events, and distinct (trip, day) among
    the valid ones, from one scan. The distinct count is planned as a two-phase aggregate,
    never one task's set."""
    valid = F.col("dead_error").isNull()
    return classified.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("dead_error") == "json_decode_error").alias("json_decode_errors"),
        F.count_if(F.col("dead_error") == "parse_error").alias("parse_errors"),
        F.count_if(F.col("dead_error") == "validation_failed").alias("validation_failed"),
        F.count_if(valid).alias("valid"),
        F.count_distinct(F.when(valid, F.struct("trip_id", "pickup_date"))).alias("deduplicated"),
    )


def iso_time_texts(messages: DataFrame) -> DataFrame:
    """For each body that is a JSON object with a string ``pickup_datetime``: the text and its
    UTC instant (NULL when the text is not an ISO-8601 time)."""
    text = F.col("data").cast("string")
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.when(is_valid_utf8(F.col("data")), _only_value(text))
    staged = messages.select("message_id", doc.alias("_doc")).select(
        "*", F.schema_of_variant("_doc").alias("_kind")
    )
    pickup = F.try_variant_get("_doc", "$.pickup_datetime", "variant")
    staged = staged.where(F.col("_kind").startswith("OBJECT")).select("message_id", pickup.alias("_p"))
    return staged.where(F.schema_of_variant("_p") == "STRING").select(
        "message_id",
        F.try_variant_get("_p", "$", "string").alias("pickup_text"),
        parse_iso_time(F.try_variant_get("_p", "$", "string")).alias("pickup_utc"),
    )


def excerpts(messages: DataFrame) -> DataFrame:
    """Per message: the bounded lossy-UTF-8 excerpt of the body and whether it was valid UTF-8."""
    return messages.select(
        "message_id", payload_excerpt(F.col("data")).alias("excerpt"), is_valid_utf8(F.col("data")).alias("valid_utf8")
    )
