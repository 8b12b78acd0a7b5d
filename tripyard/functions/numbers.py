"""Number-to-text expressions that reproduce the producers' Python text forms.

Fixed-decimal text rounds half to even on the exact binary value, which SQL ``format_number``
with a pattern does; ``format_string('%.2f')`` does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(value: Column, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals, half to even, no grouping."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", value, F.lit(pattern))


def grouped_count(value: Column) -> Column:
    """Whole number with comma thousands separators."""
    return F.call_function("format_number", value, F.lit("#,##0"))


# JVM double text in exponent form: sign, first digit, remaining digits, exponent.
_JAVA_EXPONENT = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def float_text(value: Column) -> Column:
    """Shortest round-trip text of a double in Python's layout ('25.5', '10.0', '1e-05').

    The JVM writes magnitudes below 1e-3 or from 1e7 on in exponent form ('1.0E7'), while
    Python uses fixed notation for exponents -4 to 15; the digits are the same.
    """
    s = value.cast("string")
    sign = F.regexp_extract(s, _JAVA_EXPONENT, 1)
    lead = F.regexp_extract(s, _JAVA_EXPONENT, 2)
    rest = F.regexp_replace(F.regexp_extract(s, _JAVA_EXPONENT, 3), "0+$", "")
    exp = F.regexp_extract(s, _JAVA_EXPONENT, 4).cast("int")
    digits = F.concat(lead, rest)
    n = F.length(digits)
    # Python fixed notation for -4 <= exponent < 16
    big = F.when(
        n <= exp + 1, F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0"))
    ).otherwise(F.concat(F.substring(digits, 1, exp + 1), F.lit("."), F.substring(digits, exp + 2, 400)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    fixed = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    scientific = F.concat(
        sign,
        lead,
        F.when(rest == "", F.lit("")).otherwise(F.concat(F.lit("."), rest)),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(value), F.lit("nan"))
        .when(value == float("inf"), F.lit("inf"))
        .when(value == float("-inf"), F.lit("-inf"))
        .when(~s.rlike(_JAVA_EXPONENT), s)
        .when((exp >= -4) & (exp < 16), fixed)
        .otherwise(scientific)
    )
