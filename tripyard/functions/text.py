"""Byte and text expressions for message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCERPT_CHARS = 1000


def utf8_text(body: Column) -> Column:
    """Body bytes as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", body.cast("string"))


def is_valid_utf8(body: Column) -> Column:
    return F.call_function("is_valid_utf8", body.cast("string"))


def payload_excerpt(body: Column, chars: int = EXCERPT_CHARS) -> Column:
    """A safe, bounded excerpt: the lossy UTF-8 text cut to its first ``chars`` characters."""
    return F.substring(utf8_text(body), 1, chars)
