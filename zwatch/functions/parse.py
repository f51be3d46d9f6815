"""Strict text-to-type parsing of raw export columns.

Raw tables carry measures and event times as text. A value is accepted only
when the whole text spells a value of the target type; anything else becomes
NULL instead of failing the job. Spark's own casts are more lenient (they
accept ``NaN``, ``Infinity``, ``1e3`` or ``2026-3-1``), so every cast is
guarded by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around numeric text before it is validated.
WHITESPACE = " \t\n\r\f\v"

# Plain decimal notation: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Whole numbers: optional sign and digits only ("1,000" and "1.5" fail).
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

# Event times are exported in exactly this form, without a zone.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove surrounding white space."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to double; NULL for empty, malformed, NaN or infinite."""
    text = strip_text(c)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(_INF)), value)


def parse_whole(c: Column | str, type_name: str = "int") -> Column:
    """Whole-number text to ``int`` or ``bigint``; NULL when malformed or out of range."""
    text = strip_text(c)
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast(type_name))


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real calendar time to ``timestamp_ntz``."""
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_flag(c: Column | str) -> Column:
    """``true``/``false`` in any letter case to boolean; other text to NULL."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def is_cast_failure(raw: Column | str, parsed: Column | str) -> Column:
    """True where non-empty text did not survive parsing."""
    raw = _col(raw)
    return raw.isNotNull() & (strip_text(raw) != "") & _col(parsed).isNull()
