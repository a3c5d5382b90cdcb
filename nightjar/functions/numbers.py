"""Lenient numeric reads for vendor JSON.

The feed sends numbers as JSON numbers, quoted strings (``"4500"``) or with a trailing ``.0``.
Fields are parsed as text first, then read here. ``try_cast`` keeps ANSI mode from failing the
job on a bad value; such values become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any BIGINT with room for fraction digits before truncation.
_WIDE = "decimal(38,18)"


def loose_bigint(text: Column) -> Column:
    """BIGINT from a JSON number or numeric string; fractions truncate toward zero.

    Integers take the exact path; anything else goes through a wide decimal so ``4500.0`` and
    ``"4.5e3"`` read as 4500. Unreadable or out-of-range values give NULL.
    """
    return F.coalesce(text.try_cast("bigint"), text.try_cast(_WIDE).try_cast("bigint"))


def loose_decimal(text: Column, precision: int = 5, scale: int = 2) -> Column:
    """DECIMAL(precision, scale) from a JSON number or numeric string; NULL when it does not fit."""
    return text.try_cast(f"decimal({precision},{scale})")
