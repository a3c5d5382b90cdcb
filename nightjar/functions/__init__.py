"""Column expressions shared by the operators."""

from nightjar.functions.predicates import differs, in_day_range, is_live, live_flag, on_day, wall_date
from nightjar.functions.numbers import loose_bigint, loose_decimal

__all__ = ["differs", "is_live", "live_flag", "on_day", "in_day_range", "wall_date", "loose_bigint", "loose_decimal"]
