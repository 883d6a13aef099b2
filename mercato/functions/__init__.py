"""Column expressions used across the cleaning and report plans.

Every function returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; none of them is a Python UDF.
"""

from mercato.functions.dates import floor_days_between, month_start
from mercato.functions.math import cents, half_up, pct, pct_half_up, ratio_half_up, round_money
from mercato.functions.parsing import parse_decimal, parse_double, parse_integral, parse_timestamp
from mercato.functions.text import strip_unicode, title_case_letter_runs

__all__ = [
    "floor_days_between", "month_start", "cents", "half_up", "pct", "pct_half_up",
    "ratio_half_up", "round_money",
    "parse_decimal", "parse_double", "parse_integral", "parse_timestamp",
    "strip_unicode", "title_case_letter_runs",
]
