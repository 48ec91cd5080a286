"""Column expressions shared by the operators."""

from lotscope.functions.columns import (
    ceil_div,
    floor_div,
    clean_double,
    elapsed_seconds,
    safe_corr,
    safe_divide,
    time_order,
)

__all__ = [
    "ceil_div",
    "floor_div",
    "clean_double",
    "elapsed_seconds",
    "safe_corr",
    "safe_divide",
    "time_order",
]
