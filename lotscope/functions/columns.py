"""Small column expressions, all JVM-side built-ins.

Spark runs with ANSI mode on, so a division by zero raises; every ratio here
goes through ``try_divide`` and yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotscope.schema import SEQ, TS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """NaN becomes NULL, so it neither sorts above every number nor spreads
    through sums."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def safe_divide(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate that yields NULL instead of
    raising on a constant column.  Constants are detected exactly by
    ``min = max`` over the complete pairs, because the co-moment of an
    inexact constant can come out as a tiny non-zero number."""
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    constant = (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(constant, F.lit(None).cast("double")).otherwise(r)


def time_order() -> list[Column]:
    """Time order of readings: ts ascending, missing ts last, then file order."""
    return [F.col(TS).asc_nulls_last(), F.col(SEQ).asc()]


def elapsed_seconds(ts: str | Column, origin: str | Column) -> Column:
    """Seconds from ``origin`` to ``ts`` at microsecond precision."""
    return elapsed_micros(ts, origin) / F.lit(1_000_000.0)


def elapsed_micros(ts: str | Column, origin: str | Column) -> Column:
    """Microseconds from ``origin`` to ``ts`` as a double.

    Times without a zone are subtracted as they are: functions such as
    ``timestamp_diff`` would read them in the session's zone, where an hour
    may be missing."""
    return ((col(ts) - col(origin)).cast("decimal(20,6)") * 1_000_000).cast("double")


def floor_div(num: Column, den: Column) -> Column:
    """Floor of an integer division for non-negative integers, exact."""
    n = num.cast("long")
    d = den.cast("long")
    return ((n - F.pmod(n, d)) / d).cast("long")


def ceil_div(num: Column, den: Column) -> Column:
    """Ceiling of an integer division for non-negative integers, exact."""
    n = num.cast("long")
    d = den.cast("long")
    return floor_div(n + d - F.lit(1), d)
