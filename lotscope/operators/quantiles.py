"""Exact and approximate quantiles per group.

Equal values of a group are counted first, so a value shared by many rows is
one row afterwards.  The distinct values are range-sorted with running counts
(:func:`running_counts`), and the order statistics around each requested
fraction are picked out by position and interpolated.  No task holds a whole
group.

Interpolation is linear between order statistics: for fraction ``p`` of
``n`` sorted values ``v``, ``h = p * (n - 1)`` and the result is
``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])``
(1, 2, 3, 4 give 1.75, 2.5, 3.25 for 0.25, 0.5, 0.75).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.operators.positions import running_counts

_ROWS, _BEFORE, _N = "__qrows", "__qbefore", "__qn"


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    fractions: Mapping[str, float], aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``by`` group holding at least one non-null ``value``:
    the group keys, ``n`` (non-null count), one column per entry of
    ``fractions`` (output name -> fraction in [0, 1]) and the extra
    aggregates ``aggs`` over the group's non-null values."""
    by = list(by)
    vals = df.select(*by, value).filter(F.col(value).isNotNull())
    counted = vals.groupBy(*by, value).agg(F.count(F.lit(1)).alias(_ROWS))
    ranked = running_counts(counted, by, value, _ROWS, _BEFORE, _N)
    picked = [F.first(_N).alias("n")]
    for name, p in fractions.items():
        h = (F.col(_N) - 1).cast("double") * F.lit(float(p))
        for end, place in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            here = (F.col(_BEFORE) <= place) & (place < F.col(_BEFORE) + F.col(_ROWS))
            picked.append(F.max(F.when(here, F.col(value))).alias(f"__{end}_{name}"))
        picked.append(F.first(h - F.floor(h)).alias(f"__fr_{name}"))
    outs = [F.col(c) for c in by] + [F.col("n")]
    for name in fractions:
        lo_v, hi_v, fr = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__fr_{name}")
        outs.append(F.when(fr == 0, lo_v).otherwise(lo_v + fr * (hi_v - lo_v)).alias(name))
    found = ranked.groupBy(*by).agg(*picked).select(*outs)
    if not aggs:
        return found
    others = vals.groupBy(*by).agg(*aggs).withColumnsRenamed({c: f"__k_{c}" for c in by})
    same = [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in by]
    return found.join(others, same).drop(*(f"__k_{c}" for c in by))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str,
                     fractions: Mapping[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with ``percentile_approx``: a mergeable sketch of
    bounded size per group, with rank error about ``1 / accuracy``."""
    names = list(fractions)
    probs = F.array(*[F.lit(float(fractions[n])) for n in names])
    q = F.percentile_approx(F.col(value), probs, accuracy)
    grouped = df.groupBy(*by).agg(q.alias("__q"))
    return grouped.select(*by, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
