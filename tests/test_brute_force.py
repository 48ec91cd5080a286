"""Jobs without a SQL restatement, checked against plain Python and NumPy
on sf0.01."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import numpy as np
import pytest

from lotscope.plans import jobs
from lotscope.sources.readings import load_readings, read_table
from lotscope.streaming import jobs as stream_jobs


def test_resampled_curves_match_numpy(spark, sf_mid):
    r = load_readings(spark, sf_mid, ["batch", "ts", "temp_bottom"]).toPandas()
    r = r[r.batch.notna()]
    got = jobs.resample_curves(spark, sf_mid).toPandas().set_index(["batch", "g"])["value"]
    checked = 0
    for b, g in r.groupby("batch"):
        g = g.assign(nullts=g.ts.isna()).sort_values(["nullts", "ts", "seq"])
        v = g["temp_bottom"].to_numpy(dtype=float)
        n = len(v)
        ok = ~np.isnan(v)
        if n < 5 or ok.sum() < 2:
            assert b not in got.index.get_level_values(0)
            continue
        pos = np.arange(n)[ok]
        vals = v[ok]
        x = np.array([k * (n - 1) / 99 for k in range(100)])
        expect = np.interp(x, pos, vals)
        lo, hi = x < pos[0], x > pos[-1]
        expect[lo] = vals[0] + (x[lo] - pos[0]) * (vals[1] - vals[0]) / (pos[1] - pos[0])
        expect[hi] = vals[-1] + (x[hi] - pos[-1]) * (vals[-1] - vals[-2]) / (pos[-1] - pos[-2])
        assert np.allclose(got.loc[b].sort_index().to_numpy(), expect, rtol=1e-9, atol=1e-9), b
        checked += 1
    assert checked > 10


def test_polynomial_trend_matches_polyfit(spark, sf_mid):
    r = load_readings(spark, sf_mid, ["ts", "temp_bottom"]).toPandas()
    r = r.assign(nullts=r.ts.isna()).sort_values(["nullts", "ts", "seq"]).reset_index(drop=True)
    keep = r["temp_bottom"].notna()
    coef = np.polyfit(np.arange(len(r))[keep], r["temp_bottom"][keep], 2)
    got = jobs.polynomial_trend(spark, sf_mid).toPandas().sort_values("i")
    x = np.array([i * (len(r) - 1) / 99 for i in range(100)])
    assert np.allclose(got["x"], x)
    assert np.allclose(got["fitted"], np.polyval(coef, x), rtol=1e-7, atol=1e-7)


NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = {"", "NA", "nan", "NaN"}


def _time(s):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S.%f"):
        try:
            t = dt.datetime.strptime(s, fmt)
        except ValueError:
            continue
        if fmt.endswith("%f") and len(s.split(".")[-1]) != 3:
            continue
        return t
    return None


def test_ingest_matches_python_parse(spark, sf_mid):
    lines = {(r.file_name, r.line_no): r.line for r in read_table(spark, sf_mid, "export_lines").collect()}
    dic = {r.header: r.channel for r in read_table(spark, sf_mid, "channel_dictionary").collect()
           if r.role != "ignored" and r.channel}
    files = {}
    for (f, n), text in lines.items():
        files.setdefault(f, {})[n] = text.removesuffix("\r")
    expect = {}
    for f, rows in files.items():
        header = next(csv.reader([rows[1].removeprefix("\ufeff")])) if 1 in rows else []
        idx = {}
        for i, h in enumerate(header):
            if h in dic and dic[h] not in idx:
                idx[dic[h]] = i
        for n, text in rows.items():
            if n == 1:
                continue
            fields = next(csv.reader([text]), [])
            if not fields:
                fields = [""]

            def get(c):
                i = idx.get(c)
                if i is None or i >= len(fields) or fields[i] in MISSING:
                    return None
                return fields[i]
            if len(fields) < 2 or get("batch") is None:
                continue
            nums = [float(v) if v is not None and NUMBER.match(v) else None for v in
                    (get(c) for c in ("level", "temp_bottom", "temp_top", "temp_reactor", "agitation",
                                      "impurity_a", "impurity_b", "impurity_c"))]
            ts = get("ts")
            expect[(f, n)] = (get("batch"), get("step"), _time(ts) if ts else None, *nums)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in jobs.ingest_exports(spark, sf_mid).collect()}
    assert set(got) == set(expect)
    for k, row in expect.items():
        for a, b in zip(got[k], row):
            assert (a is None and b is None) or (isinstance(a, float) and math.isclose(a, b)) or a == b, (k, got[k], row)


def _within_rank_error(values, q, p):
    v = sorted(values)
    n = len(v)
    lo = min(max(math.floor(p * (n - 1) - 0.01 * n), 0), n - 1)
    hi = min(max(math.ceil(p * (n - 1) + 0.01 * n), 0), n - 1)
    return v[lo] <= q <= v[hi]


def test_profile_sketch_within_rank_error(spark, sf_mid):
    from lotscope.schema import DOUBLE_COLUMNS
    pdf = load_readings(spark, sf_mid, list(DOUBLE_COLUMNS)).toPandas()
    for r in jobs.profile_approx(spark, sf_mid).collect():
        vals = pdf[r["column"]].dropna().tolist()
        assert r["n"] == len(vals)
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert _within_rank_error(vals, r[name], p), (r["column"], name)


@pytest.mark.parametrize("job", [jobs.curve_envelope_approx, stream_jobs.stream_curve_envelope])
def test_envelope_sketch_within_rank_error(spark, sf_mid, job):
    from lotscope.plans.sql_equivalents import CURATED, _PROGRESS
    from tests.compare import duckdb_rows
    _, rows = duckdb_rows(sf_mid, f"WITH {CURATED}, {_PROGRESS} SELECT progress, list(value) FROM pv2 GROUP BY 1")
    values = dict(rows)
    got = job(spark, sf_mid).collect()
    assert {r["progress"] for r in got} == set(values)
    for r in got:
        vals = values[r["progress"]]
        assert r["n"] == len(vals) and r["min"] == min(vals) and r["max"] == max(vals)
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            assert _within_rank_error(vals, r[name], p), (r["progress"], name)
