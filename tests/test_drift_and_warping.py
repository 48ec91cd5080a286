"""Slow drift and warped comparison against plain loops."""

from __future__ import annotations

import numpy as np
import pytest

from lotscope.operators import drift
from lotscope.operators.warping import warped_distance
from lotscope.plans import jobs
from lotscope.schema import REFERENCE_BATCH
from lotscope.sources.readings import load_readings


def plain_warp(a, b, band):
    best = {}
    for i in range(len(a)):
        for j in range(len(b)):
            if abs(i - j) <= band:
                before = [best[p] for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p in best]
                best[i, j] = abs(a[i] - b[j]) + (min(before) if before else 0)
    return best[len(a) - 1, len(b) - 1]


def test_warped_distance_equals_a_plain_dynamic_programme():
    rng = np.random.default_rng(1)
    for band, points in ((0, 5), (2, 9), (10, 30), (10, 4)):
        a, b = rng.normal(size=(2, 6, points)).cumsum(axis=2)
        assert np.allclose(warped_distance(a, b, band), [plain_warp(x, y, band) for x, y in zip(a, b)])
    curve = np.sin(np.arange(100) / 9)
    late = np.concatenate([np.full(7, curve[0]), curve[:-7]])
    assert warped_distance(late[None], curve[None], 10)[0] < 0.1 * np.abs(late - curve).sum()


def test_warped_deviation_report(spark, sf_mid):
    got = jobs.warped_deviation_report(spark, sf_mid).toPandas().set_index(["batch", "step"])
    assert REFERENCE_BATCH not in got.index.get_level_values("batch") and len(got) > 50
    assert (got["warped_gap"] >= 0).all() and (got["warped_gap"] <= got["plain_gap"] + 1e-9).all()
    r = load_readings(spark, sf_mid, ["batch", "step", "ts", "temp_bottom"]).toPandas().sort_values(["ts", "seq"], na_position="last")

    def curve(batch, step):
        v = r[(r["batch"] == batch) & (r["step"] == step)]["temp_bottom"].to_numpy(float)
        known = np.flatnonzero(~np.isnan(v))
        at = np.arange(100) * (len(v) - 1) / 99
        pair = np.clip(np.searchsorted(known, at, side="right") - 1, 0, len(known) - 2)
        p, q = known[pair], known[pair + 1]
        return v[p] + (at - p) * (v[q] - v[p]) / (q - p)

    for (batch, step), row in got.iloc[::17].iterrows():
        a, b = curve(batch, step), curve(REFERENCE_BATCH, step)
        assert np.isclose(row["plain_gap"], np.abs(a - b).mean()) and np.isclose(row["warped_gap"], plain_warp(a, b, 10) / 100)


def plain_drift(r):
    """Episodes by a loop over the readings of each step."""
    r = r.dropna(subset=["batch", "step"]).sort_values(["ts", "seq"], na_position="last")
    group = r.groupby(["batch", "step"])
    n = group["seq"].transform("size")
    r = r.assign(percent=(100 * group.cumcount() // (n - 1).clip(lower=1)))
    r["gap"] = r["temp_bottom"] - r.groupby(["step", "percent"])["temp_bottom"].transform("median")
    episodes = []
    for step, rows in r.dropna(subset=["ts", "gap"]).groupby("step"):
        mean, smoothed = 0.0, []
        for gap in rows["gap"]:
            mean = 0.05 * gap + 0.95 * mean
            smoothed.append(mean)
        s = np.array(smoothed)
        side = np.sign(s - s.mean()) * (np.abs(s - s.mean()) > 3 * s.std(ddof=1))
        starts = np.flatnonzero((side != 0) & (side != np.concatenate([[0], side[:-1]])))
        for a in starts:
            b = a
            while b + 1 < len(s) and side[b + 1] == side[a]:
                b += 1
            part = s[a:b + 1]
            episodes.append((step, int(rows["seq"].iloc[a]), b - a + 1, part[np.argmax(np.abs(part - s.mean()))]))
    return sorted(episodes)


@pytest.mark.parametrize("parts", [None, 1, 23])
def test_drift_equals_a_sequential_loop(spark, sf_mid, parts):
    readings = load_readings(spark, sf_mid, ["batch", "step", "ts", "temp_bottom"])
    smoothed = drift.smooth(drift.usual_gaps(readings), parts=parts)
    got = sorted((r["step"], r["start_seq"], r["readings"], r["peak"]) for r in drift.drift_episodes(smoothed).collect())
    want = plain_drift(readings.toPandas())
    assert [g[:3] for g in got] == [w[:3] for w in want] and len(want) > 0
    assert np.allclose([g[3] for g in got], [w[3] for w in want])
