"""The jobs restated as DuckDB SQL.

Each constant computes, over views named after the raw tables
(``readings``, ``segment_log``, ``picks``, ...), what the job of the same
name returns.  They are written independently of the Spark code (plain
window functions and exact quantiles over whole groups, which is fine at
test scale) and serve as a second opinion in the tests.
"""

from __future__ import annotations

_CHANNELS = ("level", "temp_bottom", "temp_top", "temp_reactor", "agitation",
             "impurity_a", "impurity_b", "impurity_c")

# Curated readings: one row per seq, NaN as NULL.
CURATED = "r AS (SELECT DISTINCT ON (seq) seq, batch, step, ts, " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _CHANNELS) + " FROM readings)"

CLEAN_READINGS_SQL = f"WITH {CURATED} SELECT * FROM r"

INDEX_PROGRESS_SQL = f"""WITH {CURATED},
p AS (SELECT seq, batch, step,
        row_number() OVER (PARTITION BY batch, step ORDER BY seq) - 1 AS pos,
        count(*) OVER (PARTITION BY batch, step) AS n
      FROM r WHERE batch IS NOT NULL AND step IS NOT NULL)
SELECT seq, batch, step, pos,
  CASE WHEN n = 1 THEN 0.0::DOUBLE ELSE pos::DOUBLE * 100.0::DOUBLE / (n - 1)::DOUBLE END AS progress
FROM p"""

WITH_POSITION_SQL = f"""WITH {CURATED}
SELECT seq, batch,
  row_number() OVER (PARTITION BY batch ORDER BY seq) - 1 AS pos_file,
  row_number() OVER (PARTITION BY batch ORDER BY ts ASC NULLS LAST, seq) - 1 AS pos_time
FROM r WHERE batch IS NOT NULL"""

TIME_PROGRESS_SQL = f"""WITH {CURATED},
b AS (SELECT batch, min(ts) AS t0, max(ts) AS t1 FROM r WHERE batch IS NOT NULL GROUP BY batch)
SELECT seq, r.batch,
  CAST(round_even((epoch_us(ts) - epoch_us(t0))::DOUBLE
       / NULLIF(epoch_us(t1) - epoch_us(t0), 0)::DOUBLE * 100.0::DOUBLE, 0) AS INTEGER) AS progress
FROM r JOIN b ON r.batch = b.batch"""

ALIGN_ELAPSED_SQL = f"""WITH {CURATED},
b AS (SELECT batch, min(ts) AS t0 FROM r WHERE batch IS NOT NULL GROUP BY batch)
SELECT seq, r.batch, (epoch_us(ts) - epoch_us(t0))::DOUBLE / 1000000.0::DOUBLE AS elapsed_s
FROM r JOIN b ON r.batch = b.batch"""

ELIGIBLE_BATCHES_SQL = f"""WITH {CURATED}
SELECT batch, count(*) AS n_rows, count(temp_bottom) AS n_valid
FROM r WHERE batch IS NOT NULL GROUP BY batch
HAVING count(*) >= 5 AND count(temp_bottom) >= 2"""

FILTER_BATCH_STEP_SQL = f"""WITH {CURATED}
SELECT * FROM r WHERE batch = 'VAL-24-0001' AND step = 'Synthèse'"""

FILTER_BATCHES_SQL = f"""WITH {CURATED}
SELECT seq, batch, step, ts, temp_bottom, temp_top, temp_reactor FROM r
WHERE batch IN (SELECT batch FROM segment_log WHERE action = 'add' AND batch IS NOT NULL)"""

FILTER_DATES_SQL = f"""WITH {CURATED}
SELECT seq, batch, step, ts, temp_bottom FROM r
WHERE ts >= TIMESTAMP '2024-06-01 00:00:00' AND ts < TIMESTAMP '2024-07-01 00:00:00'"""

DROP_INCOMPLETE_SQL = f"""WITH {CURATED}
SELECT seq, batch, step, ts, level, temp_bottom, temp_top, temp_reactor, agitation FROM r
WHERE level IS NOT NULL AND temp_bottom IS NOT NULL AND temp_top IS NOT NULL
  AND temp_reactor IS NOT NULL AND agitation IS NOT NULL"""

FILTER_PROGRESS_SQL = f"""WITH {CURATED},
p AS (SELECT seq, batch, step, temp_bottom,
        row_number() OVER (PARTITION BY batch, step ORDER BY seq) - 1 AS pos,
        greatest(count(*) OVER (PARTITION BY batch, step) - 1, 1) AS m
      FROM r WHERE batch IS NOT NULL AND step IS NOT NULL),
k AS (SELECT * FROM p WHERE 20 * m <= 100 * pos AND 100 * pos <= 80 * m)
SELECT seq, batch, step, pos::DOUBLE * 100.0::DOUBLE / m::DOUBLE AS progress,
  row_number() OVER (PARTITION BY batch, step ORDER BY seq) - 1 AS new_pos, temp_bottom
FROM k"""

SEGMENT_BOUNDS_SQL = """SELECT selection_id, batch, min(pos) AS start_pos, max(pos) AS end_pos,
  count(DISTINCT pos) AS n_points FROM picks GROUP BY selection_id, batch"""

_LIVE_SEGMENTS = """e AS (SELECT DISTINCT ON (event_id) * FROM segment_log),
seq_ev AS (SELECT e.*, CASE WHEN action = 'add' AND batch IS NOT NULL AND start_pos IS NOT NULL
             AND end_pos IS NOT NULL AND start_pos <= end_pos THEN 1
           WHEN action = 'delete' THEN 0 END AS kind FROM e),
last_ev AS (SELECT * FROM seq_ev WHERE kind IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY event_id DESC) = 1),
live AS (SELECT selection_id, batch, start_pos, end_pos, "at" AS added_at FROM last_ev WHERE kind = 1)"""

SEGMENT_CATALOG_SQL = f"WITH {_LIVE_SEGMENTS} SELECT * FROM live"

_TIME_POS = """tp AS (SELECT *, row_number() OVER (PARTITION BY batch ORDER BY ts ASC NULLS LAST, seq) - 1 AS pos
               FROM r WHERE batch IS NOT NULL)"""

CUT_SEGMENTS_SQL = f"""WITH {CURATED}, {_LIVE_SEGMENTS}, {_TIME_POS}
SELECT s.selection_id, tp.batch, tp.pos, tp.seq, tp.step, tp.ts, tp.level, tp.temp_bottom, tp.temp_top,
  tp.temp_reactor, tp.agitation, tp.impurity_a, tp.impurity_b, tp.impurity_c
FROM live s JOIN tp ON tp.batch = s.batch AND tp.pos BETWEEN s.start_pos AND s.end_pos"""

PICK_SEGMENT_CUT_SQL = f"""WITH {CURATED}, {_TIME_POS},
s AS (SELECT selection_id, batch, min(pos) AS start_pos, max(pos) AS end_pos FROM picks
      GROUP BY selection_id, batch)
SELECT s.selection_id, tp.batch, tp.pos, tp.seq, tp.step, tp.ts, tp.temp_bottom, tp.temp_top, tp.temp_reactor
FROM s JOIN tp ON tp.batch = s.batch AND tp.pos BETWEEN s.start_pos AND s.end_pos"""

SEGMENT_OVERLAY_SQL = f"""WITH {CURATED}, {_LIVE_SEGMENTS}, {_TIME_POS},
cut AS (SELECT s.selection_id, tp.* FROM live s JOIN tp ON tp.batch = s.batch
        AND tp.pos BETWEEN s.start_pos AND s.end_pos),
pb AS (SELECT batch, min(ts) AS t0,
         arg_min_null(impurity_a, pos * 1000000000 + selection_id) AS first_a FROM cut GROUP BY batch),
g AS (SELECT min(impurity_a) AS lo, max(impurity_a) AS hi FROM cut)
SELECT cut.selection_id, cut.batch, cut.pos,
  (epoch_us(cut.ts) - epoch_us(pb.t0))::DOUBLE / 1000000.0::DOUBLE AS elapsed_s,
  cut.temp_bottom AS value,
  CASE WHEN g.hi = g.lo THEN NULL
       ELSE CAST(floor((pb.first_a - g.lo) / (g.hi - g.lo) * 10) AS INTEGER) END AS grade
FROM cut JOIN pb ON cut.batch = pb.batch, g"""

_PAIRS = """sp AS (SELECT batch, step, temp_bottom AS value,
        row_number() OVER (PARTITION BY batch, step ORDER BY seq) - 1 AS pos
      FROM r WHERE batch IS NOT NULL AND step IS NOT NULL),
pairs AS (SELECT o.batch, o.step, o.pos, o.value, f.value AS ref_value, abs(o.value - f.value) AS diff
          FROM sp o JOIN sp f ON f.batch = 'VAL-24-0001' AND o.step = f.step AND o.pos = f.pos
          WHERE o.batch <> 'VAL-24-0001'),
th AS (SELECT p.*, 0.2 * max(diff) OVER (PARTITION BY batch, step) AS threshold,
         count(*) OVER (PARTITION BY batch, step) AS paired FROM pairs p)"""

COMPARE_TO_REFERENCE_SQL = f"WITH {CURATED}, {_PAIRS} SELECT * FROM pairs"

DEVIATION_POINTS_SQL = f"""WITH {CURATED}, {_PAIRS}
SELECT batch, step, pos, diff, threshold FROM th WHERE diff > threshold"""

DEVIATION_ZONES_SQL = f"""WITH {CURATED}, {_PAIRS},
d AS (SELECT *, pos - row_number() OVER (PARTITION BY batch, step ORDER BY pos) AS island
      FROM th WHERE diff > threshold)
SELECT batch, step, min(pos) AS start_pos, max(pos) AS end_pos, max(pos) - min(pos) + 1 AS length,
  (max(pos) - min(pos) + 1)::DOUBLE * 100.0::DOUBLE / any_value(paired)::DOUBLE AS pct
FROM d GROUP BY batch, step, island"""

DEVIATION_REPORT_SQL = f"""WITH {CURATED}, {_PAIRS}
SELECT batch, step, count(*) AS paired, count(*) FILTER (WHERE diff > threshold) AS deviating,
  any_value(threshold) AS threshold, max(diff) AS max_diff, avg(diff) AS mean_diff,
  (count(*) FILTER (WHERE diff > threshold))::DOUBLE * 100.0::DOUBLE / count(*)::DOUBLE AS pct
FROM th GROUP BY batch, step"""

DEVIATION_OUTCOMES_SQL = f"""WITH {CURATED}, {_PAIRS},
s AS (SELECT batch, count(*) AS paired, count(*) FILTER (WHERE diff > threshold) AS deviating
      FROM th GROUP BY batch),
o AS (SELECT batch, arg_min(impurity_a, seq) AS impurity_a, arg_min(impurity_b, seq) AS impurity_b,
        arg_min(impurity_c, seq) AS impurity_c FROM r WHERE batch IS NOT NULL GROUP BY batch)
SELECT s.batch, paired, deviating, deviating::DOUBLE * 100.0::DOUBLE / paired::DOUBLE AS pct,
  impurity_a, impurity_b, impurity_c
FROM s LEFT JOIN o ON s.batch = o.batch"""

_PROGRESS = """b AS (SELECT batch, min(ts) AS t0, max(ts) AS t1 FROM r WHERE batch IS NOT NULL GROUP BY batch),
pv AS (SELECT r.batch, CAST(round_even((epoch_us(ts) - epoch_us(t0))::DOUBLE
          / NULLIF(epoch_us(t1) - epoch_us(t0), 0)::DOUBLE * 100.0::DOUBLE, 0) AS INTEGER) AS progress,
          temp_bottom AS value
       FROM r JOIN b ON r.batch = b.batch),
pv2 AS (SELECT * FROM pv WHERE progress IS NOT NULL AND value IS NOT NULL)"""

BATCH_CURVES_SQL = f"""WITH {CURATED}, {_PROGRESS}
SELECT batch, progress, count(*) AS n, quantile_cont(value, 0.5) AS median FROM pv2 GROUP BY batch, progress"""

GOLDEN_CURVE_REPORT_SQL = f"""WITH {CURATED}, {_PROGRESS},
c AS (SELECT progress, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
        min(value) AS min, max(value) AS max FROM pv2 GROUP BY progress)
SELECT progress, n, mean, median,
  avg(mean) OVER (ORDER BY progress ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smoothed,
  q25, q75, min, max FROM c"""

TIME_TREND_EXPORT_SQL = f"""WITH {CURATED},
u AS (SELECT ts, temp_bottom FROM r WHERE ts IS NOT NULL AND temp_bottom IS NOT NULL),
bk AS (SELECT make_timestamp((floor(epoch_us(ts) / 3600000000) * 3600000000)::BIGINT) AS bucket_start,
         avg(temp_bottom) AS mean FROM u GROUP BY 1),
rk AS (SELECT *, row_number() OVER (ORDER BY bucket_start) - 1 AS i, count(*) OVER () AS m FROM bk)
SELECT bucket_start, strftime(bucket_start, '%d/%m/%Y %H:%M') AS label, mean FROM rk
WHERE (SELECT count(*) FROM u) >= 3
  AND i % (CASE WHEN m > 100 THEN m // 100 + 1 ELSE 1 END) = 0"""

DAILY_TREND_SQL = f"""WITH {CURATED},
u AS (SELECT ts, temp_bottom FROM r WHERE ts IS NOT NULL AND temp_bottom IS NOT NULL),
bk AS (SELECT make_timestamp((floor(epoch_us(ts) / 86400000000) * 86400000000)::BIGINT) AS bucket_start,
         avg(temp_bottom) AS mean FROM u GROUP BY 1),
rk AS (SELECT *, row_number() OVER (ORDER BY bucket_start) - 1 AS i, count(*) OVER () AS m FROM bk)
SELECT bucket_start, strftime(bucket_start, '%d/%m/%Y') AS label, mean FROM rk
WHERE (SELECT count(*) FROM u) >= 3
  AND i % (CASE WHEN m > 100 THEN m // 100 + 1 ELSE 1 END) = 0"""

BATCH_STATS_SQL = f"""WITH {CURATED}
SELECT batch, count(temp_bottom) AS n, avg(temp_bottom) AS mean, stddev_samp(temp_bottom) AS std,
  min(temp_bottom) AS min, max(temp_bottom) AS max FROM r WHERE batch IS NOT NULL GROUP BY batch"""

GROUP_STATS_SQL = f"""WITH {CURATED}
SELECT step, avg(temp_reactor) AS mean_x, stddev_samp(temp_reactor) AS std_x,
  avg(temp_bottom) AS mean_y, stddev_samp(temp_bottom) AS std_y, count(temp_bottom) AS n_y,
  min(temp_bottom) AS min_y, max(temp_bottom) AS max_y
FROM r WHERE step IS NOT NULL GROUP BY step"""

BATCH_OUTCOMES_SQL = f"""WITH {CURATED}
SELECT batch, """ + ", ".join(
    f"avg({c}) AS mean_{c}, arg_min_null({c}, seq) AS first_{c}, arg_min({c}, seq) AS valid_{c}"
    for c in ("impurity_a", "impurity_b", "impurity_c")) + """
FROM r WHERE batch IS NOT NULL GROUP BY batch"""

OUTCOME_GRADE_SQL = f"""WITH {CURATED},
g AS (SELECT min(impurity_a) AS lo, max(impurity_a) AS hi FROM r WHERE batch IS NOT NULL),
f AS (SELECT batch, arg_min_null(impurity_a, seq) AS first_value FROM r WHERE batch IS NOT NULL GROUP BY batch)
SELECT batch, first_value,
  CASE WHEN hi = lo THEN NULL ELSE (first_value - lo) / (hi - lo) END AS scaled,
  CASE WHEN hi = lo THEN NULL ELSE CAST(floor((first_value - lo) / (hi - lo) * 10) AS INTEGER) END AS grade
FROM f, g"""

_FIVE = ("level", "temp_bottom", "temp_top", "temp_reactor", "agitation")

CORRELATION_MATRIX_SQL = f"""WITH {CURATED},
c AS (SELECT * FROM r WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _FIVE) + ")\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN count(*) < 2 OR min({a}) = max({a}) OR min({b}) = max({b}) "
        f"THEN NULL ELSE " + ("1.0::DOUBLE" if a == b else f"corr({b}, {a})") + " END AS r FROM c"
        for a in _FIVE for b in _FIVE)

BOX_STATS_SQL = f"""WITH {CURATED},
v AS (SELECT step, temp_bottom AS v FROM r WHERE step IS NOT NULL AND temp_bottom IS NOT NULL),
q AS (SELECT step, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM v GROUP BY step)
SELECT q.step, n, q1, median, q3, q3 - q1 AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lo_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS hi_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON q.step = v.step GROUP BY q.step, n, q1, median, q3"""

LINEAR_TREND_SQL = f"""WITH {CURATED},
c AS (SELECT temp_reactor AS x, temp_bottom AS y FROM r WHERE temp_reactor IS NOT NULL AND temp_bottom IS NOT NULL),
a AS (SELECT count(*) AS n, min(x) AS min_x, max(x) AS max_x, regr_slope(y, x) AS s, regr_intercept(y, x) AS i FROM c)
SELECT n, CASE WHEN n >= 2 AND min_x <> max_x THEN s END AS slope,
  CASE WHEN n >= 2 AND min_x <> max_x THEN i END AS intercept, min_x, max_x,
  CASE WHEN n >= 2 AND min_x <> max_x THEN i + s * min_x END AS y_at_min_x,
  CASE WHEN n >= 2 AND min_x <> max_x THEN i + s * max_x END AS y_at_max_x
FROM a"""

_STATS7 = ("mean", "std", "min", "q25", "q50", "q75", "max")
_SIG_EXPR = {"mean": "avg({c})", "std": "stddev_samp({c})", "min": "min({c})",
             "q25": "quantile_cont({c}, 0.25)", "q50": "quantile_cont({c}, 0.5)",
             "q75": "quantile_cont({c}, 0.75)", "max": "max({c})"}

BATCH_SIGNATURE_SQL = f"""WITH {CURATED}
SELECT batch, """ + ", ".join(
    _SIG_EXPR[s].format(c=c) + f" AS {s}_{c}" for c in ("temp_bottom", "temp_top", "temp_reactor")
    for s in _STATS7) + " FROM r WHERE batch IS NOT NULL GROUP BY batch"

STANDARDIZE_SQL = f"""WITH {CURATED},
s AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) AS lo_{c}, max({c}) AS hi_{c}"
    for c in ("temp_bottom", "temp_top", "temp_reactor")) + """ FROM r)
SELECT seq, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN lo_{c} = hi_{c} THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}"
    for c in ("temp_bottom", "temp_top", "temp_reactor")) + " FROM r, s"

_LIMITS = """k AS (SELECT * FROM r WHERE batch IS NOT NULL AND step IS NOT NULL),
lim AS (SELECT step, avg(temp_bottom) AS mean, stddev_samp(temp_bottom) AS std, count(*) AS rows
        FROM k GROUP BY step)"""

CONTROL_LIMITS_SQL = f"""WITH {CURATED}, {_LIMITS}
SELECT step, mean, std, mean - 3 * std AS lower, mean + 3 * std AS upper, rows FROM lim"""

SIGMA_REPORT_SQL = f"""WITH {CURATED}, {_LIMITS}
SELECT lim.step, mean, std, mean - 3 * std AS lower, mean + 3 * std AS upper,
  count(*) FILTER (WHERE temp_bottom < mean - 3 * std OR temp_bottom > mean + 3 * std) AS anomalies,
  rows,
  (count(*) FILTER (WHERE temp_bottom < mean - 3 * std OR temp_bottom > mean + 3 * std))::DOUBLE
    * 100.0::DOUBLE / rows::DOUBLE AS pct
FROM lim JOIN k ON lim.step = k.step GROUP BY lim.step, mean, std, rows"""

SIGMA_ANOMALIES_SQL = f"""WITH {CURATED}, {_LIMITS},
p AS (SELECT k.*, row_number() OVER (PARTITION BY step ORDER BY ts ASC NULLS LAST, seq) - 1 AS pos FROM k)
SELECT seq, batch, p.step, ts, temp_bottom AS value, mean - 3 * std AS lower, mean + 3 * std AS upper, pos
FROM p JOIN lim ON p.step = lim.step
WHERE temp_bottom < mean - 3 * std OR temp_bottom > mean + 3 * std"""

DATASET_SUMMARY_SQL = f"""WITH {CURATED},
st AS (SELECT step, min(seq) AS f FROM r WHERE step IS NOT NULL GROUP BY step)
SELECT (SELECT count(*) FROM r) AS n_rows, 12 AS n_columns,
  (SELECT count(DISTINCT batch) FROM r) AS n_batches,
  (SELECT string_agg(step, ', ' ORDER BY f) FROM st) AS steps"""

DISTINCT_KEYS_SQL = f"""WITH {CURATED},
v AS (SELECT DISTINCT 'batch' AS col, batch AS value FROM r WHERE batch IS NOT NULL
      UNION ALL SELECT DISTINCT 'step' AS col, step AS value FROM r WHERE step IS NOT NULL)
SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY value) AS ordinal FROM v"""

_ALL = ("seq", "batch", "step", "ts") + _CHANNELS

MISSING_COUNTS_SQL = "WITH d AS (SELECT DISTINCT ON (seq) * FROM readings),\nm AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _CHANNELS else "") + ") AS missing FROM d" for c in _ALL) + \
    ")\nSELECT * FROM m UNION ALL SELECT 'total', sum(missing)::BIGINT FROM m"

ROWS_WITH_MISSING_SQL = f"""WITH {CURATED}
SELECT * FROM r WHERE """ + " OR ".join(f"{c} IS NULL" for c in _ALL)

PROFILE_SQL = f"WITH {CURATED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, 'double' AS type, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM r" for c in _CHANNELS)

IMPUTE_MEDIAN_SQL = f"""WITH {CURATED},
m AS (SELECT quantile_cont(temp_bottom, 0.5) AS mb, quantile_cont(temp_top, 0.5) AS mt FROM r)
SELECT seq, coalesce(temp_bottom, mb) AS temp_bottom, coalesce(temp_top, mt) AS temp_top FROM r, m"""

SELECT_CHANNELS_SQL = f"""WITH {CURATED}
SELECT seq, batch, step, ts, temp_bottom, temp_top, temp_reactor FROM r"""

PREVIEW_SQL = f"WITH {CURATED} SELECT * FROM r ORDER BY seq LIMIT 10"

EXPORT_CSV_ROUND_TRIP_SQL = CLEAN_READINGS_SQL

SORT_BY_TIME_SQL = f"""WITH {CURATED}
SELECT seq, batch, ts, row_number() OVER (ORDER BY ts ASC NULLS LAST, seq) - 1 AS rank FROM r"""


def _series_features(channels: tuple[str, ...]) -> str:
    """Features of each batch and channel from window functions."""
    unions = "\nUNION ALL\n".join(
        f"SELECT batch, seq, '{c}' AS channel, {c} AS v FROM r WHERE batch IS NOT NULL AND {c} IS NOT NULL"
        for c in channels)
    return f"""l AS ({unions}),
s AS (SELECT batch, channel, v, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY batch, channel) AS n,
        lag(v) OVER w AS prev, lead(v) OVER w AS next, avg(v) OVER (PARTITION BY batch, channel) AS mu
      FROM l WINDOW w AS (PARTITION BY batch, channel ORDER BY seq)),
f AS (SELECT batch, channel, any_value(n) AS n, avg(v) AS mean, stddev_pop(v) AS sd, min(v) AS min, max(v) AS max,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
        avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3, avg(power(v - mu, 4)) AS m4,
        regr_slope(v, i) AS sl, corr(v, i) AS rr,
        CASE WHEN min(v) FILTER (WHERE next IS NOT NULL) = max(v) FILTER (WHERE next IS NOT NULL)
               OR min(next) = max(next) THEN NULL ELSE corr(v, next) END AS ac,
        avg(abs(v - prev)) AS mc, max(abs(v - prev)) AS xc,
        count(*) FILTER (WHERE (v - prev) * (next - v) < 0) AS dc
      FROM s GROUP BY batch, channel),
sf AS (SELECT batch, channel, mean, CASE WHEN min = max THEN 0.0 ELSE sd END AS std, min, max, q25, median, q75,
  q75 - q25 AS iqr,
  CASE WHEN n <= 3 THEN 0.0 WHEN min = max THEN NULL ELSE m3 / power(m2, 1.5) END AS skewness,
  CASE WHEN n <= 3 THEN 0.0 WHEN min = max THEN NULL ELSE m4 / (m2 * m2) - 3 END AS kurtosis,
  CASE WHEN n = 1 OR min = max THEN 0.0 ELSE sl END AS slope,
  CASE WHEN n = 1 OR min = max THEN 0.0 ELSE rr * rr END AS r_squared,
  CASE WHEN n = 1 THEN 0.0 ELSE ac END AS autocorr_1,
  CASE WHEN n <= 4 THEN 0.0 ELSE mc END AS mean_change,
  CASE WHEN n <= 4 THEN 0.0 ELSE xc END AS max_change,
  CASE WHEN n <= 4 THEN 0.0 ELSE dc::DOUBLE / (n - 2)::DOUBLE END AS direction_changes
FROM f)"""


_FEATURES = ("mean", "std", "min", "max", "q25", "median", "q75", "iqr", "skewness", "kurtosis",
             "slope", "r_squared", "autocorr_1", "mean_change", "max_change", "direction_changes")

SERIES_FEATURES_SQL = f"""WITH {CURATED}, {_series_features(("temp_bottom", "temp_top", "temp_reactor"))}
SELECT * FROM sf"""

TRAINING_TABLE_SQL = f"""WITH {CURATED}, {_series_features(("level", "temp_top", "temp_reactor"))},
t AS (SELECT batch, avg(temp_bottom) AS target FROM r WHERE batch IS NOT NULL GROUP BY batch
      HAVING count(temp_bottom) > 0)
SELECT t.batch, t.target, """ + ", ".join(
    f"max({f}) FILTER (WHERE channel = '{c}') AS {c}_{f}"
    for c in ("level", "temp_top", "temp_reactor") for f in _FEATURES) + """
FROM t LEFT JOIN sf ON t.batch = sf.batch GROUP BY t.batch, t.target"""

ORDERED_SPLIT_SQL = f"""WITH {CURATED},
c AS (SELECT seq, batch, row_number() OVER (PARTITION BY batch ORDER BY seq) - 1 AS pos,
        count(*) OVER (PARTITION BY batch) AS n
      FROM r WHERE batch IS NOT NULL AND temp_bottom IS NOT NULL AND level IS NOT NULL AND temp_top IS NOT NULL)
SELECT seq, batch, pos, CASE WHEN pos < n * 70 // 100 THEN 'train' ELSE 'test' END AS side
FROM c WHERE n * 70 // 100 >= 1 AND n - n * 70 // 100 >= 1"""

CURVE_ENVELOPE_EXACT_SQL = f"""WITH {CURATED}, {_PROGRESS}
SELECT progress, count(*) AS n, min(value) AS min, max(value) AS max, quantile_cont(value, 0.25) AS q25,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75 FROM pv2 GROUP BY progress"""


IMPURITY_TIMING_SQL = f"""WITH {CURATED}, {_PROGRESS},
c AS (SELECT batch, progress, quantile_cont(value, 0.5) AS v FROM pv2 GROUP BY batch, progress),
o AS (SELECT batch, unnest(['impurity_a', 'impurity_b', 'impurity_c']) AS outcome,
        unnest([arg_min(impurity_a, seq), arg_min(impurity_b, seq), arg_min(impurity_c, seq)]) AS y
      FROM r WHERE batch IS NOT NULL GROUP BY batch)
SELECT progress, outcome, count(y) AS n,
  CASE WHEN count(DISTINCT y) > 1 AND count(DISTINCT v) FILTER (WHERE y IS NOT NULL) > 1 THEN corr(v, y) END AS r
FROM c JOIN o ON c.batch = o.batch GROUP BY progress, outcome"""

TREND_ROLLUP_SQL = f"""WITH {CURATED},
i AS (SELECT unnest([300, 1800, 3600, 21600, 43200, 86400, 604800])::INTEGER AS interval_s),
s AS (SELECT *, 'Toutes les étapes' AS label FROM r
      UNION ALL SELECT *, step AS label FROM r WHERE step IS NOT NULL AND step != 'Toutes les étapes')
SELECT interval_s, label AS step,
  make_timestamp((epoch_us(ts) // (interval_s * 1000000::BIGINT)) * interval_s * 1000000::BIGINT) AS bucket_start, count(*) AS n,
  avg(level) AS mean_level, avg(temp_bottom) AS mean_temp_bottom, avg(temp_top) AS mean_temp_top,
  avg(temp_reactor) AS mean_temp_reactor, avg(agitation) AS mean_agitation
FROM s, i WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""

UNIFY_NAMES_SQL = f"""WITH {CURATED},
s AS (SELECT 'batch' AS kind, batch AS spelling FROM r UNION ALL SELECT 'step', step FROM r),
n AS (SELECT kind, spelling, trim(nfc_normalize(spelling), ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS name,
        count(*) AS readings FROM s WHERE spelling IS NOT NULL GROUP BY 1, 2)
SELECT * FROM n WHERE name != ''"""

CHANNEL_DEVIATION_REPORT_SQL = f"""WITH {CURATED},
p AS (SELECT *, row_number() OVER (PARTITION BY batch, step ORDER BY seq) - 1 AS pos
      FROM r WHERE batch IS NOT NULL AND step IS NOT NULL),
w AS (SELECT a.batch, a.step, a.pos, unnest(['temp_bottom', 'temp_top']) AS channel,
        unnest([abs(a.temp_bottom - b.temp_bottom), abs(a.temp_top - b.temp_top)]) AS diff
      FROM p a JOIN p b ON a.step = b.step AND a.pos = b.pos
      WHERE b.batch = 'VAL-24-0001' AND a.batch != 'VAL-24-0001'),
t AS (SELECT *, 0.2::DOUBLE * max(diff) OVER (PARTITION BY batch, step, channel) AS threshold FROM w),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY batch, step, channel ORDER BY pos) AS run FROM t WHERE diff > threshold),
z AS (SELECT batch, step, channel, run, count(*) AS length FROM g GROUP BY ALL),
k AS (SELECT batch, step, channel, count(*) AS zones, max(length) AS longest FROM z GROUP BY ALL),
m AS (SELECT batch, step, channel, count(*) AS paired, count(*) FILTER (WHERE diff > threshold) AS deviating,
        any_value(threshold) AS threshold, max(diff) AS max_diff, avg(diff) AS mean_diff FROM t GROUP BY batch, step, channel)
SELECT m.*, deviating::DOUBLE * 100.0::DOUBLE / paired::DOUBLE AS pct, coalesce(zones, 0) AS zones, coalesce(longest, 0) AS longest
FROM m LEFT JOIN k USING (batch, step, channel)"""


ALL = {
    "impurity_timing": IMPURITY_TIMING_SQL,
    "trend_rollup": TREND_ROLLUP_SQL,
    "unify_names": UNIFY_NAMES_SQL,
    "channel_deviation_report": CHANNEL_DEVIATION_REPORT_SQL,
    "clean_readings": CLEAN_READINGS_SQL,
    "index_progress": INDEX_PROGRESS_SQL,
    "with_position": WITH_POSITION_SQL,
    "time_progress": TIME_PROGRESS_SQL,
    "align_elapsed": ALIGN_ELAPSED_SQL,
    "eligible_batches": ELIGIBLE_BATCHES_SQL,
    "filter_batch_step": FILTER_BATCH_STEP_SQL,
    "filter_batches": FILTER_BATCHES_SQL,
    "filter_dates": FILTER_DATES_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "filter_progress": FILTER_PROGRESS_SQL,
    "segment_bounds": SEGMENT_BOUNDS_SQL,
    "segment_catalog": SEGMENT_CATALOG_SQL,
    "cut_segments": CUT_SEGMENTS_SQL,
    "pick_segment_cut": PICK_SEGMENT_CUT_SQL,
    "segment_overlay": SEGMENT_OVERLAY_SQL,
    "compare_to_reference": COMPARE_TO_REFERENCE_SQL,
    "deviation_points": DEVIATION_POINTS_SQL,
    "deviation_zones": DEVIATION_ZONES_SQL,
    "deviation_report": DEVIATION_REPORT_SQL,
    "deviation_outcomes": DEVIATION_OUTCOMES_SQL,
    "batch_curves": BATCH_CURVES_SQL,
    "golden_curve_report": GOLDEN_CURVE_REPORT_SQL,
    "time_trend_export": TIME_TREND_EXPORT_SQL,
    "batch_stats": BATCH_STATS_SQL,
    "group_stats": GROUP_STATS_SQL,
    "batch_outcomes": BATCH_OUTCOMES_SQL,
    "outcome_grade": OUTCOME_GRADE_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "box_stats": BOX_STATS_SQL,
    "linear_trend": LINEAR_TREND_SQL,
    "batch_signature": BATCH_SIGNATURE_SQL,
    "standardize": STANDARDIZE_SQL,
    "sigma_report": SIGMA_REPORT_SQL,
    "control_limits": CONTROL_LIMITS_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "sigma_anomalies": SIGMA_ANOMALIES_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "distinct_keys": DISTINCT_KEYS_SQL,
    "missing_counts": MISSING_COUNTS_SQL,
    "rows_with_missing": ROWS_WITH_MISSING_SQL,
    "profile": PROFILE_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "select_channels": SELECT_CHANNELS_SQL,
    "preview": PREVIEW_SQL,
    "export_csv_round_trip": EXPORT_CSV_ROUND_TRIP_SQL,
    "sort_by_time": SORT_BY_TIME_SQL,
    "series_features": SERIES_FEATURES_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "ordered_split": ORDERED_SPLIT_SQL,
}
