-- Stored change rows that are stale, missing or differ from a fresh recomputation.
WITH d AS (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM raw_daily_prices),
ks AS (SELECT company, timestamp FROM d GROUP BY company, timestamp HAVING count(*) = 1),
kept AS (
  SELECT d.* FROM d JOIN ks USING (company, timestamp)
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
),
fresh AS (
  SELECT company, timestamp, c, o, l, h, v,
    strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m-%d') AS date,
    1.0 - c / (coalesce(lag(c) OVER w, 0.0) + 2.2250738585072014e-308) AS c_diff,
    1.0 - o / (coalesce(lag(o) OVER w, 0.0) + 2.2250738585072014e-308) AS o_diff,
    1.0 - l / (coalesce(lag(l) OVER w, 0.0) + 2.2250738585072014e-308) AS l_diff,
    1.0 - h / (coalesce(lag(h) OVER w, 0.0) + 2.2250738585072014e-308) AS h_diff,
    1.0 - v / (coalesce(lag(v) OVER w, 0.0) + 2.2250738585072014e-308) AS v_diff
  FROM kept WINDOW w AS (PARTITION BY company ORDER BY timestamp)
),
stored AS (SELECT DISTINCT * FROM processed_daily_prices),
bounds AS (SELECT company, min(timestamp) AS lo, max(timestamp) AS hi FROM stored GROUP BY company),
pairs AS (
  SELECT coalesce(s.company, f.company) AS company, coalesce(s.timestamp, f.timestamp) AS timestamp,
    s.company IS NOT NULL AS has_s, f.company IS NOT NULL AS has_f,
    s.c_diff AS s_c_diff, f.c_diff AS f_c_diff,
    (s.c = f.c OR abs(s.c - f.c) <= 1e-9 * greatest(abs(s.c), abs(f.c)))
    AND (s.o = f.o OR abs(s.o - f.o) <= 1e-9 * greatest(abs(s.o), abs(f.o)))
    AND (s.l = f.l OR abs(s.l - f.l) <= 1e-9 * greatest(abs(s.l), abs(f.l)))
    AND (s.h = f.h OR abs(s.h - f.h) <= 1e-9 * greatest(abs(s.h), abs(f.h)))
    AND (s.v = f.v OR abs(s.v - f.v) <= 1e-9 * greatest(abs(s.v), abs(f.v)))
    AND (s.c_diff = f.c_diff OR (isfinite(s.c_diff) AND isfinite(f.c_diff) AND abs(s.c_diff - f.c_diff) <= 1e-9 * greatest(abs(s.c_diff), abs(f.c_diff))))
    AND (s.o_diff = f.o_diff OR (isfinite(s.o_diff) AND isfinite(f.o_diff) AND abs(s.o_diff - f.o_diff) <= 1e-9 * greatest(abs(s.o_diff), abs(f.o_diff))))
    AND (s.l_diff = f.l_diff OR (isfinite(s.l_diff) AND isfinite(f.l_diff) AND abs(s.l_diff - f.l_diff) <= 1e-9 * greatest(abs(s.l_diff), abs(f.l_diff))))
    AND (s.h_diff = f.h_diff OR (isfinite(s.h_diff) AND isfinite(f.h_diff) AND abs(s.h_diff - f.h_diff) <= 1e-9 * greatest(abs(s.h_diff), abs(f.h_diff))))
    AND (s.v_diff = f.v_diff OR (isfinite(s.v_diff) AND isfinite(f.v_diff) AND abs(s.v_diff - f.v_diff) <= 1e-9 * greatest(abs(s.v_diff), abs(f.v_diff))))
    AS same
  FROM stored s FULL OUTER JOIN fresh f ON s.company = f.company AND s.timestamp = f.timestamp
),
per_key AS (
  SELECT company, timestamp, bool_or(has_s) AS has_s, bool_or(has_f) AS has_f,
    bool_and(coalesce(same, false)) AS all_same, any_value(s_c_diff) AS stored_c_diff, any_value(f_c_diff) AS fresh_c_diff
  FROM pairs GROUP BY company, timestamp
)
SELECT company, timestamp, status, stored_c_diff, fresh_c_diff FROM (
  SELECT k.*, CASE
    WHEN has_s AND NOT has_f THEN 'stale_only'
    WHEN has_f AND NOT has_s AND k.timestamp BETWEEN b.lo AND b.hi THEN 'missing'
    WHEN has_s AND has_f AND NOT all_same THEN 'differs' END AS status
  FROM per_key k LEFT JOIN bounds b USING (company)
) WHERE status IS NOT NULL
