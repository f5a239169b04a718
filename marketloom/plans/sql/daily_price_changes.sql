-- Session-over-session changes over kept raw rows (stored sign and divisor).
WITH d AS (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM raw_daily_prices),
ks AS (SELECT company, timestamp FROM d GROUP BY company, timestamp HAVING count(*) = 1),
kept AS (
  SELECT d.* FROM d JOIN ks USING (company, timestamp)
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
)
SELECT company, timestamp, c, o, l, h, v,
  strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m-%d') AS date,
  1.0 - c / (coalesce(lag(c) OVER w, 0.0) + 2.2250738585072014e-308) AS c_diff,
  1.0 - o / (coalesce(lag(o) OVER w, 0.0) + 2.2250738585072014e-308) AS o_diff,
  1.0 - l / (coalesce(lag(l) OVER w, 0.0) + 2.2250738585072014e-308) AS l_diff,
  1.0 - h / (coalesce(lag(h) OVER w, 0.0) + 2.2250738585072014e-308) AS h_diff,
  1.0 - v / (coalesce(lag(v) OVER w, 0.0) + 2.2250738585072014e-308) AS v_diff
FROM kept
WINDOW w AS (PARTITION BY company ORDER BY timestamp)
