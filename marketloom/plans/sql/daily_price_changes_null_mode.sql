-- Session-over-session changes, NULL without a usable previous value.
WITH d AS (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM raw_daily_prices),
ks AS (SELECT company, timestamp FROM d GROUP BY company, timestamp HAVING count(*) = 1),
kept AS (
  SELECT d.* FROM d JOIN ks USING (company, timestamp)
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
)
SELECT company, timestamp, c, o, l, h, v,
  strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m-%d') AS date,
  CASE WHEN lag(c) OVER w <> 0 THEN 1.0 - c / lag(c) OVER w END AS c_diff,
  CASE WHEN lag(o) OVER w <> 0 THEN 1.0 - o / lag(o) OVER w END AS o_diff,
  CASE WHEN lag(l) OVER w <> 0 THEN 1.0 - l / lag(l) OVER w END AS l_diff,
  CASE WHEN lag(h) OVER w <> 0 THEN 1.0 - h / lag(h) OVER w END AS h_diff,
  CASE WHEN lag(v) OVER w <> 0 THEN 1.0 - v / lag(v) OVER w END AS v_diff
FROM kept
WINDOW w AS (PARTITION BY company ORDER BY timestamp)
