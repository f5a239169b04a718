-- Sample standard deviation of the last 20 existing log returns per company.
WITH d AS (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM raw_daily_prices),
ks AS (SELECT company, timestamp FROM d GROUP BY company, timestamp HAVING count(*) = 1),
kept AS (
  SELECT d.* FROM d JOIN ks USING (company, timestamp)
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
),
r AS (
  SELECT *, lag(c) OVER (PARTITION BY company ORDER BY timestamp) AS prev_c,
    DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date
  FROM kept
),
rets AS (
  SELECT *, CASE WHEN prev_c <> 0 THEN c / prev_c - 1.0 END AS ret,
    CASE WHEN c > 0 AND prev_c > 0 THEN ln(c / prev_c) END AS log_ret
  FROM r
),
numbered AS (
  SELECT *, CAST(count(log_ret) OVER (PARTITION BY company ORDER BY timestamp
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS returns_seen
  FROM rets
),
lr AS (
  SELECT company, returns_seen,
    stddev_samp(log_ret) OVER (PARTITION BY company ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd,
    count(log_ret) OVER (PARTITION BY company ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n
  FROM numbered WHERE log_ret IS NOT NULL
)
SELECT nb.company, nb.date, CASE WHEN lr.n >= 20 THEN lr.sd END AS vol_20, nb.returns_seen
FROM numbered nb LEFT JOIN (
  SELECT company, row_number() OVER (PARTITION BY company ORDER BY returns_seen) AS seen, sd, n FROM lr
) lr ON lr.company = nb.company AND lr.seen = nb.returns_seen
