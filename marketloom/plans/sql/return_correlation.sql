-- Pearson correlation of daily returns for pairs of tracked companies sharing 60+ sessions.
WITH d AS (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM raw_daily_prices),
ks AS (SELECT company, timestamp FROM d GROUP BY company, timestamp HAVING count(*) = 1),
kept AS (
  SELECT d.* FROM d JOIN ks USING (company, timestamp)
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
),
r AS (SELECT *, lag(c) OVER (PARTITION BY company ORDER BY timestamp) AS prev_c FROM kept),
rets AS (
  SELECT company, timestamp, c / prev_c - 1.0 AS ret FROM r
  WHERE prev_c <> 0 AND company IN (SELECT company FROM symbols WHERE tracked)
)
SELECT a.company AS company_a, b.company AS company_b, CAST(count(*) AS INTEGER) AS sessions,
  CASE WHEN var_pop(a.ret) > 0 AND var_pop(b.ret) > 0 THEN corr(a.ret, b.ret) END AS corr
FROM rets a JOIN rets b ON a.timestamp = b.timestamp AND a.company < b.company
GROUP BY a.company, b.company HAVING count(*) >= 60
