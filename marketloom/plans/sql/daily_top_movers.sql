-- Ten largest absolute close-to-close moves per session date.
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
)
SELECT date, CAST(rank AS INTEGER) AS rank, company, c, prev_c, ret FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY abs(ret) DESC, company ASC) AS rank
  FROM rets WHERE ret IS NOT NULL
) WHERE rank <= 10
