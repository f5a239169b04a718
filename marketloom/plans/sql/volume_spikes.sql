-- Sessions trading over three times the mean volume of the previous twenty.
WITH d AS (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM raw_daily_prices),
ks AS (SELECT company, timestamp FROM d GROUP BY company, timestamp HAVING count(*) = 1),
kept AS (
  SELECT d.* FROM d JOIN ks USING (company, timestamp)
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
),
a AS (
  SELECT company, timestamp, v,
    avg(v) OVER (PARTITION BY company ORDER BY timestamp ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS m,
    count(*) OVER (PARTITION BY company ORDER BY timestamp ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS n
  FROM kept
)
SELECT company, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date, v, m AS avg_v_20, v / m AS ratio
FROM a WHERE n = 20 AND m > 0 AND v > 3 * m
