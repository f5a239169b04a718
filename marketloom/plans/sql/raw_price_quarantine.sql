-- Stored raw rows the change computation cannot use, with the reason.
WITH d AS (SELECT company, timestamp, c, o, l, h, v, count(*) AS copies FROM raw_daily_prices GROUP BY ALL),
k AS (SELECT company, timestamp, count(*) AS versions FROM d GROUP BY company, timestamp),
r AS (
  SELECT d.*, CASE
    WHEN c IS NULL OR o IS NULL OR l IS NULL OR h IS NULL OR v IS NULL THEN 'null_value'
    WHEN k.versions > 1 THEN 'conflict' END AS reason
  FROM d JOIN k USING (company, timestamp)
)
SELECT * FROM r WHERE reason IS NOT NULL
