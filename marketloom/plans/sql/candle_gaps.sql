-- Consecutive stored sessions with weekdays missing between them.
WITH s AS (SELECT DISTINCT company, timestamp FROM raw_daily_prices),
p AS (
  SELECT company,
    DATE '1970-01-01' + CAST(floor(lag(timestamp) OVER (PARTITION BY company ORDER BY timestamp) / 86400) AS INTEGER) AS prev_date,
    DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date
  FROM s
),
g AS (
  SELECT company, prev_date, date,
    (SELECT CAST(count(*) AS INTEGER) FROM range(prev_date + 1, date, INTERVAL 1 DAY) t(x)
     WHERE isodow(x) <= 5) AS missing_weekdays
  FROM p WHERE prev_date IS NOT NULL
)
SELECT * FROM g WHERE missing_weekdays >= 1
