-- Weekly OHLCV candles (ISO weeks from Monday) over kept raw rows.
WITH d AS (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM raw_daily_prices),
ks AS (SELECT company, timestamp FROM d GROUP BY company, timestamp HAVING count(*) = 1),
kept AS (
  SELECT d.* FROM d JOIN ks USING (company, timestamp)
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
),
k AS (SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS d FROM kept)
SELECT company, CAST(date_trunc('week', d) AS DATE) AS week,
  arg_min(o, timestamp) AS open, max(h) AS high, min(l) AS low, arg_max(c, timestamp) AS close,
  sum(v) AS volume, CAST(count(*) AS INTEGER) AS sessions
FROM k GROUP BY company, week
