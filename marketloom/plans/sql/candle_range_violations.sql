-- Distinct stored candles whose prices contradict each other.
WITH d AS (
  SELECT company, timestamp, c, o, l, h, v, count(*) AS copies FROM raw_daily_prices
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
  GROUP BY ALL
),
r AS (
  SELECT *, list_filter([
    CASE WHEN l > h THEN 'low_above_high' END,
    CASE WHEN o < l OR o > h THEN 'open_outside' END,
    CASE WHEN c < l OR c > h THEN 'close_outside' END,
    CASE WHEN c < 0 OR o < 0 OR l < 0 OR h < 0 OR v < 0 THEN 'negative' END
  ], lambda x: x IS NOT NULL) AS rules FROM d
)
SELECT * FROM r WHERE len(rules) > 0
