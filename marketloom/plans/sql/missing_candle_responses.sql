-- Candle requests over the landed range with no landed row.
WITH b AS (SELECT min(ds) AS lo, max(ds) AS hi FROM candle_responses),
grid AS (
  SELECT s.company, CAST(d.ds AS DATE) AS ds
  FROM symbols s, b, range(b.lo::TIMESTAMP, b.hi::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) d(ds)
  WHERE s.tracked
)
SELECT g.* FROM grid g ANTI JOIN candle_responses r USING (company, ds)
