-- One candle request per tracked company and calendar day, 2025-05-01 to 2025-06-06.
SELECT s.company, CAST(d.ds AS DATE) AS ds,
  CAST(epoch(d.ds) AS BIGINT) AS from_ts, CAST(epoch(d.ds) AS BIGINT) AS to_ts
FROM symbols s, range(TIMESTAMP '2025-05-01', TIMESTAMP '2025-06-07', INTERVAL 1 DAY) d(ds)
WHERE s.tracked
