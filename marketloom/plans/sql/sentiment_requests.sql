-- One sentiment request per tracked company and run date, 2025-04-07 to 2025-06-06.
SELECT s.company, CAST(d.ds AS DATE) AS ds,
  strftime(d.ds - INTERVAL 1 DAY, '%Y-%m-%d') || ' 00:00:00' AS from_time,
  strftime(d.ds - INTERVAL 1 DAY, '%Y-%m-%d') || ' 23:00:00' AS to_time
FROM symbols s, range(TIMESTAMP '2025-04-07', TIMESTAMP '2025-06-07', INTERVAL 1 DAY) d(ds)
WHERE s.tracked
