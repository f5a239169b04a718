-- Keys of the stored sentiment table holding several rows.
SELECT company, seconds_timestamp, count(*) AS copies,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM social_sentiments d WHERE d.company = s.company AND d.seconds_timestamp = s.seconds_timestamp)) AS versions
FROM social_sentiments s GROUP BY company, seconds_timestamp HAVING count(*) >= 2
