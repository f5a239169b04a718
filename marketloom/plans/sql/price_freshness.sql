-- How current each tracked company's stored raw history is (as of 2025-06-06).
WITH w AS (SELECT company FROM symbols WHERE tracked),
st AS (SELECT company, count(DISTINCT timestamp) AS n, min(timestamp) AS lo, max(timestamp) AS hi
       FROM raw_daily_prices GROUP BY company)
SELECT w.company, CAST(coalesce(st.n, 0) AS BIGINT) AS sessions,
  DATE '1970-01-01' + CAST(floor(st.lo / 86400) AS INTEGER) AS first_date,
  DATE '1970-01-01' + CAST(floor(st.hi / 86400) AS INTEGER) AS last_date,
  CAST(DATE '2025-06-06' - (DATE '1970-01-01' + CAST(floor(st.hi / 86400) AS INTEGER)) AS INTEGER) AS days_behind
FROM w LEFT JOIN st USING (company)
