-- Row counts of every stage of the daily price load.
WITH latest AS (
  SELECT company, ds, fetched_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY company, ds ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM candle_responses
  ) WHERE rn = 1
),
src AS (SELECT * FROM latest),
obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' END, false) AS is_obj
  FROM src
),
dec AS (
  SELECT *,
    CASE WHEN is_obj THEN json_keys(payload::JSON) END AS keys,
    CASE WHEN is_obj THEN json_extract_string(payload::JSON, '$.s') END AS status,
    CASE WHEN is_obj THEN CASE json_type(payload::JSON, '$.c[0]') WHEN 'DOUBLE' THEN json_extract(payload::JSON, '$.c[0]')::DOUBLE WHEN 'BIGINT' THEN json_extract(payload::JSON, '$.c[0]')::DOUBLE WHEN 'UBIGINT' THEN json_extract(payload::JSON, '$.c[0]')::DOUBLE WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(payload::JSON, '$.c[0]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(payload::JSON, '$.c[0]')) AS DOUBLE) END END END AS vc,
    CASE WHEN is_obj THEN CASE json_type(payload::JSON, '$.o[0]') WHEN 'DOUBLE' THEN json_extract(payload::JSON, '$.o[0]')::DOUBLE WHEN 'BIGINT' THEN json_extract(payload::JSON, '$.o[0]')::DOUBLE WHEN 'UBIGINT' THEN json_extract(payload::JSON, '$.o[0]')::DOUBLE WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(payload::JSON, '$.o[0]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(payload::JSON, '$.o[0]')) AS DOUBLE) END END END AS vo,
    CASE WHEN is_obj THEN CASE json_type(payload::JSON, '$.l[0]') WHEN 'DOUBLE' THEN json_extract(payload::JSON, '$.l[0]')::DOUBLE WHEN 'BIGINT' THEN json_extract(payload::JSON, '$.l[0]')::DOUBLE WHEN 'UBIGINT' THEN json_extract(payload::JSON, '$.l[0]')::DOUBLE WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(payload::JSON, '$.l[0]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(payload::JSON, '$.l[0]')) AS DOUBLE) END END END AS vl,
    CASE WHEN is_obj THEN CASE json_type(payload::JSON, '$.h[0]') WHEN 'DOUBLE' THEN json_extract(payload::JSON, '$.h[0]')::DOUBLE WHEN 'BIGINT' THEN json_extract(payload::JSON, '$.h[0]')::DOUBLE WHEN 'UBIGINT' THEN json_extract(payload::JSON, '$.h[0]')::DOUBLE WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(payload::JSON, '$.h[0]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(payload::JSON, '$.h[0]')) AS DOUBLE) END END END AS vh,
    CASE WHEN is_obj THEN CASE json_type(payload::JSON, '$.v[0]') WHEN 'DOUBLE' THEN json_extract(payload::JSON, '$.v[0]')::DOUBLE WHEN 'BIGINT' THEN json_extract(payload::JSON, '$.v[0]')::DOUBLE WHEN 'UBIGINT' THEN json_extract(payload::JSON, '$.v[0]')::DOUBLE WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(payload::JSON, '$.v[0]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(payload::JSON, '$.v[0]')) AS DOUBLE) END END END AS vv
  FROM obj
),
cls AS (
  SELECT *,
    list_filter(['c', 'h', 'l', 'o', 's', 't', 'v'], lambda k: NOT list_contains(coalesce(keys, []::VARCHAR[]), k)) AS missing_keys,
    CASE
      WHEN status = 'no_data' THEN 'no_data'
      WHEN status IS NULL OR status <> 'ok' THEN 'bad_status'
      WHEN len(list_filter(['c', 'h', 'l', 'o', 's', 't', 'v'], lambda k: NOT list_contains(coalesce(keys, []::VARCHAR[]), k))) > 0 THEN 'missing_keys'
      WHEN vc IS NULL OR vo IS NULL OR vl IS NULL OR vh IS NULL OR vv IS NULL THEN 'bad_value'
      ELSE 'ok' END AS outcome
  FROM dec
),
candles AS (
  SELECT company, CAST(epoch(ds::TIMESTAMP) AS BIGINT) AS timestamp, vc AS c, vo AS o, vl AS l, vh AS h, vv AS v
  FROM cls WHERE outcome = 'ok'
),
b AS (SELECT min(ds) AS lo, max(ds) AS hi FROM candle_responses),
days AS (SELECT CAST(epoch(d.x) AS BIGINT) AS ts FROM b, range(b.lo::TIMESTAMP, b.hi::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) d(x)),
new_raw AS (
  SELECT r.* FROM raw_daily_prices r
  WHERE NOT (coalesce(r.company IN (SELECT company FROM symbols WHERE tracked), false)
             AND coalesce(r.timestamp IN (SELECT ts FROM days), false))
  UNION ALL
  SELECT * FROM candles
),
d AS (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM new_raw),
ks AS (SELECT company, timestamp FROM d GROUP BY company, timestamp HAVING count(*) = 1),
kept AS (
  SELECT d.* FROM d JOIN ks USING (company, timestamp)
  WHERE c IS NOT NULL AND o IS NOT NULL AND l IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
),
fresh AS (
  SELECT company, timestamp, c, o, l, h, v,
    strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m-%d') AS date,
    1.0 - c / (coalesce(lag(c) OVER w, 0.0) + 2.2250738585072014e-308) AS c_diff,
    1.0 - o / (coalesce(lag(o) OVER w, 0.0) + 2.2250738585072014e-308) AS o_diff,
    1.0 - l / (coalesce(lag(l) OVER w, 0.0) + 2.2250738585072014e-308) AS l_diff,
    1.0 - h / (coalesce(lag(h) OVER w, 0.0) + 2.2250738585072014e-308) AS h_diff,
    1.0 - v / (coalesce(lag(v) OVER w, 0.0) + 2.2250738585072014e-308) AS v_diff
  FROM kept WINDOW w AS (PARTITION BY company ORDER BY timestamp)
),
lat AS (SELECT * FROM cls),
raw_status AS (
  SELECT dd.copies, CASE
    WHEN c IS NULL OR o IS NULL OR l IS NULL OR h IS NULL OR v IS NULL THEN 'null_value'
    WHEN kk.versions > 1 THEN 'conflict' END AS reason
  FROM (SELECT company, timestamp, c, o, l, h, v, count(*) AS copies FROM new_raw GROUP BY ALL) dd
  JOIN (SELECT company, timestamp, count(*) AS versions FROM
        (SELECT DISTINCT company, timestamp, c, o, l, h, v FROM new_raw) GROUP BY ALL) kk USING (company, timestamp)
),
kept_processed AS (
  SELECT * FROM processed_daily_prices p
  WHERE p.company NOT IN (SELECT company FROM fresh) OR p.timestamp NOT IN (SELECT timestamp FROM fresh)
)
SELECT 'landed' AS stage, CAST(count(*) AS BIGINT) AS records FROM candle_responses
UNION ALL SELECT 'latest', count(*) FROM lat
UNION ALL SELECT 'candles', count(*) FROM candles
UNION ALL SELECT 'no_data', count(*) FROM lat WHERE outcome = 'no_data'
UNION ALL SELECT 'rejected', count(*) FROM lat WHERE outcome NOT IN ('ok', 'no_data')
UNION ALL SELECT 'raw_cleared', (SELECT count(*) FROM raw_daily_prices) - (SELECT count(*) FROM new_raw) + (SELECT count(*) FROM candles)
UNION ALL SELECT 'raw_written', count(*) FROM new_raw
UNION ALL SELECT 'raw_quarantined', CAST(coalesce(sum(copies), 0) AS BIGINT) FROM raw_status WHERE reason IS NOT NULL
UNION ALL SELECT 'recomputed', count(*) FROM fresh
UNION ALL SELECT 'processed_kept', count(*) FROM kept_processed
UNION ALL SELECT 'processed_written', (SELECT count(*) FROM kept_processed) + (SELECT count(*) FROM fresh)
