-- Feed trades of 2025-06-02 against that session's daily candle, per company.
WITH f AS (SELECT DISTINCT frame_seq, received_at, payload FROM trade_frames),
fo AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' END, false) AS is_obj FROM f
),
tf AS (
  SELECT * FROM fo
  WHERE is_obj AND json_extract_string(payload::JSON, '$.type') = 'trade' AND json_type(payload::JSON, '$.data') = 'ARRAY'
),
el AS (
  SELECT frame_seq, received_at, CAST(i.pos AS INTEGER) AS pos, json_extract(payload::JSON, '$.data[' || i.pos || ']') AS x
  FROM tf CROSS JOIN LATERAL (SELECT unnest(range(CAST(json_array_length(payload::JSON, '$.data') AS BIGINT))) AS pos) i
),
elv AS (
  SELECT *, coalesce(json_type(x) = 'OBJECT' AND json_type(x, '$.s') = 'VARCHAR'
    AND json_type(x, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(x, '$.t') IN ('BIGINT', 'UBIGINT')
    AND json_type(x, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS ok
  FROM el
),
ticks AS (
  SELECT frame_seq, pos, json_extract_string(x, '$.s') AS company, json_extract(x, '$.p')::DOUBLE AS price,
    json_extract(x, '$.t')::BIGINT AS t_ms, json_extract(x, '$.v')::DOUBLE AS volume,
    json_extract(x, '$.t')::BIGINT // 1000 AS seconds_timestamp, received_at
  FROM elv WHERE ok
),
tracked AS (SELECT * FROM ticks WHERE company IN (SELECT company FROM symbols WHERE tracked)),
latest AS (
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
day_trades AS (SELECT * FROM tracked WHERE t_ms >= 1748822400000 AND t_ms < 1748908800000),
st AS (SELECT company, count(*) AS trades, min(price) AS trade_low, max(price) AS trade_high, sum(volume) AS trade_volume
       FROM day_trades GROUP BY company),
cd AS (SELECT company, l AS candle_low, h AS candle_high, v AS candle_volume FROM candles WHERE timestamp = 1748822400),
outside AS (SELECT t.company, count(*) AS outside FROM day_trades t JOIN cd USING (company)
            WHERE t.price < cd.candle_low OR t.price > cd.candle_high GROUP BY t.company)
SELECT coalesce(st.company, cd.company) AS company, CAST(coalesce(st.trades, 0) AS BIGINT) AS trades,
  st.trade_low, st.trade_high, coalesce(st.trade_volume, 0.0) AS trade_volume,
  cd.candle_low, cd.candle_high, cd.candle_volume, CAST(coalesce(o.outside, 0) AS BIGINT) AS outside
FROM st FULL OUTER JOIN cd ON st.company = cd.company
LEFT JOIN outside o ON o.company = coalesce(st.company, cd.company)
