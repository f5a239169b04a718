-- Per tracked company and day: candle outcome, sentiment outcome and trade count.
WITH src AS (
  SELECT company, ds, fetched_at, payload FROM (SELECT *, row_number() OVER (PARTITION BY company, ds ORDER BY fetched_at DESC, payload DESC) AS rn FROM candle_responses) WHERE rn = 1
),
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
latest AS (
  SELECT company, ds, fetched_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY company, ds ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM candle_responses
  ) WHERE rn = 1
),
s_latest AS (SELECT company, ds, fetched_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY company, ds ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM sentiment_responses
  ) WHERE rn = 1),
s_src AS (SELECT company, ds, fetched_at, payload FROM s_latest),
s_obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' END, false) AS is_obj
  FROM s_src
),
s_k AS (
  SELECT *, CASE WHEN is_obj THEN json_keys(payload::JSON) ELSE []::VARCHAR[] END AS keys,
    CASE WHEN is_obj THEN json_extract_string(payload::JSON, '$.symbol') END AS symbol,
    CASE WHEN is_obj THEN json_type(payload::JSON, '$.twitter') END AS tw_type,
    CASE WHEN is_obj THEN json_type(payload::JSON, '$.reddit') END AS rd_type
  FROM s_obj
),
s_pts AS (
  SELECT s_k.company, s_k.ds, s_k.fetched_at, s_k.payload, s.source, CAST(i.pos AS INTEGER) AS pos,
    json_extract(s_k.payload::JSON, '$.' || s.source || '[' || i.pos || ']') AS p
  FROM s_k CROSS JOIN (VALUES ('twitter'), ('reddit')) s(source)
  CROSS JOIN LATERAL (
    SELECT unnest(range(CASE WHEN (s.source = 'twitter' AND s_k.tw_type = 'ARRAY') OR (s.source = 'reddit' AND s_k.rd_type = 'ARRAY')
      THEN CAST(json_array_length(s_k.payload::JSON, '$.' || s.source) AS BIGINT) ELSE 0 END)) AS pos
  ) i
  WHERE s_k.is_obj
),
s_pv AS (
  SELECT *,
    coalesce(json_type(p) = 'OBJECT' AND json_type(p, '$.atTime') = 'VARCHAR'
      AND json_type(p, '$.mention') IN ('BIGINT', 'UBIGINT') AND json_type(p, '$.positiveMention') IN ('BIGINT', 'UBIGINT') AND json_type(p, '$.negativeMention') IN ('BIGINT', 'UBIGINT') 
      AND json_type(p, '$.positiveScore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(p, '$.negativeScore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') , false) AS point_ok,
    json_extract_string(p, '$.atTime') AS atTime,
    TRY_CAST(json_extract(p, '$.mention') AS BIGINT) AS mention, TRY_CAST(json_extract(p, '$.positiveMention') AS BIGINT) AS positiveMention, TRY_CAST(json_extract(p, '$.negativeMention') AS BIGINT) AS negativeMention,
    TRY_CAST(json_extract(p, '$.positiveScore') AS DOUBLE) AS positiveScore, TRY_CAST(json_extract(p, '$.negativeScore') AS DOUBLE) AS negativeScore
  FROM s_pts
),
s_firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company, ds, fetched_at, payload, source, atTime ORDER BY pos) AS rn FROM s_pv
  ) WHERE rn = 1
),
s_zero AS (
  SELECT DISTINCT t.company, t.ds, t.fetched_at, t.payload FROM s_firsts t JOIN s_firsts r
    ON t.company = r.company AND t.ds = r.ds AND t.fetched_at = r.fetched_at AND t.payload = r.payload
   AND t.atTime = r.atTime AND t.source = 'twitter' AND r.source = 'reddit'
  WHERE t.mention = 0 AND r.mention = 0
),
s_bad AS (SELECT DISTINCT company, ds, fetched_at, payload FROM s_pv WHERE NOT point_ok),
s_cls AS (
  SELECT s_k.*, CASE
      WHEN NOT is_obj THEN 'not_json'
      WHEN NOT list_contains(keys, 'reddit') THEN 'no_reddit'
      WHEN NOT list_contains(keys, 'symbol') THEN 'no_symbol'
      WHEN NOT list_contains(keys, 'twitter') THEN 'no_twitter'
      WHEN symbol IS DISTINCT FROM company THEN 'wrong_symbol'
      WHEN tw_type IS DISTINCT FROM 'ARRAY' OR rd_type IS DISTINCT FROM 'ARRAY'
        OR EXISTS (SELECT 1 FROM s_bad b WHERE b.company = s_k.company AND b.ds = s_k.ds AND b.fetched_at = s_k.fetched_at AND b.payload = s_k.payload) THEN 'bad_point'
      WHEN EXISTS (SELECT 1 FROM s_zero z WHERE z.company = s_k.company AND z.ds = s_k.ds AND z.fetched_at = s_k.fetched_at AND z.payload = s_k.payload) THEN 'zero_mentions'
      ELSE 'ok' END AS outcome,
    CASE WHEN is_obj AND tw_type = 'ARRAY' THEN json_array_length(payload::JSON, '$.twitter') ELSE 0 END AS twitter_points,
    CASE WHEN is_obj AND rd_type = 'ARRAY' THEN json_array_length(payload::JSON, '$.reddit') ELSE 0 END AS reddit_points
  FROM s_k
),
f AS (SELECT DISTINCT frame_seq, received_at, payload FROM trade_frames),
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
b AS (SELECT (SELECT min(ds) FROM sentiment_responses) AS lo, (SELECT max(ds) FROM candle_responses) AS hi),
grid AS (
  SELECT s.company, CAST(d.x AS DATE) AS day
  FROM symbols s, b, range(b.lo::TIMESTAMP, b.hi::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) d(x) WHERE s.tracked
),
per_day AS (SELECT company, DATE '1970-01-01' + CAST(floor(t_ms / 86400000) AS INTEGER) AS day, count(*) AS trades FROM ticks GROUP BY ALL)
SELECT g.company, g.day, coalesce(c.outcome, 'missing') AS candle,
  coalesce(CASE WHEN sc.outcome = 'ok' THEN 'ok' WHEN sc.outcome IS NOT NULL THEN 'rejected' END, 'missing') AS sentiment,
  CAST(coalesce(p.trades, 0) AS BIGINT) AS trades
FROM grid g
LEFT JOIN cls c ON c.company = g.company AND c.ds = g.day
LEFT JOIN s_cls sc ON sc.company = g.company AND sc.ds = g.day
LEFT JOIN per_day p ON p.company = g.company AND p.day = g.day
