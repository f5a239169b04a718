-- Seconds whose last-arriving price differs from the latest-time price.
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
s AS (
  SELECT company, seconds_timestamp, arg_max(price, (frame_seq, pos)) AS arrival_price,
    arg_max(price, (t_ms, frame_seq, pos)) AS time_price, count(*) AS trades
  FROM tracked GROUP BY company, seconds_timestamp
)
SELECT * FROM s WHERE arrival_price <> time_price
