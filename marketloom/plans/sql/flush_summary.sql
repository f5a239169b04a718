-- Per flush of the replayed feed: arrival window, frames, kept trades and bars.
WITH RECURSIVE f AS (SELECT DISTINCT frame_seq, received_at, payload FROM trade_frames),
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
fr AS (SELECT DISTINCT frame_seq, received_at FROM trade_frames),
ordered AS (SELECT frame_seq, received_at, epoch_us(received_at) AS us, row_number() OVER (ORDER BY frame_seq) AS rn FROM fr),
walk(rn, frame_seq, us, push, last) AS (
  SELECT rn, frame_seq, us, 0::BIGINT, us FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.rn, o.frame_seq, o.us,
    CASE WHEN w.us - w.last >= 30000000 THEN w.push + 1 ELSE w.push END,
    CASE WHEN w.us - w.last >= 30000000 THEN w.us ELSE w.last END
  FROM walk w JOIN ordered o ON o.rn = w.rn + 1
),
flushed AS (SELECT w.frame_seq, w.push AS push_count, o.received_at FROM walk w JOIN ordered o USING (frame_seq)),
bars AS (
  SELECT t.company, t.seconds_timestamp, arg_max(t.price, (t.frame_seq, t.pos)) AS price, sum(t.volume) AS volume,
    fl.push_count
  FROM tracked t JOIN flushed fl USING (frame_seq)
  GROUP BY t.company, t.seconds_timestamp, fl.push_count
),
per AS (SELECT push_count, count(*) AS frames, min(received_at) AS first_received, max(received_at) AS last_received FROM flushed GROUP BY push_count),
tr AS (SELECT fl.push_count, count(*) AS trades FROM tracked t JOIN flushed fl USING (frame_seq) GROUP BY fl.push_count),
br AS (SELECT push_count, count(*) AS bars FROM bars GROUP BY push_count)
SELECT per.push_count, per.frames, per.first_received, per.last_received,
  CAST(coalesce(tr.trades, 0) AS BIGINT) AS trades, CAST(coalesce(br.bars, 0) AS BIGINT) AS bars
FROM per LEFT JOIN tr USING (push_count) LEFT JOIN br USING (push_count)
