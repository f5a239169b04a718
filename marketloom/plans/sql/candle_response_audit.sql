-- Every distinct landed candle response with copies, status, outcome and latest flag.
WITH src AS (
  SELECT company, ds, fetched_at, payload, count(*) AS count FROM candle_responses GROUP BY ALL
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
)
SELECT c.company, c.ds, c.fetched_at, c.payload, c.count, c.status, c.outcome, c.missing_keys,
  l.company IS NOT NULL AS latest
FROM cls c LEFT JOIN latest l
  ON c.company = l.company AND c.ds = l.ds AND c.fetched_at = l.fetched_at AND c.payload = l.payload
