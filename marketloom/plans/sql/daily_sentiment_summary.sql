-- Blended sentiment per company and UTC day.
WITH src AS (SELECT company, ds, fetched_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY company, ds ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM sentiment_responses
  ) WHERE rn = 1),
obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' END, false) AS is_obj
  FROM src
),
k AS (
  SELECT *, CASE WHEN is_obj THEN json_keys(payload::JSON) ELSE []::VARCHAR[] END AS keys,
    CASE WHEN is_obj THEN json_extract_string(payload::JSON, '$.symbol') END AS symbol,
    CASE WHEN is_obj THEN json_type(payload::JSON, '$.twitter') END AS tw_type,
    CASE WHEN is_obj THEN json_type(payload::JSON, '$.reddit') END AS rd_type
  FROM obj
),
pts AS (
  SELECT k.company, k.ds, k.fetched_at, k.payload, s.source, CAST(i.pos AS INTEGER) AS pos,
    json_extract(k.payload::JSON, '$.' || s.source || '[' || i.pos || ']') AS p
  FROM k CROSS JOIN (VALUES ('twitter'), ('reddit')) s(source)
  CROSS JOIN LATERAL (
    SELECT unnest(range(CASE WHEN (s.source = 'twitter' AND k.tw_type = 'ARRAY') OR (s.source = 'reddit' AND k.rd_type = 'ARRAY')
      THEN CAST(json_array_length(k.payload::JSON, '$.' || s.source) AS BIGINT) ELSE 0 END)) AS pos
  ) i
  WHERE k.is_obj
),
pv AS (
  SELECT *,
    coalesce(json_type(p) = 'OBJECT' AND json_type(p, '$.atTime') = 'VARCHAR'
      AND json_type(p, '$.mention') IN ('BIGINT', 'UBIGINT') AND json_type(p, '$.positiveMention') IN ('BIGINT', 'UBIGINT') AND json_type(p, '$.negativeMention') IN ('BIGINT', 'UBIGINT') 
      AND json_type(p, '$.positiveScore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(p, '$.negativeScore') IN ('BIGINT', 'UBIGINT', 'DOUBLE') , false) AS point_ok,
    json_extract_string(p, '$.atTime') AS atTime,
    TRY_CAST(json_extract(p, '$.mention') AS BIGINT) AS mention, TRY_CAST(json_extract(p, '$.positiveMention') AS BIGINT) AS positiveMention, TRY_CAST(json_extract(p, '$.negativeMention') AS BIGINT) AS negativeMention,
    TRY_CAST(json_extract(p, '$.positiveScore') AS DOUBLE) AS positiveScore, TRY_CAST(json_extract(p, '$.negativeScore') AS DOUBLE) AS negativeScore
  FROM pts
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company, ds, fetched_at, payload, source, atTime ORDER BY pos) AS rn FROM pv
  ) WHERE rn = 1
),
zero AS (
  SELECT DISTINCT t.company, t.ds, t.fetched_at, t.payload FROM firsts t JOIN firsts r
    ON t.company = r.company AND t.ds = r.ds AND t.fetched_at = r.fetched_at AND t.payload = r.payload
   AND t.atTime = r.atTime AND t.source = 'twitter' AND r.source = 'reddit'
  WHERE t.mention = 0 AND r.mention = 0
),
bad AS (SELECT DISTINCT company, ds, fetched_at, payload FROM pv WHERE NOT point_ok),
cls AS (
  SELECT k.*, CASE
      WHEN NOT is_obj THEN 'not_json'
      WHEN NOT list_contains(keys, 'reddit') THEN 'no_reddit'
      WHEN NOT list_contains(keys, 'symbol') THEN 'no_symbol'
      WHEN NOT list_contains(keys, 'twitter') THEN 'no_twitter'
      WHEN symbol IS DISTINCT FROM company THEN 'wrong_symbol'
      WHEN tw_type IS DISTINCT FROM 'ARRAY' OR rd_type IS DISTINCT FROM 'ARRAY'
        OR EXISTS (SELECT 1 FROM bad b WHERE b.company = k.company AND b.ds = k.ds AND b.fetched_at = k.fetched_at AND b.payload = k.payload) THEN 'bad_point'
      WHEN EXISTS (SELECT 1 FROM zero z WHERE z.company = k.company AND z.ds = k.ds AND z.fetched_at = k.fetched_at AND z.payload = k.payload) THEN 'zero_mentions'
      ELSE 'ok' END AS outcome,
    CASE WHEN is_obj AND tw_type = 'ARRAY' THEN json_array_length(payload::JSON, '$.twitter') ELSE 0 END AS twitter_points,
    CASE WHEN is_obj AND rd_type = 'ARRAY' THEN json_array_length(payload::JSON, '$.reddit') ELSE 0 END AS reddit_points
  FROM k
),
acc AS (
  SELECT f.* FROM firsts f JOIN cls c USING (company, ds, fetched_at, payload) WHERE c.outcome = 'ok'
),
aligned AS (
  SELECT coalesce(t.company, r.company) AS company, coalesce(t.ds, r.ds) AS ds, coalesce(t.atTime, r.atTime) AS atTime,
    t.mention AS tm, t.positiveMention AS tpm, t.negativeMention AS tnm, t.positiveScore AS tps, t.negativeScore AS tns,
    r.mention AS rm, r.positiveMention AS rpm, r.negativeMention AS rnm, r.positiveScore AS rps, r.negativeScore AS rns,
    t.company IS NOT NULL AS has_t, r.company IS NOT NULL AS has_r
  FROM (SELECT * FROM acc WHERE source = 'twitter') t
  FULL OUTER JOIN (SELECT * FROM acc WHERE source = 'reddit') r
    ON t.company = r.company AND t.ds = r.ds AND t.atTime = r.atTime
),
blended AS (
  SELECT ds, atTime, company,
    CAST(epoch(try_strptime(atTime, '%Y-%m-%d %H:%M:%S')) AS BIGINT) // 60 * 60 AS seconds_timestamp,
    CASE WHEN has_t AND has_r THEN tm + rm WHEN has_t THEN tm ELSE rm END AS mention,
    CASE WHEN has_t AND has_r THEN tpm + rpm WHEN has_t THEN tpm ELSE rpm END AS positiveMention,
    CASE WHEN has_t AND has_r THEN tnm + rnm WHEN has_t THEN tnm ELSE rnm END AS negativeMention,
    CASE WHEN has_t AND has_r THEN tps * (tm::DOUBLE / (tm + rm)) + rps * (1.0 - tm::DOUBLE / (tm + rm))
         WHEN has_t THEN tps ELSE rps END AS positiveScore,
    CASE WHEN has_t AND has_r THEN tns * (tm::DOUBLE / (tm + rm)) + rns * (1.0 - tm::DOUBLE / (tm + rm))
         WHEN has_t THEN tns ELSE rns END AS negativeScore,
    CASE WHEN has_t AND has_r THEN tm::DOUBLE / (tm + rm) WHEN has_t THEN 1.0 ELSE 0.0 END AS twitter_reddit_ratio
  FROM aligned
),
summary AS (
  SELECT company, DATE '1970-01-01' + CAST(floor(seconds_timestamp / 86400) AS INTEGER) AS day,
    count(*) AS points, sum(mention) AS mention, sum(positiveMention) AS positiveMention, sum(negativeMention) AS negativeMention,
    CASE WHEN sum(mention) <> 0 THEN sum(positiveScore * mention) / sum(mention) END AS positive_score,
    CASE WHEN sum(mention) <> 0 THEN sum(negativeScore * mention) / sum(mention) END AS negative_score,
    CASE WHEN sum(mention) <> 0 THEN sum(twitter_reddit_ratio * mention) / sum(mention) END AS twitter_share
  FROM blended GROUP BY company, day
)
SELECT * FROM summary
