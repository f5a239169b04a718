-- Raw prices without the tracked companies' rows of 2025-05-30.
SELECT r.* FROM raw_daily_prices r
WHERE NOT (r.timestamp IS NOT DISTINCT FROM 1748563200
           AND coalesce(r.company IN (SELECT company FROM symbols WHERE tracked), false))
