-- Raw prices without any company's rows of 2025-05-30.
SELECT * FROM raw_daily_prices WHERE timestamp IS DISTINCT FROM 1748563200
