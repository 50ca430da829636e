-- discount_rates: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH d AS (SELECT discount_pct AS raw FROM order_rows UNION ALL SELECT disc FROM legacy_order_rows)
SELECT raw, TRY_CAST(round(CASE WHEN contains(raw, '%') THEN TRY_CAST(regexp_extract(raw, '([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(30,10)) * CAST(0.01 AS DECIMAL(3,2)) ELSE TRY_CAST(trim(raw) AS DECIMAL(30,10)) END, 4) AS DECIMAL(5,4)) AS rate, CAST(count(*) AS BIGINT) AS rows FROM d GROUP BY raw
