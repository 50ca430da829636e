-- status_values: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
SELECT status AS raw, (CASE WHEN lower(trim(status)) IN ('complete','done','finished') THEN 'completed' WHEN lower(trim(status)) IN ('ship','in transit') THEN 'shipped' ELSE lower(trim(status)) END) AS status, CAST(count(*) AS BIGINT) AS rows FROM order_rows GROUP BY status
