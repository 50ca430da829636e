-- reject_reasons: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH r AS (SELECT file_name, CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN order_date IS NULL THEN 'missing_order_date' WHEN product_id IS NULL THEN 'missing_product_id' WHEN quantity IS NULL THEN 'missing_quantity' WHEN unit_price IS NULL THEN 'missing_unit_price' WHEN NOT coalesce((CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) >= 1, false) THEN 'bad_quantity' WHEN NOT coalesce((CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END) >= 0, false) THEN 'bad_unit_price' END AS reason FROM order_rows)
SELECT try_strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS export_date, reason, CAST(count(*) AS BIGINT) AS rejected, CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM r WHERE reason IS NOT NULL GROUP BY ALL
