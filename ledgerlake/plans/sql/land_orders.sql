-- land_orders: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH landed AS (SELECT *, sha256(concat_ws('|', coalesce(order_id, ''), coalesce(customer_id, ''), coalesce(order_date, ''), coalesce(product_id, ''), coalesce(quantity, ''), coalesce(unit_price, ''), coalesce(discount_pct, ''), coalesce(shipping_address, ''), coalesce(status, ''))) AS _row_hash, strftime(timezone('UTC', delivered_at), '%Y%m%d_%H%M%S') || '_' || regexp_replace(file_name, '\.[A-Za-z0-9]+$', '') AS _batch_id FROM order_rows WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND coalesce((CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) >= 1, false) AND coalesce((CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END) >= 0, false))
SELECT order_id, customer_id, order_date, product_id, quantity, unit_price, discount_pct, shipping_address, status, 'orders_csv' AS _source_system, delivered_at AS _ingested_at,
       CAST(timezone('UTC', delivered_at) AS DATE) AS _ingestion_date, file_name AS _file_name, _batch_id, _row_hash
FROM landed
