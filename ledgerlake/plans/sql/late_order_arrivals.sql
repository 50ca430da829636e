-- late_order_arrivals: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH landed AS (SELECT *, sha256(concat_ws('|', coalesce(order_id, ''), coalesce(customer_id, ''), coalesce(order_date, ''), coalesce(product_id, ''), coalesce(quantity, ''), coalesce(unit_price, ''), coalesce(discount_pct, ''), coalesce(shipping_address, ''), coalesce(status, ''))) AS _row_hash, strftime(timezone('UTC', delivered_at), '%Y%m%d_%H%M%S') || '_' || regexp_replace(file_name, '\.[A-Za-z0-9]+$', '') AS _batch_id FROM order_rows WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND coalesce((CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) >= 1, false) AND coalesce((CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END) >= 0, false)),
r AS (SELECT CAST(datediff('day', CAST((CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(order_date, '%Y-%m-%d %H:%M:%S')) END) AS DATE), try_strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE) AS INTEGER) AS lag_days, trim(order_id) AS oid
      FROM landed WHERE (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(order_date, '%Y-%m-%d %H:%M:%S')) END) IS NOT NULL)
SELECT lag_days, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT oid) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM r GROUP BY lag_days
