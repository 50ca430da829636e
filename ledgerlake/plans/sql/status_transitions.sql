-- status_transitions: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH landed AS (SELECT *, sha256(concat_ws('|', coalesce(order_id, ''), coalesce(customer_id, ''), coalesce(order_date, ''), coalesce(product_id, ''), coalesce(quantity, ''), coalesce(unit_price, ''), coalesce(discount_pct, ''), coalesce(shipping_address, ''), coalesce(status, ''))) AS _row_hash, strftime(timezone('UTC', delivered_at), '%Y%m%d_%H%M%S') || '_' || regexp_replace(file_name, '\.[A-Za-z0-9]+$', '') AS _batch_id FROM order_rows WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND coalesce((CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) >= 1, false) AND coalesce((CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END) >= 0, false)), v AS (
  SELECT trim(order_id) AS order_id, delivered_at, (CASE WHEN lower(trim(status)) IN ('complete','done','finished') THEN 'completed' WHEN lower(trim(status)) IN ('ship','in transit') THEN 'shipped' ELSE lower(trim(status)) END) AS st, (CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) AS qty, _row_hash
  FROM landed
  QUALIFY row_number() OVER (PARTITION BY trim(order_id), delivered_at ORDER BY _row_hash DESC) = 1
),
p AS (SELECT order_id, lag(st) OVER w AS from_status, st AS to_status, lag(delivered_at) OVER w AS prev_at, delivered_at
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY delivered_at))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       avg((epoch_us(delivered_at) - epoch_us(prev_at)) / 86400000000.0) AS avg_days
FROM p WHERE prev_at IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2
