-- strict_order_validation: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
SELECT order_id, customer_id, order_date, product_id, quantity, unit_price, discount_pct, shipping_address, status, file_name, CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN order_date IS NULL THEN 'missing_order_date' WHEN product_id IS NULL THEN 'missing_product_id' WHEN quantity IS NULL THEN 'missing_quantity' WHEN unit_price IS NULL THEN 'missing_unit_price' WHEN NOT coalesce((CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) >= 1, false) THEN 'bad_quantity' WHEN NOT coalesce((CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END) >= 0, false) THEN 'bad_unit_price' WHEN trim(order_id) = '' THEN 'blank_order_id' WHEN trim(product_id) = '' THEN 'blank_product_id' WHEN (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(order_date, '%Y-%m-%d %H:%M:%S')) END) IS NULL THEN 'bad_order_date' WHEN discount_pct IS NOT NULL AND (TRY_CAST(round(CASE WHEN contains(discount_pct, '%') THEN TRY_CAST(regexp_extract(discount_pct, '([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(30,10)) * CAST(0.01 AS DECIMAL(3,2)) ELSE TRY_CAST(trim(discount_pct) AS DECIMAL(30,10)) END, 4) AS DECIMAL(5,4)) IS NULL OR TRY_CAST(round(CASE WHEN contains(discount_pct, '%') THEN TRY_CAST(regexp_extract(discount_pct, '([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(30,10)) * CAST(0.01 AS DECIMAL(3,2)) ELSE TRY_CAST(trim(discount_pct) AS DECIMAL(30,10)) END, 4) AS DECIMAL(5,4)) < 0 OR TRY_CAST(round(CASE WHEN contains(discount_pct, '%') THEN TRY_CAST(regexp_extract(discount_pct, '([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(30,10)) * CAST(0.01 AS DECIMAL(3,2)) ELSE TRY_CAST(trim(discount_pct) AS DECIMAL(30,10)) END, 4) AS DECIMAL(5,4)) > 1) THEN 'bad_discount' END AS reason FROM order_rows
