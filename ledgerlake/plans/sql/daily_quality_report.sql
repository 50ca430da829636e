-- daily_quality_report: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH silver_products AS (
  SELECT trim(product_id) AS product_id, product_name, category, brand, list_price, cost_price, is_active, created_at, updated_at, extracted_at
  FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY trim(product_id) ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, list_price DESC NULLS LAST) = 1
),
r AS (SELECT o.*, CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN order_date IS NULL THEN 'missing_order_date' WHEN product_id IS NULL THEN 'missing_product_id' WHEN quantity IS NULL THEN 'missing_quantity' WHEN unit_price IS NULL THEN 'missing_unit_price' WHEN NOT coalesce((CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) >= 1, false) THEN 'bad_quantity' WHEN NOT coalesce((CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END) >= 0, false) THEN 'bad_unit_price' END AS reason, (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(order_date, '%Y-%m-%d %H:%M:%S')) END) AS ts, try_strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS export_date,
             trim(product_id) IN (SELECT product_id FROM silver_products) AS known
      FROM order_rows o)
SELECT export_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE reason IS NULL AND customer_id IS NULL) AS BIGINT) AS guests,
       CAST(count(*) FILTER (WHERE reason IS NULL AND NOT coalesce(known, false)) AS BIGINT) AS unknown_products,
       CAST(count(*) FILTER (WHERE reason IS NULL AND ts IS NULL) AS BIGINT) AS bad_dates,
       CAST(count(*) FILTER (WHERE reason IS NULL AND contains(discount_pct, '%')) AS BIGINT) AS percent_discounts,
       CAST(count(*) FILTER (WHERE reason IS NULL AND ts IS NOT NULL AND CAST(ts AS DATE) < export_date) AS BIGINT) AS late_rows
FROM r GROUP BY export_date
