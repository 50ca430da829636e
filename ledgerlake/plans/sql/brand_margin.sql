-- brand_margin: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH landed AS (SELECT *, sha256(concat_ws('|', coalesce(order_id, ''), coalesce(customer_id, ''), coalesce(order_date, ''), coalesce(product_id, ''), coalesce(quantity, ''), coalesce(unit_price, ''), coalesce(discount_pct, ''), coalesce(shipping_address, ''), coalesce(status, ''))) AS _row_hash, strftime(timezone('UTC', delivered_at), '%Y%m%d_%H%M%S') || '_' || regexp_replace(file_name, '\.[A-Za-z0-9]+$', '') AS _batch_id FROM order_rows WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND coalesce((CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) >= 1, false) AND coalesce((CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END) >= 0, false)),
typed AS (
  SELECT trim(order_id) AS order_id, trim(customer_id) AS customer_id, trim(product_id) AS product_id,
         (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(order_date, '%Y-%m-%d %H:%M:%S')) END) AS order_date, (CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END) AS quantity, (CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(unit_price) AS DECIMAL(10,2)) END) AS unit_price,
         TRY_CAST(round(CASE WHEN contains(discount_pct, '%') THEN TRY_CAST(regexp_extract(discount_pct, '([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(30,10)) * CAST(0.01 AS DECIMAL(3,2)) ELSE TRY_CAST(trim(discount_pct) AS DECIMAL(30,10)) END, 4) AS DECIMAL(5,4)) AS discount_pct, shipping_address, (CASE WHEN lower(trim(status)) IN ('complete','done','finished') THEN 'completed' WHEN lower(trim(status)) IN ('ship','in transit') THEN 'shipped' ELSE lower(trim(status)) END) AS status,
         delivered_at AS _ingested_at, _row_hash, _batch_id
  FROM landed
),
latest AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
),
silver AS (
  SELECT order_id, customer_id, product_id, order_date,
         CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
         CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(day(order_date) AS INTEGER) AS order_day,
         quantity, unit_price, discount_pct,
         CAST(quantity * unit_price * coalesce(discount_pct, CAST(0 AS DECIMAL(5,4))) AS DECIMAL(27,6)) AS discount_amount,
         CAST(quantity * unit_price AS DECIMAL(21,2)) AS gross_amount,
         CAST(quantity * unit_price - quantity * unit_price * coalesce(discount_pct, CAST(0 AS DECIMAL(5,4))) AS DECIMAL(28,6)) AS net_amount,
         shipping_address, status, _ingested_at, 'orders_csv' AS _source_system, _row_hash, _batch_id,
         (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog)) AS _processed_at, strftime(timezone('UTC', (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog))), '%Y%m%d_%H%M%S') AS _silver_batch_id
  FROM latest
), cust_landed AS (
  SELECT customer_id, first_name, last_name, email, segment, street, city, country,
         CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END AS registration_date,
         CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(last_updated, '%Y-%m-%dT%H:%M:%S')) END AS last_updated,
         snapshot_date, delivery, 'customers_api' AS _source_system, fetched_at AS _ingested_at, snapshot_date AS _ingestion_date,
         'customers_' || strftime(timezone('UTC', fetched_at), '%Y%m%d_%H%M%S') AS _batch_id,
         sha256(concat_ws('|', customer_id, email, segment, city, country)) AS _row_hash
  FROM crm_customers
), daily AS (
  SELECT customer_id, array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name, array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         concat_ws(' ', array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) AS full_name,
         lower(trim(email)) AS email,
         CASE WHEN segment IN ('Gold', 'Silver', 'Bronze', 'New') THEN segment ELSE 'New' END AS segment,
         street, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country,
         concat_ws(', ', street, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) AS full_address,
         registration_date, last_updated, _ingested_at, _source_system, _row_hash, _batch_id,
         (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog)) AS _processed_at, strftime(timezone('UTC', (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog))), '%Y%m%d_%H%M%S') AS _silver_batch_id, snapshot_date, delivery
  FROM cust_landed
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY last_updated DESC NULLS LAST, _ingested_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST, street DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, registration_date DESC NULLS LAST) = 1
),
recs AS (
  SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(email) OVER w AS p_email, lag(segment) OVER w AS p_segment,
         lag(city) OVER w AS p_city, lag(country) OVER w AS p_country
  FROM daily WHERE snapshot_date >= (SELECT min(snapshot_date) FROM crm_customers WHERE delivery = 'full')
  WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
),
opened AS (SELECT *, (prev_date IS NULL OR coalesce(email,'') <> coalesce(p_email,'') OR coalesce(segment,'') <> coalesce(p_segment,'') OR coalesce(city,'') <> coalesce(p_city,'') OR coalesce(country,'') <> coalesce(p_country,'')) AS opens FROM recs),
numbered AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS version FROM opened),
vers AS (SELECT *, lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY version) AS next_eff,
                CASE WHEN prev_date IS NULL THEN 0 ELSE 1 END AS kind
         FROM numbered WHERE opens),
dim AS (
  SELECT CAST(row_number() OVER (ORDER BY snapshot_date, kind, customer_id) AS BIGINT) AS customer_key, customer_id, first_name, last_name, full_name, email, segment, city, country, full_address, registration_date,
         snapshot_date AS effective_date, coalesce(next_eff, DATE '2099-12-31') AS expiry_date, next_eff IS NULL AS is_current,
         CAST(version AS INTEGER) AS version, sha256(concat_ws('|', coalesce(email,''), coalesce(segment,''), coalesce(city,''), coalesce(country,''))) AS _tracking_hash, (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog)) AS _updated_at
  FROM vers
), silver_products AS (
  SELECT trim(product_id) AS product_id, product_name, category, brand, list_price, cost_price, is_active, created_at, updated_at, extracted_at
  FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY trim(product_id) ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, list_price DESC NULLS LAST) = 1
),
dim_product AS (SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, product_name, category, brand,
                       list_price, cost_price, is_active FROM silver_products),
fact AS (
  SELECT coalesce(c.customer_key, -1) AS customer_key, coalesce(p.product_key, -1) AS product_key, s.order_date_key AS date_key,
         s.order_id, s.quantity, s.unit_price, s.discount_pct, s.discount_amount, s.gross_amount, s.net_amount,
         CAST(s.net_amount * CAST(0.08 AS DECIMAL(3,2)) AS DECIMAL(31,8)) AS tax_amount, s.order_date, s.order_year, s.order_month, s.status,
         (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog)) AS created_at, strftime(timezone('UTC', (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog))), '%Y%m%d_%H%M%S') AS batch_id, s.customer_id AS _cid
  FROM silver s
  LEFT JOIN (SELECT customer_id, customer_key FROM dim WHERE is_current) c ON c.customer_id = s.customer_id
  LEFT JOIN dim_product p ON p.product_id = s.product_id
),
j AS (SELECT p.brand, f.quantity, f.net_amount, f.quantity * p.cost_price AS cost FROM fact f JOIN dim_product p ON p.product_key = f.product_key
      WHERE f.product_key <> -1 AND p.cost_price IS NOT NULL)
SELECT brand, CAST(sum(quantity) AS BIGINT) AS units, CAST(round(sum(net_amount), 2) AS DECIMAL(38,2)) AS net, CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS cost,
       CAST(round(sum(net_amount) - sum(cost), 2) AS DECIMAL(38,2)) AS margin,
       CASE WHEN sum(net_amount) <> 0 THEN CAST(sum(net_amount) - sum(cost) AS DOUBLE) / CAST(sum(net_amount) AS DOUBLE) END AS margin_share
FROM j GROUP BY brand
