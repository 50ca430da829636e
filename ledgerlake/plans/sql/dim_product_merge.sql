-- dim_product_merge: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH silver_products AS (
  SELECT trim(product_id) AS product_id, product_name, category, brand, list_price, cost_price, is_active, created_at, updated_at, extracted_at
  FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY trim(product_id) ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, list_price DESC NULLS LAST) = 1
),
cutoff AS (SELECT max(extracted_at) AS c FROM product_catalog),
older AS (
  SELECT trim(product_id) AS product_id, product_name, category, brand, list_price, cost_price, is_active
  FROM product_catalog WHERE extracted_at < (SELECT c FROM cutoff)
  QUALIFY row_number() OVER (PARTITION BY trim(product_id) ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, list_price DESC NULLS LAST) = 1
),
existing AS (SELECT row_number() OVER (ORDER BY product_id) AS product_key, * FROM older),
mx AS (SELECT coalesce(max(product_key), 0) AS m FROM existing),
fresh AS (SELECT s.* FROM silver_products s WHERE s.product_id NOT IN (SELECT product_id FROM existing))
SELECT CAST(e.product_key AS BIGINT) AS product_key, s.product_id, s.product_name, s.category, s.brand, s.list_price, s.cost_price, s.is_active
FROM silver_products s JOIN existing e ON e.product_id = s.product_id
UNION ALL
SELECT CAST((SELECT m FROM mx) + row_number() OVER (ORDER BY product_id) AS BIGINT), product_id, product_name, category, brand, list_price, cost_price, is_active
FROM fresh
UNION ALL
SELECT CAST(product_key AS BIGINT), product_id, product_name, category, brand, list_price, cost_price, is_active
FROM existing WHERE product_id NOT IN (SELECT product_id FROM silver_products)
