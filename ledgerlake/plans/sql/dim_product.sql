-- dim_product: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH silver_products AS (
  SELECT trim(product_id) AS product_id, product_name, category, brand, list_price, cost_price, is_active, created_at, updated_at, extracted_at
  FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY trim(product_id) ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, list_price DESC NULLS LAST) = 1
)
SELECT CAST(row_number() OVER (ORDER BY product_id COLLATE "C") AS BIGINT) AS product_key, product_id, product_name, category, brand, list_price, cost_price, is_active
FROM silver_products
