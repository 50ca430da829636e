-- land_products: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
SELECT product_id, product_name, category, brand, list_price, cost_price, is_active, created_at, updated_at, extracted_at,
       'products_db' AS _source_system, extracted_at AS _ingested_at, CAST(timezone('UTC', extracted_at) AS DATE) AS _ingestion_date,
       'products_' || strftime(timezone('UTC', extracted_at), '%Y%m%d_%H%M%S') AS _batch_id
FROM product_catalog
