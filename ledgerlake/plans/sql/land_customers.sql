-- land_customers: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH cust_landed AS (
  SELECT customer_id, first_name, last_name, email, segment, street, city, country,
         CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END AS registration_date,
         CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(last_updated, '%Y-%m-%dT%H:%M:%S')) END AS last_updated,
         snapshot_date, delivery, 'customers_api' AS _source_system, fetched_at AS _ingested_at, snapshot_date AS _ingestion_date,
         'customers_' || strftime(timezone('UTC', fetched_at), '%Y%m%d_%H%M%S') AS _batch_id,
         sha256(concat_ws('|', customer_id, email, segment, city, country)) AS _row_hash
  FROM crm_customers
)
SELECT customer_id, first_name, last_name, email, segment, street, city, country, registration_date, last_updated, snapshot_date, delivery,
       _source_system, _ingested_at, _ingestion_date, _batch_id, _row_hash FROM cust_landed
