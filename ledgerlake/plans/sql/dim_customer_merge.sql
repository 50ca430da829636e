-- dim_customer_merge: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH cust_landed AS (
  SELECT customer_id, first_name, last_name, email, segment, street, city, country,
         CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END AS registration_date,
         CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN timezone('UTC', try_strptime(last_updated, '%Y-%m-%dT%H:%M:%S')) END AS last_updated,
         snapshot_date, delivery, 'customers_api' AS _source_system, fetched_at AS _ingested_at, snapshot_date AS _ingestion_date,
         'customers_' || strftime(timezone('UTC', fetched_at), '%Y%m%d_%H%M%S') AS _batch_id,
         sha256(concat_ws('|', customer_id, email, segment, city, country)) AS _row_hash
  FROM crm_customers
),
c0 AS (
  SELECT customer_id, array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name, array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         concat_ws(' ', array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) AS full_name,
         lower(trim(email)) AS email,
         CASE WHEN segment IN ('Gold', 'Silver', 'Bronze', 'New') THEN segment ELSE 'New' END AS segment,
         street, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country,
         concat_ws(', ', street, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) AS full_address,
         registration_date, last_updated, _ingested_at, _source_system, _row_hash, _batch_id,
         (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog)) AS _processed_at, strftime(timezone('UTC', (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog))), '%Y%m%d_%H%M%S') AS _silver_batch_id, snapshot_date, delivery
  FROM (SELECT * FROM cust_landed WHERE snapshot_date = (SELECT min(snapshot_date) FROM crm_customers WHERE delivery = 'full'))
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC NULLS LAST, _ingested_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST, street DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, registration_date DESC NULLS LAST) = 1
),
inc AS (
  SELECT customer_id, array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name, array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         concat_ws(' ', array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) AS full_name,
         lower(trim(email)) AS email,
         CASE WHEN segment IN ('Gold', 'Silver', 'Bronze', 'New') THEN segment ELSE 'New' END AS segment,
         street, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country,
         concat_ws(', ', street, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) AS full_address,
         registration_date, last_updated, _ingested_at, _source_system, _row_hash, _batch_id,
         (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog)) AS _processed_at, strftime(timezone('UTC', (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog))), '%Y%m%d_%H%M%S') AS _silver_batch_id, snapshot_date, delivery
  FROM (SELECT * FROM cust_landed WHERE snapshot_date = (SELECT min(snapshot_date) FROM crm_customers WHERE snapshot_date > (SELECT min(snapshot_date) FROM crm_customers WHERE delivery = 'full')))
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC NULLS LAST, _ingested_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST, street DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, registration_date DESC NULLS LAST) = 1
),
e AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * FROM c0),
cls AS (SELECT i.*, e.customer_key AS cur_key,
               CASE WHEN e.customer_id IS NULL THEN 0 WHEN coalesce(i.email,'') <> coalesce(e.email,'') OR coalesce(i.segment,'') <> coalesce(e.segment,'') OR coalesce(i.city,'') <> coalesce(e.city,'') OR coalesce(i.country,'') <> coalesce(e.country,'') THEN 1 ELSE 2 END AS kind
        FROM inc i LEFT JOIN e ON e.customer_id = i.customer_id),
mx AS (SELECT max(customer_key) AS m FROM e)
SELECT CAST(e.customer_key AS BIGINT) AS customer_key, e.customer_id, e.first_name, e.last_name, e.full_name, e.email, e.segment, e.city, e.country,
       e.full_address, e.registration_date, (SELECT min(snapshot_date) FROM crm_customers WHERE delivery = 'full') AS effective_date,
       CASE WHEN c.kind = 1 THEN (SELECT min(snapshot_date) FROM crm_customers WHERE snapshot_date > (SELECT min(snapshot_date) FROM crm_customers WHERE delivery = 'full')) ELSE DATE '2099-12-31' END AS expiry_date, coalesce(c.kind, 2) <> 1 AS is_current, 1 AS version,
       sha256(concat_ws('|', coalesce(e.email,''), coalesce(e.segment,''), coalesce(e.city,''), coalesce(e.country,''))) AS _tracking_hash,
       (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog)) AS _updated_at
FROM e LEFT JOIN cls c ON c.customer_id = e.customer_id
UNION ALL
SELECT CAST((SELECT m FROM mx) + row_number() OVER (ORDER BY kind, customer_id) AS BIGINT), customer_id, first_name, last_name, full_name, email,
       segment, city, country, full_address, registration_date, (SELECT min(snapshot_date) FROM crm_customers WHERE snapshot_date > (SELECT min(snapshot_date) FROM crm_customers WHERE delivery = 'full')), DATE '2099-12-31', true, CASE WHEN kind = 0 THEN 1 ELSE 2 END,
       sha256(concat_ws('|', coalesce(email,''), coalesce(segment,''), coalesce(city,''), coalesce(country,''))), (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog))
FROM cls WHERE kind IN (0, 1)
