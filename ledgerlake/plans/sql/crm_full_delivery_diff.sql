-- crm_full_delivery_diff: DuckDB statement of the result, over the feed tables as views.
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
a AS (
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
b AS (
  SELECT customer_id, array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS first_name, array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS last_name,
         concat_ws(' ', array_to_string(list_transform(string_split(lower(trim(first_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(last_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) AS full_name,
         lower(trim(email)) AS email,
         CASE WHEN segment IN ('Gold', 'Silver', 'Bronze', 'New') THEN segment ELSE 'New' END AS segment,
         street, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country,
         concat_ws(', ', street, array_to_string(list_transform(string_split(lower(trim(city)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(country)), ' '), lambda w: upper(w[1]) || w[2:]), ' ')) AS full_address,
         registration_date, last_updated, _ingested_at, _source_system, _row_hash, _batch_id,
         (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog)) AS _processed_at, strftime(timezone('UTC', (SELECT date_trunc('second', max(t)) FROM (SELECT max(delivered_at) AS t FROM order_rows UNION ALL SELECT max(fetched_at) FROM crm_customers UNION ALL SELECT max(extracted_at) FROM product_catalog))), '%Y%m%d_%H%M%S') AS _silver_batch_id, snapshot_date, delivery
  FROM (SELECT * FROM cust_landed WHERE snapshot_date = (SELECT max(snapshot_date) FROM crm_customers WHERE delivery = 'full'))
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC NULLS LAST, _ingested_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST, street DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, registration_date DESC NULLS LAST) = 1
),
j AS (SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.customer_id IS NOT NULL AS in_a, b.customer_id IS NOT NULL AS in_b,
             concat_ws(',', CASE WHEN coalesce(a.email,'') <> coalesce(b.email,'') THEN 'email' END,
                             CASE WHEN coalesce(a.segment,'') <> coalesce(b.segment,'') THEN 'segment' END,
                             CASE WHEN coalesce(a.city,'') <> coalesce(b.city,'') THEN 'city' END,
                             CASE WHEN coalesce(a.country,'') <> coalesce(b.country,'') THEN 'country' END) AS cols
      FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id)
SELECT customer_id,
       CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'gone' WHEN cols <> '' THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN in_a AND in_b AND cols <> '' THEN cols ELSE '' END AS changed_columns
FROM j
