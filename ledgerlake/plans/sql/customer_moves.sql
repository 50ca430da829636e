-- customer_moves: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
WITH cust_landed AS (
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
), pv AS (SELECT *, lag(segment) OVER w AS prev_segment, lag(city) OVER w AS prev_city, lag(country) OVER w AS prev_country
       FROM dim WINDOW w AS (PARTITION BY customer_id ORDER BY version))
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS move_month, prev_country AS from_country, country AS to_country,
       CAST(count(*) AS BIGINT) AS moves,
       CAST(count(*) FILTER (WHERE coalesce(prev_country,'') = coalesce(country,'')) AS BIGINT) AS city_only
FROM pv WHERE version > 1 AND (coalesce(prev_city,'') <> coalesce(city,'') OR coalesce(prev_country,'') <> coalesce(country,''))
GROUP BY 1, 2, 3
