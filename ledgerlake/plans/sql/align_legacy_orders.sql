-- align_legacy_orders: DuckDB statement of the result, over the feed tables as views.
SET TimeZone = 'UTC';
SELECT order_id, customer_id, order_date, product_id, quantity, unit_price, discount_pct, shipping_address, status, file_name, delivered_at FROM order_rows
UNION ALL
SELECT ord_ref, cust_ref, placed, sku, qty, price_each, disc, ship_to, ord_state, file_name, delivered_at FROM legacy_order_rows
