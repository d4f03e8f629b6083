-- Daily settlement per restaurant, computed straight from the eight source tables
-- (registered as views under their own names).  Staging keeps the latest stored
-- version of each document after 2022-01-01; orders resolve their restaurant,
-- user and calendar time (the document's update_ts cut to whole seconds must be
-- some staged order's date); sales items resolve their order and product.
WITH stg_orders AS (
    SELECT object_id, doc, update_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) AS rn
        FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' AND json_valid(doc))
    WHERE rn = 1),
stg_users AS (
    SELECT object_id, doc FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) AS rn
        FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' AND json_valid(doc))
    WHERE rn = 1),
stg_restaurants AS (
    SELECT object_id, doc FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) AS rn
        FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' AND json_valid(doc))
    WHERE rn = 1),
dm_users AS (
    SELECT object_id AS user_id FROM stg_users
    WHERE json_extract_string(doc, '$.name') IS NOT NULL
      AND json_extract_string(doc, '$.login') IS NOT NULL),
dm_restaurants AS (
    SELECT object_id AS restaurant_id, json_extract_string(doc, '$.name') AS restaurant_name
    FROM stg_restaurants),
order_fields AS (
    SELECT object_id, doc,
           json_extract_string(doc, '$._id') AS order_key,
           json_extract_string(doc, '$.final_status') AS order_status,
           json_extract_string(doc, '$.restaurant.id') AS restaurant_id,
           json_extract_string(doc, '$.user.id') AS user_id,
           date_trunc('second', TRY_CAST(replace(json_extract_string(doc, '$.date'), 'T', ' ') AS TIMESTAMP)) AS date_ts,
           date_trunc('second', TRY_CAST(replace(json_extract_string(doc, '$.update_ts'), 'T', ' ') AS TIMESTAMP)) AS upd_ts
    FROM stg_orders),
dm_timestamps AS (
    SELECT DISTINCT date_ts AS ts FROM order_fields WHERE year(date_ts) BETWEEN 2022 AND 2499),
dm_orders AS (
    SELECT o.order_key, o.order_status, o.restaurant_id, o.upd_ts AS order_ts
    FROM order_fields o
    WHERE o.restaurant_id IN (SELECT restaurant_id FROM dm_restaurants)
      AND o.user_id IN (SELECT user_id FROM dm_users)
      AND o.upd_ts IN (SELECT ts FROM dm_timestamps)),
dm_products AS (
    SELECT DISTINCT json_extract_string(item, '$.id') AS product_id
    FROM (SELECT unnest(json_extract(doc, '$.order_items[*]')) AS item
          FROM order_fields WHERE restaurant_id IN (SELECT restaurant_id FROM dm_restaurants))),
events AS (
    SELECT id, event_value FROM outbox_events
    WHERE event_type = 'bonus_transaction' AND json_valid(event_value)),
items AS (
    SELECT id, json_extract_string(event_value, '$.order_id') AS order_key,
           unnest(json_extract(event_value, '$.product_payments[*]')) AS item
    FROM events),
facts AS (
    SELECT order_key,
           CAST(json_extract_string(item, '$.product_cost') AS DECIMAL(30, 10)) AS total_sum,
           CAST(json_extract_string(item, '$.bonus_payment') AS DECIMAL(30, 10)) AS bonus_payment,
           CAST(json_extract_string(item, '$.bonus_grant') AS DECIMAL(30, 10)) AS bonus_grant
    FROM items
    WHERE order_key IN (SELECT order_key FROM dm_orders)
      AND json_extract_string(item, '$.product_id') IN (SELECT product_id FROM dm_products)),
rounded AS (
    SELECT order_key, round(total_sum, 2) AS total_sum, round(bonus_payment, 2) AS bonus_payment,
           round(bonus_grant, 2) AS bonus_grant
    FROM facts),
per_day AS (
    SELECT r.restaurant_id, r.restaurant_name, CAST(o.order_ts AS DATE) AS settlement_date,
           count(DISTINCT f.order_key) AS orders_count,
           sum(f.total_sum) AS total, sum(f.bonus_payment) AS bonus_payment,
           sum(f.bonus_grant) AS bonus_grant
    FROM rounded f JOIN dm_orders o ON f.order_key = o.order_key
    JOIN dm_restaurants r ON o.restaurant_id = r.restaurant_id
    WHERE o.order_status = 'CLOSED'
    GROUP BY 1, 2, 3)
SELECT restaurant_id, restaurant_name, settlement_date, orders_count,
       CAST(total AS DECIMAL(14, 2)) AS orders_total_sum,
       CAST(bonus_payment AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
       CAST(bonus_grant AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
       CAST(round(total * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
       CAST(round(total * 0.75 - bonus_payment, 2) AS DECIMAL(14, 2)) AS restaurant_reward_sum
FROM per_day
