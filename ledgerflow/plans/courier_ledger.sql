-- Monthly courier ledger computed straight from the source tables (registered as views
-- under their own names).  API series are read page by page until the first empty page;
-- a record's key is its non-empty _id, else its delivery_id; the newest series wins per
-- key.  Deliveries need a known order (resolved as in the settlement SQL), a known courier
-- and a whole rating from 1 to 5.  Pay tiers use the exact mean rating, top tier from 4.8.
WITH delivery_series AS (
    SELECT fetch_id, min(load_ts) AS series_ts,
           min(CASE WHEN json_array_length(body) = 0 THEN page_offset END) AS stop_offset
    FROM delivery_pages GROUP BY fetch_id),
delivery_records AS (
    SELECT p.fetch_id, s.series_ts, p.page_offset, p.load_ts, p.body,
           unnest(range(CAST(json_array_length(p.body) AS BIGINT))) AS pos
    FROM delivery_pages p JOIN delivery_series s USING (fetch_id)
    WHERE s.stop_offset IS NULL OR p.page_offset < s.stop_offset),
delivery_keyed AS (
    SELECT *, json_extract(body, '$[' || pos || ']') AS rec FROM delivery_records),
stg_deliveries AS (
    SELECT * FROM (
        SELECT *, coalesce(nullif(json_extract_string(rec, '$._id'), ''),
                           json_extract_string(rec, '$.delivery_id')) AS object_id
        FROM delivery_keyed)
    QUALIFY row_number() OVER (PARTITION BY object_id
                               ORDER BY series_ts DESC, page_offset DESC, pos DESC) = 1
        AND object_id IS NOT NULL),
courier_series AS (
    SELECT fetch_id, min(load_ts) AS series_ts,
           min(CASE WHEN json_array_length(body) = 0 THEN page_offset END) AS stop_offset
    FROM courier_pages GROUP BY fetch_id),
courier_records AS (
    SELECT p.fetch_id, s.series_ts, p.page_offset, p.body,
           unnest(range(CAST(json_array_length(p.body) AS BIGINT))) AS pos
    FROM courier_pages p JOIN courier_series s USING (fetch_id)
    WHERE s.stop_offset IS NULL OR p.page_offset < s.stop_offset),
stg_couriers AS (
    SELECT * FROM (
        SELECT *, json_extract(body, '$[' || pos || ']') AS rec,
               coalesce(nullif(json_extract_string(json_extract(body, '$[' || pos || ']'), '$._id'), ''),
                        json_extract_string(json_extract(body, '$[' || pos || ']'), '$.delivery_id')) AS object_id
        FROM courier_records)
    QUALIFY row_number() OVER (PARTITION BY object_id
                               ORDER BY series_ts DESC, page_offset DESC, pos DESC) = 1
        AND object_id IS NOT NULL),
dm_couriers AS (
    SELECT object_id AS courier_id, json_extract_string(rec, '$.name') AS courier_name
    FROM stg_couriers WHERE json_extract_string(rec, '$.name') IS NOT NULL),
stg_orders AS (
    SELECT object_id, doc FROM order_docs
    WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' AND json_valid(doc)
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) = 1),
stg_users AS (
    SELECT object_id, doc FROM user_docs
    WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' AND json_valid(doc)
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) = 1),
stg_restaurants AS (
    SELECT object_id FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' AND json_valid(doc)
    GROUP BY object_id),
order_fields AS (
    SELECT json_extract_string(doc, '$._id') AS order_key,
           json_extract_string(doc, '$.restaurant.id') AS restaurant_id,
           json_extract_string(doc, '$.user.id') AS user_id,
           date_trunc('second', TRY_CAST(replace(json_extract_string(doc, '$.date'), 'T', ' ') AS TIMESTAMP)) AS date_ts,
           date_trunc('second', TRY_CAST(replace(json_extract_string(doc, '$.update_ts'), 'T', ' ') AS TIMESTAMP)) AS upd_ts
    FROM stg_orders),
dm_orders AS (
    SELECT order_key, upd_ts AS order_ts FROM order_fields
    WHERE restaurant_id IN (SELECT object_id FROM stg_restaurants)
      AND user_id IN (SELECT object_id FROM stg_users
                      WHERE json_extract_string(doc, '$.name') IS NOT NULL
                        AND json_extract_string(doc, '$.login') IS NOT NULL)
      AND upd_ts IN (SELECT date_ts FROM order_fields WHERE year(date_ts) BETWEEN 2022 AND 2499)),
delivery_fields AS (
    SELECT object_id, load_ts,
           json_extract_string(rec, '$.delivery_id') AS delivery_id,
           json_extract_string(rec, '$.order_id') AS order_key,
           json_extract_string(rec, '$.courier_id') AS courier_id,
           TRY_CAST(json_extract_string(rec, '$.rate') AS DECIMAL(38, 10)) AS rate,
           round(TRY_CAST(json_extract_string(rec, '$.sum') AS DECIMAL(30, 10)), 2) AS amount,
           round(TRY_CAST(json_extract_string(rec, '$.tip_sum') AS DECIMAL(30, 10)), 2) AS tip
    FROM stg_deliveries),
facts AS (
    SELECT * FROM delivery_fields
    WHERE order_key IN (SELECT order_key FROM dm_orders)
      AND courier_id IN (SELECT courier_id FROM dm_couriers)
      AND rate = floor(rate) AND rate BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY load_ts, object_id) = 1),
monthly AS (
    SELECT f.courier_id, c.courier_name, year(o.order_ts) AS settlement_year,
           month(o.order_ts) AS settlement_month, count(*) AS n,
           sum(f.amount) AS total, CAST(sum(f.rate) AS BIGINT) AS rate_sum, sum(f.tip) AS tips
    FROM facts f JOIN dm_orders o ON f.order_key = o.order_key
    JOIN dm_couriers c ON f.courier_id = c.courier_id
    GROUP BY ALL),
paid AS (
    SELECT *,
           CASE WHEN rate_sum < 4 * n THEN greatest(CAST(total * 0.05 AS DECIMAL(30, 4)), CAST(n * 100 AS DECIMAL(30, 4)))
                WHEN rate_sum * 10 < 45 * n THEN greatest(CAST(total * 0.07 AS DECIMAL(30, 4)), CAST(n * 150 AS DECIMAL(30, 4)))
                WHEN rate_sum * 10 < 48 * n THEN greatest(CAST(total * 0.08 AS DECIMAL(30, 4)), CAST(n * 175 AS DECIMAL(30, 4)))
                ELSE greatest(CAST(total * 0.10 AS DECIMAL(30, 4)), CAST(n * 200 AS DECIMAL(30, 4))) END AS order_pay
    FROM monthly)
SELECT courier_id, courier_name, CAST(settlement_year AS INTEGER) AS settlement_year,
       CAST(settlement_month AS INTEGER) AS settlement_month, n AS orders_count,
       CAST(total AS DECIMAL(14, 2)) AS orders_total_sum,
       CAST(CAST((rate_sum * 200 + n) // (2 * n) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(3, 2)) AS rate_avg,
       CAST(round(total * 0.25, 2) AS DECIMAL(14, 2)) AS order_processing_fee,
       CAST(round(order_pay, 2) AS DECIMAL(14, 2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14, 2)) AS courier_tips_sum,
       CAST(round(order_pay + CAST(tips * 0.95 AS DECIMAL(30, 4)), 2) AS DECIMAL(14, 2)) AS courier_reward_sum
FROM paid
