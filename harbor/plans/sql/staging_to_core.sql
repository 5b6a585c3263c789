-- Staging to core: clean, validate and load one load of staged orders.
--
-- Parameters:
--   :staging_table  name of the staged orders table or view
--   :core_table     name of the core orders table to create and fill
--   :core_location  folder of the core orders table
--   :load_time      timestamp stamped on every loaded row (dw_created_at)
--
-- Rows without order_id, customer_id or order_date are left out.  An order
-- is a customer's first when it is dated strictly before every other order
-- of that customer.  The flag is computed with two grouped aggregations, not
-- a window over each customer, so a customer with a very large share of the
-- rows is combined map-side instead of landing in one task.

CREATE TABLE IF NOT EXISTS IDENTIFIER(:core_table) (
    order_id STRING,
    customer_id STRING,
    order_date DATE,
    order_status STRING,
    total_amount DECIMAL(12, 2),
    payment_method STRING,
    shipping_address STRING,
    city STRING,
    province STRING,
    postal_code STRING,
    is_first_order BOOLEAN,
    order_processing_time_hours DOUBLE,
    dw_created_at TIMESTAMP,
    dw_updated_at TIMESTAMP
) USING parquet
LOCATION :core_location;

CREATE OR REPLACE TEMPORARY VIEW staged_orders_kept AS
SELECT *
FROM IDENTIFIER(:staging_table)
WHERE order_id IS NOT NULL
  AND customer_id IS NOT NULL
  AND order_date IS NOT NULL;

-- Earliest order time of each customer and whether it is the only order at that time.
CREATE OR REPLACE TEMPORARY VIEW customer_first_order AS
SELECT customer_id, first.order_date AS first_order_date, first.sole AS sole_first
FROM (
    SELECT customer_id, min(named_struct('order_date', order_date, 'sole', n = 1)) AS first
    FROM (
        SELECT customer_id, order_date, count(*) AS n
        FROM staged_orders_kept
        GROUP BY customer_id, order_date)
    GROUP BY customer_id);

INSERT INTO IDENTIFIER(:core_table)
SELECT DISTINCT
    trim(s.order_id) AS order_id,
    trim(s.customer_id) AS customer_id,
    date_from_unix_date(CAST(floor(unix_micros(s.order_date) / 86400000000) AS INT)) AS order_date,
    upper(trim(s.order_status)) AS order_status,
    coalesce(s.total_amount, CAST(0 AS DECIMAL(12, 2))) AS total_amount,
    trim(s.payment_method) AS payment_method,
    trim(s.shipping_address) AS shipping_address,
    trim(s.city) AS city,
    trim(s.province) AS province,
    trim(s.postal_code) AS postal_code,
    coalesce(s.order_date = f.first_order_date AND f.sole_first, false) AS is_first_order,
    (unix_micros(s.updated_at) - unix_micros(s.created_at)) / 3600000000.0
        AS order_processing_time_hours,
    CAST(:load_time AS TIMESTAMP) AS dw_created_at,
    CAST(NULL AS TIMESTAMP) AS dw_updated_at
FROM staged_orders_kept s
LEFT JOIN customer_first_order f ON s.customer_id = f.customer_id;
