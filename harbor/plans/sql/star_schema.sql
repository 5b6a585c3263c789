-- Star schema: the order-line fact table and its four dimensions.
--
-- Parameters: for each table a name (:fact_orders, :dim_customers,
-- :dim_products, :dim_locations, :dim_date) and a folder (the same name
-- with _location).  Tables are created only when absent.
--
-- Parquet tables cannot enforce keys, so every key rule is declared as a
-- table property and checked after each load:
--   rule.primary_key  columns that must be present and unique
--   rule.not_null     further columns that must be present
--   rule.references   column=dimension.column pairs; a present value must
--                     exist in the dimension
-- Columns left out of an INSERT take their DEFAULT.

CREATE TABLE IF NOT EXISTS IDENTIFIER(:dim_date) (
    date_key INT NOT NULL,
    date DATE NOT NULL,
    year INT,
    quarter INT,
    month INT,
    day INT,
    day_of_week INT,
    is_weekend BOOLEAN
) USING parquet
LOCATION :dim_date_location
TBLPROPERTIES (
    'rule.primary_key' = 'date_key',
    'rule.not_null' = 'date');

CREATE TABLE IF NOT EXISTS IDENTIFIER(:dim_products) (
    product_key BIGINT NOT NULL,
    product_id STRING NOT NULL,
    product_name STRING,
    category STRING,
    brand STRING,
    list_price DECIMAL(12, 2),
    unit_cost DECIMAL(12, 2)
) USING parquet
LOCATION :dim_products_location
TBLPROPERTIES (
    'rule.primary_key' = 'product_key',
    'rule.not_null' = 'product_id');

CREATE TABLE IF NOT EXISTS IDENTIFIER(:dim_locations) (
    location_key BIGINT NOT NULL,
    city STRING,
    province STRING
) USING parquet
LOCATION :dim_locations_location
TBLPROPERTIES (
    'rule.primary_key' = 'location_key');

-- Type-2 customer dimension: one row per customer version.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:dim_customers) (
    customer_key BIGINT NOT NULL,
    customer_id STRING NOT NULL,
    customer_name STRING,
    email STRING,
    customer_segment STRING,
    total_lifetime_value DECIMAL(12, 2),
    total_orders INT,
    effective_date DATE NOT NULL,
    expiration_date DATE,
    is_current BOOLEAN DEFAULT true,
    dw_created_at TIMESTAMP DEFAULT current_timestamp()
) USING parquet
LOCATION :dim_customers_location
TBLPROPERTIES (
    'rule.primary_key' = 'customer_key',
    'rule.not_null' = 'customer_id, effective_date');

-- One row per order line, partitioned by order month.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:fact_orders) (
    order_key BIGINT NOT NULL,
    order_id STRING NOT NULL,
    line_no INT,
    customer_key BIGINT,
    product_key BIGINT,
    date_key INT,
    location_key BIGINT,
    quantity INT,
    unit_price DECIMAL(12, 2),
    discount_amount DECIMAL(12, 2),
    net_revenue DECIMAL(12, 2),
    profit_margin DECIMAL(12, 2),
    dw_created_at TIMESTAMP DEFAULT current_timestamp(),
    dw_updated_at TIMESTAMP,
    order_month DATE
) USING parquet
PARTITIONED BY (order_month)
LOCATION :fact_orders_location
TBLPROPERTIES (
    'rule.primary_key' = 'order_key',
    'rule.not_null' = 'order_id',
    'rule.references' = 'customer_key=dim_customers.customer_key, product_key=dim_products.product_key, date_key=dim_date.date_key, location_key=dim_locations.location_key');

