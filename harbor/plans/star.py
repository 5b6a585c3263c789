"""Star-schema jobs: dimensions, the order-line fact table and their checks.

The tables come from the warehouse load (``harbor.plans.refresh``).  A job brings the
tables it needs up to date and reads them, so jobs over unchanged sources share one load.
Keys stay stable on reruns: stored product and location keys are kept, and customer
versions and fact rows are keyed by a hash of their natural key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbor.operators.dimensions import (HISTORY_RULES, attach_customer_version, check_history,
                                         history_report)
from harbor.operators.sqljob import run_sql_script
from harbor.operators.table_rules import check_table_rules
from harbor.plans.refresh import WarehouseLoad, fact_orphans
from harbor.plans.warehouse import CORE_ORDERS_UPSERT_SQL, sql_file
from harbor.session import run_dir, state_dir


def _load(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return WarehouseLoad(spark, data_dir).run(list(names))


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the earliest to the latest order date of loadable staged rows."""
    return _load(spark, data_dir, "dim_date")["dim_date"]


def dim_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension from the catalogue; stored keys are kept on reruns."""
    return _load(spark, data_dir, "dim_products")["dim_products"]


def dim_locations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension from the cities and provinces of loadable orders."""
    return _load(spark, data_dir, "dim_locations")["dim_locations"]


def dim_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 customer dimension from the quarterly extracts, with order totals."""
    return _load(spark, data_dir, "dim_customers")["dim_customers"]


def fact_orders_load(spark: SparkSession, data_dir: str,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Order-line facts with measures and dimension keys, partitioned by order month.

    Lines whose order is not in core orders go to a quarantine table.
    """
    loaded = WarehouseLoad(spark, data_dir, load_time).run(["fact_orders", "line_rejects"])
    return loaded["fact_orders"].drop("order_month")


def fact_referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose foreign keys are null or missing from their dimension."""
    return fact_orphans(_load(spark, data_dir, "fact_orders", "dim_date"))


def dim_customers_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored customer history: one current version each, no overlap, no gap.

    The versions that break a rule are written to a table of their own."""
    checked = check_history(_load(spark, data_dir, "dim_customers")["dim_customers"])
    out = run_dir(spark, "customer_history")
    checked.write.parquet(out + "/checked")
    checked = spark.read.parquet(out + "/checked")
    checked.where(" or ".join(HISTORY_RULES.values())).write.parquet(out + "/violations")
    return history_report(checked)


def orders_customer_segment_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each core order with the customer segment valid on its order date."""
    load = WarehouseLoad(spark, data_dir)
    versions = load.run(["dim_customers"])["dim_customers"]
    core = load.core().select("order_id", "customer_id", "order_date")
    return attach_customer_version(core, versions).select(
        "order_id", "customer_id", "order_date", "customer_key", "customer_segment")


def revenue_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue, lines and orders by the customer segment at order time."""
    loaded = _load(spark, data_dir, "fact_orders")
    seg = loaded["dim_customers"].select("customer_key", F.lower("customer_segment").alias("segment"))
    # An order has one month and one customer version, so versions are joined to sums of a month:
    # no task gets all lines of a customer.
    per_order = loaded["fact_orders"].groupBy(F.col("order_month").alias("month"), "customer_key", "order_id").agg(
        F.sum("net_revenue").alias("net_revenue"), F.count(F.lit(1)).alias("lines"))
    per_version = per_order.groupBy("month", "customer_key").agg(
        F.sum("net_revenue").alias("net_revenue"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"))
    return per_version.join(seg, "customer_key", "left").groupBy("month", "segment").agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(18,2)").alias("net_revenue"),
        F.sum("lines").alias("lines"), F.sum("orders").alias("orders"))


STAR_TABLES = ("dim_date", "dim_products", "dim_locations", "dim_customers", "fact_orders")


def create_star_schema(spark: SparkSession, root: str, prefix: str) -> dict[str, str]:
    """Create the star tables below ``root`` if absent; logical -> catalog name."""
    names = {t: f"{prefix}_{t}" for t in STAR_TABLES}
    args = {**names, **{f"{t}_location": f"{root}/{t}" for t in STAR_TABLES}}
    run_sql_script(spark, sql_file("star_schema.sql"), "star_schema_create", args)
    return names


def _fill(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Replace the rows of ``table`` with ``df``; table columns absent from
    ``df`` take their declared defaults."""
    view = table + "_fill"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {table} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def star_schema_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star-schema tables if absent, fill them from the loads and
    check their declared key rules.

    The tables are catalog tables with column types, defaults and key rules
    (primary key, not null, references) from the packaged DDL.  One row per
    table and rule: the rows checked and the rows breaking the rule.
    """
    root = state_dir(spark, "star_schema", data_dir)
    names = create_star_schema(spark, root, "star_" + root.rsplit("/", 1)[-1])
    loads = _load(spark, data_dir, *STAR_TABLES)
    for logical in STAR_TABLES:
        _fill(spark, names[logical], loads[logical])
    return check_table_rules(spark, names)


# Reference SQL (DuckDB).  Customer versions are restated with lag/lead over
# each customer's extracts; measures use decimal arithmetic as the job does.

DIM_DATE_BUILD_SQL = """
WITH b AS (
  SELECT min(CAST(timezone('UTC', order_date) AS DATE)) AS d0,
         max(CAST(timezone('UTC', order_date) AS DATE)) AS d1
  FROM staging_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM days
"""

_CUSTOMER_VERSIONS_SQL = """
  snap AS (
    SELECT DISTINCT customer_id, snapshot_date, trim(customer_name) AS customer_name,
           trim(email) AS email, trim(customer_segment) AS customer_segment
    FROM customer_snapshots),
  marked AS (
    SELECT *, row_number() OVER w = 1
              OR lower(customer_name) IS DISTINCT FROM lag(lower(customer_name)) OVER w
              OR lower(email) IS DISTINCT FROM lag(lower(email)) OVER w
              OR lower(customer_segment) IS DISTINCT FROM lag(lower(customer_segment)) OVER w
              AS opens
    FROM snap WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)),
  versions AS (
    SELECT customer_id, customer_name, email, customer_segment, snapshot_date AS effective_date,
           lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS expiration_date
    FROM marked WHERE opens)"""

REVENUE_BY_SEGMENT_MONTH_SQL = f"""
WITH core AS ({{core}}),
{_CUSTOMER_VERSIONS_SQL},
lines AS (SELECT DISTINCT * FROM order_lines),
facts AS (
  SELECT l.order_id, c.order_date, c.customer_id,
         round(l.unit_price * l.quantity
               * (1 - CAST(COALESCE(l.discount, 0) AS DECIMAL(12,6))), 2) AS net_revenue
  FROM lines l JOIN core c ON l.order_id = c.order_id)
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, lower(v.customer_segment) AS segment,
       CAST(COALESCE(sum(f.net_revenue), 0) AS DECIMAL(18,2)) AS net_revenue,
       count(*) AS lines, count(DISTINCT f.order_id) AS orders
FROM facts f LEFT JOIN versions v
  ON v.customer_id = f.customer_id AND v.effective_date <= f.order_date
 AND (v.expiration_date IS NULL OR f.order_date < v.expiration_date)
GROUP BY ALL
""".replace("{core}", CORE_ORDERS_UPSERT_SQL)
